"""Brute-force reference implementations of the matching, mining and summary jobs."""

import itertools
import math
import re
from collections import Counter
from functools import cached_property

from tests.brute_force import text
from tests.brute_force.text import KINDS, group_by_key
from tests.brute_force.vocabularies import classify_tree_numbers


def count_paths(locations):
    return len({location[0] for location in locations})


def triple_combinations(nodes):
    return itertools.product(
        *(
            [term for kind, term in nodes if kind == target_kind]
            for target_kind in KINDS
        )
    )


class FindingJobs:
    @cached_property
    def mentions(self):
        """Return a (path, para_idx, sent_idx, tok_idx, kind, term) row for each term mention."""
        return [
            (*row[:4], kind, row[4])
            for row in self.tokenize_sentences
            for kind in self.terms.get(row[4], ())
        ]

    @cached_property
    def places(self):
        return group_by_key((row[4:], row[:4]) for row in self.mentions)

    def nodes_by(self, depth):
        """Group distinct (kind, term) pairs by article (depth 1), paragraph (2) or sentence (3)."""
        return {
            key: set(nodes)
            for key, nodes in group_by_key(
                (row[:depth], row[4:]) for row in self.mentions
            ).items()
        }

    @cached_property
    def match_terms(self):
        counts = Counter((*row[:3], *row[4:]) for row in self.mentions)
        return [
            (*key, self.terms[key[4]][key[3]], count) for key, count in counts.items()
        ]

    @cached_property
    def last_match(self):
        candidates = group_by_key(
            ((*row[:2], row[3]), (row[2], row[5], row[4])) for row in self.match_terms
        )
        return [(*key, *max(matches)[::2]) for key, matches in candidates.items()]

    @cached_property
    def match_phrases(self):
        phrases = group_by_key(
            (tuple(text.tokens(term)), (kind, term))
            for kind, term in self.kinds_and_terms
        )
        lengths = {len(phrase) for phrase in phrases if phrase}
        return [
            (*key, start, kind, term, length)
            for key, tokens in self.sentence_tokens.items()
            for length in lengths
            for start in range(len(tokens) - length + 1)
            for kind, term in phrases.get(
                tuple(map(str.lower, tokens[start : start + length])), ()
            )
        ]

    @cached_property
    def substring_hits(self):
        return [
            (*key, kind, term, term_ord, sentence.find(term))
            for *key, sentence in self.split_sentences
            for term in filter(sentence.__contains__, self.terms)
            for kind, term_ord in self.terms[term].items()
        ]

    @cached_property
    def search_stored_index(self):
        return [
            (term, *key, offsets[0], len(offsets))
            for term in {row[2] for row in self.append_terms if row[3] is not None}
            for *key, sentence in self.split_sentences
            if (offsets := text.find_substring_offsets(term, sentence))
        ]

    @cached_property
    def match_misspelt_terms(self):
        occurrences = group_by_key(
            (row[4].lower(), row) for row in self.tokenize_sentences
        )
        return [
            (
                kind,
                term,
                spelling,
                distance,
                len(locations),
                count_paths(locations),
                spelling in self.terms,
            )
            for kind, term in self.kinds_and_terms
            if text.tokens(term) == [term] and len(term) >= 5
            for spelling, locations in occurrences.items()
            if abs(len(term) - len(spelling)) <= 2
            if 1
            <= (distance := text.edit_distance(term, spelling))
            <= 1 + (len(term) >= 9)
        ]

    @cached_property
    def mine_abstracts_and_articles(self):
        sources = [
            (row[2:5], (row[0], self.journal[row[0]], self.year[row[0]], None))
            for row in self.find_triples
        ]
        for row in {
            row["citation_id"]: row for row in self.table("citation_abstracts")
        }.values():
            if triple := text.select_triple_terms(row["abstract"] or "", self.terms):
                sentences = [
                    text.tokens(sentence)
                    for sentence in text.sentences(text.ascii_only(row["abstract"]))
                ]
                tagged = [
                    " ".join(f"{t}/{self.tag(t)[0]}" for t in sentences[i])
                    for _, i in triple.values()
                ]
                source = (
                    None,
                    row["journal"],
                    row["pub_year"],
                    (row["citation_id"], *tagged),
                )
                sources.append((tuple(term for term, _ in triple.values()), source))
        rows = []
        for terms, group in group_by_key(sources).items():
            paths, journals, years, citations = (
                set(values) - {None} for values in zip(*group)
            )
            counts = len(citations), len(paths), len(journals)
            rows.append(
                (
                    *terms,
                    *counts,
                    min(years, default=None),
                    *min(citations, default=[None] * 4),
                )
            )
        return rows

    @cached_property
    def matching_mode_audit(self):
        exact = group_by_key((row[3:5], row[:3]) for row in self.match_terms)
        substring = group_by_key((row[3:5], row[:3]) for row in self.substring_hits)
        phrase = group_by_key((row[4:6], row[:3]) for row in self.match_phrases)
        matches = {
            key: (set(exact[key]), set(substring[key]), set(phrase[key]))
            for key in {*substring, *phrase}
        }
        return [
            (*key, len(t), len(s), len(p), len(s - p), len(p - s))
            for key, (t, s, p) in matches.items()
        ]

    def winning(self, vocabulary):
        terms = text.index_term_positions(vocabulary)
        triples = {
            row[:2]: text.select_triple_terms(row[2], terms)
            for row in self.ingest_articles
        }
        return {key: triple for key, triple in triples.items() if triple}

    @cached_property
    def thesaurus_winners(self):
        return self.winning(self.build_vocabulary)

    @cached_property
    def extended_winners(self):
        return self.winning(self.expand_vocabulary)

    @cached_property
    def find_triples(self):
        return [
            (
                *key,
                *(triple[kind][0] for kind in KINDS),
                *(triple[kind][1] for kind in KINDS),
            )
            for key, triple in self.thesaurus_winners.items()
        ]

    @cached_property
    def find_phrase_triples(self):
        spans = group_by_key(
            (row[:3], (row[3], row[3] + row[6], row[4])) for row in self.match_phrases
        )
        candidates = group_by_key(
            ((path, para_idx, kind), (sent_idx, self.terms[term][kind], term))
            for path, para_idx, sent_idx, start, kind, term, length in self.match_phrases
            if not text.is_nested_span(
                (start, start + length, kind), spans[path, para_idx, sent_idx]
            )
        )
        complete_keys = {
            key[:2]
            for key in candidates
            if all((*key[:2], kind) in candidates for kind in KINDS)
        }
        triples = {
            key: [max(candidates[(*key, kind)]) for kind in KINDS]
            for key in complete_keys
        }
        return [
            (*key, *(m[2] for m in matches), *(m[0] for m in matches))
            for key, matches in triples.items()
        ]

    def evidence(self, *sentence_key):
        return " ".join(
            f"{token}/{self.tag(token)[0]}"
            for token in self.sentence_tokens[sentence_key]
        )

    @cached_property
    def triple_evidence(self):
        sentences = {row[:3]: row[3] for row in self.split_sentences}
        return [
            (
                *key,
                kind,
                term,
                sent_idx,
                sentences[(*key, sent_idx)],
                self.evidence(*key, sent_idx),
            )
            for key, triple in self.thesaurus_winners.items()
            for kind, (term, sent_idx) in triple.items()
        ]

    @cached_property
    def triple_report(self):
        return [
            (
                path,
                para_idx,
                f"{path} contains \n: \tchemical:{chemical}\n\tprotein:{protein}\n\tdisease:{disease}",
            )
            for path, para_idx, chemical, protein, disease, *_ in self.find_triples
        ]

    @cached_property
    def mine_with_stored_model(self):
        return [
            (
                *key,
                *(triple[kind][0] for kind in KINDS),
                *(self.evidence(*key, triple[kind][1]) for kind in KINDS),
            )
            for key, triple in self.extended_winners.items()
        ]

    @cached_property
    def mine_with_abbreviations(self):
        abbrevs = "Fig. Figs. al. e.g. i.e. vs. Dr.".split()
        terms = text.index_term_positions(self.expand_vocabulary)
        rows = []
        for path, para_idx, paragraph, *_ in self.ingest_articles:
            if triple := text.select_triple_terms(paragraph, terms, abbrevs):
                sentences = [
                    text.tokens(sentence)
                    for sentence in text.sentences(text.ascii_only(paragraph), abbrevs)
                ]
                tagged = [
                    " ".join(f"{word}/{self.tag(word)[0]}" for word in sentences[i])
                    for _, i in triple.values()
                ]
                rows.append(
                    (path, para_idx, *(term for term, _ in triple.values()), *tagged)
                )
        return rows

    @cached_property
    def mine_sampled_articles(self):
        sampled_paths = {path for path, _ in self.sample_articles}
        return [
            row[:5] for row in self.mine_with_stored_model if row[0] in sampled_paths
        ]

    @cached_property
    def vocabulary_change_impact(self):
        baseline = {row[:2]: row[2:5] for row in self.find_triples}
        return [
            (
                *row[:2],
                "changed" if row[:2] in baseline else "added",
                *baseline.get(row[:2], [None] * 3),
                *row[2:5],
            )
            for row in self.mine_with_stored_model
            if baseline.get(row[:2]) != row[2:5]
        ]

    def count_journals(self, locations):
        return len({self.journal[location[0]] for location in locations} - {None})

    @cached_property
    def triple_knowledge_base(self):
        rows = []
        for terms, locations in group_by_key(
            (row[2:5], row[:2]) for row in self.find_triples
        ).items():
            years = {self.year[path] for path, _ in locations} - {None}
            support = (
                len(locations),
                count_paths(locations),
                self.count_journals(locations),
            )
            rows.append(
                (
                    *terms,
                    *support,
                    min(years, default=None),
                    max(years, default=None),
                    *min(locations),
                )
            )
        return rows

    @cached_property
    def all_term_triples(self):
        support = group_by_key(
            (terms, key)
            for key, nodes in self.nodes_by(2).items()
            for terms in triple_combinations(nodes)
        )
        sentence_counts = Counter(
            terms
            for nodes in self.nodes_by(3).values()
            for terms in triple_combinations(nodes)
        )
        return [
            (*terms, len(keys), count_paths(keys), sentence_counts[terms])
            for terms, keys in support.items()
        ]

    @cached_property
    def articles_with_all(self):
        return Counter({row[:3]: row[4] for row in self.all_term_triples})

    @cached_property
    def term_frequencies(self):
        locations_by_node = {
            node: self.places.get(node, []) for node in self.kinds_and_terms
        }
        return [
            (
                *node,
                len(locs),
                len({loc[:2] for loc in locs}),
                count_paths(locs),
                self.count_journals(locs),
            )
            for node, locs in locations_by_node.items()
        ]

    @cached_property
    def top_chemicals_per_disease(self):
        rows = []
        for disease, triples in group_by_key(
            (row[4], row) for row in self.find_triples
        ).items():
            candidates = []
            for chemical, group in sorted(
                group_by_key((row[2], row) for row in triples).items()
            ):
                proteins = Counter(sorted(row[3] for row in group))
                candidates.append(
                    (
                        chemical,
                        count_paths(group),
                        len(group),
                        len(proteins),
                        proteins.most_common(1)[0][0],
                    )
                )
            candidates.sort(key=lambda candidate: (-candidate[1], -candidate[2]))
            rows += [
                (disease, rank, *candidate)
                for rank, candidate in enumerate(candidates[:10], 1)
            ]
        return rows

    @cached_property
    def disease_branch_rollup(self):
        terms_by_branch = group_by_key(
            (".".join(tree_number.split(".")[: depth + 1]), name.lower())
            for _, name, tree_numbers in self.read_descriptors
            if name and classify_tree_numbers(tree_numbers) == "disease"
            for tree_number in tree_numbers
            if tree_number[0] == "C"
            for depth in range(tree_number.count(".") + 1)
        )
        chemicals_by_disease = group_by_key(
            (row[4], row[2]) for row in self.find_triples
        )
        rows = []
        for branch, terms in terms_by_branch.items():
            locations = [
                location
                for term in set(terms)
                for location in self.places.get(("disease", term), ())
            ]
            chemicals = [
                chemical
                for term in set(terms)
                for chemical in chemicals_by_disease[term]
            ]
            counts = (
                len(set(terms)),
                count_paths(locations),
                len(chemicals),
                len(set(chemicals)),
            )
            rows.append((branch, branch.count(".") + 1, *counts))
        return rows

    @cached_property
    def term_trends(self):
        articles_per_year = Counter(self.year.values())
        rows = []
        for node, locations in self.places.items():
            years = Counter(
                self.year[path]
                for path in {loc[0] for loc in locations}
                if self.year[path] is not None
            )
            for year, count in years.items():
                running_total = sum(
                    other_count
                    for other_year, other_count in years.items()
                    if other_year <= year
                )
                rows.append(
                    (
                        *node,
                        year,
                        count,
                        count / articles_per_year[year],
                        years[year - 1],
                        running_total,
                    )
                )
        return rows

    @cached_property
    def journal_yield(self):
        failures = Counter(row[1] for row in self.article_failures)
        paragraphs = Counter(self.journal[row[0]] for row in self.ingest_articles)
        triples_by_journal = group_by_key(
            (self.journal[row[0]], row[2:5]) for row in self.find_triples
        )
        journal_counts = Counter(
            terms for group in triples_by_journal.values() for terms in set(group)
        )
        rows = []
        for journal, articles in Counter(self.journal.values()).items():
            group = triples_by_journal[journal]
            exclusive = sum(journal_counts[terms] == 1 for terms in set(group))
            rows.append(
                (
                    journal,
                    articles,
                    failures[journal],
                    paragraphs[journal],
                    len(group),
                    len(set(group)),
                    exclusive,
                )
            )
        return rows

    @cached_property
    def relation_verbs(self):
        relations = set()
        for key, tokens in self.sentence_tokens.items():
            for left, right in itertools.pairwise(
                i for i, token in enumerate(tokens) if token in self.terms
            ):
                verbs = [
                    token.lower()
                    for token in tokens[left + 1 : right]
                    if self.tag(token)[0].startswith("VB")
                ]
                kinds = self.terms[tokens[left]], self.terms[tokens[right]]
                for left_kind, right_kind, verb in itertools.product(*kinds, verbs):
                    if left_kind != right_kind:
                        relations.add(
                            (
                                (
                                    left_kind,
                                    tokens[left],
                                    verb,
                                    right_kind,
                                    tokens[right],
                                ),
                                key,
                            )
                        )
        return [
            (*relation, len(keys), count_paths(keys))
            for relation, keys in group_by_key(relations).items()
        ]

    @cached_property
    def term_concordance(self):
        rows = []
        for node, locations in self.places.items():
            for ordinal, location in enumerate(sorted(locations), 1):
                tokens = self.sentence_tokens[location[:3]]
                i = location[3]
                rows.append(
                    (
                        *node,
                        ordinal,
                        *location,
                        " ".join(tokens[:i][-5:]),
                        " ".join(tokens[i + 1 :][:5]),
                    )
                )
        return rows

    @cached_property
    def profiles(self):
        """Return term frequencies per article as {path: {term: count}}."""
        terms_by_path = group_by_key(
            (row[0], row[4]) for row in self.tokenize_sentences if row[4] in self.terms
        )
        return {path: Counter(terms) for path, terms in terms_by_path.items()}

    @cached_property
    def article_key_terms(self):
        doc_freq = Counter(term for counts in self.profiles.values() for term in counts)
        rows = []
        for path, counts in self.profiles.items():
            scored = [
                (term, tf, tf * math.log(len(self.year) / doc_freq[term]))
                for term, tf in counts.items()
            ]
            scored.sort(key=lambda entry: (-round(entry[2], 9), entry[0]))
            rows += [(path, rank, *entry) for rank, entry in enumerate(scored[:5], 1)]
        return rows

    @cached_property
    def term_abbreviations(self):
        definitions = []
        for (key, end), matches in group_by_key(
            ((row[:3], row[3] + row[6]), row) for row in self.match_phrases
        ).items():
            if abbrev_match := re.fullmatch(
                r"\( ([A-Z]{2,}) \)", " ".join(self.sentence_tokens[key][end : end + 3])
            ):
                max_length = max(row[6] for row in matches)
                definitions += [
                    ((*row[4:6], abbrev_match[1]), key)
                    for row in matches
                    if row[6] == max_length
                ]
        expansions = group_by_key(
            (abbrev, term) for (_, term, abbrev), _ in definitions
        )
        return [
            (*key, len(locations), count_paths(locations), len(set(expansions[key[2]])))
            for key, locations in group_by_key(definitions).items()
        ]

    @cached_property
    def term_reach(self):
        sentences_by_node = group_by_key(
            (node, row[:3])
            for row in self.mentions
            for node in (row[4:], (row[4], None))
        )
        return {
            node: (
                len(set(keys)),
                count_paths(keys),
                len({t.lower() for key in keys for t in self.sentence_tokens[key]}),
            )
            for node, keys in sentences_by_node.items()
        }

    @cached_property
    def word_pair_counts(self):
        return Counter(
            " ".join(bigram).lower()
            for tokens in self.sentence_tokens.values()
            for bigram in itertools.pairwise(tokens)
            if all(len(token) >= 4 and token.isalpha() for token in bigram)
        )

    @cached_property
    def wiki_literature_overlap(self):
        def recency_key(revision):
            return (
                revision.revision_id is not None,
                revision.revision_id,
                revision.entry_id,
                revision.rev_idx,
            )

        pages = group_by_key(
            (revision.page_id, revision)
            for revision in self.revisions
            if revision.page_id is not None
        )
        triple_pages = group_by_key(
            (triple[1:], page_id)
            for page_id, revisions in pages.items()
            for triple in text.triples(
                re.split("\n\n+", max(revisions, key=recency_key).text), self.terms
            )
        )
        return [
            (*terms, len(ids), len(set(ids)), self.articles_with_all[terms])
            for terms, ids in triple_pages.items()
        ]
