"""Brute-force reference implementations of the thesaurus, vocabulary and synonym jobs."""

import json
import math
import unicodedata
from collections import Counter
from functools import cached_property

import numpy as np

from tests.brute_force.articles import inner_text, parse
from tests.brute_force.text import KINDS, group_by_key, index_term_positions


def classify_tree_numbers(tree_numbers):
    number = next((number for number in tree_numbers if number[0] in "CD"), None)
    return number and (
        "disease"
        if number[0] == "C"
        else "protein" if number[:3] == "D12" else "chemical"
    )


def add_term_ordinals(entries):
    """Insert each entry's zero-based ordinal within its kind as the second field."""
    counts, rows = Counter(), []
    for kind, *rest in entries:
        rows.append((kind, counts[kind], *rest))
        counts[kind] += 1
    return rows


def is_lowercase_word(word):
    return {unicodedata.category(char) for char in word} == {"Ll"}


class VocabularyJobs:
    @cached_property
    def descriptors(self):
        rows = []
        for record in sorted(
            self.table("descriptor_records"), key=lambda record: record["record_no"]
        ):
            root = parse(record["record_xml"])
            if root is not None and root.tag == "DescriptorRecord":
                numbers = [
                    number.text
                    for number in root.findall("./TreeNumberList/TreeNumber")
                    if number.text
                ]
                rows.append(
                    (
                        record["record_no"],
                        inner_text(root.find("./DescriptorName/String")) or None,
                        numbers,
                    )
                )
        return rows

    @cached_property
    def read_descriptors(self):
        return [(i, *descriptor[1:]) for i, descriptor in enumerate(self.descriptors)]

    @cached_property
    def classify_descriptors(self):
        return [
            (*row, classify_tree_numbers(row[2]))
            for row in self.descriptors
            if row[1] and classify_tree_numbers(row[2])
        ]

    @cached_property
    def build_vocabulary(self):
        return add_term_ordinals(
            (kind, name.lower()) for _, name, _, kind in self.classify_descriptors
        )

    @cached_property
    def terms(self):
        return index_term_positions(self.build_vocabulary)

    @cached_property
    def kinds_and_terms(self):
        return [(kind, term) for term, kinds in self.terms.items() for kind in kinds]

    @cached_property
    def valid_additions(self):
        deduplicated = {
            row["addition_id"]: row for row in self.table("term_additions")
        }.values()
        valid = [
            {**row, "term": row["term"].lower()}
            for row in deduplicated
            if row["kind"] in KINDS and row["term"]
        ]
        return sorted(
            valid,
            key=lambda row: (
                row["added_at"] is None,
                row["added_at"],
                row["addition_id"],
            ),
        )

    @cached_property
    def append_terms(self):
        existing = [(kind, term, None) for kind, _, term in self.build_vocabulary]
        return add_term_ordinals(
            existing
            + [
                (row["kind"], row["term"], row["addition_id"])
                for row in self.valid_additions
            ]
        )

    @cached_property
    def read_vocabulary_files(self):
        rows = []
        for file in self.table("vocabulary_files"):
            try:
                by_kind = {
                    kind: json.loads(file["content"])[kind + "s"] for kind in KINDS
                }
            except (TypeError, ValueError, KeyError):
                continue
            if all(
                isinstance(terms, list) and set(map(type, terms)) <= {str}
                for terms in by_kind.values()
            ):
                rows += [
                    (file["file_name"], kind, i, t.lower())
                    for kind in KINDS
                    for i, t in enumerate(by_kind[kind])
                ]
        return rows

    @cached_property
    def vocabulary_conflicts(self):
        entries = [row[:3] for row in self.append_terms] + [
            row[1:] for row in self.read_vocabulary_files
        ]
        return [
            (
                term,
                *map(kinds.count, KINDS),
                ",".join(sorted(self.terms.get(term, ()))) or None,
            )
            for term, kinds in group_by_key(
                (term, kind) for kind, _, term in entries
            ).items()
            if term and len(set(kinds)) > 1
        ]

    @cached_property
    def unit_vectors(self):
        valid_vectors = {
            row["word"]: np.array(row["vector"])
            for row in self.table("word_vectors")
            if len(row["vector"]) == 100
            and all(
                value is not None and math.isfinite(value) for value in row["vector"]
            )
            and any(row["vector"])
        }
        return {
            word: valid_vectors[word] / np.linalg.norm(valid_vectors[word])
            for word in sorted(valid_vectors)
        }

    @cached_property
    def vector_matrix(self):
        return list(self.unit_vectors), np.array(list(self.unit_vectors.values()))

    def nearest(self, word, k=3):
        words, matrix = self.vector_matrix
        cosines = matrix @ self.unit_vectors[word]
        top_indices = np.argsort(-cosines.round(9), kind="stable")[: k + 1]
        return [(words[i], float(cosines[i])) for i in top_indices if words[i] != word][
            :k
        ]

    def is_embeddable(self, term):
        return " " not in term and term in self.unit_vectors

    @cached_property
    def nearest_terms(self):
        return [
            (kind, term, rank, *neighbour)
            for kind, term in self.kinds_and_terms
            if self.is_embeddable(term)
            for rank, neighbour in enumerate(self.nearest(term), 1)
        ]

    @property
    def nearest_terms_pruned(self):
        return self.nearest_terms

    @cached_property
    def embeddable_terms(self):
        vectors = {row["word"]: row["vector"] for row in self.table("word_vectors")}
        return [
            (kind, term, vectors[term])
            for kind, term in self.kinds_and_terms
            if self.is_embeddable(term)
        ]

    @cached_property
    def filter_synonyms(self):
        return [
            row
            for row in self.nearest_terms
            if row[4] < 0.15 and is_lowercase_word(row[3])
        ]

    @cached_property
    def model_coverage(self):
        words = {row["word"] for row in self.table("word_vectors")}
        case_variants = Counter(word.lower() for word in self.unit_vectors)
        rows = []
        for kind, term in self.kinds_and_terms:
            checks = {
                "has_space": " " in term,
                "embeddable": term in self.unit_vectors,
                "bad_vector": term in words,
                "other_case": term in case_variants,
                "unknown": True,
            }
            rows.append(
                (
                    kind,
                    term,
                    next(status for status, matched in checks.items() if matched),
                    case_variants[term],
                )
            )
        return rows

    def extended(self, similarity_filter, k=3):
        """Return the thesaurus entries, then (kind, term_ord, term, source_term, source_rank, cosine) per synonym."""
        synonym_sources = {}
        for kind, _, term in self.build_vocabulary:
            for rank, (word, cosine) in enumerate(
                self.nearest(term, k) if self.is_embeddable(term) else [], 1
            ):
                if similarity_filter(cosine) and is_lowercase_word(word):
                    synonym_sources.setdefault((kind, word), (term, rank, cosine))
        existing = [(kind, term) for kind, _, term in self.build_vocabulary]
        return add_term_ordinals(
            existing + [(*key, *source) for key, source in synonym_sources.items()]
        )

    @cached_property
    def expand_vocabulary(self):
        return [
            (*row[:3], len(row) > 3)
            for row in self.extended(lambda cosine: cosine < 0.15)
        ]

    @cached_property
    def expand_vocabulary_close(self):
        rows = self.extended(lambda cosine: cosine >= 0.15)
        return [
            (kind, term, term_ord, *source)
            for kind, term_ord, term, *source in rows
            if source
        ]

    @cached_property
    def synonym_closure(self):
        graph = {
            word: [
                other
                for other, cosine in self.nearest(word)
                if cosine >= 0.15 and is_lowercase_word(other)
            ]
            for word in self.unit_vectors
        }
        rows = []
        for kind in KINDS:
            visited = {}
            frontier = {
                term: term
                for term, kinds in self.terms.items()
                if kind in kinds and self.is_embeddable(term)
            }
            hops = 0
            while frontier:
                visited.update({word: (hops, seed) for word, seed in frontier.items()})
                candidates = group_by_key(
                    (dst, frontier[src])
                    for src in frontier
                    for dst in graph[src]
                    if dst not in visited
                )
                frontier, hops = {
                    word: min(seeds) for word, seeds in candidates.items()
                }, hops + 1
            rows += [(kind, word, *provenance) for word, provenance in visited.items()]
        return rows
