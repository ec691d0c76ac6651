"""Quality checks for the approximate and ML jobs. Each check takes a job's rows and the brute-force results.

A check asserts the invariants that hold for any input and returns the job's quality metrics.
"""

import itertools
import math
from collections import Counter

import numpy as np

from tests.brute_force import text
from tests.brute_force.text import group_by_key
from tests.brute_force.vocabularies import classify_tree_numbers
from tests.compare import assert_same_rows


def _group_ranked_neighbours(rows):
    """Validate (item, rank, neighbour, similarity) rows and group them as {item: [(neighbour, similarity)]}."""
    by_item = group_by_key((row[0], row[1:]) for row in sorted(rows))
    for item, entries in by_item.items():
        ranks, neighbours, similarities = zip(*entries)
        assert ranks == tuple(range(1, len(entries) + 1))
        assert len({item, *neighbours}) == len(entries) + 1
        assert all(
            current <= previous + 1e-9
            for previous, current in zip(similarities, similarities[1:])
        )
    return {item: [entry[1:] for entry in entries] for item, entries in by_item.items()}


def nearest_words_approx(rows, expected):
    neighbours = _group_ranked_neighbours(rows)
    hits = 0
    assert set(neighbours) == set(expected.unit_vectors)
    for word, approximate in neighbours.items():
        exact = expected.nearest(word)
        assert len(approximate) == len(exact)
        for neighbour, cosine in approximate:
            assert math.isclose(
                cosine,
                expected.unit_vectors[word] @ expected.unit_vectors[neighbour],
                abs_tol=1e-6,
            )
            hits += cosine >= exact[-1][1] - 1e-5
    return hits / len(rows)


def related_articles_approx(rows, expected):
    profiles = {
        path: set(terms) for path, terms in expected.profiles.items() if len(terms) >= 3
    }
    index_by_path = {path: i for i, path in enumerate(profiles)}
    postings = group_by_key(
        (term, index_by_path[path])
        for path, terms in profiles.items()
        for term in terms
    )
    postings, sizes = {term: np.array(ids) for term, ids in postings.items()}, np.array(
        list(map(len, profiles.values()))
    )
    neighbours = _group_ranked_neighbours(rows)
    hits = 0
    n_relevant = 0
    assert set(neighbours) <= set(profiles)
    for path, terms in profiles.items():
        overlap = np.bincount(
            np.concatenate([postings[term] for term in terms]), minlength=len(profiles)
        )
        overlap[index_by_path[path]] = 0
        jaccard = overlap / (len(terms) + sizes - overlap)
        top_scores = np.sort(jaccard[jaccard >= 0.25])[-5:]
        n_relevant += len(top_scores)
        assert len(neighbours.get(path, [])) <= len(top_scores)
        for neighbour, similarity in neighbours.get(path, []):
            assert similarity == jaccard[index_by_path[neighbour]] >= 0.25
            hits += similarity >= top_scores[0]
    return hits / n_relevant


def term_reach_approx(rows, expected):
    assert_same_rows(
        [row[:3] for row in rows],
        [(*node, exact[0]) for node, exact in expected.term_reach.items()],
    )
    pairs = [
        pair for row in rows for pair in zip(row[3:], expected.term_reach[row[:2]][1:])
    ]
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(0.2 * exact, 5)
        for estimate, exact in pairs
    )
    return np.mean(
        [abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs]
    )


def frequent_word_pairs_approx(rows, expected, inverse_support=10_000):
    counts = expected.word_pair_counts
    threshold = counts.total() / inverse_support
    assert {phrase for phrase, count in counts.items() if count >= threshold} <= {
        row[0] for row in rows
    }
    for phrase, estimate, in_vocabulary in rows:
        assert counts[phrase] >= threshold / 2 >= counts[phrase] - estimate >= 0
        assert in_vocabulary == (phrase in expected.terms)
    return len(rows)


def train_word_vectors(rows, expected):
    """Return the mean cosine similarity among terms minus that between terms and other words."""
    assert_same_rows(
        [row[:2] for row in rows],
        [row[:2] for row in expected.corpus_word_counts if row[1] >= 5],
    )
    vectors = np.array([row[2] for row in rows])
    assert (
        vectors.shape[1] == 100
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    is_term = np.array([row[0] in expected.terms for row in rows])
    term_sum = vectors[is_term].sum(axis=0)
    count = is_term.sum()
    return (term_sum @ term_sum - count) / (count * count - count) - term_sum @ vectors[
        ~is_term
    ].mean(axis=0) / count


def context_counts(lines, min_count=5, window=5):
    """Return the counts of frequent words and their symmetric co-occurrence counts within `window` tokens."""
    counts = {
        word: count
        for word, count in Counter(itertools.chain(*lines)).items()
        if count >= min_count
    }
    pair_counts = Counter(
        pair
        for line in lines
        for offset in range(1, window + 1)
        for pair in zip(line, line[offset:])
    )
    forward_counts = Counter(
        {
            pair: count
            for pair, count in pair_counts.items()
            if counts.keys() >= set(pair)
        }
    )
    return counts, forward_counts + Counter(
        {pair[::-1]: count for pair, count in forward_counts.items()}
    )


def factorize_word_contexts(rows, expected):
    """Return the `train_word_vectors` metric and the fraction of terms whose nearest neighbour is also a term."""
    counts, cooccurrences = context_counts(
        [line.split(" ") for line, _ in expected.build_corpus]
    )
    by_word = group_by_key((word, count) for (word, _), count in cooccurrences.items())
    totals = [
        (word, count, sum(by_word[word]), len(by_word[word]))
        for word, count in counts.items()
    ]
    assert_same_rows([row[:4] for row in rows], totals)
    vectors = np.array([row[4] for row in rows])
    is_term = np.array([row[0] in expected.terms for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors[is_term] @ vectors.T
    cosines[np.arange(len(cosines)), np.flatnonzero(is_term)] = -1
    return (
        train_word_vectors([(*row[:2], row[4]) for row in rows], expected),
        is_term[cosines.argmax(axis=1)].mean(),
    )


def term_units(expected):
    """Return each paragraph's lowercased tokens, merging each leftmost-longest term match into a single unit."""
    match_lengths = group_by_key((row[:4], row[6]) for row in expected.match_phrases)
    units = []
    for key, tokens in expected.sentence_tokens.items():
        pos = 0
        while pos < len(tokens):
            length = max(match_lengths.get((*key, pos), [1]))
            units.append((key[:2], " ".join(tokens[pos : pos + length]).lower()))
            pos += length
    return list(group_by_key(units).values())


def learn_phrase_synonyms(rows, expected):
    """Return the fraction of learned synonyms that are vocabulary terms."""
    counts = Counter(unit for paragraph in term_units(expected) for unit in paragraph)
    terms = {" ".join(text.tokens(term)) for term in expected.terms}
    synonyms = _group_ranked_neighbours([(*row[:2], *row[3:]) for row in rows])
    assert set(synonyms) == {term for term in terms if counts[term] >= 5} and len(
        rows
    ) == 3 * len(synonyms)
    assert all(row[2] == counts[row[0]] and counts[row[3]] >= 5 for row in rows)
    return np.mean([row[3] in terms for row in rows])


def cluster_word_vectors(rows, expected):
    """Return the cluster count, the fraction of words assigned to their nearest centroid, and the relative inertia.

    Inertia (the within-cluster sum of squares) is relative to a single-cluster baseline.
    """
    assert_same_rows(
        [row[::3] for row in rows],
        [(word, word in expected.terms) for word in expected.unit_vectors],
    )
    points = np.array([expected.unit_vectors[row[0]] for row in rows])
    clusters = np.array([row[1] for row in rows])
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroid_distances = np.array(
        [
            ((points - points[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in cluster_ids
        ]
    )
    distances = centroid_distances[assignments, np.arange(len(rows))]
    assert np.allclose([row[2] for row in rows], distances, atol=1e-9)
    nearest_fraction = np.mean(distances <= centroid_distances.min(axis=0) + 1e-9)
    return (
        len(cluster_ids),
        nearest_fraction,
        distances.sum() / ((points - points.mean(axis=0)) ** 2).sum(),
    )


def classify_word_kinds(rows, expected):
    kinds = group_by_key(
        (name.lower(), classify_tree_numbers(numbers) or "other")
        for _, name, numbers in expected.read_descriptors
        if name
    )
    labels = [
        (word, kinds[word][0] if len(set(kinds[word])) == 1 else None)
        for word in expected.unit_vectors
    ]
    assert_same_rows([row[:2] for row in rows], labels)
    assert all(row[2] in (*text.KINDS, "other") and 0 <= row[3] <= 1 for row in rows)
    return np.mean([row[1] == row[2] for row in rows if row[1]])


def predict_future_links(rows, expected):
    """Return the ROC AUC: the probability that a pair linked later scores higher than an unlinked pair."""
    assert_same_rows([row[:4] for row in rows], expected.future_links)
    assert all(0 <= row[4] <= 1 for row in rows)
    positives, negatives = (
        np.sort([row[4] for row in rows if row[3] == label]) for label in (True, False)
    )
    rank_sum = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return rank_sum / max(1, 2 * len(positives) * len(negatives))


def _check_held_out(rows, expected, column):
    sentences = expected.usable_sentences(column)
    expected_rows = [
        (row["sentence_id"], pos, *pair)
        for row in sentences
        if row["fold"] == "test"
        for pos, pair in enumerate(zip(row["tokens"], row[column]))
    ]
    assert_same_rows([row[:4] for row in rows], expected_rows)
    return {
        label for row in sentences if row["fold"] == "train" for label in row[column]
    }


def train_pos_tagger(rows, expected):
    assert {row[4] for row in rows} <= _check_held_out(rows, expected, "pos_tags")
    return np.mean([row[3] == row[4] for row in rows])


def mentions(rows, column):
    spans = []
    for row in sorted(rows):
        if row[column].startswith("B-"):
            spans.append([row[0], row[column][2:], row[1], row[1]])
        elif spans and spans[-1][:3] == [
            row[0],
            row[column].removeprefix("I-"),
            row[1] - 1,
        ]:
            spans[-1][2] = row[1]
    return set(map(tuple, spans))


def train_entity_tagger(rows, expected):
    """Return the entity-level F1 score, counting exact span matches only."""
    assert {row[4] for row in rows} <= {
        "O",
        *_check_held_out(rows, expected, "entity_labels"),
    }
    gold = mentions(rows, 3)
    predicted = mentions(rows, 4)
    assert sum(end - start + 1 for _, _, end, start in predicted) == sum(
        row[4] != "O" for row in rows
    )
    return 2 * len(gold & predicted) / (len(gold) + len(predicted))


def discover_new_terms(rows, expected):
    """Return the recall of frequent terms and the fraction of mentions that match a known term."""
    known_terms = {
        (kind, " ".join(text.tokens(term))) for kind, term in expected.kinds_and_terms
    }
    assert all(
        row[4] == (row[:2] in known_terms) and row[2] >= row[3] >= 1 for row in rows
    )
    frequent_terms = {row[:2] for row in expected.term_frequencies if row[2] >= 5}
    recall = len(frequent_terms & {row[:2] for row in rows}) / len(frequent_terms)
    return recall, sum(row[2] for row in rows if row[4]) / sum(row[2] for row in rows)


def tag_evidence_in_context(rows, expected):
    """Return the fraction of known tokens given one of their training tags, and the accuracy on context-dependent ones.

    A token is context-dependent if, after a given previous token, it always has the same non-majority tag in training.
    """
    assert_same_rows(
        [row[:5] for row in rows], [row[:5] for row in expected.triple_evidence]
    )
    train_rows = [
        row for row in expected.usable_sentences("pos_tags") if row["fold"] == "train"
    ]
    steps = [
        step
        for row in train_rows
        for step in zip([None, *row["tokens"]], row["tokens"], row["pos_tags"])
    ]
    tag_counts = {
        token: Counter(tags)
        for token, tags in group_by_key(step[1:] for step in steps).items()
    }
    bigram_tags = {
        bigram: tags[0]
        for bigram, tags in group_by_key(
            (step[:2], step[2]) for step in steps if step[0]
        ).items()
        if len(tags) >= 3
        and len(set(tags)) == 1
        and tag_counts[bigram[1]][tags[0]] < max(tag_counts[bigram[1]].values())
    }
    for row in rows:
        assert row[5] == expected.sentence_tokens[(*row[:2], row[4])] and len(
            row[6]
        ) == len(row[5])
    tagged = [step for row in rows for step in zip([None, *row[5]], row[5], row[6])]
    is_seen_tag = [
        tag in tag_counts[token] for _, token, tag in tagged if token in tag_counts
    ]
    return np.mean(is_seen_tag), np.mean(
        [step[2] == bigram_tags[step[:2]] for step in tagged if step[:2] in bigram_tags]
        or [1]
    )


def label_wiki_entities(rows, expected):
    """Return the entity-level F1 score on the held-out pages."""
    held_out = {
        rev.entry_id: rev.page_id is not None and rev.page_id % 5 == 0
        for rev in expected.revisions
    }
    gold = [
        (*key, pos, token, held_out[key[0]], label)
        for key, tokens in expected.chains.items()
        for pos, (token, label) in enumerate(zip(tokens, expected.term_labels(tokens)))
    ]
    assert sorted(row[:6] for row in rows) == sorted(gold)
    held_out_rows = [(row[:2], *row[2:]) for row in rows if row[4]]
    gold = mentions(held_out_rows, 4)
    predicted = mentions(held_out_rows, 5)
    return 2 * len(gold & predicted) / (len(gold) + len(predicted))
