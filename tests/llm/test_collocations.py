import random
import re
from collections import Counter

import pytest

from litlode.llm import jobs, phrase_graph
from litlode.llm.collocations import (
    TOP_COLLOCATIONS_SQL,
    score_collocations,
    get_top_collocations,
)
from litlode.llm.phrase_graph import PhraseGraph, build_phrase_graph
from tests.compare import assert_same_rows, rows_of
from tests.files import sample_folder
from tests.llm.rows import EDGE_CASE_TEXTS, prose
from tests.test_sql import run_sql

PASSAGE = [f"w{i}" for i in range(40)]


def table(spark, rows):
    conflicting_columns = [
        f"'unrelated' AS {name}"
        for name in ("scope", "phrase", "uses", "size", "bucket")
    ]
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", *conflicting_columns
    )


def count_all_ngrams(rows, max_n):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            spans = [
                (start, start + size)
                for start in range(len(words))
                for size in range(max_n + 1)
            ]
            scope = "und" if lang is None else lang
            counts.update(
                (scope, *words[start:stop])
                for start, stop in spans
                if stop <= len(words)
            )
    return counts


def filter_frequent_ngrams(counts, min_count):
    return [
        (scope, len(words), " ".join(words), count)
        for (scope, *words), count in counts.items()
        if count >= min_count
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    symbols = [*"aAbcÉé", *" " * 6, "\t", "\xa0", ".", "\v", " New York "]
    random_texts = ["".join(rng.choices(symbols, k=300)) for _ in range(60)]
    texts = [*random_texts, *EDGE_CASE_TEXTS * 3, "la " * 500, prose(0, 20_000)]
    mixed_lang_rows = [
        (rng.choice(["en", None, "und", "", "a b\n+%é"]), text) for text in texts
    ]
    return mixed_lang_rows + [
        ("en", f"Start {i}. {' '.join(PASSAGE)}") for i in range(5)
    ]


@pytest.fixture(scope="module")
def graph(spark, rows):
    return build_phrase_graph(table(spark, rows), min_count=3)


def test_graph_ngram_counts_match_brute_force(rows, graph):
    assert_same_rows(
        graph.counts().drop("path_words"),
        filter_frequent_ngrams(count_all_ngrams(rows, 4), 3),
    )


@pytest.mark.parametrize("longest, min_count", [(2, 1), (5, 2)])
def test_counts_are_exact_across_ngram_sizes_with_multistage_aggregation(
    spark, rows, monkeypatch, longest, min_count
):
    monkeypatch.setattr(phrase_graph, "_MOST_PARCELS", 7)
    monkeypatch.setattr(phrase_graph, "_UNSUMMED_GRAMS", 10)
    graph = build_phrase_graph(
        table(spark, rows[:70]), longest, min_count, bucket_bytes=2000
    )
    assert_same_rows(
        graph.counts().drop("path_words"),
        filter_frequent_ngrams(count_all_ngrams(rows[:70], longest), min_count),
    )


def test_non_branching_passage_compacts_to_single_path(graph):
    assert rows_of(graph.paths.filter("array_contains(words, 'w7')")) == [
        ("en", PASSAGE, 5)
    ]
    endpoints_df = graph.nodes.filter("size = 3 AND phrase RLIKE '^w[0-9]'").select(
        "phrase"
    )
    assert_same_rows(endpoints_df, [("w0 w1 w2",), ("w37 w38 w39",)])


def test_ranked_collocations_match_brute_force(rows, graph, nothing_is_small):
    counts = count_all_ngrams(rows, 4)
    scored_by_scope = {}
    candidates = [row for row in filter_frequent_ngrams(counts, 3) if row[1] > 1]
    for scope, size, phrase, count in candidates:
        containing_ngrams = (
            row
            for row in candidates
            if row[0] == scope and row[1] > size and f" {phrase} " in f" {row[2]} "
        )
        if all(100 * row[3] < 80 * count for row in containing_ngrams):
            words = phrase.split(" ")
            splits = [
                (i, counts[scope, *words[:i]], counts[scope, *words[i:]])
                for i in range(1, size)
            ]
            weakest_split = min(
                (
                    2_000_000 * count // (prefix_count + suffix_count),
                    i,
                    prefix_count,
                    suffix_count,
                )
                for i, prefix_count, suffix_count in splits
            )
            scored_by_scope.setdefault(scope, []).append(
                (scope, phrase, count, *weakest_split, counts[scope,])
            )
    expected = [
        (*row, rank)
        for scope_rows in scored_by_scope.values()
        for rank, row in enumerate(
            sorted(scope_rows, key=lambda row: (-row[3], -row[2], row[1].encode()))[
                :50
            ],
            1,
        )
    ]
    assert_same_rows(
        get_top_collocations(score_collocations(graph), 50).drop("path_words"), expected
    )


def test_scores_do_not_overflow_int64(spark):
    phrase_count = 2**62 - 1
    prefix_count = 2**63 - 1
    suffix_count = 2**63 - 3
    paths_df = spark.createDataFrame(
        [("en", ["a", "b"], phrase_count)],
        "scope string, words array<string>, uses bigint",
    )
    nodes = [
        ("en", 1, "a", prefix_count),
        ("en", 1, "b", suffix_count),
        ("en", 0, "", prefix_count),
    ]
    graph = PhraseGraph(
        paths_df,
        spark.createDataFrame(
            nodes, "scope string, size int, phrase string, uses bigint"
        ),
        2,
    )
    assert score_collocations(graph).first().score == 2_000_000 * phrase_count // (
        prefix_count + suffix_count
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .. ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert (
        get_top_collocations(
            score_collocations(build_phrase_graph(table(spark, rows)))
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark):
    expected = run_sql(TOP_COLLOCATIONS_SQL, sample_folder(), "documents")
    assert expected
    assert_same_rows(jobs.phrase_collocations(spark, sample_folder()), expected)
