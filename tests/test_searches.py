"""Tests for exact searches that avoid all-pairs comparison: edit distance join, suffix index and angular bounds."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from litlode.functions.suffixes import sort_suffixes
from litlode.models.bounded_search import bounded_nearest_words
from litlode.operators.neighbours import nearest_words
from litlode.operators.spelling import edit_distance_join
from litlode.operators.suffix_index import SuffixIndex, write_suffix_index
from litlode.plans import text
from litlode.storage.workspace import Workspace
from tests.brute_force import ExpectedResults
from tests.brute_force.text import edit_distance, find_substring_offsets
from tests.compare import assert_same_rows, rows_of
from tests.odd_tables import DAY, make_article_xml, make_descriptor_xml, write_tables


def column(spark, name, values):
    return spark.createDataFrame(pa.table({name: pa.array(values, pa.string())}))


def test_edit_distance_join_finds_all_pairs_for_short_and_long_strings(
    spark, nothing_is_small
):
    rng = random.Random(0)

    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "b", "é", "🙂"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    max_edits_by_term = {
        "".join(rng.choices("abé🙂", k=length)): length % 4
        for length in [*range(24), 60]
    }
    spellings = sorted(
        {apply_random_edits(term) for term in max_edits_by_term for _ in range(25)}
    )
    pairs = [
        (term, spelling, edit_distance(term, spelling))
        for term in max_edits_by_term
        for spelling in spellings
    ]
    terms_df = spark.createDataFrame(
        [*max_edits_by_term.items()] * 2 + [(None, 1)], "term string, edits int"
    )
    actual = edit_distance_join(terms_df, column(spark, "spelling", [*spellings, None]))
    assert_same_rows(
        actual, [pair for pair in pairs if pair[2] <= max_edits_by_term[pair[0]]]
    )
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_longer_terms_allow_more_edits(spark, tmp_path):
    # The misspellings are deliberate.
    names = [
        "Gout",
        "Fever",
        "Fever",
        "Lever",
        "Ménière",
        "Dermatitis",
        "Heart Failure",
        "Asthma ",
    ]
    content = make_article_xml(
        "Gouts, FEVERS, fevre and fevers. Lever; mnire, mniere.",
        "dermatitsi heart-failure asthma",
    )
    data_dir = write_tables(
        tmp_path,
        article_files=[(path, None, DAY, content) for path in ("a.nxml", "b.nxml")],
        descriptor_records=[
            (i, make_descriptor_xml(name, ["C01"])) for i, name in enumerate(names)
        ],
    )
    expected = [
        ("disease", "fever", "fevers", 1, 4, 2, False),
        ("disease", "fever", "lever", 1, 2, 2, True),
        ("disease", "dermatitis", "dermatitsi", 2, 2, 2, False),
    ]
    assert_same_rows(text.match_misspelt_terms(spark, data_dir), expected)
    assert_same_rows(ExpectedResults(data_dir).match_misspelt_terms, expected)


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.text("ab\0é🙂", min_size=1), min_size=1),
    strategies.integers(1, 11),
)
def test_prefix_doubling_matches_naive_suffix_sort(texts, depth):
    result = sort_suffixes(pa.array(["skipped", *texts]).slice(1), depth)
    prefixes = [
        prefix
        for prefix, run_length in zip(
            result.heads.to_pylist(), np.diff(result.run_bounds)
        )
        for _ in range(run_length)
    ]
    expected = sorted(
        (string[pos : pos + depth], row, pos)
        for row, string in enumerate(texts)
        for pos in range(len(string))
    )
    assert list(zip(prefixes, result.texts, result.offsets)) == expected and len(
        set(prefixes)
    ) == len(result.heads)


@pytest.mark.parametrize("depth, searches", [(3, 40), (8, 900)])
def test_suffix_index_finds_all_substrings_without_crossing_sentence_boundaries(
    spark, tmp_path, nothing_is_small, depth, searches
):
    rng = random.Random(0)
    sentences = [
        "".join(rng.choices("aaaabb A%_\\é🙂", k=rng.randint(1, 40))) for _ in range(80)
    ] * 2 + ["a" * 500]
    sentences_df = spark.createDataFrame(
        list(enumerate([*sentences, "", None])), "number int, sentence string"
    )
    write_suffix_index(sentences_df, f"{tmp_path}/index", depth, key=["number"])

    full_text = "".join(sentences)
    terms = {
        full_text[pos : pos + rng.randint(1, 25)]
        for pos in rng.sample(range(2000), searches)
    } | {"a" * 100, "absent"}
    hits = [
        (term, i, find_substring_offsets(term, sentence))
        for term in terms
        for i, sentence in enumerate(sentences)
    ]
    actual = SuffixIndex(spark, f"{tmp_path}/index").search(
        column(spark, "term", [*terms, *terms, "", None])
    )
    assert_same_rows(
        actual,
        [(term, i, offsets[0], len(offsets)) for term, i, offsets in hits if offsets],
    )


def test_suffix_index_deduplicates_words_and_matches_spaces_exactly(spark, tmp_path):
    sentences = ["heart failure of the heart"] * 200 + [
        " ",
        "   ",
        " a  b ",
        "a",
        "é 🙂 é 🙂 é",
    ]
    sentences_df = spark.createDataFrame(
        list(enumerate(sentences)), "number int, sentence string"
    )
    write_suffix_index(sentences_df, f"{tmp_path}/index", key=["number"])
    index = SuffixIndex(spark, f"{tmp_path}/index")
    assert sum(len(row.offsets) for row in index.suffixes.collect()) < 100

    terms = [
        " ",
        "  ",
        "   ",
        " a",
        "a ",
        "a  b",
        " heart",
        "heart ",
        "rt failure of t",
        "the failure",
        "é 🙂 é",
        "a",
    ]
    hits = [
        (term, i, find_substring_offsets(term, sentence))
        for term in terms
        for i, sentence in enumerate(sentences)
    ]
    actual = index.search(column(spark, "term", terms))
    assert_same_rows(
        actual,
        [(term, i, offsets[0], len(offsets)) for term, i, offsets in hits if offsets],
    )


def test_empty_index_and_empty_query_return_no_rows(spark, tmp_path):
    write_suffix_index(
        column(spark, "sentence", []).selectExpr("1 AS number", "*"),
        f"{tmp_path}/i",
        key=["number"],
    )
    for terms in ([], ["a"]):
        assert (
            SuffixIndex(spark, f"{tmp_path}/i")
            .search(column(spark, "term", terms))
            .collect()
            == []
        )


def test_subsequent_search_reuses_index_and_scans_few_rows(spark, sample, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    assert_same_rows(
        text.search_stored_index(spark, sample.data_dir, workspace.folder),
        sample.search_stored_index,
    )
    index_path = workspace.latest("suffix_index")
    term = min(sample.search_stored_index)[0]
    actual = text.search_stored_index(spark, sample.data_dir, workspace.folder, [term])
    assert_same_rows(
        actual, [row for row in sample.search_stored_index if row[0] == term]
    )
    assert workspace.latest("suffix_index") == index_path

    index = SuffixIndex(spark, index_path)
    runs = index.runs_of(column(spark, "piece", [term[: index.depth]]))
    assert runs.collect()
    scan = (
        runs._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .collectLeaves()
        .head()
    )
    assert (
        0
        < scan.metrics().apply("numOutputRows").value()
        < 0.02 * index.suffixes.count()
    )


def test_angular_bounds_prune_most_pairs_of_clustered_model_without_changing_results(
    spark,
):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(40, 20)).repeat(50, axis=0) + 0.15 * rng.normal(
        size=(2000, 20)
    )
    vectors = np.vstack([clustered, clustered[:40] * 4, rng.normal(size=(20, 20))])
    data = {
        "word": [f"w{i}" for i in range(len(vectors))],
        "vector": list(vectors.astype(np.float32)),
    }
    words = spark.createDataFrame(pa.table(data))
    queries = words.filter("endswith(word, '7')")
    result = bounded_nearest_words(queries, words, k=3)
    assert_same_rows(
        result.neighbours, rows_of(nearest_words(queries, words, 3, near_ties=True))
    )
    search_stats = result.effort.first()
    assert search_stats.pairs == 206 * 2060 and search_stats.skipped_share > 0.8


@pytest.mark.parametrize(
    "rows, pairs",
    [([], 0), ([("a", [1.0, 0.0])], 0), ([("a", [1.0]), ("b", [-1.0])], 2)],
)
def test_angular_bounds_handle_model_with_fewer_than_k_words(spark, rows, pairs):
    words = spark.createDataFrame(rows, "word string, vector array<float>")
    assert bounded_nearest_words(words, words, k=3).neighbours.count() == pairs
