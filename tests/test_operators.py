"""Unit tests for operators: text rules on generated input, operator options and physical query plans."""

import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from litlode.functions.text import remove_non_ascii, sentences_of, tokens_of
from litlode.operators.cooccurrence import all_term_triples, term_links
from litlode.operators.graph import symmetrize_edges, connected_components, pagerank
from litlode.operators.joins import fits_in_bytes
from litlode.operators.ordering import running_totals
from litlode.operators.synonyms import SynonymRule
from litlode.plans import articles, mining, text, vocabulary
from litlode.plans.inputs import Inputs
from litlode.session import SEARCH_TILE_ROWS, TASK_INPUT_BYTES
from litlode.streaming.articles import DailyMentions
from tests import brute_force
from tests.brute_force import ExpectedResults
from tests.brute_force.graphs import build_adjacency, shortest_path_lengths
from tests.compare import assert_same_rows, rows_of
from tests.odd_tables import word_vectors, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_required_shuffles(plan):
    return len(re.findall(r"Exchange \w+partitioning.*ENSURE_REQUIREMENTS", plan))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aZ9-.!? \t\r\n\x0b\x1f_'é² ́𝐀", max_size=16), min_size=40, max_size=60
    )
)
def test_text_rules_match_character_by_character_reference(spark, texts):
    df = spark.createDataFrame(list(zip(texts)), "text string").coalesce(1)
    rules = (
        brute_force.text.ascii_only,
        brute_force.text.sentences,
        brute_force.text.tokens,
    )
    for row in df.select(
        "text", remove_non_ascii("text"), sentences_of("text"), tokens_of("text")
    ).collect():
        assert [row[1], row[2] or [], row[3]] == [rule(row.text) for rule in rules]


def test_listed_abbreviations_do_not_end_a_sentence(spark):
    sentences = sentences_of(
        lit("See Fig.  2 of Doe et al. today. It is vital. Yes"), ["Fig.", "al."]
    )
    assert spark.range(1).select(sentences).first()[0] == [
        "See Fig.  2 of Doe et al. today.",
        "It is vital.",
        "Yes",
    ]


def test_vocabulary_expansion_respects_k_threshold_and_keep_options(spark, odd):
    expanded = vocabulary.expand_vocabulary(
        spark, odd.data_dir, k=5, threshold=0.5, keep="above"
    )
    assert_same_rows(
        expanded,
        [
            (*row[:3], len(row) > 3)
            for row in odd.extended(lambda cosine: cosine >= 0.5, k=5)
        ],
    )
    with pytest.raises(ValueError, match="keep must be"):
        SynonymRule(keep="near")


def test_synonym_closure_on_large_model_searches_only_reachable_words(spark, tmp_path):
    vectors = [
        row for row in word_vectors(random.Random(0)) if not row[0].startswith("step")
    ]
    expected = ExpectedResults(write_tables(tmp_path, word_vectors=vectors))
    spark.conf.set(SEARCH_TILE_ROWS.key, 4)
    try:
        assert_same_rows(
            vocabulary.synonym_closure(spark, expected.data_dir),
            expected.synonym_closure,
        )
    finally:
        spark.conf.unset(SEARCH_TILE_ROWS.key)


def test_running_totals_accumulate_across_partitions_for_skewed_key(
    spark, nothing_is_small
):
    rows = [("hot" if i % 4 else f"g{i % 12}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, value bigint")
    expected = [
        (key, value, sum(v for k, v in rows if k == key and v >= value))
        for key, value in rows
    ]
    assert_same_rows(
        running_totals(df, {"total": col("value")}, [desc("value")], ["key"]), expected
    )


def test_size_check_accounts_for_row_count_and_content_size(spark):
    assert fits_in_bytes(spark.range(10), 1000)
    assert not fits_in_bytes(spark.range(100), 1000)
    assert not fits_in_bytes(
        spark.range(1).selectExpr("array(repeat('x', 2000)) AS words"), 1000
    )


def test_connected_components_on_path_star_and_random_edges(spark, nothing_is_small):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(200)] + [(300, i) for i in range(301, 400)]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(50)]
    components = dict(
        rows_of(
            connected_components(
                symmetrize_edges(spark.createDataFrame(edges, "src int, dst int"))
            )
        )
    )
    graph = build_adjacency((a, b, 1) for a, b in edges)
    for node in graph:
        assert {
            other for other in components if components[other] == components[node]
        } == set(shortest_path_lengths(graph, node))


def test_very_long_path_is_single_component(spark):
    edges = symmetrize_edges(
        spark.range(100_000).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert [
        row["count"]
        for row in connected_components(edges).groupBy("component").count().collect()
    ] == [100_001]


def test_pagerank_on_star_graph_matches_closed_form(spark, nothing_is_small):
    edges = symmetrize_edges(
        spark.range(1, 5).selectExpr("0L AS src", "id AS dst", "2 AS weight")
    )
    hub_rank = (0.8 / 5) * (1 + 0.2 * 4) / (1 - 0.2**2)
    assert_same_rows(
        pagerank(edges, damping=0.2),
        [(0, 4, hub_rank), *((leaf, 1, (1 - hub_rank) / 4) for leaf in range(1, 5))],
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (text.tag_tokens, 0),
        (text.match_phrases, 0),
        (mining.find_triples, 1),
        (mining.triple_evidence, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_articles_are_parsed_once_and_tokens_are_never_shuffled(
    spark, odd, job, shuffles
):
    plan = get_executed_plan(job(spark, odd.data_dir))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan and not re.search(
        "SortMergeJoin|NestedLoop|Cartesian", plan
    )
    assert count_required_shuffles(plan) == shuffles


def test_vocabulary_above_size_limit_is_not_broadcast(spark, odd, nothing_is_small):
    assert "Broadcast" not in get_executed_plan(
        mining.find_triples(spark, odd.data_dir)
    )


def test_tiled_search_avoids_cross_join(spark, odd, nothing_is_small):
    plan = get_executed_plan(vocabulary.nearest_terms(spark, odd.data_dir))
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(
        "Broadcast|Cartesian", plan
    )


def test_large_vocabulary_is_searched_in_shards_without_shuffling_text(
    spark, odd, nothing_is_small
):
    plan = get_executed_plan(text.substring_hits(spark, odd.data_dir))
    assert plan.count("MapInArrow") > 1 and not re.search(
        r"\bExchange|SortMergeJoin", plan
    )


@pytest.mark.parametrize("operator", [term_links, all_term_triples])
def test_cooccurrence_shuffle_partitions_scale_with_input_size(spark, odd, operator):
    inputs = Inputs(spark, odd.data_dir)
    spark.conf.set(
        TASK_INPUT_BYTES.key, os.path.getsize(inputs.path("article_files")) // 30 + 1
    )
    try:
        assert re.search(
            r"hashpartitioning\(path#\d+, \w+#\d+, 30\)",
            get_executed_plan(operator(inputs.mentions())),
        )
    finally:
        spark.conf.unset(TASK_INPUT_BYTES.key)


def test_synonym_closure_iterations_are_not_partitioned_by_kind_alone(
    spark, odd, monkeypatch
):
    plans = []

    def spy_checkpoint(df):
        plans.append(get_executed_plan(df))
        return df.checkpoint()

    monkeypatch.setattr("litlode.operators.graph.checkpoint", spy_checkpoint)
    vocabulary.synonym_closure(spark, odd.data_dir)
    assert plans and not re.search(
        r"hashpartitioning\(origin#\d+, \d+\)", "".join(plans)
    )


def test_daily_mentions_shuffles_counts_but_not_content(spark, odd, tmp_path):
    inputs = Inputs(spark, odd.data_dir)
    job = DailyMentions(spark, str(tmp_path), str(tmp_path), inputs.terms)
    plan = get_executed_plan(job.transform(inputs.table("article_updates")))
    # Expect one shuffle for deduplication and one for the daily aggregation.
    assert (
        count_required_shuffles(plan) == 2
        and "content" not in plan[: plan.index("BroadcastHashJoin")]
    )


def test_sampling_prunes_content_column(spark, odd):
    assert "ReadSchema: struct<path:string,journal:string>" in get_executed_plan(
        articles.sample_articles(spark, odd.data_dir)
    )
