"""Approximate and learned jobs: their error bounds and held-out quality, on sample tables and on awkward rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from litlode.models import embeddings, link_prediction, word_kinds
from litlode.operators.contexts import merge_phrase_tokens
from litlode.operators.matching import build_phrase_lookup
from litlode.plans import findings, graph, text, words
from litlode.plans.inputs import Inputs
from litlode.storage.workspace import Workspace
from tests import odd_tables, quality
from tests.brute_force import ExpectedResults
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def measure(spark):
    def run(job, expected, **options):
        return getattr(quality, job.__name__)(
            rows_of(job(spark, expected.data_dir, **options)), expected
        )

    return run


def test_term_reach_is_within_its_error(measure, sample):
    assert measure(findings.term_reach_approx, sample) >= 0.95


@pytest.mark.parametrize(("tables", "one_in"), [("sample", 500), ("odd", 10_000)])
def test_frequent_word_pairs_are_within_their_error(spark, request, tables, one_in):
    expected = request.getfixturevalue(tables)
    rows = rows_of(text.frequent_word_pairs_approx(spark, expected.data_dir, one_in))
    assert quality.frequent_word_pairs_approx(rows, expected, one_in) > 0


def test_related_articles_are_found_among_copies_and_a_very_common_term(
    measure, tmp_path
):
    draw = random.Random(0)
    terms = [f"term{number}" for number in range(600)]
    profiles = [
        ["term0", *draw.sample(terms[at % 30 :: 30], draw.randint(1, 6))]
        for at in range(5000)
    ]
    texts = map(" ".join, profiles + [terms[:4]] * 2500)
    folder = odd_tables.write_tables(
        tmp_path,
        article_files=[
            (f"{at}.nxml", None, odd_tables.DAY, odd_tables.make_article_xml(own))
            for at, own in enumerate(texts)
        ],
        descriptor_records=[
            (at, odd_tables.make_descriptor_xml(term, ["D01"]))
            for at, term in enumerate(terms)
        ],
    )
    assert measure(findings.related_articles_approx, ExpectedResults(folder)) >= 0.9


@pytest.mark.parametrize("themes", [40, 0], ids=["clustered", "without structure"])
def test_near_words_are_found_among_copies(measure, tmp_path, themes):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(4000, 100))
    if themes:
        vectors += (
            2
            * draw.normal(size=(themes, 100))[draw.integers(themes, size=len(vectors))]
        )
    vectors = np.vstack([vectors, vectors[0] * draw.choice([0.5, 1, 2], (2000, 1))])
    rows = [(f"w{at}", vector) for at, vector in enumerate(vectors.tolist())]
    rows += odd_tables.word_vectors(random.Random(0))
    assert (
        measure(
            words.nearest_words_approx,
            ExpectedResults(odd_tables.write_tables(tmp_path, word_vectors=rows)),
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
@pytest.mark.parametrize(
    "job", [words.nearest_words_approx, findings.related_articles_approx]
)
def test_the_indexes_find_nine_in_ten_true_neighbours(request, measure, job, tables):
    assert measure(job, request.getfixturevalue(tables)) >= 0.9


def test_word_vectors_put_terms_together(measure, sample):
    assert measure(words.train_word_vectors, sample) >= 0.1


def test_words_below_the_minimum_count_take_no_part_in_training(
    spark, nothing_is_small
):
    lines = spark.range(20, numPartitions=1).selectExpr(
        "id", "sequence(1, 1500) AS places"
    )
    common = "string(pmod(hash(id, at), 9))"
    plain, padded = (
        lines.selectExpr(f"flatten(transform(places, at -> array({listed}))) AS words")
        for listed in (common, f"{common}, concat(id, '-', at)")
    )
    models = [
        embeddings.fit_embeddings(corpus, embeddings.SkipGram(8, replicas=1))
        for corpus in (plain, padded)
    ]
    assert_same_rows(*map(rows_of, models))


def test_replicas_learn_in_the_same_coordinates(spark):
    """Lines draw their words from one of eight topics, so a word's nearest other word should share its topic."""
    line = "transform(sequence(1, 20), at -> concat(id % 8, '-', pmod(hash(id, at), 30))) AS words"
    corpus = spark.range(100_000).selectExpr(line)
    model = embeddings.fit_embeddings(
        corpus, embeddings.SkipGram(dimensions=16)
    ).collect()
    vectors = np.array([row.vector for row in model])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = (vectors @ vectors.T).argsort(axis=1)[:, -2]
    assert len(model) == 240 and all(
        row.word[0] == model[other].word[0] for row, other in zip(model, nearest)
    )


def test_term_units_are_merged_from_the_left_longest_first(spark, odd):
    inputs = Inputs(spark, odd.data_dir)
    merged = merge_phrase_tokens(
        inputs.sentences(), build_phrase_lookup(inputs.vocabulary())
    )
    assert_same_rows(merged, [(units,) for units in quality.term_units(odd)])


def test_phrase_synonyms_are_mostly_terms(measure, sample):
    assert measure(words.learn_phrase_synonyms, sample) >= 0.4


def test_word_clusters_are_tight_and_settled(measure, sample):
    used, settled, spread = measure(words.cluster_word_vectors, sample)
    assert used >= 45 and settled >= 0.9 and spread <= 0.8


def test_fewer_words_than_clusters(measure, odd):
    assert measure(words.cluster_word_vectors, odd)[1] == 1


@pytest.mark.parametrize(("tables", "least"), [("sample", 0.7), ("large_sample", 0.85)])
def test_word_kinds_are_predicted_for_held_out_words(
    spark, request, measure, tmp_path, tables, least
):
    accuracy = measure(
        words.classify_word_kinds,
        request.getfixturevalue(tables),
        work_dir=str(tmp_path),
    )
    assert accuracy >= least
    assert Workspace(spark, str(tmp_path)).read(
        "word_kind_accuracy"
    ).first().accuracy == pytest.approx(accuracy)


def test_an_examples_own_kind_has_no_say_in_its_prediction(spark):
    vectors = np.random.default_rng(0).normal(size=(12, 3)).tolist()
    table = spark.createDataFrame(
        [(f"w{at}", v) for at, v in enumerate(vectors)],
        "word string, vector array<float>",
    )

    def prediction(own_kind):
        kinds = [("w0", own_kind)] + [
            (f"w{at}", word_kinds.CLASSES[at % 4]) for at in range(1, 12)
        ]
        predicted = word_kinds.classify_words(
            table, spark.createDataFrame(kinds, ["word", "known_kind"]), dimensions=3
        )
        return rows_of(predicted.filter("word = 'w0'").drop("known_kind"))

    assert_same_rows(prediction("protein"), prediction(None))


def test_future_links_are_ranked_better_than_chance(spark, measure, sample, tmp_path):
    auc = measure(graph.predict_future_links, sample, work_dir=str(tmp_path))
    assert auc >= 0.7
    reported = Workspace(spark, str(tmp_path)).read("ranking_quality").first()
    assert reported.is_learned and reported.auc == pytest.approx(auc, abs=0.01)


def test_future_links_are_ranked_in_a_session_that_has_observed_metrics(spark, sample):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert (
        graph.predict_future_links(session, sample.data_dir)
        .filter("score > 0 AND score < 1")
        .count()
        > 0
    )


def test_a_ranking_with_nothing_to_learn_from_says_so(spark, caplog):
    terms = [
        ("a", "chemical", "zn"),
        ("a", "protein", "renin"),
        ("b", "protein", "renin"),
        ("b", "disease", "gout"),
    ]
    mentions = spark.createDataFrame(terms, ["path", "kind", "term"]).selectExpr(
        "*", "0 para_idx", "2000 pub_year"
    )
    predictions = link_prediction.predict_future_links(mentions)
    assert (
        rows_of(predictions) == [("zn", "gout", 1, False, 0.5, False)]
        and "nothing to learn" in caplog.text
    )
    assert rows_of(link_prediction.ranking_quality(predictions)) == [
        (1, 0, False, None)
    ]


def test_later_articles_change_no_score(spark, sample, tmp_path):
    earlier = [
        tuple(file.values())
        for file in sample.articles
        if (sample.year.get(file["path"]) or 9999) <= 2011
    ]
    records = [tuple(record.values()) for record in sample.table("descriptor_records")]
    past_only = odd_tables.write_tables(
        tmp_path, article_files=earlier, descriptor_records=records
    )
    scores = [
        graph.predict_future_links(spark, folder).drop("linked_later")
        for folder in (past_only, sample.data_dir)
    ]
    assert_same_rows(*map(rows_of, scores))
