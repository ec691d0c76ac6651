"""Tests for jobs with exact results, against brute-force reference implementations on edge-case data."""

import pytest

from litlode.plans import articles, findings, mining, text, vocabulary, words
from tests.compare import assert_same_rows, rows_of
from tests.odd_tables import DAY, make_article_xml, make_descriptor_xml, write_tables


def get_job_name(job):
    return job.__name__


def test_joint_knowledge_base_includes_relationships_from_either_or_both_sources(
    spark, sample
):
    expected = sample.mine_abstracts_and_articles
    assert {(row[3] > 0, row[4] > 0) for row in expected} == {
        (True, False),
        (False, True),
        (True, True),
    }
    assert_same_rows(
        findings.mine_abstracts_and_articles(spark, sample.data_dir), expected
    )


def test_every_failure_has_a_reason_and_a_message(spark, odd):
    failures = rows_of(articles.article_failures(spark, odd.data_dir))
    assert_same_rows([row[:4] for row in failures], odd.article_failures)
    assert {row[2] for row in failures} == {"missing", "empty", "malformed"}
    assert all(row[4] for row in failures)


def test_selects_expected_triples_for_example_article(spark, odd):
    triples = (
        mining.find_triples(spark, odd.data_dir)
        .filter("path = 'top.nxml'")
        .drop("path")
    )
    assert sorted(rows_of(triples)) == [
        (0, "aspirin", "albumin", "fever", 0, 1, 1),
        (1, "insulin", "albumin", "asthma", 0, 0, 0),
        (2, "caffeine", "albumin", "fever", 1, 1, 1),
        (5, "caffeine", "albumin", "asthma", 0, 0, 0),
    ]


def test_phrase_takes_precedence_over_nested_term_listed_later(spark, tmp_path):
    terms = [
        ("Aspirin", "D02"),
        ("Albumin", "D12"),
        ("Heart Failure", "C14"),
        ("Failure", "C15"),
    ]
    content = make_article_xml(
        "Aspirin binds albumin in heart failure.",
        "Aspirin, albumin, failure and heart failure.",
    )
    data_dir = write_tables(
        tmp_path,
        article_files=[("a.nxml", None, DAY, content)],
        descriptor_records=[
            (i, make_descriptor_xml(name, [tree_number]))
            for i, (name, tree_number) in enumerate(terms)
        ],
    )
    actual = mining.find_phrase_triples(spark, data_dir).select("para_idx", "disease")
    assert_same_rows(actual, [(0, "heart failure"), (1, "failure")])


def test_larger_sample_is_superset_of_smaller_sample(spark, odd):
    small, large = (
        rows_of(articles.sample_articles(spark, odd.data_dir, fraction, 7))
        for fraction in (0.2, 0.6)
    )
    assert_same_rows(small, odd.sampled(0.2, 7))
    assert set() < set(small) < set(large)
