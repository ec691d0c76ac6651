"""Tests for the side outputs that jobs write to the workspace."""

import hashlib

import pytest

from litlode.plans import articles, mining, vocabulary, words
from litlode.sources.vocabulary import read_vocabulary
from litlode.storage.workspace import Workspace
from tests.brute_force.text import group_by_key
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work"))


def test_curated_and_expanded_vocabularies_are_saved(spark, odd, workspace):
    vocabulary.append_terms(spark, odd.data_dir, workspace.folder)
    curated_df = read_vocabulary(spark, workspace.latest("curated_vocabulary"))
    assert_same_rows(curated_df, [row[:3] for row in odd.append_terms])
    quarantined_df = (
        workspace.read("term_additions")
        .filter("status = 'quarantined'")
        .select("addition_id")
        .distinct()
    )
    requested_ids = {row["addition_id"] for row in odd.table("term_additions")}
    assert {row[0] for row in rows_of(quarantined_df)} == requested_ids - {
        row[3] for row in odd.append_terms
    }

    vocabulary.expand_vocabulary_close(spark, odd.data_dir, workspace.folder)
    added_terms = [
        (kind, term_ord, term)
        for kind, term, term_ord, *_ in odd.expand_vocabulary_close
    ]
    assert_same_rows(
        read_vocabulary(spark, workspace.latest("close_vocabulary")),
        odd.build_vocabulary + added_terms,
    )


def test_report_is_written_as_text(spark, odd, workspace):
    mining.triple_report(spark, odd.data_dir, workspace.folder)
    lines = [(line,) for row in odd.triple_report for line in row[2].split("\n")]
    assert_same_rows(spark.read.text(workspace.latest("report")), lines)


def test_phrase_model_is_saved(spark, odd, workspace):
    synonyms = words.learn_phrase_synonyms(
        spark, odd.data_dir, workspace.folder
    ).collect()
    counts = dict(
        workspace.read("phrase_model")
        .filter("size(vector) = 100")
        .select("word", "occurrences")
        .collect()
    )
    assert synonyms and all(
        counts[row.term] == row.occurrences and row.synonym in counts
        for row in synonyms
    )


def test_quarantined_and_cleaned_articles_are_saved_with_content(spark, odd, workspace):
    contents = {file["path"]: file["content"] for file in odd.articles}
    articles.article_failures(spark, odd.data_dir, workspace.folder)
    quarantined_df = workspace.read("quarantined_articles").select("path", "content")
    assert_same_rows(
        quarantined_df, [(row[0], contents[row[0]]) for row in odd.article_failures]
    )

    articles.strip_char_refs(spark, odd.data_dir, workspace.folder)
    cleaned_rows = rows_of(
        workspace.read("cleaned_articles").select("path", "content").dropna()
    )
    digests = [
        (path, hashlib.sha256(content).hexdigest()) for path, content in cleaned_rows
    ]
    assert_same_rows(
        digests, [(row[0], row[-1]) for row in odd.strip_char_refs if row[-1]]
    )


def test_single_pass_job_does_not_persist_paragraphs_and_reports_skipped_articles(
    spark, odd, workspace
):
    for _ in range(2):
        assert_same_rows(
            words.build_corpus(spark, odd.data_dir, workspace.folder), odd.build_corpus
        )
    assert workspace.latest("paragraphs") is None and "/000001-" in workspace.latest(
        "corpus"
    )
    assert rows_of(workspace.read("skipped_articles")) == [(len(odd.article_failures),)]
