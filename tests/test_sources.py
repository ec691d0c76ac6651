"""Tests for readers and writers using files on disk. Truncated and invalid content is synthetic."""

import bz2
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from litlode.operators.articles import parse_articles
from litlode.plans import articles, vocabulary, words
from litlode.session import TASK_INPUT_BYTES
from litlode.sources.archive import list_files, read_files
from litlode.sources.vocabulary import (
    check_vocabulary_files,
    read_vocabulary,
    write_vocabulary,
)
from litlode.storage.workspace import Workspace
from tests.compare import assert_same_rows
from tests.files import write_archive, write_files, write_thesaurus

VOCABULARY_SCHEMA = "kind string, term_ord bigint, term string"


@pytest.fixture
def tiny_splits(spark):
    """Lower the split size so that even a small file is read by many tasks."""
    keys = ("spark.sql.files.maxPartitionBytes", TASK_INPUT_BYTES.key)
    for key in keys:
        spark.conf.set(key, 700)
    yield
    for key in keys:
        spark.conf.unset(key)


def quarantined(spark, work_dir, stage_name):
    return Workspace(spark, work_dir).read(stage_name).filter("status = 'quarantined'")


def test_directory_listing_is_cached_until_refresh(spark, odd, tmp_path):
    root = write_archive(tmp_path / "a tree", odd)
    work_dir = str(tmp_path / "work")
    assert_same_rows(articles.list_articles(spark, root, work_dir), odd.list_articles)
    write_files(root, {"late.nxml": b"<a/>"})
    assert_same_rows(articles.list_articles(spark, root, work_dir), odd.list_articles)
    refreshed_df = articles.list_articles(spark, root, work_dir, refresh=True)
    assert_same_rows(refreshed_df, [*odd.list_articles, ("late.nxml", "", 4)])


def test_lists_all_files_in_deep_and_wide_directory_trees(spark, tmp_path):
    paths = ["/".join("d" * 40)] + [f"wide/{i}/sub/file" for i in range(50)]
    root = write_files(tmp_path, dict.fromkeys(paths, b"x"))
    assert_same_rows(list_files(spark, root), [(path, 1) for path in paths])


def test_file_deleted_after_listing_has_null_content(spark, tmp_path):
    listing_df = spark.createDataFrame(
        [("here", 1), ("gone", 1)], "path string, size_bytes bigint"
    )
    assert_same_rows(
        read_files(write_files(tmp_path, {"here": b"x"}), listing_df),
        [("here", b"x"), ("gone", None)],
    )


def test_each_task_reads_a_contiguous_path_range_in_order(spark, tmp_path):
    contents = {f"{min(i % 9, 4)}/{i}": str(i).encode() * (i % 3) for i in range(600)}
    root = write_files(tmp_path, contents)
    rows = (
        read_files(root, list_files(spark, root))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert [(row.path, row.content) for row in rows] == sorted(contents.items())
    assert len({row.task for row in rows if row.path.startswith("4/")}) > 1


def test_every_article_in_directory_is_ingested_or_quarantined(spark, odd, tmp_path):
    work_dir = str(tmp_path / "work")
    paragraphs_df = articles.ingest_articles(
        spark, write_archive(tmp_path / "tree", odd), work_dir
    )
    assert_same_rows(paragraphs_df, odd.ingest_articles)
    failures = [
        (path, "malformed" if size else "empty")
        for path, _, _, size in odd.article_failures
    ]
    assert_same_rows(
        quarantined(spark, work_dir, "paragraphs").select("path", "reason"), failures
    )


def test_parser_uses_declared_encoding_and_never_loads_external_entities(
    spark, tmp_path
):
    secret = Path(write_files(tmp_path, {"secret": b"made up"})) / "secret"
    encodings = ["Shift_JIS", "UTF-32", "utf8", "windows-1251"]
    files = [
        (name, f'<?xml version="1.0" encoding="{name}"?><a><p>да</p></a>'.encode(name))
        for name in encodings
    ]
    files.append(
        (
            "entity",
            f'<!DOCTYPE a [<!ENTITY e SYSTEM "{secret.as_uri()}">]><a><p>&e;</p></a>'.encode(),
        )
    )
    parsed_df = parse_articles(
        spark.createDataFrame(files, "path string, content binary")
    )
    assert_same_rows(
        parsed_df.select("path", "paragraphs"),
        [(name, ["да"]) for name in encodings] + [("entity", None)],
    )


def test_thesaurus_split_across_tasks_preserves_order_and_adjacent_records(
    spark, odd, tmp_path, tiny_splits
):
    work_dir = str(tmp_path / "work")
    assert_same_rows(
        vocabulary.read_descriptors(spark, write_thesaurus(tmp_path, odd), work_dir),
        odd.read_descriptors,
    )
    assert quarantined(spark, work_dir, "descriptors").count() == 1


def test_article_with_undeclared_entity_in_attribute_fails_to_parse(spark):
    doctype_prefix = '<!DOCTYPE article SYSTEM "x.dtd"'
    undeclared_xml = doctype_prefix + '><article><p id="&foo;">a</p></article>'
    files = {
        "undeclared": undeclared_xml.encode(),
        "wide": undeclared_xml.encode("utf-16"),
        "declared": (
            doctype_prefix
            + ' [<!ENTITY foo "1">]><article><p id="&foo;">a</p></article>'
        ).encode(),
        "quoted": (
            doctype_prefix
            + "><article><!-- &foo; --><p><![CDATA[&foo;]]></p></article>"
        ).encode(),
    }
    parsed_df = parse_articles(
        spark.createDataFrame(files.items(), "path string, content binary")
    )
    expected = [
        ("undeclared", None),
        ("wide", None),
        ("declared", ["a"]),
        ("quoted", ["&foo;"]),
    ]
    assert_same_rows(parsed_df.select("path", "paragraphs"), expected)


def test_vocabulary_files_are_loaded_or_quarantined_with_a_reason(spark, odd, tmp_path):
    files = {
        row["file_name"]: (row["content"] or "").encode()
        for row in odd.table("vocabulary_files")
    }
    work_dir = str(tmp_path / "work")
    terms_df = vocabulary.read_vocabulary_files(
        spark, write_files(tmp_path / "lists", files), work_dir
    )
    assert_same_rows(terms_df, odd.read_vocabulary_files)
    assert (
        quarantined(spark, work_dir, "vocabulary_files").filter("error != ''").count()
        == len(files) - 2
    )


def test_vocabulary_is_written_as_single_json_object_with_ordered_keys(spark, tmp_path):
    rows = [
        ("protein", 0, "Albumin"),
        ("chemical", 1, 'É "x"'),
        ("chemical", 0, "b"),
        ("chemical", 2, "b"),
    ]
    write_vocabulary(
        spark.createDataFrame(rows, VOCABULARY_SCHEMA), str(tmp_path / "saved")
    )
    [file] = (tmp_path / "saved").rglob("*.json")
    saved = json.loads(file.read_text(encoding="utf-8"))
    assert list(saved.items()) == [
        ("chemicals", ["b", 'É "x"', "b"]),
        ("diseases", []),
        ("proteins", ["Albumin"]),
    ]
    assert_same_rows(
        read_vocabulary(spark, str(file)),
        [(kind, i, term.lower()) for kind, i, term in rows],
    )


@pytest.mark.parametrize("length", [0, 400])
def test_vocabulary_round_trips_across_multiple_tasks(
    spark, tmp_path, tiny_splits, length
):
    terms = ["t", "]}", "a\nb\r", "", '"\\', "🙂"]
    rows = [
        (kind, i, terms[i % 6])
        for kind in ("chemical", "protein")
        for i in range(length)
    ]
    write_vocabulary(
        spark.createDataFrame(rows, VOCABULARY_SCHEMA), str(tmp_path / "saved")
    )
    assert_same_rows(read_vocabulary(spark, str(tmp_path / "saved")), rows)


def test_vocabulary_is_sorted_and_written_by_multiple_tasks(spark, tmp_path):
    terms_df = spark.range(5000).selectExpr(
        "'protein' AS kind", "4999 - id AS term_ord", "string(4999 - id) AS term"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "saving")
    try:
        write_vocabulary(terms_df, str(tmp_path / "saved"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    write_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("saving")))
    assert tracker.getStageInfo(max(write_job.stageIds)).numTasks > 1
    assert json.loads((tmp_path / "saved/vocabulary.json").read_text())[
        "proteins"
    ] == list(map(str, range(5000)))


def test_over_a_million_terms_of_one_kind_are_written_as_single_json_object(
    spark, tmp_path
):
    terms_df = spark.range(1_000_001).selectExpr(
        "'disease' AS kind", "id AS term_ord", "string(id) AS term"
    )
    write_vocabulary(terms_df, str(tmp_path / "saved"))
    [file] = (tmp_path / "saved").rglob("*.json")
    assert json.loads(file.read_text())["diseases"] == list(map(str, range(1_000_001)))
    assert (
        read_vocabulary(spark, str(tmp_path / "saved"))
        .filter("term = string(term_ord)")
        .count()
        == 1_000_001
    )


def test_vocabulary_must_be_exactly_one_json_object(spark):
    prefix = '{"chemicals": [], "diseases": [], "proteins": ["a"]'
    contents = [
        (prefix + suffix,)
        for suffix in (
            "} ",
            "},null] junk",
            ', "x": NaN}',
            "}," + prefix + "}]",
            "} {}",
        )
    ]
    validated_df = check_vocabulary_files(
        spark.createDataFrame(contents, "content string")
    )
    assert [row.error for row in validated_df.collect()] == [None] + [
        "not one JSON object"
    ] * 4


def test_vocabulary_missing_a_required_list_raises(spark, tmp_path):
    folder = write_files(
        tmp_path, {"terms.json": b'{"chemicals": ["a"], "diseases": []}'}
    )
    with pytest.raises(PySparkException, match="has no list 'proteins'"):
        read_vocabulary(spark, f"{folder}/terms.json").collect()


def test_read_vocabulary_accepts_thesaurus_file(spark, odd, tmp_path):
    assert_same_rows(
        read_vocabulary(spark, write_thesaurus(tmp_path, odd)), odd.build_vocabulary
    )


def test_corpus_lines_preserve_empty_tokens(spark, tmp_path):
    lines_df = words.read_corpus_lines(
        spark, write_files(tmp_path, {"corpus.txt": "a  b\r\n\r é\tc \n".encode()})
    )
    assert_same_rows(
        lines_df, [(["a", "", "b"], 3, 1), ([""], 1, 1), (["", "é\tc", ""], 3, 2)]
    )
