"""Tests for splitting XML files into records. All pages, records and malformed content are synthetic."""

import bz2
import gzip

import pytest

from litlode.plans import vocabulary
from litlode.sources.fragments import read_fragments
from litlode.sources.xml_records import read_xml_records
from litlode.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.files import write_files, make_xml_file
from tests.odd_tables import write_tables

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=[1 << 20, 97], ids=["whole files", "tiny splits"])
def splits(spark, request, monkeypatch):
    """Set the split size for text input only. Applying it to downstream tables would create thousands of tasks."""

    def materialize_with_split_size(lines_df):
        spark.conf.set(MAX_PARTITION_BYTES_KEY, request.param)
        try:
            return materialize(lines_df)
        finally:
            spark.conf.unset(MAX_PARTITION_BYTES_KEY)

    monkeypatch.setattr(
        "litlode.sources.fragments.materialize", materialize_with_split_size
    )


def page(number, text="t", closing="</page>"):
    return f"<page><id>{number}</id><revision><text>{text}</text></revision>{closing}"


def add_namespace_prefix(xml):
    return xml.replace("<page>", '<m:page xmlns:m="u">').replace("</page>", "</m:page>")


def make_descriptor_xml(name, inner_xml=""):
    return f"<DescriptorRecord>{inner_xml}<DescriptorName><String>{name}</String></DescriptorName></DescriptorRecord>"


@pytest.mark.parametrize(
    "inner", [101, 6000], ids=["within one split", "over several splits"]
)
def test_record_can_contain_any_number_of_nested_or_cdata_records(
    spark, tmp_path, inner
):
    nested = page(9, "é") * inner
    truncated = page(3, closing="")
    outer_pages = [page(1, f"<![CDATA[{nested}]]>"), page(2, nested)]
    trailing_pages = [
        truncated,
        *map(page, range(inner)),
        truncated,
        *outer_pages,
        *map(page, range(inner)),
    ]
    content = "".join(
        [
            "<mediawiki>",
            *outer_pages,
            f"<!-- {nested} -->",
            *trailing_pages,
            "</mediawiki>",
        ]
    ).encode()
    folder = write_files(
        tmp_path, {"plain.xml": content, "packed.xml": gzip.compress(content)}
    )
    spark.conf.set(MAX_PARTITION_BYTES_KEY, 1 << 18)
    try:
        records = sorted(read_xml_records(spark, folder, "mediawiki", "page").collect())
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    assert len(records) == 2 * len(outer_pages + trailing_pages)
    assert [row.xml for row in records] == 2 * (outer_pages + trailing_pages)


def test_large_bzip2_file_is_split_across_tasks_and_preserves_order(spark, tmp_path):
    pages = [
        page(number, f"{number**5}\r\n<![CDATA[<page>]]>") for number in range(12_000)
    ]
    folder = write_files(
        tmp_path,
        {"pages [1].xml.bz2": bz2.compress(make_xml_file("mediawiki", pages), 1)},
    )
    spark.conf.set(MAX_PARTITION_BYTES_KEY, 8000)
    try:
        records = sorted(read_xml_records(spark, folder, "mediawiki", "page").collect())
        num_read_tasks = len(
            read_fragments(spark, folder, "mediawiki", "page").inputFiles()
        )
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    assert [row.xml for row in records] == pages and num_read_tasks > 10


def test_thesaurus_reader_handles_nested_records_and_declared_encoding(
    spark, tmp_path, splits
):
    records = [
        make_descriptor_xml("outer", make_descriptor_xml("inner") * 3),
        make_descriptor_xml("noted", "<!-- was <DescriptorRecord> 7 -->"),
    ]
    records += [
        make_descriptor_xml("café"),
        make_descriptor_xml("cut").removesuffix("</DescriptorRecord>"),
    ]
    header = '<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE set SYSTEM "a.dtd"><DescriptorRecordSet>'
    folder = write_files(
        tmp_path, {"_thesaurus.xml": "".join([header, *records]).encode("latin-1")}
    )
    descriptors_df = vocabulary.read_descriptors(spark, f"{folder}/_thesaurus.xml")
    assert_same_rows(
        descriptors_df, [(0, "outer", []), (1, "noted", []), (2, "café", [])]
    )
