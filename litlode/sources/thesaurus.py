"""Subject thesauri: descriptor records, each with a name and its positions in the hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlode.functions.markup import parse_xml, text_of
from litlode.sources.tables import scan
from litlode.sources.xml_records import read_xml_records

DESCRIPTOR_SCHEMA = "name string, tree_numbers array<string>"


def _parse_descriptor(record) -> dict:
    if record.tag != "DescriptorRecord":
        raise ValueError(f"unexpected root element {record.tag}")
    tree_numbers = map(text_of, record.iterfind("TreeNumberList/TreeNumber"))
    return {
        "name": text_of(record.find("DescriptorName/String")) or None,
        "tree_numbers": list(filter(None, tree_numbers)),
    }


def parse_descriptors(records: DataFrame) -> DataFrame:
    """Parse `record_xml` and add the descriptor's name and tree numbers, or an `error`. Nested names are ignored."""
    return parse_xml(records, "record_xml", DESCRIPTOR_SCHEMA, _parse_descriptor)


def read_descriptors(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse descriptors from a thesaurus XML file or a `.parquet` table of its records.

    Sorting by `record_no` gives file order. Malformed records are kept, with `error` set.
    """
    if str(path).endswith(".parquet"):
        return parse_descriptors(scan(spark, path, "descriptor_records", spread=True))
    records = read_xml_records(spark, path, "DescriptorRecordSet", "DescriptorRecord")
    return parse_descriptors(
        records.selectExpr("position AS record_no", "xml AS record_xml")
    )
