"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlode.session import get_parallelism
from litlode.storage import filesystem

SCHEMAS = {
    "annotated_sentences": (
        "sentence_id bigint, fold string, tokens array<string>, pos_tags array<string>, entity_labels array<string>"
    ),
    "article_files": "path string, journal string, modified_at timestamp_ntz, content binary",
    "article_updates": (
        "update_id bigint, path string, journal string, change_type string,"
        " modified_at timestamp_ntz, received_at timestamp_ntz, content binary"
    ),
    "chain_weights": "factor string, feature string, label string, weight double",
    "citation_abstracts": "citation_id bigint, journal string, pub_year int, abstract string",
    "descriptor_records": "record_no bigint, record_xml string",
    "tag_lexicon": "word string, tag string, seen bigint",
    "term_additions": "addition_id bigint, kind string, term string, curator string, added_at timestamp_ntz",
    "vocabulary_files": "file_name string, content string",
    "wiki_pages": "entry_id bigint, export_file string, page_xml string",
    "word_vectors": "word string, vector array<float>",
}

# Below this many bytes per core, a table may have too few row groups to keep the cluster busy.
_ROW_GROUP_BYTES = 64 << 20


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def scan(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet files using the declared schema of `table_name`.

    Set `spread` when rows cost much more to process than to shuffle. A small table is then
    repartitioned across all cores by its first column; a large one is never shuffled.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    if (
        spread
        and filesystem.total_bytes(spark, path)
        < get_parallelism(spark) * _ROW_GROUP_BYTES
    ):
        return df.repartition(get_parallelism(spark), df.columns[0])
    return df


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table from `data_dir`; see `scan`."""
    return scan(spark, table_path(data_dir, table_name), table_name, spread)
