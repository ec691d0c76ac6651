"""Parse one XML document per row into the columns of a given schema.

Spark's built-in XML functions drop the text around inline markup, try to fetch external DTDs and do not
detect truncated documents, so this module runs the standard library parser on Arrow batches.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from litlode.functions.arrays import rebatch_by_size
from litlode.session import limit_arrow_batch_size

# Parsing holds several copies of each document in memory, so limit the bytes parsed at once.
_PARSE_CHUNK_BYTES = 1 << 20
_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)["']""")
_PARSER_ENCODINGS = {
    "utf-8",
    "utf-16",
    "utf-16le",
    "utf-16be",
    "iso-8859-1",
    "us-ascii",
}
_UTF16_SIGNATURES = {
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\0": "utf-16le",
    b"\0<": "utf-16be",
}
_NON_PREDEFINED_ENTITY = re.compile(r"&(?!#|amp;|lt;|gt;|quot;|apos;)")
_EXTERNAL_DTD = re.compile(
    r"""(<!DOCTYPE\s+[^\s\[>]+)\s+(?:SYSTEM|PUBLIC)(?:\s+(?:"[^"]*"|'[^']*')){1,2}"""
)


class _LatestByPartitionParam(AccumulatorParam):
    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


class ParseFailureCounter:
    """Counts failed rows in one parse. Totals are keyed by partition, so recomputation does not double-count."""

    def __init__(self, spark: SparkSession):
        self._totals = spark.sparkContext.accumulator({}, _LatestByPartitionParam())

    def report(self, partition_total: int) -> None:
        self._totals.add({TaskContext.get().partitionId(): partition_total})

    @property
    def value(self) -> int:
        return sum(self._totals.value.values())


def detect_encoding(content: bytes) -> str:
    """Detect a document's encoding from its leading bytes or XML declaration."""
    if content.startswith((codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE)):
        return "utf-32"
    if content[:2] in _UTF16_SIGNATURES:
        return _UTF16_SIGNATURES[content[:2]]
    declaration = _DECLARED_ENCODING.match(content)
    return declaration[1].decode().lower() if declaration else "utf-8"


def _parse_root(source: bytes | str | None) -> ElementTree.Element:
    if not source:
        raise ValueError("no content")
    encoding = detect_encoding(source) if isinstance(source, bytes) else None
    if encoding and encoding not in _PARSER_ENCODINGS:
        source, encoding = source.decode(encoding), None
    root = ElementTree.fromstring(source)
    # The parser accepts undefined entities in attribute values if an external DTD might declare them.
    text = source.decode(encoding, "replace") if encoding else source
    if _NON_PREDEFINED_ENTITY.search(text) and _EXTERNAL_DTD.search(text):
        ElementTree.fromstring(_EXTERNAL_DTD.sub(r"\1", text))
    return root


def text_of(element: ElementTree.Element | None) -> str | None:
    """Return the concatenated text of an element and its descendants."""
    return None if element is None else "".join(element.itertext())


def parse_xml(
    df: DataFrame,
    column: str,
    schema: str,
    extract: Callable[[ElementTree.Element], dict],
    failure_counter: ParseFailureCounter | None = None,
) -> DataFrame:
    """Add the `schema` fields that `extract` returns for each document's root element, plus an `error` column.

    A document that is malformed, or that `extract` rejects with a ValueError, gets null fields and keeps
    its source in `column` so it can be quarantined. For parsed rows the source is set to null to avoid
    copying it back to the JVM. External DTDs and entities are never loaded. If given, `failure_counter`
    counts failed rows as they are processed.
    """
    parsed_schema = StructType.fromDDL(f"{schema}, error string")
    record_type = pa.struct(to_arrow_schema(parsed_schema))

    def parse_document(source):
        try:
            return extract(_parse_root(source))
        except (ElementTree.ParseError, ValueError, LookupError) as exc:
            return {"error": str(exc)}

    def parse_batches(batches):
        num_failed = 0
        for batch in rebatch_by_size(batches, _PARSE_CHUNK_BYTES):
            sources = batch[column]
            records = pa.array(
                [parse_document(source) for source in sources.to_pylist()], record_type
            )
            # Select by index because Arrow's `if_else` corrupts sliced string arrays.
            failed_sources = sources.take(
                pc.if_else(
                    records.field("error").is_valid(), pa.array(range(len(batch))), None
                )
            )
            num_failed += len(records) - records.field("error").null_count
            if num_failed and failure_counter is not None:
                failure_counter.report(num_failed)
            parsed = dict(zip(record_type.names, records.flatten()))
            yield pa.record_batch(
                {
                    **dict(zip(batch.column_names, batch.columns)),
                    column: failed_sources,
                    **parsed,
                }
            )

    limit_arrow_batch_size(df.sparkSession)
    passthrough_fields = [
        StructField(field.name, field.dataType) for field in df.schema
    ]
    return df.mapInArrow(
        parse_batches, StructType(passthrough_fields + parsed_schema.fields)
    )
