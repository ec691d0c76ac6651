"""Detect and mask personal data (PII) by anchor expansion, without a shuffle.

A single Aho-Corasick pass finds every anchor: at-signs, URL schemes, distinctive digit pairs and keywords such as
"IBAN". The parsers in `identifiers` run only at those anchors, to find span boundaries and validate the match.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, size, transform, when

from litlode.llm.batches import sanitize_text, with_arrow_columns
from litlode.llm.identifiers import RECOGNISERS, Recogniser

_SPANS_SCHEMA = (
    "personal_data array<struct<kind string, start bigint, end bigint, plain boolean>>"
)


def _make_scanner(
    recognisers: Sequence[Recogniser],
) -> Callable[[pa.Array], list[list]]:
    automaton = ahocorasick.Automaton()
    for idx, recogniser in enumerate(recognisers):
        for anchor in recogniser.anchors:
            automaton.add_word(anchor, (*automaton.get(anchor, ()), (idx, len(anchor))))
    automaton.make_automaton()

    def find_spans(text: str) -> list[tuple]:
        min_starts, spans = [0] * len(recognisers), []
        for last, anchor_hits in automaton.iter(text):
            for idx, length in anchor_hits:
                start, min_start = last + 1 - length, min_starts[idx]
                if start >= min_start and (
                    match := recognisers[idx].parse(text, start, last + 1, min_start)
                ):
                    min_starts[idx] = match.end
                    if match.is_valid:
                        spans.append((match.start, idx, match.end))
        return [
            (recognisers[i].kind, start, end, recognisers[i].plain)
            for start, i, end in sorted(spans)
        ]

    return lambda texts: [list(map(find_spans, pc.ascii_lower(texts).to_pylist()))]


def find_personal_data(
    docs: DataFrame, recognisers: Sequence[Recogniser] = RECOGNISERS, text: str = "text"
) -> DataFrame:
    """Add a `personal_data` column with every PII span (kind, start, end, plain) in the full text.

    Spans are sorted by start and then by recogniser. Offsets are zero-based code points, with `end` exclusive.
    Each kind yields its leftmost non-overlapping spans; spans of different kinds may overlap. Null or empty text
    gets an empty list. Duplicate rows are scanned independently, other columns may have any type, and an existing
    `personal_data` column is replaced.
    """
    if not recognisers:
        raise ValueError("Give at least one recogniser")
    return with_arrow_columns(
        docs,
        [sanitize_text(text)],
        _SPANS_SCHEMA,
        functools.partial(_make_scanner, tuple(recognisers)),
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def mask_personal_data(scanned_df: DataFrame, text: str = "text") -> DataFrame:
    """Add a `masked` column to `find_personal_data` output, replacing each span with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder named after the first. Null text stays null, and an existing
    `masked` column is replaced. Only texts with at least one span are sent to Python again.
    """

    def mask_batch(texts: pa.Array, spans: pa.Array) -> list[list]:
        return [
            [
                doc and _mask_spans(doc, doc_spans)
                for doc, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
            ]
        ]

    text_to_mask = when(size("personal_data") > 0, sanitize_text(text))
    masked_df = with_arrow_columns(
        scanned_df,
        [text_to_mask, col("personal_data")],
        "masked string",
        lambda: mask_batch,
    )
    return masked_df.withColumn("masked", coalesce("masked", text))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return concat_ws(
        ",",
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
    )
