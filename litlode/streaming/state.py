"""Stateful operator that emits each key's minimum-rank row and the row it replaces, which Spark aggregations cannot."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# A worker buffers the state of every processed key until it has enough output rows to fill a batch. To bound memory,
# unchanged keys emit a placeholder row that is filtered out downstream.
_NO_CHANGE_OUTPUT = pd.DataFrame({"old": [None], "new": [None]}, dtype=object)


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, preserving sort order in any session time zone."""
    return expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_col})"
    )


def _update_min_rank_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    rank, row = min(
        (rank.tolist(), row)
        for chunk in chunks
        for rank, row in zip(chunk["rank"], chunk["row"])
    )
    stored_rank, stored_row = state.getOption or (None, None)
    if stored_rank is None or rank < list(stored_rank):
        state.update((rank, row))
        yield pd.DataFrame({"old": [stored_row], "new": [row]}, dtype=object)
    else:
        yield _NO_CHANGE_OUTPUT


def track_min_rank_changes(
    stream: DataFrame, key: Sequence[str], rank_cols: Sequence[Column]
) -> DataFrame:
    """Emit an (old, new) pair of full input rows whenever a batch lowers a key's minimum rank; `old` is initially null.

    `rank_cols` must be non-null integers and are compared lexicographically. Duplicate rows cause no change. Each
    batch reads state only for its own keys and processes the rows of a hot key in chunks.
    """
    row_json = to_json(struct(*stream.columns), _MICROSECOND_JSON_OPTIONS)
    candidates = stream.select(
        *key,
        array(*rank_cols).cast("array<bigint>").alias("rank"),
        row_json.alias("row"),
    )
    changes = (
        candidates.groupBy(*key)
        .applyInPandasWithState(
            _update_min_rank_state,
            "old string, new string",
            "rank array<bigint>, row string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .where("new IS NOT NULL")
    )
    return changes.select(
        [
            from_json(name, stream.schema, _MICROSECOND_JSON_OPTIONS).alias(name)
            for name in changes.columns
        ]
    )
