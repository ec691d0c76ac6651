"""Tests for the stateful streaming operator that tracks the minimum-rank row per key."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from litlode.streaming.state import _update_min_rank_state, track_min_rank_changes


def test_unchanged_key_emits_placeholder_row_to_count_towards_worker_batch_size():
    candidates_pdf = pd.DataFrame({"rank": [np.array([2])], "row": ["later"]})
    outputs = list(
        _update_min_rank_state(
            ("key",), iter([candidates_pdf]), SimpleNamespace(getOption=([1], "first"))
        )
    )
    assert [pdf.to_dict("records") for pdf in outputs] == [[{"old": None, "new": None}]]


def test_stream_emits_only_min_rank_changes(spark, tmp_path):
    source = str(tmp_path / "source")
    schema = "key string, place bigint"
    batches = []

    def collect_batch(batch_df, _):
        batches.append(
            {
                (row.old and tuple(row.old), row.new and tuple(row.new))
                for row in batch_df.collect()
            }
        )

    for rows in ([("a", 5), ("b", 5), ("c", 5)], [("a", 4), ("b", 5), ("c", 6)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        changes_df = track_min_rank_changes(
            spark.readStream.schema(schema).parquet(source), ["key"], [col("place")]
        )
        writer = (
            changes_df.writeStream.outputMode("update")
            .foreachBatch(collect_batch)
            .trigger(availableNow=True)
        )
        writer.start(checkpointLocation=str(tmp_path / "state")).awaitTermination()
    assert batches == [{(None, (key, 5)) for key in "abc"}, {(("a", 5), ("a", 4))}]
