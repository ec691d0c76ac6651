"""Tests for workspace stages, batch tables and the shared scratch folder."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from litlode.storage import filesystem, scratch
from litlode.storage.batch_tables import AppendTable, ChangeLog
from litlode.storage.workspace import Workspace, get_input_version
from tests.compare import assert_same_rows


def must_not_run():
    raise AssertionError("finished work was done again")


def test_partially_written_stage_is_neither_reused_nor_deleted(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))

    def write_then_interrupt(path):
        spark.range(2).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        workspace.stage("numbers", write_then_interrupt, ["v1"])
    assert workspace.latest("numbers") is None
    assert not workspace.snapshot("numbers", lambda: spark.range(4), ["v1"]).reused
    assert workspace.snapshot("numbers", must_not_run, ["v1"]).reused
    assert workspace.read("numbers").count() == 4
    assert len(list((tmp_path / "numbers").iterdir())) == 2


def test_stage_is_rebuilt_on_input_change_or_refresh(spark, tmp_path):
    for num_rows, inputs, refresh in [
        (1, ["v1"], False),
        (2, ["v2"], False),
        (3, ["v2"], True),
    ]:
        workspace = Workspace(spark, str(tmp_path), refresh)
        workspace.stage("numbers", spark.range(num_rows).write.parquet, inputs)
        assert workspace.read("numbers").count() == num_rows


def test_input_version_tracks_file_changes_and_ignores_folder_mtime(spark, tmp_path):
    part_file = tmp_path / "year=1" / "part"
    part_file.parent.mkdir()
    part_file.write_text("old")
    os.utime(part_file, (1, 1))
    initial_version = get_input_version(spark, str(tmp_path))
    os.utime(tmp_path, (5, 5))
    assert get_input_version(spark, str(tmp_path)) == initial_version
    part_file.write_text("new")
    assert get_input_version(spark, str(tmp_path)) != initial_version


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.write(0, lambda: spark.range(2))
    table.write(0, must_not_run)
    table.write(1, lambda: spark.range(1))
    assert_same_rows(table.read(), [(0,), (1,), (0,)])


def test_change_log_returns_latest_row_per_key(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), "id bigint, value int", ["id"])
    current = {}
    for batch_id in range(5):
        df, previous = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS value"
        ), dict(current)
        table.write(batch_id, df.distinct)
        table.write(batch_id, must_not_run)
        current |= {batch_id: batch_id, batch_id + 1: batch_id}
        assert_same_rows(table.current(), list(current.items()))
        assert_same_rows(
            table.written_by(batch_id), [(batch_id, batch_id), (batch_id + 1, batch_id)]
        )
        assert_same_rows(
            table.current(df, before=batch_id),
            [row for row in previous.items() if row[0] >= batch_id],
        )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(shared_uri)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with filesystem.temporary_folder(spark, str(tmp_path)) as folder:
        filesystem.touch(spark, f"{folder}/passing")
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_folder_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_local_checkpoint_dir_on_cluster_warns():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "file:/scratch")
    with pytest.warns(UserWarning, match="every executor"):
        scratch.get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "file:/scratch"}, sparkContext=sc
            )
        )
