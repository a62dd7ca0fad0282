"""Test the shared directory, atomic outputs and versioned tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from ridewait.session import run_together, get_shared_dir
from ridewait.sources import stores
from ridewait.sources.folders import atomic_output
from ridewait.sources.scratch import scratch_tables
from ridewait.sources.stores import AppendTable, PartitionedTable, SnapshotStore
from tests.compare import to_sorted_tuples
from tests.crashes import crash_before_moving_to

TABLES = {"ids": "id bigint"}


def make_cluster_session(folder):
    session = Mock()
    session.conf.get.return_value = folder
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_shared_dir_from_session_config():
    session = make_cluster_session("hdfs:///shared/")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))


def test_action_failure_is_raised_after_other_actions_finish(spark):
    other_action = Mock()
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1 / 0, other_action)
    other_action.assert_called_once()


def test_atomic_output_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), atomic_output(spark, str(tmp_path)):
        pass


def test_atomic_output_is_visible_only_after_commit(spark, tmp_path):
    with atomic_output(spark, str(tmp_path / "out")) as staging_path:
        Path(staging_path).write_text("done")
        assert not (tmp_path / "out").exists()
    assert (tmp_path / "out").read_text() == "done"


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), TABLES)
    assert to_sorted_tuples(store.read("ids")) == []
    with store.new_version() as staged_version:
        staged_version.write("ids", spark.range(1))
        staged_version.notes["size"] = 1
    with crash_before_moving_to("version=1"), store.new_version() as staged_version:
        staged_version.write("ids", spark.range(2))
        staged_version.notes["size"] = 2
    assert (to_sorted_tuples(store.read("ids")), store.notes()) == ([(0,)], {"size": 1})


def test_store_prunes_only_versions_it_wrote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "VERSIONS_KEPT", 2)
    for num_versions in (1, 4):
        store = SnapshotStore(spark, str(tmp_path), TABLES)
        for _ in range(num_versions):
            with store.new_version():
                pass
    assert {path.name for path in tmp_path.iterdir()} == {
        "version=0",
        "version=3",
        "version=4",
    }


def test_batch_append_is_idempotent(spark, tmp_path):
    ids_table = AppendTable(spark, str(tmp_path / "ids"), "id bigint")
    ids_table.append(0, spark.range(1))
    with crash_before_moving_to("batch=1"):
        ids_table.append(1, spark.range(1, 2))
    assert to_sorted_tuples(ids_table.read()) == [(0,)]
    for _ in range(2):
        ids_table.append(1, spark.range(1, 2))
    assert to_sorted_tuples(ids_table.read_batches()) == [(0, 0), (1, 1)]


def test_batch_retry_writes_remaining_partitions_after_crash(spark, tmp_path):
    def make_batch(start, end):
        return spark.range(start, end).selectExpr("id", "id % 3 AS part")

    ids_table = PartitionedTable(spark, str(tmp_path), "id bigint")
    ids_table.rewrite(0, make_batch(0, 3))
    with crash_before_moving_to("part=1"):
        ids_table.rewrite(1, make_batch(3, 5))
    assert to_sorted_tuples(ids_table.read_before(1, [0, 1, 7])) == [(0,), (1,)]
    ids_table.rewrite(1, make_batch(3, 5))
    assert to_sorted_tuples(ids_table.read()) == [(2,), (3,), (4,)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch_table:
        ids_df = write_scratch_table(spark.range(2))
        assert to_sorted_tuples(ids_df) == [(0,), (1,)]
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in ids_df.inputFiles()
    )
