from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from parcelval.errors import ConcurrentUpdateError, NoPublishedVersionError
from parcelval.operators import joins
from parcelval.sources import sinks, workspace
from parcelval.sources.location import Location
from parcelval.sources.publication import VersionedOutput
from parcelval.sources.sinks import KeyedTable, Table
from parcelval.sources.tables import create_local_dataframe


def values(table):
    return sorted(row[0] for row in table.read().collect())


def test_latest_returns_most_recent_version(folder):
    output = VersionedOutput(folder)
    for version in range(1, 11):
        assert output.latest().number == version - 1
        output.commit({"made": version})
    assert output.latest().note == {"made": 10}


def test_commit_rejects_stale_base_version(folder):
    output = VersionedOutput(folder)
    base_version = output.latest()
    output.commit({"by": "first"}, after=base_version)
    with pytest.raises(ConcurrentUpdateError):
        output.commit({"by": "second"}, after=base_version)
    assert output.latest().note == {"by": "first"}


def test_partial_write_is_not_published(folder):
    def write_then_fail(staging_dir):
        (staging_dir / "first.json").write_json(1)
        (staging_dir / "second.json").write_json(float("nan"))

    with pytest.raises(ValueError, match="JSON"):
        VersionedOutput(folder).publish(write_then_fail)
    with pytest.raises(NoPublishedVersionError):
        VersionedOutput(folder).current()


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, folder):
    table = Table(folder)
    snapshot_df = table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stop')) AS id")
        )
    assert values(table) == [0, 1, 2]
    table.replace(spark.range(1))
    assert (values(table), snapshot_df.count()) == ([0], 3)


def test_retried_batch_overwrites_previous_attempt_with_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(sinks, "_PARTS_PER_MERGE", 2)
    table = Table(folder)
    for batch_id, value in [
        (0, 10),
        (1, -1),
        (1, 11),
        (2, -1),
        (2, 12),
        (3, 13),
        (4, 14),
    ]:
        table.append(spark.range(value, value + 1), batch_id)
    assert values(table) == [10, 11, 12, 13, 14]
    assert len(VersionedOutput(folder).latest().note["parts"]) <= 3


def test_writer_deletes_only_its_own_superseded_files_after_retention(
    spark, folder, set_option
):
    set_option(sinks.RETENTION_SETTING, "0")
    previous_run_df = Table(folder).replace(spark.range(1))
    table = Table(folder)
    current_run_dfs = [table.replace(spark.range(size)) for size in (2, 3, 4)]
    paths = [df.inputFiles()[0] for df in (previous_run_df, *current_run_dfs)]
    assert [Location(spark, path).exists() for path in paths] == [
        True,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("size", [10_000, 100_000])
def test_upsert_writes_only_affected_keys(spark, folder, monkeypatch, size):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    table = KeyedTable(folder, "key")
    table.start_from(
        spark.range(size).selectExpr("id div 2 AS key", "id % 2 AS slot", "'' value")
    )
    initial_files = set(table.read().inputFiles())
    updates = [(3, 1, "changed"), (4000, 0, "changed"), (2**62, 0, "new")]
    table.upsert(
        create_local_dataframe(spark, updates, "key long, slot long, value string"),
        ["key", "slot"],
    )
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - initial_files).count() == 5
    )
    assert sorted(table.read().where("value != ''").collect()) == updates
    assert table.read().count() == size + 1


def test_compaction_keeps_latest_rows_per_key(spark, folder, monkeypatch, set_option):
    monkeypatch.setattr(sinks, "_PARTS_PER_MERGE", 3)
    set_option(sinks.RETENTION_SETTING, "0")
    table, expected = KeyedTable(folder, "key"), {}
    for step in range(10):
        updates = {step * factor % 7: step for factor in range(step % 4)}
        table.upsert(
            create_local_dataframe(spark, updates.items(), "key long, value long"),
            ["key"],
        )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(folder.names()) < 9


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in workspace.materialize(spark.range(9)).inputFiles()
    )


def test_scratch_context_deletes_only_its_own_directories(spark):
    outer_df = workspace.materialize(spark.range(9))
    with workspace.short_lived_scratch():
        temp_path = workspace.materialize(outer_df).inputFiles()[0]
    assert not Location(spark, temp_path).exists()
    assert outer_df.count() == 9


def test_workspace_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        workspace.get_workspace(session)


def test_local_mode_uses_temp_workspace_without_setting_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "local[2]"})
    session.sparkContext.getCheckpointDir.return_value = None
    assert workspace.get_workspace(session).path.startswith("file:///")
    session.sparkContext.setCheckpointDir.assert_not_called()
