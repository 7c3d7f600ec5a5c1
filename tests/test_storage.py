"""Tests for published and versioned tables and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fuelstats import workspace
from fuelstats.errors import InputError
from fuelstats.sources import filesystem, versioned
from fuelstats.sources.literal import literal_table
from fuelstats.sources.versioned import DELETED, VersionedTable
from tests.builders import settings, make_vehicles_df
from tests.compare import assert_same_rows, collect_rows, count_scanned_rows


@pytest.fixture
def keyed(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), "key string, value int", keys=("key",)
    )


def changes(spark, *rows):
    return literal_table(spark, rows, f"key string, value int, {DELETED} boolean")


def test_upserts_deletes_time_travel_and_snapshots(spark, keyed, monkeypatch):
    assert keyed.latest_version() is None
    assert keyed.read().isEmpty()
    keyed.replace(changes(spark, ("a", 1, False), ("b", 1, False), (None, 1, False)), 0)
    keyed.upsert(
        changes(spark, (None, 2, False), ("c", 2, False), ("b", None, True)), 1
    )
    keyed.upsert(changes(spark, ("c", None, False)), 2)
    expected = {"a": 1, None: 2, "c": None}
    assert_same_rows(keyed.read().collect(), expected.items())
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 3)
    keyed.upsert(changes(spark), 3)
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) == 1
    assert_same_rows(keyed.read().collect(), expected.items())
    assert_same_rows(keyed.read(1).collect(), {**expected, "c": 2}.items())
    assert collect_rows(keyed.changes(1, 2)) == [("c", None)]


def test_appends_are_compacted_and_all_versions_remain_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(versioned, "FOLDER_FANOUT", 3)
    table = VersionedTable(spark, str(tmp_path), "key string, value int")
    for version in range(11):
        table.append(changes(spark, ("a", version, False)), version)
    table.append(changes(spark, ("a", -1, False)), 11)
    table.append(changes(spark, ("a", 11, False)), 11)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    for version in (0, 6, 7, 11):
        assert sorted(row["value"] for row in table.read(version).collect()) == [
            *range(version + 1)
        ]
    assert collect_rows(table.changes(6, 7)) == [("a", 7)]


def test_key_lookup_on_clustered_table_skips_most_rows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key string, value int", clustered_by=("key",)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.append(
            spark.range(200_000).selectExpr("id % 50000 AS key", "id AS value"), 0
        )
    result_df = table.read(only=literal_table(spark, [["77"]], "key string"))
    assert count_scanned_rows(result_df) <= 200_000 / 7
    assert sorted(row["value"] for row in result_df.collect()) == [
        *range(77, 200_000, 50_000)
    ]


def test_upsert_rejects_earlier_version(spark, keyed):
    keyed.upsert(changes(spark), 5)
    with pytest.raises(InputError, match="already past version 0"):
        keyed.upsert(changes(spark), 0)


def test_partial_write_is_ignored_and_can_be_retried(spark, keyed):
    keyed.upsert(changes(spark, ("a", 1, False)), 0)
    (committed_dir,) = Path(keyed.path).rglob("changes-*")
    uncommitted_dir = committed_dir.with_name("changes-0000000001-1")
    uncommitted_dir.mkdir()
    # Simulate a truncated file left by an interrupted job.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert (keyed.latest_version(), collect_rows(keyed.read())) == (0, [("a", 1)])
    keyed.upsert(changes(spark, ("a", 2, False)), 1)
    assert collect_rows(keyed.read()) == [("a", 2)]


def test_shared_folder_is_read_from_session_config(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert Path(workspace.new_folder(spark, "run")).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_files_are_deleted_on_exit(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        file = staged_df.inputFiles()[0]
    assert not filesystem.glob(spark, file)
