"""Tests for table read consistency after committed, failed and retried writes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from stayflow.scratch import (
    IterationCheckpointer,
    frees_scratch,
    materialize,
    short_lived_scratch,
)
from stayflow.session import run_in_parallel
from stayflow.sources import tables
from stayflow.sources.bookmarks import Bookmark
from stayflow.sources.tables import KeyedTable, Table
from tests.comparison import rows_of
from tests.samples import make_df


def make_key_value_df(spark, values_by_key: dict):
    return make_df(spark, values_by_key.items(), "key string, value int")


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_distinguishes_missing_table_from_empty_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(0))
    assert Table(spark, table.path).read().columns == ["id"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(0, 100, 1, 4).where(assert_true(col("id") < 99).isNull())
        )
    assert Table(spark, table.path).read().count() == 3
    table.append(spark.range(2))
    assert table.read().count() == 5


def test_versioned_writes_are_idempotent_and_old_snapshots_stay_readable(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    for version in (0, 1, 1):
        table.append(spark.range(4), version)
    snapshot_df = table.read()
    table.replace(spark.range(1))
    assert (
        table.read(before=1).count(),
        snapshot_df.count(),
        table.read().count(),
    ) == (4, 8, 1)


def test_upserts_and_deletes_across_compactions(spark, tmp_path):
    expected = {}
    for changes in (
        {"a": 1, None: 2, "z": 0},
        {"b": 3, None: 4},
        {"a": 0},
        {"a": 5, "b": 0},
        {},
        {None: 0, "c": 6},
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
        table.merge(make_key_value_df(spark, changes), delete_where=col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(rows_of(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(table.live_writes()) <= 3
    assert table.superseded_paths()
    assert not set(table.superseded_paths()) & {
        write.path for write in table.live_writes()
    }


def test_filtered_read_excludes_superseded_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for changes in ({"a": 1, "b": 1}, {"a": 2, "c": 1, "d": 1}, {"c": 2}):
        table.merge(make_key_value_df(spark, changes))
    assert sorted(rows_of(table.read(keep=lambda df: df.where("value = 1")))) == [
        ("b", 1),
        ("d", 1),
    ]


def test_long_running_writer_caches_directory_listing_and_compacts_appends(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.track_writes()
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_LEAST_APPENDS_TO_COMPACT", 4)
        patch.setattr(tables, "finished_folders", None)
        for version in (*range(9), 8):
            table.append(spark.range(version, version + 1, 1, 1), version)
            assert len(table.live_writes()) <= 4
    reader = Table(spark, str(tmp_path))
    assert reader.writes() == table.writes()
    assert sorted(rows_of(reader.read())) == list(zip(range(9)))


def test_large_changes_are_compacted_early(spark, tmp_path, nothing_fits_broadcast):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for n_rows, n_live_writes in ((100_000, 1), (10, 2), (50_000, 3), (10, 2)):
        table.merge(spark.range(0, n_rows, 1, 1))
        assert len(table.live_writes()) == n_live_writes
    assert table.read().count() == 100_000


def test_stale_checkpoints_are_deleted_after_each_iteration_and_job(spark):
    checkpoint_files = []

    @frees_scratch
    def increment_ids(df):
        checkpointer = IterationCheckpointer()
        for _ in range(3):
            df = checkpointer.store(df.selectExpr("id + 1 AS id"))
            checkpoint_files.append(get_first_input_file(df))
        assert [file.exists() for file in checkpoint_files] == [False, False, True]
        return df

    assert rows_of(increment_ids(spark.range(1))) == [(3,)]
    assert not checkpoint_files[-1].exists()


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(1)))
        assert get_first_input_file(scoped_df).exists()
    assert get_first_input_file(outer_df).exists()
    assert not get_first_input_file(scoped_df).exists()


def test_materialize_writes_to_checkpoint_directory(spark):
    file, *_ = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_bookmark_returns_latest_version_per_table(spark, tmp_path):
    bookmark = Bookmark(spark, f"{tmp_path}/bookmark")
    assert bookmark.versions() == {}
    for version in (9, 10, 10):
        bookmark.move({"hosts": 1, "bookings": version})
    assert bookmark.versions() == {"bookings": 10, "hosts": 1}
