"""Parquet tables with atomic, idempotent writes, which stay readable and writable after a job fails mid-write.

Plain Parquet cannot be updated in place, so every write goes to a new versioned directory under the table's path, and
is committed only once Spark has written its ``_SUCCESS`` marker. A table consists of its latest ``full`` directory plus
the ``part`` directories after it. Nothing is ever overwritten or deleted. A table supports one writer at a time.

A write may specify its version, as a stream does with its batch id. Writing an existing version is a no-op, and
``read(before=version)`` still returns the snapshot before that write, so a replayed batch takes effect exactly once.
"""

import re
import uuid
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lead, lit
from pyspark.sql.types import StructType

from stayflow.files import PARQUET_CODEC, finished_folders
from stayflow.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    has_large_input,
    join_null_safe,
    quoted,
)
from stayflow.scratch import materialize, scratch_path
from stayflow.session import shuffle_partitions
from stayflow.sources.buckets import read_buckets, write_buckets

_FOLDER_NAME = re.compile(r"(\d+)-(full|part)-\w+(?:-(\d+)buckets)?")

# Compact once the live commits reach both this count and this fraction of all commits so far. This keeps write
# amplification constant on average, however large the table grows.
_LEAST_APPENDS_TO_COMPACT = 64
_COMPACTION_SHARE = 0.25


class Commit(NamedTuple):
    """A completed write. At equal versions a full commit sorts last, because it includes the partial one."""

    version: int
    is_full: bool
    path: str
    n_buckets: int = 0


class Table:
    """A versioned table that supports full replacement and appends."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self._format = file_format
        self._bucket_by: Sequence[str] = ()
        self._schemas: dict[bool, StructType] = {}
        self._tracked: list[Commit] | None = None

    def track_writes(self) -> None:
        """Cache the commit list so directory listings do not slow down a long job. Only safe for the sole writer."""
        self._tracked = self._list_writes()

    def writes(self) -> Sequence[Commit]:
        """Return all commits, oldest first."""
        return self._list_writes() if self._tracked is None else self._tracked

    def live_writes(self, before: int | None = None) -> Sequence[Commit]:
        """Return the commits in the current snapshot, or in the snapshot just before the given version."""
        commits = self.writes()
        end = len(commits) if before is None else bisect_left(commits, (before,))
        return commits[
            next(
                (index for index in reversed(range(end)) if commits[index].is_full), 0
            ) : end
        ]

    def superseded_paths(self) -> list[str]:
        """Return paths a retention job can expire: those needed by neither the table nor a replay of its last write."""
        commits = self.writes()
        retained = self.live_writes(before=commits[-1].version) if commits else []
        return [commit.path for commit in commits if retained and commit < retained[0]]

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has any commits. A table that exists may still be empty."""
        commits = self.writes()
        return bool(commits) and (before is None or commits[0].version < before)

    def next_version(self) -> int:
        """Return the version that follows the latest commit."""
        commits = self.writes()
        return commits[-1].version + 1 if commits else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one just before the given version. Later writes do not affect it."""
        return self._scan(self._required(before))

    def last_written_rows(self) -> DataFrame:
        """Return the rows of the latest non-empty commit."""
        first_commit, *later_commits = self._required(None)
        for commit in reversed(later_commits):
            df = self._scan([commit])
            if not df.isEmpty():
                return df
        return self._scan([first_commit])

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame backed by the written files."""
        return self._scan([self._write(rows, version, is_full=True)])

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows``. Existing rows are rewritten only if the table is due for compaction."""
        version = self.next_version() if version is None else version
        if self._needs_compaction(self.live_writes(before=version)):
            self.compact(before=version)
        self._write(rows, version, is_full=False)

    def compact(self, before: int | None = None) -> None:
        """Rewrite the table as a single directory of plain files, preserving its rows and version."""
        self.replace(self.read(before), self._required(before)[-1].version)

    def _list_writes(self) -> list[Commit]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, finished_folders(self.spark, self.path))
        )
        entries = {
            (int(match[1]), match[2] == "full"): match for match in matches
        }.items()
        return sorted(
            Commit(*commit_id, f"{self.path}/{match[0]}", int(match[3] or 0))
            for commit_id, match in entries
        )

    def _needs_compaction(self, commits: Sequence[Commit]) -> bool:
        return (
            len(commits) >= _LEAST_APPENDS_TO_COMPACT
            and len(commits) >= _COMPACTION_SHARE * commits[-1].version
        )

    def _required(self, before: int | None) -> Sequence[Commit]:
        commits = self.live_writes(before)
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read ``commits`` using the schema of the first one."""
        first = commits[0]
        if first.is_full not in self._schemas:
            self._schemas[first.is_full] = self.spark.read.load(
                first.path, self._format
            ).schema
        schema = self._schemas[first.is_full]
        if first.n_buckets and len(commits) == 1 and self._bucket_by:
            return read_buckets(
                self.spark, first.path, schema, self._bucket_by, first.n_buckets
            )
        return self.spark.read.load(
            [commit.path for commit in commits], self._format, schema
        )

    def _buckets_for(self, rows: DataFrame, prior_commits: Sequence[Commit]) -> int:
        """Return the bucket count of ``prior_commits``, else one per shuffle partition, or 0 for a small input."""
        if not self._bucket_by:
            return 0
        if prior_commits:
            return prior_commits[0].n_buckets
        return shuffle_partitions(rows.sparkSession) if has_large_input(rows) else 0

    def _write(self, rows: DataFrame, version: int | None, is_full: bool) -> Commit:
        version = self.next_version() if version is None else version
        commits = self.writes()
        index = bisect_left(commits, (version, is_full))
        if index < len(commits) and commits[index][:2] == (version, is_full):
            return commits[index]
        name = f"{version:08d}-{'full' if is_full else 'part'}-{uuid.uuid4().hex[:12]}"
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self._format == "parquet":
            options["compression"] = PARQUET_CODEC
        if n_buckets := self._buckets_for(
            rows, [] if is_full else self.live_writes(before=version)
        ):
            commit = Commit(
                version, is_full, f"{self.path}/{name}-{n_buckets}buckets", n_buckets
            )
            write_buckets(rows, commit.path, self._bucket_by, n_buckets, **options)
        else:
            commit = Commit(version, is_full, f"{self.path}/{name}")
            rows.write.save(commit.path, self._format, **options)
        self._schemas[is_full] = rows.schema
        if self._tracked is not None:
            insort(self._tracked, commit)
        return commit


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    A merge writes only the changed rows, which supersede older ones when the table is read. To keep reads cheap, the
    table is compacted every ``max_parts`` merges, and sooner if the changes grow to a quarter of its size.

    If ``bucket_by`` names some or all of the key columns, a large table is bucketed. Changes are then co-located with
    the rows they supersede, so reads need no shuffle and large changes need no early compaction. ``bucket_by`` must
    never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_parts: int = 16,
        bucket_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._bucket_by = bucket_by
        self._max_parts = max_parts

    def read(
        self,
        before: int | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        since: int = 0,
    ) -> DataFrame:
        """Read the current snapshot, or the one just before the given version.

        ``keep`` is a filter or semi-join applied before the rows are shuffled. ``since`` skips commits before that
        version, so only rows changed in or after it are returned.
        """
        live_commits = self._required(before)
        commits = [commit for commit in live_commits if commit.version >= since]
        if not commits:
            return self._scan(live_commits[:1]).limit(0)
        *prior_commits, latest_commit = commits
        delta_commits = [commit for commit in commits if not commit.is_full]
        if (
            prior_commits
            and latest_commit.n_buckets
            and not fits_broadcast(self._scan(delta_commits))
        ):
            next_version = lead("_version").over(
                Window.partitionBy(*map(quoted, self.key)).orderBy("_version")
            )
            current_df = (
                self._by_bucket(commits)
                .withColumn("_next", next_version)
                .where("_next IS NULL")
            )
            return keep(_upserts(current_df.drop("_next")))
        df = keep(
            self._scan([latest_commit])
            if latest_commit.is_full
            else _upserts(self._scan([latest_commit]))
        )
        if not prior_commits:
            return df

        prior_dfs = [
            self._scan([base]).selectExpr("*", "-1L AS _version")
            for base in prior_commits
            if base.is_full
        ]
        if len(delta_commits) > 1:
            prior_dfs.append(
                self._scan(delta_commits[:-1]).where("NOT _deleted").drop("_deleted")
            )
        candidates = keep(reduce(DataFrame.unionByName, prior_dfs))
        changed_keys = self._scan(delta_commits).selectExpr(
            *self.key, "_version AS _changed_in"
        )
        unchanged_df = join_null_safe(
            candidates,
            changed_keys,
            self.key,
            "left_anti",
            also="_changed_in > _version",
        )
        return unchanged_df.drop("_version").unionByName(df)

    def read_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read at least the rows matching ``keys``, for use in a join with them.

        If the table is bucketed and ``keys`` is large, no filter is applied, as the join does not shuffle the table.
        """
        if self._required(before)[0].n_buckets and has_large_input(keys):
            return self.read(before)
        return self.read(
            before,
            keep=lambda rows: rows.join(keys.select(*self.key), self.key, "left_semi"),
        )

    def every_written_row(self) -> DataFrame:
        """Scan current and superseded rows without merging, for max aggregates that superseded rows cannot affect."""
        commits = self._required(None)
        return (
            self._by_bucket(commits).drop("_version", "_deleted")
            if commits[0].n_buckets
            else self._scan(commits)
        )

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` with the table's bucketing, so they can be merged without another shuffle."""
        if not (n_buckets := self._buckets_for(rows, self.live_writes())):
            return materialize(rows)
        path = scratch_path(self.spark, "staged")
        write_buckets(rows, path, self._bucket_by, n_buckets, compression=PARQUET_CODEC)
        return read_buckets(
            rows.sparkSession, path, rows.schema, self._bucket_by, n_buckets
        )

    def merge(
        self,
        changes: DataFrame,
        version: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``changes``, which must have one row per key. Rows matching ``delete_where`` delete their key."""
        version = self.next_version() if version is None else version
        is_deleted = (
            lit(False) if delete_where is None else coalesce(delete_where, lit(False))
        )
        if not self.exists(before=version):
            self._write(changes.where(~is_deleted), version, is_full=True)
            return
        delta_df = changes.withColumns(
            {"_version": lit(version).cast("long"), "_deleted": is_deleted}
        )
        self.append(delta_df, version)

    def _by_bucket(self, commits: Sequence[Commit]) -> DataFrame:
        """Union all rows of ``commits``. Spark's union keeps the same bucket of each commit in the same task."""

        def scan_with_metadata(commit: Commit) -> DataFrame:
            is_deleted = lit(False) if commit.is_full else col("_deleted")
            return self._scan([commit]).withColumns(
                {"_version": lit(commit.version), "_deleted": is_deleted}
            )

        return reduce(DataFrame.unionByName, map(scan_with_metadata, commits))

    def _needs_compaction(self, commits: Sequence[Commit]) -> bool:
        if not 1 < len(commits) <= self._max_parts or commits[0].n_buckets:
            return len(commits) > self._max_parts
        base = self._scan(commits[:1])
        changes = self._scan(commits[1:])
        return not fits_broadcast(changes) and estimate_size_bytes(
            changes
        ) > _COMPACTION_SHARE * estimate_size_bytes(base)


def _upserts(changes: DataFrame) -> DataFrame:
    return changes.where("NOT _deleted").drop("_version", "_deleted")
