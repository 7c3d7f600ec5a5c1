"""A versioned Parquet table with crash-safe appends and upserts.

Each write creates a numbered directory, which is committed once Spark writes its ``_SUCCESS``
marker. Rewriting a version overwrites that directory, so batch retries are idempotent. Earlier
directories are immutable, so between snapshots an upsert's cost depends only on its own rows.

Directories are nested by version number and traversed newest first, so the listing cost of a read
or write does not grow with the table's history.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from fuelstats.errors import InputError
from fuelstats.operators.joins import filter_by_keys
from fuelstats.sources import filesystem
from fuelstats.sources.tables import replacing

# Optional tombstone flag on upserted rows; when true, the row's key is deleted from the table.
DELETED = "_deleted"

# After this many versions, upserts are compacted into a snapshot, and appends into one directory.
SNAPSHOT_EVERY = 50

# Maximum number of versions, or subdirectories of versions, per directory.
FOLDER_FANOUT = 100
_FOLDER_DEPTH = 3

_BUCKETS = 4096

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_COMMITTED_FOLDER_PATTERN = re.compile(
    rf"/({_SNAPSHOT}|{_CHANGES})-(\d+)-(\d+)/_SUCCESS\Z"
)


class _Commit(NamedTuple):
    """A commit directory covering ``span`` versions up to and including ``version``.

    Commits sort by version; within a version, a compacted commit sorts after those it supersedes.
    """

    version: int
    kind: str
    span: int = 1


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: the latest snapshot under ``path`` plus later changes. Single writer.

    With ``keys``, a change replaces the row with the same key; without, changes are appended. Rows
    are clustered by a hash of the ``clustered_by`` columns, so selective reads on those columns
    skip the remaining data. Directories superseded by compaction are needed only to read old
    versions, and may be expired.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next((commit.version for commit in self._newest_first()), None)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a full snapshot of the table at ``version``."""
        self._write(rows, _Commit(version, _SNAPSHOT))

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` as the changes of ``version``.

        Compaction is tiered: every ``SNAPSHOT_EVERY`` commits in one tier are copied into a single
        commit in the next. Readers thus open few directories, and write amplification stays low.
        """
        self._write(rows, _Commit(version, _CHANGES))
        span = 1
        while (version + 1) % (span * SNAPSHOT_EVERY) == 0:
            span *= SNAPSHOT_EVERY
        if span > 1:
            snapshot, changes = self._parts_in_force(version - 1)
            if not snapshot:
                recent_commits = [
                    commit for commit in changes if commit.version > version - span
                ]
                compacted_df = self._scan([*recent_commits, _Commit(version, _CHANGES)])
                self._write(compacted_df, _Commit(version, _CHANGES, span))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, which must be unique by key, as the changes of ``version``."""
        self._write(rows, _Commit(version, _CHANGES))
        if len(self._parts_in_force(None)[1]) >= SNAPSHOT_EVERY:
            self.replace(self.read(version), version)

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``only`` holds distinct, materialized key values to filter by, and must include all
        ``clustered_by`` columns. Non-matching rows are pruned, or filtered out during the scan.
        """
        snapshot, changes = self._parts_in_force(version)
        predicate = lit(True)
        if only is not None and self.clustered_by:
            buckets = only.select(self._bucket()).distinct().collect()
            predicate = expr(
                f"_bucket IN ({', '.join(str(row[0]) for row in buckets) or -1})"
            )

        def scan(commits: list[_Commit]) -> DataFrame:
            rows = self._scan(commits).filter(predicate).drop("_bucket")
            return rows if only is None else filter_by_keys(rows, only)

        if not self.keys or not changes:
            return scan(snapshot + changes).select(*self.columns)
        latest_df = (
            scan(changes) if len(changes) == 1 else self._latest_per_key(scan(changes))
        )
        upserted_df = latest_df.filter(~col(DELETED)).select(*self.columns)
        if not snapshot:
            return upserted_df
        key = struct(*self.keys).alias("_key")
        unchanged_df = (
            scan(snapshot)
            .select("*", key)
            .join(latest_df.select(key), "_key", "left_anti")
        )
        return unchanged_df.select(*self.columns).unionByName(upserted_df)

    def can_read(self, version: int) -> bool:
        """Return whether a snapshot exists at or before ``version``."""
        return bool(self._parts_in_force(version)[0])

    def has_history_since(self, version: int) -> bool:
        """Return whether a snapshot at or before ``version`` and all later versions still exist."""
        snapshot, _ = self._parts_in_force(version)
        if not snapshot:
            return False
        since = snapshot[0].version
        latest = self.latest_version()
        return len(self._single_changes(since, latest)) == latest - since

    def changes(self, after: int, until: int) -> DataFrame:
        """Return the change rows from version ``after`` (exclusive) to ``until`` (inclusive)."""
        return self._scan(self._single_changes(after, until)).select(*self.columns)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.clustered_by), lit(_BUCKETS))

    def _folder(self, commit: _Commit) -> str:
        levels = range(_FOLDER_DEPTH, 0, -1)
        parents = (f"{commit.version // FOLDER_FANOUT**level:08d}" for level in levels)
        return filesystem.join(
            self.path, *parents, f"{commit.kind}-{commit.version:010d}-{commit.span}"
        )

    def _newest_first(self, until: int | None = None) -> Iterator[_Commit]:
        """Iterate over completed commits up to ``until``, newest first. Listing is lazy."""
        max_version = math.inf if until is None else until

        def walk(folder: str, level: int) -> Iterator[_Commit]:
            if level:
                for child in reversed(
                    filesystem.glob(self.spark, f"{folder}/{'[0-9]' * 8}")
                ):
                    if int(child[-8:]) * FOLDER_FANOUT**level <= max_version:
                        yield from walk(child, level - 1)
            else:
                markers = filesystem.glob(self.spark, f"{folder}/*/_SUCCESS")
                matches = filter(None, map(_COMMITTED_FOLDER_PATTERN.search, markers))
                commits = (
                    _Commit(int(match[2]), match[1], int(match[3])) for match in matches
                )
                yield from sorted(
                    (c for c in commits if c.version <= max_version), reverse=True
                )

        return walk(self.path, _FOLDER_DEPTH)

    def _single_changes(self, after: int, until: int) -> list[_Commit]:
        later_commits = takewhile(lambda c: c.version > after, self._newest_first())
        return [
            c for c in later_commits if c.version <= until and c[1:] == (_CHANGES, 1)
        ]

    def _parts_in_force(
        self, version: int | None
    ) -> tuple[list[_Commit], list[_Commit]]:
        changes, commits = [], self._newest_first(version)
        while commit := next(commits, None):
            if commit.kind == _SNAPSHOT:
                return [commit], changes
            changes.append(commit)
            if commit.span > 1:
                commits = self._newest_first(commit.version - commit.span)
        return [], changes

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, {DELETED} boolean, _bucket bigint"
        return self.spark.read.schema(schema).parquet(*map(self._folder, commits))

    def _latest_per_key(self, rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name not in self.keys))
        latest_df = rows.groupBy(*self.keys).agg(
            max_by(values, "_version").alias("_latest")
        )
        return latest_df.select(*self.keys, "_latest.*")

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        if (self.latest_version() or 0) > commit.version:
            raise InputError(
                f"{self.path} is already past version {commit.version}. "
                "A job that has lost its checkpoint must start again in a new folder."
            )
        output_df = rows.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ),
            lit(commit.version).cast("bigint").alias("_version"),
            DELETED if DELETED in rows.columns else lit(False).alias(DELETED),
        )
        if self.clustered_by:
            bucketed_df = output_df.withColumn("_bucket", self._bucket())
            output_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket"
            )
        writer = replacing(output_df, self._folder(commit)).format("parquet")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save()
