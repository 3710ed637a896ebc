"""Versioned Parquet tables that remain readable after an interrupted write."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.skew import spread_join
from trendlift.sources import files
from trendlift.sources.tables import MissingTableError, write_partitioned_parquet

_VERSION = "_version"
_BUCKET = "key_bucket"


class _Commit(NamedTuple):
    version: int
    full: bool
    path: str


class VersionedTable:
    """A merge-on-read table of numbered Parquet versions, each visible only once committed.

    A version is either a full snapshot or a delta of changed rows. Without ``keys``, deltas are
    appended. With ``keys``, they are upserted, replacing all earlier rows with the same key; set
    ``repeated_keys`` if a key can have many rows, so that reads salt the hot keys. After
    ``max_changes`` deltas the table is compacted into a new snapshot; None disables compaction.

    With ``bucket_by``, snapshots are hash-partitioned and sorted by that column so that `read`
    can skip data. The number of ``buckets`` must not change over the lifetime of the table.

    Writing an existing version is a no-op, so replaying a batch is idempotent. Concurrent writers
    are not supported. Old versions are never deleted; see `superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        repeated_keys: bool = False,
        max_changes: int | None = 32,
        bucket_by: str | None = None,
        buckets: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.repeated_keys = repeated_keys
        self.max_changes = max_changes
        self.bucket_by = bucket_by
        self.buckets = buckets

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        commits = self._live()
        return commits[-1].version + 1 if commits else 0

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If ``near`` is given, the snapshot is pruned to the buckets that its rows hash to.
        """
        commits = self._live(version)
        if not commits:
            raise MissingTableError(f"no finished version of the table at {self.path}")
        snapshot = self.spark.read.parquet(commits[0].path)
        if near is not None:
            matching_buckets = near.select(self._bucket()).distinct().take(self.buckets)
            snapshot = snapshot.filter(
                F.col(_BUCKET).isin([bucket for (bucket,) in matching_buckets])
            )
        snapshot = snapshot.drop(_BUCKET)
        if len(commits) == 1:
            return snapshot
        changes = self.spark.read.parquet(*(commit.path for commit in commits[1:]))
        if self.keys and len(commits) > 2:
            latest_versions = changes.groupBy(self.keys).agg(
                F.max(_VERSION).alias(_VERSION)
            )
            changes = self._sift(changes, latest_versions, "left_semi")
        return self._apply(snapshot, changes.drop(_VERSION))

    def replace(self, rows: DataFrame, version: int | None = None) -> bool:
        """Overwrite the table with ``rows``. Return whether a new version was written."""
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return False
        self._write(rows, version, "full")
        return True

    def merge(self, rows: DataFrame, version: int | None = None) -> bool:
        """Upsert ``rows``, matching on non-null keys. Return whether a new version was written."""
        commits = self._live()
        next_version = commits[-1].version + 1 if commits else 0
        version = next_version if version is None else version
        if version < next_version:
            return False
        if not commits:
            self._write(rows, version, "full")
        elif self.max_changes is not None and len(commits) > self.max_changes:
            self._write(self._apply(self.read(), rows), version, "full")
        else:
            self._write(
                rows.withColumn(_VERSION, F.lit(version).cast("long")),
                version,
                "changes",
            )
        return True

    def superseded(self) -> list[str]:
        """Return the folders older than the latest snapshot, for a retention job to expire."""
        commits = self._live()
        return [
            c.path
            for c in self._attempts()
            if commits and c.version < commits[0].version
        ]

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        if self.keys:
            snapshot = self._sift(
                snapshot, changes.select(self.keys).distinct(), "left_anti"
            )
        return snapshot.unionByName(changes)

    def _sift(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self.repeated_keys:
            return spread_join(rows, keys, keys.columns, how).select(rows.columns)
        return rows.join(keys, keys.columns, how).select(rows.columns)

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.bucket_by).cast("string")), F.lit(self.buckets)
        )

    def _write(self, rows: DataFrame, version: int, commit_type: str) -> None:
        # Each attempt writes to a unique folder, so retries need no cleanup.
        path = files.join_path(
            self.path, f"{version:012d}-{commit_type}-{uuid4().hex[:8]}"
        )
        if self.bucket_by and commit_type == "full":
            bucketed = rows.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            write_partitioned_parquet(
                bucketed.sortWithinPartitions(_BUCKET, self.bucket_by), path, _BUCKET
            )
        else:
            rows.write.parquet(path)

    def _attempts(self) -> list[_Commit]:
        attempts = []
        for path in files.glob_paths(self.spark, self.path, "[0-9]*-{full,changes}-*"):
            name = path.rpartition("/")[2]
            version, commit_type, _ = name.split("-")
            attempts.append(
                _Commit(
                    int(version),
                    commit_type == "full",
                    files.join_path(self.path, name),
                )
            )
        return attempts

    def _live(self, version: int | None = None) -> list[_Commit]:
        """Return the latest committed snapshot and later deltas. Older folders are not checked."""
        commits: list[_Commit] = []
        for commit in reversed(self._attempts()):
            is_in_range = version is None or commit.version <= version
            if is_in_range and files.is_write_complete(self.spark, commit.path):
                commits.insert(0, commit)
                if commit.full:
                    return commits
                version = commit.version - 1
        return []
