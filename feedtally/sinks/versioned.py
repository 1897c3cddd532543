"""Versioned Parquet tables for clusters without a table format that supports merges.

Each table is a directory of numbered versions. Every write attempt uses its own subdirectory, which is committed only
once Spark writes its ``_SUCCESS`` marker, and writing an existing version is a no-op. Failed writes therefore can't
corrupt stored data, and replaying a micro-batch after recovery is idempotent. A table supports one writer at a time.
Nothing is ever deleted: ``superseded()`` lists the directories that a retention policy may expire.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally import jvm
from feedtally.workspace import materialize_with_stats

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/version=(?P<number>\d+)_(?P<tag>[^/]+)_\w+)/_SUCCESS"
)


class Version(NamedTuple):
    number: int
    tag: str
    path: str


class VersionedTable:
    """Base class for listing, writing and loading committed table versions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.versions = self._list_versions()

    def read(self) -> DataFrame:
        return self._load([version.path for version in self._current()]).drop("version")

    def has(self, version_number: int) -> bool:
        return version_number < self.next_number()

    def next_number(self) -> int:
        return self.versions[-1].number + 1 if self.versions else 0

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer need."""
        active_versions = set(self._current())
        return [
            version.path for version in self.versions if version not in active_versions
        ]

    def _current(self) -> list[Version]:
        return self.versions

    def _write(self, df: DataFrame, version_number: int, tag: str) -> None:
        if self.has(version_number):
            return
        path = f"{self.path}/version={version_number:010d}_{tag}_{uuid.uuid4().hex}"
        writer = df.select(*self.schema.names).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self.versions.append(Version(version_number, tag, path))

    def _load(self, paths: Sequence[str]) -> DataFrame:
        """Read ``paths`` in a single scan, adding a string ``version`` column that sorts in write order."""
        schema = StructType([*self.schema]).add("version", "string")
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _list_versions(self) -> list[Version]:
        markers = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            jvm.glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS"),
        )
        versions = sorted(
            Version(int(marker["number"]), marker["tag"], marker["path"])
            for marker in markers
        )
        return list({version.number: version for version in versions}.values())


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, version_number: int) -> None:
        self._write(df, version_number, "rows")


class OverwriteTable(VersionedTable):
    """A small table that is fully overwritten on every write."""

    def replace(self, df: DataFrame, version_number: int) -> None:
        self._write(df, version_number, "full")

    def _current(self) -> list[Version]:
        return self.versions[-1:]


class KeyedTable(VersionedTable):
    """A table that keeps the row with the greatest ``newest_by`` per ``key``, breaking ties by the latest write.

    An upsert writes only its input rows. Once there are ``fan_in`` active versions, it also compacts recent versions
    into the new one, working backwards while each is at most twice the combined size of its successors. A large version
    is thus rewritten only when the changes reach half its size. A version's tag records the first version it covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        fan_in: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.newest_by = newest_by
        self.fan_in = fan_in

    def upsert(self, df: DataFrame, version_number: int) -> None:
        """Insert or update the rows in ``df``, which must have unique keys."""
        candidates = self._current()
        to_compact = []
        compaction_bytes = 0
        if len(candidates) >= self.fan_in:
            while candidates and (
                len(to_compact) < 2
                or self._bytes(candidates[-1:]) <= 2 * compaction_bytes
            ):
                compaction_bytes += self._bytes(candidates[-1:])
                to_compact.append(candidates.pop())
            existing_df = self._load([version.path for version in to_compact])
            df = self._newest(
                existing_df.unionByName(
                    df.withColumn("version", F.lit(f"{version_number:010d}"))
                )
            )
        self._write(
            df,
            version_number,
            to_compact[-1].tag if to_compact else f"since{version_number}",
        )

    def read(self) -> DataFrame:
        """Merge versions on read. If the changes are small and their keys can be broadcast, unchanged rows skip the shuffle."""
        if len(active_versions := self._current()) < 2:
            return super().read()
        base = self._load([active_versions[0].path])
        changes = self._load([version.path for version in active_versions[1:]])
        if self._bytes(active_versions[:1]) > 2 * self._bytes(active_versions[1:]):
            changed_hashes = materialize_with_stats(
                changes.select(F.xxhash64(*self.key).alias("_changed"))
            )
            if changed_hashes.fits_broadcast:
                broadcast_hashes = F.broadcast(changed_hashes.frame)
                join_condition = F.xxhash64(*self.key) == F.col("_changed")
                merged = self._newest(
                    base.join(broadcast_hashes, join_condition, "left_semi").union(
                        changes
                    )
                )
                return (
                    base.join(broadcast_hashes, join_condition, "left_anti")
                    .drop("version")
                    .union(merged)
                )
        return self._newest(base.union(changes))

    def _current(self) -> list[Version]:
        active_versions: list[Version] = []
        for version in self.versions:
            while active_versions and active_versions[-1].number >= int(
                version.tag.partition("since")[2]
            ):
                active_versions.pop()
            active_versions.append(version)
        return active_versions

    def _bytes(self, versions: Sequence[Version]) -> int:
        return sum(jvm.get_size_bytes(self.spark, version.path) for version in versions)

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        latest = df.groupBy(*self.key).agg(
            F.max_by(values, F.struct(*self.newest_by, "version")).alias("_values")
        )
        return latest.select(*self.key, "_values.*").select(*self.schema.names)
