"""Versioned Parquet tables with atomic commits, for jobs that may be interrupted at any time.

Every write goes to a new numbered folder and becomes visible once it is committed. Versions are
immutable, so readers never see a partial write, and a DataFrame stays pinned to the version it was read
from. Each table supports a single writer at a time.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, desc, expr

from marquee.plans.joins import filter_by_keys
from marquee.plans.ranking import first_per_group
from marquee.schemas import parse_column_types
from marquee.sources import storage
from marquee.sources.tables import conform_to_schema

FULL = "full"
CHANGES = "changes"

# A partition is compacted after this many change sets, which bounds the cost of reading it.
MAX_CHANGE_SETS = 8
# Number of full snapshots, along with their change sets, retained for readers that may still be using them.
KEPT_FULL_VERSIONS = 10
# Default bucket count for tables that grow with the number of users. Aim for a few hundred megabytes per bucket.
BUCKETS = 32


class Version(NamedTuple):
    """A committed write: either a full snapshot of the table or a change set on top of earlier versions."""

    number: int
    kind: str
    path: str


class PartitionVersion(NamedTuple):
    """One partition's data within a version: either a full snapshot of the partition or a change set."""

    partition: str
    whole: bool
    version: int
    path: str


class VersionedTable:
    """A table that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._written_here: list[Version] = []

    @property
    def checkpoint(self) -> str:
        """Streaming checkpoint location, kept inside the table folder so that the two always move together."""
        return storage.join(self.folder, "_stream")

    def last_version(self) -> int | None:
        """Return the latest version number, or None if nothing has been written."""
        return next((version.number for version in self._newest_first()), None)

    def has_version(self, version: int) -> bool:
        """Return whether the table is at ``version`` or later."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return self._scan(self._live_versions())

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, FULL, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, CHANGES, version)

    def _newest_first(self) -> Iterator[Version]:
        for name in storage.iter_committed_subfolders(self.spark, self.folder):
            number, kind, _ = name.split("-")
            yield Version(int(number), kind, storage.join(self.folder, name))

    def _live_versions(self) -> list[Version]:
        """Return the latest full snapshot, if any, and all later change sets, oldest first."""
        live_versions = []
        for version in self._newest_first():
            live_versions.append(version)
            if version.kind == FULL:
                break
        return live_versions[::-1]

    def _scan(self, versions: Sequence[Version | PartitionVersion]) -> DataFrame:
        if not versions:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in parse_column_types(self.schema).items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        self._commit(conform_to_schema(df, self.schema).write, kind, version)

    def _commit(self, writer: DataFrameWriter, kind: str, version: int | None) -> None:
        latest_version = self.last_version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif latest_version is not None and version <= latest_version:
            raise ValueError(
                f"{self.folder} is at version {latest_version}; cannot write version {version}"
            )
        # The random suffix prevents a retry from colliding with files left by an interrupted attempt.
        path = storage.join(
            self.folder, f"{version:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        writer.parquet(path)
        storage.commit(self.spark, path)
        self._written_here.append(Version(version, kind, path))
        # Keep a long-running writer from filling the disk. Only versions written by this instance are deleted.
        for expired_version in self._expired():
            self._written_here.remove(expired_version)
            file_system, expired_path = storage.resolve_hadoop_path(
                self.spark, expired_version.path
            )
            file_system.delete(expired_path, True)

    def _expired(self) -> list[Version]:
        snapshot_indices = [
            index
            for index, version in enumerate(self._written_here)
            if version.kind == FULL
        ]
        return (
            self._written_here[: snapshot_indices[-KEPT_FULL_VERSIONS]]
            if len(snapshot_indices) >= KEPT_FULL_VERSIONS
            else []
        )


class PartitionedTable(VersionedTable):
    """A growing table whose versions are partitioned by the low-cardinality SQL expression ``partition``.

    A batch reads only the partitions it touches. A partition with too many change sets is compacted as part of
    the next write, which keeps its file count low without rewriting the other partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, partition: str):
        super().__init__(spark, folder, schema)
        self._partition_by = partition
        self._listed: dict[Version, list[PartitionVersion]] = {}

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return self._assemble(self._partitions().values())

    def read_around(self, df: DataFrame) -> DataFrame:
        """Return the current rows of only the partitions that the rows of ``df`` map to."""
        partitions = self._partitions()
        affected_partitions = (
            df.select(self._partition()).distinct().collect() if partitions else []
        )
        return self._assemble(
            [partitions[name] for (name,) in affected_partitions if name in partitions]
        )

    def _partition(self) -> Column:
        return expr(self._partition_by).cast("string")

    def _assemble(self, partitions: Collection[list[PartitionVersion]]) -> DataFrame:
        return self._scan(
            [
                part_version
                for part_versions in partitions
                for part_version in part_versions
            ]
        )

    def _overlay(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(existing_df)

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        partitions = self._partitions() if kind == CHANGES else {}
        partitions_to_compact = {
            name: part_versions
            for name, part_versions in partitions.items()
            if len(part_versions) > MAX_CHANGE_SETS
        }
        df = conform_to_schema(df, self.schema)
        if partitions_to_compact:
            df = self._overlay(self._assemble(partitions_to_compact.values()), df)
        partitioned_df = df.withColumn("part", self._partition()).withColumn(
            "whole", col("part").isin(*partitions_to_compact)
        )
        # Unlike a plain repartition, the rebalance hint splits a skewed partition across several tasks.
        partitioned_df = partitioned_df.hint("rebalance", "part").sortWithinPartitions(
            "part", "whole", *df.columns
        )
        self._commit(partitioned_df.write.partitionBy("part", "whole"), kind, version)

    def _partitions(self) -> dict[str, list[PartitionVersion]]:
        """Return each partition's live versions, oldest first. Versions are immutable, so file listings are cached."""
        listing_cache = self._listed
        self._listed = {
            version: (
                listing_cache[version]
                if version in listing_cache
                else self._pieces_of(version)
            )
            for version in self._live_versions()
        }
        partitions = {}
        for part_version in chain.from_iterable(self._listed.values()):
            partitions[part_version.partition] = (
                [part_version]
                if part_version.whole
                else [*partitions.get(part_version.partition, ()), part_version]
            )
        return partitions

    def _pieces_of(self, version: Version) -> list[PartitionVersion]:
        part_versions = set()
        for file in self._scan([version]).inputFiles():
            if not (
                match := re.search("part=([^/]+)/whole=(true|false)(?=/[^/]+$)", file)
            ):
                raise ValueError(
                    f"{self.folder} is not partitioned; build the table again in a new folder"
                )
            part_versions.add(
                PartitionVersion(
                    match[1],
                    match[2] == "true",
                    version.number,
                    storage.join(version.path, match[0]),
                )
            )
        return list(part_versions)

    def _expired(self) -> list[Version]:
        num_retained = KEPT_FULL_VERSIONS * MAX_CHANGE_SETS
        if len(self._written_here) <= num_retained:
            return []
        referenced_versions = {
            part_version.version
            for part_versions in self._partitions().values()
            for part_version in part_versions
        }
        # Retain the oldest live version even if none of its data is live, because it supersedes all earlier versions.
        referenced_versions.add(min(self._listed).number)
        # A stable sort keeps the superseded versions in the order in which they became unreferenced.
        self._written_here.sort(
            key=lambda version: version.number in referenced_versions
        )
        return [
            version
            for version in self._written_here
            if version.number not in referenced_versions
        ][:-num_retained]


class KeyedTable(PartitionedTable):
    """A table with one current row per key, hash-bucketed by the first key column.

    An upsert writes only the changed rows. ``buckets`` applies to a new table; an existing one keeps its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        buckets: int = 1,
    ):
        super().__init__(spark, folder, schema, f"xxhash64({key[0]})")
        self.key = list(key)
        self._buckets = buckets

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``df`` on the first key column."""
        return filter_by_keys(self.read_around(df), df, self.key[0])

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows of ``changes_df``, which must have unique, non-null keys."""
        self.append(changes_df, version)

    def _partition(self) -> Column:
        num_buckets = next(
            (int(name.partition("of")[2]) for name in self._partitions()), self._buckets
        )
        return expr(
            f"concat(pmod({self._partition_by}, {num_buckets}), 'of{num_buckets}')"
        )

    def _assemble(self, partitions: Collection[list[PartitionVersion]]) -> DataFrame:
        base_df = self._scan([part_versions[0] for part_versions in partitions])
        if not (
            change_sets := [
                part_version
                for part_versions in partitions
                for part_version in part_versions[1:]
            ]
        ):
            return base_df
        # Folder names start with the zero-padded version number, so sorting by path sorts by version.
        changes_df = self._scan(change_sets).withColumn(
            "_path", col("_metadata.file_path")
        )
        return self._overlay(
            base_df,
            first_per_group(changes_df, self.key, [desc("_path")]).drop("_path"),
        )

    def _overlay(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(
            existing_df.join(changes_df.select(*self.key), self.key, "left_anti")
        )
