"""Parquet table layouts with idempotent writes.

A restarted job may replay its last batch. Each layout writes every batch to its own
directory, so a replay overwrites the previous attempt.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import extend, named_exprs
from clickloom.schemas import Schema
from clickloom.session import cached
from clickloom.sources.storage import (
    Location,
    ManagedFolder,
    read_table,
    read_table_or_empty,
)

_NO_LIMIT = (1 << 63) - 1


def _write_with_success_marker(df: DataFrame, path: str) -> None:
    """Overwrite a directory, adding a ``_SUCCESS`` marker to distinguish it from a partial write."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(path)


def _latest_committed_partition(
    root: Location, partition_col: str, before: int, multiple_of: int = 1
) -> int:
    candidates = (
        n for n in root.numbered(partition_col) if n < before and n % multiple_of == 0
    )
    return next(
        (n for n in candidates if (root / f"{partition_col}={n}/_SUCCESS").exists()), -1
    )


class BatchTable:
    """A table written in numbered batches and partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, location: str, schema: Schema):
        self.spark = spark
        self.location = location
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        _write_with_success_marker(self.schema.conform(df), self._folder(batch_id))

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return _latest_committed_partition(
            Location(self.spark, self.location), "batch", _NO_LIMIT
        )

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.location, self.schema)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as batches of upserts.

    Each batch writes only the changed keys, and readers take the latest row per key. Every
    ``full_every``-th batch is a full snapshot, which bounds how many batches a reader merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        keys: Sequence[str],
        full_every: int = 100,
    ):
        self.spark = spark
        self.schema = schema
        self.values = [name for name in schema if name not in keys]
        self._keys = keys
        self._full_every = full_every
        self._root = Location(spark, location)
        self._batches = BatchTable(spark, location, schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self._full_every == 0:
            updates_df = extend(self.schema.conform(df), batch=f"{batch_id}L")
            df = self._newest(self._history(batch_id).unionByName(updates_df))
        self._batches.write(df, batch_id)

    def read(self, before: int = _NO_LIMIT) -> DataFrame:
        """Return the latest row per key, optionally using only batch IDs below ``before``."""
        return self._newest(self._history(before))

    def read_with_earlier(self, before: int) -> DataFrame:
        """Return the current rows and their previous values in a single shuffle.

        The ``earlier_*`` columns hold the values prior to batch ``before``, or null for new keys.
        """
        previous_exprs = {
            f"earlier_{name}": f"max_by({name}, if(batch < {before}, batch, NULL))"
            for name in self.values
        }
        return self._newest(self._history(before, _NO_LIMIT), **previous_exprs)

    def last_batch(self) -> int:
        return self._batches.last_batch()

    def _history(self, *end_ids: int) -> DataFrame:
        """Read the batches needed to reconstruct the table just before each of the given batch IDs."""
        ranges = [
            range(
                _latest_committed_partition(self._root, "batch", end, self._full_every),
                end,
            )
            for end in end_ids
        ]
        batch_ids = (
            n
            for n in self._root.numbered("batch")
            if any(n in batch_range for batch_range in ranges)
        )
        paths = [f"{self._root.url}/batch={n}" for n in batch_ids]
        history_schema = Schema(self.schema, batch="bigint")
        if not paths:
            return history_schema.empty(self.spark)
        return (
            self.spark.read.schema(history_schema.ddl)
            .option("basePath", self._root.url)
            .parquet(*paths)
        )

    def _newest(self, history_df: DataFrame, **extra: str) -> DataFrame:
        latest_exprs = {name: f"max_by({name}, batch)" for name in self.values}
        return (
            history_df.groupBy(*self._keys)
            .agg(*named_exprs(**latest_exprs, **extra))
            .selectExpr(*self.schema, *extra)
        )


class SnapshotTable:
    """A versioned table that writes each full snapshot to a new ``version=N`` directory.

    Readers use the latest committed version, so a failed write leaves the table unchanged.
    A writer expires its own old versions, but never those written by another run.
    """

    VERSIONS_KEPT = 5

    def __init__(self, spark: SparkSession, location: str, schema: Schema):
        self.spark = spark
        self.schema = schema
        self._root = Location(spark, location)
        self._written: list[ManagedFolder] = []
        if not all(name.startswith("version=") for name in self._root.names()):
            raise FileExistsError(
                f"{location} holds something other than versions of a table"
            )

    def _folder(self, version: int) -> Location:
        return self._root / f"version={version}"

    def latest_version(self, before: int = _NO_LIMIT) -> int:
        """Return the latest committed version below ``before``, or -1 if there is none."""
        return _latest_committed_partition(self._root, "version", before)

    def read(self, before: int = _NO_LIMIT) -> DataFrame:
        version = self.latest_version(before)
        if version < 0:
            return self.schema.empty(self.spark)
        return read_table(self.spark, self._folder(version).url, self.schema)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write a snapshot as the given version, defaulting to the next one."""
        version_dir = self._folder(
            self.latest_version() + 1 if version is None else version
        )
        if not version_dir.exists():
            self._written.append(ManagedFolder(self.spark, version_dir.url))
        _write_with_success_marker(self.schema.conform(df), version_dir.url)
        while len(self._written) > self.VERSIONS_KEPT:
            self._written.pop(0).remove()


class HashPartitionedTable:
    """A write-once table partitioned by key hash, so selective key lookups read only a few files."""

    PART_ROWS = 50_000
    SLOTS = 1 << 16

    def __init__(
        self, spark: SparkSession, location: str, schema: Schema, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self._root = Location(spark, location)
        self._part_count = self._root / "_parts.json"
        self._slot = f"pmod(xxhash64({', '.join(keys)}), {self.SLOTS})"

    def is_complete(self) -> bool:
        return self._part_count.read_json() is not None

    def write(self, df: DataFrame) -> None:
        """Write the table, overwriting any previous attempt. Rebalancing splits skewed partitions across tasks."""
        with cached(self.schema.conform(df)) as df:
            num_partitions = min(
                1 << (df.count() // self.PART_ROWS).bit_length(), self.SLOTS
            )
            writer = (
                extend(df, part=f"{self._slot} % {num_partitions}")
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                self._root.url, mode="overwrite"
            )
        self._part_count.write_json(num_partitions)

    def slots_of(self, df: DataFrame) -> set[int]:
        """Return the distinct hash slots, in ``range(SLOTS)``, of the keys in ``df``."""
        return set(df.selectExpr(f"collect_set({self._slot})").first()[0])

    def read(self, slots: Collection[int] = range(SLOTS)) -> DataFrame:
        """Read only the partitions that contain the given hash slots."""
        num_partitions = self._part_count.read_json()
        partition_ids = {slot % num_partitions for slot in slots}.intersection(
            self._root.numbered("part")
        )
        paths = [
            f"{self._root.url}/part={partition_id}"
            for partition_id in sorted(partition_ids)
        ]
        return (
            self.spark.read.schema(self.schema.ddl).parquet(*paths)
            if paths
            else self.schema.empty(self.spark)
        )
