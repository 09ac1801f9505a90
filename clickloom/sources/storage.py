"""File and Parquet table utilities for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.schemas import Schema


class Location:
    """A path or URL, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = str(url).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.url}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.url)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. The target must not exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if target.exists() or not fs.rename(path, target_path):
            raise OSError(f"{self.url} could not be moved to {target.url}")

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def stored_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """List the names of direct children, excluding hidden and marker files."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        child_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def numbered(self, column: str) -> list[int]:
        """Return the partition values of the ``column=N`` subfolders in descending order."""
        entries = (name.partition("=") for name in self.names())
        return sorted(
            (int(value) for name, _, value in entries if name == column), reverse=True
        )

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value))

    def read_json(self) -> Any:
        """Return the parsed JSON, or None if the file is missing or was left empty by an interrupted write."""
        return json.loads(self.exists() and self.read_text() or "null")


class ManagedFolder(Location):
    """A folder created by the current run. Only these folders are safe for the run to delete."""

    def __init__(self, spark: SparkSession, url: str):
        super().__init__(spark, url)
        if self.exists():
            raise FileExistsError(f"{self.url} was not made by this run")
        self.make_folder()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


_SCOPED_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("scratch folders")


def shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage, deleted when its :func:`scratch_scope` or the application exits."""
    folder = ManagedFolder(
        spark, f"{shared_folder(spark)}/clickloom-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder.url


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block."""
    folders: list[ManagedFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and lets downstream reads
    benefit from column pruning.
    """
    spark = df.sparkSession
    table_path = f"{folder or scratch_folder(spark, 'step')}/rows"
    df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a Parquet table with its declared schema and column order."""
    return spark.read.schema(schema.ddl).parquet(location).selectExpr(*schema)


def read_table_or_empty(
    spark: SparkSession, location: str, schema: Schema
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    if Location(spark, location).exists():
        return read_table(spark, location, schema)
    return schema.empty(spark)


def replace_table(df: DataFrame, location: str) -> None:
    """Overwrite a Parquet table.

    Raises ``FileExistsError`` if the location contains anything other than a table with the
    same columns, so that a mistyped path cannot destroy unrelated data.
    """
    spark = df.sparkSession
    if names := Location(spark, location).names():
        is_table = all(name.startswith("part-") for name in names)
        if not is_table or spark.read.parquet(location).columns != df.columns:
            raise FileExistsError(f"{location} holds something other than this table")
    df.write.mode("overwrite").parquet(location)


def replace_partitions(
    df: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    The rebalance hint writes each small partition as one file and splits large ones across tasks.
    """
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(location)
