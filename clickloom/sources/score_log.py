"""The score log: one row per session and flush, stored in Parquet or a database table."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import extend
from clickloom.operators.ordering import over
from clickloom.schemas import SCORE_LOG
from clickloom.session import cached
from clickloom.sources.storage import Location
from clickloom.sources.topics import FolderSource

# The log's table name and column length limits in the reporting database.
DEFAULT_TABLE = "stream_events_log"
SESSION_ID_MAX_LENGTH = 100
EVENT_TYPE_MAX_LENGTH = 20

EXCEEDS_MAX_LENGTH = f"(length(session_id) > {SESSION_ID_MAX_LENGTH} OR length(event_type) > {EVENT_TYPE_MAX_LENGTH}) IS TRUE"

_IDS_PER_FLUSH = 1 << 30
_ID_BUCKETS = 1 << 10
_NO_ID = -(1 << 63) + 1


def with_log_ids(df: DataFrame, flush_expr: str) -> DataFrame:
    """Add a unique ``id`` that increases with the flush number and is deterministic across retries.

    Each flush has its own ID range, so ``df`` must contain complete flushes. Within a flush, sessions
    are numbered in interleaved hash buckets to avoid sending a large flush to a single task.
    :meth:`ScoreLog.append_new` offsets these IDs past those already in the log.
    """
    bucket_expr = f"pmod(hash(session_id), {_ID_BUCKETS})"
    index_expr = f"bigint(row_number() {over([f'bigint({flush_expr})', bucket_expr], 'session_id')} - 1) * {_ID_BUCKETS} + {bucket_expr}"
    checked_index_expr = (
        f"if(id < {_IDS_PER_FLUSH}, id, raise_error('too many sessions in one flush'))"
    )
    return extend(
        extend(df, id=index_expr),
        id=f"bigint({flush_expr}) * {_IDS_PER_FLUSH} + {checked_index_expr}",
    )


class _BatchStats(NamedTuple):
    rows: int
    too_wide: int
    low: int
    high: int


def _compute_batch_stats(df: DataFrame) -> _BatchStats:
    return _BatchStats(
        *df.selectExpr(
            "count(*)", f"count_if({EXCEEDS_MAX_LENGTH})", "min(id)", "max(id)"
        ).first()
    )


class ScoreLog(ABC):
    """A log that stores each ID once, making writes idempotent. Concurrent writers are not supported.

    ``sidecar_dir`` holds quarantined rows that exceed the column length limits, data archived by a
    reset, and the high-water mark of allocated IDs.
    """

    def __init__(self, spark: SparkSession, sidecar_dir: str):
        self.spark = spark
        self._aside = Location(spark, sidecar_dir)
        self.quarantine = FolderSource(spark, f"{self._aside.url}/too_wide", SCORE_LOG)
        self._last_id: int | None = None

    def append(self, df: DataFrame) -> None:
        """Append rows with their existing IDs, skipping IDs that are already in the log."""
        with cached(SCORE_LOG.conform(df)) as df:
            stats = _compute_batch_stats(df)
            if stats.rows:
                last_id = self._greatest_id()
                self._reserve(max(last_id, stats.high))
                self._store(df, stats, may_repeat=stats.low <= last_id)

    def append_new(self, df: DataFrame, reservation_file: Location, batch: int) -> None:
        """Append a consumer's batch from :func:`with_log_ids`, offsetting its IDs above the high-water mark.

        The IDs are reserved and recorded in the consumer's ``reservation_file`` before any rows are written.
        A retry therefore reuses the same IDs, and other consumers never do, regardless of their batch numbers.
        """
        with cached(SCORE_LOG.conform(df)) as df:
            stats = _compute_batch_stats(df)
            if not stats.rows:
                return
            reserved_batch, id_offset = reservation_file.read_json() or (None, None)
            if reserved_batch != batch:
                id_offset = max(self._greatest_id(), 0) + 1 - stats.low
                self._reserve(stats.high + id_offset)
                reservation_file.write_json((batch, id_offset))
            shifted_stats = stats._replace(
                low=stats.low + id_offset, high=stats.high + id_offset
            )
            self._store(
                extend(df, id=f"id + {id_offset}L"),
                shifted_stats,
                may_repeat=reserved_batch == batch,
            )

    def _greatest_id(self) -> int:
        last_reserved_id = (self._aside / "last_id.json").read_json()
        if self._last_id is None or last_reserved_id is None:
            existing_ids_df = (
                self.read().select("id").union(self.quarantine.read().select("id"))
            )
            self._last_id = existing_ids_df.selectExpr(
                f"coalesce(max(id), {_NO_ID}L)"
            ).first()[0]
        return max(
            self._last_id, _NO_ID if last_reserved_id is None else last_reserved_id
        )

    def _reserve(self, last_id: int) -> None:
        (self._aside / "last_id.json").write_json(last_id)

    def _store(self, df: DataFrame, stats: _BatchStats, may_repeat: bool) -> None:
        def filter_new_rows(
            condition: str, read_existing: Callable[[], DataFrame]
        ) -> DataFrame:
            if not may_repeat:
                return df.where(condition)
            return df.where(condition).join(
                read_existing().where(f"id BETWEEN {stats.low} AND {stats.high}"),
                "id",
                "anti",
            )

        if stats.too_wide:
            self.quarantine.append(
                filter_new_rows(EXCEEDS_MAX_LENGTH, self.quarantine.read)
            )
        if stats.too_wide < stats.rows:
            self._write(filter_new_rows(f"NOT {EXCEEDS_MAX_LENGTH}", self.read))

    def reset(self) -> None:
        """Reset the log to an empty table with the declared schema, creating it if necessary."""
        archive_dir = (
            self._aside
            / f"emptied/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self._empty(archive_dir / "log")
        if (quarantine_dir := Location(self.spark, self.quarantine.location)).exists():
            quarantine_dir.move_to(archive_dir / "too_wide")

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def _write(self, df: DataFrame) -> None: ...

    @abstractmethod
    def _empty(self, archive_dir: Location) -> None: ...


class FolderScoreLog(ScoreLog):
    """A score log stored as a plain Parquet table in a dedicated directory.

    A reset deletes nothing. It archives the old files to ``<location>.aside/emptied`` for manual cleanup.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        super().__init__(spark, f"{self.location}.aside")
        self._table = FolderSource(spark, self.location, SCORE_LOG)

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self) -> DataFrame:
        return self._table.stream()

    def _write(self, df: DataFrame) -> None:
        self._table.append(df)

    def _empty(self, archive_dir: Location) -> None:
        log_dir = Location(self.spark, self.location)
        if file_names := log_dir.names():
            is_table = log_dir.is_folder() and all(
                name.endswith(".parquet") for name in file_names
            )
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            if not is_table or reader.parquet(self.location).columns != list(SCORE_LOG):
                raise FileExistsError(
                    f"{self.location} holds something other than a score log"
                )
            log_dir.move_to(archive_dir)
        self._table.append(SCORE_LOG.empty(self.spark))


class DatabaseScoreLog(ScoreLog):
    """A score log stored in a JDBC table. ``options`` supplies the credentials and may override ``dbtable``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        quarantine: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, quarantine)
        column_types = f"session_id VARCHAR({SESSION_ID_MAX_LENGTH}), event_type VARCHAR({EVENT_TYPE_MAX_LENGTH})"
        self.options = {
            "url": url,
            "dbtable": DEFAULT_TABLE,
            "createTableColumnTypes": column_types,
            "truncate": "true",
            "numPartitions": "16",
            **(options or {}),
        }

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self.options | options)

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, **self.options)

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ID range."""
        bounds_query = f"(SELECT MIN(id) AS low, MAX(id) AS high FROM {self.options['dbtable']}) ends"
        min_id, max_id = self._load(dbtable=bounds_query).first()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": str(min_id or 0),
            "upperBound": str(max_id or 0),
        }
        return SCORE_LOG.conform(self._load(**partition_options))

    def _write(self, df: DataFrame) -> None:
        self._save(df, "append")

    def _empty(self, archive_dir: Location) -> None:
        self._save(SCORE_LOG.empty(self.spark), "overwrite")


def open_score_log(
    spark: SparkSession,
    location: str,
    quarantine: str | None = None,
    options: Mapping[str, str] | None = None,
) -> ScoreLog:
    """Open a database-backed log for a ``jdbc:`` URL, or a Parquet-backed log for any other location."""
    if not location.startswith("jdbc:"):
        return FolderScoreLog(spark, location)
    if not quarantine:
        raise ValueError(
            "a database log needs a folder for the rows that are too wide for it"
        )
    return DatabaseScoreLog(spark, location, quarantine, options)
