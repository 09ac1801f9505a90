"""Base classes for streaming jobs: checkpointing, run modes and result tables."""

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.schemas import Schema
from clickloom.session import session_settings
from clickloom.sources.batches import KeyedTable

TRIGGER_SECONDS = 5
IDLE_SECONDS = 60


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults that keep state off-heap and partitioned across all cores, omitting keys already set."""
    state_package = "org.apache.spark.sql.execution.streaming.state"
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": f"{state_package}.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


class Job(ABC):
    """Consumes a source and stores its checkpoints and tables under ``location``.

    A new job with the same location resumes from the last checkpoint. A failed batch stops
    the job and is replayed on the next start.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def drain(self, flush: bool = True) -> list[int]:
        """Process all available input, then stop. Return the input row counts of the most recent batches.

        Groups closed by the last batch need one extra batch to be emitted. Callers that are
        about to supply more input can skip it with ``flush=False``.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def finish(self) -> None:
        """Drain the source at end of input and flush any groups that are still open."""
        self.drain()

    def run_until_idle(
        self,
        idle_seconds: float = IDLE_SECONDS,
        interval_seconds: float = TRIGGER_SECONDS,
    ) -> None:
        """Drain the source every ``interval_seconds`` until it has been idle for ``idle_seconds``, then finish."""
        last_input_time = time.monotonic()
        while True:
            start_time = time.monotonic()
            if self.drain():
                last_input_time = time.monotonic()
            elif start_time - last_input_time >= idle_seconds:
                return self.finish()
            time.sleep(max(start_time + interval_seconds - time.monotonic(), 0))


class StreamJob(Job):
    """A job backed by a single streaming query."""

    # Whether the query can run continuously instead of having to stop each time it catches up.
    can_stand = True

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def _start(self, flush: bool = True, **trigger_options: object) -> StreamingQuery:
        writer = self._writer().option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        flush_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(flush).lower()
        }
        with session_settings(self.spark, _state_settings(self.spark) | flush_settings):
            return writer.trigger(**trigger_options).start()

    def start(self, interval_seconds: float = TRIGGER_SECONDS) -> list[StreamingQuery]:
        """Start the job in the background and return its queries. The first query reads the source."""
        if not self.can_stand:
            raise ValueError(
                "with a batch limit this job has to be run by drain or run_until_idle"
            )
        return [self._start(processingTime=f"{interval_seconds} seconds")]

    def drain(self, flush: bool = True) -> list[int]:
        query = self._start(flush, availableNow=True)
        query.awaitTermination()
        return [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    def run_until_idle(
        self,
        idle_seconds: float = IDLE_SECONDS,
        interval_seconds: float = TRIGGER_SECONDS,
    ) -> None:
        if not self.can_stand:
            return super().run_until_idle(idle_seconds, interval_seconds)
        source_query, *_ = queries = self.start(interval_seconds)
        last_batch_id, last_input_time = -1, time.monotonic()
        try:
            while not any(query.awaitTermination(1) for query in queries):
                if new_progress := [
                    p
                    for p in source_query.recentProgress
                    if p.numInputRows and p.batchId > last_batch_id
                ]:
                    last_batch_id, last_input_time = (
                        new_progress[-1].batchId,
                        time.monotonic(),
                    )
                if (
                    time.monotonic() - last_input_time >= idle_seconds
                    and not source_query.status["isTriggerActive"]
                ):
                    break
        finally:
            for query in queries:
                query.stop()
        return self.finish()


class UpsertingJob(StreamJob):
    """Upserts the updated rows of a streaming aggregation into a keyed table."""

    def __init__(
        self,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        location: str,
        schema: Schema | None = None,
    ):
        super().__init__(aggregate_df.sparkSession, location)
        self._aggregate = aggregate_df
        self._table = KeyedTable(
            self.spark, f"{location}/table", schema or Schema(aggregate_df.dtypes), keys
        )

    def _writer(self) -> DataStreamWriter:
        return self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
