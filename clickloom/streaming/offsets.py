"""Streaming jobs that track a topic's offsets and archive its events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import indicator, only_if
from clickloom.functions.times import utc_date
from clickloom.operators.skew import dedupe_within_batches
from clickloom.operators.summary import Summary
from clickloom.schemas import EVENT, Schema
from clickloom.sources.batches import SnapshotTable
from clickloom.sources.messages import (
    MESSAGE_ID_COLUMNS,
    IS_VALID,
    decode_messages,
    validate_messages,
)
from clickloom.sources.storage import read_table_or_empty
from clickloom.sources.topics import POSITIONS, StreamSource, Topic
from clickloom.streaming.job import StreamJob, UpsertingJob

BACKLOG_BATCH_ROWS = 50_000

_PARTITION_KEYS = ["topic_partition"]


class OffsetLedger(UpsertingJob):
    """Counts deliveries, distinct and missing offsets, and skipped messages per topic partition.

    Offsets are stored as bitmaps, 64 per state row. This is exact and compact, and it distributes
    a hot partition across all tasks.
    """

    def __init__(self, topic: StreamSource, location: str):
        grouped = validate_messages(topic.stream()).groupBy(
            *_PARTITION_KEYS, *named_exprs(word="shiftright(msg_offset, 6)")
        )
        offset_bitmaps = grouped.agg(
            *named_exprs(
                seen="bit_or(shiftleft(1L, int(msg_offset & 63)))",
                deliveries="count(*)",
                kept=f"count_if({IS_VALID})",
                first_offset="min(msg_offset)",
                last_offset="max(msg_offset)",
            )
        )
        super().__init__(offset_bitmaps, [*_PARTITION_KEYS, "word"], location)

    def result(self) -> DataFrame:
        message_count_expr = "sum(bit_count(seen))"
        return (
            super()
            .result()
            .groupBy(*_PARTITION_KEYS)
            .agg(
                *named_exprs(
                    deliveries="sum(deliveries)",
                    messages=message_count_expr,
                    first_offset="min(first_offset)",
                    last_offset="max(last_offset)",
                    missing_offsets=f"max(last_offset) - min(first_offset) - ({message_count_expr} - 1)",
                    kept="sum(kept)",
                    skipped="sum(deliveries - kept)",
                )
            )
        )


class LatestOffsetSource:
    """Reads a topic from its latest offsets at first subscription, skipping the existing backlog.

    The starting offsets are saved once under ``location``, so a restart does not skip ahead.
    """

    def __init__(self, topic: Topic, location: str):
        self.spark = topic.spark
        self._topic = topic
        offsets_table = SnapshotTable(self.spark, location, POSITIONS)
        if offsets_table.latest_version() < 0:
            offsets_table.write(topic.positions())
        self._positions = offsets_table.read()
        self.offsets = self._positions.groupBy(*_PARTITION_KEYS).agg(
            *named_exprs(start_after="max(start_after)")
        )

    def stream(self) -> DataFrame:
        """Stream new messages. The source skips the backlog; the filter only drops redelivered backlog messages."""
        messages = self._topic.stream_after(self._positions).join(
            self.offsets, _PARTITION_KEYS, "left"
        )
        return messages.where("start_after IS NULL OR msg_offset > start_after").drop(
            "start_after"
        )


class NewMessageCounts(UpsertingJob):
    """Counts the messages and sessions in each topic partition, starting from the latest offsets."""

    _SUMMARY = Summary(
        sums={"deliveries": "1", "kept": indicator(IS_VALID)},
        least={"first_offset": "msg_offset"},
        distinct={"sessions": only_if(IS_VALID, "user_session")},
    )

    def __init__(self, topic: Topic, location: str):
        self._subscription = LatestOffsetSource(topic, f"{location}/start")
        counts = self._SUMMARY.running(
            validate_messages(self._subscription.stream()), _PARTITION_KEYS
        )
        super().__init__(counts, _PARTITION_KEYS, location)

    def result(self) -> DataFrame:
        count_cols = ["deliveries", "kept", "sessions"]
        partitions = self._subscription.offsets.join(
            super().result(), _PARTITION_KEYS, "full"
        )
        return partitions.fillna(0, count_cols).selectExpr(
            *_PARTITION_KEYS, "start_after", "first_offset", *count_cols
        )


class EventArchive(StreamJob):
    """Writes valid, deduplicated messages to an event table partitioned by ``event_date``.

    By default every message ID stays in state, so a redelivery is dropped however late it arrives.
    For a topic that is read in order, ``watermark_delay`` (e.g. '1 day') bounds that state: a
    redelivery keeps its original arrival time, so anything behind the watermark must be a duplicate.
    """

    _SCHEMA = Schema(
        dict.fromkeys(MESSAGE_ID_COLUMNS, "bigint"), **EVENT, event_date="date"
    )

    def __init__(
        self, topic: StreamSource, location: str, watermark_delay: str | None = None
    ):
        super().__init__(topic.spark, location)
        events = decode_messages(dedupe_within_batches(topic.stream()))
        if watermark_delay:
            self._events = events.withWatermark(
                "arrived_at", watermark_delay
            ).dropDuplicatesWithinWatermark(list(MESSAGE_ID_COLUMNS))
        else:
            self._events = events.dropDuplicates(list(MESSAGE_ID_COLUMNS))

    def _writer(self) -> DataStreamWriter:
        events_with_date = extend(self._events, event_date=utc_date("event_time"))
        writer = self._SCHEMA.conform(events_with_date).writeStream.partitionBy(
            "event_date"
        )
        return writer.format("parquet").option("path", f"{self.location}/table")

    def result(self) -> DataFrame:
        return read_table_or_empty(self.spark, f"{self.location}/table", self._SCHEMA)
