"""Streaming jobs that aggregate the live topic into slices and score them.

A slice is one session's messages in a five-second tumbling window. Windows use the time at which the
topic received each message, so a topic yields the same slices regardless of how fast it is consumed.
"""

import json
import logging
from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.functions import extend
from clickloom.functions.times import (
    floor_time,
    timestamp_from_micros,
    interval_number,
    add_seconds,
)
from clickloom.models.scoring import normalize_scores
from clickloom.models.store import SessionModels
from clickloom.operators.events import last_event
from clickloom.operators.sessions import (
    FEATURES,
    SERVING,
    SESSION,
    SLICE_SECONDS,
    FeatureDefinition,
)
from clickloom.operators.summary import Summary
from clickloom.schemas import MESSAGES, Schema
from clickloom.session import cached
from clickloom.sources.batches import BatchTable
from clickloom.sources.messages import ARRIVAL_ORDER, decode_messages
from clickloom.sources.score_log import ScoreLog, with_log_ids
from clickloom.sources.storage import Location
from clickloom.sources.topics import FolderSource, BatchIdSource, Topic
from clickloom.streaming.job import TRIGGER_SECONDS, StreamJob

GRACE_SECONDS = 5
LOG_IDS_FILE = "log_ids.json"

SLICE_KEYS = ["slice", *SESSION]

_SLICE = f"window(arrived_at, '{SLICE_SECONDS} seconds')"


def _slice_summary(definition: FeatureDefinition) -> Summary:
    return definition.summary(f"struct({', '.join(ARRIVAL_ORDER)})") | last_event(
        *ARRIVAL_ORDER
    )


def build_score_log_rows(
    slices: DataFrame, models: SessionModels, flush: str
) -> DataFrame:
    """Score slices and format them as score log rows. ``flush`` is a SQL expression for the flush number."""
    column_mapping = {
        "user_session": "session_id",
        "last_event_type": "event_type",
        "slice_end": "created_at",
    }
    return normalize_scores(
        models.score(with_log_ids(slices.withColumnsRenamed(column_mapping), flush))
    )


def _slice_end(time_expr: str) -> str:
    return add_seconds(floor_time(time_expr, SLICE_SECONDS), SLICE_SECONDS)


class SlicedJob(StreamJob):
    """Aggregates decoded messages by ``slice`` in the state store and emits each group when its window closes.

    A slice closes only after every topic partition has been read ``grace_seconds`` past the slice's end.
    Without a batch limit, each batch reads all partitions to their latest offsets, so the messages advance
    the watermark. A rate-limited batch may leave arbitrarily old messages unread, so only the job's own
    heartbeats advance it. A heartbeat is sent once everything available at the start of a drain has been read.

    The grace period covers messages that become readable shortly after their arrival time. Late messages
    that miss it are written to ``stragglers``.
    """

    def __init__(self, topic: Topic, location: str, grace_seconds: int = GRACE_SECONDS):
        super().__init__(topic.spark, location)
        self._topic = topic
        self._grace_seconds = grace_seconds
        self._clock = FolderSource(
            self.spark, f"{location}/clock", Schema(arrived_at="timestamp")
        )
        self.stragglers = BatchTable(self.spark, f"{location}/stragglers", MESSAGES)
        self.can_stand = not topic.batch_limit

    @abstractmethod
    def _groups(self, events: DataFrame) -> DataFrame:
        """Aggregate the events. The grouping keys must include ``slice`` and the session."""

    @abstractmethod
    def _emit(self, aggregates: DataFrame, batch_id: int) -> None:
        """Process the aggregates of closed slices. All aggregates for a slice arrive in the same batch."""

    def _no_groups(self) -> DataFrame:
        return self._groups(
            extend(decode_messages(MESSAGES.empty(self.spark)), slice=_SLICE)
        )

    def _writer(self) -> DataStreamWriter:
        """Build the writer. Heartbeats are rows with a null session, and raw messages bypass the aggregation."""
        messages = self._topic.stream()
        heartbeats = self._clock.stream()
        watermark_delay = f"{self._grace_seconds} seconds"
        # Spark prunes the heartbeat source from a batch with no heartbeats. The state schema must stay the same,
        # so the only non-nullable message column is made nullable, as it is in a heartbeat row.
        events = extend(decode_messages(messages), price="nullif(price, double('NaN'))")
        if self._topic.batch_limit:
            watermarked = heartbeats.withWatermark(
                "arrived_at", watermark_delay
            ).unionByName(events, allowMissingColumns=True)
        else:
            watermarked = heartbeats.unionByName(
                events, allowMissingColumns=True
            ).withWatermark("arrived_at", watermark_delay)
        windowed = extend(
            extend(watermarked, slice=_SLICE), arrived_at=add_seconds("arrived_at", 0)
        )
        aggregates = self._groups(windowed).selectExpr("struct(*) AS closed")
        raw_messages = messages.selectExpr("struct(*) AS message")
        return aggregates.unionByName(
            raw_messages, allowMissingColumns=True
        ).writeStream.foreachBatch(self._on_batch)

    def _watermark(self, batch_id: int) -> int:
        """Return the batch's checkpointed watermark in epoch microseconds, or 0 if it has no checkpoint entry."""
        offset_file = Location(
            self.spark, f"{self.location}/checkpoint/offsets/{batch_id}"
        )
        return (
            json.loads(offset_file.read_text().splitlines()[1])["batchWatermarkMs"]
            * 1000
            if offset_file.exists()
            else 0
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_aggregate = "closed.user_session IS NOT NULL"
        previous_watermark = self._watermark(batch_id - 1)
        is_late = f"{_slice_end('message.arrived_at')} <= {timestamp_from_micros(previous_watermark)}"
        with cached(batch_df.where(f"{is_aggregate} OR {is_late}")) as batch_df:
            aggregate_count, late_count = batch_df.selectExpr(
                "count(closed)", "count(message)"
            ).first()
            if late_count:
                self.stragglers.write(
                    batch_df.where(is_late).select("message.*"), batch_id
                )
                logging.getLogger(__name__).warning(
                    "%d messages came after their slices had closed", late_count
                )
            if aggregate_count:
                self._emit(batch_df.where(is_aggregate).select("closed.*"), batch_id)

    def _last_arrival(self) -> str:
        """Return the latest arrival time as SQL. It cannot be in a closed slice, so a file source can skip those files."""
        committed_batches = Location(
            self.spark, f"{self.location}/checkpoint/commits"
        ).names()
        arrivals = self._topic.last_arrival(
            after=timestamp_from_micros(
                self._watermark(max(map(int, committed_batches), default=-1))
            )
        )
        return timestamp_from_micros(
            arrivals.selectExpr("unix_micros(arrived_at)").first()[0]
        )

    def _tick(self, time_expr: str) -> None:
        self._clock.append(self.spark.sql(f"SELECT {time_expr} AS arrived_at").dropna())

    def drain(self, flush: bool = True) -> list[int]:
        if not self._topic.batch_limit:
            return super().drain(flush)
        latest_arrival = self._last_arrival()
        if batch_sizes := super().drain(flush=False):
            self._tick(latest_arrival)
            if flush:
                super().drain()
        return batch_sizes

    def finish(self) -> None:
        """Close all remaining slices by sending a heartbeat, since only new input advances the watermark."""
        if self._topic.batch_limit:
            # The backlog may span several batches, all of which must be processed before the heartbeat.
            super().drain(flush=False)
        self._tick(add_seconds(_slice_end(self._last_arrival()), self._grace_seconds))
        super().drain()


class SliceFacts(SlicedJob):
    """Emits a summary's facts for each closed slice and session, with ``slice_end`` and ``slice_no``."""

    def __init__(
        self, topic: Topic, summary: Summary, location: str, grace_seconds: int
    ):
        super().__init__(topic, location, grace_seconds)
        self._summary = summary
        self.output = BatchIdSource(
            self.spark,
            f"{location}/table",
            Schema(self._flat(self._no_groups()).dtypes),
        )

    @staticmethod
    def _flat(aggregates: DataFrame) -> DataFrame:
        return extend(
            aggregates,
            slice_end="slice.end",
            slice_no=interval_number("slice.start", SLICE_SECONDS),
        ).drop("slice")

    def _groups(self, events: DataFrame) -> DataFrame:
        return self._summary.facts(events, SLICE_KEYS)

    def _emit(self, aggregates: DataFrame, batch_id: int) -> None:
        self.output.deliver(self._flat(aggregates), batch_id)

    def result(self) -> DataFrame:
        return self.output.read()


class DownstreamSliceJob(StreamJob):
    """A downstream query that reads the output of a :class:`SlicedJob` and appends to a table.

    The upstream query orders the topic, so this query sees the same input regardless of batch boundaries.
    """

    def __init__(self, first: SlicedJob, location: str, schema: Schema):
        super().__init__(first.spark, location)
        self._first = first
        self.stragglers = first.stragglers
        self.can_stand = first.can_stand
        self._table = BatchTable(self.spark, f"{location}/table", schema)

    def _end_input(self) -> None:
        """Signal the end of input so that the downstream query closes its open groups."""

    def _catch_up(self) -> None:
        super().drain()

    def start(self, interval_seconds: float = TRIGGER_SECONDS) -> list[StreamingQuery]:
        return self._first.start(interval_seconds) + super().start(interval_seconds)

    def drain(self, flush: bool = True) -> list[int]:
        batch_sizes = self._first.drain(flush)
        self._catch_up()
        return batch_sizes

    def finish(self) -> None:
        self._first.finish()
        self._end_input()
        self._catch_up()

    def result(self) -> DataFrame:
        return self._table.read()


class SliceFeatures(SlicedJob):
    """Writes each slice's nine features and last event type once, when the slice closes."""

    def __init__(
        self,
        topic: Topic,
        location: str,
        definition: FeatureDefinition = SERVING,
        grace_seconds: int = GRACE_SECONDS,
    ):
        super().__init__(topic, location, grace_seconds)
        self._definition = definition
        self._summary = _slice_summary(definition)

    def _groups(self, events: DataFrame) -> DataFrame:
        return self._summary.facts(events, SLICE_KEYS)

    def _slices(self, aggregates: DataFrame) -> DataFrame:
        return self._definition.finish(
            self._summary.totals(aggregates, SLICE_KEYS)
        ).selectExpr(
            "slice.end AS slice_end",
            *SESSION,
            *FEATURES,
            "last.event_type AS last_event_type",
        )

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.location}/table",
            Schema(self._slices(self._no_groups()).dtypes),
        )

    def _emit(self, aggregates: DataFrame, batch_id: int) -> None:
        self._table.write(self._slices(aggregates), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class SliceScorer(SliceFeatures):
    """Scores each closed slice using the features the models were trained on, and appends it to the score log."""

    def __init__(
        self,
        topic: Topic,
        models: SessionModels,
        log: ScoreLog,
        location: str,
        grace_seconds: int = GRACE_SECONDS,
    ):
        super().__init__(topic, location, models.definition, grace_seconds)
        self._models = models
        self._log = log

    def _emit(self, aggregates: DataFrame, batch_id: int) -> None:
        log_rows = build_score_log_rows(
            self._slices(aggregates),
            self._models,
            interval_number("created_at", SLICE_SECONDS),
        )
        self._log.append_new(
            log_rows, Location(self.spark, self.location) / LOG_IDS_FILE, batch_id
        )

    def result(self) -> DataFrame:
        return self._log.read()


class ScoredSlices(SliceFeatures):
    """Stores each slice's features with its scores, for validating models before deployment."""

    def __init__(self, topic: Topic, models: SessionModels, location: str):
        self._models = models
        super().__init__(topic, location, models.definition)

    def _slices(self, aggregates: DataFrame) -> DataFrame:
        return normalize_scores(self._models.score(super()._slices(aggregates)))


class WallClockScorer(StreamJob):
    """Scores each session's events since the last trigger, timestamped with the processing time.

    The job is stateless and does not wait for a watermark, so it has the lowest latency. The
    trade-off is that its slices depend on trigger timing.
    """

    def __init__(
        self, topic: Topic, models: SessionModels, log: ScoreLog, location: str
    ):
        super().__init__(topic.spark, location)
        self._topic = topic
        self._models = models
        self._log = log

    def _writer(self) -> DataStreamWriter:
        events = extend(
            decode_messages(self._topic.stream()), slice_end="current_timestamp()"
        )
        return events.writeStream.foreachBatch(self._score)

    def _score(self, events: DataFrame, batch_id: int) -> None:
        definition = self._models.definition
        keys = ["slice_end", *SESSION]
        summary = _slice_summary(definition)
        features = definition.finish(summary.totals(summary.facts(events, keys), keys))
        slices = extend(features, last_event_type="last.event_type")
        self._log.append_new(
            build_score_log_rows(slices, self._models, "0"),
            Location(self.spark, self.location) / LOG_IDS_FILE,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._log.read()
