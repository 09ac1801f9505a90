"""Append-mode jobs that emit each group once, when it closes, and then evict its state.

Both jobs read closed slices, which are in arrival order regardless of micro-batch boundaries, and keep
open groups as fixed-size rows in Spark's state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions import extend, named_exprs
from clickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    timestamp_from_micros,
    interval_number,
    add_seconds,
)
from clickloom.operators.events import EVENT_COUNTS, last_event
from clickloom.operators.ordering import EXCLUSIVE_FRAME, with_running_aggregates
from clickloom.operators.sessions import REPLAY_WINDOW_SECONDS, SESSION, SLICE_SECONDS
from clickloom.operators.skew import salted_join
from clickloom.operators.summary import Summary
from clickloom.schemas import EVENT, MESSAGES, Schema
from clickloom.session import cached
from clickloom.sources.batches import BatchTable
from clickloom.sources.messages import ARRIVAL_ORDER
from clickloom.sources.topics import BatchIdSource, Topic
from clickloom.streaming.job import IDLE_SECONDS
from clickloom.streaming.slices import (
    GRACE_SECONDS,
    DownstreamSliceJob,
    SlicedJob,
    SliceFacts,
)

_DECODED = Schema({name: MESSAGES[name] for name in ARRIVAL_ORDER}, **EVENT)
_COUNTS = dict.fromkeys(EVENT_COUNTS.sums, "bigint")


class _OnTimeCounts(SlicedJob):
    """Routes late messages to a separate table and emits on-time counts per session and window.

    Spark's watermark advances once per batch, so the rows it drops depend on batch boundaries. This job
    instead compares each message with all earlier arrivals. Every delivery includes a null-session row
    that carries forward the maximum event time so far.
    """

    def __init__(
        self, topic: Topic, location: str, lateness_seconds: int, grace_seconds: int
    ):
        super().__init__(topic, location, grace_seconds)
        self._lateness = lateness_seconds
        counts_schema = Schema(user_session="string", event_time="timestamp", **_COUNTS)
        self.output = BatchIdSource(self.spark, f"{location}/table", counts_schema)
        late_schema = Schema(_DECODED, deliveries="bigint", delay_seconds="double")
        self.late_messages = BatchTable(self.spark, f"{location}/late", late_schema)

    def _groups(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("slice", *_DECODED).agg(
            *named_exprs(deliveries="count(*)")
        )

    def _emit(self, messages_df: DataFrame, batch_id: int) -> None:
        timestamped_df = messages_df.where("event_time IS NOT NULL")
        previous_max_time = timestamp_from_micros(
            self.output.read_last(before=batch_id)
            .selectExpr("unix_micros(max(event_time))")
            .first()[0]
        )
        running_max_df = with_running_aggregates(
            timestamped_df.groupBy("arrived_at").agg(
                *named_exprs(newest="max(event_time)")
            ),
            {"seen": ("max", "newest")},
            order="arrived_at",
            block=interval_number("arrived_at", SLICE_SECONDS),
            frame=EXCLUSIVE_FRAME,
        )
        delay_expr = f"(unix_micros(greatest(seen, {previous_max_time})) - unix_micros(event_time)) / {MICROS_PER_SECOND}"
        is_late = f"(delay_seconds > {self._lateness})"
        with cached(
            extend(
                salted_join(timestamped_df, running_max_df, ["arrived_at"]),
                delay_seconds=delay_expr,
            )
        ) as with_delay_df:
            self.late_messages.write(with_delay_df.where(is_late), batch_id)
            by_window = with_delay_df.where(f"{is_late} IS NOT TRUE").groupBy(
                *SESSION,
                *named_exprs(
                    window_start=floor_time("event_time", REPLAY_WINDOW_SECONDS)
                ),
            )
            sum_exprs = {
                name: f"sum(deliveries * {expr})"
                for name, expr in EVENT_COUNTS.sums.items()
            }
            counts_df = by_window.agg(
                *named_exprs(event_time="max(event_time)", **sum_exprs)
            )
            previous_max_df = self.spark.sql(
                f"SELECT {previous_max_time} AS event_time"
            )
            self.output.deliver(
                counts_df.unionByName(previous_max_df, allowMissingColumns=True),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.output.read()


class ClosedWindows(DownstreamSliceJob):
    """Event counts per session and event-time window, appended once and never updated.

    A message is late if its event time is more than ``lateness_seconds`` behind that of any message
    that arrived strictly before it. Late messages are written to ``late_messages`` with their delay.
    """

    def __init__(
        self,
        topic: Topic,
        location: str,
        lateness_seconds: int = HOUR,
        grace_seconds: int = GRACE_SECONDS,
    ):
        on_time_job = _OnTimeCounts(
            topic, f"{location}/slices", lateness_seconds, grace_seconds
        )
        super().__init__(
            on_time_job,
            location,
            Schema(window_start="timestamp", user_session="string", **_COUNTS),
        )
        self._lateness = lateness_seconds
        self._counts = on_time_job.output
        self.late_messages = on_time_job.late_messages

    def _writer(self) -> DataStreamWriter:
        """Aggregate counts per window. Any rows this watermark could drop were already marked late upstream."""
        counts_df = self._counts.stream().withWatermark(
            "event_time", f"{self._lateness} seconds"
        )
        by_window = counts_df.groupBy(
            *named_exprs(
                window=f"window(event_time, '{REPLAY_WINDOW_SECONDS} seconds')"
            ),
            *SESSION,
        )
        totals_df = by_window.agg(
            *named_exprs(**{name: f"sum({name})" for name in _COUNTS})
        ).where("events > 0")
        return extend(totals_df, window_start="window.start").writeStream.foreachBatch(
            self._table.write
        )

    def _end_input(self) -> None:
        last_window_start = floor_time(
            "max(if(user_session IS NULL, NULL, event_time))", REPLAY_WINDOW_SECONDS
        )
        flush_time = add_seconds(
            last_window_start, REPLAY_WINDOW_SECONDS + self._lateness
        )
        self._counts.deliver_last(
            self._counts.read().selectExpr(
                f"greatest(max(event_time), {flush_time}) event_time"
            )
        )


class Visits(DownstreamSliceJob):
    """Emits one summary per visit. A visit ends when its session is inactive for more than ``idle_seconds``.

    Visits are Spark session windows. Distinct products are counted from the slice facts once a visit
    closes, so a continuously active crawler cannot build up an unbounded product list in state.
    """

    _TOTALS = (
        EVENT_COUNTS
        | last_event(*ARRIVAL_ORDER)
        | Summary(
            least={"first_arrival": "arrived_at"},
            greatest={"last_arrival": "arrived_at"},
        )
    )
    _VISITS = Schema(
        user_session="string",
        first_arrival="timestamp",
        last_arrival="timestamp",
        events="bigint",
        carts="bigint",
        purchases="bigint",
        products="bigint",
        last_event_type="string",
    )

    def __init__(
        self,
        topic: Topic,
        location: str,
        idle_seconds: int = IDLE_SECONDS,
        grace_seconds: int = GRACE_SECONDS,
    ):
        if idle_seconds < SLICE_SECONDS:
            raise ValueError(
                f"a visit cannot end within a slice of {SLICE_SECONDS} seconds"
            )
        summary = self._TOTALS | Summary(distinct={"product_id": "product_id"})
        facts_job = SliceFacts(topic, summary, f"{location}/slices", grace_seconds)
        super().__init__(facts_job, location, self._VISITS)
        self._idle = idle_seconds
        self._facts = facts_job.output

    def _writer(self) -> DataStreamWriter:
        """Sessionize facts. Each opens a window at its first arrival and, via a row without counts, at its last."""
        facts_df = self._facts.stream()
        end_markers_df = facts_df.selectExpr(*SESSION, "last_arrival AS time")
        timestamped_df = extend(facts_df, time="first_arrival").unionByName(
            end_markers_df, allowMissingColumns=True
        )
        sessionized_df = extend(
            timestamped_df.withWatermark("time", "0 seconds"),
            visit=f"session_window(time, '{self._idle} seconds')",
        )
        return (
            self._TOTALS.merge(sessionized_df, [*SESSION, "visit"])
            .where("events > 0")
            .writeStream.foreachBatch(self._close)
        )

    def _close(self, visits_df: DataFrame, batch_id: int) -> None:
        visit_keys = [*SESSION, "first_arrival"]
        first_slice_expr, last_slice_expr = (
            interval_number(column, SLICE_SECONDS)
            for column in ("first_arrival", "last_arrival")
        )
        with cached(visits_df):
            min_slice, max_slice = visits_df.selectExpr(
                f"min({first_slice_expr})", f"max({last_slice_expr})"
            ).first()
            if min_slice is None:
                return
            slices_df = visits_df.selectExpr(
                *visit_keys,
                f"explode(sequence({first_slice_expr}, {last_slice_expr})) AS slice_no",
            )
            facts_df = self._facts.read().where(
                f"slice_no BETWEEN {min_slice} AND {max_slice}"
            )
            products_df = salted_join(
                facts_df.select(*SESSION, "slice_no", "product_id"),
                slices_df,
                [*SESSION, "slice_no"],
            ).dropna()
            summaries_df = visits_df.join(
                products_df.groupBy(*visit_keys).agg(
                    *named_exprs(products="count(DISTINCT product_id)")
                ),
                visit_keys,
                "left",
            )
            self._table.write(
                extend(
                    summaries_df,
                    products="coalesce(products, 0)",
                    last_event_type="last.event_type",
                ),
                batch_id,
            )

    def _end_input(self) -> None:
        # Watermarks have millisecond precision.
        flush_time = add_seconds("max(last_arrival)", self._idle + 0.001)
        sentinel_columns = named_exprs(
            first_arrival=flush_time, last_arrival=flush_time
        )
        self._facts.deliver_last(
            self._facts.read()
            .where("user_session IS NOT NULL")
            .select(*sentinel_columns)
        )
