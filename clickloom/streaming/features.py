"""Session tables that are updated as messages arrive, with no limit on lateness."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.numbers import only_if
from clickloom.operators.events import EVENT_COUNTS, last_event
from clickloom.operators.profiles import RFM_SCORES, USER
from clickloom.operators.sessions import (
    FEATURES,
    SERVING,
    SESSION,
    SESSION_COLUMNS,
    TRAINING,
    FeatureDefinition,
    finalize_session_features,
    with_window_start,
)
from clickloom.operators.skew import salted_join
from clickloom.operators.summary import Summary
from clickloom.schemas import MESSAGES, Schema
from clickloom.session import cached
from clickloom.sources.batches import BatchTable, HashPartitionedTable
from clickloom.sources.messages import ARRIVAL_ORDER, decode_messages
from clickloom.sources.topics import StreamSource
from clickloom.streaming.job import StreamJob, UpsertingJob

_WINDOW_KEYS = ["window_start", *SESSION]


class RunningFeatures(UpsertingJob):
    """Running leak-free features per session, eventually consistent with the training table."""

    def __init__(self, topic: StreamSource, location: str):
        totals_df = TRAINING.summary().running(decode_messages(topic.stream()), SESSION)
        super().__init__(
            finalize_session_features(totals_df).selectExpr(*SESSION_COLUMNS),
            SESSION,
            location,
        )


def _window_summary(definition: FeatureDefinition) -> Summary:
    return (
        definition.summary("event_time")
        | last_event("event_time")
        | Summary(sums={"messages": "1"})
    )


def _finalize_window_features(
    totals_df: DataFrame, definition: FeatureDefinition
) -> DataFrame:
    return definition.finish(totals_df).selectExpr(
        *_WINDOW_KEYS, *FEATURES, "messages", "last.event_type last_event_type"
    )


class WindowFeatures(UpsertingJob):
    """Features, message count and last event per session and event-time window.

    Windows never close, so the result is independent of message order and lateness. When event
    times tie, the message with the greatest event type is treated as the last event.
    """

    def __init__(
        self,
        topic: StreamSource,
        location: str,
        definition: FeatureDefinition = SERVING,
    ):
        totals_df = _window_summary(definition).running(
            with_window_start(decode_messages(topic.stream())), _WINDOW_KEYS
        )
        super().__init__(
            _finalize_window_features(totals_df, definition), _WINDOW_KEYS, location
        )


class FinalWindowFeatures(StreamJob):
    """A stateless variant of :class:`WindowFeatures` for results only needed after the topic is drained.

    Each batch writes its own partial aggregates (facts), which :meth:`result` merges on read.
    """

    def __init__(
        self,
        topic: StreamSource,
        location: str,
        definition: FeatureDefinition = SERVING,
    ):
        super().__init__(topic.spark, location)
        self._topic = topic
        self._definition = definition
        self._summary = _window_summary(definition)
        self._table = BatchTable(
            self.spark,
            f"{location}/facts",
            Schema(self._facts(MESSAGES.empty(self.spark)).dtypes),
        )

    def _facts(self, messages_df: DataFrame) -> DataFrame:
        return self._summary.facts(
            with_window_start(decode_messages(messages_df)), _WINDOW_KEYS
        )

    def _writer(self) -> DataStreamWriter:
        return self._topic.stream().writeStream.foreachBatch(
            lambda batch_df, batch_id: self._table.write(
                self._facts(batch_df), batch_id
            )
        )

    def result(self) -> DataFrame:
        facts_df = self._summary.merge(self._table.read(), _WINDOW_KEYS)
        return _finalize_window_features(
            self._summary.totals(facts_df, _WINDOW_KEYS), self._definition
        )


class RfmEnrichedSessions(UpsertingJob):
    """Enriches live sessions with the stored RFM scores of their latest user.

    Scores are joined to each batch's updated sessions rather than to every message. On first start they
    are copied to a table hash-partitioned by user, so a batch reads only the partitions for its users.
    """

    _SCHEMA = Schema(
        user_session="string",
        user_id="bigint",
        events="bigint",
        carts="bigint",
        purchases="bigint",
        **dict.fromkeys(RFM_SCORES, "int"),
    )

    def __init__(self, topic: StreamSource, profiles: DataFrame, location: str):
        user_expr = only_if(
            "user_id IS NOT NULL", f"struct({', '.join(ARRIVAL_ORDER)}, user_id)"
        )
        summary = EVENT_COUNTS | Summary(greatest={"latest": user_expr})
        totals_df = summary.running(decode_messages(topic.stream()), SESSION)
        super().__init__(
            totals_df.selectExpr("*", "latest.user_id"), SESSION, location, self._SCHEMA
        )
        scores_schema = Schema(
            {name: self._SCHEMA[name] for name in (*USER, *RFM_SCORES)}
        )
        self._profiles = HashPartitionedTable(
            self.spark, f"{location}/profiles", scores_schema, USER
        )
        if not self._profiles.is_complete():
            self._profiles.write(profiles)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super()._upsert(
                salted_join(
                    batch_df,
                    self._profiles.read(self._profiles.slots_of(batch_df)),
                    USER,
                ),
                batch_id,
            )
