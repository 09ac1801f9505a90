"""Test streaming behaviour not visible in final results: restarts, micro-batch boundaries and state eviction."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.models.store import SessionModels
from clickloom.models.trees import BoostedTrees, tree_record
from clickloom.operators.sessions import FEATURES, TRAINING
from clickloom.plans import streams, streams_sql
from clickloom.schemas import SCORE_LOG
from clickloom.sources.batches import SnapshotTable
from clickloom.sources.score_log import FolderScoreLog
from clickloom.sources.topics import FolderTopic, BatchIdSource
from clickloom.streaming.alerts import IntentAlerts
from clickloom.streaming.closing import ClosedWindows, Visits
from clickloom.streaming.dashboard import DashboardMetrics, LiveActivity
from clickloom.streaming.offsets import EventArchive, NewMessageCounts, OffsetLedger
from clickloom.streaming.slices import (
    ScoredSlices,
    SliceFeatures,
    SliceScorer,
    WallClockScorer,
)
from tests.support import (
    assert_same_table,
    timestamp_at,
    make_messages,
    payload,
    collect_sorted_rows,
    run_duckdb_query,
    table,
)


class Producer(FolderTopic):
    """A test topic that accepts messages as (arrival time in seconds, payload) pairs."""

    sent = 0

    def send(self, *messages) -> None:
        self.append(make_messages(self.spark, messages, self.sent).coalesce(1))
        self.sent += len(messages)


@pytest.fixture
def topic(spark, tmp_path):
    return Producer(spark, str(tmp_path / "topic"))


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture(scope="module")
def models(spark, tiny):
    return SessionModels.load(spark, tiny)


def run_with_failure_after(monkeypatch, target, method_name: str, run_job) -> None:
    """Run a job, injecting a failure after ``method_name`` completes but before progress is committed."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(target, method_name, call_then_fail)
        run_job()


def test_slice_scorer_writes_exactly_once_after_mid_slice_failure(
    spark, topic, models, state, tmp_path, monkeypatch
):
    log = FolderScoreLog(spark, str(tmp_path / "log"))
    topic.send((0, payload("a")), (1, payload("x" * 101)), (21, payload("a")))
    run_with_failure_after(
        monkeypatch,
        FolderScoreLog,
        "_write",
        SliceScorer(topic, models, log, state).drain,
    )
    assert log.read().count() == 1
    topic.send((24, payload("a", "cart")))
    for _ in range(2):
        SliceScorer(topic, models, log, state).finish()
        assert collect_sorted_rows(log.read(), "created_at", "event_type") == [
            (timestamp_at(5), "view"),
            (timestamp_at(25), "cart"),
        ]
    assert collect_sorted_rows(log.quarantine.read(), "length(session_id)") == [(101,)]


def read_sessions_in_state(job) -> list[tuple]:
    """Return the session keys in the state store of the job's own streaming query."""
    state_df = job.spark.read.format("statestore").load(f"{job.location}/checkpoint")
    return collect_sorted_rows(state_df.select("key.user_session").dropna().distinct())


def test_late_messages_are_accepted_within_grace_period_and_quarantined_after(
    topic, state
):
    job = SliceFeatures(topic, state, grace_seconds=30)
    topic.send((100, payload("ahead")))
    job.drain()
    topic.send((70, payload("lagging")), (69.999, payload("too late")))
    job.finish()
    assert collect_sorted_rows(job.result(), "user_session") == [
        ("ahead",),
        ("lagging",),
    ]
    assert collect_sorted_rows(job.stragglers.read(), "payload") == [
        (payload("too late"),)
    ]


@pytest.mark.parametrize(
    ("batch_limit", "by_partition"), [(None, False), (800, False), (1_600, True)]
)
def test_slices_do_not_depend_on_batching(spark, small, batch_limit, by_partition):
    replay = streams.TopicReplay(spark, small, batch_limit)
    job = SliceFeatures(replay.topic, replay.location)
    if by_partition:
        for (partition,) in collect_sorted_rows(
            replay.recording.select("topic_partition").distinct()
        ):
            replay.topic.append(
                replay.recording.where(f"topic_partition = {partition}")
                .orderBy("arrived_at")
                .coalesce(1)
            )
        assert len(job.drain()) > 2 and not job.result().isEmpty()
        job.finish()
    else:
        replay.through(job)
    assert_same_table(
        job.result().toArrow(),
        run_duckdb_query(small, streams_sql.STREAM_SLICE_FEATURES),
    )
    assert job.stragglers.read().isEmpty()


def test_slices_use_feature_definition_from_model_training(topic, models, state):
    payloads = [
        payload("a", product_id=1),
        payload("a", "purchase", product_id=2),
        payload("b", "purchase"),
    ]
    topic.send(*enumerate(payloads))
    job = ScoredSlices(topic, SessionModels(models.trees, None, None, TRAINING), state)
    job.finish()
    assert collect_sorted_rows(job.result(), "user_session", "n", "np") == [
        ("a", 1, 1),
        ("b", 0, 0),
    ]
    scores = collect_sorted_rows(
        job.result(),
        "last_event_type",
        "buy_prob_xgb > 0",
        "buy_prob_mlp",
        "anomaly_score",
    )
    assert scores == [("purchase", True, None, 0)] * 2


def test_wall_clock_scorer_stops_when_idle_and_is_stateless_across_triggers(
    spark, topic, models, state, tmp_path
):
    scorer = WallClockScorer(
        topic, models, FolderScoreLog(spark, str(tmp_path / "log")), state
    )
    topic.send((0, payload("a")), (999, payload("a", "cart")))
    start_time = time.monotonic()
    scorer.run_until_idle(idle_seconds=2, interval_seconds=0.5)
    assert time.monotonic() - start_time >= 2
    topic.send((1000, payload("a")), (1001, payload("a", "cart")))
    scorer.drain()
    first, second = scorer.result().orderBy("id").collect()
    assert first.created_at < second.created_at and first[1:-1] == second[1:-1]


def test_successive_new_consumers_write_all_rows_with_increasing_ids(
    spark, models, tmp_path
):
    for consumer in "ab":
        topic = Producer(spark, f"{tmp_path}/topic-{consumer}")
        log = FolderScoreLog(spark, f"{tmp_path}/log")
        topic.send(*((0, payload(f"{consumer}{i}")) for i in range(3_000)))
        WallClockScorer(topic, models, log, f"{tmp_path}/state-{consumer}").drain()
    log_pdf = log.read().orderBy("id").toPandas()
    assert (
        log_pdf.id.is_unique
        and "".join(log_pdf.session_id.str[0]) == "a" * 3_000 + "b" * 3_000
    )


def test_messages_with_same_arrival_time_share_watermark_across_batches(
    topic, state, monkeypatch
):
    job = ClosedWindows(topic, state, grace_seconds=0)
    topic.send(
        (0, payload("old", second=0)),
        (1, payload("a", second=20_000)),
        (5, payload("b", second=90_000)),
    )
    job.drain()
    assert collect_sorted_rows(job.result(), "user_session") == [
        ("old",)
    ] and read_sessions_in_state(job) == [("a",)]
    topic.send(
        (5, payload("a", second=20_001)),
        (6, payload("a", second=20_002)),
        (10, payload("c", second=86_400)),
    )
    run_with_failure_after(monkeypatch, BatchIdSource, "deliver", job.drain)
    ClosedWindows(topic, state, grace_seconds=0).finish()
    assert collect_sorted_rows(job.result(), "user_session", "events") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("old", 1),
    ]
    assert collect_sorted_rows(
        job.late_messages.read(), "event_time", "delay_seconds"
    ) == [(timestamp_at(20_002), 69_998)]
    assert not read_sessions_in_state(job)


def test_visit_state_is_evicted_only_when_idle_gap_exceeds_sixty_seconds(topic, state):
    job = Visits(topic, state, grace_seconds=0)
    topic.send(
        (0, payload("gone")),
        (6, payload("a", product_id=1)),
        (61, payload("b")),
        (66, payload("b")),
    )
    job.drain()
    assert collect_sorted_rows(job.result(), "user_session") == [
        ("gone",)
    ] and read_sessions_in_state(job) == [("a",), ("b",)]
    topic.send(
        (66, payload("a", "cart", product_id=1)),
        (126.000001, payload("a", product_id=1)),
    )
    for _ in range(2):
        Visits(topic, state, grace_seconds=0).finish()
    visits = collect_sorted_rows(
        job.result().where("user_session = 'a'"),
        "first_arrival",
        "events",
        "products",
        "last_event_type",
    )
    assert visits == [
        (timestamp_at(6), 2, 1, "cart"),
        (timestamp_at(126.000001), 1, 1, "view"),
    ] and not read_sessions_in_state(job)


def make_threshold_model(feature: str, threshold: float) -> BoostedTrees:
    nodes = [
        (FEATURES.index(feature), threshold, 1, 2, 0.0),
        (-1, 0.0, -1, -1, -1.0),
        (-1, 0.0, -1, -1, 1.0),
    ]
    return BoostedTrees([tree_record(BoostedTrees.SCHEMA, 0, nodes)], len(FEATURES))


def test_alerts_use_exact_counts_after_restart_with_retrained_model(topic, state):
    topic.send(
        *(
            (0, payload(session, product_id=n % num_products))
            for session, num_products in (("a", 10), ("b", 7))
            for n in range(10)
        )
    )
    IntentAlerts(topic, make_threshold_model("c", 0.5), state).finish()
    topic.send(
        (20, payload("a", product_id=10)),
        (20, payload("b", product_id=0)),
        (21, payload("b", product_id=9)),
    )
    job = IntentAlerts(topic, make_threshold_model("np", 8.5), state)
    job.finish()
    assert collect_sorted_rows(job.result(), "user_session", "alert_at", "n") == [
        ("a", timestamp_at(25), 11)
    ]


def test_alert_fires_once_when_distinct_product_count_exceeds_threshold(topic, state):
    model = make_threshold_model("np", 2.5)
    product_ids = [2**60, 2**60 + 1, 2**60 + 2]
    topic.send(
        *(
            (0, payload(session, product_id=product_id))
            for session in "abc"
            for product_id in product_ids[:2]
        )
    )
    IntentAlerts(topic, model, state).finish()
    topic.send(
        (20, payload("a", product_id=product_ids[2])),
        (20, payload("b", product_id=product_ids[0])),
        (20, payload("c", product_id=product_ids[2])),
        (24, payload("c", "purchase")),
        (25, payload("a", "purchase")),
    )
    IntentAlerts(topic, model, state).finish()
    topic.send((50, payload("a", product_id=5)), (50, payload("c", product_id=5)))
    job = IntentAlerts(topic, model, state)
    job.finish()
    assert collect_sorted_rows(job.result(), "user_session", "alert_at", "n") == [
        ("a", timestamp_at(25), 3)
    ]


def test_backlog_is_drained_exactly_once_in_bounded_batches(spark, state, tmp_path):
    topic = Producer(spark, str(tmp_path / "topic"), batch_limit=16)
    topic.send(*[(0, payload("a"))] * 40)
    tracker = OffsetLedger(topic, state)
    assert tracker.drain() == [16, 16, 8] and tracker.drain() == []
    assert collect_sorted_rows(tracker.result()) == [(0, 40, 40, 0, 39, 0, 40, 0)]


def test_restarted_consumer_keeps_starting_offsets_and_never_reads_backlog(
    topic, state
):
    """Overwrite the backlog files with zeros so that any attempt to read them fails."""
    topic.send((0, payload("backlog")))
    NewMessageCounts(topic, state)
    backlog_files = list(Path(topic.location).glob("*.parquet"))
    topic.send((1, payload("a")), (2, b""))
    restarted_job = NewMessageCounts(topic, state)
    for path in backlog_files:
        path.write_bytes(bytes(path.stat().st_size))
    restarted_job.drain()
    assert collect_sorted_rows(restarted_job.result()) == [(0, 0, 1, 2, 1, 1)]


@pytest.mark.parametrize("horizon", [None, "1 minute"])
def test_archive_deduplicates_redelivered_messages_across_restarts(
    topic, state, horizon
):
    for _ in range(2):
        topic.sent = 0
        topic.send((0, payload("a")), (500, payload("a")))
        archive = EventArchive(topic, state, horizon)
        archive.drain()
    assert collect_sorted_rows(
        archive.result(), "msg_offset", "string(event_date)"
    ) == [(0, "2019-10-01"), (1, "2019-10-01")]


def test_dashboard_metrics_track_log_and_count_replayed_batch_once(
    spark, state, tmp_path, monkeypatch
):
    log = FolderScoreLog(spark, str(tmp_path / "log"))
    job = DashboardMetrics(log, str(tmp_path / "store"), state)

    def append_views(batch_id: int, second: int, *session_ids: str) -> None:
        view_event = {"event_type": "view", "created_at": timestamp_at(second)}
        rows = [
            view_event | {"id": 9 * batch_id + n, "session_id": session_id}
            for n, session_id in enumerate(session_ids)
        ]
        log.append(table(spark, SCORE_LOG, rows))

    def read_metrics() -> list[str]:
        metrics = dict(collect_sorted_rows(job.result(), "metric_key", "metric_value"))
        return [
            metrics[name]
            for name in (
                "total_events",
                "total_sessions",
                "recent_views",
                "avg_anomaly",
            )
        ]

    append_views(0, 0, "a", "b", "too wide" * 20)
    job.drain()
    assert read_metrics() == ["2", "2", "2", "0.0000"]
    append_views(1, 60, "a")
    run_with_failure_after(monkeypatch, SnapshotTable, "write", job.drain)
    job.drain()
    assert read_metrics() == ["3", "2", "1", "0.0000"]
    log.reset()
    job.drain()
    assert read_metrics() == ["0", "0", "0", "0.0000"]
    append_views(0, 0, "a")
    job.drain()
    assert read_metrics() == ["1", "1", "1", "0.0000"]


def test_live_activity_detects_external_overwrite_without_modifying_log(
    spark, state, tmp_path
):
    location = tmp_path / "logs" / "log"
    job = LiveActivity(FolderScoreLog(spark, str(location)), state)
    for num_rows in (100, 7):
        table(
            spark,
            SCORE_LOG,
            [{"id": n, "created_at": timestamp_at(0)} for n in range(num_rows)],
        ).write.parquet(str(location), "overwrite")
        paths_before = set(location.parent.rglob("*"))
        job.run_until_idle(idle_seconds=0, interval_seconds=0)
        assert (
            collect_sorted_rows(job.result(), "max(log_rows)") == [(num_rows,)]
            and set(location.parent.rglob("*")) == paths_before
        )
