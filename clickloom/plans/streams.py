"""Plans that run each streaming job against a recorded topic or score log."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.times import timestamp_from_micros
from clickloom.jobs import serving
from clickloom.jobs.training import TrainingTable, fit_session_models
from clickloom.models.store import SessionModels, load_purchase_trees
from clickloom.operators.sessions import FEATURES
from clickloom.plans.monitoring import copy_metric_store
from clickloom.plans.users import rfm_scores
from clickloom.schemas import METRIC, SCORE_LOG, SCORES
from clickloom.sources.score_log import FolderScoreLog
from clickloom.sources.storage import scratch_folder
from clickloom.sources.tables import load_table, table_location
from clickloom.sources.topics import FolderSource, FolderTopic
from clickloom.streaming.alerts import IntentAlerts
from clickloom.streaming.closing import ClosedWindows, Visits
from clickloom.streaming.dashboard import (
    DashboardMetrics,
    LiveActivity,
    SessionEstimates,
)
from clickloom.streaming.features import (
    RfmEnrichedSessions,
    RunningFeatures,
    WindowFeatures,
)
from clickloom.streaming.job import Job
from clickloom.streaming.offsets import (
    BACKLOG_BATCH_ROWS,
    EventArchive,
    NewMessageCounts,
    OffsetLedger,
)
from clickloom.streaming.replay import replay
from clickloom.streaming.slices import (
    ScoredSlices,
    SliceFeatures,
    SliceScorer,
    WallClockScorer,
)


class TopicReplay:
    """Replays recorded messages into an empty topic, with a scratch directory for the consumer."""

    def __init__(self, spark: SparkSession, data: str, batch_limit: int | None = None):
        self.recording = load_table(spark, data, "action_messages")
        self.topic = FolderTopic(spark, scratch_folder(spark, "topic"), batch_limit)
        self.location = scratch_folder(spark, "consumer")

    def halfway(self) -> str:
        """Return a SQL expression for the timestamp midway between the first and last arrival."""
        midpoint_expr = (
            "shiftright(unix_micros(min(arrived_at)) + unix_micros(max(arrived_at)), 1)"
        )
        return timestamp_from_micros(
            self.recording.selectExpr(midpoint_expr).first()[0]
        )

    def through(self, job: Job) -> DataFrame:
        return replay(self.recording, "arrived_at", self.topic, job)


class LogReplay:
    """Replays the recorded score log into an empty log, with a scratch directory for the reader."""

    def __init__(self, spark: SparkSession, data: str):
        self.recording = load_table(spark, data, "score_log")
        self.log = FolderSource(spark, scratch_folder(spark, "log"), SCORE_LOG)
        self.location = scratch_folder(spark, "reader")

    def through(self, job: Job) -> DataFrame:
        return replay(self.recording, "id", self.log, job)


def create_empty_log(spark: SparkSession) -> FolderScoreLog:
    return FolderScoreLog(spark, f"{scratch_folder(spark, 'log')}/log")


def stream_slice_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute serving features per session and five-second slice."""
    run = TopicReplay(spark, data)
    return run.through(SliceFeatures(run.topic, run.location))


def score_message_stream(spark: SparkSession, data: str) -> DataFrame:
    """Score the message stream with the saved models and return the score log."""
    run = TopicReplay(spark, data)
    log = run.through(
        SliceScorer(
            run.topic,
            SessionModels.load(spark, data),
            create_empty_log(spark),
            run.location,
        )
    )
    return log.select("created_at", "session_id", "event_type", *SCORES)


def train_then_score_stream(spark: SparkSession, data: str) -> DataFrame:
    """Train new models, then score each slice using the leakage-free features they expect."""
    table = TrainingTable(load_table(spark, data, "shop_events"))
    model_dir = scratch_folder(spark, "models")
    fit_session_models(table, table.holdout()).save(spark, model_dir)
    run = TopicReplay(spark, data)
    scored = run.through(
        ScoredSlices(run.topic, SessionModels.load(spark, model_dir), run.location)
    )
    return scored.select(
        "slice_end", "user_session", "last_event_type", *FEATURES, *SCORES
    )


def stream_wall_clock_scoring(spark: SparkSession, data: str) -> DataFrame:
    """Score at five-second processing-time intervals until idle for 60 seconds, then return the score log."""
    run = TopicReplay(spark, data)
    run.topic.append(run.recording)
    scorer = WallClockScorer(
        run.topic,
        SessionModels.load(spark, data),
        create_empty_log(spark),
        run.location,
    )
    scorer.run_until_idle()
    return scorer.result()


def replay_files_to_dashboard(spark: SparkSession, data: str) -> DataFrame:
    """Replay the CSV exports through the serving pipeline and return the dashboard totals."""
    return serving.replay_exports(
        table_location(data, "event_csv_lines"), data, create_empty_log(spark)
    ).rows


def stream_window_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute session features per event-time window, updating them as late messages arrive."""
    run = TopicReplay(spark, data)
    return run.through(WindowFeatures(run.topic, run.location)).select(
        "window_start", "user_session", *FEATURES
    )


def stream_closed_windows(spark: SparkSession, data: str) -> DataFrame:
    """Emit final counts once per event-time window, dropping messages more than an hour late."""
    run = TopicReplay(spark, data)
    return run.through(ClosedWindows(run.topic, run.location))


def stream_running_features(spark: SparkSession, data: str) -> DataFrame:
    """Maintain leakage-free features for each session and return their final state."""
    run = TopicReplay(spark, data)
    return run.through(RunningFeatures(run.topic, run.location))


def stream_expiring_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionise events with a 60-second inactivity gap and return one summary per visit."""
    run = TopicReplay(spark, data)
    return run.through(Visits(run.topic, run.location))


def stream_intent_alerts(spark: SparkSession, data: str) -> DataFrame:
    """Emit an alert the first time a session's purchase probability exceeds the threshold."""
    run = TopicReplay(spark, data)
    return run.through(
        IntentAlerts(run.topic, load_purchase_trees(spark, data), run.location)
    )


def stream_sessions_with_profile(spark: SparkSession, data: str) -> DataFrame:
    """Enrich live sessions with their users' stored RFM scores."""
    run = TopicReplay(spark, data)
    return run.through(
        RfmEnrichedSessions(run.topic, rfm_scores(spark, data), run.location)
    )


def stream_archive_events(spark: SparkSession, data: str) -> DataFrame:
    """Archive events, deduplicating redelivered messages."""
    run = TopicReplay(spark, data)
    return run.through(EventArchive(run.topic, run.location))


def stream_drain_backlog(spark: SparkSession, data: str) -> DataFrame:
    """Drain the backlog in bounded batches and return offset statistics per partition."""
    run = TopicReplay(spark, data, BACKLOG_BATCH_ROWS)
    run.topic.append(run.recording)
    tracker = OffsetLedger(run.topic, run.location)
    tracker.drain()
    return tracker.result()


def stream_from_latest(spark: SparkSession, data: str) -> DataFrame:
    """Count the messages read by a consumer starting from the latest offsets midway through the replay."""
    run = TopicReplay(spark, data)
    midpoint = run.halfway()
    run.topic.append(run.recording.where(f"arrived_at <= {midpoint}"))
    consumer = NewMessageCounts(run.topic, run.location)
    return replay(
        run.recording.where(f"arrived_at > {midpoint}"),
        "arrived_at",
        run.topic,
        consumer,
        count=2,
    )


def stream_live_activity(spark: SparkSession, data: str) -> DataFrame:
    """Count activity in one-minute windows that slide every three seconds."""
    run = LogReplay(spark, data)
    return run.through(LiveActivity(run.log, run.location))


def stream_approx_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Estimate per-minute and cumulative distinct session counts from the score log."""
    run = LogReplay(spark, data)
    return run.through(SessionEstimates(run.log, run.location))


def stream_dashboard_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Stream the full score log and return the updated metric store."""
    run = LogReplay(spark, data)
    return run.through(
        DashboardMetrics(run.log, copy_metric_store(spark, data), run.location)
    ).select(*METRIC)
