"""Serving pipeline jobs: publish exports to the topic and build the dashboard from the score log."""

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation

from clickloom.functions import extend, named_exprs
from clickloom.functions.times import interval_number, add_seconds
from clickloom.jobs import JobResult, finish_job
from clickloom.models.store import SessionModels
from clickloom.operators.dashboard import (
    METRICS,
    SNAPSHOT,
    dashboard_snapshot,
    latest_scores,
)
from clickloom.operators.sessions import REPLAY_WINDOW_SECONDS
from clickloom.session import run_concurrently
from clickloom.sources.exports import IS_ACCEPTED, read_exports
from clickloom.sources.messages import encode_messages, wire_values
from clickloom.sources.score_log import FolderScoreLog, ScoreLog
from clickloom.sources.storage import Location, materialize, scratch_folder
from clickloom.sources.topics import FolderTopic, Topic
from clickloom.streaming.dashboard import DashboardTotals
from clickloom.streaming.features import FinalWindowFeatures
from clickloom.streaming.slices import LOG_IDS_FILE, build_score_log_rows


def publish_exports(exports_path: str, topic: Topic, log: ScoreLog) -> JobResult:
    """Start a run: reset the score log, then publish one message per accepted CSV line."""
    log.reset()
    payloads = encode_messages(
        read_exports(topic.spark, exports_path).records().where(IS_ACCEPTED)
    )
    observation = Observation()
    topic.publish(payloads.observe(observation, *named_exprs(sent="count(*)")))
    return finish_job("publish", wire_values(topic.read()), **observation.get)


def _to_epoch_micros(timestamp: datetime | None) -> int | None:
    return timestamp and (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def _publish(
    compute_metrics: Callable[[], DataFrame], log_df: DataFrame, payload: str
) -> JobResult:
    """Overwrite the payload file with the result of ``compute_metrics`` and the latest rows of ``log_df``."""
    spark = log_df.sparkSession
    snapshot, latest_rows = run_concurrently(
        spark,
        lambda: compute_metrics().toArrow(),
        lambda: sorted(latest_scores(log_df).collect()),
    )
    (metrics,) = snapshot.select(list(METRICS)).to_pylist()
    content = metrics | {"recent_rows": [row.asDict() for row in latest_rows]}
    Location(spark, payload).write_text(json.dumps(content, ensure_ascii=False))
    return finish_job("dashboard", spark.createDataFrame(snapshot), **metrics)


def refresh_dashboard(
    log: DataFrame, payload: str, as_of: datetime | None = None
) -> JobResult:
    """Compute the nine dashboard metrics and write them, with the latest rows, to a single JSON file.

    ``as_of`` is the reference time and must be timezone-aware. It defaults to the latest row's timestamp.
    """
    return _publish(
        lambda: dashboard_snapshot(log, _to_epoch_micros(as_of)), log, payload
    )


class LiveDashboard:
    """An incremental dashboard that reads each log row once and resets its state when the log is truncated."""

    def __init__(self, log: FolderScoreLog, payload: str, location: str):
        self._totals = DashboardTotals(log, location)
        self._payload = payload

    def refresh(self, as_of: datetime | None = None) -> JobResult:
        """Process pending log rows and publish the same output as :func:`refresh_dashboard`, even with no new rows."""
        self._totals.drain()
        latest_df = self._totals.result()
        return _publish(
            lambda: SNAPSHOT.conform(self._totals.metrics(_to_epoch_micros(as_of))),
            latest_df,
            self._payload,
        )


def replay_exports(exports_path: str, models_path: str, log: ScoreLog) -> JobResult:
    """Run the pipeline end to end: publish exports to a topic, write scores to the log and compute its totals.

    Windows use event time, so the result does not depend on processing speed. A late message
    can update any window, so scoring starts only after the topic has been drained.
    """
    spark = log.spark
    models = SessionModels.load(spark, models_path)
    scratch_dir = scratch_folder(spark, "replay")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    published = publish_exports(exports_path, topic, log).report["sent"]

    consumer = FinalWindowFeatures(topic, f"{scratch_dir}/consumer", models.definition)
    consumer.drain()
    windows = extend(
        materialize(consumer.result()),
        slice_end=add_seconds("window_start", REPLAY_WINDOW_SECONDS),
    )
    scored = build_score_log_rows(
        windows, models, interval_number("created_at", REPLAY_WINDOW_SECONDS)
    )
    log.append_new(scored, Location(spark, scratch_dir) / LOG_IDS_FILE, batch=0)
    consumed = windows.selectExpr("coalesce(sum(messages), 0)").first()[0]

    total_columns = [name for name in METRICS if not name.startswith("recent_")]
    summary = dashboard_snapshot(log.read()).select(
        *named_exprs(published=f"{published}L", consumed=f"{consumed}L"), *total_columns
    )
    return finish_job("replay", summary, published=published, consumed=consumed)
