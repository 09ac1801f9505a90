"""Dashboard metrics updated incrementally from the score log."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions import extend
from clickloom.functions.times import timestamp_from_micros, add_seconds
from clickloom.operators.dashboard import (
    ADDITIVE_TOTALS,
    LATEST_ROWS,
    METRICS,
    RECENT_SECONDS,
    live_activity,
    recent_counts,
    with_derived_metrics,
)
from clickloom.operators.metrics import upsert_metrics
from clickloom.operators.sketches import minute_sketches, sessions_by_minute
from clickloom.operators.skew import dedupe_within_batches
from clickloom.operators.summary import Summary
from clickloom.schemas import METRIC_STORE, SCORE_LOG, Schema
from clickloom.session import cached
from clickloom.sources.batches import SnapshotTable
from clickloom.sources.score_log import FolderScoreLog
from clickloom.sources.storage import Location
from clickloom.sources.topics import FolderSource
from clickloom.streaming.job import Job, StreamJob, UpsertingJob

ScoreLogSource = FolderScoreLog | FolderSource


class LogFollower(Job):
    """A job that tails a log folder and resets whenever the log is truncated.

    It tracks one log file as a sentinel. The log is append-only, so if that file disappears, everything
    read so far is stale and the job switches to a new checkpoint. It never writes to the log.
    """

    def __init__(self, log: ScoreLogSource, location: str):
        super().__init__(log.spark, location)
        self._log = log
        self._memo = Location(log.spark, location) / "run.json"
        self._jobs: dict[int, StreamJob] = {}
        self._files_read: list[str] = []

    @abstractmethod
    def _follow(self, location: str, is_first_run: bool) -> StreamJob:
        """Create the streaming job for one run, which lasts until the log is next truncated."""

    def _current(self) -> tuple[StreamJob, list[str]]:
        files = Location(self.spark, self._log.location).names()
        run_id, sentinel_file = self._memo.read_json() or (0, None)
        if sentinel_file not in files and (sentinel_file or files):
            run_id += bool(sentinel_file)
            self._memo.write_json((run_id, min(files, default=None)))
        if run_id not in self._jobs:
            self._jobs = {
                run_id: self._follow(f"{self.location}/run={run_id}", run_id == 0)
            }
        return self._jobs[run_id], files

    def drain(self, flush: bool = True) -> list[int]:
        batch_sizes = []
        while True:
            job, files = self._current()
            try:
                if files and files != self._files_read:
                    batch_sizes += job.drain(flush)
            except StreamingQueryException:
                if self._current()[0] is job:
                    raise
            if self._current()[0] is job:
                self._files_read = files
                return batch_sizes

    def result(self) -> DataFrame:
        return self._current()[0].result()


class LiveActivity(LogFollower):
    """View, cart and purchase counts over a one-minute window that slides every three seconds."""

    def _follow(self, location: str, is_first_run: bool) -> StreamJob:
        return UpsertingJob(live_activity(self._log.stream()), ["tick"], location)


class SessionEstimates(LogFollower):
    """Approximate distinct session counts, per minute and cumulative, from one sketch per minute."""

    def _follow(self, location: str, is_first_run: bool) -> StreamJob:
        return UpsertingJob(
            minute_sketches(self._log.stream()), ["minute_start"], location
        )

    def result(self) -> DataFrame:
        return sessions_by_minute(super().result())


class _RunningTotals(StreamJob):
    """Maintains running totals for the nine metrics. Its result is the latest log rows.

    Stateful deduplication emits each session once, so the exact session count is additive like
    the other totals. Totals are stored per timestamp for the trailing minute, because that window
    slides as new rows arrive, and rolled up into a single row for everything older.
    """

    _SUMMARY = ADDITIVE_TOTALS | recent_counts() | Summary(sums={"total_sessions": "0"})
    _KEYS = ["created_at"]

    def __init__(
        self,
        log: ScoreLogSource,
        location: str,
        after_batch: Callable[["_RunningTotals"], None] = lambda totals_job: None,
    ):
        super().__init__(log.spark, location)
        self._log, self._after_batch = log, after_batch
        totals_schema = Schema(
            self._SUMMARY.facts(SCORE_LOG.empty(self.spark), self._KEYS).dtypes
        )
        self._totals = SnapshotTable(self.spark, f"{location}/totals", totals_schema)
        self._newest = SnapshotTable(self.spark, f"{location}/newest", SCORE_LOG)

    def _writer(self) -> DataStreamWriter:
        log_df = self._log.stream()
        new_sessions_df = (
            dedupe_within_batches(log_df.select("session_id").dropna())
            .dropDuplicates()
            .selectExpr("1 AS total_sessions")
        )
        return log_df.unionByName(
            new_sessions_df, allowMissingColumns=True
        ).writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            log_df = batch_df.where("total_sessions IS NULL")
            new_sessions_df = batch_df.select("total_sessions").dropna()
            partials_df = self._SUMMARY.inputs(log_df, self._KEYS).unionByName(
                new_sessions_df, allowMissingColumns=True
            )
            partials_df = partials_df.unionByName(self._totals.read(before=batch_id))
            as_of = timestamp_from_micros(
                partials_df.selectExpr(
                    "unix_micros(least(max(created_at), current_timestamp()))"
                ).first()[0]
            )
            rekeyed_df = extend(
                partials_df,
                created_at=f"if(created_at > {add_seconds(as_of, -RECENT_SECONDS)}, created_at, NULL)",
            )
            self._totals.write(self._SUMMARY.merge(rekeyed_df, self._KEYS), batch_id)
            candidates_df = log_df.select(*SCORE_LOG).union(
                self._newest.read(before=batch_id)
            )
            self._newest.write(
                candidates_df.orderBy("id", ascending=False).limit(LATEST_ROWS),
                batch_id,
            )
        self._after_batch(self)

    def metrics(self, as_of_micros: int | None = None) -> DataFrame:
        """Return ``as_of`` and the nine metrics with exact decimals. ``as_of`` defaults to the latest row's timestamp."""
        totals_df = self._totals.read()
        if as_of_micros is None:
            as_of_micros = totals_df.selectExpr("unix_micros(max(created_at))").first()[
                0
            ]
        as_of = timestamp_from_micros(as_of_micros)
        is_recent = f"created_at > {add_seconds(as_of, -RECENT_SECONDS)}"
        recent_exprs = {
            name: f"if({is_recent}, {name}, 0)" for name in recent_counts().sums
        }
        return extend(
            with_derived_metrics(
                self._SUMMARY.merge(extend(totals_df, **recent_exprs), [])
            ),
            as_of=as_of,
        )

    def result(self) -> DataFrame:
        return self._newest.read()


class DashboardTotals(LogFollower):
    """Provides all dashboard data: :meth:`metrics`, and the latest log rows via :meth:`result`."""

    def _follow(self, location: str, is_first_run: bool) -> _RunningTotals:
        return _RunningTotals(self._log, location)

    def metrics(self, as_of_micros: int | None = None) -> DataFrame:
        return self._current()[0].metrics(as_of_micros)


class DashboardMetrics(LogFollower):
    """Upserts the nine dashboard metrics into the metric store after every batch.

    The store is left unchanged if the log has always been empty. Truncating the log resets the metrics to 0.
    """

    def __init__(self, log: ScoreLogSource, store: str, location: str):
        super().__init__(log, location)
        self._store = SnapshotTable(self.spark, store, METRIC_STORE)

    def _follow(self, location: str, is_first_run: bool) -> StreamJob:
        def upsert_into_store(totals_job: _RunningTotals) -> None:
            stack_args = ", ".join(f"'{name}', string({name})" for name in METRICS)
            metrics_df = totals_job.metrics().where(
                f"total_events > 0 OR NOT {is_first_run}"
            )
            updates_df = metrics_df.selectExpr(
                f"stack({len(METRICS)}, {stack_args}) AS (metric_key, metric_value)",
                "as_of updated_at",
            )
            with cached(updates_df):
                if updates_df.count():
                    self._store.write(
                        upsert_metrics(self._store.read(), updates_df, keep_newer=False)
                    )

        return _RunningTotals(self._log, location, upsert_into_store)

    def result(self) -> DataFrame:
        return self._store.read()
