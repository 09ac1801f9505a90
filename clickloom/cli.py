"""Command-line interface: ``python -m clickloom JOB ...``. Each job prints its report as JSON."""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import (
    JobResult,
    audits,
    incremental,
    ingest,
    maintenance,
    scoring,
    serving,
    training,
    users,
)
from clickloom.models.store import SessionModels, load_purchase_trees
from clickloom.operators.dashboard import REFRESH_SECONDS
from clickloom.operators.profiles import DEFAULT_CUTOFF
from clickloom.operators.sessions import DEFINITIONS, TRAINING
from clickloom.schemas import (
    EVENT,
    EVENT_LOG,
    METRIC_STORE,
    METRIC_UPDATES,
    USER_PROFILE,
    Schema,
)
from clickloom.session import build_session
from clickloom.sources.exports import read_exports
from clickloom.sources.score_log import FolderScoreLog, ScoreLog, open_score_log
from clickloom.sources.storage import read_table, replace_table
from clickloom.sources.topics import Topic, open_topic
from clickloom.streaming.alerts import IntentAlerts
from clickloom.streaming.closing import ClosedWindows, Visits
from clickloom.streaming.dashboard import (
    DashboardMetrics,
    LiveActivity,
    SessionEstimates,
)
from clickloom.streaming.exports import ExportWatcher
from clickloom.streaming.features import (
    RfmEnrichedSessions,
    RunningFeatures,
    WindowFeatures,
)
from clickloom.streaming.job import IDLE_SECONDS, Job
from clickloom.streaming.offsets import EventArchive, NewMessageCounts, OffsetLedger
from clickloom.streaming.slices import (
    GRACE_SECONDS,
    SliceFeatures,
    SliceScorer,
    WallClockScorer,
)

Arguments = argparse.Namespace

_TOPIC_JOBS = {
    "slices": SliceFeatures,
    "windows": WindowFeatures,
    "closed-windows": ClosedWindows,
    "running-features": RunningFeatures,
    "visits": Visits,
    "archive": EventArchive,
    "offsets": OffsetLedger,
    "new-messages": NewMessageCounts,
}
_LOG_JOBS = {"activity": LiveActivity, "sessions": SessionEstimates}


def _clock(text: str) -> Callable[[], datetime]:
    """Return the system clock for 'now', otherwise a clock fixed at the given time (UTC by default)."""
    if text == "now":
        return lambda: datetime.now(UTC)
    fixed_time = datetime.fromisoformat(text)
    return lambda: fixed_time if fixed_time.tzinfo else fixed_time.replace(tzinfo=UTC)


# An option without a default is required.
_OPTIONS = {
    "exports": {
        "help": "headed CSV files (file, folder or glob), or a .parquet table of their lines"
    },
    "events": {"help": "a Parquet table of typed events"},
    "output": {"help": "the table to write"},
    "models": {"help": "the folder of the saved models"},
    "topic": {"help": "kafka://host:port/topic, or a folder standing in for one"},
    "log": {"help": "the score log: a folder or a jdbc: URL"},
    "state": {"help": "the folder for the stream's checkpoint and tables"},
    "store": {"help": "the folder of the metric store"},
    "updates": {"help": "a Parquet table of metric updates"},
    "profiles": {"help": "the profile table"},
    "payload": {"help": "the JSON file to write"},
    "batch": {
        "type": int,
        "help": "the number of this delivery; a repeated one is skipped",
    },
    "quarantine": {
        "default": None,
        "help": "for a database log: the folder for rows that are too wide",
    },
    "connections": {
        "type": lambda path: json.loads(Path(path).read_text()),
        "default": {},
        "help": 'a JSON file with connector options under "kafka" and "jdbc"',
    },
    "features": {
        "choices": DEFINITIONS,
        "default": TRAINING.name,
        "help": "the feature definition",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "default": DEFAULT_CUTOFF,
        "help": "the first day not observed",
    },
    "day": {
        "type": date.fromisoformat,
        "default": None,
        "help": "rescore only this day",
    },
    "as-of": {
        "type": _clock,
        "default": None,
        "help": "what 'recent' is measured against: a time, or 'now'",
    },
    "date": {
        "type": date.fromisoformat,
        "help": "the day of the forecast, which sees the events before it",
    },
    "in-parts": {
        "action": "store_true",
        "default": False,
        "help": "each export is a folder of headed files",
    },
    "repeat": {
        "action": "store_true",
        "default": False,
        "help": f"refresh every {REFRESH_SECONDS} seconds",
    },
    "wall-clock": {
        "action": "store_true",
        "default": False,
        "help": "slice by the consumer's own clock",
    },
    "grace": {
        "type": int,
        "default": GRACE_SECONDS,
        "help": "seconds that a slice waits for messages in transit",
    },
    "initial": {
        "default": None,
        "help": "a plain Parquet table with which an empty store begins",
    },
    "batch-limit": {
        "type": int,
        "default": None,
        "help": "the most messages in one batch",
    },
    "until": {
        "choices": ("stopped", "idle", "drained", "ended"),
        "default": "stopped",
        "help": f"run until stopped, until {IDLE_SECONDS} idle seconds, until the backlog is drained, "
        "or drain an input that has ended and close what is open",
    },
    "topic-job": {"choices": _TOPIC_JOBS},
    "log-job": {"choices": _LOG_JOBS},
}
_LOG = ("log", "quarantine", "connections")
_CONSUMER = ("topic", "batch-limit", "connections", "state", "until")
_EITHER_INPUT = "exports|events"

_COMMANDS: list[tuple[Callable[[SparkSession, Arguments], dict], Sequence[str]]] = []


def _register_command(*options: str) -> Callable:
    """Register a function as the subcommand of the same name. ``a|b`` requires exactly one of the two options."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, list(dict.fromkeys(options))))
        return handler

    return register


def _events(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the event table. Tables written by ``load`` have no event IDs, so file and line determine the order."""
    events = read_table(
        spark, args.events, Schema(EVENT_LOG, file_name="string", line_place="bigint")
    )
    return events.selectExpr(
        "struct(event_id, file_name, line_place) AS event_id", *EVENT
    )


def _build_training_table(
    spark: SparkSession, args: Arguments
) -> training.TrainingTable:
    if args.exports:
        return training.TrainingTable.from_exports(
            spark, args.exports, DEFINITIONS[args.features]
        )
    return training.TrainingTable(_events(spark, args), DEFINITIONS[args.features])


def _topic(spark: SparkSession, args: Arguments) -> Topic:
    return open_topic(
        spark, args.topic, args.batch_limit, args.connections.get("kafka")
    )


def _log(spark: SparkSession, args: Arguments) -> ScoreLog:
    return open_score_log(
        spark, args.log, args.quarantine, args.connections.get("jdbc")
    )


def _run_streaming_job(job: Job, args: Arguments) -> dict:
    run_modes = {
        "stopped": lambda: job.run_until_idle(float("inf")),
        "idle": job.run_until_idle,
        "drained": job.drain,
        "ended": job.finish,
    }
    run_modes[args.until]()
    return {"rows": job.result().count()}


@_register_command("exports", "output")
def validate(spark: SparkSession, args: Arguments) -> dict:
    """Validate CSV exports and write one result row per file."""
    replace_table(read_exports(spark, args.exports).validate(), args.output)
    agg_exprs = (
        "count(*) AS files",
        "count_if(missing_columns <> '') AS unusable",
        "sum(rejected) AS rejected",
    )
    return spark.read.parquet(args.output).selectExpr(*agg_exprs).first().asDict()


@_register_command("exports", "output")
def load(spark: SparkSession, args: Arguments) -> dict:
    """Load CSV exports into an event table partitioned by day."""
    return ingest.ingest_exports(spark, args.exports, args.output).report


@_register_command(_EITHER_INPUT, "features", "models")
def train(spark: SparkSession, args: Arguments) -> dict:
    """Fit, save and evaluate the three session models."""
    return training.train_session_models(
        _build_training_table(spark, args), args.models
    ).report


@_register_command(_EITHER_INPUT, "features")
def audit(spark: SparkSession, args: Arguments) -> dict:
    """Refit the purchase model on four feature subsets."""
    ablation_df, report = audits.audit_feature_sets(_build_training_table(spark, args))
    return report | {"feature_sets": [row.asDict() for row in ablation_df.collect()]}


@_register_command("events")
def audit_leakage(spark: SparkSession, args: Arguments) -> dict:
    """Compare purchase models trained with and without purchase events in their features."""
    return audits.audit_leakage(_events(spark, args)).report


@_register_command(_EITHER_INPUT, "features")
def cross_validate(spark: SparkSession, args: Arguments) -> dict:
    """Run five-fold cross-validation on the purchase model."""
    return audits.cross_validate_trees(_build_training_table(spark, args)).report


@_register_command("events", "models", "output", "cutoff")
def challenge(spark: SparkSession, args: Arguments) -> dict:
    """Train a challenger purchase model up to the cutoff and compare it with the saved model on later sessions."""
    return audits.run_champion_challenger(
        _events(spark, args), args.models, args.output, args.cutoff
    ).report


@_register_command("events", "models", "output", "day")
def backfill(spark: SparkSession, args: Arguments) -> dict:
    """Score the event history with saved models."""
    return scoring.backfill_scores(
        _events(spark, args), args.models, args.output, args.day
    ).report


@_register_command("exports", "topic", "batch-limit", *_LOG)
def publish(spark: SparkSession, args: Arguments) -> dict:
    """Truncate the score log and publish CSV exports to the topic."""
    return serving.publish_exports(
        args.exports, _topic(spark, args), _log(spark, args)
    ).report


@_register_command("models", "wall-clock", "grace", *_CONSUMER, *_LOG)
def score(spark: SparkSession, args: Arguments) -> dict:
    """Score sessions from the topic and write the results to the score log."""
    job_args = (
        _topic(spark, args),
        SessionModels.load(spark, args.models),
        _log(spark, args),
        args.state,
    )
    return _run_streaming_job(
        (
            WallClockScorer(*job_args)
            if args.wall_clock
            else SliceScorer(*job_args, args.grace)
        ),
        args,
    )


def _run_refresh_loop(
    refresh: Callable[[datetime | None], JobResult], args: Arguments
) -> dict:
    while True:
        next_refresh = time.monotonic() + REFRESH_SECONDS
        report = refresh(args.as_of and args.as_of()).report
        if not args.repeat:
            return report
        time.sleep(max(next_refresh - time.monotonic(), 0))


@_register_command("payload", "as-of", "repeat", *_LOG)
def dashboard(spark: SparkSession, args: Arguments) -> dict:
    """Write the dashboard's JSON payload from the full score log."""
    return _run_refresh_loop(
        lambda now: serving.refresh_dashboard(
            _log(spark, args).read(), args.payload, now
        ),
        args,
    )


@_register_command("log", "payload", "state", "as-of", "repeat")
def live_dashboard(spark: SparkSession, args: Arguments) -> dict:
    """Incrementally refresh the dashboard's JSON payload from a log folder, reading each row once."""
    return _run_refresh_loop(
        serving.LiveDashboard(
            FolderScoreLog(spark, args.log), args.payload, args.state
        ).refresh,
        args,
    )


@_register_command("exports", "models", *_LOG)
def replay(spark: SparkSession, args: Arguments) -> dict:
    """Replay CSV exports through the full serving pipeline."""
    return (
        serving.replay_exports(args.exports, args.models, _log(spark, args))
        .rows.first()
        .asDict()
    )


@_register_command("events", "output", "cutoff")
def profiles(spark: SparkSession, args: Arguments) -> dict:
    """Write the user profile table."""
    return users.build_user_profiles(
        _events(spark, args), args.output, args.cutoff
    ).report


@_register_command("events", "models", "output", "cutoff")
def churn(spark: SparkSession, args: Arguments) -> dict:
    """Fit and save the churn model and write its predictions."""
    return users.predict_churn(
        _events(spark, args), args.models, args.output, args.cutoff
    ).report


@_register_command("events", "models", "output", "date", "cutoff")
def forecast(spark: SparkSession, args: Arguments) -> dict:
    """Apply the saved churn model to all users at a later date. Users first seen on or after the cutoff are new."""
    return users.forecast_churn(
        _events(spark, args), args.models, args.output, args.date, args.cutoff
    ).report


@_register_command(_EITHER_INPUT, "output", "batch")
def merge_features(spark: SparkSession, args: Arguments) -> dict:
    """Merge new events into a stored training table."""
    table = incremental.SessionFeatureTable(spark, args.output)
    table.merge(
        (
            read_exports(spark, args.exports).events()
            if args.exports
            else _events(spark, args)
        ),
        args.batch,
    )
    return dict(
        table.changes_after(args.batch - 1).groupBy("outcome").count().collect()
    )


@_register_command("events", "output", "cutoff")
def refresh_profiles(spark: SparkSession, args: Arguments) -> dict:
    """Incrementally update stored user activity to a new cutoff."""
    table = incremental.UserActivityTable(spark, args.output)
    table.advance(_events(spark, args), args.cutoff)
    return dict(table.read().groupBy("outcome").count().collect())


@_register_command("updates", "store", "initial", "output")
def merge_metrics(spark: SparkSession, args: Arguments) -> dict:
    """Merge updates into the metric store, writing the invalid ones to the output."""
    if args.initial:
        maintenance.init_metric_store(
            read_table(spark, args.initial, METRIC_STORE), args.store
        )
    updates = read_table(spark, args.updates, METRIC_UPDATES)
    return maintenance.merge_metric_updates(updates, args.store, args.output).report


@_register_command("output", *_LOG)
def repair_log(spark: SparkSession, args: Arguments) -> dict:
    """Write a deduplicated copy of the score log."""
    return maintenance.repair_score_log(_log(spark, args).read(), args.output).report


@_register_command("topic", "batch-limit", "connections", "output")
def skipped_messages(spark: SparkSession, args: Arguments) -> dict:
    """Quarantine topic messages that cannot be decoded or have no session."""
    return ingest.quarantine_messages(_topic(spark, args).read(), args.output).report


@_register_command("topic-job", *_CONSUMER)
def follow_topic(spark: SparkSession, args: Arguments) -> dict:
    """Stream the topic into a table of features, windows, visits, events or offsets."""
    return _run_streaming_job(
        _TOPIC_JOBS[args.topic_job](_topic(spark, args), args.state), args
    )


@_register_command("models", "grace", *_CONSUMER)
def alerts(spark: SparkSession, args: Arguments) -> dict:
    """Alert when a live session first shows high purchase intent."""
    model = load_purchase_trees(spark, args.models)
    return _run_streaming_job(
        IntentAlerts(_topic(spark, args), model, args.state, grace_seconds=args.grace),
        args,
    )


@_register_command("profiles", *_CONSUMER)
def enrich(spark: SparkSession, args: Arguments) -> dict:
    """Enrich live sessions with their users' RFM scores."""
    profiles_df = read_table(spark, args.profiles, USER_PROFILE)
    return _run_streaming_job(
        RfmEnrichedSessions(_topic(spark, args), profiles_df, args.state), args
    )


@_register_command("log-job", "log", "state", "until")
def follow_log(spark: SparkSession, args: Arguments) -> dict:
    """Continuously update trailing-minute activity or session estimates from a log folder."""
    return _run_streaming_job(
        _LOG_JOBS[args.log_job](FolderScoreLog(spark, args.log), args.state), args
    )


@_register_command("log", "store", "state", "until")
def live_metrics(spark: SparkSession, args: Arguments) -> dict:
    """Continuously update the dashboard metrics in the metric store from a log folder."""
    return _run_streaming_job(
        DashboardMetrics(FolderScoreLog(spark, args.log), args.store, args.state), args
    )


@_register_command("exports", "in-parts", "state", "until")
def watch(spark: SparkSession, args: Arguments) -> dict:
    """Update daily event counts as CSV exports arrive in a folder."""
    return _run_streaming_job(
        ExportWatcher(spark, args.exports, args.state, args.in_parts), args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clickloom", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for name in option.split("|"):
                    exclusive_group.add_argument(f"--{name}", **_OPTIONS[name])
            else:
                subparser.add_argument(
                    f"--{option}",
                    required="default" not in _OPTIONS[option],
                    **_OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    report = args.run(build_session(f"clickloom {args.run.__name__}"), args)
    print(json.dumps(report, indent=2, default=str))
