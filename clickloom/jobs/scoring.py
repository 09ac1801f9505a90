"""Batch scoring of historical events with saved models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.times import utc_start_of_day, add_seconds, utc_date
from clickloom.jobs import JobResult, finish_job
from clickloom.models.network import Network
from clickloom.models.scoring import (
    normalize_scores,
    explode_factors,
    with_top_factors,
    with_scores,
)
from clickloom.models.store import SessionModels
from clickloom.models.trees import BoostedTrees
from clickloom.operators.evaluation import FIVE_PLACE_BLOCKS, classify, roc_auc
from clickloom.operators.ordering import lower_medians
from clickloom.operators.sessions import (
    FEATURES,
    REPLAY_WINDOW_SECONDS,
    SESSION,
    session_totals,
    window_features,
)
from clickloom.operators.summary import Summary
from clickloom.schemas import SCORE, SCORES, Schema
from clickloom.sources.storage import (
    materialize,
    read_table_or_empty,
    replace_partitions,
)

_BACKFILL_SCHEMA = Schema(
    window_start="timestamp",
    user_session="string",
    n="bigint",
    last_event_type="string",
    **SCORES,
)


def classify_sessions(features: DataFrame, model: BoostedTrees | Network) -> DataFrame:
    """Return the purchase probability and predicted label for each session."""
    scored = with_scores(features, FEATURES, {"buy_prob": model})
    return scored.select(
        *SESSION, "buy_prob", *named_exprs(predicted=classify("buy_prob"))
    )


def explain_sessions(features: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Return the three features that raise each session's purchase score most, using medians as the baseline."""
    materialized = materialize(features)
    inputs = {name: name for name in FEATURES}
    explained = with_top_factors(
        materialized, inputs, trees, lower_medians(materialized, FEATURES)
    )
    return explode_factors(explained, *SESSION)


def daily_model_quality(events: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Compute the tree model's mean probability and AUC against actual purchases, by session start date."""
    sessions = session_totals(
        events, extra=Summary(least={"start_date": utc_date("event_time")})
    )
    scored = with_scores(
        sessions.where("start_date IS NOT NULL"), FEATURES, {"score": trees}
    )
    daily_metrics = roc_auc(
        extend(scored, score=f"CAST(score AS {SCORE})"),
        ["start_date"],
        FIVE_PLACE_BLOCKS,
    )
    return daily_metrics.selectExpr(
        "start_date",
        "positives + negatives AS sessions",
        "positives AS buyers",
        "mean_score AS mean_prob",
        "auc",
    )


def backfill_scores(
    events: DataFrame, models_path: str, output_path: str, day: date | None = None
) -> JobResult:
    """Score historical events using the same windows as a replay, and write a table partitioned by day.

    If ``day`` is given, only windows starting on that day are scored and only that partition is overwritten.
    """
    spark = events.sparkSession
    models = SessionModels.load(spark, models_path)
    if day:
        end = add_seconds(
            utc_start_of_day(day + timedelta(days=1)), REPLAY_WINDOW_SECONDS
        )
        events = events.where(
            f"event_time >= {utc_start_of_day(day)} AND event_time < {end}"
        )
    windows = extend(
        window_features(events, models.definition), window_date=utc_date("window_start")
    )
    scored = normalize_scores(
        models.score(windows.where(f"window_date = DATE '{day}'") if day else windows)
    )
    replace_partitions(
        scored.select(*_BACKFILL_SCHEMA, "window_date"), output_path, ["window_date"]
    )
    return finish_job(
        "backfill",
        read_table_or_empty(spark, output_path, _BACKFILL_SCHEMA),
        day=day or "all",
    )
