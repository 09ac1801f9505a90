"""Metrics for the live dashboard.

The score log has one row per session per flush, not one per event. Metric names follow the
dashboard: ``total_events`` counts log rows, and ``total_purchases`` counts rows whose last event
was a purchase.
"""

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.display import (
    format_percent,
    format_short_id,
    format_two_decimals,
)
from clickloom.functions.numbers import indicator, rounded_ratio
from clickloom.functions.times import (
    DAY,
    MINUTE,
    ceil_time,
    timestamp_from_micros,
    interval_number,
    add_seconds,
    format_utc_time,
)
from clickloom.operators.evaluation import DECISION_THRESHOLD
from clickloom.operators.events import IS_CART, IS_PURCHASE, IS_VIEW
from clickloom.operators.ordering import over, with_running_aggregates
from clickloom.operators.summary import Summary
from clickloom.schemas import Schema

RECENT_SECONDS = MINUTE
REFRESH_SECONDS = 3
LATEST_ROWS = 5

METRICS = Schema(
    total_events="bigint",
    total_purchases="bigint",
    total_sessions="bigint",
    recent_views="bigint",
    recent_carts="bigint",
    recent_purchases="bigint",
    avg_buy_prob="double",
    avg_anomaly="double",
    high_prob_pct="double",
)
SNAPSHOT = Schema(as_of="timestamp", **METRICS)

IS_HIGH_INTENT = f"buy_prob_xgb > {DECISION_THRESHOLD}"

# Scores are cast to a wider decimal so that exact sums over ten trillion rows do not overflow.
ADDITIVE_TOTALS = Summary(
    sums={
        "total_events": "1",
        "total_purchases": indicator(IS_PURCHASE),
        "high_rows": indicator(IS_HIGH_INTENT),
        "prob_sum": "CAST(buy_prob_xgb AS decimal(8,5))",
        "prob_rows": indicator("buy_prob_xgb IS NOT NULL"),
        "anomaly_sum": "CAST(anomaly_score AS decimal(8,5))",
        "anomaly_rows": indicator("anomaly_score IS NOT NULL"),
    }
)
_SESSIONS = Summary(distinct={"total_sessions": "session_id"})

_DERIVED_METRICS = {
    "avg_buy_prob": rounded_ratio("prob_sum", "prob_rows", 4),
    "avg_anomaly": rounded_ratio("anomaly_sum", "anomaly_rows", 4),
    "high_prob_pct": rounded_ratio("100 * high_rows", "total_sessions", 1),
}


def recent_counts(is_recent: str = "true") -> Summary:
    """Build a summary that counts views, carts and purchases among the rows matching ``is_recent``."""
    predicates = {
        "recent_views": IS_VIEW,
        "recent_carts": IS_CART,
        "recent_purchases": IS_PURCHASE,
    }
    return Summary(
        sums={
            name: indicator(f"{is_recent} AND {predicate}")
            for name, predicate in predicates.items()
        }
    )


def with_derived_metrics(totals_df: DataFrame) -> DataFrame:
    """Add the two average scores and the high-intent percentage, as exactly rounded decimals."""
    return extend(totals_df, **_DERIVED_METRICS)


def dashboard_snapshot(log_df: DataFrame, as_of_micros: int | None = None) -> DataFrame:
    """Compute the nine metrics as one row, in a single aggregation.

    ``as_of_micros`` is the reference time and affects only which rows count as recent. It defaults to
    the latest ``created_at``. ``high_prob_pct`` divides rows by sessions and can exceed 100.
    """
    if as_of_micros is None:
        as_of_micros = log_df.selectExpr("unix_micros(max(created_at))").first()[0]
    as_of = timestamp_from_micros(as_of_micros)
    summary = (
        ADDITIVE_TOTALS
        | _SESSIONS
        | recent_counts(f"created_at > {add_seconds(as_of, -RECENT_SECONDS)}")
    )
    totals_df = summary.totals(summary.facts(log_df, []), [])
    return SNAPSHOT.conform(extend(with_derived_metrics(totals_df), as_of=as_of))


def dashboard_history(log_df: DataFrame) -> DataFrame:
    """Compute the snapshot at the end of every minute in which rows were logged.

    A session is counted in the minute where it first appears. That turns the cumulative
    distinct count into a running sum like the other totals.
    """
    bucketed_df = extend(
        log_df.where("created_at IS NOT NULL"), as_of=ceil_time("created_at", MINUTE)
    )
    first_seen_df = (
        bucketed_df.where("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(*named_exprs(as_of="min(as_of)"))
    )
    per_minute_df = (
        (ADDITIVE_TOTALS | recent_counts())
        .aggregate(bucketed_df, ["as_of"])
        .join(
            first_seen_df.groupBy("as_of").agg(*named_exprs(debuts="count(*)")),
            "as_of",
            "left",
        )
    )
    running_aggs = {name: ("sum", name) for name in ADDITIVE_TOTALS.sums}
    running_aggs["total_sessions"] = ("sum", "coalesce(debuts, 0)")
    totals_df = with_running_aggregates(
        per_minute_df, running_aggs, order="as_of", block=interval_number("as_of", DAY)
    )
    return SNAPSHOT.conform(with_derived_metrics(totals_df))


def live_activity(log_df: DataFrame) -> DataFrame:
    """Count rows, views, carts and purchases in the one-minute window ending at each refresh. Supports streaming.

    Spark's windows include their start and exclude their end. The dashboard does the opposite,
    so each timestamp is shifted back by one microsecond.
    """
    window = f"window({add_seconds('created_at', -1e-6)}, '{RECENT_SECONDS} seconds', '{REFRESH_SECONDS} seconds')"
    windowed_df = extend(log_df.where("created_at IS NOT NULL"), tick=f"{window}.end")
    return (Summary(sums={"log_rows": "1"}) | recent_counts()).facts(
        windowed_df, ["tick"]
    )


def high_intent_share(log_df: DataFrame) -> DataFrame:
    """Compute the dashboard's row-based high-intent percentage alongside the true session-level percentages."""
    high_intent_flag = indicator(IS_HIGH_INTENT)
    sessions_df = log_df.groupBy("session_id").agg(
        *named_exprs(
            high=f"sum({high_intent_flag})", now=f"max_by({high_intent_flag}, id)"
        )
    )
    counts_df = sessions_df.agg(
        *named_exprs(
            high_rows="coalesce(sum(high), 0)",
            sessions="count(session_id)",
            ever_high="count_if(session_id IS NOT NULL AND high > 0)",
            now_high="count_if(session_id IS NOT NULL AND now = 1)",
        )
    )
    numerators = {
        "row_pct": "high_rows",
        "ever_pct": "ever_high",
        "now_pct": "now_high",
    }
    return extend(
        counts_df,
        **{
            name: f"double({rounded_ratio(f'100 * {numerator}', 'sessions', 1)})"
            for name, numerator in numerators.items()
        },
    )


def format_scores(log_df: DataFrame) -> DataFrame:
    """Format score log rows for display on the dashboard."""
    return log_df.select(
        "id",
        *named_exprs(
            short_session=format_short_id("session_id"),
            event_type="event_type",
            xgb=format_percent("buy_prob_xgb"),
            mlp=format_percent("buy_prob_mlp"),
            anomaly=format_two_decimals("anomaly_score"),
            clock=f"coalesce({format_utc_time('created_at')}, '')",
        ),
    )


def latest_scores(log_df: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the latest ``limit`` log rows, formatted and numbered newest first."""
    latest_df = format_scores(log_df.orderBy("id", ascending=False).limit(limit))
    return latest_df.selectExpr(f"row_number() {over([], 'id DESC')} AS row_no", "*")
