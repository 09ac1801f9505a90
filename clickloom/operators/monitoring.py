"""Score log monitoring: deduplication, reconciliation, session trends and comparison with outcomes."""

from collections.abc import Sequence
from fractions import Fraction

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import only_if
from clickloom.functions.times import HOUR, floor_time
from clickloom.operators.dashboard import IS_HIGH_INTENT
from clickloom.operators.evaluation import ANOMALY_SHARE, unpivot_scores
from clickloom.operators.events import EVENT_COUNTS, HAS_SESSION, IS_CART, IS_PURCHASE
from clickloom.operators.ordering import (
    exact_percentile,
    literal,
    over,
    with_range_blocks,
)
from clickloom.operators.sessions import SESSION, session_labels
from clickloom.operators.summary import Summary
from clickloom.schemas import SCORE, SCORE_LOG, SCORES, Schema

LOGGED_MODELS = {"xgb": "buy_prob_xgb", "mlp": "buy_prob_mlp"}

_SCORE_SUMS = {
    name: f"CAST(coalesce(sum({score}), 0) AS decimal(20,5))"
    for name, score in zip(("sum_xgb", "sum_mlp", "sum_anomaly"), SCORES, strict=True)
}
_FLAGGED_SCHEMA = Schema(
    id="bigint",
    session_id="string",
    anomaly_score=SCORE,
    threshold="double",
    flagged_share="double",
)
_THRESHOLDS_SCHEMA = Schema(
    pct="int", scored_rows="bigint", threshold=SCORE, flagged_rows="bigint"
)


def dedupe_score_log(score_log: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in id, keeping the lowest id and the row count as ``copies``."""
    dedupe_keys = [name for name in SCORE_LOG if name != "id"]
    deduplicated = score_log.groupBy(*dedupe_keys).agg(
        *named_exprs(id="min(id)", copies="count(*)")
    )
    return deduplicated.selectExpr(*SCORE_LOG, "copies")


def hourly_log_totals(score_log: DataFrame) -> DataFrame:
    """Compute control totals per UTC hour for reconciling a copy of the log with its source."""
    return score_log.groupBy(*named_exprs(log_hour=floor_time("created_at", HOUR))).agg(
        *named_exprs(
            log_rows="count(*)",
            first_id="min(id)",
            last_id="max(id)",
            null_sessions="count_if(session_id IS NULL)",
            empty_sessions="count_if(session_id = '')",
            **_SCORE_SUMS,
        )
    )


def flush_log_totals(score_log: DataFrame) -> DataFrame:
    """Compute control totals per flush. In a valid log, row, session and unique id counts match."""
    id_counts = score_log.groupBy("id").agg(
        *named_exprs(uses="count(*)", flush="min(created_at)")
    )
    unique_id_counts = (
        id_counts.where("uses = 1")
        .groupBy("flush")
        .agg(*named_exprs(distinct_ids="count(*)"))
    )
    flush_totals = score_log.groupBy("created_at").agg(
        *named_exprs(
            log_rows="count(*)",
            sessions="count(DISTINCT session_id)",
            purchases=f"count_if({IS_PURCHASE})",
            **_SCORE_SUMS,
        )
    )
    joined = flush_totals.join(
        unique_id_counts, F.expr("created_at <=> flush"), "left"
    ).fillna({"distinct_ids": 0})
    return joined.selectExpr(
        "created_at", "log_rows", "sessions", "distinct_ids", "purchases", *_SCORE_SUMS
    )


def run_log_totals(score_log: DataFrame, last_ids: Sequence[int | None]) -> DataFrame:
    """Compute control totals for consecutive runs, given the maximum log id after each. Includes empty runs."""
    boundary_indicators = (
        f"int(id > {last_id}L)" if last_id is not None else "1"
        for last_id in last_ids[:-1]
    )
    run_no = " + ".join(["0", *boundary_indicators])
    unique_id_counts = (
        score_log.groupBy("id")
        .count()
        .where("count = 1")
        .groupBy(*named_exprs(run_no=run_no))
        .agg(*named_exprs(unique_ids="count(*)"))
    )
    total_exprs = {
        "log_rows": "count(id)",
        "sessions": "count(DISTINCT session_id)",
        **_SCORE_SUMS,
    }
    all_runs = score_log.sparkSession.range(len(last_ids)).selectExpr(
        "int(id) AS run_no"
    )
    padded_log = extend(score_log, run_no=run_no).unionByName(
        all_runs, allowMissingColumns=True
    )
    run_totals = padded_log.groupBy("run_no").agg(
        *named_exprs(**total_exprs, first_id="min(id)", last_id="max(id)")
    )
    return (
        run_totals.join(unique_id_counts, "run_no", "left")
        .fillna(0, "unique_ids")
        .select("run_no", *total_exprs, "unique_ids", "first_id", "last_id")
    )


def latest_probabilities(score_log: DataFrame) -> DataFrame:
    """Return both purchase probabilities from each session's latest log row."""
    by_session = score_log.where("session_id <> ''").groupBy(
        *named_exprs(user_session="session_id")
    )
    return by_session.agg(
        *named_exprs(**{name: f"max_by({name}, id)" for name in LOGGED_MODELS.values()})
    )


def logged_outcomes(score_log: DataFrame, events: DataFrame) -> DataFrame:
    """Join each model's latest ``score`` per session with the ground-truth ``label``."""
    return unpivot_scores(
        latest_probabilities(score_log).join(session_labels(events), SESSION),
        LOGGED_MODELS,
    )


def high_intent_non_buyers(score_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return non-purchasing sessions last scored as high intent, with their user and last cart item."""
    last_values = Summary(
        greatest={
            "user": only_if(
                "user_id IS NOT NULL", "struct(event_time, event_id, user_id)"
            ),
            "cart": only_if(
                f"{IS_CART} AND product_id IS NOT NULL",
                "struct(event_time, event_id, product_id)",
            ),
        }
    )
    sessions = (EVENT_COUNTS | last_values).aggregate(
        events.where(HAS_SESSION), SESSION
    )
    high_intent = latest_probabilities(score_log).where(IS_HIGH_INTENT)
    return high_intent.join(sessions.where("purchases = 0"), SESSION).selectExpr(
        "user_session AS session_id",
        "buy_prob_xgb",
        "user.user_id",
        "carts",
        "cart.product_id AS last_cart_product",
    )


def session_score_trend(score_log: DataFrame) -> DataFrame:
    """Return each session's first, peak and latest probability and its largest single-step increase.

    Partial aggregates over adjacent row ranges are mergeable, so the same aggregation runs
    twice: rows into range blocks, then blocks into sessions. This mitigates skew by spreading
    very large sessions across tasks.
    """
    partials = with_range_blocks(
        score_log.where("session_id <> ''"), ["session_id", "id"]
    ).selectExpr(
        "session_id",
        "block",
        "id",
        "1L AS log_rows",
        "event_type AS last_event_type",
        "created_at AS last_seen",
        "buy_prob_xgb AS first_prob",
        "buy_prob_xgb AS last_prob",
        "buy_prob_xgb AS peak_prob",
        "CAST(NULL AS decimal(7,5)) AS biggest_rise",
        "anomaly_score AS lowest_anomaly",
    )
    merge_exprs = named_exprs(
        id="max(id)",
        log_rows="sum(log_rows)",
        last_event_type="max_by(last_event_type, id)",
        last_seen="max_by(last_seen, id)",
        first_prob="min_by(first_prob, id) FILTER (WHERE first_prob IS NOT NULL)",
        last_prob="max_by(last_prob, id) FILTER (WHERE last_prob IS NOT NULL)",
        peak_prob="max(peak_prob)",
        biggest_rise="max(greatest(biggest_rise, step))",
        lowest_anomaly="min(lowest_anomaly)",
    )
    for keys in (["session_id", "block"], ["session_id"]):
        prob_delta = f"first_prob - lag(last_prob) IGNORE NULLS {over(keys, 'id')}"
        partials = extend(partials, step=prob_delta).groupBy(*keys).agg(*merge_exprs)
    return partials.drop("id")


def flag_logged_anomalies(
    score_log: DataFrame, quantile: Fraction = ANOMALY_SHARE
) -> DataFrame:
    """Return the log rows whose anomaly score is strictly below the given exact quantile."""
    percentile = exact_percentile(score_log, "anomaly_score", quantile)
    if percentile is None:
        return _FLAGGED_SCHEMA.empty(score_log.sparkSession)
    flagged = score_log.where(f"anomaly_score < {literal(percentile.limit)}")
    return _FLAGGED_SCHEMA.conform(
        extend(
            flagged,
            threshold=literal(percentile.value),
            flagged_share=literal(percentile.below / percentile.size),
        )
    )


def approx_anomaly_thresholds(
    score_log: DataFrame, percentiles: Sequence[int] = (1, 5, 10, 50)
) -> DataFrame:
    """Compute approximate anomaly score percentiles and the exact number of rows each would flag."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    thresholds = score_log.selectExpr(
        f"percentile_approx(anomaly_score, array({quantiles}))"
    ).first()[0]
    if thresholds is None:
        return _THRESHOLDS_SCHEMA.empty(score_log.sparkSession)
    row_structs = ", ".join(
        f"struct({percentile} AS pct, count(anomaly_score) AS scored_rows, {literal(threshold)} AS threshold, "
        f"count_if(anomaly_score < {literal(threshold)}) AS flagged_rows)"
        for percentile, threshold in zip(percentiles, thresholds, strict=True)
    )
    return _THRESHOLDS_SCHEMA.conform(
        score_log.agg(*named_exprs(cuts=f"array({row_structs})")).selectExpr(
            "inline(cuts)"
        )
    )
