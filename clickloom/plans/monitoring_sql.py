"""Independent DuckDB reference queries for :mod:`clickloom.plans.monitoring`."""

from clickloom.plans.sessions_sql import LABEL, auc_by, last_by


def rounded_ratio(numerator: str, count: str, scale: int) -> str:
    """Build SQL for a ratio rounded half away from zero, or 0 when ``count`` is zero.

    Uses integer arithmetic so that rounding is exact.
    """
    scaled = f"(({numerator}) * 100000::DECIMAL(20, 0))::HUGEINT"
    half_units = (
        f"abs({scaled}) * {2 * 10**scale} // (nullif({count}, 0)::HUGEINT * 100000)"
    )
    return f"(coalesce(sign({scaled}) * (({half_units} + 1) // 2), 0)::BIGINT * {10**-scale:.{scale}f})"


def _format_half_even(decimal: str, scale: int) -> str:
    scaled = f"(abs({decimal})::DECIMAL(18, 5) * 100000)::BIGINT"
    step = 10 ** (5 - scale)
    rounded = f"(({scaled} + {step // 2 - 1} + {scaled} // {step} % 2) // {step})"
    printf_args = (
        f"if({decimal} < 0, '-', ''), {rounded} // {10**scale}, {rounded} % {10**scale}"
    )
    return f"printf('%s%d.%0{scale}d', {printf_args})"


def metrics_select_list(as_of: str) -> str:
    """Build the select list that aggregates score log rows into dashboard metrics."""
    is_recent = f"created_at > {as_of} - INTERVAL 1 MINUTE"
    high_prob_numerator = "100 * count(*) FILTER (buy_prob_xgb > 0.5)"
    return f"""count(*) AS total_events, count(*) FILTER (event_type = 'purchase') total_purchases,
    count(DISTINCT session_id) AS total_sessions,
    count(*) FILTER ({is_recent} AND event_type = 'view') AS recent_views,
    count(*) FILTER ({is_recent} AND event_type = 'cart') AS recent_carts,
    count(*) FILTER ({is_recent} AND event_type = 'purchase') AS recent_purchases,
    {rounded_ratio("sum(buy_prob_xgb)", "count(buy_prob_xgb)", 4)}::DOUBLE AS avg_buy_prob,
    {rounded_ratio("sum(anomaly_score)", "count(anomaly_score)", 4)}::DOUBLE AS avg_anomaly,
    {rounded_ratio(high_prob_numerator, "total_sessions", 1)}::DOUBLE AS high_prob_pct"""


_OUTCOME_TABLES = f"""
latest AS (
    FROM score_log WHERE session_id <> ''
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY id DESC) = 1),
outcomes AS (
    FROM (SELECT unnest(['xgb', 'mlp']) AS model, unnest([buy_prob_xgb, buy_prob_mlp]) score, label
          FROM latest JOIN (SELECT user_session, {LABEL} AS label FROM shop_events GROUP BY 1)
          ON user_session = session_id)
    WHERE score IS NOT NULL),
models AS (SELECT unnest(['xgb', 'mlp']) AS model)"""

MERGED_METRICS_WITHOUT_IDS = """
WITH winners AS (
    FROM metric_updates
    WHERE updated_at IS NOT NULL AND length(metric_key) <= 64 AND length(metric_value) <= 128
    QUALIFY row_number() OVER (PARTITION BY metric_key ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT metric_key, if(kept, old.metric_value, new.metric_value) AS metric_value,
    if(kept, old.updated_at, new.updated_at) AS updated_at,
    CASE WHEN id IS NULL THEN 'inserted' WHEN kept THEN 'kept' ELSE 'updated' END AS outcome
FROM (SELECT metric_key, id, metric_store AS old, winners AS new,
          update_id IS NULL OR metric_store.updated_at > winners.updated_at AS kept
      FROM metric_store FULL JOIN winners USING (metric_key))"""

REFRESH_DASHBOARD = f"""
SELECT max(created_at) AS as_of, {metrics_select_list("newest")}
FROM (SELECT *, max(created_at) OVER () AS newest FROM score_log)"""

DASHBOARD_HISTORY = f"""
WITH ticks AS (SELECT DISTINCT to_timestamp(ceil(epoch_us(created_at) / 6e7) * 60) as_of FROM score_log)
SELECT as_of, {metrics_select_list("as_of")} FROM ticks JOIN score_log ON created_at <= as_of GROUP BY 1"""

FORMAT_SCORE_ROWS = f"""
SELECT id, session_id[1:12] || '...' AS short_session, event_type,
    if(buy_prob_xgb <> 0, {_format_half_even("buy_prob_xgb * 100", 1)} || '%', 'N/A') AS xgb,
    if(buy_prob_mlp <> 0, {_format_half_even("buy_prob_mlp * 100", 1)} || '%', 'N/A') AS mlp,
    coalesce({_format_half_even("anomaly_score", 2)}, 'N/A') AS anomaly,
    coalesce(strftime(created_at AT TIME ZONE 'UTC', '%H:%M:%S'), '') AS clock
FROM score_log"""

LATEST_SCORES = f"""
SELECT (row_number() OVER (ORDER BY id DESC))::INT AS row_no, *
FROM ({FORMAT_SCORE_ROWS}) QUALIFY row_no <= 5"""

HIGH_INTENT_SHARE = f"""
SELECT count(*) FILTER (high) AS high_rows, count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (high) AS ever_high,
    count(session_id) FILTER (high AND id = last_id) AS now_high,
    {rounded_ratio("100 * high_rows", "sessions", 1)}::DOUBLE AS row_pct,
    {rounded_ratio("100 * ever_high", "sessions", 1)}::DOUBLE AS ever_pct,
    {rounded_ratio("100 * now_high", "sessions", 1)}::DOUBLE AS now_pct
FROM (SELECT *, buy_prob_xgb > 0.5 AS high, max(id) OVER (PARTITION BY session_id) AS last_id
      FROM score_log)"""

DEDUPE_SCORE_LOG = (
    "SELECT min(id) AS id, * EXCLUDE (id), count(*) copies FROM score_log GROUP BY ALL"
)

SESSION_SCORE_TREND = """
WITH steps AS (
    SELECT id, buy_prob_xgb - lag(buy_prob_xgb) OVER (PARTITION BY session_id ORDER BY id) AS rise
    FROM score_log WHERE buy_prob_xgb IS NOT NULL)
SELECT session_id, count(*) AS log_rows, last(event_type ORDER BY id) AS last_event_type,
    last(created_at ORDER BY id) AS last_seen, arg_min(buy_prob_xgb, id) AS first_prob,
    arg_max(buy_prob_xgb, id) AS last_prob, max(buy_prob_xgb) AS peak_prob,
    max(rise) AS biggest_rise, min(anomaly_score) AS lowest_anomaly
FROM score_log LEFT JOIN steps USING (id) WHERE session_id <> '' GROUP BY session_id"""

LABEL_SCORED_SESSIONS = f"""
WITH {_OUTCOME_TABLES}
SELECT session_id AS user_session, buy_prob_xgb, buy_prob_mlp, (EXISTS (
    FROM shop_events e WHERE e.user_session = session_id AND e.event_type = 'purchase'))::INT AS label
FROM latest"""

HIGH_INTENT_NON_BUYERS = f"""
WITH {_OUTCOME_TABLES}
SELECT session_id, buy_prob_xgb,
    {last_by("user_id", "event_time", "event_id")} FILTER (user_id IS NOT NULL) AS user_id,
    count(*) FILTER (event_type = 'cart') AS carts,
    {last_by("product_id", "event_time", "event_id")}
        FILTER (event_type = 'cart' AND product_id IS NOT NULL) AS last_cart_product
FROM (SELECT session_id, buy_prob_xgb FROM latest) JOIN shop_events ON user_session = session_id
WHERE buy_prob_xgb > 0.5 GROUP BY session_id, buy_prob_xgb HAVING {LABEL} = 0"""

FLAG_LOGGED_ANOMALIES = """
SELECT id, session_id, anomaly_score, threshold, count(*) OVER () / scored_rows AS flagged_share
FROM (SELECT *, quantile_cont(anomaly_score::DOUBLE, 0.05) OVER () AS threshold,
          count(anomaly_score) OVER () AS scored_rows FROM score_log)
WHERE anomaly_score < threshold - 1e-12"""

LOGGED_SCORE_AUC = f"""
WITH {_OUTCOME_TABLES}
SELECT model, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM models LEFT JOIN ({auc_by("outcomes", "model")}) USING (model)"""

LOGGED_PRECISION_RECALL = f"""
WITH {_OUTCOME_TABLES}
SELECT model, count(*) FILTER (score >= 0.5 AND label = 1) AS tp,
    count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (score < 0.5 AND label = 1) AS fn,
    count(*) FILTER (score < 0.5 AND label = 0) AS tn,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_rate, if(tp = 0, 0, tp / (tp + fn)) AS recall_rate
FROM models LEFT JOIN outcomes USING (model) GROUP BY model"""

LOGGED_ROC_CURVE = f"""
WITH {_OUTCOME_TABLES}
SELECT DISTINCT model, score AS threshold, (sum(label) OVER so_far)::BIGINT AS tp,
    (sum(1 - label) OVER so_far)::BIGINT AS fp, tp / nullif(sum(label) OVER whole, 0) AS tpr,
    fp / nullif(sum(1 - label) OVER whole, 0) AS fpr, tp / (tp + fp) AS precision_rate
FROM outcomes
WINDOW whole AS (PARTITION BY model), so_far AS (PARTITION BY model ORDER BY score DESC)"""

LOGGED_SCORE_CALIBRATION = f"""
WITH {_OUTCOME_TABLES}
SELECT model, least(greatest(floor(score * 10), 0), 9)::INT AS score_bin, count(*) AS sessions,
    sum(label)::BIGINT AS buyers, avg(score::DOUBLE) AS mean_score, avg(label) AS purchase_rate,
    avg(pow(score - label, 2)) AS brier
FROM outcomes GROUP BY 1, 2"""
