"""DuckDB batch reference queries for the final results of :mod:`clickloom.plans.streams`."""

from clickloom.plans.events_sql import CSV_TABLES, MESSAGE_TABLES, utc_date
from clickloom.plans.monitoring_sql import REFRESH_DASHBOARD, metrics_select_list
from clickloom.plans.scoring_sql import scored_ctes
from clickloom.plans.sessions_sql import (
    BROWSING,
    LABEL,
    SLICE_TABLES,
    interval_start,
    last_by,
    features_select_list,
    session_features_query,
)
from clickloom.plans.users_sql import RFM_SCORES

_ARRIVAL = ("arrived_at", "topic_partition", "msg_offset")
_WINDOW = interval_start("event_time", 1500)

CARTS_AND_PURCHASES = """count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases"""

STREAM_SLICE_FEATURES = f"WITH {SLICE_TABLES} SELECT * FROM slices"

SCORE_MESSAGE_STREAM = f"""
WITH RECURSIVE {SLICE_TABLES}, {scored_ctes("slices")}
SELECT slice_end AS created_at, user_session AS session_id, last_event_type AS event_type,
    buy_prob_xgb, buy_prob_mlp, anomaly_score
FROM scored WHERE length(user_session) <= 100 AND coalesce(length(last_event_type), 0) <= 20"""

REPLAY_FILES_TO_DASHBOARD = f"""
WITH RECURSIVE {CSV_TABLES},
windows AS (
    SELECT {_WINDOW} AS created_at, user_session AS session_id, {features_select_list()},
        {last_by("event_type", "event_time", "event_type")} AS event_type
    FROM consumed GROUP BY 1, 2),
{scored_ctes("windows")}
SELECT (SELECT count(*) FROM published) AS published, (SELECT count(*) FROM consumed) AS consumed,
    * EXCLUDE (recent_views, recent_carts, recent_purchases)
FROM (SELECT {metrics_select_list("created_at")} FROM scored
      WHERE length(session_id) <= 100 AND coalesce(length(event_type), 0) <= 20)"""

STREAM_WINDOW_FEATURES = f"""
WITH {MESSAGE_TABLES}
SELECT {_WINDOW} AS window_start, user_session, {features_select_list()}
FROM decoded WHERE event_time IS NOT NULL GROUP BY 1, 2"""

STREAM_CLOSED_WINDOWS = f"""
WITH {MESSAGE_TABLES},
on_time AS (
    FROM decoded WHERE event_time IS NOT NULL
    QUALIFY coalesce(event_time + INTERVAL 1 HOUR >= max(event_time) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT {_WINDOW} AS window_start, user_session, count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views, {CARTS_AND_PURCHASES}
FROM on_time GROUP BY 1, 2"""

STREAM_RUNNING_FEATURES = f"WITH {MESSAGE_TABLES} {session_features_query('decoded')}"

STREAM_EXPIRING_SESSIONS = f"""
WITH {MESSAGE_TABLES},
gaps AS (
    SELECT *, epoch_us(arrived_at)
        - lag(epoch_us(arrived_at)) OVER (PARTITION BY user_session ORDER BY arrived_at) AS gap
    FROM decoded),
numbered AS (
    SELECT *, sum(if(gap > 6e7, 1, 0)) OVER (PARTITION BY user_session ORDER BY arrived_at) AS visit
    FROM gaps)
SELECT user_session, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    count(*) AS events, {CARTS_AND_PURCHASES}, count(DISTINCT product_id) AS products,
    {last_by("event_type", *_ARRIVAL)} AS last_event_type
FROM numbered GROUP BY user_session, visit"""

STREAM_INTENT_ALERTS = f"""
WITH RECURSIVE {SLICE_TABLES},
so_far AS (
    SELECT user_session, slice_end, {features_select_list(BROWSING)}
    FROM (SELECT DISTINCT user_session, slice_end FROM sliced) JOIN decoded USING (user_session)
    WHERE arrived_at < slice_end GROUP BY 1, 2 HAVING n > 0 AND {LABEL} = 0),
{scored_ctes("so_far")}
SELECT user_session, slice_end AS alert_at, n, c, tree_prob AS buy_prob
FROM inputs JOIN by_trees USING (x) WHERE tree_prob > 0.5
QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY slice_end) = 1"""

STREAM_SESSIONS_WITH_PROFILE = f"""
WITH {MESSAGE_TABLES},
live AS (
    SELECT user_session, {last_by("user_id", *_ARRIVAL)} FILTER (user_id IS NOT NULL) AS user_id,
        count(*) AS events, {CARTS_AND_PURCHASES}
    FROM decoded GROUP BY user_session)
SELECT live.*, r_score, f_score, m_score FROM live LEFT JOIN ({RFM_SCORES}) USING (user_id)"""

STREAM_ARCHIVE_EVENTS = f"""
WITH {MESSAGE_TABLES}
SELECT DISTINCT * EXCLUDE (arrived_at), {utc_date("event_time")} AS event_date FROM decoded"""

STREAM_DRAIN_BACKLOG = f"""
WITH {MESSAGE_TABLES}
SELECT topic_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) - count(reason) AS kept, count(reason) AS skipped
FROM judged GROUP BY topic_partition"""

STREAM_FROM_LATEST = f"""
WITH {MESSAGE_TABLES},
starts AS (
    SELECT topic_partition, max(msg_offset) FILTER (2 * epoch_us(arrived_at) <= ends) AS start_after
    FROM (SELECT *, epoch_us(min(arrived_at) OVER ()) + epoch_us(max(arrived_at) OVER ()) AS ends
          FROM action_messages)
    GROUP BY topic_partition)
SELECT starts.topic_partition, start_after, min(msg_offset) AS first_offset,
    count(msg_offset) AS deliveries, count(msg_offset) - count(reason) AS kept,
    count(DISTINCT doc ->> 'user_session') FILTER (reason IS NULL) AS sessions
FROM starts LEFT JOIN judged
    ON starts.topic_partition = judged.topic_partition AND coalesce(msg_offset > start_after, true)
GROUP BY 1, 2"""

STREAM_LIVE_ACTIVITY = """
SELECT to_timestamp((ceil(epoch_us(created_at) / 3e6) + later) * 3) AS tick, count(*) AS log_rows,
    count(*) FILTER (event_type = 'view') AS recent_views,
    count(*) FILTER (event_type = 'cart') AS recent_carts,
    count(*) FILTER (event_type = 'purchase') AS recent_purchases
FROM (SELECT *, unnest(range(20)) AS later FROM score_log WHERE created_at IS NOT NULL) GROUP BY 1"""

STREAM_DASHBOARD_METRICS = f"""
WITH texts AS (
    SELECT as_of AS updated_at, COLUMNS('total_|recent_')::VARCHAR,
        printf('%.4f', avg_buy_prob) AS avg_buy_prob, printf('%.4f', avg_anomaly) AS avg_anomaly,
        printf('%.1f', high_prob_pct) AS high_prob_pct
    FROM ({REFRESH_DASHBOARD}) WHERE total_events > 0),
fresh AS (UNPIVOT texts ON COLUMNS(* EXCLUDE updated_at) INTO NAME metric_key VALUE metric_value)
SELECT metric_key, metric_value, updated_at FROM fresh
UNION ALL
SELECT metric_key, metric_value, updated_at FROM metric_store ANTI JOIN fresh USING (metric_key)"""
