"""Independent DuckDB reference queries for :mod:`clickloom.plans.sessions`."""

from clickloom.plans.events_sql import CSV_TABLES, LOG_TABLE, MESSAGE_TABLES

NINE = "n, v, c, cr, np, nc, nb, pmax, pmin"
FEATURE_NAMES = NINE.split(", ")
BROWSING = "event_type <> 'purchase'"
LABEL = "max(if(event_type = 'purchase', 1, 0))"


def features_select_list(predicate: str = "true", size: str | None = None) -> str:
    """Build the select list that aggregates rows matching ``predicate`` into the nine features."""
    return f"""{size or f"count(*) FILTER ({predicate})"} AS n,
    count(*) FILTER ({predicate} AND event_type = 'view') AS v,
    count(*) FILTER ({predicate} AND event_type = 'cart') AS c, if(n = 0, 0, c / n) AS cr,
    count(DISTINCT product_id) FILTER ({predicate}) AS np,
    count(DISTINCT category_code) FILTER ({predicate}) AS nc,
    count(DISTINCT brand) FILTER ({predicate}) AS nb,
    coalesce(max(price) FILTER ({predicate} AND price > 0 AND isfinite(price)), 0) AS pmax,
    coalesce(min(price) FILTER ({predicate} AND price > 0 AND isfinite(price)), 0) AS pmin"""


def session_features_query(events: str, predicate: str = BROWSING) -> str:
    return f"""SELECT user_session, {features_select_list(predicate)}, {LABEL} AS label FROM {events}
    WHERE user_session IS NOT NULL GROUP BY user_session HAVING n > 0"""


def interval_start(time: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({time}) / {seconds}e6) * {seconds})"


def last_by(value: str, *order: str) -> str:
    return f"last({value} ORDER BY {', '.join(f'{column} NULLS FIRST' for column in order)})"


def auc_by(scored_table: str, group: str) -> str:
    """Build a query for AUC per group, using the Mann-Whitney statistic with mid-ranks for ties.

    ``scored_table`` must have ``score`` and ``label`` columns.
    """
    return f"""SELECT {group}, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives, avg(score::DOUBLE) AS mean_score,
        (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group}, score) - 1) / 2 AS place FROM {scored_table})
    GROUP BY {group}"""


def unpivot_features(table: str) -> str:
    return f"SELECT *, unnest({FEATURE_NAMES}) AS feature, unnest([{NINE}]) AS score FROM {table}"


FEATURE_TABLES = f"{LOG_TABLE}, features AS ({session_features_query('logged')})"

SLICE_TABLES = f"""{MESSAGE_TABLES},
sliced AS (SELECT *, {interval_start("arrived_at", 5)} + INTERVAL 5 SECOND slice_end FROM decoded),
slices AS (
    SELECT slice_end, user_session, {features_select_list()},
        {last_by("event_type", "arrived_at", "topic_partition", "msg_offset")} AS last_event_type
    FROM sliced GROUP BY slice_end, user_session)"""

SESSION_FEATURES = f"WITH {FEATURE_TABLES} SELECT * FROM features"

SERVING_FEATURES = f"WITH {LOG_TABLE} {session_features_query('logged', 'true')}"


def _prototype_sessions(events: str, order: str) -> str:
    size = f"count(*) - if(first(event_type ORDER BY {order}) = 'purchase', 1, 0)"
    return f"""SELECT user_session, {features_select_list("event_type IS DISTINCT FROM 'purchase'", size)}, {LABEL} AS label
    FROM {events} WHERE user_session IS NOT NULL GROUP BY user_session"""


PROTOTYPE_FEATURES = f"WITH {LOG_TABLE} {_prototype_sessions('logged', 'event_id')}"

PROTOTYPE_FEATURES_OF_EXPORTS = (
    f"WITH {CSV_TABLES} {_prototype_sessions('numbered_events', 'file_name, line_no')}"
)

PRE_PURCHASE_FEATURES = f"""
WITH {LOG_TABLE},
marked AS (
    SELECT *, {LABEL} OVER (PARTITION BY user_session ORDER BY event_time, event_id) AS bought
    FROM logged
    WHERE user_session IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL)
SELECT user_session, {features_select_list("bought = 0")}, max(bought) AS label,
    count(*) FILTER (bought = 1 AND {BROWSING}) AS events_after
FROM marked GROUP BY user_session HAVING n > 0"""

SESSION_OUTCOMES = f"""
WITH {LOG_TABLE}
SELECT user_session, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    {LABEL} AS label, {last_by("event_type", "event_time", "event_id")} AS last_event_type,
    min(event_time) AS started_at, max(event_time) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds
FROM logged WHERE user_session IS NOT NULL GROUP BY user_session"""

MERGE_SESSION_FEATURES = f"""
WITH {FEATURE_TABLES}, {CSV_TABLES},
merged AS ({session_features_query("(FROM logged UNION ALL BY NAME FROM csv_events)")})
SELECT merged.*, CASE WHEN features.n IS NULL THEN 'inserted' WHEN merged = features THEN 'kept'
    ELSE 'updated' END AS outcome
FROM merged LEFT JOIN features ON merged.user_session = features.user_session"""

FEATURE_VECTORS = f"""
WITH {FEATURE_TABLES}
SELECT user_session, [{NINE}] AS all_features, [n, v, np, nc, nb, pmax, pmin] AS no_cart,
    [c, cr] AS cart_only, [n, v, np, nc, nb]::DOUBLE[] AS basic, label
FROM features"""

FEATURE_STATISTICS = f"""
WITH {FEATURE_TABLES}
SELECT feature, coalesce(['others', 'buyers'][label + 1], 'all') AS population, count(*) sessions,
    count(*) FILTER (score = 0) AS zeros, avg(score) AS mean_value, stddev_pop(score) AS std_value,
    min(score) AS min_value, max(score) AS max_value
FROM ({unpivot_features("features")}) GROUP BY feature, ROLLUP (label)"""

CONVERSION_BY_CART = f"""
WITH {FEATURE_TABLES}
SELECT has_cart, count(label) AS sessions, count(*) FILTER (label = 1) AS buyers,
    count(*) FILTER (label = 0) AS non_buyers, avg(label) AS purchase_rate
FROM (VALUES (true), (false)) sides(has_cart) LEFT JOIN features ON has_cart = (c > 0)
GROUP BY has_cart"""

FEATURE_LEAKAGE_AUC = f"""
WITH {FEATURE_TABLES},
served AS (FROM ({session_features_query("logged", "true")}) SEMI JOIN features USING (user_session)),
guarded AS ({unpivot_features("features")}), leaky AS ({unpivot_features("served")}),
changes AS (
    SELECT feature, count(*) FILTER (guarded.score <> leaky.score) AS changed
    FROM guarded JOIN leaky USING (user_session, feature) GROUP BY feature)
SELECT feature, g.auc AS auc_guarded, l.auc AS auc_leaky, coalesce(changed, 0) AS sessions_changed
FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN changes USING (feature)
LEFT JOIN ({auc_by("guarded", "feature")}) g USING (feature)
LEFT JOIN ({auc_by("leaky", "feature")}) l USING (feature)"""

TRAIN_SERVE_SKEW = f"""
WITH {FEATURE_TABLES}, {SLICE_TABLES},
sides AS (
    SELECT feature, score, 1 AS train FROM ({unpivot_features("features")})
    UNION ALL SELECT feature, score, 0 FROM ({unpivot_features("slices")})),
gaps AS (
    SELECT *, sum(train) OVER so_far / nullif(sum(train) OVER whole, 0)
        - sum(1 - train) OVER so_far / nullif(sum(1 - train) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY score))
SELECT feature, count(*) FILTER (train = 1) AS train_rows, count(*) FILTER (train = 0) serve_rows,
    avg(score) FILTER (train = 1) AS train_mean, avg(score) FILTER (train = 0) AS serve_mean,
    max(abs(gap)) AS max_gap
FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature"""

CLASS_WEIGHTS = f"""
WITH {FEATURE_TABLES},
sizes AS (
    SELECT label, count(n) AS sessions, sessions - round(sessions / 5)::BIGINT AS train_sessions
    FROM (VALUES (0), (1)) both_labels(label) LEFT JOIN features USING (label) GROUP BY label)
SELECT *, if(label = 0, 1,
        arg_min(train_sessions, label) OVER () / greatest(train_sessions, 1)) AS weight,
    weight * train_sessions AS total_weight
FROM sizes"""
