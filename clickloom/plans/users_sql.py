"""Independent DuckDB SQL reference queries for :mod:`clickloom.plans.users`."""

from clickloom.plans.events_sql import CENTS, LOG_TABLE
from clickloom.plans.monitoring_sql import rounded_ratio

_CUTOFF = "TIMESTAMPTZ '2019-10-22 00:00:00+00'"
_WEEK_BEFORE = "TIMESTAMPTZ '2019-10-15 00:00:00+00'"

_USER_TABLES = f"""{LOG_TABLE},
observed AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS moment, {CENTS} AS cents
    FROM logged WHERE user_id IS NOT NULL AND event_time < {_CUTOFF}),
totals AS (
    SELECT user_id, count(*) AS total_events, count(*) FILTER (event_type = 'view') AS view_count,
        count(*) FILTER (event_type = 'cart') AS cart_count,
        count(*) FILTER (event_type = 'purchase') AS purchase_count,
        count(DISTINCT product_id) AS unique_products,
        count(DISTINCT category_code) AS unique_categories, count(DISTINCT brand) AS unique_brands,
        count(DISTINCT user_session) AS n_sessions, sum(cents) AS price_sum, count(cents) AS priced,
        coalesce(sum(cents) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2) AS total_spend,
        (DATE '2019-10-22' - max(moment)::DATE)::INT AS recency_days,
        count(DISTINCT moment::DATE)::INT AS active_days,
        count(*) FILTER (isodow(moment) >= 6) AS weekend_events,
        count(*) FILTER (hour(moment) NOT BETWEEN 6 AND 21) AS night_events,
        count(*) FILTER (event_time >= {_WEEK_BEFORE}) AS last_week_events
    FROM observed GROUP BY user_id),
favourites AS (
    SELECT user_id, category_code AS top1_category, count(*) AS favourite_events
    FROM observed WHERE category_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_code) = 1),
later AS (
    SELECT user_id, count(*) AS bought FROM logged
    WHERE event_type = 'purchase' AND event_time >= {_CUTOFF} GROUP BY user_id),
profiles AS (
    SELECT *, (bought IS NULL)::INT AS is_churn,
        (ntile(5) OVER (ORDER BY recency_days DESC, user_id))::INT AS r_score,
        (ntile(5) OVER (ORDER BY purchase_count, user_id))::INT AS f_score,
        (ntile(5) OVER (ORDER BY total_spend, user_id))::INT AS m_score
    FROM totals LEFT JOIN favourites USING (user_id) LEFT JOIN later USING (user_id))"""

USER_FUNNEL = f"""
WITH {_USER_TABLES}
SELECT user_id, total_events, view_count, cart_count, purchase_count,
    if(view_count = 0, 0, cart_count / view_count) AS view_to_cart_rate,
    if(view_count = 0, 0, purchase_count / view_count) AS view_to_purchase_rate,
    if(cart_count = 0, 0, purchase_count / cart_count) AS cart_to_purchase_rate
FROM totals"""

USER_ENGAGEMENT = f"""
WITH {_USER_TABLES}
SELECT user_id, unique_products, unique_categories, unique_brands, n_sessions,
    coalesce(price_sum::DOUBLE / priced, 0) AS avg_price, total_spend,
    if(n_sessions = 0, 0, total_events / n_sessions) AS avg_events_per_session
FROM totals"""

USER_TIME_PROFILE = f"""
WITH {_USER_TABLES}
SELECT user_id, recency_days, active_days, weekend_events / total_events AS weekend_ratio,
    night_events / total_events AS night_ratio
FROM totals"""

USER_TOP_CATEGORY = f"""
WITH {_USER_TABLES}
SELECT user_id, top1_category, coalesce(favourite_events, 0) AS category_events FROM profiles"""

RFM_SCORES = f"""
WITH {_USER_TABLES}
SELECT user_id, recency_days, purchase_count, total_spend, r_score, f_score, m_score FROM profiles"""

CHURN_LABELS = f"""
WITH {_USER_TABLES} SELECT user_id, coalesce(bought, 0) AS later_purchases, is_churn FROM profiles"""

CHURN_BY_RFM_CELL = f"""
WITH {_USER_TABLES}
SELECT r_score, f_score, m_score, count(*) AS users, sum(is_churn)::BIGINT AS churned,
    avg(is_churn) AS churn_rate, sum(total_spend)::DECIMAL(24, 2) AS total_spend,
    sum(total_spend * is_churn)::DECIMAL(24, 2) AS churned_spend
FROM profiles GROUP BY 1, 2, 3"""

USER_FEATURES_WITHOUT_CLUSTER = f"""
WITH {_USER_TABLES}
SELECT user_id, total_events, view_count, cart_count, purchase_count,
    try_cast({rounded_ratio("cart_count", "view_count", 5)} AS DECIMAL(12, 5)) AS view_to_cart_rate,
    try_cast({rounded_ratio("purchase_count", "view_count", 5)} AS DECIMAL(12, 5)) view_to_purchase_rate,
    try_cast({rounded_ratio("purchase_count", "cart_count", 5)} AS DECIMAL(12, 5)) cart_to_purchase_rate,
    unique_products, unique_categories, unique_brands,
    try_cast({rounded_ratio("price_sum", "priced", 2)} AS DECIMAL(10, 2)) AS avg_price,
    try_cast(total_spend AS DECIMAL(12, 2)) AS total_spend, n_sessions,
    try_cast({rounded_ratio("total_events", "n_sessions", 2)} AS DECIMAL(12, 2)) avg_events_per_session,
    recency_days, active_days,
    {rounded_ratio("weekend_events", "total_events", 5)}::DECIMAL(6, 5) AS weekend_ratio,
    {rounded_ratio("night_events", "total_events", 5)}::DECIMAL(6, 5) AS night_ratio,
    top1_category, r_score, f_score, m_score, is_churn, DATE '2019-10-22' AS feature_dt
FROM profiles"""

REFRESH_USER_FEATURES = f"""
WITH {_USER_TABLES}
SELECT user_id, total_events, purchase_count, unique_products, n_sessions, total_spend, recency_days,
    CASE last_week_events WHEN 0 THEN 'idle' WHEN total_events THEN 'new' ELSE 'active' END outcome,
    DATE '2019-10-22' AS feature_dt
FROM totals"""

FORECAST_INPUTS = """
SELECT user_id, DATE '2019-11-01' AS predict_dt, min(day) >= DATE '2019-10-22' AS is_new,
    count(*) FILTER (event_type = 'purchase') AS purchase_count, (predict_dt - max(day))::INT AS recency_days
FROM (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM shop_events)
WHERE user_id IS NOT NULL AND day < DATE '2019-11-01' GROUP BY user_id"""
