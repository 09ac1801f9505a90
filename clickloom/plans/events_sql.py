"""Independent DuckDB reference queries for :mod:`clickloom.plans.events`."""

from clickloom.schemas import EVENT


def _fields(line: str) -> str:
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:(?:{field_pattern}),)+') THEN list_transform(
        regexp_extract_all({line} || ',', '({field_pattern}),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END"""


def _parse_id(text: str) -> str:
    return f"if(regexp_full_match({text}, '[0-9]+'), try_cast({text} AS BIGINT), NULL)"


def _parse_timestamp(text: str, suffix: str = "") -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d{suffix}"
    timestamp_expr = (
        f"try_strptime({text}[1:19], '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'"
    )
    return f"if(regexp_full_match({text}, '{pattern}'), {timestamp_expr}, NULL)"


def utc_date(time: str) -> str:
    return f"CAST({time} AT TIME ZONE 'UTC' AS DATE)"


_PRICE = r"if(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), try_cast(price AS DOUBLE), NULL)"

CENTS = "CASE WHEN price > 0 AND price < 1e8 THEN CAST(price::VARCHAR AS DECIMAL(11, 2)) END"

CSV_TABLES = f"""
split_lines AS (SELECT file_name, line_no, {_fields("line_text")} AS fields FROM event_csv_lines),
files AS (
    SELECT file_name, names, array_to_string(list_filter({list(EVENT)}, lambda wanted:
        len(list_filter(names, lambda name: name = wanted)) IS DISTINCT FROM 1), ',') AS missing
    FROM (SELECT file_name, any_value(fields) FILTER (line_no = 1) AS names
          FROM split_lines GROUP BY ALL)),
csv_records AS (
    SELECT file_name, line_no, {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in EVENT)}
    FROM split_lines JOIN files USING (file_name)
    WHERE line_no <> 1 AND coalesce(missing, '') = '' AND len(fields) = len(names)),
numbered_events AS (
    SELECT file_name, line_no, {_parse_timestamp("event_time", " UTC")} AS event_time,
        nullif(event_type, '') AS event_type, {_parse_id("product_id")} AS product_id,
        nullif(category_code, '') AS category_code, nullif(brand, '') AS brand,
        coalesce({_PRICE}, 0) AS price, {_parse_id("user_id")} AS user_id,
        nullif(user_session, '') AS user_session
    FROM csv_records),
csv_events AS (SELECT * EXCLUDE line_no FROM numbered_events),
published AS (
    SELECT event_time[1:19] AS event_time, event_type, product_id, category_code, brand,
        coalesce({_PRICE}, 0) AS price, user_id, user_session
    FROM csv_records),
consumed AS (
    SELECT * REPLACE ({_parse_timestamp("event_time")} AS event_time, {_parse_id("product_id")} AS product_id,
        nullif(event_type, '') AS event_type, nullif(category_code, '') AS category_code,
        nullif(brand, '') AS brand)
    FROM published WHERE user_session <> '' AND {_parse_timestamp("event_time")} IS NOT NULL)"""

MESSAGE_TABLES = f"""
documents_sent AS (
    SELECT *, if(json_valid(text), text, NULL) AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM action_messages)),
judged AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.price') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            THEN 'bad_price'
        WHEN coalesce(doc ->> 'user_session', '') = '' THEN 'no_session' END AS reason
    FROM documents_sent),
decoded AS (
    SELECT topic_partition, msg_offset, arrived_at,
        {_parse_timestamp("(doc ->> 'event_time')")} AS event_time,
        nullif(doc ->> 'event_type', '') AS event_type,
        {_parse_id("(doc ->> 'product_id')")} AS product_id,
        nullif(doc ->> 'category_code', '') AS category_code, nullif(doc ->> 'brand', '') AS brand,
        coalesce(try_cast(doc ->> 'price' AS DOUBLE), 0) AS price,
        {_parse_id("(doc ->> 'user_id')")} AS user_id, doc ->> 'user_session' AS user_session
    FROM judged WHERE reason IS NULL)"""

LOG_TABLE = """
logged AS (
    SELECT * REPLACE (nullif(event_type, '') AS event_type, nullif(brand, '') AS brand,
        nullif(category_code, '') AS category_code, nullif(user_session, '') AS user_session,
        if(isfinite(price), price, 0) AS price)
    FROM shop_events)"""

INGEST_EVENT_FILES = (
    f"WITH {CSV_TABLES} SELECT *, {utc_date('event_time')} event_date FROM csv_events"
)

VALIDATE_EVENT_FILES = f"""
WITH {CSV_TABLES},
sizes AS (SELECT file_name, count(*) FILTER (line_no <> 1) data_lines FROM split_lines GROUP BY ALL)
SELECT file_name, coalesce(missing, '') AS missing_columns, data_lines, count(brand) AS accepted,
    data_lines - count(brand) AS rejected,
    count(*) FILTER (event_time <> '' AND {_parse_timestamp("event_time", " UTC")} IS NULL) AS bad_times,
    count(*) FILTER (product_id <> '' AND {_parse_id("product_id")} IS NULL) AS bad_product_ids,
    count(*) FILTER (user_id <> '' AND {_parse_id("user_id")} IS NULL) AS bad_user_ids,
    count(*) FILTER (price <> '' AND {_PRICE} IS NULL) AS bad_prices,
    count(*) FILTER (user_session = '') AS no_session
FROM files JOIN sizes USING (file_name) LEFT JOIN csv_records USING (file_name)
GROUP BY file_name, missing, data_lines"""

PUBLISH_EVENT_MESSAGES = f"WITH {CSV_TABLES} SELECT * FROM published"

DECODE_MESSAGES = f"WITH {MESSAGE_TABLES} SELECT * FROM decoded"

QUARANTINE_MESSAGES = f"""
WITH {MESSAGE_TABLES}
SELECT topic_partition, msg_offset, reason, coalesce(octet_length(payload), 0) AS payload_bytes,
    count(*) AS deliveries
FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

CLEAN_EVENTS = f"WITH {LOG_TABLE} SELECT * FROM logged WHERE user_session IS NOT NULL"

FIRST_EVENTS = """
SELECT row_number() OVER (ORDER BY event_id) AS row_no, event_id, event_time, event_type,
    product_id, user_id, user_session
FROM shop_events QUALIFY row_no <= 50000"""

DATASET_SUMMARY = f"""
WITH {LOG_TABLE},
trained AS (
    SELECT bool_or(event_type = 'purchase')::INT AS label FROM logged
    WHERE user_session IS NOT NULL GROUP BY user_session HAVING bool_or(event_type <> 'purchase'))
SELECT count(*) AS events, count(*) - count(DISTINCT event_id) AS repeated_rows,
    count(*) - count(user_session) AS no_session, count(DISTINCT user_id) AS users,
    count(DISTINCT user_session) AS sessions, (SELECT count(*) FROM trained) AS training_sessions,
    (SELECT coalesce(avg(label), 0) FROM trained) AS purchase_rate,
    coalesce(avg(if(event_type = 'view', 1, 0)), 0) AS view_share,
    coalesce(avg(if(event_type = 'cart', 1, 0)), 0) AS cart_share,
    coalesce(avg(if(event_type = 'purchase', 1, 0)), 0) AS purchase_share,
    coalesce(avg(if(event_type IN ('view', 'cart', 'purchase'), 0, 1)), 0) AS other_share,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM logged"""

CATEGORY_FUNNEL = f"""
WITH {LOG_TABLE}
SELECT ['brand', 'category', '', 'total'][grouping(category_code, brand) + 1] AS scope,
    category_code, brand, count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    coalesce(sum({CENTS}) FILTER (event_type = 'purchase'), 0)::DECIMAL(24, 2) AS revenue,
    if(views = 0, 0, carts / views) AS view_to_cart_rate,
    if(carts = 0, 0, purchases / carts) AS cart_to_purchase_rate
FROM logged GROUP BY ROLLUP (category_code, brand)"""
