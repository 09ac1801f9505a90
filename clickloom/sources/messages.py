"""The wire format of the event topic: one flat UTF-8 JSON object per event."""

from pyspark.sql import DataFrame

from clickloom.functions import extend, with_column_no_pushdown, named_exprs
from clickloom.functions.numbers import only_if
from clickloom.functions.text import (
    empty_to_null,
    parse_decimal,
    parse_id,
    parse_utc_timestamp,
)
from clickloom.schemas import EVENT, Schema

# The price is a JSON number. All other fields are strings, empty if the value is missing.
WIRE_SCHEMA = Schema(dict.fromkeys(EVENT, "string"), price="double")

MESSAGE_ID_COLUMNS = ("topic_partition", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID_COLUMNS)

SKIPPED_MESSAGES = Schema(
    topic_partition="bigint",
    msg_offset="bigint",
    reason="string",
    payload_bytes="bigint",
    deliveries="bigint",
    payload="binary",
)

IS_VALID = "reason IS NULL"

_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")

# Spark ignores trailing content after the first JSON value. To detect it, wrap the payload
# in an array whose second element is a sentinel derived from the payload. The parser only
# reaches the sentinel if the payload is exactly one value. Parsing the price as a variant
# preserves its JSON type, which distinguishes the number 5 from the string "5".
_SENTINEL = "string(xxhash64(payload))"
_ENVELOPE = f"""from_json(
    concat('{{"items":[', string(payload), ',{{"user_session":"', {_SENTINEL}, '"}}]}}'),
    'items array<struct<{Schema(WIRE_SCHEMA, price="variant").ddl}>>, corrupt string',
    map('columnNameOfCorruptRecord', 'corrupt',
        'allowSingleQuotes', 'false',
        'maxNumLen', '{(1 << 31) - 1}',
        'allowNonNumericNumbers', 'false'))"""

_SKIP_REASON = f"""CASE
    WHEN payload IS NULL OR length(payload) = 0 THEN 'no_payload'
    WHEN envelope IS NULL THEN 'bad_utf8'
    WHEN envelope.corrupt IS NOT NULL OR message IS NULL
        OR get(envelope.items, 1).user_session IS DISTINCT FROM {_SENTINEL} THEN 'not_object'
    WHEN substring_index(schema_of_variant(message.price), '(', 1)
        NOT IN ('DECIMAL', 'BIGINT', 'DOUBLE', 'VOID') THEN 'bad_price'
    WHEN coalesce(message.user_session, '') = '' THEN 'no_session'
END"""


def encode_messages(records_df: DataFrame) -> DataFrame:
    """Serialize each record of eight non-null string fields to a JSON ``payload``."""
    normalized_df = extend(
        records_df,
        event_time=f"substr(event_time, 1, {_TIME_LENGTH})",
        price=f"coalesce({parse_decimal('price')}, 0D)",
    )
    return normalized_df.select(
        *named_exprs(payload=f"binary(to_json(struct({', '.join(WIRE_SCHEMA)})))")
    )


def wire_values(messages_df: DataFrame) -> DataFrame:
    """Extract the eight raw field values from well-formed messages, without normalization."""
    return messages_df.select(
        *named_exprs(sent=f"from_json(string(payload), '{WIRE_SCHEMA.ddl}')")
    ).select("sent.*")


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add the typed event columns and a skip ``reason``, which is null for valid messages."""
    parsed_df = with_column_no_pushdown(
        messages_df, "envelope", only_if("is_valid_utf8(string(payload))", _ENVELOPE)
    )
    field_exprs = {name: empty_to_null(f"message.{name}") for name in EVENT} | {
        "event_time": parse_utc_timestamp("message.event_time"),
        "product_id": parse_id("message.product_id"),
        "price": "coalesce(try_cast(message.price AS double), 0D)",
        "user_id": parse_id("message.user_id"),
    }
    unwrapped_df = extend(parsed_df, message="get(envelope.items, 0)")
    return extend(unwrapped_df, reason=_SKIP_REASON, **field_exprs).drop(
        "envelope", "message"
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages into events. Invalid payloads are skipped and never raise."""
    return validate_messages(messages_df).where(IS_VALID).drop("payload", "reason")


def skipped_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that :func:`decode_messages` skips, deduplicated, with their payload and reason."""
    skipped_df = validate_messages(messages_df).where(f"NOT {IS_VALID}")
    deduped_df = skipped_df.groupBy(*MESSAGE_ID_COLUMNS, "reason", "payload").agg(
        *named_exprs(deliveries="count(*)")
    )
    return SKIPPED_MESSAGES.conform(
        extend(deduped_df, payload_bytes="coalesce(length(payload), 0)")
    )
