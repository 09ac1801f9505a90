"""Shared predicates, aggregates and cleaning rules for the event log."""

from pyspark.sql import DataFrame

from clickloom.functions import extend
from clickloom.functions.numbers import finite_or_zero, indicator
from clickloom.functions.text import empty_to_null
from clickloom.operators.ordering import first_rows
from clickloom.operators.summary import Summary

# Event types are matched exactly. Other types are allowed and count only towards total events.
IS_VIEW = "event_type = 'view'"
IS_CART = "event_type = 'cart'"
IS_PURCHASE = "event_type = 'purchase'"

HAS_SESSION = "user_session <> ''"

EVENT_COUNTS = Summary(
    sums={
        "events": "1",
        "views": indicator(IS_VIEW),
        "carts": indicator(IS_CART),
        "purchases": indicator(IS_PURCHASE),
    }
)

DEMO_EVENTS = 50_000

_TEXT_COLUMNS = ("event_type", "category_code", "brand", "user_session")


def with_defaults(events: DataFrame) -> DataFrame:
    """Replace empty strings with null, and null or non-finite prices with 0."""
    text_exprs = {name: empty_to_null(name) for name in _TEXT_COLUMNS}
    return extend(events, **text_exprs, price=finite_or_zero("price"))


def clean_events(events: DataFrame) -> DataFrame:
    """Drop events without a session and apply defaults. Rows are not deduplicated."""
    return with_defaults(events.where(HAS_SESSION))


def last_event(*order: str) -> Summary:
    """Build a summary whose ``last`` struct holds the last row's ``event_type``. Nulls sort first."""
    return Summary(greatest={"last": f"struct({', '.join(order)}, event_type)"})


def first_events(events: DataFrame, limit: int = DEMO_EVENTS) -> DataFrame:
    """Return the first ``limit`` raw events in arrival order, for use in demos."""
    columns = (
        "event_id",
        "event_time",
        "event_type",
        "product_id",
        "user_id",
        "user_session",
    )
    return first_rows(events.select(*columns), "event_id", limit)
