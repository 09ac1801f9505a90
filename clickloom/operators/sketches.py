"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import only_if
from clickloom.functions.times import DAY, MINUTE, floor_time, interval_number, utc_date
from clickloom.operators.events import with_defaults
from clickloom.operators.ordering import with_running_aggregates
from clickloom.schemas import Schema

# 2^14 registers take at most 8 KiB and give a standard error below 1%.
_LOG_REGISTERS = 14

DAILY_SKETCHES = Schema(
    event_date="date",
    events="bigint",
    sessions="binary",
    users="binary",
    products="binary",
)


def _sketch(column: str) -> str:
    """Build an HLL aggregate expression. Values are hashed first because the sketch skips empty strings."""
    return f"hll_sketch_agg({only_if(f'{column} IS NOT NULL', f'xxhash64({column})')}, {_LOG_REGISTERS})"


def _estimate_distinct_counts(
    df: DataFrame, cumulative_cols: Mapping[str, str], order: str, block: str
) -> DataFrame:
    """Add the running unions named in ``cumulative_cols``, then replace every sketch with its estimate."""
    union_aggs = {
        name: ("hll_union_agg", column) for name, column in cumulative_cols.items()
    }
    cumulative_df = with_running_aggregates(df, union_aggs, order=order, block=block)
    sketch_cols = [name for name, dtype in cumulative_df.dtypes if dtype == "binary"]
    return extend(
        cumulative_df, **{name: f"hll_sketch_estimate({name})" for name in sketch_cols}
    )


def daily_sketches(events_df: DataFrame) -> DataFrame:
    """Compute the exact event count and sketches of sessions, users and products per UTC day."""
    timestamped_df = with_defaults(events_df.where("event_time IS NOT NULL"))
    return timestamped_df.groupBy(*named_exprs(event_date=utc_date("event_time"))).agg(
        *named_exprs(
            events="count(*)",
            sessions=_sketch("user_session"),
            users=_sketch("user_id"),
            products=_sketch("product_id"),
        )
    )


def daily_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative reach using only the output of :func:`daily_sketches`."""
    cumulative_cols = {"sessions_to_date": "sessions", "users_to_date": "users"}
    return _estimate_distinct_counts(
        sketches_df, cumulative_cols, "event_date", "trunc(event_date, 'month')"
    )


def minute_sketches(log_df: DataFrame) -> DataFrame:
    """Compute the score log's row count and session sketch per minute. Supports streaming input."""
    timestamped_df = log_df.where("created_at IS NOT NULL")
    by_minute = timestamped_df.groupBy(
        *named_exprs(minute_start=floor_time("created_at", MINUTE))
    )
    return by_minute.agg(
        *named_exprs(log_rows="count(*)", sessions=_sketch("session_id"))
    )


def sessions_by_minute(sketches_df: DataFrame) -> DataFrame:
    """Estimate per-minute and cumulative session counts using only the output of :func:`minute_sketches`."""
    cumulative_cols = {"sessions_so_far": "sessions"}
    return _estimate_distinct_counts(
        sketches_df,
        cumulative_cols,
        "minute_start",
        interval_number("minute_start", DAY),
    )
