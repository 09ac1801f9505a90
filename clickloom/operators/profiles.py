"""User profiles: funnel, engagement, activity patterns, RFM scores and the churn label.

The log is split at a cutoff date. Events before it form the observation window for features.
Events on or after it are used only for the churn label, which prevents label leakage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import (
    indicator,
    valid_price_or_null,
    only_if,
    ratio,
    rounded_ratio,
)
from clickloom.functions.times import utc_start_of_day, utc_date, utc_hour
from clickloom.operators.events import IS_CART, IS_PURCHASE, IS_VIEW, with_defaults
from clickloom.operators.ordering import with_ntiles
from clickloom.operators.summary import Summary
from clickloom.schemas import USER_BEHAVIOUR

DEFAULT_CUTOFF = date(2019, 10, 22)
NIGHT_FROM_HOUR, NIGHT_UNTIL_HOUR = 22, 6

USER = ["user_id"]
RFM_MEASURES = ("recency_days", "purchase_count", "total_spend")
RFM_SCORES = ("r_score", "f_score", "m_score")

_DAY = utc_date("event_time")
_HOUR = utc_hour("event_time")

FUNNEL = Summary(
    sums={
        "total_events": "1",
        "view_count": indicator(IS_VIEW),
        "cart_count": indicator(IS_CART),
        "purchase_count": indicator(IS_PURCHASE),
    }
)
RFM = FUNNEL | Summary(
    sums={"total_spend": only_if(IS_PURCHASE, valid_price_or_null("price"))},
    greatest={"last_day": _DAY},
)
REACH = Summary(
    distinct={"unique_products": "product_id", "n_sessions": "user_session"}
)
_ENGAGEMENT = REACH | Summary(
    sums={
        "price_sum": valid_price_or_null("price"),
        "priced_events": indicator(f"{valid_price_or_null('price')} IS NOT NULL"),
    },
    distinct={"unique_categories": "category_code", "unique_brands": "brand"},
)
_TIMING = Summary(
    sums={
        "weekend_events": indicator(f"weekday({_DAY}) >= 5"),
        "night_events": indicator(
            f"{_HOUR} >= {NIGHT_FROM_HOUR} OR {_HOUR} < {NIGHT_UNTIL_HOUR}"
        ),
    },
    distinct={"active_days": _DAY},
)

# Numerator, denominator and decimal places of each ratio in the profile table.
_RATIOS = {
    "view_to_cart_rate": ("cart_count", "view_count", 5),
    "view_to_purchase_rate": ("purchase_count", "view_count", 5),
    "cart_to_purchase_rate": ("purchase_count", "cart_count", 5),
    "avg_price": ("price_sum", "priced_events", 2),
    "avg_events_per_session": ("total_events", "n_sessions", 2),
    "weekend_ratio": ("weekend_events", "total_events", 5),
    "night_ratio": ("night_events", "total_events", 5),
}


def observed_events(
    events: DataFrame, cutoff: date, since: date | None = None
) -> DataFrame:
    """Return events with a ``user_id`` that fall before ``cutoff`` and, if given, on or after ``since``."""
    observed = events.where(
        f"user_id IS NOT NULL AND event_time < {utc_start_of_day(cutoff)}"
    )
    return with_defaults(
        observed.where(f"event_time >= {utc_start_of_day(since)}")
        if since
        else observed
    )


def with_rfm_measures(totals: DataFrame, cutoff: date) -> DataFrame:
    """Derive ``recency_days`` and ``total_spend`` from the :data:`RFM` totals."""
    return extend(
        totals,
        recency_days=f"datediff(DATE '{cutoff}', last_day)",
        total_spend="CAST(total_spend AS decimal(20,2))",
    )


def _aggregate_by_user(
    events: DataFrame, cutoff: date, summary: Summary = Summary()
) -> DataFrame:
    """Aggregate the RFM totals and ``summary`` per user. Catalyst prunes unused columns."""
    return with_rfm_measures(
        (RFM | summary).aggregate(observed_events(events, cutoff), USER), cutoff
    )


def _select_profile_columns(totals: DataFrame, *columns: str) -> DataFrame:
    ratio_exprs = {
        name: ratio(numerator, denominator)
        for name, (numerator, denominator, _) in _RATIOS.items()
    }
    return totals.select(
        *USER, *named_exprs(**{name: ratio_exprs.get(name, name) for name in columns})
    )


def user_funnel(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute view, cart and purchase counts and conversion rates per user. Rates may exceed 1."""
    rate_columns = (
        "view_to_cart_rate",
        "view_to_purchase_rate",
        "cart_to_purchase_rate",
    )
    return _select_profile_columns(
        _aggregate_by_user(events, cutoff), *FUNNEL.sums, *rate_columns
    )


def user_engagement(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute browsing diversity, session activity, average price and total spend per user."""
    distinct_count_columns = (
        "unique_products",
        "unique_categories",
        "unique_brands",
        "n_sessions",
    )
    totals = _aggregate_by_user(events, cutoff, _ENGAGEMENT)
    return _select_profile_columns(
        totals,
        *distinct_count_columns,
        "avg_price",
        "total_spend",
        "avg_events_per_session",
    )


def user_time_profile(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute recency, active days, and weekend and night activity ratios per user, in UTC."""
    totals = extend(
        _aggregate_by_user(events, cutoff, _TIMING), active_days="int(active_days)"
    )
    return _select_profile_columns(
        totals, "recency_days", "active_days", "weekend_ratio", "night_ratio"
    )


def user_top_category(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return each user's most frequent category, breaking ties by ascending code point order."""
    by_user_category = observed_events(events, cutoff).groupBy(*USER, "category_code")
    counts = by_user_category.agg(*named_exprs(rank="-count(category_code)"))
    top_categories = counts.groupBy(*USER).agg(
        *named_exprs(best="min(struct(rank, category_code))")
    )
    return top_categories.selectExpr(
        *USER, "best.category_code AS top1_category", "-best.rank AS category_events"
    )


def rfm_measures(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute recency, frequency and monetary value for every observed user."""
    return _select_profile_columns(_aggregate_by_user(events, cutoff), *RFM_MEASURES)


def with_rfm_scores(users: DataFrame) -> DataFrame:
    """Add exact quintile scores, where 5 is best. ``users`` is scanned multiple times.

    Ties are broken by ``user_id`` to keep the quintiles equal in size.
    """
    order_exprs = {
        "r_score": "-recency_days",
        "f_score": "purchase_count",
        "m_score": "total_spend",
    }
    return with_ntiles(users, order_exprs, 5, "user_id")


def approx_rfm_cut_points(
    users: DataFrame, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Compute approximate cut points for each RFM measure, so new users can be scored individually."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in RFM_MEASURES)
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    unpivoted = users.selectExpr(
        f"stack({len(RFM_MEASURES)}, {stack_args}) AS (measure, value)"
    )
    cut_points = unpivoted.groupBy("measure").agg(
        *named_exprs(
            users="count(*)", cuts=f"percentile_approx(value, array({quantiles}))"
        )
    )
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), cuts)) AS (pct, cut_value)"
    return cut_points.selectExpr("measure", "users", explode_expr).select(
        "measure", "pct", "users", "cut_value"
    )


def with_churn_labels(users: DataFrame, events: DataFrame, cutoff: date) -> DataFrame:
    """Add each user's purchase count on or after the cutoff, and set ``is_churn`` to 1 if it is zero."""
    later_purchases = events.where(
        f"{IS_PURCHASE} AND event_time >= {utc_start_of_day(cutoff)}"
    )
    joined = users.join(
        later_purchases.groupBy(*USER).agg(*named_exprs(later_purchases="count(*)")),
        USER,
        "left",
    )
    return extend(
        joined,
        later_purchases="coalesce(later_purchases, 0)",
        is_churn="int(later_purchases IS NULL)",
    )


def churn_labels(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the churn label for every observed user."""
    return with_churn_labels(
        observed_events(events, cutoff).select(*USER).distinct(), events, cutoff
    )


def churn_by_rfm_cell(users: DataFrame) -> DataFrame:
    """Aggregate churn and at-risk spend per RFM score combination from scored, labelled users."""
    return users.groupBy(*RFM_SCORES).agg(
        *named_exprs(
            users="count(*)",
            churned="sum(is_churn)",
            churn_rate="avg(is_churn)",
            total_spend="CAST(sum(total_spend) AS decimal(24,2))",
            churned_spend="CAST(sum(if(is_churn = 1, total_spend, 0)) AS decimal(24,2))",
        )
    )


def _with_behaviour(totals: DataFrame, events: DataFrame, cutoff: date) -> DataFrame:
    ratio_exprs = {name: rounded_ratio(*spec) for name, spec in _RATIOS.items()}
    return extend(totals, **ratio_exprs).join(user_top_category(events, cutoff), USER)


def user_behaviour(events: DataFrame, cutoff: date) -> DataFrame:
    """Compute each user's 19 behaviour columns, with rounded ratios, and their ``first_day`` of activity."""
    totals = _aggregate_by_user(
        events, cutoff, _ENGAGEMENT | _TIMING | Summary(least={"first_day": _DAY})
    )
    return _with_behaviour(totals, events, cutoff).selectExpr(
        *USER, *USER_BEHAVIOUR, "first_day"
    )


def labelled_behaviour(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute the behaviour columns, deriving ``is_churn`` from later purchases in the same aggregation."""
    before_cutoff, on_or_after_cutoff = (
        f"event_time {op} {utc_start_of_day(cutoff)}" for op in ("<", ">=")
    )
    relevant_events = with_defaults(
        events.where(
            f"user_id IS NOT NULL AND ({before_cutoff} OR {on_or_after_cutoff} AND {IS_PURCHASE})"
        )
    )
    summary = (RFM | _ENGAGEMENT | _TIMING).where(before_cutoff) | Summary(
        least={"is_churn": indicator(before_cutoff)}
    )
    totals = with_rfm_measures(
        summary.aggregate(relevant_events, USER).where("total_events > 0"), cutoff
    )
    return _with_behaviour(totals, events, cutoff).selectExpr(
        *USER, *USER_BEHAVIOUR, "is_churn"
    )
