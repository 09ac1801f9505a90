"""Descriptive reports over the event log and the session features."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import (
    indicator,
    valid_price_or_null,
    only_if,
    ratio,
    ratio_or_null,
)
from clickloom.operators.evaluation import ks_distance, roc_auc
from clickloom.operators.events import (
    EVENT_COUNTS,
    HAS_SESSION,
    IS_PURCHASE,
    with_defaults,
)
from clickloom.operators.sessions import FEATURES, LEAKY, SESSION, TRAINING
from clickloom.operators.summary import Summary
from clickloom.sources.storage import materialize


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _unpivot_features(
    features: DataFrame, *id_exprs: str, prefix: str = ""
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', double({prefix}{name})" for name in FEATURES)
    return features.selectExpr(
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, value)", *id_exprs
    )


def fill_missing_keys(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Left-join ``keys`` to ``df`` on ``column``, producing a null-filled row for each missing key."""
    values_sql = ", ".join(f"('{key}')" for key in keys)
    return df.sparkSession.sql(f"VALUES {values_sql} AS listed({column})").join(
        df, column, "left"
    )


def dataset_summary(events: DataFrame) -> DataFrame:
    """Return a single-row summary of the log's size, sessions, purchase rate, event mix and time span.

    Each distinct count shuffles only its own column; the results are then merged into one row.
    """
    events = with_defaults(events)
    session_summary = EVENT_COUNTS | Summary(
        least={"first_time": "event_time"},
        greatest={"last_time": "event_time", "browsed": indicator(TRAINING.counted)},
    )
    session_totals = session_summary.aggregate(events, SESSION).agg(
        *named_exprs(
            **{name: f"coalesce(sum({name}), 0)" for name in EVENT_COUNTS.sums}
        ),
        *named_exprs(
            no_session="coalesce(sum(if(user_session IS NULL, events, 0)), 0)",
            sessions="count(user_session)",
            training_sessions=f"count_if({HAS_SESSION} AND browsed = 1)",
            buyers=f"count_if({HAS_SESSION} AND browsed = 1 AND purchases > 0)",
            first_time="min(first_time)",
            last_time="max(last_time)",
        ),
    )
    partials = _union_by_name(
        session_totals,
        events.agg(*named_exprs(event_ids="count(DISTINCT event_id)")),
        events.agg(*named_exprs(users="count(DISTINCT user_id)")),
    )
    return partials.agg(
        *named_exprs(**{name: f"max({name})" for name in partials.columns})
    ).selectExpr(
        "events",
        "events - event_ids AS repeated_rows",
        "no_session",
        "users",
        "sessions",
        "training_sessions",
        f"{ratio('buyers', 'training_sessions')} AS purchase_rate",
        f"{ratio('views', 'events')} AS view_share",
        f"{ratio('carts', 'events')} AS cart_share",
        f"{ratio('purchases', 'events')} AS purchase_share",
        f"{ratio('events - views - carts - purchases', 'events')} AS other_share",
        "first_time",
        "last_time",
    )


def conversion_by_cart(features: DataFrame) -> DataFrame:
    """Build the 2x2 contingency table of cart activity versus purchase, including empty cells."""
    cart_predicates = {"true": "c > 0", "false": "c = 0"}
    row_structs = ", ".join(
        f"struct({has_cart} AS has_cart, count_if({predicate}) AS sessions, "
        f"count_if({predicate} AND label = 1) AS buyers)"
        for has_cart, predicate in cart_predicates.items()
    )
    counts = features.agg(*named_exprs(sides=f"array({row_structs})")).selectExpr(
        "inline(sides)"
    )
    return extend(
        counts,
        non_buyers="sessions - buyers",
        purchase_rate=ratio_or_null("buyers", "sessions"),
    )


def feature_statistics(features: DataFrame) -> DataFrame:
    """Compute each feature's count, zero count, mean, stddev and range for buyers, non-buyers and overall."""
    population = "explode(array('all', if(label = 1, 'buyers', 'others')))"
    unpivoted = _unpivot_features(extend(features, population=population), "population")
    return unpivoted.groupBy("feature", "population").agg(
        *named_exprs(
            sessions="count(*)",
            zeros="count_if(value = 0)",
            mean_value="avg(value)",
            std_value="if(min(value) = max(value), 0D, stddev_pop(value))",
            min_value="min(value)",
            max_value="max(value)",
        )
    )


def train_serve_skew(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Measure each feature's distribution shift between training and serving.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance. Both inputs are pre-aggregated to
    counts per distinct value, which is enough to compute the distance and the means.
    """
    combined = _unpivot_features(training, "1 train", "0 serve").union(
        _unpivot_features(serving, "0", "1")
    )
    value_counts = materialize(
        combined.groupBy("feature", "value").agg(
            *named_exprs(train="sum(train)", serve="sum(serve)")
        )
    )
    row_counts = (
        value_counts.where(f"feature = '{FEATURES[0]}'")
        .selectExpr("sum(train)", "sum(serve)")
        .first()
    )
    train_rows, serve_rows = (f"{count or 0}L" for count in row_counts)
    # Integer-valued weights keep the running sums exact; divide by the common denominator at the end.
    weighted = extend(
        value_counts,
        weight=f"double(train) * {serve_rows} - double(serve) * {train_rows}",
    )
    partials = _union_by_name(
        value_counts.selectExpr(
            "feature", "value * train AS train_sum", "value * serve AS serve_sum"
        ),
        ks_distance(weighted, ["feature"]),
    )
    totals = partials.groupBy("feature").agg(
        *named_exprs(
            train_mean=ratio_or_null("sum(train_sum)", train_rows),
            serve_mean=ratio_or_null("sum(serve_sum)", serve_rows),
            max_gap=ratio_or_null("max(gap)", f"double({train_rows}) * {serve_rows}"),
        )
    )
    return fill_missing_keys(totals, "feature", FEATURES).selectExpr(
        "feature",
        f"{train_rows} AS train_rows",
        f"{serve_rows} AS serve_rows",
        "train_mean",
        "serve_mean",
        "max_gap",
    )


def feature_leakage_auc(features: DataFrame) -> DataFrame:
    """Compare each feature's univariate AUC with purchase events excluded and included.

    ``features`` is the output of :func:`~clickloom.operators.sessions.guarded_and_leaky_features`.
    """
    features = materialize(features.drop(*SESSION))
    guarded = _unpivot_features(features, "false AS leaky", "label")
    scored = guarded.union(_unpivot_features(features, "true", "label", prefix=LEAKY))
    aucs = roc_auc(scored.withColumnRenamed("value", "score"), ["feature", "leaky"])
    changed_counts = features.agg(
        *named_exprs(
            **{name: f"count_if({name} <> {LEAKY}{name})" for name in FEATURES}
        )
    )
    return (
        _union_by_name(aucs, _unpivot_features(changed_counts))
        .groupBy("feature")
        .agg(
            *named_exprs(
                auc_guarded="max(auc) FILTER (WHERE NOT leaky)",
                auc_leaky="max(auc) FILTER (WHERE leaky)",
                sessions_changed="bigint(max(value))",
            )
        )
    )


def category_funnel(events: DataFrame) -> DataFrame:
    """Compute funnel metrics, buyers and revenue by category and brand, by category, and overall.

    The log is pre-aggregated once to one row per category, brand and buyer. Every rollup
    reuses that shuffle.
    """
    funnel = Summary(
        sums={name: EVENT_COUNTS.sums[name] for name in ("views", "carts", "purchases")}
        | {"revenue": only_if(IS_PURCHASE, valid_price_or_null("price"))},
        distinct={"buyers": only_if(IS_PURCHASE, "user_id")},
    )
    grouping_sets = {
        "brand": ["category_code", "brand"],
        "category": ["category_code"],
        "total": [],
    }
    facts = funnel.facts(with_defaults(events), grouping_sets["brand"])
    rollups = (
        extend(funnel.totals(funnel.merge(facts, keys), keys), scope=f"'{scope}'")
        for scope, keys in grouping_sets.items()
    )
    return _union_by_name(*rollups).selectExpr(
        "scope",
        *grouping_sets["brand"],
        "views",
        "carts",
        "purchases",
        "buyers",
        "CAST(revenue AS decimal(24,2)) AS revenue",
        f"{ratio('carts', 'views')} AS view_to_cart_rate",
        f"{ratio('purchases', 'carts')} AS cart_to_purchase_rate",
    )


def anomalous_users(events: DataFrame, session_flags: DataFrame) -> DataFrame:
    """Return users who appear in a flagged session, with their flagged session and event counts.

    ``session_flags`` holds each session's ``anomaly_score`` and ``is_anomaly``. Events are
    pre-aggregated per session and user so that crawler sessions do not skew the join.
    """
    identified_events = events.where(f"{HAS_SESSION} AND user_id IS NOT NULL")
    event_counts = identified_events.groupBy(*SESSION, "user_id").agg(
        *named_exprs(events="count(*)")
    )
    users = (
        event_counts.join(session_flags, SESSION)
        .groupBy("user_id")
        .agg(
            *named_exprs(
                sessions="count(*)",
                flagged_sessions="count_if(is_anomaly)",
                flagged_events="sum(if(is_anomaly, events, 0))",
                lowest_score="min(anomaly_score)",
            )
        )
    )
    return users.where("flagged_sessions > 0")
