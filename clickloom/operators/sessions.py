"""The nine session features, and other per-session tables.

======  =========================================
n       event count
v, c    view count and cart event count
cr      c / n
np      distinct products
nc, nb  distinct categories and brands
pmax    maximum positive price, or 0 if none
pmin    minimum positive price, or 0 if none
======  =========================================
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import indicator, is_finite, only_if, ratio
from clickloom.functions.times import MICROS_PER_SECOND, floor_time
from clickloom.operators.events import (
    EVENT_COUNTS,
    HAS_SESSION,
    IS_CART,
    IS_PURCHASE,
    IS_VIEW,
    clean_events,
    last_event,
)
from clickloom.operators.skew import LookupTable
from clickloom.operators.summary import Summary

# The input column order for every model, and the feature subsets that the audit compares.
FEATURES = ("n", "v", "c", "cr", "np", "nc", "nb", "pmax", "pmin")
FEATURE_SETS = {
    "all": FEATURES,
    "no_cart": ("n", "v", "np", "nc", "nb", "pmax", "pmin"),
    "cart_only": ("c", "cr"),
    "basic": ("n", "v", "np", "nc", "nb"),
}

LEAKY = "leaky_"
SESSION_KEY = "user_session"
SESSION = [SESSION_KEY]
SESSION_COLUMNS = (SESSION_KEY, *FEATURES, "label")

# The live scorer groups messages into time slices. In an accelerated replay, each covers 25 minutes of events.
SLICE_SECONDS = 5
REPLAY_SPEED = 300
REPLAY_WINDOW_SECONDS = SLICE_SECONDS * REPLAY_SPEED


@dataclass(frozen=True)
class FeatureDefinition:
    """Event filters used to compute the features, shared by batch and streaming jobs.

    ``counted`` is the SQL predicate for n, v and c, and ``described`` is the predicate for
    the distinct counts and prices.
    """

    name: str
    counted: str
    described: str
    skips_opening_purchase: bool = False
    prefix: str = ""

    def summary(self, arrival_order: str = "event_id") -> Summary:
        """Build the aggregation spec for cleaned events. Pass the aggregated rows to :meth:`finish`."""
        prefix = self.prefix
        count_filter = self.counted
        attribute_filter = self.described
        valid_price = only_if(
            f"{attribute_filter} AND price > 0 AND {is_finite('price')}", "price"
        )
        arrival_exprs = {
            "first_event": arrival_order,
            "first_purchase": only_if(IS_PURCHASE, arrival_order),
        }
        return Summary(
            sums={
                f"{prefix}n": indicator(count_filter),
                f"{prefix}v": indicator(f"{count_filter} AND {IS_VIEW}"),
                f"{prefix}c": indicator(f"{count_filter} AND {IS_CART}"),
            },
            least={f"{prefix}pmin": valid_price}
            | (arrival_exprs if self.skips_opening_purchase else {}),
            greatest={f"{prefix}pmax": valid_price, "label": indicator(IS_PURCHASE)},
            distinct={
                f"{prefix}np": only_if(attribute_filter, "product_id"),
                f"{prefix}nc": only_if(attribute_filter, "category_code"),
                f"{prefix}nb": only_if(attribute_filter, "brand"),
            },
        )

    def finish(self, totals_df: DataFrame) -> DataFrame:
        """Derive the cart ratio and fill in missing prices."""
        n, c, cr, pmax, pmin = (
            self.prefix + name for name in ("n", "c", "cr", "pmax", "pmin")
        )
        if self.skips_opening_purchase:
            totals_df = extend(
                totals_df, **{n: f"{n} - {indicator('first_event = first_purchase')}"}
            )
        price_exprs = {name: f"coalesce({name}, 0D)" for name in (pmax, pmin)}
        return extend(totals_df, **{cr: ratio(c, n)}, **price_exprs)


_IS_BROWSING = f"NOT {IS_PURCHASE}"

# Purchases are used only for the label, to prevent target leakage.
TRAINING = FeatureDefinition("training", _IS_BROWSING, _IS_BROWSING)
# Uses all events, including purchases and events with no type.
SERVING = FeatureDefinition("serving", "true", "true")
# Purchases contribute only to the event count, and are skipped when they are the session's first event.
PROTOTYPE = FeatureDefinition("prototype", "true", f"({IS_PURCHASE}) IS NOT TRUE", True)

DEFINITIONS = {
    definition.name: definition for definition in (TRAINING, SERVING, PROTOTYPE)
}


def finalize_session_features(
    totals_df: DataFrame, definition: FeatureDefinition = TRAINING
) -> DataFrame:
    """Filter per-session totals to the sessions valid for the definition and finalize their features.

    :data:`TRAINING` drops purchase-only sessions because they have no features to train on.
    """
    sessions_df = totals_df.where(
        f"{HAS_SESSION} AND n > 0" if definition == TRAINING else HAS_SESSION
    )
    return definition.finish(sessions_df)


def session_totals(
    events_df: DataFrame,
    definition: FeatureDefinition = TRAINING,
    extra: Summary = Summary(),
) -> DataFrame:
    """Compute the features, label and any ``extra`` aggregates per session in one aggregation."""
    totals_df = (definition.summary() | extra).aggregate(
        clean_events(events_df), SESSION
    )
    return finalize_session_features(totals_df, definition)


def session_features(
    events_df: DataFrame, definition: FeatureDefinition = TRAINING
) -> DataFrame:
    """Compute the nine features and the purchase label for each session."""
    return session_totals(events_df, definition).selectExpr(*SESSION_COLUMNS)


def session_counts(events_df: DataFrame) -> DataFrame:
    """Compute only n, v, c and label per training session, which is much cheaper than all features."""
    counts_df = replace(TRAINING.summary(), distinct={}).aggregate(
        clean_events(events_df), SESSION
    )
    return finalize_session_features(counts_df).selectExpr(
        *SESSION, "n", "v", "c", "label"
    )


def guarded_and_leaky_features(events_df: DataFrame) -> DataFrame:
    """Return training sessions with both training features and serving features (``leaky_*``)."""
    leaky_definition = replace(SERVING, prefix=LEAKY)
    combined_df = leaky_definition.finish(
        session_totals(events_df, extra=leaky_definition.summary())
    )
    return combined_df.selectExpr(
        *SESSION, *FEATURES, *(LEAKY + name for name in FEATURES), "label"
    )


def pre_purchase_features(events_df: DataFrame) -> DataFrame:
    """Build a stricter training table from the events before each session's first purchase.

    :data:`TRAINING` includes post-purchase browsing, which is not yet available to a live
    scorer. ``events_after`` counts the events excluded for that reason.
    """
    valid_df = events_df.where(
        f"{HAS_SESSION} AND event_time IS NOT NULL AND event_type <> ''"
    )
    sort_key = "struct(event_time, event_id)"
    first_purchases_df = (
        valid_df.where(IS_PURCHASE)
        .groupBy(*SESSION)
        .agg(*named_exprs(bought=f"min({sort_key})"))
    )
    joined_df = LookupTable(first_purchases_df, SESSION).attach(clean_events(valid_df))
    is_pre_purchase = f"(bought IS NULL OR {sort_key} < bought)"
    definition = FeatureDefinition("pre_purchase", is_pre_purchase, is_pre_purchase)
    post_purchase_summary = Summary(
        sums={"events_after": indicator(f"NOT {is_pre_purchase} AND {_IS_BROWSING}")}
    )
    totals_df = (
        (definition.summary() | post_purchase_summary)
        .aggregate(joined_df, SESSION)
        .where("n > 0")
    )
    return definition.finish(totals_df).selectExpr(
        *SESSION, *FEATURES, "label", "events_after"
    )


def with_window_start(
    events_df: DataFrame, window_seconds: int = REPLAY_WINDOW_SECONDS
) -> DataFrame:
    """Drop events with no timestamp and add the start of each event's epoch-aligned tumbling window."""
    timestamped_df = events_df.where("event_time IS NOT NULL")
    return extend(timestamped_df, window_start=floor_time("event_time", window_seconds))


def window_features(
    events_df: DataFrame,
    definition: FeatureDefinition = SERVING,
    window_seconds: int = REPLAY_WINDOW_SECONDS,
) -> DataFrame:
    """Compute the features and last event type per session and event-time window."""
    keys = ["window_start", *SESSION]
    summary = definition.summary() | last_event("event_time", "event_id")
    totals_df = summary.aggregate(
        with_window_start(clean_events(events_df), window_seconds), keys
    )
    return definition.finish(totals_df).selectExpr(
        *keys, *FEATURES, "last.event_type last_event_type"
    )


def slice_features(
    messages_df: DataFrame, definition: FeatureDefinition = SERVING
) -> DataFrame:
    """Compute the live scorer's per-slice features from a batch of decoded messages."""
    keys = ["slice_start", *SESSION]
    summary = definition.summary("arrived_at")
    sliced_df = extend(messages_df, slice_start=floor_time("arrived_at", SLICE_SECONDS))
    return definition.finish(
        summary.totals(summary.facts(sliced_df, keys), keys)
    ).selectExpr(*keys, *FEATURES)


def session_labels(events_df: DataFrame) -> DataFrame:
    """Return each session with ``label`` 1 if it contains a purchase, else 0."""
    by_session = events_df.where(HAS_SESSION).groupBy(*SESSION)
    return by_session.agg(*named_exprs(label=f"max({indicator(IS_PURCHASE)})"))


def attach_labels(features_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Join labels from the event log to per-session rows computed elsewhere, such as by a stream."""
    purchase_labels_df = session_labels(events_df.where(IS_PURCHASE))
    return (
        features_df.drop("label")
        .join(purchase_labels_df, SESSION, "left")
        .fillna({"label": 0})
    )


def session_outcomes(events_df: DataFrame) -> DataFrame:
    """Return each session's event counts, label, last event type and time span."""
    time_span = Summary(
        least={"started_at": "event_time"}, greatest={"ended_at": "event_time"}
    )
    summary = EVENT_COUNTS | time_span | last_event("event_time", "event_id")
    return summary.aggregate(clean_events(events_df), SESSION).selectExpr(
        *SESSION,
        "events",
        "purchases",
        "int(purchases > 0) AS label",
        "last.event_type AS last_event_type",
        "started_at",
        "ended_at",
        f"(unix_micros(ended_at) - unix_micros(started_at)) div {MICROS_PER_SECOND} AS duration_seconds",
    )


def feature_vectors(features_df: DataFrame) -> DataFrame:
    """Assemble the model inputs as one dense array of doubles per feature set."""
    array_exprs = {
        (
            "all_features" if name == "all" else name
        ): f"CAST(array({', '.join(columns)}) AS array<double>)"
        for name, columns in FEATURE_SETS.items()
    }
    return features_df.select(*SESSION, *named_exprs(**array_exprs), "label")
