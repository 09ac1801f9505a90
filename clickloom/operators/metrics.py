"""Upserts into the metric store, which holds the latest value of each metric key."""

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.operators.ordering import with_sequential_id
from clickloom.schemas import METRIC

# Column length limits of the metric store in the reporting database.
KEY_MAX_LENGTH = 64
VALUE_MAX_LENGTH = 128

_REJECTION_REASON = f"""CASE
    WHEN metric_key IS NULL THEN 'no_key'
    WHEN metric_value IS NULL THEN 'no_value'
    WHEN updated_at IS NULL THEN 'no_time'
    WHEN length(metric_key) > {KEY_MAX_LENGTH} THEN 'key_too_long'
    WHEN length(metric_value) > {VALUE_MAX_LENGTH} THEN 'value_too_long'
END"""


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation, each with its rejection ``reason``."""
    return extend(updates, reason=_REJECTION_REASON).where("reason IS NOT NULL")


def latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per key, breaking ``updated_at`` ties by highest ``update_id``."""
    valid_by_key = updates.where(f"{_REJECTION_REASON} IS NULL").groupBy("metric_key")
    latest = valid_by_key.agg(
        *named_exprs(latest="max(struct(updated_at, update_id, metric_value))")
    )
    return latest.selectExpr("metric_key", "latest.metric_value", "latest.updated_at")


def upsert_metrics(
    store: DataFrame, updates: DataFrame, keep_newer: bool = True
) -> DataFrame:
    """Upsert ``updates`` (one row per key) and return the merged store with each key's ``outcome``.

    The outcome is 'inserted', 'updated' or 'kept'. With ``keep_newer``, a stored value is not
    overwritten by one with an older ``updated_at``. New keys get ids following the current maximum.
    """
    incoming = METRIC.conform(updates).selectExpr(
        "metric_key", "struct(metric_value, updated_at) AS offer"
    )
    keep_condition = (
        "offer IS NULL OR updated_at > offer.updated_at"
        if keep_newer
        else "offer IS NULL"
    )
    existing = store.join(incoming, "metric_key", "left").select(
        "metric_key",
        "id",
        *named_exprs(
            metric_value=f"if({keep_condition}, metric_value, offer.metric_value)",
            updated_at=f"if({keep_condition}, updated_at, offer.updated_at)",
            outcome=f"if({keep_condition}, 'kept', 'updated')",
        ),
    )
    max_id = store.selectExpr("coalesce(max(id), 0)").first()[0]
    inserts = with_sequential_id(
        incoming.join(store, "metric_key", "anti"), "metric_key"
    )
    return existing.union(
        inserts.selectExpr("metric_key", f"{max_id}L + serial", "offer.*", "'inserted'")
    )
