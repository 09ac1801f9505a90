"""Queries for the dashboard, the metric store and historical score log analysis."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import maintenance, serving
from clickloom.operators import dashboard, evaluation, monitoring
from clickloom.operators.reports import fill_missing_keys
from clickloom.operators.sessions import attach_labels
from clickloom.sources.storage import scratch_folder
from clickloom.sources.tables import load_table

_MODEL = ["model"]


def _log(spark: SparkSession, data: str) -> DataFrame:
    return load_table(spark, data, "score_log")


def _load_outcomes(spark: SparkSession, data: str) -> DataFrame:
    return monitoring.logged_outcomes(
        _log(spark, data), load_table(spark, data, "shop_events")
    )


def _fill_missing_models(metrics_df: DataFrame) -> DataFrame:
    zero_fill_cols = [
        name for name in metrics_df.columns if name not in ("model", "auc")
    ]
    return fill_missing_keys(
        metrics_df, "model", list(monitoring.LOGGED_MODELS)
    ).fillna(0, zero_fill_cols)


def copy_metric_store(spark: SparkSession, data: str) -> str:
    """Create a working copy of the metric store and return its path, leaving the original unchanged."""
    store_path = scratch_folder(spark, "metrics")
    maintenance.init_metric_store(load_table(spark, data, "metric_store"), store_path)
    return store_path


def upsert_metric_store(spark: SparkSession, data: str) -> DataFrame:
    """Upsert pending updates into a copy of the metric store and return the result."""
    updates_df = load_table(spark, data, "metric_updates")
    store_path = copy_metric_store(spark, data)
    return maintenance.merge_metric_updates(
        updates_df, store_path, scratch_folder(spark, "invalid")
    ).rows


def refresh_dashboard(spark: SparkSession, data: str) -> DataFrame:
    """Write the dashboard's JSON payload and return its nine headline metrics."""
    return serving.refresh_dashboard(
        _log(spark, data), f"{scratch_folder(spark, 'dashboard')}/payload.json"
    ).rows


def dashboard_history(spark: SparkSession, data: str) -> DataFrame:
    """Reconstruct the dashboard metrics as of each minute boundary."""
    return dashboard.dashboard_history(_log(spark, data))


def latest_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return the five latest score log rows in the dashboard's display format."""
    return dashboard.latest_scores(_log(spark, data))


def format_score_rows(spark: SparkSession, data: str) -> DataFrame:
    """Return the full score log in the dashboard's display format."""
    return dashboard.format_scores(_log(spark, data))


def high_intent_share(spark: SparkSession, data: str) -> DataFrame:
    """Compare the dashboard's high-intent percentage with the actual shares of sessions."""
    return dashboard.high_intent_share(_log(spark, data))


def dedupe_score_log(spark: SparkSession, data: str) -> DataFrame:
    """Return the score log with duplicate writes removed."""
    return maintenance.repair_score_log(
        _log(spark, data), scratch_folder(spark, "repaired")
    ).rows


def session_score_trend(spark: SparkSession, data: str) -> DataFrame:
    """Return one current row per session, with its first, peak and latest probability."""
    return monitoring.session_score_trend(_log(spark, data))


def label_scored_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Return each scored session's latest probabilities, with label 1 if the event log shows a purchase."""
    return attach_labels(
        monitoring.latest_probabilities(_log(spark, data)),
        load_table(spark, data, "shop_events"),
    )


def high_intent_non_buyers(spark: SparkSession, data: str) -> DataFrame:
    """Return sessions whose latest score indicates high intent but that have no purchase."""
    return monitoring.high_intent_non_buyers(
        _log(spark, data), load_table(spark, data, "shop_events")
    )


def flag_logged_anomalies(spark: SparkSession, data: str) -> DataFrame:
    """Flag the most anomalous 5% of score log rows."""
    return monitoring.flag_logged_anomalies(_log(spark, data))


def approx_anomaly_threshold(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the anomaly threshold and neighbouring percentiles."""
    return monitoring.approx_anomaly_thresholds(_log(spark, data))


def logged_score_auc(spark: SparkSession, data: str) -> DataFrame:
    """Compute the exact ROC AUC for both logged models."""
    auc_df = evaluation.roc_auc(
        _load_outcomes(spark, data), _MODEL, evaluation.FIVE_PLACE_BLOCKS
    )
    return _fill_missing_models(auc_df.drop("mean_score"))


def approx_logged_auc(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the ROC AUC for both logged models from quantile sketches."""
    return _fill_missing_models(
        evaluation.approx_roc_auc(_load_outcomes(spark, data), _MODEL)
    )


def logged_precision_recall(spark: SparkSession, data: str) -> DataFrame:
    """Compute confusion matrix counts, precision and recall for both logged models."""
    return _fill_missing_models(
        evaluation.precision_recall(_load_outcomes(spark, data), _MODEL)
    )


def logged_roc_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for both logged models."""
    return evaluation.roc_curve(_load_outcomes(spark, data), _MODEL)


def logged_score_calibration(spark: SparkSession, data: str) -> DataFrame:
    """Compare logged probabilities with observed purchase rates across ten bins."""
    return evaluation.calibration(_load_outcomes(spark, data), _MODEL)
