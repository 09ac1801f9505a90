"""Session feature engineering, diagnostics and sampling."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.incremental import SessionFeatureTable
from clickloom.operators import reports, sampling, sessions
from clickloom.sources.exports import read_exports
from clickloom.sources.messages import decode_messages
from clickloom.sources.storage import materialize, scratch_folder
from clickloom.sources.tables import load_table, table_location


def _events(spark: SparkSession, data: str) -> DataFrame:
    return load_table(spark, data, "shop_events")


def session_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the leakage-free training table: nine features and a purchase label per session."""
    return sessions.session_features(_events(spark, data))


def serving_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute session features from all events, including purchases."""
    return sessions.session_features(_events(spark, data), sessions.SERVING)


def prototype_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute session features with purchases included only in the event count."""
    return sessions.session_features(_events(spark, data), sessions.PROTOTYPE)


def pre_purchase_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute features using only the events before each session's first purchase."""
    return sessions.pre_purchase_features(_events(spark, data))


def session_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Return each session's label, last event type and time span."""
    return sessions.session_outcomes(_events(spark, data))


def merge_session_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the training table from the event log, then merge in the CSV exports in two batches."""
    table = SessionFeatureTable(spark, scratch_folder(spark, "features"))
    table.merge(_events(spark, data), 0)
    new_events = read_exports(spark, table_location(data, "event_csv_lines")).events()
    for batch_id, file_filter in enumerate(
        ("hash(file_name) < 0", "hash(file_name) >= 0"), 1
    ):
        table.merge(new_events.where(file_filter), batch_id)
    return table.changes_after(0)


def feature_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Assemble feature vectors in model input order, along with the audit's feature subsets."""
    return sessions.feature_vectors(session_features(spark, data))


def feature_statistics(spark: SparkSession, data: str) -> DataFrame:
    """Summarise each feature for buyers, non-buyers and all sessions."""
    return reports.feature_statistics(session_features(spark, data))


def conversion_by_cart(spark: SparkSession, data: str) -> DataFrame:
    """Compute the purchase rate for sessions with and without a cart event."""
    return reports.conversion_by_cart(sessions.session_counts(_events(spark, data)))


def feature_leakage_auc(spark: SparkSession, data: str) -> DataFrame:
    """Measure target leakage by comparing each feature's AUC with and without purchase events."""
    return reports.feature_leakage_auc(
        sessions.guarded_and_leaky_features(_events(spark, data))
    )


def train_serve_skew(spark: SparkSession, data: str) -> DataFrame:
    """Compare feature distributions between training sessions and serving time slices."""
    slices = sessions.slice_features(
        decode_messages(load_table(spark, data, "action_messages"))
    )
    return reports.train_serve_skew(session_features(spark, data), slices)


def _holdout(spark: SparkSession, data: str) -> DataFrame:
    labels = sessions.session_counts(_events(spark, data)).select(
        sessions.SESSION_KEY, "label"
    )
    return sampling.stratified_holdout(materialize(labels), sessions.SESSION_KEY).rows


def stratified_split(spark: SparkSession, data: str) -> DataFrame:
    """Split sessions 80/20, stratified by label."""
    return _holdout(spark, data).select("user_session", "label", "split")


def balance_classes(spark: SparkSession, data: str) -> DataFrame:
    """Flag the sessions retained when each split is downsampled to equal class sizes."""
    return _holdout(spark, data).selectExpr(
        "user_session", "label", "split", "balanced AS kept"
    )


def class_weights(spark: SparkSession, data: str) -> DataFrame:
    """Compute class weights that balance buyers and non-buyers in training."""
    return sampling.class_weights(sessions.session_counts(_events(spark, data)))
