"""Fitting and auditing the session models."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import audits, training
from clickloom.jobs.training import TrainingTable
from clickloom.operators.sessions import PROTOTYPE, SESSION
from clickloom.schemas import Schema
from clickloom.sources.storage import scratch_folder
from clickloom.sources.tables import load_table, table_location

_MODEL_QUALITY_SCHEMA = Schema(
    model="string", n_fit="bigint", n_eval="bigint", metric="double"
)


def _training_table_from_log(spark: SparkSession, data: str) -> TrainingTable:
    return TrainingTable(load_table(spark, data, "shop_events"))


def _training_table_from_exports(spark: SparkSession, data: str) -> TrainingTable:
    return TrainingTable.from_exports(spark, table_location(data, "event_csv_lines"))


def train_session_models(spark: SparkSession, data: str) -> DataFrame:
    """Train all three models on the CSV exports, save them and return the scored sessions."""
    return training.train_session_models(
        _training_table_from_exports(spark, data), scratch_folder(spark, "models")
    ).rows


def train_prototype_models(spark: SparkSession, data: str) -> DataFrame:
    """Train all three models on the prototype features and return sample sizes and evaluation metrics."""
    table = TrainingTable(load_table(spark, data, "shop_events"), PROTOTYPE)
    report = training.train_session_models(
        table, scratch_folder(spark, "models")
    ).report
    return spark.createDataFrame(
        pa.Table.from_pylist(report["models"], _MODEL_QUALITY_SCHEMA.arrow())
    )


def train_prototype_from_exports(spark: SparkSession, data: str) -> DataFrame:
    """Train all three models on the prototype features and return each session's features and scores.

    Features are computed from the CSV exports in line order.
    """
    table = TrainingTable.from_exports(
        spark, table_location(data, "event_csv_lines"), PROTOTYPE
    )
    scored = training.train_session_models(table, scratch_folder(spark, "models")).rows
    return table.features.join(scored.drop("label"), SESSION)


def fit_purchase_trees(spark: SparkSession, data: str) -> DataFrame:
    """Fit boosted trees and return each session's purchase probability."""
    return training.train_purchase_trees(_training_table_from_log(spark, data)).rows


def fit_purchase_network(spark: SparkSession, data: str) -> DataFrame:
    """Fit a neural network and return each session's purchase probability."""
    return training.train_purchase_network(_training_table_from_log(spark, data)).rows


def fit_anomaly_forest(spark: SparkSession, data: str) -> DataFrame:
    """Fit an isolation forest and return each session's anomaly score and flag."""
    return training.train_anomaly_forest(_training_table_from_log(spark, data)).rows


def audit_purchase_model(spark: SparkSession, data: str) -> DataFrame:
    """Compute holdout metrics for boosted trees fitted on each of the four feature subsets."""
    return audits.audit_feature_sets(_training_table_from_exports(spark, data)).rows


def leakage_model_audit(spark: SparkSession, data: str) -> DataFrame:
    """Return probabilities from trees fitted with and without purchase events in their features."""
    return audits.audit_leakage(load_table(spark, data, "shop_events")).rows


def cross_validate_purchase_trees(spark: SparkSession, data: str) -> DataFrame:
    """Return out-of-fold purchase probabilities from five-fold cross-validation."""
    return audits.cross_validate_trees(_training_table_from_log(spark, data)).rows


def compare_champion_challenger(spark: SparkSession, data: str) -> DataFrame:
    """Score an out-of-time holdout with the saved trees and a challenger trained on earlier weeks."""
    events = load_table(spark, data, "shop_events")
    return audits.run_champion_challenger(
        events, data, scratch_folder(spark, "challenger")
    ).rows
