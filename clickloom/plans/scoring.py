"""Batch scoring of the event log with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import scoring
from clickloom.jobs.training import flag_anomalous_sessions
from clickloom.models.scoring import loss_by_tree_count
from clickloom.models.store import (
    load_anomaly_forest,
    load_purchase_network,
    load_purchase_trees,
)
from clickloom.operators import reports
from clickloom.operators.sessions import FEATURES
from clickloom.plans.sessions import session_features
from clickloom.sources.storage import scratch_folder
from clickloom.sources.tables import load_table


def saved_tree_probability(spark: SparkSession, data: str) -> DataFrame:
    """Score and classify each session with the saved boosted trees."""
    return scoring.classify_sessions(
        session_features(spark, data), load_purchase_trees(spark, data)
    )


def saved_network_probability(spark: SparkSession, data: str) -> DataFrame:
    """Score and classify each session with the saved neural network."""
    return scoring.classify_sessions(
        session_features(spark, data), load_purchase_network(spark, data)
    )


def saved_anomaly_score(spark: SparkSession, data: str) -> DataFrame:
    """Score each session with the saved isolation forest and flag anomalies."""
    return flag_anomalous_sessions(
        session_features(spark, data), load_anomaly_forest(spark, data)
    ).rows.drop("n")


def anomalous_users(spark: SparkSession, data: str) -> DataFrame:
    """Return users with at least one anomalous session."""
    return reports.anomalous_users(
        load_table(spark, data, "shop_events"), saved_anomaly_score(spark, data)
    )


def backfill_score_log(spark: SparkSession, data: str) -> DataFrame:
    """Backfill scores for the full event history, using the same time slices as a replay."""
    events = load_table(spark, data, "shop_events")
    return scoring.backfill_scores(events, data, scratch_folder(spark, "backfill")).rows


def tree_count_loss_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute the saved purchase model's loss by number of trees."""
    return loss_by_tree_count(
        session_features(spark, data), FEATURES, load_purchase_trees(spark, data)
    )


def daily_model_quality(spark: SparkSession, data: str) -> DataFrame:
    """Compute the saved purchase model's daily AUC and mean predicted probability."""
    return scoring.daily_model_quality(
        load_table(spark, data, "shop_events"), load_purchase_trees(spark, data)
    )


def top_purchase_factors(spark: SparkSession, data: str) -> DataFrame:
    """Return the three features that increase each session's purchase score the most."""
    return scoring.explain_sessions(
        session_features(spark, data), load_purchase_trees(spark, data)
    )
