"""User profiles, segments and churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import users
from clickloom.jobs.incremental import UserActivityTable
from clickloom.models.segments import RfmSpace
from clickloom.operators import profiles
from clickloom.operators.profiles import DEFAULT_CUTOFF
from clickloom.sources.storage import materialize, scratch_folder
from clickloom.sources.tables import load_table

MONTH_END = date(2019, 11, 1)


def _events(spark: SparkSession, data: str) -> DataFrame:
    return load_table(spark, data, "shop_events")


def _materialize_rfm_measures(spark: SparkSession, data: str) -> DataFrame:
    return materialize(profiles.rfm_measures(_events(spark, data)))


def user_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Compute view, cart and purchase counts and conversion rates per user."""
    return profiles.user_funnel(_events(spark, data))


def user_engagement(spark: SparkSession, data: str) -> DataFrame:
    """Compute browsing diversity, session count, average price and total spend per user."""
    return profiles.user_engagement(_events(spark, data))


def user_time_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute recency, active days, and weekend and night activity ratios per user."""
    return profiles.user_time_profile(_events(spark, data))


def user_top_category(spark: SparkSession, data: str) -> DataFrame:
    """Return each user's most frequent category."""
    return profiles.user_top_category(_events(spark, data))


def rfm_scores(spark: SparkSession, data: str) -> DataFrame:
    """Assign each user to exact recency, frequency and spend quintiles."""
    return profiles.with_rfm_scores(_materialize_rfm_measures(spark, data))


def approx_rfm_cut_points(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the quintile boundaries for recency, frequency and spend."""
    return profiles.approx_rfm_cut_points(profiles.rfm_measures(_events(spark, data)))


def churn_labels(spark: SparkSession, data: str) -> DataFrame:
    """Label each observed user as churned if they made no purchase on or after the cutoff."""
    return profiles.churn_labels(_events(spark, data))


def churn_by_rfm_cell(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate churn and at-risk spend for each combination of RFM scores."""
    labelled_df = profiles.with_churn_labels(
        rfm_scores(spark, data), _events(spark, data), DEFAULT_CUTOFF
    )
    return profiles.churn_by_rfm_cell(labelled_df)


def segment_users(spark: SparkSession, data: str) -> DataFrame:
    """Cluster users into four segments with k-means."""
    return RfmSpace(_materialize_rfm_measures(spark, data)).segment()


def segment_count_sweep(spark: SparkSession, data: str) -> DataFrame:
    """Return the k-means segments for each k from 2 to 8."""
    return RfmSpace(_materialize_rfm_measures(spark, data)).sweep()


def build_user_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the full user profile table."""
    return users.build_user_profiles(
        _events(spark, data), scratch_folder(spark, "profiles")
    ).rows


def refresh_user_features(spark: SparkSession, data: str) -> DataFrame:
    """Build profiles as of a week before the cutoff, then incrementally refresh them to the cutoff."""
    table = UserActivityTable(spark, scratch_folder(spark, "profiles"))
    for cutoff in (DEFAULT_CUTOFF - timedelta(weeks=1), DEFAULT_CUTOFF):
        table.advance(_events(spark, data), cutoff)
    return table.read()


def fit_churn_model(spark: SparkSession, data: str) -> DataFrame:
    """Fit the churn model and return each user's churn probability and dataset split."""
    return users.evaluate_churn_model(_events(spark, data)).rows


def top_churn_factors(spark: SparkSession, data: str) -> DataFrame:
    """Return the three features that most increase each user's log-odds of churn."""
    return users.explain_churn(_events(spark, data))


def predict_user_churn(spark: SparkSession, data: str) -> DataFrame:
    """Build the churn prediction table."""
    scratch_dir = scratch_folder(spark, "churn")
    return users.predict_churn(
        _events(spark, data), f"{scratch_dir}/model", f"{scratch_dir}/predictions"
    ).rows.drop("id")


def forecast_user_churn(spark: SparkSession, data: str) -> DataFrame:
    """Train and save the churn model, then score all users seen by month end, including new users."""
    events_df = _events(spark, data)
    scratch_dir = scratch_folder(spark, "churn")
    users.train_churn_model(events_df, f"{scratch_dir}/model")
    forecast_df = users.forecast_churn(
        events_df, f"{scratch_dir}/model", f"{scratch_dir}/predictions", MONTH_END
    ).rows
    return forecast_df.select(
        "user_id",
        "predict_dt",
        "is_new",
        "purchase_count",
        "recency_days",
        "churn_probability",
        "prediction_label",
    )
