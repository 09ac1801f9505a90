"""Event ingestion queries over CSV exports, topic messages and the typed event log."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import ingest, maintenance, serving
from clickloom.operators import events, reports
from clickloom.sources import messages
from clickloom.sources.exports import read_exports
from clickloom.sources.score_log import FolderScoreLog
from clickloom.sources.storage import scratch_folder
from clickloom.sources.tables import load_table, table_location
from clickloom.sources.topics import FolderTopic


def ingest_event_files(spark: SparkSession, data: str) -> DataFrame:
    """Ingest the CSV exports and return the typed event table."""
    exports_path = table_location(data, "event_csv_lines")
    return ingest.ingest_exports(
        spark, exports_path, scratch_folder(spark, "ingest")
    ).rows


def validate_event_files(spark: SparkSession, data: str) -> DataFrame:
    """Report data quality issues in each CSV export before ingestion."""
    return read_exports(spark, table_location(data, "event_csv_lines")).validate()


def publish_event_messages(spark: SparkSession, data: str) -> DataFrame:
    """Publish the CSV exports to a topic and return the published messages."""
    scratch_dir = scratch_folder(spark, "publish")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    score_log = FolderScoreLog(spark, f"{scratch_dir}/log")
    return serving.publish_exports(
        table_location(data, "event_csv_lines"), topic, score_log
    ).rows


def decode_messages(spark: SparkSession, data: str) -> DataFrame:
    """Decode the recorded topic messages into typed events."""
    return messages.decode_messages(load_table(spark, data, "action_messages"))


def quarantine_messages(spark: SparkSession, data: str) -> DataFrame:
    """Quarantine the messages that consumers skip and return them with their rejection reasons."""
    messages_df = load_table(spark, data, "action_messages")
    return ingest.quarantine_messages(
        messages_df, scratch_folder(spark, "quarantine")
    ).rows.drop("payload")


def clean_events(spark: SparkSession, data: str) -> DataFrame:
    """Apply default values to the event log and drop rows with no session."""
    return events.clean_events(load_table(spark, data, "shop_events"))


def first_events(spark: SparkSession, data: str) -> DataFrame:
    """Return the first events in the log as a demo extract."""
    return events.first_events(load_table(spark, data, "shop_events"))


def dataset_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return one row of summary statistics for the event log."""
    return reports.dataset_summary(load_table(spark, data, "shop_events"))


def category_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Compute funnel metrics and revenue by category and brand, with subtotals."""
    return reports.category_funnel(load_table(spark, data, "shop_events"))


def approx_daily_reach(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct sessions, users and products per day, plus cumulative sessions and users."""
    return maintenance.update_daily_reach(
        load_table(spark, data, "shop_events"), scratch_folder(spark, "reach")
    ).rows
