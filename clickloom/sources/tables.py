"""The standard tables of a data folder, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.sources.storage import read_table

_SCHEMAS = {
    "shop_events": schemas.EVENT_LOG,
    "event_csv_lines": schemas.EXPORT_LINES,
    "action_messages": schemas.MESSAGES,
    "score_log": schemas.SCORE_LOG,
    "metric_store": schemas.METRIC_STORE,
    "metric_updates": schemas.METRIC_UPDATES,
}


def table_location(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_location(folder, name), _SCHEMAS[name])
