"""Ingest CSV exports and quarantine rejected records."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import only_if
from clickloom.functions.times import utc_date
from clickloom.jobs import JobResult, finish_job
from clickloom.schemas import EVENT, Schema
from clickloom.sources.exports import IS_ACCEPTED, REJECTED_LINES, read_exports
from clickloom.sources.messages import SKIPPED_MESSAGES, skipped_messages
from clickloom.sources.storage import (
    Location,
    read_table,
    read_table_or_empty,
    replace_table,
)

EVENT_TABLE_SCHEMA = Schema(file_name="string", **EVENT, event_date="date")

_FILES_SCHEMA = Schema(file_name="string")
_PARTITION_COLUMNS = ("table", "event_date", "load")


def _delete_rows_for_files(files: DataFrame, output: Location) -> None:
    """Delete previously loaded rows for these files, backing up affected partitions under ``_replaced``."""
    spark = output.spark
    manifest = output / "_loads/files"
    if not manifest.names():
        return
    manifest_df = read_table(spark, manifest.url, Schema(_FILES_SCHEMA, load="string"))
    load_ids = ", ".join(
        f"'{row.load}'"
        for row in manifest_df.join(files, "file_name", "semi")
        .select("load")
        .distinct()
        .collect()
    )
    if not load_ids or not output.names():
        return
    existing_df = spark.read.parquet(output.url).where(f"load IN ({load_ids})")
    partition_expr = f"regexp_extract(_metadata.file_path, '({'=[^/]*/'.join(_PARTITION_COLUMNS)}=[^/]*)/[^/]*$') AS name"
    file_partitions = (
        existing_df.selectExpr("file_name", partition_expr)
        .distinct()
        .join(extend(files, again="true"), "file_name", "left")
    )
    affected_partitions = (
        file_partitions.groupBy("name")
        .agg(*named_exprs(again="any(again)", others="any(again IS NULL)"))
        .where("again")
    )
    backup_dir = output / f"_replaced/{uuid.uuid4().hex}"
    for partition, _, has_other_files in affected_partitions.collect():
        partition_dir = output / partition
        staging_dir = backup_dir / f"rest/{partition}"
        if has_other_files:
            spark.read.parquet(partition_dir.url).join(
                files, "file_name", "anti"
            ).write.parquet(staging_dir.url)
        partition_dir.move_to(backup_dir / partition)
        if has_other_files:
            staging_dir.move_to(partition_dir)


def ingest_exports(
    spark: SparkSession, exports_path: str, output_path: str
) -> JobResult:
    """Load exports into ``output/table=events`` by day, and rejects into ``table=quarantine``.

    Both tables come from one pass over the files. A file is known by its resolved path. Loading it again,
    however its location is spelled and whatever it holds by now, replaces all its earlier rows.
    """
    exports = read_exports(spark, exports_path)
    load_id = f"n{uuid.uuid4().hex}"
    files = exports.file_names.distinct()
    _delete_rows_for_files(files, Location(spark, output_path))
    files.write.parquet(f"{output_path}/_loads/files/load={load_id}")
    records = extend(
        exports.typed_records(),
        line_text=only_if(f"NOT {IS_ACCEPTED}", "line_text"),
        table=f"if({IS_ACCEPTED}, 'events', 'quarantine')",
        event_date=utc_date("event_time"),
        load=f"'{load_id}'",
    )
    records.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(output_path, mode="append")
    events = read_ingested_events(spark, output_path)
    return finish_job(
        "ingest",
        events,
        events=events.count(),
        quarantined=read_rejected_lines(spark, output_path).count(),
    )


def read_ingested_events(spark: SparkSession, output_path: str) -> DataFrame:
    return read_table_or_empty(spark, f"{output_path}/table=events", EVENT_TABLE_SCHEMA)


def read_rejected_lines(spark: SparkSession, output_path: str) -> DataFrame:
    return read_table_or_empty(spark, f"{output_path}/table=quarantine", REJECTED_LINES)


def quarantine_messages(messages: DataFrame, output_path: str) -> JobResult:
    """Write every message that the consumers skip, with its original payload and skip reason."""
    replace_table(skipped_messages(messages), output_path)
    quarantined_df = read_table(messages.sparkSession, output_path, SKIPPED_MESSAGES)
    return finish_job(
        "quarantine",
        quarantined_df,
        **dict(quarantined_df.groupBy("reason").count().collect()),
    )
