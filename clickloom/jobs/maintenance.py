"""Maintenance jobs for the metric store, the score log and the reach sketches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clickloom.jobs import JobResult, finish_job
from clickloom.operators.metrics import (
    invalid_updates,
    upsert_metrics,
    latest_valid_updates,
)
from clickloom.operators.monitoring import dedupe_score_log, hourly_log_totals
from clickloom.operators.sketches import DAILY_SKETCHES, daily_reach, daily_sketches
from clickloom.schemas import METRIC_STORE, SCORE_LOG, Schema
from clickloom.session import run_concurrently
from clickloom.sources.batches import SnapshotTable
from clickloom.sources.score_log import ScoreLog
from clickloom.sources.storage import (
    materialize,
    read_table,
    read_table_or_empty,
    replace_partitions,
    replace_table,
)


def init_metric_store(initial_df: DataFrame, store_path: str) -> None:
    """Write the metric store's initial snapshot if none exists."""
    table = SnapshotTable(initial_df.sparkSession, store_path, METRIC_STORE)
    if table.latest_version() < 0:
        table.write(initial_df)


def merge_metric_updates(
    updates: DataFrame, store_path: str, quarantine_path: str
) -> JobResult:
    """Upsert the latest valid value for each metric key and quarantine invalid updates.

    The result rows are read back from the store, each with its merge ``outcome``.
    """
    spark = updates.sparkSession
    table = SnapshotTable(spark, store_path, METRIC_STORE)
    merged_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            upsert_metrics(table.read(), latest_valid_updates(updates))
        ),
        lambda: replace_table(invalid_updates(updates), quarantine_path),
    )
    table.write(merged_df)
    result_df = table.read().join(
        merged_df.select("metric_key", "outcome"), "metric_key"
    )
    return finish_job(
        "metric merge",
        result_df,
        **dict(merged_df.groupBy("outcome").count().collect())
    )


def repair_score_log(log_df: DataFrame, output_path: str) -> JobResult:
    """Write a copy of the score log without the duplicates written during consumer shutdown."""
    replace_table(dedupe_score_log(log_df), output_path)
    deduped_df = read_table(
        log_df.sparkSession, output_path, Schema(SCORE_LOG, copies="bigint")
    )
    counts = deduped_df.selectExpr(
        "count(*) AS kept", "coalesce(sum(copies - 1), 0) AS dropped"
    ).first()
    return finish_job("log repair", deduped_df, **counts.asDict())


def reload_score_log(batches: Iterable[DataFrame], destination: ScoreLog) -> JobResult:
    """Truncate a reporting copy of the score log and reload it from batches, which may repeat.

    The result rows are hourly totals of the reloaded copy, for reconciliation with the source.
    """
    destination.reset()
    if not destination.read().isEmpty():
        raise RuntimeError("the destination still holds rows after it was emptied")
    for batch_df in batches:
        destination.append(batch_df)
    oversized_count = destination.quarantine.read().count()
    return finish_job(
        "log reload", hourly_log_totals(destination.read()), too_wide=oversized_count
    )


def update_daily_reach(events: DataFrame, sketches_path: str) -> JobResult:
    """Overwrite the sketch partitions for the days in ``events`` and estimate reach over all stored days.

    ``events`` should contain complete days. Partitions for other days are left unchanged.
    """
    replace_partitions(daily_sketches(events), sketches_path, ["event_date"])
    return finish_job(
        "reach",
        daily_reach(
            read_table_or_empty(events.sparkSession, sketches_path, DAILY_SKETCHES)
        ),
    )
