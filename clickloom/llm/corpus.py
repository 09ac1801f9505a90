"""Shared DataFrame helpers for deduplication, partition sizing, materialization and bounded sampling."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions import named_exprs
from clickloom.llm.words import SLICE_BYTES
from clickloom.session import SEED, session_settings
from clickloom.sources.storage import materialize, scratch_folder, scratch_scope

MAX_LABELLED_ROWS = 1_000_000
# Maximum number of groups per task. A task holds only one group in memory at a time.
GROUPS_PER_TASK = 64

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's default batch sizes suit small rows: 4,096 rows in a scan, and up to 64 MB (copied several times) for Python.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}
_TASKS_PER_PARTITION = 3
_MAX_CLASSES = 1_000


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` a unique key, for operators that compare documents with each other.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    lexicographically greatest text is kept. Only the id column is scanned unless there are duplicates.
    """
    valid_docs = docs.where("doc_id IS NOT NULL")
    if (
        not valid_docs.groupBy("doc_id")
        .agg(*named_exprs(copies="count(*)"))
        .where("copies > 1")
        .count()
    ):
        return valid_docs
    agg_exprs = named_exprs(row="max_by(struct(*), struct(text, to_json(struct(*))))")
    return materialize_step(
        valid_docs.groupBy("doc_id").agg(*agg_exprs).select("row.*")
    )


def num_text_partitions(docs: DataFrame, bytes_per_partition: int) -> int:
    """Return the partition count for the total text size in bytes. See :func:`num_partitions_for`."""
    return num_partitions_for(
        docs.sparkSession,
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0,
        bytes_per_partition,
    )


def with_fields(
    df: DataFrame, result: Column, fields: str, base: str | None = None
) -> DataFrame:
    """Add a struct's ``fields`` to ``df``, or to its struct column ``base``, overwriting any with the same name."""
    row = F.col(base) if base else F.struct("*")
    paired = df.select(row.alias("row"), result.alias("result"))
    extended = F.col("row")
    for name in StructType.fromDDL(fields).names:
        extended = extended.withField(name, F.col("result")[name])
    return paired.select(extended.alias("row")).select("row.*")


def num_partitions_for(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that respects ``max_partition_size`` and keeps all cores busy."""
    return max(
        math.ceil(total_size / max_partition_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def group_round_robin(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group by a column of ids in ``range(n_groups)``, assigning the groups to tasks round-robin."""
    n_tasks = _TASKS_PER_PARTITION * num_partitions_for(
        df.sparkSession, n_groups, _TASKS_PER_PARTITION * GROUPS_PER_TASK
    )
    return df.repartitionById(min(n_tasks, n_groups), column).groupBy(column)


def configure_small_batches(spark: SparkSession) -> None:
    """Use small Parquet and Arrow batches for the rest of the session, unless their sizes are already set."""
    for key, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def materialize_step(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF):
        return materialize(df, path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    path = scratch_folder(spark, "result")
    with scratch_scope():
        return materialize_step(compute(), path)


def exclude_documents(
    docs: DataFrame, find_excluded: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply :func:`deduplicate_by_doc_id`, then drop each ``doc_id`` from ``find_excluded``. All columns are kept."""
    docs = deduplicate_by_doc_id(docs)
    excluded_ids = materialize_result(
        docs.sparkSession, lambda: find_excluded(docs).select("doc_id")
    )
    return docs.join(excluded_ids, "doc_id", "left_anti").select(docs["*"])


def balanced_sample(
    df: DataFrame, label_col: str, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return a class-balanced sample of at most ``max_rows`` labelled rows, and each class's sampling rate.

    A class with fewer rows than its quota is kept in full. Sampling uses a hash of ``doc_id``, so it does
    not depend on partitioning.
    """
    df = df.where(f"{label_col} IS NOT NULL")
    counts = dict(df.groupBy(label_col).count().take(_MAX_CLASSES + 1))
    if len(counts) > _MAX_CLASSES:
        raise ValueError(f"{label_col} has over {_MAX_CLASSES} different values")
    if not counts:
        return df, {}
    rates = {
        value: min(1.0, max_rows / len(counts) / count)
        for value, count in counts.items()
    }
    rate = F.create_map(*(F.lit(item) for entry in rates.items() for item in entry))[
        F.col(label_col)
    ]
    priority = (
        F.expr(f"shiftrightunsigned(xxhash64(doc_id, {SEED}), 11) / pow(2, 53)") / rate
    )
    sampled = df.where(priority < 1)
    # The limit only trims excess rows caused by sampling variance, and it sorts priorities rather than full rows.
    ranked = (
        sampled.select(priority.alias("priority"))
        .orderBy("priority")
        .limit(max_rows + 1)
    )
    n_ranked, threshold = ranked.agg(F.count("*"), F.max("priority")).first()
    return (
        sampled if n_ranked <= max_rows else sampled.where(priority < threshold)
    ), rates


def deduplicate_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` and its ``label`` for each distinct pair of text and 0/1 label.

    If an id has several labels or texts, the maximum is used. Texts are compared by digest, so the
    full text is only shuffled for ids with conflicting texts.
    """
    digest_expr = "unhex(sha2(coalesce({}, ''), 256))".format
    doc_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_exprs(label="max(label)"))
    )
    digests = docs.select("doc_id", *named_exprs(digest=digest_expr("text"))).join(
        doc_labels, "doc_id"
    )
    agg_exprs = named_exprs(digest="max(digest)", differs="min(digest) <> max(digest)")
    digests = materialize_step(digests.groupBy("doc_id", "label").agg(*agg_exprs))
    resolved = digests.where("NOT differs").drop("differs")
    conflicts = digests.where("differs").select("doc_id", "label")
    if not conflicts.isEmpty():
        candidates = docs.select("doc_id", "text").join(
            materialize_step(conflicts), "doc_id"
        )
        resolved = resolved.unionByName(
            candidates.groupBy("doc_id", "label").agg(
                *named_exprs(digest=digest_expr("max(text)"))
            )
        )
    return (
        resolved.groupBy("digest", "label")
        .agg(*named_exprs(doc_id="min(doc_id)"))
        .select("doc_id", "label")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return a :func:`balanced_sample` of ``doc_id``, ``label`` and ``text`` for documents with a 0/1 label.

    If an id has several labels or texts, the maximum is used. Only the sampled texts are shuffled.
    """
    if not 1 <= max_rows <= MAX_LABELLED_ROWS:
        raise ValueError(
            f"the sampled ids are broadcast, so there can be 1 to {MAX_LABELLED_ROWS} of them"
        )
    valid_labels = labels.where("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = materialize_step(
        valid_labels.groupBy("doc_id").agg(
            *named_exprs(label="CAST(max(label) AS int)")
        )
    )
    sample, rates = balanced_sample(doc_labels, "label", max_rows)
    texts = docs.selectExpr("CAST(doc_id AS long)", "text").join(
        F.broadcast(sample), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")), rates
