"""Replay a recorded topic or log through a streaming job, for backtests and rebuilds."""

from itertools import pairwise

from pyspark.sql import DataFrame

from clickloom.sources.topics import FolderSource
from clickloom.streaming.job import Job

DEFAULT_NUM_CHUNKS = 3


def split_into_chunks(
    df: DataFrame, order_col: str, count: int = DEFAULT_NUM_CHUNKS
) -> list[DataFrame]:
    """Split a DataFrame into consecutive chunks of similar size by a non-null timestamp or ID column.

    Rows that tie on ``order_col`` stay in the same chunk. Each chunk is rebalanced because, when
    the input is sorted, its rows come from only a few files.
    """
    is_timestamp = dict(df.dtypes)[order_col] == "timestamp"
    numeric_expr, literal_template = (
        (f"unix_micros({order_col})", "timestamp_micros({}L)")
        if is_timestamp
        else (order_col, "{}L")
    )
    percentiles = ", ".join(f"{i / count}D" for i in range(count))
    lower_bounds = (
        df.selectExpr(
            f"percentile_approx({numeric_expr}, array({percentiles}), 100)"
        ).first()[0]
        or []
    )
    bound_predicates = [
        f"{order_col} < {literal_template.format(bound)}" for bound in lower_bounds[1:]
    ]
    chunk_predicates = (
        f"NOT {below_lower} AND {below_upper}"
        for below_lower, below_upper in pairwise(["false", *bound_predicates, "true"])
    )
    return [df.where(predicate).hint("rebalance") for predicate in chunk_predicates]


def replay(
    df: DataFrame,
    order_col: str,
    source: FolderSource,
    job: Job,
    count: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Append ``df`` in chunks to the source that ``job`` reads, and return the job's final result.

    The job resumes from its checkpoint for each chunk and stops when it has caught up.
    """
    *earlier_chunks, last_chunk = split_into_chunks(df, order_col, count)
    for chunk in earlier_chunks:
        source.append(chunk)
        job.drain(flush=False)
    source.append(last_chunk)
    job.finish()
    return job.result()
