"""Training data cached on the executors as NumPy arrays, for iterative model fitting.

This is the only module in the package that uses RDDs. A fit makes a hundred passes or more,
each reducing per-partition arrays to one small result, and would otherwise incur query
planning and row conversion overhead on every pass.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from clickloom.models.matrices import to_double_array, to_matrix

MAX_SHARD_ROWS = 250_000
_MIN_SHARD_ROWS = 8_000
_SMALL_TABLE_SHARDS = 8
_REDUCE_FAN_IN = 64
# Up to this combined size, shard results are collected directly because a shuffle is not worth its cost.
_MAX_COLLECT_BYTES = 1 << 20


def shard_count(rows: int) -> int:
    """Derive the shard count from the row count alone, so that a fit gives the same model on any cluster."""
    min_parallelism = min(math.ceil(rows / _MIN_SHARD_ROWS), _SMALL_TABLE_SHARDS)
    return max(2, min_parallelism, math.ceil(rows / MAX_SHARD_ROWS))


def _add_elementwise(left: Sequence, right: Sequence) -> list:
    return [x + y for x, y in zip(left, right, strict=True)]


def _tree_reduce_sum(results: RDD) -> RDD:
    """Sum one result per partition with a tree reduction. A fixed order keeps rounding deterministic."""

    def key_by_partition(
        index: int, partition: Iterator[Sequence]
    ) -> Iterator[tuple[int, Sequence]]:
        return ((index, result) for result in partition)

    def sum_in_order(group: Iterator[tuple[int, Sequence]]) -> Iterator[Sequence]:
        if ordered := sorted(group, key=itemgetter(0)):
            yield reduce(_add_elementwise, (result for _, result in ordered))

    while (n_partitions := results.getNumPartitions()) > 1:
        groups = results.mapPartitionsWithIndex(key_by_partition).repartition(
            math.ceil(n_partitions / _REDUCE_FAN_IN)
        )
        results = groups.mapPartitions(sum_in_order)
    return results


class Shards:
    """Rows hash-partitioned by a unique key, with each partition cached as one Python object (a shard).

    ``build_shard`` receives the partition index and its matrix of ``columns``, sorted by key. If an
    executor is lost, its shards are recomputed from ``rows``, which should be a materialised table.
    """

    def __init__(
        self,
        rows: DataFrame,
        size: int,
        key: Sequence[str],
        columns: Sequence[str],
        build_shard: Callable[[int, np.ndarray], Any],
    ):
        n_columns = len(columns)
        n_shards = shard_count(size)

        def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"bytes": [to_matrix(batch.column(0), n_columns).tobytes()]}
                )

        def to_shard(index: int, partition: Iterator) -> Iterator:
            if data := b"".join(row[0] for row in partition):
                yield build_shard(index, np.frombuffer(data).reshape(-1, n_columns))

        partitioned_df = (
            rows.repartition(n_shards, *key)
            .sortWithinPartitions(*key)
            .select(to_double_array(columns))
        )
        shards_rdd = partitioned_df.mapInArrow(
            to_bytes, "bytes binary"
        ).rdd.mapPartitionsWithIndex(to_shard)
        self._cached = [shards_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
        self._result_bytes = 0

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def total(self, map_fn: Callable[[Any], Sequence]) -> Sequence:
        """Apply ``map_fn`` to each shard in one pass and sum the resulting numbers or arrays element-wise.

        Results are reduced on the executors, so the driver receives one regardless of the shard count.
        This costs an extra stage, which is skipped if earlier passes have shown the results to be small.
        """
        results = self._cached[-1].map(map_fn)
        collect_directly = (
            0 < self._result_bytes * results.getNumPartitions() <= _MAX_COLLECT_BYTES
        )
        result = reduce(
            _add_elementwise,
            (results if collect_directly else _tree_reduce_sum(results)).collect(),
        )
        self._result_bytes = max(
            self._result_bytes, sum(np.asarray(item).nbytes for item in result)
        )
        self._release(keep=1)
        return result

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        """Lazily replace each shard with ``update_fn(shard)``. The result is computed and cached on the next pass."""
        self._cached.append(
            self._cached[-1].map(update_fn).persist(StorageLevel.MEMORY_AND_DISK)
        )
