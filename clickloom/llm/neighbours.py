"""Approximate nearest neighbour search by Euclidean distance, using multi-probe cross-polytope LSH.

Each vector hashes to one bucket per table, and each query probes its nearest buckets in every table.
Both are shuffled by bucket, and each task reranks its candidates by exact distance, emitting only the
top k per query. The number of probes is calibrated against brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from clickloom.llm.corpus import group_round_robin, num_partitions_for, materialize_step
from clickloom.llm.cross_polytope import CrossPolytopeHash
from clickloom.operators.skew import salted_join

# Approximate number of vector components held per task, and of distances computed at a time.
TASK_COMPONENTS = 4_000_000
_DISTANCES = 1 << 18
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance double"


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> "_Vectors":
        return cls(
            rows["vec_id"].to_numpy(),
            list_array_to_matrix(rows["embedding"], dim).astype(float),
        )

    def take(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[indices], self.values[indices])


class Calibration(NamedTuple):
    """The number of buckets to probe per table, and the recall it achieves on the sample."""

    probes: int
    recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite_nonzero = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"
    return vectors.selectExpr("CAST(vec_id AS long)", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite_nonzero}"
    )


def _sample_vectors(vectors: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``total_rows`` vectors deterministically by id hash."""
    sampled = vectors.where(
        f"pmod(xxhash64(vec_id), {max(total_rows // (2 * max_rows), 1)}) = 0"
    )
    return (
        sampled.orderBy(F.xxhash64("vec_id"), "embedding")
        .select("vec_id", "embedding")
        .limit(max_rows)
    )


def _shortlist_candidates(
    queries: _Vectors, candidates: _Vectors, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query ids, candidate ids and exact distances for candidates that could be in a query's top ``k``.

    Distances are estimated with a matrix product. Exact distances are computed only where the estimate
    does not exceed the k-th smallest by more than the rounding error.
    """
    sq_norms = np.square(candidates.values).sum(axis=1)
    chunk_size = max(_DISTANCES // len(sq_norms), 1)
    for chunk in (
        queries.take(slice(start, start + chunk_size))
        for start in range(0, len(queries.ids), chunk_size)
    ):
        not_self = chunk.ids[:, None] != candidates.ids
        estimates = np.where(
            not_self, sq_norms - 2 * chunk.values @ candidates.values.T, np.inf
        )
        kth_estimate = np.partition(estimates, min(k, len(sq_norms)) - 1, axis=1)[
            :, min(k, len(sq_norms)) - 1
        ]
        tolerance = 1e-12 * (sq_norms.max() + np.square(chunk.values).sum(axis=1))
        pairs = np.argwhere(
            not_self & ~(estimates > (kth_estimate + tolerance)[:, None])
        ).T
        n_components = pairs.shape[1] * chunk.values.shape[1]
        for query_indices, candidate_indices in np.array_split(
            pairs, n_components // TASK_COMPONENTS + 1, axis=1
        ):
            distances = np.sqrt(
                np.square(
                    chunk.values[query_indices] - candidates.values[candidate_indices]
                ).sum(axis=1)
            )
            yield chunk.ids[query_indices], candidates.ids[candidate_indices], distances


def _merge_top_k(shortlists: Iterator[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    """Return each query's ``k`` nearest distinct candidates as ``_NEIGHBOURS_SCHEMA`` rows."""
    empty_shortlist = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_ids, vec_ids, distances = map(
        np.concatenate, zip(empty_shortlist, *shortlists)
    )
    order = np.lexsort((vec_ids, distances, query_ids))
    order = order[run_start_mask(query_ids[order], vec_ids[order])]
    offsets = run_offsets(query_ids[order])
    top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return pa.table(
        {
            "query_id": query_ids[top_k],
            "vec_id": vec_ids[top_k],
            "distance": distances[top_k],
        }
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank candidates by distance and keep the top ``k`` distinct neighbours per query.

    Spark applies the rank limit in each task before the shuffle. Duplicate neighbours share a dense rank.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        .where(f"rank <= {k}")
        .distinct()
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


class NeighbourIndex:
    """An LSH index over (``vec_id``, ``embedding``) rows for ``k``-nearest-neighbour search.

    A row is dropped if its id is null, or if its vector is null, all zeros, has a null or non-finite
    component, or does not have the most common dimension. For duplicate ids, the greatest vector is kept.
    Other columns are ignored. The centre and the number of probes are fitted on at most ``sample_rows``
    vectors and as many queries. Buckets hold ``bucket_rows`` vectors on average, and a bucket with more
    than ``tile_rows`` vectors or queries is split across tasks.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 10,
        tables: int = 6,
        bucket_rows: int = 128,
        sample_rows: int = 200,
        tile_rows: int = 2_000,
    ):
        self._spark = vectors.sparkSession
        self._k = k
        self._sample_rows = sample_rows
        self._tile_rows = tile_rows
        # Among identical vectors, only the k + 1 smallest ids can be returned as neighbours.
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        rows = materialize_step(
            _deduplicate_vectors(vectors)
            .withColumn("place", row_number)
            .where(f"place <= {k + 1}")
            .drop("place")
        )
        dim_counts = rows.groupBy(F.size("embedding").alias("width")).count()
        self._width, self._count = dim_counts.orderBy(
            F.desc("count"), "width"
        ).first() or (1, 0)
        rows = rows.where(f"size(embedding) = {self._width}")

        self._sampled = _Vectors.of(
            _sample_vectors(rows, self._count, sample_rows).toArrow(), self._width
        )
        centre = (self._sampled.values / max(len(self._sampled.ids), 1)).sum(axis=0)
        bits = round(math.log2(max(self._count / bucket_rows, 1)))
        self._hash = CrossPolytopeHash.create(centre, tables, bits)
        self._rows = materialize_step(self._with_buckets(rows, probes=1))

    def _with_buckets(self, vectors: DataFrame, probes: int) -> DataFrame:
        lsh, dim = self._hash, self._width
        chunk_size = max(_DISTANCES // (probes * dim), 1)

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[start : start + chunk_size]
                    for start in range(0, len(batch), chunk_size)
                ):
                    buckets = lsh.probes(_Vectors.of(chunk, dim).values, probes)
                    yield chunk.append_column(
                        "buckets", matrix_to_list_array(buckets.reshape(len(chunk), -1))
                    )

        return vectors.mapInArrow(
            assign_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        return materialize_step(
            _deduplicate_vectors(queries).where(f"size(embedding) = {self._width}")
        )

    def calibrate(self, queries: DataFrame, recall: float) -> Calibration:
        """Find the fewest probes that achieve ``recall`` on a sample, using one exact scan as ground truth."""
        queries = self._queries(queries)
        k = self._k
        dim = self._width
        query_sample = _Vectors.of(
            _sample_vectors(queries, queries.count(), self._sample_rows).toArrow(), dim
        )
        # Pad a small query sample with indexed vectors, since too few queries give a noisy recall estimate.
        pad_indices = np.flatnonzero(~np.isin(self._sampled.ids, query_sample.ids))[
            : self._sample_rows - len(query_sample.ids)
        ]
        sample = _Vectors(
            *map(np.concatenate, zip(query_sample, self._sampled.take(pad_indices)))
        )
        sample = sample.take(np.argsort(sample.ids))

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _merge_top_k(
                    _shortlist_candidates(sample, _Vectors.of(batch, dim), k), k
                ).to_batches()

        ground_truth = _rank_top_k(
            self._rows.drop("buckets").mapInArrow(
                brute_force_search, _NEIGHBOURS_SCHEMA
            ),
            k,
        )
        ground_truth = (
            self._rows.join(F.broadcast(ground_truth), "vec_id")
            .select("query_id", "buckets")
            .toArrow()
        )
        if not len(ground_truth):
            return Calibration(1, 1.0)
        neighbour_buckets = list_array_to_matrix(
            ground_truth["buckets"], len(self._hash.signs)
        )
        query_indices = np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy())
        max_probes = 4
        while True:
            required_probes = np.full(len(neighbour_buckets), np.inf)
            chunk_size = max(_DISTANCES // (max_probes * dim), 1)
            for start in range(0, len(sample.ids), chunk_size):
                pair_indices = np.flatnonzero(
                    query_indices // chunk_size == start // chunk_size
                )
                probe_sequences = self._hash.probes(
                    sample.values[start : start + chunk_size], max_probes
                )[query_indices[pair_indices] - start]
                hits = (
                    probe_sequences == neighbour_buckets[pair_indices, :, None]
                ).any(axis=1)
                required_probes[pair_indices] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
                )
            if (
                probes := np.sort(required_probes)[
                    math.ceil(recall * len(required_probes)) - 1
                ]
            ) <= max_probes:
                return Calibration(
                    int(probes), float(np.mean(required_probes <= probes))
                )
            max_probes *= 4

    def _cells(self, entries: DataFrame) -> GroupedData:
        """Hash-partition buckets into cells of bounded size, first splitting each skewed bucket into a grid of tiles.

        Each vector is replicated across one grid row and each query across one column, so every
        query-vector pair in the bucket shares exactly one tile.
        """
        parts_template = f"CAST(ceil(count_if({{}}) / {self._tile_rows}) AS int)"
        grids = entries.groupBy("bucket").agg(
            *named_exprs(
                rows=parts_template.format("NOT asks"),
                columns=parts_template.format("asks"),
            )
        )
        skewed_buckets = materialize_step(
            grids.where("CAST(rows AS long) * columns > 1")
        )
        n_cells = num_partitions_for(
            self._spark, entries.count() * self._width, TASK_COMPONENTS
        )
        tiled = extend(entries, tile="bucket")
        if n_tiles := skewed_buckets.agg(
            F.expr("sum(CAST(rows AS long) * columns)")
        ).first()[0]:
            replicated = extend(
                salted_join(entries, skewed_buckets, ["bucket"]).fillna(
                    1, ["rows", "columns"]
                ),
                own="pmod(hash(vec_id), if(asks, columns, rows))",
                other="explode(sequence(0, if(asks, rows, columns) - 1))",
            )
            tiled = extend(
                replicated,
                tile="xxhash64(bucket, if(asks, other, own), if(asks, own, other))",
            )
            n_cells += 2 * n_tiles * self._tile_rows * self._width // TASK_COMPONENTS
        with_cell = tiled.selectExpr(
            f"CAST(pmod(hash(tile), {n_cells}) AS int) cell",
            "tile",
            "asks",
            "vec_id",
            "embedding",
        )
        return group_round_robin(with_cell, "cell", n_cells)

    def _probe(self, queries: DataFrame, probes: int) -> DataFrame:
        k, dim = self._k, self._width

        def explode_buckets(df: DataFrame, is_query: bool) -> DataFrame:
            return df.selectExpr(
                "vec_id",
                "embedding",
                f"{is_query} AS asks",
                "explode(buckets) AS bucket",
            )

        def rerank(cell: pa.Table) -> pa.Table:
            vectors = _Vectors.of(cell, dim)
            tiles = cell["tile"].to_numpy()
            is_query = cell["asks"].to_numpy()
            order = np.argsort(tiles)
            rows_by_tile = np.split(order, run_offsets(tiles[order])[1:-1])
            pairs = (
                (
                    vectors.take(rows[is_query[rows]]),
                    vectors.take(rows[~is_query[rows]]),
                )
                for rows in rows_by_tile
            )
            return _merge_top_k(
                (
                    shortlist
                    for pair in pairs
                    if len(pair[1].ids)
                    for shortlist in _shortlist_candidates(*pair, k)
                ),
                k,
            )

        bucketed_queries = materialize_step(self._with_buckets(queries, probes))
        cells = self._cells(
            explode_buckets(self._rows, is_query=False).union(
                explode_buckets(bucketed_queries, is_query=True)
            )
        )
        return materialize_step(
            _rank_top_k(cells.applyInArrow(rerank, _NEIGHBOURS_SCHEMA), k)
        )

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's nearest candidates: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``distance``.

        Queries are validated and deduplicated like the indexed rows, and never match their own id. Ties are
        broken by the smaller id. Queries with fewer than ``k`` candidates are retried with more probes, until
        every bucket has been probed.
        """
        queries, results = self._queries(queries), []
        while True:
            neighbours = self._probe(queries, probes)
            completed_ids = neighbours.where(f"rank = {self._k}").select("query_id")
            queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            if probes >= self._hash.buckets_per_table or not queries.count():
                return reduce(DataFrame.union, results, neighbours)
            results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
            queries = materialize_step(queries)
            probes = probes * 8


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Index ``vectors`` and search them with the number of probes calibrated to the target ``recall``."""
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("need a positive k and a recall in (0, 1]")
    index = NeighbourIndex(vectors, k)
    return index.search(queries, index.calibrate(queries, recall).probes)
