import numpy as np
import pytest

from clickloom.llm import queries
from clickloom.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from clickloom.llm.neighbours import NeighbourIndex, nearest_neighbours
from clickloom.schemas import Schema
from tests.llm.support import read_pandas_table, add_conflicting_columns
from tests.support import collect_sorted_rows, table

VECTORS = Schema(vec_id="bigint", embedding="array<double>")


def validate_and_compute_recall(
    neighbours_df, points: np.ndarray, query_ids: range
) -> float:
    """Validate ranks, ordering and distances, then return recall@10. Vector IDs are row indices into `points`."""
    rows = neighbours_df.toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert rows.query_id.unique().tolist() == list(query_ids)
    for query_id, top_k in rows.groupby("query_id"):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        assert top_k["rank"].tolist() == list(range(1, 11))
        assert list(zip(top_k.iloc[:, 3], top_k.vec_id)) == sorted(
            zip(distances[top_k.vec_id], top_k.vec_id)
        )
        hits += len(set(top_k.vec_id) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(rows)


def test_fast_transform_matches_hadamard_matrix():
    signs = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(signs / 4)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    points = np.random.default_rng(0).normal(size=(4_000, 12))
    lsh = CrossPolytopeHash.create(np.zeros(12), tables=2, bits=7)
    primary_buckets = lsh.probes(points, 1)
    all_buckets = lsh.probes(points[:20], 1_000)
    assert (all_buckets[:, :, :1] == primary_buckets[:20]).all() and (
        lsh.probes(points * 1e30, 1) == primary_buckets
    ).all()
    assert (np.sort(all_buckets.reshape(20, -1)) == np.arange(256)).all()
    assert (
        np.mean(lsh.probes(points + 0.05 * points[::-1], 1) == primary_buckets)
        > 0.8
        > 0.05
        > np.mean(primary_buckets == primary_buckets[::-1])
    )


def test_query_meets_recall_target(spark, medium):
    points = np.stack(
        read_pandas_table(medium, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, medium),
            points,
            range(0, len(points), 100),
        )
        >= 0.9
    )


def test_clustered_vectors_far_from_origin_need_few_probes(spark):
    rng = np.random.default_rng(1)
    points = 50 + np.repeat(
        rng.normal(size=(300, 24)) * rng.uniform(1, 4, (300, 1)), 20, axis=0
    )
    points += 0.1 * rng.normal(size=points.shape)
    vectors = table(spark, VECTORS, enumerate(points.tolist()))
    index = NeighbourIndex(vectors, bucket_rows=20)
    query_vectors = vectors.where("vec_id % 20 = 0")
    calibration = index.calibrate(query_vectors, 0.95)
    assert calibration.probes <= 2 and calibration.recall >= 0.95
    assert (
        validate_and_compute_recall(
            index.search(query_vectors, calibration.probes), points, range(0, 6_000, 20)
        )
        >= 0.93
    )


def test_splitting_skewed_buckets_preserves_results(spark):
    points = np.random.default_rng(2).normal(size=(2_400, 16))
    points[0::3], points[1::3] = points[0], points[1] + 1e-3 * points[1::3]
    vectors = table(spark, VECTORS, enumerate(points.tolist()))
    unsplit_df, split_df = (
        NeighbourIndex(vectors, tile_rows=size).search(
            vectors.where("vec_id % 20 = 0"), 3
        )
        for size in (9_999, 35)
    )
    assert (
        collect_sorted_rows(unsplit_df) == collect_sorted_rows(split_df)
        and validate_and_compute_recall(split_df, points, range(0, 2_400, 20)) >= 0.9
    )


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    points = np.random.default_rng(3).normal(size=(60, 8))
    vectors = table(spark, VECTORS, enumerate(points.tolist()))
    assert (
        validate_and_compute_recall(
            NeighbourIndex(vectors, tables=1, bucket_rows=1).search(vectors, 1),
            points,
            range(60),
        )
        > 0.5
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        *[(1, [1.0, 0.0])] * 2,
    ]
    vectors = add_conflicting_columns(table(spark, VECTORS, rows), "buckets", "rank")
    assert collect_sorted_rows(
        nearest_neighbours(vectors, vectors.where("vec_id NOT IN (2, 3)"))
    ) == [(1, 1, 2, 1.0), (1, 2, 3, 1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert not nearest_neighbours(*[table(spark, VECTORS, rows)] * 2).collect()
