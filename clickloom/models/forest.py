"""Isolation forest training. Spark samples the rows for each tree and builds the trees in parallel."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions import extend
from clickloom.models.matrices import to_double_array, to_matrix
from clickloom.models.trees import (
    FOREST_SAMPLE_SIZE,
    LEAF,
    IsolationForest,
    tree_record,
)
from clickloom.operators.ordering import over
from clickloom.operators.sampling import hash_sample_predicate
from clickloom.session import SEED


@dataclass(frozen=True)
class ForestParams:
    trees: int = 100
    sample_size: int = FOREST_SAMPLE_SIZE
    depth: int = 8
    seed: int = SEED


def _build_isolation_tree(
    points: np.ndarray, remaining_depth: int, rng: np.random.Generator, nodes: list
) -> int:
    """Recursively split ``points`` at random, append the subtree to ``nodes`` and return its root index."""
    root_index = len(nodes)
    nodes.append((LEAF, 0.0, LEAF, LEAF, len(points)))
    low, high = points.min(axis=0), points.max(axis=0)
    splittable_features = np.flatnonzero(low < high)
    if remaining_depth and len(splittable_features):
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        threshold = float(
            rng.uniform(np.nextafter(low[feature], np.inf), high[feature])
        )
        left_mask = points[:, feature] < threshold
        children = [
            _build_isolation_tree(points[mask], remaining_depth - 1, rng, nodes)
            for mask in (left_mask, ~left_mask)
        ]
        nodes[root_index] = (feature, threshold, *children, len(points))
    return root_index


def _sample_per_tree(
    df: DataFrame, key_col: str, num_rows: int, params: ForestParams
) -> DataFrame:
    """Draw a uniform sample for each tree, identified by a ``tree_no`` column.

    A hash filter first downsamples the input to a pool about the size of all samples combined. Each
    tree then oversamples from the pool and keeps the rows with the smallest hashes.
    """
    oversample_size = 2 * params.sample_size + 64
    pool_size = min(num_rows, max(params.trees * params.sample_size, oversample_size))
    pool_df = df.where(
        hash_sample_predicate(
            pool_size / num_rows, f"{params.seed}L", key_col, "'pool'"
        )
    )
    hash_exprs = (f"{params.seed}L", key_col, "tree_no")
    exploded_df = extend(pool_df, tree_no=f"explode(sequence(0L, {params.trees - 1}L))")
    rank_expr = (
        f"row_number() {over(['tree_no'], f'xxhash64(tree_no, {key_col}), {key_col}')}"
    )
    ranked_df = extend(
        exploded_df.where(
            hash_sample_predicate(oversample_size / pool_size, *hash_exprs)
        ),
        place=rank_expr,
    )
    return ranked_df.where(f"place <= {params.sample_size}")


def fit_isolation_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    key_col: str,
    params: ForestParams = ForestParams(),
) -> IsolationForest | None:
    """Fit an isolation forest, or return None if ``df`` is empty. ``key_col`` must be unique. Scans ``df`` twice."""
    num_rows = df.count()
    num_features = len(feature_cols)
    if not num_rows:
        return None
    arrow_schema = IsolationForest.SCHEMA.arrow()

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_no, nodes = sample["tree_no"][0].as_py(), []
        points = to_matrix(sample["point"].combine_chunks(), num_features)
        _build_isolation_tree(
            points, params.depth, np.random.default_rng([params.seed, tree_no]), nodes
        )
        return pa.Table.from_pylist(
            [tree_record(arrow_schema.names, tree_no, nodes)], arrow_schema
        )

    samples_df = _sample_per_tree(
        df.select(key_col, to_double_array(feature_cols).alias("point")),
        key_col,
        num_rows,
        params,
    )
    trees_df = samples_df.groupBy("tree_no").applyInArrow(
        fit_tree, IsolationForest.SCHEMA.ddl
    )
    return IsolationForest(
        trees_df.toArrow().to_pylist(), num_features, min(num_rows, params.sample_size)
    )
