"""Second-order gradient boosting with log loss, trained on histograms aggregated by Spark.

MLlib's boosted trees are first-order and have no L1 or L2 regularisation on leaf values. This
implementation supports both penalties. Trees are grown sequentially, one level per pass, with two
optimisations to reduce the cost of the passes:

* Spark bins the features and aggregates rows with identical bins into one weighted row (a cell).
* Multiple variants, such as folds or feature subsets, share each pass. Each has its own bins and
  cells, so the result is the same as training it separately on its own rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from clickloom.functions import named_exprs
from clickloom.models.matrices import sigmoid
from clickloom.models.quantiles import bin_edges
from clickloom.models.shards import Shards
from clickloom.models.trees import LEAF, BoostedTrees, tree_record
from clickloom.session import SEED
from clickloom.sources.storage import materialize

BINS = 64

_TREES_PER_MARGIN_UPDATE = 5
_MIN_GAIN = 1e-6
# Gradients are quantised to multiples of this step so that their sums are independent of summation order.
_GRADIENT_STEP = 2.0**-24


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The defaults are those of the purchase model."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    l1: float = 0.0
    l2: float = 1.0
    min_child_weight: float = 1.0
    row_share: float = 1.0
    column_share: float = 1.0
    balance_classes: bool = True
    seed: int = SEED


class ModelVariant(NamedTuple):
    """A model to fit, defined by its feature columns and a SQL predicate that selects its training rows."""

    columns: Sequence[str]
    where: str = "true"


class _Cells(NamedTuple):
    """One variant's cells in one shard: bin indices per feature, row counts per label and current log-odds."""

    number: int
    bins: np.ndarray
    counts: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree over binned features. ``levels`` holds each node's split feature and threshold.

    The threshold is the first bin routed right. Unsplit nodes have an out-of-range threshold, so all rows go left.
    """

    variant: int
    number: int
    columns: np.ndarray
    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()
    leaf_values: np.ndarray | None = None

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the node each cell reaches at the deepest level."""
        num_cells = bins.shape[1]
        cell_ids = np.arange(num_cells)
        node_ids = np.zeros(num_cells, dtype=np.intp)
        for features, thresholds in self.levels:
            node_ids = 2 * node_ids + (
                bins.take((features * num_cells).take(node_ids) + cell_ids)
                >= thresholds.take(node_ids)
            )
        return node_ids


def _build_shard_cells(
    priors: np.ndarray, number: int, matrix: np.ndarray
) -> list[_Cells]:
    blocks = (
        matrix[matrix[:, 0] == variant_id, 1:].T for variant_id in range(len(priors))
    )
    return [
        _Cells(
            number,
            block[2:].astype(np.uint8, order="C"),
            block[:2].astype(np.int64),
            np.full(block.shape[1], prior),
        )
        for block, prior in zip(blocks, priors, strict=True)
    ]


def _update_margins(finished: Sequence[_Tree], shard: Sequence[_Cells]) -> list[_Cells]:
    shard = list(shard)
    for tree in finished:
        cells = shard[tree.variant]
        shard[tree.variant] = cells._replace(
            margins=cells.margins + tree.leaf_values.take(tree.route(cells.bins))
        )
    return shard


def _compute_grad_hess(
    cells: _Cells, tree: _Tree, positive_weight: float, params: BoostingParams
) -> np.ndarray:
    """Compute the gradient and Hessian of the loss for each cell, with per-tree row subsampling if enabled."""
    counts = cells.counts
    if params.row_share < 1:
        counts = np.random.default_rng(
            [params.seed, tree.number, cells.number, 1]
        ).binomial(counts, params.row_share)
    probability = sigmoid(cells.margins)
    neg_grad_hess = np.stack([probability, probability * (1 - probability)])
    pos_grad_hess = positive_weight * (neg_grad_hess - [[1], [0]])
    quantised = counts[0] * np.rint(neg_grad_hess / _GRADIENT_STEP) + counts[
        1
    ] * np.rint(pos_grad_hess / _GRADIENT_STEP)
    return quantised * _GRADIENT_STEP


def _build_histograms(
    params: BoostingParams,
    positive_weights: Sequence[float],
    finished: Sequence[_Tree],
    growing: Sequence[_Tree],
    shard: Sequence[_Cells],
) -> list[np.ndarray]:
    """Sum gradients and Hessians by node, feature and bin for each variant's current tree."""
    histograms = []
    for tree, cells, positive_weight in zip(
        growing, _update_margins(finished, shard), positive_weights, strict=True
    ):
        grad_hess = _compute_grad_hess(cells, tree, positive_weight, params)
        num_nodes = 2 ** len(tree.levels)
        node_offsets = tree.route(cells.bins) * BINS
        histogram = np.empty((2, num_nodes, len(tree.columns), BINS))
        for i, feature in enumerate(tree.columns):
            flat_indices = node_offsets + cells.bins[feature]
            for order, values in enumerate(grad_hess):
                histogram[order, :, i] = np.bincount(
                    flat_indices, values, num_nodes * BINS
                ).reshape(num_nodes, BINS)
        histograms.append(histogram)
    return histograms


def _newton_step(
    sums: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regularised Newton step and its gain for the given (gradient, Hessian) sums."""
    gradient, hessian = sums
    thresholded_gradient = np.sign(gradient) * np.maximum(
        np.abs(gradient) - params.l1, 0
    )
    step = -thresholded_gradient / np.maximum(hessian + params.l2, _GRADIENT_STEP)
    return step, -step * thresholded_gradient


def _grow_level(tree: _Tree, histogram: np.ndarray, params: BoostingParams) -> _Tree:
    """Apply the highest-gain split to each node at the deepest level, and set the leaf values at maximum depth."""
    node_ids = np.arange(histogram.shape[1])
    left = histogram.cumsum(axis=-1).reshape(2, len(node_ids), -1)
    parent = left[..., -1:]
    right = parent - left
    gain = (
        _newton_step(left, params)[1]
        + _newton_step(right, params)[1]
        - _newton_step(parent, params)[1]
    )
    gain[np.minimum(left[1], right[1]) < params.min_child_weight] = 0
    best_splits = np.where(gain.max(axis=1) > _MIN_GAIN, gain.argmax(axis=1), BINS - 1)
    level = (
        tree.columns[best_splits // BINS],
        (best_splits % BINS + 1).astype(np.uint8),
    )
    tree = replace(tree, levels=(*tree.levels, level))
    if len(tree.levels) < params.depth:
        return tree
    leaf_sums = np.stack(
        [left[:, node_ids, best_splits], right[:, node_ids, best_splits]], axis=-1
    ).reshape(2, -1)
    return replace(
        tree, leaf_values=params.learning_rate * _newton_step(leaf_sums, params)[0]
    )


def _init_tree(
    variant_id: int, number: int, num_features: int, params: BoostingParams
) -> _Tree:
    rng = np.random.default_rng([params.seed, number])
    return _Tree(
        variant_id,
        number,
        np.sort(
            rng.choice(
                num_features,
                max(1, int(num_features * params.column_share)),
                replace=False,
            )
        ),
    )


def _grow_trees(
    shards: Shards,
    feature_counts: Sequence[int],
    positive_weights: Sequence[float],
    params: BoostingParams,
) -> list[_Tree]:
    """Grow the trees of all variants. Each split uses margins that include all earlier trees of its variant."""
    finished: list[_Tree] = []
    num_applied = 0
    for tree_no in range(params.trees):
        if tree_no and tree_no % _TREES_PER_MARGIN_UPDATE == 0:
            shards.update(partial(_update_margins, finished[num_applied:]))
            num_applied = len(finished)
        growing = [
            _init_tree(variant_id, tree_no, num_features, params)
            for variant_id, num_features in enumerate(feature_counts)
        ]
        for _ in range(params.depth):
            histograms = shards.total(
                partial(
                    _build_histograms,
                    params,
                    positive_weights,
                    finished[num_applied:],
                    growing,
                )
            )
            growing = [
                _grow_level(tree, histogram, params)
                for tree, histogram in zip(growing, histograms, strict=True)
            ]
        finished += growing
    return finished


def _serialize_tree(tree: _Tree, edges: Sequence[np.ndarray], prior: float) -> dict:
    """Convert a tree to a record, mapping bin thresholds to feature values. The first tree includes the prior."""
    nodes: list = []

    def add_subtree(level: int, node_id: int) -> int:
        root_index = len(nodes)
        if level == len(tree.levels):
            value = float(
                tree.leaf_values[node_id] + (prior if tree.number == 0 else 0)
            )
            nodes.append((LEAF, 0.0, LEAF, LEAF, value))
            return root_index
        feature, threshold = (int(values[node_id]) for values in tree.levels[level])
        if threshold == BINS:
            return add_subtree(level + 1, 2 * node_id)
        nodes.append(None)
        split = feature, float(edges[feature][threshold - 1])
        nodes[root_index] = (
            *split,
            add_subtree(level + 1, 2 * node_id),
            add_subtree(level + 1, 2 * node_id + 1),
            0.0,
        )
        return root_index

    add_subtree(0, 0)
    return tree_record(BoostedTrees.SCHEMA, tree.number, nodes)


def _select_training_rows(
    df: DataFrame, variant: ModelVariant, label_col: str
) -> DataFrame:
    feature_exprs = {
        f"input_{i}": f"coalesce(nanvl(double({name}), 0D), 0D)"
        for i, name in enumerate(variant.columns)
    }
    return df.where(variant.where).select(
        *named_exprs(label=label_col, **feature_exprs)
    )


def _bin_features(
    df: DataFrame, edges: Sequence[np.ndarray], variant_id: int, num_features: int
) -> DataFrame:
    """Bucketize a variant's features, padding with zeros to ``num_features`` bin columns."""
    input_cols = df.columns[1:]
    bin_cols = [f"bin_{i}" for i in range(num_features)]
    # Bucketizer requires at least two buckets, so constant columns get a dummy split at the maximum float.
    splits = [
        [-np.inf, *(feature_edges.tolist() or [np.finfo(float).max.item()]), np.inf]
        for feature_edges in edges
    ]
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=input_cols, outputCols=bin_cols[: len(input_cols)]
    ).transform(df)
    bin_exprs = {
        name: f"tinyint({name if i < len(input_cols) else 0})"
        for i, name in enumerate(bin_cols)
    }
    return binned_df.select("label", *named_exprs(variant=str(variant_id), **bin_exprs))


def fit_boosted_variants(
    df: DataFrame,
    variants: Sequence[ModelVariant],
    label_col: str = "label",
    params: BoostingParams = BoostingParams(),
) -> list[BoostedTrees | None]:
    """Fit one model per variant, with None for variants missing either class. Scans ``df`` multiple times."""
    count_exprs = (
        f"count_if(({variant.where}) AND {label_col} = {value})"
        for variant in variants
        for value in (0, 1)
    )
    class_counts = np.array(df.selectExpr(*count_exprs).first()).reshape(-1, 2)
    has_both_classes = class_counts.all(axis=1)
    if not has_both_classes.any():
        return [None] * len(variants)
    trainable_variants = [
        variant
        for variant, trainable in zip(variants, has_both_classes, strict=True)
        if trainable
    ]
    models = iter(
        _fit(df, trainable_variants, class_counts[has_both_classes], label_col, params)
    )
    return [next(models) if trainable else None for trainable in has_both_classes]


def _fit(
    df: DataFrame,
    variants: Sequence[ModelVariant],
    class_counts: np.ndarray,
    label_col: str,
    params: BoostingParams,
) -> list[BoostedTrees]:
    train_dfs = [_select_training_rows(df, variant, label_col) for variant in variants]
    edges = bin_edges(train_dfs, BINS)
    feature_counts = [len(variant.columns) for variant in variants]
    binned_df = reduce(
        DataFrame.union,
        (
            _bin_features(train_df, edges[i], i, max(feature_counts))
            for i, train_df in enumerate(train_dfs)
        ),
    )
    variant_col, *bin_cols = binned_df.columns[1:]
    count_exprs = {
        "negatives": "count_if(label = 0)",
        "positives": "count_if(label = 1)",
    }
    cells_df = materialize(
        binned_df.groupBy(variant_col, *bin_cols).agg(*named_exprs(**count_exprs))
    )

    odds = class_counts[:, 1] / class_counts[:, 0]
    positive_weights = 1 / odds if params.balance_classes else np.ones_like(odds)
    priors = np.zeros_like(odds) if params.balance_classes else np.log(odds)
    with Shards(
        cells_df,
        cells_df.count(),
        [variant_col, *bin_cols],
        [variant_col, *count_exprs, *bin_cols],
        partial(_build_shard_cells, priors),
    ) as shards:
        trees = _grow_trees(shards, feature_counts, positive_weights, params)
    return [
        BoostedTrees(
            [
                _serialize_tree(tree, edges[i], priors[i])
                for tree in trees
                if tree.variant == i
            ],
            num_features,
        )
        for i, num_features in enumerate(feature_counts)
    ]


def fit_boosted_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str = "label",
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees | None:
    """Fit a single model on all rows of ``df``. Return None if either class is missing."""
    return fit_boosted_variants(df, [ModelVariant(feature_cols)], label_col, params)[0]
