"""Tree ensembles in their storage format: one row per tree, with arrays of one element per node.

Node 0 is the root. At a leaf ``split_feature`` and both children are -1. At a split node a value
strictly below ``threshold`` goes to ``left_child`` and any other to ``right_child``.
"""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from clickloom.models.matrices import sigmoid
from clickloom.schemas import Schema

LEAF = -1
FOREST_SAMPLE_SIZE = 256

_TREE_STRUCTURE_SCHEMA = Schema(
    tree_no="bigint",
    split_feature="array<int>",
    threshold="array<double>",
    left_child="array<int>",
    right_child="array<int>",
)


def tree_record(
    columns: Iterable[str], tree_no: int, nodes: Sequence[Sequence]
) -> dict:
    """Build a tree's stored record from its (feature, threshold, left, right, payload) nodes."""
    return dict(
        zip(columns, [tree_no, *map(list, zip(*nodes, strict=True))], strict=True)
    )


class _Ensemble:
    """Trees concatenated into flat node arrays, so that traversal is vectorised across rows and trees."""

    SCHEMA: Schema

    def __init__(self, records: Sequence[Mapping], n_features: int):
        self.records = sorted(records, key=lambda tree: tree["tree_no"])
        if not self.records:
            raise ValueError("the model has no trees")
        node_cols = [name for name in self.SCHEMA if name != "tree_no"]
        node_counts = [len(tree["split_feature"]) for tree in self.records]
        if 0 in node_counts or any(
            [len(tree[name]) for tree in self.records] != node_counts
            for name in node_cols
        ):
            raise ValueError(
                "the node lists of a tree must be equally long and not empty"
            )
        feature, self._threshold, left, right, self._payload = (
            np.concatenate([tree[name] for tree in self.records]) for name in node_cols
        )
        if feature.min() < LEAF or feature.max() >= n_features:
            raise ValueError(
                f"the trees split on a feature outside the {n_features} given"
            )
        is_split = feature != LEAF
        children = np.column_stack([left, right])
        if (
            (children < 1) | (children >= np.repeat(node_counts, node_counts)[:, None])
        )[is_split].any():
            raise ValueError("a child node lies outside its tree")
        self._roots = np.cumsum([0, *node_counts[:-1]])
        children += np.repeat(self._roots, node_counts)[:, None]
        if len(np.unique(children[is_split])) != children[is_split].size:
            raise ValueError("a node has more than one parent")
        # Leaves point to themselves, so further traversal steps are no-ops once a row reaches one.
        self._children = np.where(
            is_split[:, None], children, np.arange(len(feature))[:, None]
        )
        self._feature = np.maximum(feature, 0)
        self._depth = self._node_depths(is_split)

    def _node_depths(self, is_split: np.ndarray) -> np.ndarray:
        depth = np.zeros(len(is_split), dtype=int)
        level = self._roots
        while len(parents := level[is_split[level]]):
            level = self._children[parents].ravel()
            depth[level] = np.repeat(depth[parents], 2) + 1
        return depth

    def _leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree."""
        values = features.ravel()
        row_offsets = np.arange(0, features.size, features.shape[1])[:, None]
        nodes = np.tile(self._roots, (len(features), 1))
        for _ in range(self._depth.max()):
            go_right = values.take(
                row_offsets + self._feature.take(nodes)
            ) >= self._threshold.take(nodes)
            nodes = self._children.take(2 * nodes + go_right)
        return nodes


class BoostedTrees(_Ensemble):
    """Gradient-boosted trees whose leaf values sum to the log-odds of label 1."""

    SCHEMA = Schema(_TREE_STRUCTURE_SCHEMA, leaf_value="array<double>")

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to each row's log-odds, in ascending ``tree_no`` order."""
        return self._payload.take(self._leaves(features))

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.contributions(features).sum(axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.margin(features))


def average_path_length(n_samples: np.ndarray | int) -> np.ndarray:
    """Return the mean depth at which a random tree isolates one of ``n_samples`` points."""
    n_others = np.maximum(np.asarray(n_samples, dtype=float) - 1, 0)
    estimate = 2 * (np.log(np.maximum(n_others, 1)) + np.euler_gamma) - 2 * n_others / (
        n_others + 1
    )
    return np.where(n_others <= 1, n_others, estimate)


class IsolationForest(_Ensemble):
    """Random trees that isolate anomalies near the root (Liu, Ting and Zhou, 2008)."""

    SCHEMA = Schema(_TREE_STRUCTURE_SCHEMA, node_size="array<int>")

    def __init__(
        self,
        records: Sequence[Mapping],
        n_features: int,
        sample_size: int = FOREST_SAMPLE_SIZE,
    ):
        super().__init__(records, n_features)
        self.sample_size = sample_size
        self._path_length = self._depth + average_path_length(self._payload)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [-1, 0), where lower is more anomalous. An average path length scores -0.5."""
        if self.sample_size < 2:
            return np.full(len(features), -0.5)
        mean_path_length = self._path_length.take(self._leaves(features)).mean(axis=1)
        return -np.exp2(-mean_path_length / average_path_length(self.sample_size))
