"""Score DataFrames with fitted models and explain tree predictions."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import finite_or_zero, ratio_or_null
from clickloom.models.matrices import (
    apply_rowwise,
    to_double_array,
    iter_chunks,
    log_loss,
    sigmoid,
    to_matrix,
)
from clickloom.models.network import Network
from clickloom.models.trees import BoostedTrees, IsolationForest
from clickloom.schemas import SCORES

Model = BoostedTrees | Network | IsolationForest

LEADING_FACTORS = 3


def with_scores(
    df: DataFrame, columns: Sequence[str], models: Mapping[str, Model | None]
) -> DataFrame:
    """Add one score column per ``name: model``, null where the model is None.

    The feature columns are sent to the Python workers once for all models.
    """
    fitted_models = {name: model for name, model in models.items() if model}
    scorers = list(fitted_models.values())
    score_exprs = {
        name: f"all_scores[{index}]" for index, name in enumerate(fitted_models)
    }

    def score(features: np.ndarray) -> np.ndarray:
        return np.column_stack([model.score(features) for model in scorers])

    if fitted_models:
        df = df.withColumn("all_scores", apply_rowwise(score, columns))
    return extend(
        df, **{name: score_exprs.get(name, "double(NULL)") for name in models}
    ).drop("all_scores")


def with_scores_by_group(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    models: Mapping[int, Model | None],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, scoring each row with the model for its numeric ``group_col`` value."""

    def score(matrix: np.ndarray) -> np.ndarray:
        scores = np.full(len(matrix), np.nan)
        for group_id, model in models.items():
            if model and (in_group := matrix[:, 0] == group_id).any():
                scores[in_group] = model.score(matrix[in_group, 1:])
        return scores

    scored_df = df.withColumn(output_col, apply_rowwise(score, [group_col, *columns]))
    return extend(scored_df, **{output_col: f"nanvl({output_col}[0], NULL)"})


def normalize_scores(scored_df: DataFrame) -> DataFrame:
    """Cast the three scores to five decimal places for the log, replacing a non-finite anomaly score with 0."""
    score_exprs = {name: name for name in SCORES} | {
        "anomaly_score": finite_or_zero("anomaly_score")
    }
    return extend(
        scored_df,
        **{
            name: f"CAST({score_exprs[name]} AS {dtype})"
            for name, dtype in SCORES.items()
        },
    )


def with_top_factors(
    df: DataFrame,
    feature_cols: Mapping[str, str],
    trees: BoostedTrees | None,
    baselines: Sequence[float],
    top_n: int = LEADING_FACTORS,
) -> DataFrame:
    """Add ``factors``: the ``top_n`` features that increase a row's log-odds most, in descending order.

    ``feature_cols`` maps feature names to columns. ``margin_drop`` is the decrease in log-odds, to six
    decimal places, when only that feature is set to its baseline. Ties are broken by feature order.
    """
    n_features = len(feature_cols)
    baseline_row = np.array(baselines)

    def compute_margin_drops(features: np.ndarray) -> np.ndarray:
        ablated = (
            np.where(np.arange(n_features) == index, baseline_row, features)
            for index in range(n_features)
        )
        return trees.margin(features)[:, None] - np.column_stack(
            [trees.margin(matrix) for matrix in ablated]
        )

    margin_drops = (
        apply_rowwise(compute_margin_drops, list(feature_cols.values()))
        if trees
        else to_double_array(["0"] * n_features)
    )
    candidates = ", ".join(
        f"struct(-CAST(drops[{index}] AS decimal(18,6)) AS rise, {index} AS place, '{name}' AS feature)"
        for index, name in enumerate(feature_cols)
    )
    top_candidates = f"slice(sort_array(array({candidates})), 1, {top_n})"
    factors_expr = f"transform({top_candidates}, it -> struct(it.feature AS feature, -it.rise AS margin_drop))"
    return extend(df.withColumn("drops", margin_drops), factors=factors_expr).drop(
        "drops"
    )


def explode_factors(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``factors`` into rows of ``factor_rank`` (1-based), ``feature`` and ``margin_drop``."""
    exploded_df = df.selectExpr(
        *keep_cols, "posexplode_outer(factors) AS (place, factor)"
    )
    return exploded_df.selectExpr(*keep_cols, "place + 1 AS factor_rank", "factor.*")


def loss_by_tree_count(
    df: DataFrame, columns: Sequence[str], trees: BoostedTrees
) -> DataFrame:
    """Compute log loss and mean probability over labelled rows, using only the first ``n_trees`` trees.

    Each task pre-aggregates its own partition, so only a few rows per tree are shuffled.
    """
    n_columns = len(columns) + 1
    n_trees = len(trees.records)
    sum_cols = ("probability", "size_0", "size_1", "loss_0", "loss_1")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(sum_cols), n_trees))
        for batch in batches:
            for chunk in iter_chunks(to_matrix(batch.column(0), n_columns)):
                margins = trees.contributions(chunk[:, :-1]).cumsum(axis=1)
                label = chunk[:, -1:]
                class_indicators = np.hstack([1 - label, label]).T
                totals[0] += sigmoid(margins).sum(axis=0)
                totals[1:3] += class_indicators.sum(axis=1, keepdims=True)
                totals[3:5] += class_indicators @ log_loss(margins, label)
        tree_counts = np.arange(1, n_trees + 1, dtype=np.int32)
        yield pa.record_batch([tree_counts, *totals], ["n_trees", *sum_cols])

    schema = ", ".join(["n_trees int", *(f"{name} double" for name in sum_cols)])
    partial_sums_df = df.select(to_double_array([*columns, "label"])).mapInArrow(
        compute_partial_sums, schema
    )
    class_losses = (
        ratio_or_null(f"sum(loss_{label})", f"sum(size_{label})") for label in (0, 1)
    )
    return (
        partial_sums_df.where("size_0 + size_1 > 0")
        .groupBy("n_trees")
        .agg(
            *named_exprs(
                log_loss="sum(loss_0 + loss_1) / sum(size_0 + size_1)",
                balanced_log_loss=f"({' + '.join(class_losses)}) / 2",
                mean_prob="sum(probability) / sum(size_0 + size_1)",
            )
        )
    )
