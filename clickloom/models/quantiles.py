"""Exact bin edges and quantiles of model features, computed from value counts over all rows."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.operators.ordering import with_range_blocks, with_running_aggregates
from clickloom.sources.storage import materialize


def _value_counts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Count each feature value per ``label``. ``input`` indexes the non-label columns across all DataFrames.

    Each of the counts ``negatives``, ``positives`` and ``kinds`` (1 per distinct value) also has a cumulative
    sum up to and including the value, ``through_*``, and a total for the feature, ``all_*``.
    """
    unpivoted_dfs, offset = [], 0
    for df in dfs:
        feature_exprs = [f"double({name})" for name in df.columns if name != "label"]
        unpivoted_df = df.selectExpr(
            "label", f"posexplode(array({', '.join(feature_exprs)})) AS (input, value)"
        )
        unpivoted_dfs.append(extend(unpivoted_df, input=f"input + {offset}"))
        offset += len(feature_exprs)
    count_exprs = {
        "negatives": "count_if(label = 0)",
        "positives": "count_if(label = 1)",
        "kinds": "1L",
    }
    counts_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("input", "value")
        .agg(*named_exprs(**count_exprs))
    )
    counts_df = materialize(with_range_blocks(counts_df, ["input", "value"]))
    totals_df = counts_df.groupBy("input").agg(
        *named_exprs(**{f"all_{name}": f"sum({name})" for name in count_exprs})
    )
    running_aggs = {f"through_{name}": ("sum", name) for name in count_exprs}
    return with_running_aggregates(
        counts_df, running_aggs, order="value", block="block", by=["input"]
    ).join(totals_df.hint("broadcast"), "input")


def bin_edges(dfs: Sequence[DataFrame], max_bins: int) -> list[list[np.ndarray]]:
    """Return the lower edge of every bin except the first, for each non-label column of each DataFrame.

    With at most ``max_bins`` distinct values, each gets its own bin. Otherwise negative rows, positive rows and
    distinct values each determine a third of the bins, so a rare class or a sparse tail is still resolved. A value
    is binned by the midpoint of its cumulative weight, which separates a very frequent one from both neighbours.
    """
    midpoints = (
        f"(through_{name} - {name} / 2) / greatest(all_{name}, 1)"
        for name in ("negatives", "positives", "kinds")
    )
    bin_expr = f"if(all_kinds <= {max_bins}, through_kinds, floor(({' + '.join(midpoints)}) / 3 * {max_bins}))"
    bin_starts = defaultdict(list)
    for row in (
        _value_counts(dfs)
        .groupBy("input", *named_exprs(bin=bin_expr))
        .agg(*named_exprs(start="min(value)"))
        .collect()
    ):
        bin_starts[row.input].append(row.start)
    edges = (
        np.sort(bin_starts[feature_index])[1:] for feature_index in sorted(bin_starts)
    )
    return [[next(edges) for name in df.columns if name != "label"] for df in dfs]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> np.ndarray:
    """Return one row per probability, holding each column's smallest value whose empirical CDF reaches it."""
    counts_df = _value_counts(
        [
            df.selectExpr(
                "0 AS label", *(f"coalesce({name}, 0) AS {name}" for name in columns)
            )
        ]
    )
    quantile_exprs = ", ".join(
        f"min(if(through_negatives >= {p}D * all_negatives, value, NULL))"
        for p in probabilities
    )
    quantile_rows = (
        counts_df.groupBy("input")
        .agg(*named_exprs(quantiles=f"array({quantile_exprs})"))
        .collect()
    )
    return np.array([row.quantiles for row in sorted(quantile_rows)]).T
