"""Model evaluation metrics.

Unless stated otherwise, these functions expect a non-null ``score`` and a binary (0 or 1) ``label``,
and compute metrics grouped by the ``by`` columns.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import ratio, ratio_or_null
from clickloom.operators.ordering import (
    EXCLUSIVE_FRAME,
    INCLUSIVE_FRAME,
    exact_percentile,
    literal,
    over,
    with_range_blocks,
    with_running_aggregates,
)

DECISION_THRESHOLD = 0.5
ANOMALY_SHARE = Fraction(5, 100)

# For scores with five decimal places, each block holds at most 1,000 distinct values.
FIVE_PLACE_BLOCKS = "floor(score * 100)"

_AUC_POINTS = 1_000
_CLASS_SIZES = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}


def unpivot_scores(df: DataFrame, score_exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot ``model: SQL`` pairs into (``model``, ``score``, ``label``) rows, dropping null scores."""
    stack_args = ", ".join(
        f"'{model}', {score}" for model, score in score_exprs.items()
    )
    unpivoted = df.selectExpr(
        f"stack({len(score_exprs)}, {stack_args}) AS (model, score)", "label"
    )
    return unpivoted.where("score IS NOT NULL")


def classify(probability: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return SQL for the predicted label: 1 at or above the threshold, 0 below it."""
    return f"int({probability} >= {threshold})"


def roc_auc(
    scored: DataFrame, by: Sequence[str], block: str | None = None
) -> DataFrame:
    """Compute class counts, mean score and exact ROC AUC, counting tied pairs as 0.5.

    Rows are aggregated by score, then split into ordered blocks using the ``block`` expression
    or, by default, range partitioning. Each positive outranks the lower-scored negatives in its
    own block and all negatives in earlier blocks, so no task has to process a whole group.
    """
    counts = scored.groupBy(*by, "score").agg(*named_exprs(**_CLASS_SIZES))
    partials = (
        extend(counts, block=block)
        if block
        else with_range_blocks(counts, [*by, "score"])
    )
    partials = extend(
        partials,
        wins="double(positives) * negatives / 2",
        mass="double(score) * (positives + negatives)",
    )
    sum_exprs = named_exprs(
        **{name: f"sum({name})" for name in (*_CLASS_SIZES, "wins", "mass")}
    )
    for keys, order in (([*by, "block"], "score"), (by, "block")):
        negatives_below = (
            f"coalesce(sum(negatives) {over(keys, order, EXCLUSIVE_FRAME)}, 0)"
        )
        partials = (
            extend(partials, wins=f"wins + double(positives) * {negatives_below}")
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
    auc = ratio_or_null("wins", "double(positives) * negatives")
    return extend(partials, mean_score="mass / (positives + negatives)", auc=auc).drop(
        "wins", "mass"
    )


def auc_report(
    df: DataFrame, score_exprs: Mapping[str, str]
) -> dict[str, float | None]:
    """Return the exact AUC for each ``name: SQL`` score expression, ignoring null scores."""
    auc_by_model = {
        row.model: row.auc
        for row in roc_auc(unpivot_scores(df, score_exprs), ["model"]).collect()
    }
    return {name: auc_by_model.get(name) for name in score_exprs}


def approx_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts and estimate AUC to within 0.002 using a quantile sketch per class.

    Each class is approximated by evenly spaced quantiles. Unlike fixed-width bins, these stay
    accurate when scores are concentrated in a narrow range.
    """
    quantiles = ", ".join(f"{(i + 0.5) / _AUC_POINTS}D" for i in range(_AUC_POINTS))
    sketches = {
        name: f"percentile_approx(if(label = {label}, double(score), NULL), array({quantiles}), 5000)"
        for name, label in (("high", 1), ("low", 0))
    }
    pairwise_sign_sum = "aggregate(high, 0D, (total, p) -> aggregate(low, total, (sum, n) -> sum + sign(p - n)))"
    summary = scored.groupBy(*by).agg(*named_exprs(**_CLASS_SIZES, **sketches))
    return extend(
        summary, auc=f"0.5D + {pairwise_sign_sum} / {2 * _AUC_POINTS**2}"
    ).drop(*sketches)


def precision_recall(
    scored: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, and precision and recall for the positive class."""
    confusion_cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    count_exprs = {
        name: f"count_if({classify('score', threshold)} = {predicted} AND label = {label})"
        for name, (predicted, label) in confusion_cells.items()
    }
    return extend(
        scored.groupBy(*by).agg(*named_exprs(**count_exprs)),
        precision_rate=ratio("tp", "tp + fp"),
        recall_rate=ratio("tp", "tp + fn"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC and precision-recall curve point per distinct five-decimal score."""
    counts = scored.groupBy(*by, "score").agg(*named_exprs(**_CLASS_SIZES))
    points = with_running_aggregates(
        counts,
        {"tp": ("sum", "positives"), "fp": ("sum", "negatives")},
        order="score DESC",
        block=f"-{FIVE_PLACE_BLOCKS}",
        by=by,
    )
    class_totals = counts.groupBy(*by).agg(
        *named_exprs(all_positives="sum(positives)", all_negatives="sum(negatives)")
    )
    return points.join(class_totals, list(by), "left").select(
        *by,
        *named_exprs(
            threshold="score",
            tp="tp",
            fp="fp",
            tpr=ratio_or_null("tp", "all_positives"),
            fpr=ratio_or_null("fp", "all_negatives"),
            precision_rate="tp / (tp + fp)",
        ),
    )


def calibration(scored: DataFrame, by: Sequence[str], num_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed purchase rate in equal-width score bins."""
    score_bin = f"int(least(greatest(floor(score * {num_bins}), 0), {num_bins - 1}))"
    return scored.groupBy(*by, *named_exprs(score_bin=score_bin)).agg(
        *named_exprs(
            sessions="count(*)",
            buyers="sum(label)",
            mean_score="avg(double(score))",
            purchase_rate="avg(label)",
            brier="avg(pow(score - label, 2))",
        )
    )


def ks_distance(weighted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``gap``, the maximum absolute running sum of ``weight`` ordered by distinct ``value``.

    With one sample's relative frequencies as positive weights and the other's as negative, this
    is the two-sample Kolmogorov-Smirnov distance. Each range block is reduced to its total and
    the minimum and maximum of its running sum, which is enough to merge the blocks.
    """
    keys = [*by, "block"]
    running_sums = extend(
        with_range_blocks(weighted, [*by, "value"]),
        level=f"sum(weight) {over(keys, 'value', INCLUSIVE_FRAME)}",
    )
    block_stats = running_sums.groupBy(*keys).agg(
        *named_exprs(weight="sum(weight)", low="min(level)", high="max(level)")
    )
    with_offsets = extend(
        block_stats,
        start=f"coalesce(sum(weight) {over(by, 'block', EXCLUSIVE_FRAME)}, 0)",
    )
    return with_offsets.groupBy(*by).agg(
        *named_exprs(gap="max(greatest(abs(start + low), abs(start + high)))")
    )


def flag_anomalies(
    scored: DataFrame, quantile: Fraction = ANOMALY_SHARE
) -> tuple[DataFrame, float]:
    """Add ``is_anomaly``, true where ``anomaly_score`` is strictly below the given exact quantile.

    Also returns the fraction of rows flagged. ``scored`` is scanned multiple times.
    """
    percentile = exact_percentile(scored, "anomaly_score", quantile)
    if percentile is None:
        return extend(scored, is_anomaly="false"), 0.0
    return (
        extend(scored, is_anomaly=f"anomaly_score < {literal(percentile.limit)}"),
        percentile.below / percentile.size,
    )
