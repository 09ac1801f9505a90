"""Exact, reproducible splits, class balancing and cross-validation folds.

``randomSplit`` and ``sampleBy`` give approximate sizes that change with the partitioning.
This module orders the rows of each label by a seeded hash of their key, and defines each
sample as a contiguous range of that order. Only the boundary rows are collected, so assigning
rows is a comparison that needs no shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.operators.ordering import over
from clickloom.session import SEED

LABELS = (0, 1)
TEST_SHARE = Fraction(1, 5)
VALIDATION_SHARE = Fraction(15, 100)

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def rounded_sample_size(fraction: Fraction, row_count: int) -> int:
    return math.floor(fraction * row_count + Fraction(1, 2))


def hash_sample_predicate(rate: float, *hash_exprs: str) -> str:
    """Build a SQL predicate that deterministically samples about ``rate`` of the distinct inputs."""
    return (
        "true"
        if rate >= 1
        else f"shiftrightunsigned(xxhash64({', '.join(hash_exprs)}), 1) < {int(rate * 2**63)}L"
    )


class RandomOrder:
    """A pseudo-random ordering of each label's rows, determined by their unique key and a seed."""

    def __init__(self, rows: DataFrame, key: str, label: str, seed: int = SEED):
        self._key, self._label = key, label
        self._draw = f"xxhash64({seed}L, {key})"
        # Use about sqrt(row count) buckets so that both the collected counts and each bucket stay small.
        bucket_expr = f"shiftright({self._draw}, {63 - rows.count().bit_length() // 2})"
        self._rows = rows.select(
            *named_exprs(label=label, bucket=bucket_expr, draw=self._draw, key=key)
        )
        bucket_counts = sorted(self._rows.groupBy("label", "bucket").count().collect())
        self._buckets = {
            value: [row[1:] for row in bucket_counts if row[0] == value]
            for value in LABELS
        }
        self.sizes = {
            value: sum(size for _, size in self._buckets[value]) for value in LABELS
        }

    def _address(self, label: int, rank: int) -> tuple[int, int, int]:
        """Convert a 1-based rank within a label to (label, hash bucket, rank within the bucket)."""
        for bucket, size in self._buckets[label]:
            if rank <= size:
                return label, bucket, rank
            rank -= size
        raise ValueError(f"label {label} has too few rows")

    def among_first(self, *quotas: Mapping[int, int]) -> list[Column]:
        """Return one predicate per quota, matching the first ``quota[label]`` rows of each label."""
        boundaries = [
            [self._address(*item) for item in quota.items() if item[1]]
            for quota in quotas
        ]
        boundary_rows = self._rows_at(
            {address for addresses in boundaries for address in addresses}
        )
        sort_key = F.expr(f"struct({self._draw} AS draw, {self._key} AS key)")
        conditions = []
        for addresses in boundaries:
            condition = F.lit(False)
            for row in map(boundary_rows.get, addresses):
                upper_bound = F.struct(
                    F.expr(f"{row.draw}L AS draw"), F.lit(row.key).alias("key")
                )
                condition |= F.expr(f"{self._label} = {row.label}") & (
                    sort_key <= upper_bound
                )
            conditions.append(condition)
        return conditions

    def _rows_at(self, addresses: set[tuple[int, int, int]]) -> dict:
        if not addresses:
            return {}
        buckets = ", ".join(str(bucket) for _, bucket, _ in sorted(addresses))
        predicate = " OR ".join(
            "label = {} AND bucket = {} AND place = {}".format(*addr)
            for addr in sorted(addresses)
        )
        rank_expr = f"row_number() {over(['label', 'bucket'], 'draw, key')}"
        matched_df = extend(
            self._rows.where(f"bucket IN ({buckets})"), place=rank_expr
        ).where(predicate)
        return {(row.label, row.bucket, row.place): row for row in matched_df.collect()}


@dataclass(frozen=True)
class Holdout:
    """Rows assigned to a train/test split, with the row count per label in each split.

    ``split`` is 'train' or 'test'. Within each split, ``balanced`` flags all minority-class
    rows and an equal number of majority-class rows. ``held_back`` flags the subset of the
    balanced training rows used as the validation set for early stopping.
    """

    rows: DataFrame
    train: Mapping[int, int]
    test: Mapping[int, int]


def stratified_holdout(
    rows: DataFrame,
    key: str,
    label: str = "label",
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> Holdout:
    """Hold out exactly ``test_share`` of each label. ``rows`` is scanned several times."""
    order = RandomOrder(rows, key, label, seed)
    test_sizes = {
        value: rounded_sample_size(test_share, size)
        for value, size in order.sizes.items()
    }
    train_sizes = {
        value: size - test_sizes[value] for value, size in order.sizes.items()
    }
    minority_size = min(train_sizes.values())
    in_test, in_balanced_test, within_train_cutoff, within_validation_cutoff = (
        order.among_first(
            test_sizes,
            dict.fromkeys(LABELS, min(test_sizes.values())),
            {value: test_sizes[value] + minority_size for value in LABELS},
            {
                value: test_sizes[value]
                + rounded_sample_size(VALIDATION_SHARE, minority_size)
                for value in LABELS
            },
        )
    )
    split_columns = {
        "split": F.when(in_test, "test").otherwise("train"),
        "balanced": F.when(in_test, in_balanced_test).otherwise(within_train_cutoff),
        "held_back": ~in_test & within_validation_cutoff,
    }
    return Holdout(rows.withColumns(split_columns), train_sizes, test_sizes)


def with_folds(
    rows: DataFrame, key: str, num_folds: int, label: str = "label", seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each label, fold sizes differ by at most one."""
    order = RandomOrder(rows, key, label, seed)
    boundaries = (
        {value: size * fold // num_folds for value, size in order.sizes.items()}
        for fold in range(1, num_folds)
    )
    past_boundary_flags = (
        (~within_boundary).cast("int")
        for within_boundary in order.among_first(*boundaries)
    )
    return rows.withColumn("fold", sum(past_boundary_flags, F.lit(1)))


def class_weights(rows: DataFrame, test_share: Fraction = TEST_SHARE) -> DataFrame:
    """Compute class weights that give both labels equal total weight in the training split."""
    sizes_df = rows.agg(
        *named_exprs(size_0="count_if(label = 0)", size_1="count_if(label = 1)")
    )
    test_size_sql = f"({2 * test_share.numerator} * {{}} + {test_share.denominator}) div {2 * test_share.denominator}"
    train_size_exprs = {
        f"train_{value}": f"size_{value} - {test_size_sql.format(f'size_{value}')}"
        for value in LABELS
    }
    weights_df = extend(sizes_df, **train_size_exprs).selectExpr(
        """stack(2, 0, size_0, train_0, 1D, 1, size_1, train_1, train_0 / greatest(train_1, 1))
           AS (label, sessions, train_sessions, weight)"""
    )
    return extend(weights_df, total_weight="weight * train_sessions")
