from fractions import Fraction

import numpy as np
import pytest

from clickloom.operators import ordering
from clickloom.operators.ordering import Rank
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "values",
    [
        "sin(id) * 1e6",
        "if(id % 3 = 0, 5L, xxhash64(id) % 1000)",
        "if(id % 10 = 0, NULL, CAST(cos(id) AS decimal(6,5)))",
        f"{2**62} + 1 + id % 400",
    ],
    ids=[
        "doubles",
        "a third tied",
        "decimals with nulls",
        "closer than doubles can tell",
    ],
)
def test_values_at_ranks_are_exact_above_single_task_sort_limit(spark, values):
    df = spark.range(0, 3 * ordering.MAX_SORT_VALUES, 1, 8).selectExpr(f"{values} AS x")
    sorted_values = sorted(df.dropna().toArrow()["x"].to_pylist())
    ranks = (1, len(sorted_values) // 20, len(sorted_values) // 2, len(sorted_values))
    actual = ordering.values_at_ranks(
        df, [Rank("x", rank, len(sorted_values)) for rank in ranks]
    )
    expected = [sorted_values[rank - 1] for rank in ranks]
    assert actual == [
        (value, sorted_values.index(value), sorted_values.count(value))
        for value in expected
    ]


@pytest.mark.parametrize("size", [1, 21, 50])
def test_exact_percentile_interpolates_and_counts_values_strictly_below(spark, size):
    values = np.arange(size) ** 2 // 3
    percentile = ordering.exact_percentile(
        spark.range(size).selectExpr("id * id div 3 AS x"), "x", Fraction(1, 20)
    )
    assert percentile.value == pytest.approx(np.percentile(values, 5))
    assert (
        percentile.below
        == (values < percentile.value).sum()
        == (values < percentile.limit).sum()
    )


@pytest.mark.parametrize("size", [0, 3, 103])
def test_ntiles_match_window_function(spark, size):
    df = spark.range(size).selectExpr("id * 37 % 211 AS key", "id % 3 AS x")
    ntiles_df = ordering.with_ntiles(df, {"up": "x", "down": "-x"}, 5, "key")
    assert collect_sorted_rows(ntiles_df) == collect_sorted_rows(
        df, "*", "ntile(5) OVER (ORDER BY x, key)", "ntile(5) OVER (ORDER BY -x, key)"
    )


@pytest.mark.parametrize("frame", [ordering.INCLUSIVE_FRAME, ordering.EXCLUSIVE_FRAME])
def test_running_aggregates_match_window_functions(spark, frame):
    df = spark.range(200).selectExpr(
        "id", "nullif(id % 3, 0) AS g", "if(id % 50 < 20, NULL, id * 7 % 31) AS x"
    )
    aggregates = {"total": ("sum", "x"), "peak": ("max", "x")}
    running_df = ordering.with_running_aggregates(
        df, aggregates, order="id", block="id div 16", by=["g"], frame=frame
    )
    window = ordering.over(["g"], "id", frame)
    assert collect_sorted_rows(running_df) == collect_sorted_rows(
        df, "*", f"sum(x) {window}", f"max(x) {window}"
    )


def test_sequential_ids_have_no_gaps(spark):
    assert sorted(
        row.serial
        for row in ordering.with_sequential_id(spark.range(500), "id").collect()
    ) == list(range(1, 501))


def test_first_rows_handles_duplicates_at_limit_boundary(spark):
    df = spark.range(5_000).selectExpr("(4999 - id) div 3 AS place")
    assert collect_sorted_rows(ordering.first_rows(df, "place", 7)) == [
        (n + 1, n // 3) for n in range(7)
    ]
