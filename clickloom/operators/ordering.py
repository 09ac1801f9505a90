"""Ranks, running totals and order statistics that avoid a single-partition sort."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickloom.functions import extend, named_exprs
from clickloom.functions.numbers import only_if
from clickloom.session import SEED

Number = int | float | Decimal

# A rank search switches to sorting once at most this many candidate values remain.
MAX_SORT_VALUES = 100_000
_SKETCH_SAMPLE_SIZE = 4_000_000
_SKETCH_ACCURACY = 2_000
_SERIAL_BLOCKS = 8_192

# SQL templates that merge two partial results of a running aggregate; either may be null.
_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "hll_union_agg": "coalesce(hll_union({0}, {1}), {0}, {1})",
}

INCLUSIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
EXCLUSIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(partition_by: Sequence[str], order: str, frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {order} {frame})"


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into similarly sized blocks and add the partition id as ``block``."""
    return extend(df.repartitionByRange(*order), block="spark_partition_id()")


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, tuple[str, str]],
    *,
    order: str,
    block: str,
    by: Sequence[str] = (),
    frame: str = INCLUSIVE_FRAME,
) -> DataFrame:
    """Add running aggregates, given as ``output: (function, column)``, ordered by ``order``.

    ``block`` must be non-decreasing in ``order``. Each block is its own window partition; a
    second window over the per-block totals supplies the aggregate of all preceding blocks.
    """
    # A struct join key matches even where ``by`` is null, so the join can reuse the window's shuffle.
    with_blocks = extend(df, block=f"struct({', '.join([*by, f'{block} AS place'])})")
    agg_exprs = {
        name: f"{function}({column})" for name, (function, column) in aggregates.items()
    }
    group_keys = [f"block.{column}" for column in by]
    carry_exprs = {}
    merge_exprs = {}
    for name, (function, _) in aggregates.items():
        running_expr = (
            f"{function}({name}) {over(group_keys, 'block.place', INCLUSIVE_FRAME)}"
        )
        carry_exprs[f"carried_{name}"] = (
            f"lag({running_expr}) {over(group_keys, 'block.place')}"
        )
        merge_exprs[name] = _COMBINE[function].format(name, f"carried_{name}")
    preceding_totals = (
        with_blocks.groupBy("block")
        .agg(*named_exprs(**agg_exprs))
        .select("block", *named_exprs(**carry_exprs))
    )
    within_block = extend(
        with_blocks,
        **{
            name: f"{expr} {over(['block'], order, frame)}"
            for name, expr in agg_exprs.items()
        },
    )
    return extend(within_block.join(preceding_totals, "block"), **merge_exprs).drop(
        "block", *carry_exprs
    )


def with_sequential_id(df: DataFrame, key: str) -> DataFrame:
    """Add ``serial``, a deterministic, gapless id starting at 1. ``key`` must be unique."""
    block = f"pmod(xxhash64({key}), {_SERIAL_BLOCKS})"
    return with_running_aggregates(df, {"serial": ("sum", "1")}, order=key, block=block)


def literal(value: Number) -> str:
    """Format a number as a SQL literal, preserving its exact value and type."""
    if isinstance(value, float):
        return f"double('{value}')"
    return f"{value:f}BD" if isinstance(value, Decimal) else f"{value}L"


class Rank(NamedTuple):
    """A 1-based position, ``place``, among the ``size`` non-null values of a SQL expression."""

    values: str
    place: int
    size: int


class RankedValue(NamedTuple):
    """The value at a rank, with the counts of smaller and equal values."""

    value: Number
    below: int
    ties: int


@dataclass
class _RankSearch:
    """State of a rank search: the candidate range and the number of smaller values excluded."""

    rank: Rank
    remaining: int
    bounds: str = "true"
    skipped: int = 0
    found: RankedValue | None = None

    @property
    def values(self) -> str:
        return only_if(self.bounds, self.rank.values)

    @property
    def place(self) -> int:
        return self.rank.place - self.skipped

    def bracket_sql(self) -> str:
        quantile = self.place / self.remaining
        margin = 3 / _SKETCH_ACCURACY
        quantiles = f"array({max(quantile - margin, 0)}D, {min(quantile + margin, 1)}D)"
        sample = only_if(f"draw < {_SKETCH_SAMPLE_SIZE / self.remaining}D", self.values)
        return f"percentile_approx({sample}, {quantiles}, {_SKETCH_ACCURACY})"

    def counts_sql(self, bracket: Sequence[Number]) -> str:
        predicates = (
            f"{self.values} {op} {literal(endpoint)}"
            for endpoint in bracket
            for op in ("<", "<=")
        )
        return (
            f"array({', '.join(f'count_if({predicate})' for predicate in predicates)})"
        )

    def narrow(self, bracket: Sequence[Number], counts: Sequence[int]) -> None:
        """Narrow the candidate range at each bracket endpoint, or finish if the rank falls on one."""
        start, stop = 0, self.remaining
        for endpoint, below, at_or_below in zip(
            bracket, counts[::2], counts[1::2], strict=True
        ):
            if self.place <= below:
                self.bounds += f" AND {self.rank.values} < {literal(endpoint)}"
                stop = min(stop, below)
            elif self.place > at_or_below:
                self.bounds += f" AND {self.rank.values} > {literal(endpoint)}"
                start = at_or_below
            else:
                self.found = RankedValue(
                    endpoint, self.skipped + below, at_or_below - below
                )
                return
        self.skipped, self.remaining = self.skipped + start, stop - start


def _compute_aggregates(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    return df.agg(*named_exprs(**{f"a{i}": expr for i, expr in enumerate(agg_exprs)}))


def values_at_ranks(df: DataFrame, ranks: Sequence[Rank]) -> list[RankedValue]:
    """Compute exact order statistics using repeated scans instead of a global sort.

    A quantile sketch of a sample brackets each rank, and exact counts locate the endpoints. Each
    iteration keeps about 1 in 300 candidates, until few enough remain to sort.
    All ranks share the same scans; ``df`` should be cheap to rescan.
    """
    searches = [_RankSearch(rank, rank.size) for rank in ranks]
    stalled = False
    while active := [
        s for s in searches if not s.found and s.remaining > MAX_SORT_VALUES
    ]:
        previous_sizes = [search.remaining for search in active]
        brackets = _midpoints(df, active) if stalled else _sketched_brackets(df, active)
        counts = _compute_aggregates(
            df, list(map(_RankSearch.counts_sql, active, brackets))
        ).first()
        for search, bracket, endpoint_counts in zip(
            active, brackets, counts, strict=True
        ):
            search.narrow(bracket, endpoint_counts)
        stalled = all(
            not s.found and s.remaining == size
            for s, size in zip(active, previous_sizes, strict=True)
        )
    if unresolved := [search for search in searches if not search.found]:
        _resolve_searches(df, unresolved)
    return [search.found for search in searches]


def _sketched_brackets(
    df: DataFrame, searches: Sequence[_RankSearch]
) -> Sequence[list[Number]]:
    return _compute_aggregates(
        extend(df, draw=f"rand({SEED})"), [search.bracket_sql() for search in searches]
    ).first()


def _midpoints(df: DataFrame, searches: Sequence[_RankSearch]) -> list[list[Number]]:
    """Return bisection brackets for values too close for the double-precision sketch to distinguish."""
    value_ranges = _compute_aggregates(
        df, [f"array(min({s.values}), max({s.values}))" for s in searches]
    ).first()
    return [[low, low + (high - low) // 2] for low, high in value_ranges]


def _resolve_searches(df: DataFrame, searches: Sequence[_RankSearch]) -> None:
    sorted_candidates = _compute_aggregates(
        df, [f"sort_array(collect_list({s.values}))" for s in searches]
    )
    result_exprs = []
    for column, search in zip(sorted_candidates.columns, searches, strict=True):
        value = f"element_at({column}, {search.place})"
        ties = f"size({column}) - size(array_remove({column}, {value}))"
        result_exprs.append(
            f"struct({value}, array_position({column}, {value}) - 1, {ties})"
        )
    for search, (value, below, ties) in zip(
        searches, sorted_candidates.selectExpr(*result_exprs).first(), strict=True
    ):
        search.found = RankedValue(value, search.skipped + below, ties)


class Percentile(NamedTuple):
    """An interpolated percentile. Values under it are exactly those under ``limit``; ``below`` is their count."""

    value: float
    limit: Number
    below: int
    size: int


def exact_percentile(
    df: DataFrame, column: str, quantile: Fraction
) -> Percentile | None:
    """Return the linearly interpolated percentile of a column's non-null values, or None if there are none."""
    non_null_count = df.where(f"{column} IS NOT NULL").count()
    if not non_null_count:
        return None
    position = quantile * (non_null_count - 1)
    adjacent_ranks = (math.floor(position) + 1, math.ceil(position) + 1)
    low, high = values_at_ranks(
        df, [Rank(column, rank, non_null_count) for rank in adjacent_ranks]
    )
    value = Fraction(low.value) + (position % 1) * (
        Fraction(high.value) - Fraction(low.value)
    )
    return Percentile(float(value), high.value, high.below, non_null_count)


def lower_medians(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Return each column's lower median, or zeros if ``df`` is empty. Columns must not contain nulls."""
    row_count = df.count()
    if not row_count:
        return [0.0] * len(columns)
    ranks = [Rank(column, (row_count + 1) // 2, row_count) for column in columns]
    return [float(median.value) for median in values_at_ranks(df, ranks)]


def with_ntiles(
    df: DataFrame, order_exprs: Mapping[str, str], num_tiles: int, key: str
) -> DataFrame:
    """Add ``ntile(num_tiles)`` for each ``output: order`` pair, breaking ties by the numeric ``key``.

    Only the last (value, key) pair of each tile is looked up. Rows are assigned to tiles by
    comparison with these boundaries, avoiding a sort or a shuffle.
    """
    row_count = df.count()
    base_size, remainder = divmod(row_count, num_tiles)
    tile_ends = [
        tile * base_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    boundary_ranks = [
        (name, Rank(order, end, row_count))
        for name, order in order_exprs.items()
        for end in tile_ends
        if end < row_count
    ]
    boundaries = values_at_ranks(df, [rank for _, rank in boundary_ranks])
    tiebreak_ranks = [
        Rank(
            only_if(f"{rank.values} = {literal(boundary.value)}", key),
            rank.place - boundary.below,
            boundary.ties,
        )
        for (_, rank), boundary in zip(boundary_ranks, boundaries, strict=True)
    ]
    tile_exprs = dict.fromkeys(order_exprs, "1")
    for (name, rank), boundary, last_key in zip(
        boundary_ranks, boundaries, values_at_ranks(df, tiebreak_ranks), strict=True
    ):
        order, value = rank.values, literal(boundary.value)
        tile_exprs[
            name
        ] += f" + int({order} > {value} OR {order} = {value} AND {key} > {literal(last_key.value)})"
    return extend(df, **tile_exprs)


def first_rows(df: DataFrame, order: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by a non-null numeric column, numbered in ``row_no``.

    A plain top-k sends ``limit`` rows from every partition to one task. To avoid this on large
    tables, the cutoff value is computed first and used to filter the scan.
    """
    row_count = df.count()
    if 0 < 100 * limit < row_count:
        (cutoff,) = values_at_ranks(df, [Rank(order, limit, row_count)])
        df = df.where(f"{order} <= {literal(cutoff.value)}")
    top_k = df.orderBy(order).limit(limit)
    return top_k.selectExpr(f"bigint(row_number() {over([], order)}) AS row_no", "*")
