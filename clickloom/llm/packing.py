"""Best-fit bin packing of pieces into training sequences, using hierarchical residual packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing.
Nearly full bins are final. Underfull bins become the items of the next round, which combines the
residuals of many groups, until they all fit in one group. Each round shuffles only item ids and sizes;
final placements are resolved and joined back to the pieces once, at the end.
"""

import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.llm.corpus import group_round_robin, materialize_step, with_fields

# Placement of an item (a piece or an underfull bin from the previous round): its bin, offset and whether the bin is final.
_PLACES = "item long, size long, bin long, offset long, final boolean"
# Maximum unused fraction at which a bin counts as full, per round. Best fit leaves at most one bin per
# group half empty, so the last value guarantees termination even when no two residual items fit together.
_SLACK = (1 / 1024, 1 / 256, 1 / 64, 1 / 16, 1 / 4, 1 / 2)


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin and offset."""
    free_spaces = []
    bins_by_free_space = {}
    placements = []
    n_bins = 0
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index == len(free_spaces):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index], bins_by_free_space[free_space]
        placements.append((bin_id, capacity - free_space))
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _pack_round(
    items: DataFrame, capacity: int, groups: int, slack: int, first_group: int
) -> DataFrame:
    """Pack each group's items and return ``_PLACES`` rows. A bin id encodes the group and the bin's index in it."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("size", "descending"), ("draw", "ascending"), ("item", "ascending")]
        )
        sizes = group["size"].to_numpy()
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        return pa.table(
            {
                "item": group["item"],
                "size": sizes,
                "bin": ((first_group + group["group"][0].as_py()) << 32) + bins,
                "offset": offsets,
                "final": (np.bincount(bins, sizes) >= capacity - slack)[bins],
            }
        )

    with_group = extend(
        items,
        draw="xxhash64(item)",
        group=f"CAST(pmod(xxhash64(item), {groups}) AS int)",
    )
    return materialize_step(
        group_round_robin(with_group, "group", groups).applyInArrow(pack_group, _PLACES)
    )


def _resolve_placements(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Remap the items in a round's underfull bins to the sequences and offsets assigned by later rounds."""
    bin_mapping = later.selectExpr("item AS bin", "bin AS sequence", "offset AS shift")
    remapped = earlier.where("NOT final").join(bin_mapping, "bin")
    remapped = extend(
        remapped, bin="sequence", offset="offset + shift", final="true"
    ).select(*earlier.columns)
    return earlier.where("final").union(remapped)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 100_000
) -> DataFrame:
    """Pack rows by ``length`` contiguously into sequences of ``capacity``, adding ``sequence_id`` and ``offset``.

    Every row, including duplicates, is placed exactly once and keeps its other columns; the two new columns
    overwrite any of the same name. A length that is null, below 1 or above the capacity raises ``ValueError``,
    and an empty input returns no rows. Each task packs about ``group_pieces`` items. The placement of
    equal-length pieces depends on input row order.
    """
    keyed = materialize_step(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
        )
    )
    items = keyed.selectExpr("item", "CAST(row.length AS long) AS size")
    n_items, n_valid = items.selectExpr(
        "count(*)", f"count_if(size BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_items or group_pieces < 2:
        raise ValueError(
            f"every piece needs a length from 1 to {capacity}, and a group room for two pieces"
        )

    rounds, first_group = [], 0
    while n_items or not rounds:
        n_groups = max(math.ceil(n_items / group_pieces), 1)
        slack = (
            capacity
            if n_groups == 1
            else math.ceil(capacity * _SLACK[min(len(rounds), len(_SLACK) - 1)])
        )
        rounds.append(_pack_round(items, capacity, n_groups, slack, first_group))
        items = (
            rounds[-1]
            .where("NOT final")
            .groupBy(*named_exprs(item="bin"))
            .agg(*named_exprs(size="sum(size)"))
        )
        n_items = items.count() if n_groups > 1 else 0
        first_group = first_group + n_groups

    placements = reduce(_resolve_placements, reversed(rounds)).select(
        "item", "bin", "offset"
    )
    placement_struct = F.expr("(bin AS sequence_id, offset)")
    return with_fields(
        keyed.join(placements, "item"),
        placement_struct,
        "sequence_id long, offset long",
        base="row",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``length``, ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the piece boundaries, where attention masks and position ids reset.
    """
    sequence_aggs = named_exprs(
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        length="sum(length)",
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(*sequence_aggs)
    return sequences.selectExpr(
        "sequence_id",
        "length",
        ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
