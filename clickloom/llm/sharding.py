"""Sharding by hierarchical weighted rendezvous hashing, using only DataFrame functions.

Each row is routed from the root to a region, a rack and a shard. At each level, every child is scored
with an exponential variate derived from a hash of the key and the child's path, divided by its weight.
The lowest score is selected, so children receive rows in proportion to their weights. Sibling scores are
independent, so changing a weight only moves rows into or out of the subtrees on the path to that node.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.corpus import num_partitions_for

# Slots are numbered within sub-partitions (lanes) of about this many rows, so no task sorts a whole shard.
LANE_ROWS = 1_000_000
# Limits the broadcast table of lane offsets to this many rows plus one per shard.
MAX_LANES = 1 << 18


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


_LEVELS = Shard._fields[:3]


@dataclass(frozen=True)
class ShardTree:
    """Weighted shard topology. The weight of a rack or region is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if not self.shards or len({shard.shard for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError("a tree needs one or more shards with different numbers")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError("weights must be positive and finite")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build an equally weighted tree with ``racks`` per region and ``shards`` per rack, numbered from 0."""
        shard_ids = range(regions * racks * shards)
        return cls(
            tuple(
                Shard(
                    shard_id // (racks * shards), shard_id // shards % racks, shard_id
                )
                for shard_id in shard_ids
            )
        )

    def grown(
        self, region: int | None = None, rack: int = 0, weight: float = 1.0
    ) -> "ShardTree":
        """Return a copy of the tree with one more shard, placed in a new region by default.

        A new region leaves all other weights unchanged, so rows move only to the new shard. Using an existing
        region increases the region and rack weights, so rows also move to their other shards.
        """
        if region is None:
            region = max(shard.region for shard in self.shards) + 1
        return ShardTree(
            (
                *self.shards,
                Shard(
                    region, rack, max(shard.shard for shard in self.shards) + 1, weight
                ),
            )
        )

    def shard_of(self, key: str) -> Column:
        """Return the shard id for the SQL expression ``key``. Null is hashed like any other key."""
        return F.expr(_shard_selection_expr(f"xxhash64({key})", sorted(self.shards), 0))

    def place_of(self, shard: Column, level: str) -> Column:
        """Look up the ``region`` or ``rack`` of a shard."""
        return F.expr(
            f"map({', '.join(f'{leaf.shard}, {getattr(leaf, level)}' for leaf in self.shards)})"
        )[shard]


def _shard_selection_expr(seed: str, shards: Sequence[Shard], level: int) -> str:
    """Build SQL that selects a node's lowest-scoring child and evaluates only that child's subtree."""
    if level == len(_LEVELS):
        return str(shards[0].shard)
    children = [
        (path, list(child_shards))
        for path, child_shards in groupby(shards, lambda shard: shard[: level + 1])
    ]
    if len(children) == 1:
        return _shard_selection_expr(seed, shards, level + 1)
    score_exprs, branches = [], []
    for child_index, (path, child_shards) in enumerate(children):
        uniform = f"(shiftrightunsigned(xxhash64({seed}, {', '.join(map(str, path))}), 11) + 1) / {2.0**53:.1f}D"
        score_exprs.append(
            f"(-ln({uniform}) / {math.fsum(shard.weight for shard in child_shards)!r}D AS draw, {child_index} AS child)"
        )
        branches.append(_shard_selection_expr(seed, child_shards, level + 1))
    return f"CAST(elt(least({', '.join(score_exprs)}).child + 1, {', '.join(f'string({sql})' for sql in branches)}) AS int)"


def assign_shards(
    rows: DataFrame, tree: ShardTree, key: str = "doc_id", order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    The shard depends only on the ``key`` column and the tree. Slots are ordered by a hash of ``key`` and
    ``order_by``, giving a pseudorandom order independent of partitioning. Add columns to ``order_by`` to avoid
    skew from hot keys. No rows are dropped: null keys share a shard, and tied rows get adjacent slots.
    Existing columns with these four names are replaced, and empty input gives empty output.
    """
    shard = tree.shard_of(f"`{key}`").alias("shard")
    sort_hash = F.xxhash64(key, *order_by).alias("draw")
    total_lanes = min(
        num_partitions_for(rows.sparkSession, rows.count(), LANE_ROWS) * 4, MAX_LANES
    )
    lane = F.pmod("draw", F.lit(math.ceil(total_lanes / len(tree.shards))))
    assigned_df = rows.select(F.struct("*").alias("row"), shard, sort_hash).withColumn(
        "lane", lane
    )

    offset_window = Window.partitionBy("shard").orderBy("lane")
    lane_counts_df = assigned_df.groupBy("shard", "lane").count()
    offsets_df = lane_counts_df.select(
        "shard",
        "lane",
        (F.sum("count").over(offset_window) - F.col("count")).alias("offset"),
    )
    lane_window = Window.partitionBy("shard", "lane").orderBy(
        "draw", *(F.col("row")[name] for name in (key, *order_by))
    )
    numbered_df = assigned_df.withColumn(
        "place", F.row_number().over(lane_window)
    ).join(F.broadcast(offsets_df), ["shard", "lane"])

    shard_cols = {level: tree.place_of(F.col("shard"), level) for level in _LEVELS[:2]}
    shard_cols |= {"shard": F.col("shard"), "slot": F.expr("offset + place - 1")}
    row = F.col("row")
    for name, value in shard_cols.items():
        row = row.withField(name, value)
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by ``region=/rack=/shard=``."""
    sharded_df.sortWithinPartitions(*_LEVELS, "slot").write.partitionBy(
        *_LEVELS
    ).parquet(output_path)
