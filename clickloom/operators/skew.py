"""Hot key detection and skew-resistant joins.

A crawler's session or one huge export can account for a third of all rows. Hot keys are detected
from a small sample. The sample only affects how work is partitioned; results never depend on it.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.session import SEED
from clickloom.sources.storage import Location, materialize, scratch_folder

# The hot key threshold is about 5,000 rows. A key with 25,000 rows is missed with probability 10^-12.
SAMPLE_RATE = 0.002
HOT_SAMPLED_ROWS = 10

_SLOTS = 1 << 16
_SALTED_KEYS_PER_TASK = 8
_SALTS = 1_024

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 << 20
# Bitmap size in 64-bit words, giving a false positive rate of about 3% per million keys.
_BITMAP_WORDS = 1 << 19


def skew_sample(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return rows.sample(fraction=SAMPLE_RATE, seed=SEED)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _hot_key_hashes(sample_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = sample_df.groupBy(*named_exprs(fingerprint=_key_hash(keys))).count()
    return counts_df.where(f"count >= {HOT_SAMPLED_ROWS}")


class HotKeys(NamedTuple):
    """A SQL predicate matching every hot key, and the number of normal-sized buckets the hottest needs."""

    condition: str
    parts: int


def find_hot_keys(sample_df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from a :func:`skew_sample`, returning None if there are none.

    Keys are hashed into a fixed number of slots and whole slots are flagged. This bounds the
    size of the predicate regardless of the number of hot keys, at the cost of a few false
    positives.
    """
    agg_exprs = named_exprs(
        slots=f"sort_array(collect_set(pmod(fingerprint, {_SLOTS})))", most="max(count)"
    )
    hot_slots, max_count = _hot_key_hashes(sample_df, keys).agg(*agg_exprs).first()
    if not hot_slots:
        return None
    slot_literals = ", ".join(f"{slot}L" for slot in hot_slots)
    return HotKeys(
        f"pmod({_key_hash(keys)}, {_SLOTS}) IN ({slot_literals})",
        math.ceil(max_count / HOT_SAMPLED_ROWS),
    )


def salted_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a table with one row per key, salting the hottest keys to spread them across tasks.

    Only the lookup rows for those keys are replicated. Up to eight keys per shuffle partition are salted, so
    any unsalted key accounts for under an eighth of one task's share of the rows.
    """
    max_salted_keys = _SALTED_KEYS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        _hot_key_hashes(skew_sample(rows), keys)
        .orderBy(F.desc("count"))
        .take(max_salted_keys)
    )
    if not hot_keys:
        return rows.join(lookup, list(keys), "left")
    is_hot = (
        f"{_key_hash(keys)} IN ({', '.join(f'{row.fingerprint}L' for row in hot_keys)})"
    )
    salted_df = extend(rows, salt=f"if({is_hot}, spark_partition_id() % {_SALTS}, 0)")
    replicated_df = extend(
        lookup, salt=f"explode(sequence(0, if({is_hot}, {_SALTS - 1}, 0)))"
    )
    return salted_df.join(replicated_df, [*keys, "salt"], "left").drop("salt")


def dedupe_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Call this before a streaming ``dropDuplicates``, which has no map-side step and would
    otherwise shuffle every copy of a hot row to one task.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(dedupe_batches, rows.schema)


class LookupTable:
    """A table with one row per join key, materialized once and measured to choose a join strategy."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        scratch_dir = scratch_folder(spark, "lookup")
        observation = Observation()
        self.keys = list(keys)
        self.rows = materialize(
            rows.observe(observation, *named_exprs(rows="count(*)")), scratch_dir
        )
        self.is_small = (
            observation.get["rows"] <= BROADCAST_ROWS
            and Location(spark, scratch_dir).stored_bytes() <= BROADCAST_BYTES
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows to reduce the shuffle in :meth:`attach`, keeping all matches and some false positives.

        Uses a bounded-size broadcast bitmap of key hashes. The join keys must have the same types on both sides.
        """
        if self.is_small:
            return rows
        key_hash = _key_hash(self.keys)
        word = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
        bit = f"shiftleft(1L, int({key_hash} & 63))"
        bitmap_df = self.rows.groupBy(*named_exprs(bitmap_word=word)).agg(
            *named_exprs(bitmap_bits=f"bit_or({bit})")
        )
        return rows.join(
            F.broadcast(bitmap_df),
            F.expr(f"bitmap_word = {word} AND (bitmap_bits & {bit}) <> 0"),
            "semi",
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the lookup table, using a broadcast join if it is small and a salted join otherwise."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.keys, "left")
        return salted_join(rows, self.rows, self.keys)
