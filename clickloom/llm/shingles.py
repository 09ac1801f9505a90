"""Word shingle sets and their corpus-wide document frequencies.

Documents are hash-partitioned into blocks by id. Each block pre-aggregates its shingle counts and shuffles
them to buckets, which sum them and send each block the totals for its shared shingles. A shingle is
therefore shuffled once per block, regardless of how many documents contain it.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm.arrays import (
    lengths_to_offsets,
    stable_argsort,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    run_start_mask,
    mix64,
)
from clickloom.llm.corpus import group_round_robin, num_text_partitions
from clickloom.llm.parcels import PAYLOAD_SCHEMA, RecordShuffle
from clickloom.llm.words import CASELESS, RollingHash, Words

BLOCK_TEXT_BYTES = 3 << 20

_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<i4"), ("block", "<i4")])
_TOTAL_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes, stored at ``shingles[bounds[d]:bounds[d + 1]]`` for document ``d``."""

    doc_ids: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(docs: pa.Table, width: int) -> ShingleSets:
    """Build each document's set of ``width``-word shingles, with A-Z lowercased.

    A text shorter than ``width`` words produces one shingle, or none if it has no words.
    """
    words = Words(docs["text"], CASELESS)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    doc_indices = parent_indices(counts)
    offsets = lengths_to_offsets(counts)
    widths = np.minimum(words.counts, width)[doc_indices]
    shingles = mix64(
        RollingHash(words.hashes()).of(concat_ranges(words.bounds[:-1], counts), widths)
    )
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(doc_indices, shingles)
    set_sizes = np.bincount(doc_indices[distinct_mask], minlength=len(counts))
    return ShingleSets(
        docs["doc_id"].to_numpy(),
        shingles[distinct_mask],
        lengths_to_offsets(set_sizes),
    )


def _sum_shingle_counts(
    counts: np.ndarray, bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return totals for shingles found in two or more documents, paired with each contributing block."""
    order = stable_argsort(counts["key"])
    keys = counts["key"][order]
    offsets = run_offsets(keys)
    totals = np.repeat(
        reduce_lists(np.add, counts["count"][order], offsets, np.int64),
        np.diff(offsets),
    )
    is_shared = totals > 1
    records = np.empty(is_shared.sum(), _TOTAL_DTYPE)
    records["key"], records["count"] = (
        keys[is_shared].astype(np.uint64) | (bucket << 32),
        totals[is_shared],
    )
    return records, counts["block"][order[is_shared]]


def with_document_frequencies(
    docs: DataFrame,
    width: int,
    transform_block: Callable[[ShingleSets, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform_block`` to each block's shingle sets and their corpus-wide document frequencies.

    Shingles are keyed by bucket and 32 hash bits, so about one in 10,000 collides and includes another's
    count. Frequencies are never underestimated and are consistent across all occurrences of a shingle.
    """
    n_partitions = num_text_partitions(docs, BLOCK_TEXT_BYTES)
    to_buckets = RecordShuffle(_COUNT_DTYPE, n_partitions)
    to_blocks = RecordShuffle(_TOTAL_DTYPE, n_partitions)

    def count_shingles(block: pa.Table) -> pa.Table:
        keys = np.sort(build_shingle_sets(block, width).shingles % (n_partitions << 32))
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        counts = np.empty(len(offsets) - 1, _COUNT_DTYPE)
        counts["key"], counts["count"], counts["block"] = (
            keys & 0xFFFFFFFF,
            np.diff(offsets),
            block["block"][0].as_py(),
        )
        return pa.table(to_buckets.pack(counts, keys >> 32))

    def aggregate_counts(payloads: pa.Table) -> pa.Table:
        return pa.table(
            to_blocks.pack(
                *_sum_shingle_counts(
                    to_buckets.unpack(payloads), payloads["destination"][0].as_py()
                )
            )
        )

    def join_frequencies(block: pa.Table, payloads: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block, width)
        totals = to_blocks.unpack(payloads)
        indices = pc.index_in(
            shingle_sets.shingles % (n_partitions << 32), pa.array(totals["key"].copy())
        )
        return transform_block(
            shingle_sets,
            np.append(totals["count"], 1)[indices.fill_null(-1).to_numpy()],
        )

    texts_df = docs.selectExpr(
        f"CAST(pmod(xxhash64(doc_id), {n_partitions}) AS int) block",
        "CAST(doc_id AS long)",
        "text",
    )
    blocks = group_round_robin(texts_df, "block", n_partitions)
    totals_df = to_buckets.deliver(
        blocks.applyInArrow(count_shingles, PAYLOAD_SCHEMA)
    ).applyInArrow(aggregate_counts, PAYLOAD_SCHEMA)
    return blocks.cogroup(to_blocks.deliver(totals_df)).applyInArrow(
        join_frequencies, schema
    )
