"""Substring deduplication: remove passages that occur earlier in the corpus.

1. Each task computes a Rabin-Karp fingerprint for every word window. Duplicates within a batch are
   resolved locally, so even a passage found in a third of all documents is shuffled once per batch.
2. The remaining windows are shuffled into buckets by fingerprint, where all but the earliest occurrence
   are marked as duplicates. The bucket count scales with the corpus, so bucket size stays constant.
3. Duplicates are shuffled back by document and merged into maximal intervals, which are removed from the text.

Windows are treated as equal when their bucket and 80 additional hash bits match. The collision
probability per window is about 10^-18 at any corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    flatten_list_array,
    to_list_array,
    merge_intervals,
    stable_argsort,
    parent_indices,
    run_offsets,
    run_start_mask,
    mix64,
)
from clickloom.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_step,
    num_text_partitions,
    with_fields,
)
from clickloom.llm.parcels import PAYLOAD_SCHEMA, RecordShuffle
from clickloom.llm.words import (
    VERBATIM,
    WHITE_SPACE,
    RollingHash,
    Words,
    text_batches,
    text_slices,
)

# Input text bytes per bucket: typically half a million windows, and at most two million.
BUCKET_TEXT_BYTES = 4 << 20

# ``stop`` is 0 for a window awaiting comparison. A nonzero ``stop`` marks a known duplicate interval.
_WINDOW = np.dtype(
    [
        ("hash", "<u8"),
        ("check", "<u2"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("stop", "<i4"),
    ]
)
_INTERVAL = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")])
_SECOND_BASE = 0xD6E8FEB86659FD93
_SPANS = "doc_id long, starts array<int>, stops array<int>"
_CUT = "text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


def _fingerprint_windows(
    docs: pa.RecordBatch, width: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint record and destination bucket for every word window in the batch."""
    words = Words(docs["text"], VERBATIM)
    hashes, (doc_indices, starts) = words.hashes(), words.windows(width)
    secondary_hashes = RollingHash(hashes, _SECOND_BASE).of(starts, width)
    windows = np.zeros(len(starts), _WINDOW)
    windows["hash"], windows["check"] = (
        RollingHash(hashes).of(starts, width),
        secondary_hashes >> 48,
    )
    windows["doc_id"], windows["start"] = (
        docs["doc_id"].to_numpy()[doc_indices],
        starts - words.bounds[doc_indices],
    )
    return windows, ((secondary_hashes >> 16) & 0xFFFFFFFF) % n_buckets


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return a mask selecting all but the earliest occurrence of each fingerprint in ``windows``."""
    hash_prefixes = windows["hash"] >> 32
    order = stable_argsort(hash_prefixes)
    is_run_start = run_start_mask(hash_prefixes[order])
    candidates = order[~(is_run_start & np.roll(is_run_start, -1))]
    candidates = candidates[
        np.lexsort(
            [
                windows[field][candidates]
                for field in ("start", "doc_id", "check", "hash")
            ]
        )
    ]
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[candidates] = ~run_start_mask(
        windows["hash"][candidates], windows["check"][candidates]
    )
    return is_duplicate


def _merge_covered_intervals(
    duplicates: np.ndarray, width: int, dtype: np.dtype
) -> np.ndarray:
    """Merge duplicate windows and known intervals into sorted, maximal intervals, returned as ``dtype`` records."""
    stops = np.maximum(duplicates["stop"], duplicates["start"] + width)
    doc_ids, starts, stops = merge_intervals(
        duplicates["doc_id"], duplicates["start"], stops
    )
    intervals = np.zeros(len(doc_ids), dtype)
    intervals["doc_id"], intervals["start"], intervals["stop"] = doc_ids, starts, stops
    return intervals


def find_repeated_spans(docs: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the merged duplicate intervals for each document that has any."""
    by_fingerprint = RecordShuffle(_WINDOW, n_buckets)
    by_document = RecordShuffle(_INTERVAL, n_buckets)

    def bucket_by_doc_id(intervals: np.ndarray) -> np.ndarray:
        return mix64(intervals["doc_id"].astype(np.uint64)) % n_buckets

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            windows, destinations = _fingerprint_windows(batch, width, n_buckets)
            is_duplicate = _mark_duplicate_windows(windows)
            local_intervals = _merge_covered_intervals(
                windows[is_duplicate], width, _WINDOW
            )
            yield by_fingerprint.pack(
                windows[~is_duplicate], destinations[~is_duplicate]
            )
            yield by_fingerprint.pack(
                local_intervals, bucket_by_doc_id(local_intervals)
            )

    def find_duplicates(payloads: pa.Table) -> pa.Table:
        windows = by_fingerprint.unpack(payloads)
        intervals = _merge_covered_intervals(
            windows[(windows["stop"] > 0) | _mark_duplicate_windows(windows)],
            width,
            _INTERVAL,
        )
        return pa.table(by_document.pack(intervals, bucket_by_doc_id(intervals)))

    def merge_spans(payloads: pa.Table) -> pa.Table:
        spans = _merge_covered_intervals(by_document.unpack(payloads), width, _INTERVAL)
        offsets = run_offsets(spans["doc_id"])
        span_cols = {
            f"{field}s": to_list_array(offsets, spans[field].copy())
            for field in ("start", "stop")
        }
        return pa.table({"doc_id": spans["doc_id"][offsets[:-1]], **span_cols})

    # Sort for determinism, so a retried task deduplicates and emits the same windows as the original attempt.
    texts_df = docs.selectExpr("CAST(doc_id AS long)", "text").sortWithinPartitions(
        "doc_id"
    )
    duplicates_df = by_fingerprint.deliver(
        texts_df.mapInArrow(fingerprint_batches, PAYLOAD_SCHEMA)
    ).applyInArrow(find_duplicates, PAYLOAD_SCHEMA)
    return by_document.deliver(duplicates_df).applyInArrow(merge_spans, _SPANS)


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.StructArray:
    """Remove the given word intervals and their trailing whitespace from each text."""
    words = Words(texts, VERBATIM)
    (starts, offsets), (stops, _) = flatten_list_array(starts), flatten_list_array(
        stops
    )
    text_indices = parent_indices(np.diff(offsets))
    word_starts = np.append(words.starts, len(words.data))
    byte_starts, byte_stops = (
        word_starts[words.bounds[text_indices] + positions]
        - words.text_bounds[text_indices]
        for positions in (starts, stops)
    )
    output_texts = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(np.diff(offsets)):
        span_slice, text = slice(offsets[row], offsets[row + 1]), output_texts[row]
        remaining = b"".join(
            text[a:b]
            for a, b in zip(
                [0, *byte_stops[span_slice]], [*byte_starts[span_slice], None]
            )
        )
        output_texts[row] = (
            remaining
            if byte_stops[span_slice][-1] < len(text)
            else remaining.rstrip(WHITE_SPACE)
        )
    columns = {
        "text": pa.array(output_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, stops - starts, len(texts)).astype(
            np.int64
        ),
        "removed": to_list_array(
            offsets, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``, then by
    start position. Duplicates are detected on the original input, so the first occurrence is always kept.

    Returns the documents with deduplicated ``text``, adding or replacing ``n_words`` (before removal),
    ``n_removed`` and ``removed`` (maximal half-open word intervals). Whitespace in retained passages is
    preserved. Null texts, empty texts and texts under ``width`` words are returned unchanged, and empty
    input gives empty output. See :func:`deduplicate_by_doc_id` for how null and duplicate ids are handled.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")

    @F.arrow_udf(_CUT)
    def remove_spans_udf(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], starts[rows], stops[rows])
                for rows in text_slices(texts)
            ]
        )

    docs = deduplicate_by_doc_id(docs)
    spans_df = materialize_step(
        find_repeated_spans(docs, width, num_text_partitions(docs, BUCKET_TEXT_BYTES))
    )
    joined_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans_df.hint("shuffle_hash"), "doc_id", "left"
    )
    result = remove_spans_udf(
        "row.text",
        *(F.expr(f"coalesce({col_name}, array())") for col_name in ("starts", "stops")),
    )
    return with_fields(joined_df, result, _CUT, base="row")
