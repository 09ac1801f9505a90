"""Benchmark decontamination using a prefix-filtered set similarity join between item windows and documents.

An item window is a set of word shingles with their offsets, ordered by ascending corpus frequency.
Any document span that meets the containment threshold must include one of the first few shingles, so
only that prefix is joined. Length and positional filters then discard candidate spans that extend
beyond the document, and the remaining candidates are verified by comparing the actual words.

Texts are scanned twice and never shuffled. A size-capped Bloom filter prunes non-benchmark shingles
before the join. A benchmark that saturates the filter makes the join larger but does not change the result.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    merge_intervals,
    parent_indices,
    concat_ranges,
    mix64,
)
from clickloom.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_step,
    exclude_documents,
)
from clickloom.llm.words import ALPHANUMERIC, RollingHash, Words, text_batches
from clickloom.operators.skew import salted_join

# The Bloom filter allocates at least four 64-bit cells per shingle, capped at 16 MB in total.
MAX_FILTER_CELLS = 1 << 21

_FILTER_SHIFTS = (40, 46, 52, 58)
_WINDOWS = "item_id string, words array<binary>, tokens array<long>"
_PROBES = "doc_id long, n_words long, token long, position int, context_start int, context array<binary>"


class _BloomFilter(NamedTuple):
    """A broadcast Bloom filter over shingle hashes, with the distinct shingle widths in words."""

    cells: Broadcast
    widths: list[int]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word index and hash of every shingle that may be in the filter."""
        rolling_hash = RollingHash(words.hashes())
        matches = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            text_indices, starts = words.windows(width)
            tokens = mix64(rolling_hash.of(starts, width))
            cells = self.cells.value[
                (tokens & len(self.cells.value) - 1).view(np.int64)
            ]
            candidates = np.flatnonzero(cells)
            for shift in _FILTER_SHIFTS:
                candidates = candidates[
                    cells[candidates] >> (tokens[candidates] >> shift & 63) & 1 > 0
                ]
            matches.append(
                np.stack(
                    (
                        text_indices[candidates],
                        starts[candidates],
                        tokens[candidates].view(np.int64),
                    )
                )
            )
        return tuple(np.hstack(matches))


def _build_bloom_filter(shingles: DataFrame) -> _BloomFilter:
    """Build a Bloom filter over the ``token`` column. Only the aggregated cells are collected to the driver."""
    n_shingles, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
    cells = np.zeros(
        min(1 << (4 * n_shingles).bit_length(), MAX_FILTER_CELLS), np.uint64
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(token, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    cell_masks = (
        shingles.groupBy(*named_exprs(cell=f"token & {len(cells) - 1}"))
        .agg(*named_exprs(bits=f"bit_or({bitmask_expr})"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return _BloomFilter(
        shingles.sparkSession.sparkContext.broadcast(cells), sorted(widths)
    )


def _word_lists(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets(lengths), words.strings(concat_ranges(starts, lengths))
    )


def _item_windows(items: DataFrame, window: int, shingle_size: int) -> DataFrame:
    """Return one row per item and distinct window, with the window's ``words`` and ordered shingle hashes."""

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1 << 18):
            words = Words(batch["text"], ALPHANUMERIC)
            window_counts = np.where(
                words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
            )
            text_indices = parent_indices(window_counts)
            starts = concat_ranges(words.bounds[:-1], window_counts)
            lengths = np.minimum(words.counts, window)[text_indices]
            widths = np.minimum(lengths, shingle_size)
            shingle_counts = lengths - widths + 1
            tokens = mix64(
                RollingHash(words.hashes()).of(
                    concat_ranges(starts, shingle_counts),
                    np.repeat(widths, shingle_counts),
                )
            )
            columns = [
                _word_lists(words, starts, lengths),
                to_list_array(
                    lengths_to_offsets(shingle_counts), tokens.view(np.int64)
                ),
            ]
            yield pa.record_batch(
                [batch["item_id"].take(text_indices), *columns],
                ["item_id", "words", "tokens"],
            )

    windows = items.selectExpr("CAST(item_id AS string)", "text").mapInArrow(
        split_into_windows, _WINDOWS
    )
    return extend(windows.distinct(), width="size(words) - size(tokens) + 1")


def _count_shingle_occurrences(texts: DataFrame, sieve: _BloomFilter) -> DataFrame:
    """Count the corpus occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            tokens = sieve.find(Words(batch["text"], ALPHANUMERIC))[2]
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(*named_exprs(occurrences="sum(count)"))


def _probes(texts: DataFrame, sieve: _BloomFilter, window: int) -> DataFrame:
    """Return one row per candidate prefix shingle with its context words, plus one null-token row per document."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC)
            matches = np.stack(sieve.find(words))
            for text_indices, starts, tokens in np.array_split(
                matches, matches.shape[1] // 20_000 + 1, axis=1
            ):
                context_starts = np.maximum(
                    starts - window + 1, words.bounds[text_indices]
                )
                context_stops = np.minimum(
                    starts + window, words.bounds[text_indices + 1]
                )
                probes = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_indices),
                        "n_words": words.counts[text_indices],
                        "token": tokens,
                        "position": (starts - words.bounds[text_indices]).astype(
                            np.int32
                        ),
                        "context_start": (
                            context_starts - words.bounds[text_indices]
                        ).astype(np.int32),
                        "context": _word_lists(
                            words, context_starts, context_stops - context_starts
                        ),
                    }
                )
                yield probes
            null_columns = [
                pa.nulls(len(batch), dtype) for dtype in probes.schema.types[2:]
            ]
            yield pa.record_batch(
                [batch["doc_id"], words.counts, *null_columns], probes.schema
            )

    return texts.mapInArrow(generate_probes, _PROBES)


def _merge_spans(hits: pa.Array) -> pa.Array:
    starts, stops = (bounds.to_numpy() for bounds in hits.flatten().flatten())
    row_indices, starts, stops = merge_intervals(
        parent_indices(hits.value_lengths().to_numpy()), starts, stops
    )
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return to_list_array(np.searchsorted(row_indices, np.arange(len(hits) + 1)), spans)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find where documents (``doc_id``, ``text``) contain a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window`` consecutive item words, or the whole item if it is shorter. It matches a document span of
    the same length if at least a ``containment`` fraction of its ``shingle``-word shingles appear at the
    same offsets; 1.0 requires an exact word match.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a
    match), ``spans`` (merged half-open word intervals) and ``item_ids`` (distinct, sorted strings). Null
    texts have no words. Items with a null ID produce matches but are omitted from ``item_ids``. Other
    columns are ignored, an empty benchmark yields no matches, and an empty corpus yields no rows. See
    :func:`deduplicate_by_doc_id` for the handling of null and duplicate document IDs.
    """
    if not (1 <= shingle <= window and 0 < containment <= 1):
        raise ValueError("need 1 <= shingle <= window and a containment in (0, 1]")
    threshold = Fraction(containment).limit_denominator(1_000_000)
    min_overlap_expr = f"array({', '.join(str(math.ceil(threshold * size)) for size in range(window + 1))})[size(tokens)]"
    texts = deduplicate_by_doc_id(docs.selectExpr("CAST(doc_id AS long)", "text"))
    item_windows = materialize_step(_item_windows(items, window, shingle))
    windows = extend(item_windows.drop("item_id").distinct(), needed=min_overlap_expr)
    shingles = windows.selectExpr(
        "words", "width", "needed", "posexplode(tokens) AS (offset, token)"
    )

    shingles_with_counts = salted_join(
        shingles,
        _count_shingle_occurrences(texts, _build_bloom_filter(shingles)),
        ["token"],
    )
    rank_exprs = named_exprs(
        ranked="sort_array(collect_list(struct(coalesce(occurrences, 0) AS occurrences, token, offset)))"
    )
    ranked = shingles_with_counts.groupBy("words", "width", "needed").agg(*rank_exprs)
    all_prefixes = ranked.selectExpr(
        "words",
        "width",
        "needed",
        "inline(slice(ranked, 1, size(ranked) - needed + 1))",
    )
    prefixes = materialize_step(
        all_prefixes.where("occurrences > 0").drop("occurrences")
    )

    probes = materialize_step(_probes(texts, _build_bloom_filter(prefixes), window))
    candidates = extend(
        probes.join(prefixes, "token"),
        start="position - offset",
        stop="position - offset + size(words)",
    )
    overlap_expr = """size(filter(sequence(1, size(words) - width + 1),
        place -> slice(words, place, width) = slice(context, start - context_start + place, width)))"""
    hits = candidates.where(
        f"if(start >= 0 AND stop <= n_words, {overlap_expr} >= needed, false)"
    )

    # Each array collected below is bounded by one document's word count or by the number of items it matches.
    hits_by_window = materialize_step(
        hits.groupBy("doc_id", "words").agg(
            *named_exprs(spans="collect_set(struct(start, stop))")
        )
    )
    merge_spans_udf = F.arrow_udf(_merge_spans, "array<struct<start: int, stop: int>>")
    spans = hits_by_window.groupBy("doc_id").agg(
        merge_spans_udf(F.expr("flatten(collect_list(spans))")).alias("spans")
    )
    matched_items = hits_by_window.select("doc_id", "words").join(
        item_windows.select("words", "item_id"), "words"
    )
    contaminated_docs = spans.join(
        matched_items.groupBy("doc_id").agg(
            *named_exprs(item_ids="sort_array(collect_set(item_id))")
        ),
        "doc_id",
    )
    all_docs = (
        probes.where("token IS NULL")
        .select("doc_id", "n_words")
        .join(contaminated_docs, "doc_id", "left")
    )
    result = extend(
        all_docs,
        spans="coalesce(spans, array())",
        item_ids="coalesce(item_ids, array())",
    )
    n_hit_expr = (
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_hit"
    )
    return result.selectExpr("doc_id", "n_words", n_hit_expr, "spans", "item_ids")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, lambda df: find_contamination(df, items, window).where("n_hit > 0")
    )
