"""Text quality classifier using boosted trees on document-level features that require no lexicon."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    parent_indices,
    reduce_lists,
    run_offsets,
)
from clickloom.llm.boosted_trees import FlatTrees, fit_trees
from clickloom.llm.corpus import sample_labelled_texts
from clickloom.llm.words import VERBATIM, RollingHash, Words, text_batches, text_slices
from clickloom.sources.storage import scratch_scope

# Byte classes, each measured as a fraction of the bytes in a text's words. Unlisted bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "full_stop": b".?",
    "comma": b",;:",
    "exclamation": b"!",
}
_NUM_LETTER_CLASSES = 3
_SYMBOL = len(_BYTE_CLASSES)
_GAP = len(_BYTE_CLASSES) + 1
_CLASS_BY_BYTE = {
    byte: class_id
    for class_id, members in enumerate(_BYTE_CLASSES.values())
    for byte in members
} | {ord(" "): _GAP}
_BYTE_CLASS_TABLE = bytes(_CLASS_BY_BYTE.get(byte, _SYMBOL) for byte in range(256))

STATISTICS = (
    "log_words",
    "mean_word_bytes",
    "words_per_line",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_3gram_share",
    "repeated_10gram_share",
    *(f"{class_name}_share" for class_name in (*_BYTE_CLASSES, "symbol")),
)


def _repetition_stats(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys = np.sort(text_indices.astype(np.uint64) << 40 | hashes >> 24)
    key_offsets = run_offsets(keys)
    text_offsets = np.searchsorted(
        keys[key_offsets[:-1]] >> 40, np.arange(n_texts + 1, dtype=np.uint64)
    )
    return np.diff(text_offsets), reduce_lists(
        np.maximum, np.diff(key_offsets), text_offsets
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of ``STATISTICS`` per text. Texts with no words get all zeros."""
    words = Words(texts, VERBATIM)
    n_texts = len(texts)
    hashes = words.hashes()
    lengths = words.stops - words.starts
    n_words = np.maximum(words.counts, 1)
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    n_lines = pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1
    n_bytes = reduce_lists(np.add, lengths, words.bounds)

    def word_share(mask: np.ndarray) -> np.ndarray:
        return reduce_lists(np.add, mask, words.bounds, np.int64) / n_words

    def repeated_ngram_share(width: int) -> np.ndarray:
        (text_indices, starts), n_windows = words.windows(width), np.maximum(
            words.counts - width + 1, 0
        )
        return (
            n_windows
            - _repetition_stats(text_indices, rolling_hash.of(starts, width), n_texts)[
                0
            ]
        ) / np.maximum(n_windows, 1)

    rolling_hash = RollingHash(hashes)
    n_distinct, top_word_counts = _repetition_stats(
        parent_indices(words.counts), hashes, n_texts
    )
    text_indices, starts = words.windows(2)
    byte_counts = (
        reduce_lists(np.add, byte_classes == class_id, words.text_bounds, np.int32)
        for class_id in range(_GAP)
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            n_bytes / n_words,
            words.counts / n_lines,
            word_share(lengths <= 3),
            word_share(
                np.minimum.reduceat(byte_classes, words.starts) >= _NUM_LETTER_CLASSES
            ),
            n_distinct / n_words,
            top_word_counts / n_words,
            np.bincount(
                text_indices[hashes[starts] == hashes[starts + 1]], minlength=n_texts
            )
            / n_words,
            repeated_ngram_share(3),
            repeated_ngram_share(10),
            *(class_counts / np.maximum(n_bytes, 1) for class_counts in byte_counts),
        ]
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        yield batch.drop_columns("text").append_column(
            "statistics", matrix_to_list_array(compute_text_statistics(batch["text"]))
        )


@scratch_scope()
def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> FlatTrees:
    """Train the quality classifier on ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Features for at most ``max_examples`` labelled documents, half per class, are collected to the driver and
    reweighted to the original class distribution. Null labels are ignored. With no labels, every score is 0.5.
    """
    examples_df, sampling_rates = sample_labelled_texts(docs, labels, max_examples)
    features = examples_df.mapInArrow(
        _compute_batch_statistics, "doc_id long, label int, statistics array<double>"
    )
    features = features.toArrow().sort_by("doc_id")
    targets = features["label"].to_numpy()
    weights = 1 / np.where(
        targets, sampling_rates.get(1, 1.0), sampling_rates.get(0, 1.0)
    )
    return fit_trees(
        list_array_to_matrix(features["statistics"], len(STATISTICS)), targets, weights
    )


def score_quality(docs: DataFrame, model: FlatTrees) -> DataFrame:
    """Add or replace ``quality``, the predicted probability that the row's ``text`` is high quality.

    Null text is scored as an empty string. Rows are scored independently, so ids, duplicates and other
    columns do not affect the result.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        feature_batches = (
            compute_text_statistics(texts[rows]) for rows in text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [model.probabilities(features) for features in feature_batches]
            )
        )

    return docs.withColumn("quality", predict_quality("text"))
