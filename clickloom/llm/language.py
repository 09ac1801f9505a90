"""Word-level language identification for texts that may mix languages.

A conditional random field computes per-word language probabilities with the forward-backward
algorithm. A document's language is the one with the highest expected fraction of its words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.llm.arrays import (
    to_list_array,
    parent_indices,
    reduce_lists,
    run_offsets,
)
from clickloom.llm.corpus import balanced_sample, with_fields
from clickloom.llm.crf import LinearChainCRF, Features, fit_crf, extract_word_features
from clickloom.llm.words import ALPHANUMERIC, Words, factorize_hashes, text_slices

UNDETERMINED = "und"
# The model is broadcast and takes 1 MB per language.
MAX_LANGUAGES = 256

# Each slice needs one step per word of its longest text, so larger slices amortize the cost better.
_SLICE_BYTES = 2 << 20
_RESULT_SCHEMA = "language string, confidence double, segments array<struct<language: string, start: int, stop: int>>"


class LanguageModel(NamedTuple):
    languages: list[str]
    chain: LinearChainCRF | None


class _TokenizedTexts:
    """The words in a batch of texts that contain a letter. Identical words share one entry in ``features``."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        word_ids, unique_indices = factorize_hashes(hashes)
        has_letter = pc.match_substring_regex(
            words.strings(unique_indices).view(pa.string()), r"\pL"
        )
        self.places = np.flatnonzero(
            has_letter.to_numpy(zero_copy_only=False)[word_ids]
        )
        self.entries, self.bounds = word_ids[self.places], np.searchsorted(
            self.places, words.bounds
        )
        self.features: Features = extract_word_features(
            words, unique_indices, hashes[unique_indices]
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 4_000, example_chars: int = 600
) -> LanguageModel:
    """Train a language identification model on the ``text`` of documents with a non-null ``lang``.

    Training samples at most ``max_examples`` documents, balanced across languages, and takes a substring
    of at most ``example_chars`` characters from each at a random offset. Without training data, the
    model labels every text as undetermined.
    """
    sample, _ = balanced_sample(
        docs.selectExpr("doc_id", "CAST(lang AS string)", "text"), "lang", max_examples
    )
    start_expr = (
        f"1 + pmod(hash(doc_id), greatest(length(text) - {example_chars}, 0) + 1)"
    )
    examples = sample.selectExpr(
        "lang", f"substring(text, {start_expr}, {example_chars}) AS text"
    ).toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("text", "ascending")])
    tokenized = _TokenizedTexts(examples["text"].combine_chunks())
    lengths = np.diff(tokenized.bounds)
    languages, labels = np.unique(
        examples["lang"].to_numpy()[lengths > 0], return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    if not len(languages):
        return LanguageModel([], None)
    features = tokenized.features.take(tokenized.entries)
    labels = np.repeat(labels, lengths[lengths > 0])
    return LanguageModel(languages.tolist(), fit_crf(features, labels, len(languages)))


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    tokenized = _TokenizedTexts(texts)
    label_names = pa.array([*model.languages, UNDETERMINED])
    lengths = np.diff(tokenized.bounds)
    emissions = model.chain.emissions(tokenized.features).take(
        tokenized.entries, axis=0
    )
    probabilities, _ = model.chain.forward_backward(emissions, lengths)
    mean_probabilities = (
        reduce_lists(np.add, probabilities, tokenized.bounds, np.float64)
        / np.maximum(lengths, 1)[:, None]
    )

    text_indices = parent_indices(lengths)
    labels = probabilities.argmax(axis=1)
    segment_offsets = run_offsets(text_indices, labels)
    first_indices = segment_offsets[:-1]
    last_indices = segment_offsets[1:] - 1
    words = tokenized.words
    text_starts = words.text_bounds[text_indices[first_indices]]
    segments = {
        "language": label_names.take(labels[first_indices]),
        "start": (words.starts[tokenized.places[first_indices]] - text_starts).astype(
            np.int32
        ),
        "stop": (words.stops[tokenized.places[last_indices]] - text_starts).astype(
            np.int32
        ),
    }
    result = {
        "language": label_names.take(
            np.where(
                lengths > 0, mean_probabilities.argmax(axis=1), len(model.languages)
            )
        ),
        "confidence": np.minimum(mean_probabilities.max(axis=1), 1),
        "segments": to_list_array(
            np.searchsorted(first_indices, tokenized.bounds),
            pa.record_batch(segments).to_struct_array(),
        ),
    }
    return pa.record_batch(result).to_struct_array()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``language``, ``confidence`` and ``segments``, computed from each row's full ``text``.

    Confidence is the expected fraction of words in the predicted language. Ties are broken by language
    name. Segments are runs of words with the same most likely language, given as UTF-8 byte offsets
    with an exclusive stop. A text that is null or has no letters gets ``und``, confidence 0 and no segments.
    Rows are labelled independently, so ids, duplicates and other columns do not affect the result.
    """
    if not model.languages:
        return with_fields(
            docs,
            F.expr(f"('{UNDETERMINED}', 0D, array())").cast(
                StructType.fromDDL(_RESULT_SCHEMA)
            ),
            _RESULT_SCHEMA,
        )
    languages = model.languages
    transitions = model.chain.transitions
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.chain.weights)

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(
            languages, LinearChainCRF(broadcast_weights.value, transitions)
        )
        return pa.concat_arrays(
            [
                _identify_batch(texts[rows], local_model)
                for rows in text_slices(texts, _SLICE_BYTES)
            ]
        )

    return with_fields(docs, identify("text"), _RESULT_SCHEMA)
