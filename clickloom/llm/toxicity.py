"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised text.

The score is ``1 - exp(-x)``, where ``x`` is the sum of the match weights divided by the square root of the
text length. It models the probability that at least one match is abusive. Matches inside an exception
phrase are ignored. :func:`learn_lexicon` learns terms and weights from labelled documents.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.llm.arrays import (
    flatten_list_array,
    to_list_array,
    stable_argsort,
    parent_indices,
    run_offsets,
)
from clickloom.llm.corpus import (
    sample_labelled_texts,
    deduplicate_labels,
    materialize_step,
)
from clickloom.llm.folding import fold
from clickloom.llm.words import (
    VERBATIM,
    Words,
    factorize_hashes,
    text_batches,
    text_slices,
)
from clickloom.sources.storage import scratch_scope

THRESHOLD = 0.5

# Added to every text's word count to limit the impact of a single match in a short text.
_PADDING_WORDS = 20
_STEM_LENGTHS = (4, 5, 6)
# Strength of the prior on each initial weight, equivalent to one match in a 2,500-word text.
_PRIOR_EXPOSURE = 0.02
_FIT_STEPS = 200
_WORD_COUNTS_SCHEMA = "word string, toxic long, clean long"
_WORD_OCCURRENCES_SCHEMA = (
    "word string, uses array<struct<document: long, before: long, after: long>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in ``*`` is matched as a prefix."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


# Common English insults and threats, and harmless phrases that contain them.
BASIC_ENGLISH = Lexicon(
    {
        **dict.fromkeys(
            (
                "asshole*",
                "bastard",
                "bastards",
                "cretin",
                "dumbass*",
                "imbecile*",
                "scumbag*",
            ),
            10.0,
        ),
        **dict.fromkeys(
            (
                "drop dead",
                "go to hell",
                "kill yourself",
                "piece of garbage",
                "waste of oxygen",
            ),
            10.0,
        ),
        **dict.fromkeys(
            ("idiot*", "jerk", "moron", "morons", "shut up", "stupid"), 6.0
        ),
    },
    (
        "bastard sword",
        "drop dead gorgeous",
        "idiot proof",
        "idiot savant",
        "jerk chicken",
        "knee jerk",
        "keep it simple stupid",
        "no stupid questions",
    ),
)


class LexiconMatcher:
    """Matches all terms and exception phrases of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._weights = np.array(list(lexicon.weights.values()), float)
        self._automaton = ahocorasick.Automaton()
        entries = [*lexicon.weights, *lexicon.exceptions]
        for entry_id, (entry, normalised) in enumerate(
            zip(entries, fold(pa.array(entries, pa.string())))
        ):
            # The digit 1 is normalised to "i", but is also used as a substitute for "l".
            for spelling in {normalised, normalised.replace("l", "i")} - {""}:
                pattern = f" {spelling}" if entry.endswith("*") else f" {spelling} "
                if spelling == normalised or pattern not in self._automaton:
                    self._automaton.add_word(pattern, (entry_id, len(pattern)))
        self._automaton.make_automaton()

    def _terms_in(self, text: str) -> list[int]:
        matches = self._automaton.iter(f" {text} ") if len(self._automaton) else ()
        sorted_matches = sorted(
            (end - length, -end, -entry_id) for end, (entry_id, length) in matches
        )
        term_ids, exception_end = [], -1
        for _, neg_end, neg_entry_id in sorted_matches:
            if -neg_entry_id >= len(self._weights):
                exception_end = max(exception_end, -neg_end)
            elif -neg_end > exception_end:
                term_ids.append(-neg_entry_id)
        return term_ids

    def exposures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term id and length-normalised count of each matching (text, term) pair."""
        normalised = fold(texts)
        matches = [self._terms_in(text) for text in normalised]
        pairs = (
            parent_indices(np.array([len(terms) for terms in matches], np.int64)) << 32
        )
        pairs, counts = np.unique(
            pairs | np.array([t for terms in matches for t in terms], np.int64),
            return_counts=True,
        )
        lengths = np.array(
            [
                text.count(" ") + 1 if terms else 0
                for text, terms in zip(normalised, matches)
            ],
            np.int64,
        )
        return (
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            counts / np.sqrt(lengths[pairs >> 32] + _PADDING_WORDS),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        row_ids, term_ids, exposures = self.exposures(texts)
        return 1 - np.exp(
            -np.bincount(row_ids, self._weights[term_ids] * exposures, len(texts))
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = BASIC_ENGLISH) -> DataFrame:
    """Add or replace the ``toxicity`` column, a score from 0 to 1 for each row's full ``text``.

    Null texts, empty texts and texts without matches score 0. Rows are scored independently, so ids,
    duplicates and other columns do not affect the result.
    """
    if not all(0 <= weight < math.inf for weight in lexicon.weights.values()):
        raise ValueError("weights must be finite and not negative")

    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        matcher.scores(texts[row_slice])
                        for row_slice in text_slices(texts)
                    ]
                )
            )

    return docs.withColumn("toxicity", toxicity_udf("text"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), lexicon)
    return scored_df.where(F.col("toxicity") < threshold).select("row.*")


def _folded_words(texts: pa.Array) -> Words:
    return Words(pa.array(fold(texts), pa.string()), VERBATIM)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word's occurrences in toxic and clean texts, per batch."""
    for batch in text_batches(batches):
        words = _folded_words(batch["text"])
        codes, unique_indices = factorize_hashes(words.hashes())
        toxic_indices = np.flatnonzero(
            batch["label"].to_numpy()[parent_indices(words.counts)]
        )
        counts, toxic_counts = (
            np.bincount(subset, minlength=len(unique_indices))
            for subset in (codes, codes[toxic_indices])
        )
        columns = {
            "word": words.strings(unique_indices).view(pa.string()),
            "toxic": toxic_counts,
            "clean": counts - toxic_counts,
        }
        yield pa.record_batch(columns)


def _list_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """List each word's occurrences as a document id and the hashes of the adjacent words (0 at text boundaries)."""
    for batch in text_batches(batches):
        words = _folded_words(batch["text"])
        hashes = words.hashes()
        codes, unique_indices = factorize_hashes(hashes)
        positions = stable_argsort(codes)
        text_indices = parent_indices(words.counts)[positions]
        prev_hashes = hashes[positions - 1] * (positions > words.bounds[text_indices])
        next_hashes = hashes.take(positions + 1, mode="clip") * (
            positions + 1 < words.bounds[text_indices + 1]
        )
        fields = [
            batch["doc_id"].to_numpy()[text_indices],
            prev_hashes.view(np.int64),
            next_hashes.view(np.int64),
        ]
        occurrences = pa.StructArray.from_arrays(
            fields, ["document", "before", "after"]
        )
        occurrence_lists = to_list_array(run_offsets(codes[positions]), occurrences)
        yield pa.record_batch(
            {
                "word": words.strings(unique_indices).view(pa.string()),
                "uses": occurrence_lists,
            }
        )


def _compute_term_support(examples_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Compute the support of each ``term`` in the toxic examples.

    Support is the minimum of the distinct counts of documents, preceding words and following words.
    ``terms_df`` has one row for every ``word`` that a term matches.
    """
    occurrences_df = (
        examples_df.where("label = 1")
        .mapInArrow(_list_word_occurrences, _WORD_OCCURRENCES_SCHEMA)
        .join(terms_df, "word")
    )
    support_expr = (
        "least(count(DISTINCT document), count(DISTINCT before), count(DISTINCT after))"
    )
    return (
        occurrences_df.selectExpr("term", "inline(uses)")
        .groupBy("term")
        .agg(*named_exprs(support=support_expr))
    )


def _select_discriminative_terms(examples_df: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems significantly overrepresented in toxic texts, most significant first.

    The threshold grows with the vocabulary size to correct for multiple testing. Occurrences count as
    independent only to the extent that their documents and both adjacent words differ, which excludes
    words that are frequent only because a toxic passage was duplicated.
    """
    sum_exprs = named_exprs(toxic="sum(toxic)", clean="sum(clean)")
    word_counts_df = materialize_step(
        examples_df.mapInArrow(_count_words, _WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(*sum_exprs)
    )
    vocab_size, toxic_total, clean_total = word_counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return []
    stems_sql = ", ".join(
        f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    terms_df = extend(word_counts_df, term=f"explode(array(word, {stems_sql}))").where(
        "term IS NOT NULL"
    )
    base_rate = f"{toxic_total / (toxic_total + clean_total)!r}D"
    threshold = f"ln({vocab_size}) + 1"
    kl_divergence = f"share * ln(share / {base_rate}) + coalesce((1 - share) * ln((1 - share) / (1 - {base_rate})), 0)"
    term_stats_df = extend(
        extend(
            terms_df.groupBy("term").agg(*sum_exprs), share="toxic / (toxic + clean)"
        ),
        per_use=kl_divergence,
    )
    # The toxic count is an upper bound on support, so use it to prune terms before computing distinct counts.
    candidates_df = materialize_step(
        term_stats_df.where(
            f"share > {base_rate} AND toxic * per_use > {threshold}"
        ).select("term", "per_use")
    )
    support_df = _compute_term_support(
        examples_df,
        materialize_step(
            terms_df.where("toxic > 0")
            .join(candidates_df, "term")
            .select("word", "term")
        ),
    )
    significant_df = extend(
        support_df.join(candidates_df, "term"), surprise="support * per_use"
    ).where(f"surprise > {threshold}")
    return [
        row.term
        for row in significant_df.orderBy(F.desc("surprise"), "term")
        .select("term")
        .take(max_terms)
    ]


def _fit_weights(
    examples_df: DataFrame, sampling_rates: Mapping[int, float], start: Lexicon
) -> np.ndarray:
    """Estimate the most likely term weights under the scoring model by expectation-maximisation.

    Responsibility for each toxic text is split between its terms and a background rate. A term that only
    co-occurs with toxic terms gets less on each iteration, while its clean occurrences still lower its weight.
    """

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(start)
        for batch in text_batches(batches):
            row_ids, term_ids, exposures = matcher.exposures(batch["text"])
            offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
            list_columns = {
                "terms": to_list_array(offsets, term_ids),
                "exposures": to_list_array(offsets, exposures),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **list_columns}
            )

    matches = examples_df.mapInArrow(
        match_terms,
        "doc_id long, label int, terms array<long>, exposures array<double>",
    )
    matches = matches.toArrow().sort_by("doc_id")
    (term_ids, offsets), (exposures, _) = flatten_list_array(
        matches["terms"]
    ), flatten_list_array(matches["exposures"])
    row_ids = parent_indices(np.diff(offsets))
    is_toxic = matches["label"].to_numpy()
    sample_weights = 1 / np.where(
        is_toxic, sampling_rates.get(1, 1), sampling_rates.get(0, 1)
    )
    prior = np.array(list(start.weights.values()), float)
    total_exposure = (
        np.bincount(term_ids, exposures * sample_weights[row_ids], len(prior))
        + _PRIOR_EXPOSURE
    )
    weights = np.maximum(prior, 1)
    background_rate = 0.01
    for _ in range(_FIT_STEPS):
        doc_rates = (
            np.bincount(row_ids, weights[term_ids] * exposures, len(is_toxic))
            + background_rate
        )
        posterior_scale = is_toxic * sample_weights / -np.expm1(-doc_rates)
        expected_counts = weights * np.bincount(
            term_ids, exposures * posterior_scale[row_ids], len(prior)
        )
        weights = (expected_counts + prior * _PRIOR_EXPOSURE) / total_exposure
        background_rate = max(
            background_rate * posterior_scale.sum() / sample_weights.sum(), 1e-9
        )
    return weights


@scratch_scope()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = BASIC_ENGLISH,
    max_examples: int = 60_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend and reweight ``start`` using the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    Fits on the full texts of at most ``max_examples`` labelled documents, half per label, and adds at
    most ``max_terms`` terms. Examples are deduplicated by text and label before sampling. Null labels
    are ignored, and ``start`` is returned if there are no labels. For duplicate ids, the
    lexicographically greatest text is used.
    """
    examples_df, sampling_rates = sample_labelled_texts(
        docs, deduplicate_labels(docs, labels), max_examples
    )
    if not sampling_rates:
        return start
    examples_df = materialize_step(examples_df)
    new_terms = dict.fromkeys(_select_discriminative_terms(examples_df, max_terms), 0.0)
    candidates = Lexicon(new_terms | dict(start.weights), start.exceptions)
    term_weights = zip(
        candidates.weights,
        _fit_weights(examples_df, sampling_rates, candidates).round(3).tolist(),
    )
    return Lexicon(
        {term: weight for term, weight in term_weights if weight > 0}, start.exceptions
    )
