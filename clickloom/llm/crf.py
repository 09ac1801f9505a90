"""A linear-chain conditional random field over hashed word features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import (
    lengths_to_offsets,
    stable_argsort,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from clickloom.llm.words import Words
from clickloom.session import SEED

FEATURE_BITS = 18

_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = 3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Cap the log-odds penalty that a single word can give a label, so products never underflow to zero.
_EMISSION_RANGE = 20.0


class Features(NamedTuple):
    """Sparse word features. The weight row indices of word ``w`` are ``slots[bounds[w]:bounds[w + 1]]``."""

    slots: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Features":
        counts = self.bounds[indices + 1] - self.bounds[indices]
        return Features(
            self.slots[concat_ranges(self.bounds[indices], counts)],
            lengths_to_offsets(counts),
        )


def extract_word_features(
    words: Words, indices: np.ndarray, hashes: np.ndarray
) -> Features:
    """Extract lexicon (given as ``hashes``), prefix, suffix and byte n-gram features for the words at ``indices``."""

    def hash_to_slots(values: np.ndarray, feature_type: int) -> np.ndarray:
        return ((values + (feature_type << 32)) * _HASH_MULTIPLIER) >> (
            64 - FEATURE_BITS
        )

    starts = words.starts[indices]
    stops = words.stops[indices]
    scalar_features = [hashes]
    for size in _AFFIX_BYTES:
        sizes = np.minimum(stops - starts, size)
        scalar_features += [words.read(starts, sizes), words.read(stops - sizes, sizes)]
    ngram_counts = np.maximum(stops - starts - _GRAM_BYTES + 1, 0)
    offsets = lengths_to_offsets(ngram_counts + len(scalar_features))
    slots = np.empty(offsets[-1], np.int32)
    for feature_type, values in enumerate(scalar_features):
        slots[offsets[:-1] + feature_type] = hash_to_slots(values, feature_type)
    ngrams = words.read(concat_ranges(starts, ngram_counts), _GRAM_BYTES)
    slots[concat_ranges(offsets[:-1] + len(scalar_features), ngram_counts)] = (
        hash_to_slots(ngrams, len(scalar_features))
    )
    return Features(slots, offsets)


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF log-potentials: ``weights`` has one row per feature slot and ``transitions`` one row per previous label."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Features) -> np.ndarray:
        """Return each word's emission potentials, scaled to a maximum of 1."""
        scores = reduce_lists(
            np.add, self.weights.take(features.slots, axis=0), features.bounds
        )
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -_EMISSION_RANGE)
        )

    def forward_backward(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-word label marginals and expected transition counts for concatenated sequences.

        Words are packed in time-major order, longest sequence first, so each step is vectorized across sequences.
        """
        batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
        sequence_starts = lengths_to_offsets(lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        packed_indices = sequence_starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + parent_indices(batch_sizes)
        offsets = lengths_to_offsets(batch_sizes).tolist()
        steps = list(zip(offsets, offsets[1:], offsets[2:]))
        exp_transitions = np.exp(self.transitions - self.transitions.max())
        ones = np.ones_like(exp_transitions)

        forward, weighted_backward = (
            emissions.take(packed_indices, axis=0) for _ in range(2)
        )
        backward = np.ones_like(forward)
        for prev_start, start, stop in steps:
            current = forward[start:stop]
            current *= forward[prev_start : prev_start + stop - start].dot(
                exp_transitions
            )
            current /= current.dot(ones)
        for prev_start, start, stop in reversed(steps):
            current = weighted_backward[start:stop]
            current *= backward[start:stop]
            current /= current.dot(ones)
            backward[prev_start : prev_start + stop - start] = current.dot(
                exp_transitions.T
            )

        backward *= forward
        normalizers = backward.dot(ones)
        prev_indices = concat_ranges(np.array(offsets[:-2], np.int64), batch_sizes[1:])
        expected_counts = exp_transitions * (forward / normalizers).take(
            prev_indices, axis=0
        ).T.dot(weighted_backward[len(packed_indices) - len(prev_indices) :])
        marginals = np.empty_like(backward)
        marginals[packed_indices] = backward / normalizers
        return marginals, expected_counts


def fit_crf(
    features: Features,
    labels: np.ndarray,
    n_labels: int,
    n_steps: int = 100,
    batch_size: int = 100,
    sequence_length: int = 32,
    mean_span_length: int = 6,
    learning_rate: float = 0.2,
) -> LinearChainCRF:
    """Fit a CRF to labelled words in reading order by maximizing the conditional likelihood with AdaGrad.

    Each step concatenates random spans of consecutive words into ``batch_size`` code-switched sequences.
    This lets the model learn label transitions from texts that each have a single label.
    """
    rng = np.random.default_rng(SEED)
    model = LinearChainCRF(
        np.zeros((1 << FEATURE_BITS, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    weight_grad_sq_sum = np.full_like(model.weights, 0.1)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    n_words = batch_size * sequence_length
    lengths = np.full(batch_size, sequence_length)
    for _ in range(n_steps):
        runs = rng.geometric(1 / mean_span_length, n_words)
        indices = concat_ranges(rng.integers(len(labels), size=n_words), runs)[
            :n_words
        ] % len(labels)
        batch = features.take(indices)
        targets = labels[indices]
        emission_grad, transition_grad = model.forward_backward(
            model.emissions(batch), lengths
        )
        emission_grad[np.arange(n_words), targets] -= 1
        target_sequences = targets.reshape(batch_size, sequence_length)
        np.subtract.at(
            transition_grad, (target_sequences[:, :-1], target_sequences[:, 1:]), 1
        )

        order = stable_argsort(batch.slots)
        runs = run_offsets(batch.slots[order])
        slots = batch.slots[order[runs[:-1]]]
        weight_grad = np.add.reduceat(
            emission_grad.take(parent_indices(np.diff(batch.bounds))[order], axis=0),
            runs[:-1],
        )
        weight_grad_sq_sum[slots] += weight_grad**2
        model.weights[slots] -= (
            learning_rate * weight_grad / np.sqrt(weight_grad_sq_sum[slots])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] -= (
            learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model
