"""Cross-polytope locality-sensitive hashing (LSH) with multiprobe (Andoni et al., 2015).

Each vector is centred, L2-normalised and pseudo-randomly rotated using three rounds of random sign flips
and the fast Hadamard transform. Its hash is the nearest signed axis. Several hashes combine into a bucket ID.
"""

import math
from dataclasses import dataclass

import numpy as np

from clickloom.session import SEED

_ROUNDS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size, stride = len(matrix), 1
    while stride < size:
        upper, lower = matrix.reshape(size // (2 * stride), 2, stride, -1).swapaxes(
            0, 1
        )
        matrix = np.stack((upper + lower, upper - lower), axis=1)
        stride = 2 * stride
    return matrix.reshape(size, -1) / size**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope hash functions for a set of LSH tables.

    ``signs`` is indexed by table, polytope, round and axis; ``axes`` holds the number of axes per polytope.
    """

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def create(cls, centre: np.ndarray, tables: int, bits: int) -> "CrossPolytopeHash":
        """Create hash functions with ``2 ** bits`` buckets per table, truncating the last polytope to fit."""
        padded_dim = 1 << (len(centre) - 1).bit_length()
        n_full_polytopes, remaining_bits = divmod(bits, padded_dim.bit_length())
        axes = (padded_dim,) * n_full_polytopes + (1 << remaining_bits >> 1,) * (
            remaining_bits > 0
        )
        signs = np.random.default_rng(SEED).choice(
            np.float32([-1, 1]), (tables, len(axes), _ROUNDS, padded_dim, 1)
        )
        return cls(centre, signs, axes)

    @property
    def buckets_per_table(self) -> int:
        return math.prod(2 * n_axes for n_axes in self.axes)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets for each vector and table, starting with the vector's own bucket.

        Bucket IDs are unique across tables.
        """
        centred = vectors - self.centre
        centred /= np.maximum(
            np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        unit_vectors = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        unit_vectors[: len(self.centre)] = (
            centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1)
        ).T
        return np.stack(
            [
                self._probe_table(unit_vectors, table, n_probes)
                for table in range(len(self.signs))
            ],
            axis=1,
        )

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        """Find one table's nearest buckets by beam search over polytopes. Scores are additive, so this is exact."""
        buckets = np.full((unit_vectors.shape[1], 1), table)
        beam_scores = np.zeros((unit_vectors.shape[1], 1), np.float32)
        for polytope_signs, n_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for signs in polytope_signs:
                rotated = hadamard_transform(rotated * signs)
            vertex_scores = np.concatenate((rotated[:n_axes], -rotated[:n_axes])).T
            scores = (beam_scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                len(buckets), -1
            )
            top_idx = (
                scores.argmax(axis=1)[:, None]
                if n_probes == 1
                else np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            )
            beam_scores = np.take_along_axis(scores, top_idx, axis=1)
            buckets = np.take_along_axis(buckets, top_idx // (2 * n_axes), axis=1) * (
                2 * n_axes
            ) + top_idx % (2 * n_axes)
        return buckets
