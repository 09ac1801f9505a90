"""Vectorised word tokenisation, and hashing of words and word n-grams.

All operations work on the UTF-8 bytes of an Arrow column to avoid allocating a Python object per word.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    release_memory,
    mix64,
)

# Approximate amount of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 1 << 20

_ROW_BYTES = 64
_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15


def make_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table.lower() if lower else table)


WHITE_SPACE = b" \t\n\v\f\r"
VERBATIM = make_translation_table(WHITE_SPACE, lower=False)
CASELESS = make_translation_table(WHITE_SPACE, lower=True)
ALPHANUMERIC = make_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), lower=True
)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices of about ``target_bytes`` each. Individual texts are never split."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    release_memory()
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], target_bytes)
        )
    release_memory()


class Words:
    """A batch of texts tokenised into words. Null texts are treated as empty.

    Word ``w`` is ``data[starts[w]:stops[w]]``. Text ``t`` starts at ``data[text_bounds[t]]``, is
    padded with one trailing space, and contains ``counts[t]`` words starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.text_bounds = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        self.data = np.frombuffer(
            b" ".join([*encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.stops = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def read(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset in ``data`` as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.stops - self.starts
        hashes = mix64(
            self.read(self.starts, lengths) + lengths.view(np.uint64) * _HASH_BASE
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.read(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.stops[word_index]]
            )
        return hashes

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.BinaryArray:
        """Return the selected words as a binary array."""
        starts = self.starts[indices]
        lengths = self.stops[indices] - starts
        return to_binary_array(
            lengths_to_offsets(lengths), self.data[concat_ranges(starts, lengths)]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word sliding window within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode hashes, returning each element's zero-based code and one representative index per code."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


class RollingHash:
    """Rabin-Karp hashes of word sequences: polynomials of the word hashes in an odd base, modulo 2^64.

    With prefix sums, hashing a window takes one subtraction and one multiplication regardless of its width.
    """

    def __init__(self, word_hashes: np.ndarray, base: int = _HASH_BASE):
        num_words = len(word_hashes)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(num_words, base, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            num_words, pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + widths] - self._sums[starts]
        ) * self._inverse_powers[starts]
