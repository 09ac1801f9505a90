"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickloom.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from clickloom.llm.words import VERBATIM, Words, factorize_hashes, text_batches

PIECES = "doc_id long, piece int, start long, length long, ids binary"
ID_TYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 << 20

# Per-worker cache sizes: a hash table of words and a flat array of their token ids, about 32 MB each.
_WORD_SLOTS = 1 << 21
_REMEMBERED_IDS = 1 << 24
_WORD = np.dtype([("hash", "<u8"), ("start", "<i4"), ("count", "<i4")])
_TEXTS_PER_CALL = 256
_SLICE_BYTES = 1 << 19
# Matches Latin-1 letters followed by any punctuation that a word-level tokenizer splits off.
_PLAIN_WORD = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)$"
_PROBE = "It's  THE Café,\tthe café!!\n 42 x.y (Ünï) é? a.,;:!?#$%&* b"

# The concatenated token ids of all texts, and the token count per text.
Encoded = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Encodes text columns to the same token ids as the wrapped ``tokenizers`` tokenizer.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes words independently.
    In that case each distinct word is encoded once and cached by its 64-bit hash, which is many times
    faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()
        probe = pa.array([_PROBE])
        self.by_word = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        self.by_word &= np.array_equal(
            self.encode(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a text column, treating nulls as empty strings."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        return (
            self._look_up(texts, self._encode_variants)
            if self.by_word
            else self._encode_whole(texts)
        )

    def _forget(self) -> None:
        self._words = np.zeros(_WORD_SLOTS, _WORD)
        self._ids = np.empty(0, np.uint16)

    def _remember(self, ids: np.ndarray) -> None:
        """Append token ids to the cache in place, using uint16 until an id requires a wider dtype."""
        n_cached = len(self._ids)
        self._ids = self._ids.astype(
            np.result_type(self._ids, np.min_scalar_type(ids.max(initial=0))),
            copy=False,
        )
        self._ids.resize(n_cached + len(ids), refcheck=False)
        self._ids[n_cached:] = ids

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        ids, counts = [np.empty(0, ID_TYPE)], []
        for batch in batched(
            texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False),
            _TEXTS_PER_CALL,
        ):
            strings = [text.decode(errors="replace") for text in batch]
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_variants(self, words: pa.Array) -> Encoded:
        """Encode words, normalizing plain words so that case and punctuation variants share cache entries."""
        words = words.view(pa.string())
        normalized = pc.ascii_lower(
            pc.replace_substring_regex(words, _PLAIN_WORD, r"\1 \2")
        )
        return self._look_up(
            pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words),
            self._encode_whole,
        )

    def _look_up(
        self, texts: pa.Array, encode_uncached: Callable[[pa.Array], Encoded]
    ) -> Encoded:
        """Encode texts using the word cache, passing each distinct cache miss to ``encode_uncached`` once."""
        words = Words(texts, VERBATIM)
        hashes = words.hashes()
        slots = (hashes % _WORD_SLOTS).view(np.int64)
        entries = self._words.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)

        codes, unique_indices = factorize_hashes(hashes[misses])
        unique_misses = misses[unique_indices]
        ids, counts = encode_uncached(words.strings(unique_misses))
        new_entries = np.rec.fromarrays(
            (
                hashes[unique_misses],
                len(self._ids) + lengths_to_offsets(counts)[:-1],
                counts,
            ),
            dtype=_WORD,
        )
        self._remember(ids)
        self._words[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[codes],
        )

        counts = entries["count"].astype(np.int64)
        return self._ids[concat_ranges(entries["start"], counts)].astype(
            ID_TYPE
        ), reduce_lists(np.add, counts, words.bounds)


def _get_worker_encoder(shared: SimpleNamespace) -> TextEncoder:
    """Lazily build the encoder and cache it on the broadcast value, so a worker reuses it across tasks."""
    if shared.encoder is None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(shared.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        shared.encoder = TextEncoder(tokenizer)
    return shared.encoder


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Each row is a separate document regardless of its id, and null or empty text
    produces only ``end_id``. ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if capacity < 1 or Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"need a positive capacity and a tokenizer of at most {MAX_TOKENIZER_BYTES} bytes"
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            ids, counts = _get_worker_encoder(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            n_pieces = -(-counts // capacity)
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize, ids
                    ),
                }
            )

    return docs.selectExpr("CAST(doc_id AS long)", "text").mapInArrow(
        tokenize_batches, PIECES
    )
