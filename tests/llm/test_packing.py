import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import packing, queries, tokens
from clickloom.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from clickloom.llm.tokens import ID_TYPE, TextEncoder, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\x00\x1c  .,!$'7aJÉßÿµΣİ̌́語\U0001f600",
    "'s",
    "The",
    "<|endoftext|>",
]


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Check that each sequence is contiguous and within capacity, then return the sequence count."""
    rows = packed.sort_values(["sequence_id", "offset"])
    end_offsets = rows.groupby("sequence_id").length.cumsum()
    assert (
        rows.offset == end_offsets - rows.length
    ).all() and end_offsets.max() <= capacity
    return rows.sequence_id.nunique()


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_batch_encoding_matches_per_text_tokenization(name, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer)
    assert encoder.by_word == by_word

    @settings(deadline=None, database=None, derandomize=True, max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            max_size=5,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_WORD_SLOTS", 7)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 300)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = TextEncoder(tokenizer)
    for text in (
        f"The café, the Café. {generate_text(seed, 50, 40)}" for seed in range(20)
    ):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, small):
    packed = queries.packed_documents(spark, small).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in read_document_texts(small).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], ID_TYPE
        )
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, n, n * 4096, len(piece), zlib.crc32(piece.tobytes()))
            for n, piece in pieces
        ]
    assert sorted(map(tuple, packed.iloc[:, :5].to_numpy().tolist())) == sorted(
        expected
    )
    assert (
        validate_and_count_sequences(packed, 4096)
        <= math.ceil(packed.length.sum() / 4096) + 1
    )


def test_sequences_preserve_all_documents_including_edge_cases_and_duplicates(spark):
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, generate_text(0, 900)),
    ]
    pieces = tokenize_into_pieces(
        add_conflicting_columns(make_documents(spark, rows), "length"),
        tokenizer_file(),
        capacity=64,
        end_id=1,
    )
    actual = [
        (str(doc_id), piece.tolist())
        for row in assemble_sequences(
            pack_pieces(add_conflicting_columns(pieces, "piece_key"), 64)
        ).collect()
        for doc_id, piece in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:]),
            strict=True,
        )
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = (
        (str(doc_id), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    )
    assert sorted(actual) == sorted(
        (doc_key, ids[n : n + 64])
        for doc_key, ids in encoded
        for n in range(0, len(ids), 64)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    bin_loads = {}
    for size, bin_id, offset in zip(sizes, *pack_best_fit(sizes, 20), strict=True):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max(
                (load for load in bin_loads.values() if load + size <= 20), default=0
            )
        )
        bin_loads[bin_id] = offset + size


def test_underfilled_sequences_merge_across_groups_in_later_rounds(spark, monkeypatch):
    group_counts, pack_round = [], packing._pack_round
    monkeypatch.setattr(
        packing,
        "_pack_round",
        lambda *args: group_counts.append(args[2]) or pack_round(*args),
    )
    packed = pack_pieces(
        spark.range(3_000).selectExpr("id", "1 + id % 3 AS length"),
        50,
        group_pieces=100,
    ).toPandas()
    assert (
        group_counts[0] == 30
        and group_counts == sorted(set(group_counts), reverse=True)
        and len(group_counts) > 1
    )
    assert (
        sorted(packed.id) == list(range(3_000))
        and validate_and_count_sequences(packed, 50) <= 6_000 / 50 + 4
    )


def test_packing_terminates_when_no_sequences_can_be_merged(spark):
    packed = pack_pieces(
        spark.range(100).selectExpr("6 AS length"), 10, group_pieces=20
    ).toPandas()
    assert validate_and_count_sequences(packed, 10) == 100


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert not queries.build_packing_plan(make_documents(spark, [])).collect()
    for length in ("0", "11", "int(NULL)"):
        with pytest.raises(ValueError, match="length from 1 to 10"):
            pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 10)
