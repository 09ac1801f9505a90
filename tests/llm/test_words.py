import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.arrays import merge_intervals
from clickloom.llm.words import ALPHANUMERIC, VERBATIM, RollingHash, Words, text_slices
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\x00\x1f aAbZ_9.é\U0001f600", max_size=30), max_size=6
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    for rule, reference_split in (
        (VERBATIM, brute_force.words_of),
        (ALPHANUMERIC, brute_force.alphanumeric_words),
    ):
        words = Words(pa.array(texts, pa.string()), rule)
        actual = [word.decode() for word in words.strings().to_pylist()]
        assert [
            actual[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
        ] == list(map(reference_split, texts))


def test_word_hash_depends_on_every_byte():
    distinct_words = {
        "a" * prefix_len + middle + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(12)
        for middle in "ab\x00"
    }
    hashes = (
        Words(pa.array([" ".join(sorted(distinct_words))] * 2), VERBATIM)
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words) and (hashes[0] == hashes[1]).all()


@hypothesis_settings
@given(st.lists(st.sampled_from("abc"), max_size=60), st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_are_equal(tokens, width):
    words = Words(pa.array([" ".join(tokens)]), VERBATIM)
    starts = words.windows(width)[1]
    hashes = RollingHash(words.hashes()).of(starts, width)
    windows = [tuple(tokens[n : n + width]) for n in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([-(2**63), 0, 2**63 - 1]),
            st.integers(0, 30),
            st.integers(1, 8),
        )
    )
)
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    keys, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_intervals(keys, starts, starts + lengths)))
    covered = {
        (key, position)
        for key, start, length in intervals
        for position in range(start, start + length)
    }
    assert [
        (key, position)
        for key, start, stop in merged
        for position in range(start, stop)
    ] == sorted(covered)
    assert not covered & {(key, stop) for key, _, stop in merged}


def test_slices_cover_all_rows_and_exceed_size_limit_by_at_most_one_text():
    texts = ["x" * size for size in (10, 5_000, 0, 700, 700, 700, 1)]
    batches = [texts[row_slice] for row_slice in text_slices(pa.array(texts), 1_000)]
    assert sum(batches, []) == texts and all(
        len("".join(batch[:-1])) < 1_000 for batch in batches
    )
