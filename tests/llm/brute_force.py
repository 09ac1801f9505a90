"""Brute-force reference implementations of the exact operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

Texts = Mapping[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``width`` words. Shorter input yields a single n-gram, and empty input yields none."""
    return (
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )


def deduplicate_substrings(texts: Texts, width: int = 20) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = words_of(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            if (ngram := " ".join(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return deduplicated


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    return set(windows(words_of((text or "").translate(_LOWER)), width))


def find_similar_pairs(
    texts: Texts, threshold: str = "0.75", width: int = 5
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the shingle intersection and union sizes for each document pair that meets the Jaccard threshold."""
    shingle_sets = {
        doc_id: shingle_set(texts[doc_id], width) for doc_id in sorted(texts)
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    sizes = {
        (a, b): (overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlap_counts.items()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    return {
        pair: (overlap, union)
        for pair, (overlap, union) in sizes.items()
        if denominator * overlap >= numerator * union
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def compute_contamination(
    texts: Texts, items: Iterable[tuple[object, str | None]], width: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, matched word positions, and matched benchmark item IDs."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(alphanumeric_words(text), width):
            inverted_index[ngram].add(item_id)
    results = {}
    ngram_lengths = set(map(len, inverted_index))
    for doc_id, text in texts.items():
        words = alphanumeric_words(text)
        matched_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in inverted_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= inverted_index[ngram]
        results[doc_id] = (
            len(words),
            matched_positions,
            sorted(map(str, item_ids - {None})),
        )
    return results
