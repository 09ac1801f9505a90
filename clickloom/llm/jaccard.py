"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Two sets that meet the threshold share a prefix token under *every* global token ordering (Rong et
al., 2013). The first ordering, by ascending document frequency, generates the candidates; the
others prune them before any intersection is computed.

1. Compute shingle document frequencies over the whole corpus. Each set keeps only shingles that
   occur in another document, and is pruned if its prefix has none of them. Identical sets are
   collapsed into one equivalence class.
2. Assign each prefix token an *anchor*, the most typical set containing it. The sets of all tokens
   with the same anchor form a neighbourhood, which co-locates every candidate pair without
   materializing a row per pair.
3. Join each neighbourhood in tiles of bounded size, no larger than a task's even share of the data.
   Apply the positional filter, then the remaining prefix filters, then the exact intersection.
4. Finally, compare tiles of the same neighbourhood with each other. When only components are needed,
   sets already connected to the anchor are not compared again, so the cost of a large cluster of
   near-duplicates is linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import extend, named_exprs
from clickloom.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    stable_argsort,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    mix64,
)
from clickloom.llm.components import connected_components
from clickloom.llm.corpus import (
    deduplicate_by_doc_id,
    num_partitions_for,
    materialize_step,
    exclude_documents,
)
from clickloom.llm.shingles import ShingleSets, with_document_frequencies
from clickloom.llm.words import factorize_hashes
from clickloom.operators.skew import LookupTable, salted_join

# `marks` holds one bitmask per shingle: bit k is set if the shingle is in the set's prefix under ordering k.
_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, oddness double, prefix int, shared array<long>, marks array<tinyint>"
_LINKS_SCHEMA = "left_id long, right_id long, n_common long, n_union long"
_MAX_ORDERS = 6
_PRESENT = 1 << _MAX_ORDERS
# Fixed per-set overhead added to the shingle count. Limits the number of pairs in a tile of very small sets.
_SET_WEIGHT = 100
# Smaller tiles would cost more to set up than to join.
_MIN_TILE_SHINGLES = 10_000


@dataclass(frozen=True)
class _Filters:
    """Filtering logic for a batch of sets or a tile, given a threshold and a number of global orderings."""

    threshold: Fraction
    orders: int

    def reaches(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the threshold. Accepts arrays or Spark columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * (size + other_size)

    def describe(self, sets: ShingleSets, frequencies: np.ndarray) -> pa.Table:
        """Build ``_SETS_SCHEMA`` rows. Unique shingles sort first in every ordering, so they only shorten the prefix."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.diff(sets.bounds)
        n_shared = reduce_lists(np.add, frequencies > 1, sets.bounds, np.int64)
        min_overlap = np.maximum(-(-sizes * numerator // denominator), 1)
        prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
        doc_indices = parent_indices(sizes)
        keep_mask = (frequencies > 1) & (prefix_lengths > 0)[doc_indices]
        doc_indices = doc_indices[keep_mask]
        shingles = sets.shingles[keep_mask]
        frequencies = frequencies[keep_mask]
        offsets = lengths_to_offsets(n_shared * (prefix_lengths > 0))
        in_prefix = (
            np.arange(len(doc_indices)) - offsets[doc_indices]
            < prefix_lengths[doc_indices]
        )

        frequency_order = np.lexsort((frequencies, doc_indices))
        bitmasks = np.zeros(len(doc_indices), np.int8)
        bitmasks[frequency_order[in_prefix]] = 1
        for order in range(1, self.orders):
            hash_order = np.lexsort((mix64(shingles + order), doc_indices))
            bitmasks[hash_order[in_prefix]] |= 1 << order

        spans = zip(prefix_lengths, sets.bounds, sets.bounds[1:])
        digests = [
            xxhash.xxh3_128_digest(sets.shingles[start:stop]) if prefix else None
            for prefix, start, stop in spans
        ]
        return pa.table(
            {
                "doc_id": sets.doc_ids,
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "oddness": (
                    sizes - n_shared + reduce_lists(np.add, 1 / frequencies, offsets)
                )
                / np.maximum(sizes, 1),
                "prefix": prefix_lengths.astype(np.int32),
                "shared": to_list_array(
                    offsets, shingles[frequency_order].view(np.int64)
                ),
                "marks": to_list_array(offsets, bitmasks[frequency_order]),
            }
        )


class _Tile:
    """Sets in probe order, with an inverted index on their prefixes under the first ordering."""

    def __init__(self, sets: pa.Table, filters: _Filters):
        self.filters = filters
        self.sizes = sets["n_shingles"].to_numpy()
        shingles, self.bounds = flatten_list_array(sets["shared"])
        self.marks = flatten_list_array(sets["marks"])[0] | _PRESENT
        self.tokens, unique_indices = factorize_hashes(shingles)
        self.probe_marks = np.zeros(len(unique_indices), np.int8)
        self.prefixes = [self._marked(1 << order) for order in range(filters.orders)]

        tokens, offsets = self.prefixes[0]
        self.holders = parent_indices(np.diff(offsets))
        self.remaining = np.diff(self.bounds)[self.holders] - (
            np.arange(len(tokens)) - offsets[self.holders]
        )
        self.postings = stable_argsort(tokens)
        runs = run_offsets(tokens[self.postings])
        self.next_posting, self.later_postings = np.empty((2, len(tokens)), np.int64)
        self.next_posting[self.postings] = np.arange(1, len(tokens) + 1)
        self.later_postings[self.postings] = np.repeat(
            runs[1:], np.diff(runs)
        ) - np.arange(1, len(tokens) + 1)

    def _marked(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        has_bit = self.marks & bit > 0
        return self.tokens[has_bit], lengths_to_offsets(
            reduce_lists(np.add, has_bit, self.bounds, np.int64)
        )

    def _count_common(
        self,
        token_lists: tuple[np.ndarray, np.ndarray],
        candidates: np.ndarray,
        bit: int,
    ) -> np.ndarray:
        tokens, offsets = token_lists
        lengths = offsets[candidates + 1] - offsets[candidates]
        in_probe = (
            self.probe_marks[tokens[concat_ranges(offsets[candidates], lengths)]] & bit
            > 0
        )
        return np.add.reduceat(
            in_probe, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def candidates(self, probe: int) -> np.ndarray:
        """Return the later sets that share a prefix token with ``probe`` and pass the positional filter."""
        prefix_slice = slice(*self.prefixes[0][1][probe : probe + 2])
        hits = self.postings[
            concat_ranges(
                self.next_posting[prefix_slice], self.later_postings[prefix_slice]
            )
        ]
        set_indices = self.holders[hits]
        max_overlap = np.minimum(
            self.remaining[hits],
            np.repeat(self.remaining[prefix_slice], self.later_postings[prefix_slice]),
        )
        candidate_indices = set_indices[
            self.filters.reaches(
                max_overlap, self.sizes[probe], self.sizes[set_indices]
            )
        ]
        return np.flatnonzero(np.bincount(candidate_indices))

    def verify(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates that pass the remaining prefix filters and the threshold, with their intersection sizes."""
        probe_slice = slice(*self.bounds[probe : probe + 2])
        self.probe_marks[self.tokens[probe_slice]] = self.marks[probe_slice]
        for order in range(1, self.filters.orders):
            candidates = candidates[
                self._count_common(self.prefixes[order], candidates, 1 << order) > 0
            ]
        n_common = self._count_common((self.tokens, self.bounds), candidates, _PRESENT)
        self.probe_marks[self.tokens[probe_slice]] = 0
        is_similar = self.filters.reaches(
            n_common, self.sizes[probe], self.sizes[candidates]
        )
        return candidates[is_similar], n_common[is_similar]


def _find_tile_links(
    sets: pa.Table, filters: _Filters, spanning: bool
) -> Iterator[np.ndarray]:
    """Yield links from probe sets to later indexed sets, as matrices with one row per ``_LINKS_SCHEMA`` field."""
    sets = sets.sort_by(
        [("probes", "descending"), ("oddness", "ascending"), ("doc_id", "ascending")]
    )
    tile = _Tile(sets, filters)
    ids = sets["doc_id"].to_numpy()
    is_indexed = sets["indexed"].to_numpy()
    components = factorize_hashes(sets["component_id"].to_numpy())[0].copy()
    for probe in range(min(pc.sum(sets["probes"]).as_py(), len(sets) - 1)):
        is_eligible = is_indexed & (components != components[probe])
        if not is_eligible[probe + 1 :].any():
            continue
        candidates = tile.candidates(probe)
        if not len(candidates := candidates[is_eligible[candidates]]):
            continue
        candidates, n_common = tile.verify(probe, candidates)
        if spanning:
            linked_components, first_indices = np.unique(
                components[candidates], return_index=True
            )
            components[np.isin(components, linked_components)] = components[probe]
            candidates = candidates[first_indices]
            n_common = n_common[first_indices]
        n_union = tile.sizes[probe] + tile.sizes[candidates] - n_common
        yield np.stack(
            (
                np.minimum(ids[probe], ids[candidates]),
                np.maximum(ids[probe], ids[candidates]),
                n_common,
                n_union,
            )
        )


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lower-cased, and shingles are compared by 64-bit hash. A
    text shorter than ``width`` words forms one shingle. A null or blank text has an empty set and no
    links, and an empty input returns no rows. Only ``doc_id`` and ``text`` are read; see
    :func:`deduplicate_by_doc_id` for null and duplicate ids. ``orders`` and ``tile_shingles`` (about half
    the maximum number of shingles a task holds at once) affect performance but never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        orders: int = 3,
        tile_shingles: int = 1_000_000,
    ):
        if not 0 < threshold <= 1 or width < 1 or not 1 <= orders <= _MAX_ORDERS:
            raise ValueError(
                f"need a threshold in (0, 1], a positive width and 1 to {_MAX_ORDERS} orders"
            )
        self._filters = _Filters(
            Fraction(threshold).limit_denominator(1_000_000), orders
        )
        self._sets = materialize_step(
            with_document_frequencies(
                deduplicate_by_doc_id(docs), width, self._filters.describe, _SETS_SCHEMA
            )
        )
        self._classes = materialize_step(
            self._sets.where("prefix > 0")
            .groupBy("digest")
            .agg(*named_exprs(class_id="min(doc_id)"))
        )
        self._members = materialize_step(self._neighbourhoods())
        total_weight = self._members.agg(F.sum("weight")).first()[0] or 0
        weight_per_partition = total_weight // num_partitions_for(
            docs.sparkSession, total_weight, tile_shingles
        )
        self._tile_shingles = min(
            max(weight_per_partition, _MIN_TILE_SHINGLES), tile_shingles
        )
        part_counts = self._members.groupBy("anchor").agg(
            *named_exprs(parts=self._parts_of("true"))
        )
        self._split = LookupTable(part_counts.where("parts > 1"), ["anchor"])

    def _parts_of(self, condition: str) -> str:
        """Return a SQL aggregate for the number of parts needed to hold the members matching ``condition``."""
        return f"int(least(ceil(sum(if({condition}, weight, 0)) / {self._tile_shingles}), count_if({condition})))"

    def _neighbourhoods(self) -> DataFrame:
        """Return ``anchor``, ``doc_id`` and ``weight`` for each class that shares a prefix token with another."""
        representatives = self._classes.selectExpr("class_id AS doc_id")
        prefixes = self._sets.where("prefix > 0").selectExpr(
            "doc_id",
            "n_shingles",
            "oddness",
            "size(shared) AS n_shared",
            "slice(shared, 1, prefix) AS tokens",
        )
        postings = (
            prefixes.join(representatives, "doc_id", "left_semi")
            .select("*", F.posexplode("tokens"))
            .drop("tokens")
        )
        token_aggs = named_exprs(
            anchor="min(struct(oddness, doc_id)).doc_id",
            smallest="min(n_shingles)",
            holders="count(*)",
        )
        token_anchors = (
            postings.groupBy("col")
            .agg(*token_aggs)
            .where("holders > 1")
            .drop("holders")
        )
        positional_filter = self._filters.reaches(
            F.expr("CAST(n_shared - pos AS long)"),
            F.col("n_shingles"),
            F.col("smallest"),
        )
        members = salted_join(postings.drop("oddness"), token_anchors, ["col"]).where(
            positional_filter
        )
        return members.selectExpr(
            "anchor", "doc_id", f"n_shared + {_SET_WEIGHT} AS weight"
        ).distinct()

    def _join_tiles(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        filters = self._filters
        column_names = [field.split()[0] for field in _LINKS_SCHEMA.split(",")]

        def join_tile(sets: pa.Table) -> pa.Table:
            links = np.hstack(
                [np.empty((4, 0), np.int64), *_find_tile_links(sets, filters, spanning)]
            )
            return pa.table(list(links), column_names)

        # Filter before the shuffle: most sets are exact duplicates or belong to no tile.
        tiled_ids = LookupTable(
            extend(tiles.select("doc_id").distinct(), needed="true"), ["doc_id"]
        )
        sets = (
            tiled_ids.attach(self._sets.where("prefix > 0"))
            .where("needed")
            .drop("digest", "prefix", "needed")
        )
        return materialize_step(
            tiles.join(sets, "doc_id")
            .groupBy("anchor", "row", "column")
            .applyInArrow(join_tile, _LINKS_SCHEMA)
        )

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        return self._join_tiles(tiles, spanning=True).select("right_id", "left_id")

    def _within_parts(self) -> DataFrame:
        """Build one tile per neighbourhood part, replicating the anchor to each so that the parts can connect."""
        members = self._split.attach(self._members).fillna(1, "parts")
        row_expr = "explode(if(doc_id = anchor, sequence(0, parts - 1), array(pmod(hash(doc_id), parts))))"
        return extend(
            extend(members, row=row_expr),
            column="row",
            probes="true",
            indexed="true",
            component_id="doc_id",
        )

    def _between_parts(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair of members in a neighbourhood, unless both are ``settled``.

        Unsettled members are assigned to the first parts and settled members to the rest. Each unsettled
        part is paired with itself and with every later part, one tile per pair.
        """
        count_aggs = named_exprs(
            n_open=self._parts_of("NOT settled"), n_settled=self._parts_of("settled")
        )
        with_counts = (
            LookupTable(members.groupBy("anchor").agg(*count_aggs), ["anchor"])
            .attach(members)
            .where("n_open > 0")
        )
        with_part = extend(
            with_counts,
            part="if(settled, n_open + pmod(hash(doc_id), n_settled), pmod(hash(doc_id), n_open))",
        )
        part_pairs = extend(
            with_part,
            other="explode(sequence(0, if(settled, n_open, n_open + n_settled) - 1))",
        )
        role_exprs = {"probes": "part <= other", "indexed": "part >= other"}
        return extend(
            part_pairs,
            row="least(part, other)",
            column="greatest(part, other)",
            **role_exprs,
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``class_id``, the smallest id with the same non-empty set."""
        sets = self._sets.select("doc_id", "n_shingles", "digest")
        singletons = sets.where("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id AS class_id"
        )
        with_class_id = salted_join(
            sets.where("digest IS NOT NULL"), self._classes, ["digest"]
        )
        return singletons.unionByName(with_class_id.drop("digest"))

    def links(self) -> DataFrame:
        """Return all similar class pairs: ``left_id`` < ``right_id``, ``n_common``, ``n_union`` and ``similarity``.

        Together with :meth:`membership`, this is the full join result. A cluster of n distinct near-duplicates
        has up to n(n-1)/2 links, so use :meth:`components` unless the pairs themselves are needed.
        """
        tiles = self._between_parts(
            extend(self._members, settled="false", component_id="doc_id")
        )
        return extend(
            self._join_tiles(tiles, spanning=False).distinct(),
            similarity="n_common / n_union",
        )

    def components(self) -> DataFrame:
        """Return :meth:`membership` plus ``component_id``, the smallest ``doc_id`` in the connected component."""
        roots = connected_components(self._spanning_links(self._within_parts()))
        if not self._split.rows.isEmpty():
            members = self._split.attach(self._members).where("parts > 1")
            members = _with_component_id(
                _with_component_id(members, roots, "doc_id", "component_id"),
                roots,
                "anchor",
                "anchor_root",
            )
            members = materialize_step(
                extend(members, settled="component_id = anchor_root")
            )
            if not members.where("NOT settled").isEmpty():
                roots = connected_components(
                    roots.union(self._spanning_links(self._between_parts(members)))
                )
        labelled = _with_component_id(
            self.membership(), roots, "class_id", "component_id"
        )
        return labelled.select("doc_id", "n_shingles", "component_id", "class_id")


def _with_component_id(
    df: DataFrame, roots: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component id of the node in ``key_col``."""
    return extend(
        salted_join(df, roots.toDF(key_col, output_col), [key_col]),
        **{output_col: f"coalesce({output_col}, {key_col})"},
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each :class:`JaccardJoin` component, preserving all columns."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        return (
            JaccardJoin(df, threshold, width)
            .components()
            .where("doc_id <> component_id")
        )

    return exclude_documents(docs, find_duplicates)
