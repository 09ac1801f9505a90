import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import components, jaccard, queries
from clickloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from clickloom.llm.shingles import build_shingle_sets
from clickloom.schemas import Schema
from clickloom.session import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Generate clusters near the threshold, a chain with disjoint endpoints, heavily duplicated texts, and short texts."""
    variants = [
        apply_random_edits(generate_text(n % 6, 70), n, n % 7) for n in range(240)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[start : start + 60])
        for start in range(0, 300, 6)
    ]
    boilerplate = [
        f"{generate_text('footer', 30)} {generate_text(n, n % 12)}" for n in range(60)
    ]
    short_texts = [generate_text(n, n % 12, 2) for n in range(100)] + [
        "Two Words",
        "two\nWORDS",
        "É",
        "é",
    ]
    texts = [*variants, *chain, *boilerplate, *short_texts, *[variants[3]] * 200]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts)) | EDGE_CASE_TEXTS


def expected_rows(texts, pairs, width: int = 5) -> list[tuple]:
    roots = brute_force.components(texts, pairs)
    return sorted(
        (doc_id, len(brute_force.shingle_set(text, width)), roots[doc_id])
        for doc_id, text in texts.items()
    )


def test_query_matches_brute_force(spark, small):
    texts = read_document_texts(small)
    result_df = queries.near_duplicate_components(spark, small)
    assert sorted(
        collect_sorted_rows(result_df, *result_df.columns[:3])
    ) == expected_rows(texts, brute_force.find_similar_pairs(texts))


@pytest.mark.parametrize(
    ("threshold", "width", "orders", "tile_shingles"),
    [("0.75", 5, 3, 10**6), ("0.75", 5, 6, 1_500), ("0.5", 2, 1, 4_000)],
)
def test_links_and_components_match_brute_force_across_tile_sizes(
    spark, threshold, width, orders, tile_shingles
):
    texts = make_near_duplicate_texts()
    pairs = brute_force.find_similar_pairs(texts, threshold, width)
    join = JaccardJoin(
        make_documents(spark, texts), float(threshold), width, orders, tile_shingles
    )
    assert sorted(
        collect_sorted_rows(join.components().drop("class_id"))
    ) == expected_rows(texts, pairs, width)

    classes = dict(collect_sorted_rows(join.membership(), "doc_id", "class_id"))
    assert classes == brute_force.components(
        texts,
        [
            pair
            for pair, (intersection, union) in pairs.items()
            if intersection == union
        ],
    )
    expected_links = [
        (a, b, *sizes)
        for (a, b), sizes in pairs.items()
        if (classes[a], classes[b]) == (a, b)
    ]
    assert sorted(collect_sorted_rows(join.links().drop("similarity"))) == sorted(
        expected_links
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c", 2: "a b c d", 3: "u v w x y", 4: "u v w x y z q"}
    assert collect_sorted_rows(
        JaccardJoin(make_documents(spark, texts), width=1).links()
    ) == [(1, 2, 3, 4, 0.75)]


def test_additional_orderings_reduce_verifications_without_losing_links(monkeypatch):
    docs = pa.table(
        {"doc_id": range(400), "text": [generate_text(n, 9, 20) for n in range(400)]}
    )
    shingle_sets = build_shingle_sets(docs, width=1)
    _, inverse, counts = np.unique(
        shingle_sets.shingles, return_inverse=True, return_counts=True
    )
    verification_counts = {1: 0, 3: 0}
    links = {}
    count_common = jaccard._Tile._count_common

    def count_common_spy(tile, lists, candidates, bit):
        verification_counts[tile.filters.orders] += len(candidates) * (
            lists[0] is tile.tokens
        )
        return count_common(tile, lists, candidates, bit)

    monkeypatch.setattr(jaccard._Tile, "_count_common", count_common_spy)
    for orders in verification_counts:
        filters = jaccard._Filters(Fraction(3, 4), orders)
        tile = jaccard._Tile(filters.describe(shingle_sets, counts[inverse]), filters)
        links[orders] = [
            tile.verify(probe, tile.candidates(probe))[0].tolist()
            for probe in range(400)
        ]
    assert (
        links[1] == links[3]
        and any(links[3])
        and verification_counts[3] < 0.7 * verification_counts[1]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    join_tiles = JaccardJoin._join_tiles

    def join_tiles_spy(join, tiles, spanning):
        tile_row_counts.extend(
            size
            for *_, size in tiles.groupBy("anchor", "row", "column").count().collect()
        )
        return join_tiles(join, tiles, spanning)

    monkeypatch.setattr(JaccardJoin, "_join_tiles", join_tiles_spy)
    texts = {n: f"{generate_text('template', 100)} serial{n}" for n in range(3_000)}
    components_df = JaccardJoin(
        make_documents(spark, texts), tile_shingles=20_000
    ).components()
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 3_000)
    ]
    assert max(tile_row_counts) < 200 and sum(tile_row_counts) < 1.1 * len(texts)


def test_connected_components_handles_long_paths_and_hubs_across_partitions(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((max(nodes), node) for node in nodes[300:600]),
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = components.connected_components(
            table(spark, Schema(a="bigint", b="bigint"), [*edges, (None, 1)])
        )
    assert dict(collect_sorted_rows(components_df)) == {
        node: root
        for node, root in brute_force.components(nodes, edges).items()
        if node != root
    }


def test_drop_near_duplicates_handles_null_ids_duplicate_ids_and_conflicting_columns(
    spark,
):
    docs = add_conflicting_columns(
        make_documents(
            spark, [(None, "a"), (2, "a"), (2, "a"), (3, "A"), (4, None), (5, None)]
        ),
        "component_id",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(2,), (4,), (5,)]


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert not join.components().collect() and not join.links().collect()
