import zlib

import pytest

from clickloom.llm import queries, sharding
from clickloom.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

TREE = ShardTree.regular(regions=3, racks=2, shards=4)


def compute_shard_assignments(spark, *trees: ShardTree):
    return (
        spark.range(120_000)
        .select(*(tree.shard_of("id").alias(f"in_{n}") for n, tree in enumerate(trees)))
        .toPandas()
    )


def has_contiguous_slots(df) -> bool:
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in df.groupby("shard").slot
    )


def test_query_uses_native_operators_and_rebalances_only_to_new_shard(spark, small):
    sharded_df = queries.document_shards(spark, small)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    rows = sharded_df.toPandas()
    texts = read_document_texts(small)
    encoded = [texts[doc_id].encode() for doc_id in rows.doc_id]
    assert (
        sorted(rows.doc_id) == sorted(texts)
        and set(rows.shard) == set(range(40))
        and has_contiguous_slots(rows)
    )
    assert list(zip(rows["size"], rows.text_crc32)) == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded
    ]
    assert set(rows.grown_shard[rows.grown_shard != rows.shard]) == {40}


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        (Shard(0, 0, 0, 1), Shard(0, 0, 1, 3), Shard(0, 1, 2, 0.5), Shard(5, 0, 3, 5.5))
    )
    row_fractions = (
        compute_shard_assignments(spark, tree)
        .in_0.value_counts(normalize=True)
        .sort_index()
    )
    assert row_fractions.tolist() == pytest.approx([0.1, 0.3, 0.05, 0.55], abs=0.005)


def test_adding_region_causes_minimal_data_movement(spark):
    assignments = compute_shard_assignments(
        spark, TREE, TREE.grown(), TREE.grown().grown()
    )
    for before, after, new_shard in (
        (assignments.in_0, assignments.in_1, 24),
        (assignments.in_1, assignments.in_2, 25),
    ):
        assert set(after[before != after]) == {new_shard} and (
            after == new_shard
        ).mean() == pytest.approx(1 / (new_shard + 1), rel=0.06)


def test_adding_shard_to_rack_moves_rows_only_to_subtrees_with_increased_weight(spark):
    expanded_tree = TREE.grown(region=1, rack=0)
    paths = {shard.shard: shard[:3] for shard in expanded_tree.shards}
    for before, after in (
        compute_shard_assignments(spark, TREE, expanded_tree)
        .query("in_0 != in_1")
        .drop_duplicates()
        .itertuples(index=False)
    ):
        level = next(
            level
            for level in (1, 2, 3)
            if paths[before][:level] != paths[after][:level]
        )
        assert paths[after][:level] == paths[24][:level]


def test_slots_are_independent_of_partitioning_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_ROWS", 50)
    skewed_df = spark.range(6_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS source"
    )
    first, second = (
        assign_shards(skewed_df.repartition(n), TREE, "source", ["id"]) for n in (1, 7)
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(
        second
    ) and has_contiguous_slots(first.toPandas())
    assert first.where("source = 'hot'").select("shard").distinct().count() == 1


def test_writes_edge_case_and_duplicate_rows_with_original_columns(spark, tmp_path):
    docs = add_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS.items(), *[(None, "a"), (1, "b")] * 3])
    )
    write_shards(assign_shards(docs, TREE), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert (
        len(rows) == docs.count()
        and has_contiguous_slots(rows)
        and set(rows.lane) == {"clash"}
    )
    assert all(
        Shard(*location) in TREE.shards
        for location in zip(rows.region, rows.rack, rows.shard)
    )
    assert not assign_shards(make_documents(spark, []), TREE).collect()


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0, 1), Shard(1, 0, 1)), (Shard(0, 0, 0, 0.0),)]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
