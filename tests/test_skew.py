"""Test skew handling with a hot key in a third of the rows. Results must be exact and the key split across tasks."""

import pytest

from clickloom.operators import skew
from clickloom.operators.summary import Summary
from clickloom.session import session_settings
from tests.support import collect_sorted_rows

SUMMARY = Summary(
    sums={"total": "id"},
    least={"low": "id"},
    greatest={"high": "tag"},
    distinct={"items": "item", "tags": "tag"},
)
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(0, 150_000, 1, 32).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id % 1999) AS key",
        "if(id % 11 = 0, NULL, id div 7) AS item",
        "if(id % 5 = 0, NULL, string(id % 13)) AS tag",
    )


@pytest.fixture(scope="module")
def expected(spark, skewed):
    aggregates = "sum(id), min(id), max(tag), count(DISTINCT item), count(DISTINCT tag)"
    return collect_sorted_rows(
        spark.sql(f"SELECT key, {aggregates} FROM {{rows}} GROUP BY key", rows=skewed)
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_only_skewed_key(skewed):
    is_hot_key, num_buckets = skew.find_hot_keys(skew.skew_sample(skewed), ["key"])
    assert 2_500 < 50_000 / num_buckets < 10_000
    assert collect_sorted_rows(skewed.where(is_hot_key).select("key").distinct()) == [
        (-1,)
    ]
    assert (
        skew.find_hot_keys(skew.skew_sample(skewed.where("key >= 0")), ["key"]) is None
    )


@pytest.mark.parametrize("believed_hot", [None, "true", "false"])
def test_aggregates_do_not_depend_on_hot_key_detection(skewed, expected, believed_hot):
    sample_df = believed_hot and skewed.where(believed_hot)
    assert (
        collect_sorted_rows(SUMMARY.aggregate(skewed, ["key"], sample_df)) == expected
    )


def test_merged_partial_aggregates_match_full_aggregation(skewed, expected):
    first_df, second_df = (
        SUMMARY.facts(skewed.where(f"id % 2 = {parity}"), ["key"]) for parity in (0, 1)
    )
    assert (
        collect_sorted_rows(
            SUMMARY.totals(SUMMARY.merge(first_df.union(second_df), ["key"]), ["key"])
        )
        == expected
    )


def test_merged_dense_partial_aggregates_match_full_aggregation(skewed, expected):
    first_df, second_df = (
        SUMMARY.dense_facts(skewed.where(f"id % 2 = {parity}"), ["key"])
        for parity in (0, 1)
    )
    merged_df = SUMMARY.over_facts().dense_facts(first_df.union(second_df), ["key"])
    assert collect_sorted_rows(SUMMARY.totals(merged_df, ["key"])) == expected


def test_salted_join_on_large_lookup_is_balanced_and_matches_unsalted_join(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    names_df = spark.range(-1, 1_000).selectExpr("id AS key", "string(id) AS name")
    lookup = skew.LookupTable(names_df, ["key"])
    assert (
        not lookup.is_small and skew.LookupTable(names_df.limit(100), ["key"]).is_small
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        salted_df = lookup.attach(skewed)
        unsalted_df = skewed.join(names_df, "key", "left")
        assert largest_task_share(salted_df) < 0.25 < largest_task_share(unsalted_df)
        assert collect_sorted_rows(
            salted_df, "count(*)", "sum(hash(*))"
        ) == collect_sorted_rows(unsalted_df, "count(*)", "sum(hash(*))")


def test_dedupe_within_batches_preserves_distinct_rows_and_bounds_duplicates(skewed):
    hot_key_df = skewed.where("key = -1").select("key", "tag")
    deduped_rows = collect_sorted_rows(skew.dedupe_within_batches(hot_key_df))
    assert (
        set(deduped_rows) == set(collect_sorted_rows(hot_key_df.distinct()))
        and len(deduped_rows) <= 32 * 14
    )
