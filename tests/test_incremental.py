"""Tests for jobs that incrementally update a stored table."""

from datetime import date

import pytest

from clickloom.jobs import incremental
from clickloom.jobs.incremental import SessionFeatureTable, UserActivityTable
from clickloom.jobs.scoring import backfill_scores
from clickloom.operators import skew
from clickloom.operators.sessions import session_features
from clickloom.operators.skew import LookupTable
from clickloom.operators.summary import Summary
from clickloom.sources.batches import HashPartitionedTable
from tests.support import timestamp_at, make_event_log, collect_sorted_rows

DAY = 86_400


def make_events(spark, *rows):
    return make_event_log(
        spark,
        [dict(zip(("user_session", "event_type", "product_id"), row)) for row in rows],
    )


def make_distinct_views(spark, num_sessions: int, views_per_session: int):
    """Create view events whose products, categories and brands are unique within each session."""
    return spark.range(num_sessions * views_per_session).selectExpr(
        f"string(id % {num_sessions}) AS user_session",
        "'view' AS event_type",
        f"id div {num_sessions} AS product_id",
        "string(product_id) AS category_code",
        "string(product_id) AS brand",
        "double(product_id) AS price",
    )


def test_merge_rewrites_only_affected_sessions_and_is_idempotent(spark, tmp_path):
    first_df = make_events(
        spark,
        ("a", "view", 1),
        ("b", "purchase", 1),
        ("c", "view", 1),
        ("d", "view", 1),
    )
    second_df = make_events(
        spark, ("a", "view", 1), ("b", "view", 2), ("c", "purchase", 3)
    )
    for events_df, batch_id in (
        (first_df, 0),
        (second_df, 5),
        (second_df, 5),
        (first_df, 0),
    ):
        SessionFeatureTable(spark, str(tmp_path)).merge(events_df, batch_id)
    table = SessionFeatureTable(spark, str(tmp_path))
    assert collect_sorted_rows(
        table.changes_after(0), "user_session", "n", "np", "label", "outcome"
    ) == [
        ("a", 2, 1, 0, "updated"),
        ("b", 1, 1, 1, "inserted"),
        ("c", 1, 1, 1, "updated"),
        ("d", 1, 1, 0, "kept"),
    ]
    assert spark.read.parquet(str(tmp_path / "totals" / "batch=5")).count() == 3
    with pytest.raises(ValueError, match="cannot follow"):
        table.merge(second_df, 3)


def test_small_batch_prunes_partitions_of_large_compacted_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(HashPartitionedTable, "PART_ROWS", 100)
    monkeypatch.setattr(incremental, "BATCHES_PER_COMPACTION", 2)
    rows_read = []
    original_attach = LookupTable.attach
    monkeypatch.setattr(
        LookupTable,
        "attach",
        lambda lookup, facts: rows_read.append(facts.count())
        or original_attach(lookup, facts),
    )
    table = SessionFeatureTable(spark, str(tmp_path))
    full_batch_df = make_events(spark, *((str(i), "view", 1) for i in range(3_000)))
    for batch_id, events_df in enumerate(
        (full_batch_df, full_batch_df, make_events(spark, ("7", "cart", 2)))
    ):
        table.merge(events_df, batch_id)
    assert rows_read[0] == 6_000 and rows_read[1] < 3_000 / 20
    assert collect_sorted_rows(
        table.read().where("n <> 2"), "user_session", "n", "np"
    ) == [("7", 3, 2)]


def test_products_categories_and_brands_share_fact_rows(spark, tmp_path):
    SessionFeatureTable(spark, str(tmp_path)).merge(
        make_distinct_views(spark, 100, 5), 0
    )
    assert spark.read.parquet(str(tmp_path / "facts" / "batch=0")).count() == 500


def test_batch_too_large_to_broadcast_shuffles_only_affected_session_facts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    rows_shuffled = []
    original_join = skew.salted_join
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda facts, *args: rows_shuffled.append(facts.count())
        or original_join(facts, *args),
    )
    table = SessionFeatureTable(spark, str(tmp_path))
    existing_df = make_distinct_views(spark, 3_000, 2)
    incoming_df = make_distinct_views(spark, 50, 3)
    table.merge(existing_df, 0)
    table.merge(incoming_df, 1)
    assert rows_shuffled == [50 * (2 + 3)]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        session_features(existing_df.union(incoming_df))
    )


def test_changes_after_shuffles_stored_totals_once(spark, tmp_path):
    table = SessionFeatureTable(spark, str(tmp_path))
    table.merge(
        make_events(spark, ("a", "view", 1), ("a", "purchase", 1), ("b", "view", 1)), 0
    )
    table.merge(
        make_events(
            spark,
            ("a", "purchase", 2),
            ("b", "cart", 1),
            ("c", "view", 1),
            ("d", "purchase", 1),
        ),
        1,
    )
    changes_df = table.changes_after(0)
    assert (
        changes_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert collect_sorted_rows(changes_df, "user_session", "outcome") == [
        ("a", "kept"),
        ("b", "updated"),
        ("c", "inserted"),
    ]


def test_merge_supports_store_with_non_dense_facts(spark, tmp_path, monkeypatch):
    table = SessionFeatureTable(spark, str(tmp_path))
    existing_df = make_distinct_views(spark, 20, 3)
    incoming_df = make_distinct_views(spark, 10, 4)
    with monkeypatch.context() as patch:
        patch.setattr(Summary, "dense_facts", Summary.facts)
        table.merge(existing_df, 0)
    table.merge(incoming_df, 1)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        session_features(existing_df.union(incoming_df))
    )


def test_refresh_updates_idle_user_recency_and_is_idempotent(spark, tmp_path):
    visits = [(1, 0), (2, 0), (2, 7), (3, 13), (3, 14)]
    events_df = make_event_log(
        spark,
        [
            {"user_id": user_id, "event_time": timestamp_at(day * DAY), "product_id": 9}
            for user_id, day in visits
        ],
    )
    table = UserActivityTable(spark, str(tmp_path))
    for day in (8, 15, 15):
        table.advance(events_df, date(2019, 10, day))
    assert collect_sorted_rows(
        table.read(),
        "user_id",
        "total_events",
        "unique_products",
        "recency_days",
        "outcome",
    ) == [
        (1, 1, 1, 14, "idle"),
        (2, 2, 1, 7, "active"),
        (3, 1, 1, 1, "new"),
    ]


def test_single_day_backfill_includes_full_last_window_and_preserves_other_days(
    spark, tiny, tmp_path
):
    # The last window of the first day ends ten minutes past midnight.
    events = [
        {"user_session": "s", "event_time": timestamp_at(second)}
        for second in (DAY - 1, DAY + 1, DAY + 7_200)
    ]
    backfill_scores(make_event_log(spark, events), tiny, str(tmp_path))
    rescored_df = backfill_scores(
        make_event_log(spark, events * 2), tiny, str(tmp_path), date(2019, 10, 1)
    ).rows
    assert [n for _, n in collect_sorted_rows(rescored_df, "window_start", "n")] == [
        4,
        1,
    ]
