import json
from decimal import Decimal

import pytest

from clickloom.functions.numbers import rounded_ratio
from clickloom.jobs.serving import refresh_dashboard
from clickloom.operators import dashboard
from clickloom.plans import monitoring, monitoring_sql
from clickloom.schemas import SCORE_LOG
from clickloom.session import session_settings
from tests.support import (
    assert_same_table,
    timestamp_at,
    collect_sorted_rows,
    run_duckdb_query,
    table,
)


def make_score_log(spark, *rows):
    typed_rows = [
        (i, session, event_type, *map(Decimal, scores), timestamp_at(t))
        for i, (session, event_type, *scores, t) in enumerate(rows, 1)
    ]
    return table(spark, SCORE_LOG, typed_rows)


def test_payload_contains_metrics_and_recent_rows_from_latest_refresh(spark, tmp_path):
    log_df = make_score_log(
        spark,
        ("s1", "view", "0.6", "0.5", "-0.4", 0),
        ("s1", "cart", "0.7", "0.6", "-0.5", 5),
        ("s1", "purchase", "0.9", "0.8", "-0.7", 10),
        ("s2", "view", "0.5", "0", "-0.4", 10),
    )
    payload_path = tmp_path / "payload.json"
    assert refresh_dashboard(log_df, str(payload_path)).report["recent_views"] == 2
    snapshot_df = refresh_dashboard(
        log_df, str(payload_path), as_of=timestamp_at(60)
    ).rows
    expected_metrics = (4, 1, 2, 1, 1, 1, 0.675, -0.5, 150.0)
    assert collect_sorted_rows(snapshot_df) == [(timestamp_at(60), *expected_metrics)]
    payload = json.loads(payload_path.read_text())
    recent_rows = payload.pop("recent_rows")
    assert payload == dict(zip(dashboard.METRICS, expected_metrics))
    assert [row["id"] for row in recent_rows] == [4, 3, 2, 1]
    assert list(recent_rows[0].values())[2:] == [
        "s2...",
        "view",
        "50.0%",
        "N/A",
        "-0.40",
        "00:00:10",
    ]


def test_empty_log_returns_zero_metrics(spark):
    assert collect_sorted_rows(dashboard.dashboard_snapshot(make_score_log(spark))) == [
        (None, *[0] * 9)
    ]
    assert collect_sorted_rows(dashboard.high_intent_share(make_score_log(spark))) == [
        (0,) * 7
    ]


def test_format_scores_rounds_half_to_even_and_preserves_sign(spark):
    log_df = make_score_log(
        spark,
        ("a", "view", "0.1225", "0.1235", "-0.405", 0),
        ("b", "view", "1", "0.0001", "-0.004", 0),
    )
    formatted_rows = collect_sorted_rows(
        dashboard.format_scores(log_df), "id", "xgb", "mlp", "anomaly"
    )
    assert formatted_rows == [
        (1, "12.2%", "12.4%", "-0.40"),
        (2, "100.0%", "0.0%", "-0.00"),
    ]


@pytest.mark.parametrize(
    ("top", "bottom", "wanted"),
    [
        ("1", "8", "0.13"),
        ("-1", "8", "-0.13"),
        ("1249999999999", "10000000000000", "0.12"),
        ("-0.001", "1", "0.00"),
    ],
)
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(
    spark, top, bottom, wanted
):
    assert (
        spark.sql(f"SELECT string({rounded_ratio(top, bottom, 2)})").first()[0]
        == wanted
    )


def test_score_trend_matches_duckdb_when_session_spans_partitions(spark, awkward):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trends = monitoring.session_score_trend(spark, awkward).toArrow()
    assert_same_table(
        trends, run_duckdb_query(awkward, monitoring_sql.SESSION_SCORE_TREND)
    )
