"""Tests that compare sketch-based approximate queries with exact results."""

import pandas as pd
import pytest

from clickloom.plans import (
    events,
    monitoring,
    monitoring_sql,
    streams,
    users,
    users_sql,
)
from tests.support import run_duckdb_query


def assert_close_counts(estimates: pd.DataFrame, exact: pd.DataFrame) -> None:
    assert list(estimates.columns) == list(exact.columns)
    assert (
        estimates.iloc[:, :2].to_numpy().tolist()
        == exact.iloc[:, :2].to_numpy().tolist()
    )
    assert estimates.iloc[:, 2:].to_numpy() == pytest.approx(
        exact.iloc[:, 2:].to_numpy(), rel=0.03, abs=1
    )


def test_daily_reach(spark, small):
    exact_sql = """
        WITH timed AS (SELECT *, event_time::DATE AS day, nullif(user_session, '') AS visit FROM shop_events)
        SELECT event_date, count(*) FILTER (today) AS events, count(DISTINCT visit) FILTER (today) AS sessions,
            count(DISTINCT user_id) FILTER (today) AS users, count(DISTINCT product_id) FILTER (today) AS products,
            count(DISTINCT visit) AS sessions_to_date, count(DISTINCT user_id) AS users_to_date
        FROM (SELECT *, day = event_date AS today
              FROM (SELECT DISTINCT day AS event_date FROM timed) JOIN timed ON day <= event_date)
        GROUP BY 1 ORDER BY 1"""
    estimates = events.approx_daily_reach(spark, small).toArrow().sort_by("event_date")
    assert_close_counts(
        estimates.to_pandas(), run_duckdb_query(small, exact_sql).to_pandas()
    )


def test_sessions_by_minute(spark, awkward):
    exact_sql = """
        SELECT minute_start, count(*) FILTER (created_at >= minute_start) AS log_rows,
            count(DISTINCT session_id) FILTER (created_at >= minute_start) AS sessions,
            count(DISTINCT session_id) AS sessions_so_far
        FROM (SELECT DISTINCT date_trunc('minute', created_at) AS minute_start FROM score_log)
        JOIN score_log ON created_at < minute_start + INTERVAL 1 MINUTE GROUP BY 1 ORDER BY 1"""
    estimates = (
        streams.stream_approx_sessions(spark, awkward).toArrow().sort_by("minute_start")
    )
    assert_close_counts(
        estimates.to_pandas(), run_duckdb_query(awkward, exact_sql).to_pandas()
    )


def test_logged_auc(spark, small):
    exact = (
        run_duckdb_query(small, monitoring_sql.LOGGED_SCORE_AUC)
        .to_pandas()
        .set_index("model")
        .sort_index()
    )
    estimates = (
        monitoring.approx_logged_auc(spark, small)
        .toPandas()
        .set_index("model")
        .sort_index()
    )
    assert estimates.to_numpy() == pytest.approx(exact.to_numpy(), abs=0.002)


def assert_is_percentile(value, values: pd.Series, percent: int) -> None:
    tolerance = 0.001 * len(values) + 1
    assert (values == value).any()
    assert (
        (values < value).sum() - tolerance
        <= percent / 100 * len(values)
        <= (values <= value).sum() + tolerance
    )


def test_anomaly_thresholds(spark, small):
    scores = (
        run_duckdb_query(small, "FROM score_log").to_pandas().anomaly_score.dropna()
    )
    rows = monitoring.approx_anomaly_threshold(spark, small).collect()
    assert [row.pct for row in rows] == [1, 5, 10, 50]
    for row in rows:
        assert_is_percentile(row.threshold, scores, row.pct)
        assert (row.scored_rows, row.flagged_rows) == (
            len(scores),
            (scores < row.threshold).sum(),
        )


def test_rfm_cut_points(spark, small):
    rfm_scores = run_duckdb_query(small, users_sql.RFM_SCORES).to_pandas()
    rows = users.approx_rfm_cut_points(spark, small).collect()
    assert len(rows) == 12 and {row.users for row in rows} == {len(rfm_scores)}
    for row in rows:
        assert_is_percentile(
            row.cut_value, rfm_scores[row.measure].astype(float), row.pct
        )
