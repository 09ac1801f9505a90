"""Tests for user segmentation and churn prediction."""

from datetime import date

import numpy as np
import pytest

from clickloom.jobs.users import forecast_churn, predict_churn
from clickloom.models.boosting import BoostingParams
from clickloom.models.churn import ChurnModel
from clickloom.models.segments import RfmSpace
from clickloom.operators.profiles import RFM_MEASURES, labelled_behaviour
from clickloom.plans import users, users_sql
from clickloom.schemas import USER_BEHAVIOUR
from clickloom.sources.tables import load_table
from tests.support import (
    timestamp_at,
    make_event_log,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_query,
)


def standardise(pdf) -> np.ndarray:
    values = pdf[list(RFM_MEASURES)].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def compute_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def test_users_are_assigned_to_nearest_centroid(spark, small):
    segments_pdf = users.segment_users(spark, small).toPandas()
    points = standardise(segments_pdf)
    distances = compute_distances(
        points,
        np.array(
            [
                points[segments_pdf.cluster == cluster].mean(axis=0)
                for cluster in range(4)
            ]
        ),
    )
    assert distances.argmin(axis=1).tolist() == segments_pdf.cluster.tolist()
    assert segments_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (segments_pdf.distance**2).sum() < (points**2).sum() / 3


def test_segment_count_sweep_returns_converged_clusters(spark, tiny):
    points = standardise(run_duckdb_query(tiny, users_sql.RFM_SCORES).to_pandas())
    sweep_pdf = (
        users.segment_count_sweep(spark, tiny).toPandas().sort_values(["k", "cluster"])
    )
    assert sweep_pdf.k.unique().tolist() == list(range(2, 9))
    for k, clusters in sweep_pdf.groupby("k"):
        centroids = clusters[["centre_r", "centre_f", "centre_m"]].to_numpy()
        assert (
            clusters.cluster.tolist() == list(range(k))
            and clusters.users.is_monotonic_decreasing
        )
        assert (
            np.bincount(compute_distances(points, centroids).argmin(axis=1)).tolist()
            == clusters.users.tolist()
        )
        assert clusters.within_ss.sum() + clusters.users @ (centroids**2).sum(
            axis=1
        ) == pytest.approx((points**2).sum())


@pytest.mark.parametrize("points", [1, 3])
def test_fewer_distinct_points_than_segments_yields_one_cluster_per_point(
    spark, points
):
    rfm_df = spark.range(30).selectExpr(
        f"id % {points} AS recency_days", "0 AS purchase_count", "0.1 AS total_spend"
    )
    segments = collect_sorted_rows(
        RfmSpace(rfm_df).segment().select("cluster", "distance").distinct()
    )
    assert segments == [(cluster, pytest.approx(0)) for cluster in range(points)]


def test_predictive_category_is_top_factor_and_unseen_categories_are_scored(
    spark, tmp_path
):
    feature_exprs = {
        name: f"pmod(xxhash64(id, '{name}'), 3)" for name in USER_BEHAVIOUR
    }
    feature_exprs["top1_category"] = (
        "if(id < 1000, array('a', 'm', 'z', NULL)[int(id % 4)], 'unseen')"
    )
    labelled_df = spark.range(1_001).selectExpr(
        "id AS user_id",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
        "int(id % 4 = 1) AS is_churn",
    )
    model = ChurnModel.fit(
        labelled_df.where("user_id < 1000"), BoostingParams(trees=10, depth=2)
    )
    model.save(spark, str(tmp_path))
    predictions_df = ChurnModel.load(spark, str(tmp_path)).predict(labelled_df)
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        model.predict(labelled_df)
    )
    assert collect_sorted_rows(predictions_df, "count(churn_prob)") == [(1_001,)]
    likely_churners = collect_sorted_rows(
        predictions_df.where("churn_prob > 0.5"), "top1_category", "factors[0].feature"
    )
    assert likely_churners == [("m", "top1_category")] * 250


def test_single_class_yields_constant_probability_and_rerun_overwrites_only_its_date(
    spark, tmp_path
):
    runs = [(3, date(2019, 10, 8)), (5, date(2019, 10, 9)), (2, date(2019, 10, 9))]
    for num_users, cutoff in runs:
        events_df = make_event_log(
            spark, [{"user_id": user_id} for user_id in range(num_users)]
        )
        predict_churn(events_df, str(tmp_path / "model"), str(tmp_path / "out"), cutoff)
    output_pdf = spark.read.parquet(str(tmp_path / "out")).toPandas()
    assert (
        output_pdf.groupby("predict_dt").size().tolist() == [3, 2]
        and output_pdf.id.is_unique
    )
    assert set(output_pdf.churn_probability) == {1}

    visits = [
        {"user_id": user_id, "event_time": timestamp_at(day * 86_400)}
        for user_id, day in ((1, 0), (1, 20), (2, 20), (3, 31))
    ]
    for _ in range(2):
        paths = (str(tmp_path / name) for name in ("model", "forecast"))
        forecast = forecast_churn(
            make_event_log(spark, visits), *paths, date(2019, 11, 1), date(2019, 10, 9)
        )
    assert collect_sorted_rows(
        forecast.rows, "user_id", "is_new", "recency_days", "prediction_label"
    ) == [
        (1, False, 11, "Yes"),
        (2, True, 11, "Yes"),
    ]


def test_target_encoding_retains_all_category_rates_without_label_leakage(
    spark, tmp_path
):
    feature_exprs = (
        f"{'string(id)' if name == 'top1_category' else 0} AS {name}"
        for name in USER_BEHAVIOUR
    )
    labelled_df = spark.range(12_000).selectExpr(
        "id AS user_id", *feature_exprs, "int(id % 2) AS is_churn"
    )
    ChurnModel.fit(labelled_df, BoostingParams(trees=2, depth=1)).save(
        spark, str(tmp_path)
    )
    model = ChurnModel.load(spark, str(tmp_path))
    rate_counts = collect_sorted_rows(
        model.category_rates.rows.groupBy("category_rate").count()
    )
    assert rate_counts == [
        (pytest.approx(10 / 21), 6_000),
        (pytest.approx(11 / 21), 6_000),
    ]
    assert collect_sorted_rows(
        model.predict(labelled_df).select("churn_prob").distinct()
    ) == [(0.5,)]


def test_labelled_behaviour_plan_has_two_scans_and_one_join(spark, tiny):
    plan = get_physical_plan(labelled_behaviour(load_table(spark, tiny, "shop_events")))
    assert (plan.count("Scan"), plan.count("Join")) == (2, 1)


def test_segment_reuses_vectors_across_restarts_and_raises_if_none_converge(
    spark, monkeypatch
):
    rfm_df = spark.range(9_000).selectExpr(
        "greatest(id, 6000) AS recency_days", "0 AS purchase_count", "0 total_spend"
    )
    space, build_calls = RfmSpace(rfm_df), []
    vectors_df = space._weighted_vectors()
    assert collect_sorted_rows(vectors_df, "count(*)", "sum(weight)") == [
        (2_999 + 2_001, pytest.approx(9_000))
    ]
    monkeypatch.setattr(
        space, "_weighted_vectors", lambda: build_calls.append(vectors_df) or vectors_df
    )
    monkeypatch.setattr("clickloom.models.segments._MAX_ITERATIONS", 1)
    monkeypatch.setattr("clickloom.models.segments._ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="no converged grouping"):
        space.segment()
    assert len(build_calls) == 1
