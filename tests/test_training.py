"""Run the training jobs with production settings and evaluate them on held-out data."""

import pandas as pd
import pytest

from clickloom.jobs import audits, training, users
from clickloom.jobs.training import TrainingTable
from clickloom.models.store import SessionModels, load_purchase_trees
from clickloom.operators.sessions import FEATURE_SETS, FEATURES, TRAINING
from clickloom.plans import events_sql, sessions_sql, streams, streams_sql, users_sql
from clickloom.plans import training as training_plans
from clickloom.plans import users as user_plans
from clickloom.schemas import SCORES, USER_BEHAVIOUR
from clickloom.sources.tables import load_table, table_location
from tests.support import auc, run_duckdb_query

EXPORTED_SESSIONS = (
    f"WITH {events_sql.CSV_TABLES} {sessions_sql.session_features_query('csv_events')}"
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def running(request, in_background, small, medium, folder):
    """Start the jobs for the selected tests concurrently and return futures keyed by test function."""

    def load_events(spark):
        return load_table(spark, small, "shop_events")

    def load_training_exports(spark):
        return TrainingTable.from_exports(
            spark, table_location(small, "event_csv_lines")
        )

    job_by_test = {
        test_the_wall_clock_consumer_logs_every_session: lambda spark: streams.stream_wall_clock_scoring(
            spark, small
        ),
        test_the_churn_forecast: lambda spark: user_plans.forecast_user_churn(
            spark, small
        ),
        test_the_prototype_from_exports: lambda spark: training_plans.train_prototype_from_exports(
            spark, small
        ),
        test_the_training_job: lambda spark: training.train_session_models(
            load_training_exports(spark), f"{folder}/models"
        ),
        test_the_trees: lambda spark: training_plans.fit_purchase_trees(spark, small),
        test_the_network: lambda spark: training.train_purchase_network(
            TrainingTable(load_events(spark))
        ),
        test_the_forest: lambda spark: training_plans.fit_anomaly_forest(spark, small),
        test_the_prototype_models: lambda spark: training_plans.train_prototype_models(
            spark, small
        ),
        test_the_feature_audit: lambda spark: audits.audit_feature_sets(
            load_training_exports(spark)
        ),
        test_purchases_in_the_features_inflate_the_auc: lambda spark: audits.audit_leakage(
            load_events(spark)
        ),
        test_cross_validation: lambda spark: audits.cross_validate_trees(
            TrainingTable(load_events(spark))
        ),
        test_the_challenger: lambda spark: audits.run_champion_challenger(
            load_events(spark), small, f"{folder}/new"
        ),
        test_new_models_score_every_live_slice: lambda spark: streams.train_then_score_stream(
            spark, small
        ),
        test_the_churn_job: lambda spark: users.predict_churn(
            load_events(spark), f"{folder}/churn", f"{folder}/out"
        ),
        test_the_churn_model: lambda spark: user_plans.fit_churn_model(spark, medium),
        test_churn_factors: lambda spark: user_plans.top_churn_factors(spark, small),
    }
    selected_tests = {item.function for item in request.session.items}
    return {
        test: in_background(job)
        for test, job in job_by_test.items()
        if test in selected_tests
    }


@pytest.fixture
def result(request, running):
    return running[request.function].result()


def join_with_sql_result(
    df, data_dir: str, statement: str = sessions_sql.SESSION_FEATURES
) -> pd.DataFrame:
    """Join the DataFrame to the SQL result on all shared columns, asserting that every row matches one-to-one."""
    expected_pdf = run_duckdb_query(data_dir, statement).to_pandas()
    joined_pdf = df.toArrow().to_pandas().merge(expected_pdf, validate="1:1")
    assert len(joined_pdf) == len(expected_pdf) == df.count()
    return joined_pdf


def best_single_column_auc(pdf: pd.DataFrame, columns=FEATURES) -> float:
    return max(auc(pdf[column], pdf.label) for column in columns)


def test_the_training_job(spark, result, small, folder):
    scored = join_with_sql_result(result.rows, small, EXPORTED_SESSIONS)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert auc(test.buy_prob_xgb, test.label) >= best_single_column_auc(test) - 0.02
    assert auc(test.buy_prob_mlp, test.label) >= best_single_column_auc(test) - 0.02
    assert scored.is_anomaly.equals(
        scored.anomaly_score < scored.anomaly_score.quantile(0.05)
    )
    assert (scored.groupby(list(FEATURES))[list(SCORES)].nunique() == 1).all(axis=None)

    tree_metrics, network_metrics, forest_metrics = result.report["models"]
    assert (tree_metrics["n_fit"], network_metrics["n_eval"]) == (
        len(train),
        2 * test.label.sum(),
    )
    assert tree_metrics["metric"] == pytest.approx(auc(test.buy_prob_xgb, test.label))
    assert forest_metrics["metric"] == pytest.approx(scored.is_anomaly.mean())
    assert result.report["purchase_rate"] == pytest.approx(scored.label.mean())
    saved_models = SessionModels.load(spark, f"{folder}/models")
    assert (
        saved_models.definition == TRAINING
        and len(saved_models.trees.records) == len(saved_models.forest.records) == 100
    )


def test_the_trees(result, small):
    splits = dict(list(join_with_sql_result(result, small).groupby("split")))
    assert all(
        auc(scored.buy_prob, scored.label) >= best_single_column_auc(scored) - 0.02
        for scored in splits.values()
    )
    assert 0.45 < splits["train"].groupby("label").buy_prob.mean().mean() < 0.55


def test_the_network(result, small):
    scored = join_with_sql_result(result.rows, small)
    train, test = (
        scored[scored.balanced & (scored.split == split)] for split in ("train", "test")
    )
    assert (
        train.label.mean() == test.label.mean() == 0.5
        and 0.4 < train.buy_prob.mean() < 0.6
    )
    assert result.report["balanced_test_auc"] == pytest.approx(
        auc(test.buy_prob, test.label)
    )
    assert result.report["balanced_test_auc"] >= best_single_column_auc(test) - 0.02


def test_the_forest(result, small):
    scored = join_with_sql_result(result, small)
    assert scored.is_anomaly.equals(
        scored.anomaly_score < scored.anomaly_score.quantile(0.05)
    )
    assert scored.nlargest(5, "n").is_anomaly.all()


def test_the_prototype_models(result, small):
    sessions = run_duckdb_query(small, sessions_sql.PROTOTYPE_FEATURES).to_pandas()
    tree_metrics, network_metrics, forest_metrics = result.collect()
    assert (
        tree_metrics.n_fit + tree_metrics.n_eval
        == forest_metrics.n_fit
        == len(sessions)
    )
    assert min(tree_metrics.metric, network_metrics.metric) > best_single_column_auc(
        sessions
    ) and forest_metrics.metric <= 0.05 + 1 / len(sessions)


def test_the_feature_audit(result, small):
    sessions = run_duckdb_query(small, EXPORTED_SESSIONS).to_pandas()
    metrics_by_feature_set = {row.feature_set: row for row in result.rows.collect()}
    for feature_set, columns in FEATURE_SETS.items():
        row = metrics_by_feature_set[feature_set]
        assert (row.n_features, row.n_train + row.n_test) == (
            len(columns),
            len(sessions),
        )
        assert row.auc >= best_single_column_auc(sessions, columns) - 0.1
        assert (row.precision_rate, row.recall_rate) == (
            row.tp / (row.tp + row.fp),
            row.tp / row.test_positives,
        )
    assert (
        sum(segment["buyers"] for segment in result.report["conversion_by_cart"])
        == sessions.label.sum()
    )


def test_purchases_in_the_features_inflate_the_auc(result, small):
    test = join_with_sql_result(result.rows, small).query("split == 'test'")
    auc_inflation = auc(test.prob_leaky, test.label) - auc(
        test.prob_guarded, test.label
    )
    assert (
        result.report["inflation"] == pytest.approx(auc_inflation)
        and auc_inflation > 0.05
    )


def test_cross_validation(result, small):
    scored = join_with_sql_result(result.rows, small)
    assert auc(scored.buy_prob, scored.label) >= best_single_column_auc(scored) - 0.02
    fold_aucs = [auc(fold.buy_prob, fold.label) for _, fold in scored.groupby("fold")]
    assert list(result.report["auc"].values()) == pytest.approx(fold_aucs)


def test_the_challenger(spark, result, small, folder):
    scored = result.rows.toPandas()
    holdout_sql = """SELECT user_session FROM shop_events WHERE user_session <> '' AND event_time IS NOT NULL GROUP BY 1
        HAVING min(event_time) >= '2019-10-22' AND bool_or(event_type NOT IN ('', 'purchase'))"""
    assert sorted(scored.user_session) == sorted(
        run_duckdb_query(small, holdout_sql)["user_session"].to_pylist()
    )
    assert (
        auc(scored.new_prob, scored.label) > auc(scored.saved_prob, scored.label) - 0.03
    )
    assert len(load_purchase_trees(spark, f"{folder}/new").records) == 100
    with pytest.raises(FileExistsError):
        audits.run_champion_challenger(
            load_table(spark, small, "shop_events"), small, f"{folder}/new"
        )


def test_new_models_score_every_live_slice(result, small):
    slices_sql = f"SELECT slice_end, user_session, last_event_type, v, c FROM ({streams_sql.STREAM_SLICE_FEATURES})"
    scored = join_with_sql_result(result, small, slices_sql)
    mean_prob_without_cart, mean_prob_with_cart = (
        scored.buy_prob_xgb.astype(float).groupby(scored.c > 0).mean()
    )
    assert mean_prob_with_cart > mean_prob_without_cart and (scored.n == 0).any()
    assert (scored.groupby(list(FEATURES))[list(SCORES)].nunique() == 1).all(axis=None)


def test_the_churn_job(result, small):
    scored = join_with_sql_result(
        result.rows, small, users_sql.USER_FEATURES_WITHOUT_CLUSTER
    )
    probability = scored.churn_probability.astype(float)
    assert scored.id.is_unique and auc(probability, scored.is_churn) > auc(
        scored.recency_days, scored.is_churn
    )
    assert result.report["test_auc"] > 0.65 and probability.mean() == pytest.approx(
        scored.is_churn.mean(), abs=0.03
    )
    assert (scored.prediction_label == "Yes").equals(probability >= 0.5)
    factors = scored[["top_factor1", "top_factor2", "top_factor3"]]
    assert (factors.nunique(axis=1) == 3).all() and factors.isin(
        list(USER_BEHAVIOUR)
    ).all(axis=None)


def test_the_churn_model(result, medium):
    scored = join_with_sql_result(
        result, medium, users_sql.USER_FEATURES_WITHOUT_CLUSTER
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        test.is_churn.value_counts().min() >= 200
    ), "too few users to compare two AUCs"
    assert train.churn_prob.mean() == pytest.approx(train.is_churn.mean(), abs=0.01)
    assert (
        auc(test.churn_prob, test.is_churn)
        >= auc(test.recency_days, test.is_churn) - 0.05
    )


def test_churn_factors(result, small):
    join_with_sql_result(result.where("factor_rank = 1"), small, users_sql.CHURN_LABELS)
    factors_by_user = result.toPandas().sort_values("factor_rank").groupby("user_id")
    assert (
        factors_by_user.feature.nunique() == 3
    ).all() and factors_by_user.margin_drop.is_monotonic_decreasing.all()


def test_the_churn_forecast(result, small):
    scored = join_with_sql_result(result, small, users_sql.FORECAST_INPUTS)
    probability = scored.churn_probability.astype(float)
    assert (
        probability.between(0, 1).all()
        and ((probability >= 0.5) == (scored.prediction_label == "Yes")).all()
    )
    assert (
        probability[scored.purchase_count > 0].mean()
        < probability[scored.purchase_count == 0].mean()
    )


def test_the_prototype_from_exports(result, small):
    scored = join_with_sql_result(
        result, small, sessions_sql.PROTOTYPE_FEATURES_OF_EXPORTS
    )
    test = scored[scored.split == "test"]
    assert (
        min(
            auc(test[column], test.label) for column in ("buy_prob_xgb", "buy_prob_mlp")
        )
        > 0.7
    )


def test_the_wall_clock_consumer_logs_every_session(result, small):
    scoring_log = result.toPandas()
    expected_ids = run_duckdb_query(small, streams_sql.SCORE_MESSAGE_STREAM)[
        "session_id"
    ].to_pylist()
    assert set(scoring_log.session_id) == set(expected_ids) and scoring_log.id.is_unique
    assert not scoring_log.duplicated(["created_at", "session_id"]).any()
