"""Jobs that train the three session models, individually or together."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.numbers import only_if
from clickloom.jobs import JobResult, finish_job
from clickloom.models.boosting import fit_boosted_trees
from clickloom.models.forest import fit_isolation_forest
from clickloom.models.network import NetworkFit, fit_network
from clickloom.models.scoring import with_scores
from clickloom.models.store import SessionModels
from clickloom.models.trees import BoostedTrees, IsolationForest
from clickloom.operators.evaluation import auc_report, flag_anomalies
from clickloom.operators.events import with_defaults
from clickloom.operators.sampling import IS_TEST, IS_TRAIN, Holdout, stratified_holdout
from clickloom.operators.sessions import (
    FEATURES,
    SESSION,
    SESSION_COLUMNS,
    SESSION_KEY,
    TRAINING,
    FeatureDefinition,
    finalize_session_features,
)
from clickloom.operators.summary import Summary
from clickloom.session import run_concurrently
from clickloom.sources.exports import read_exports
from clickloom.sources.storage import materialize

_IS_BALANCED_TEST = f"{IS_TEST} AND balanced"


class TrainingTable:
    """Session features, materialized once and reused across training passes.

    See :meth:`~clickloom.operators.summary.Summary.aggregate` for the meaning of ``sample``.
    """

    def __init__(
        self,
        events: DataFrame,
        definition: FeatureDefinition = TRAINING,
        sample: DataFrame | None = None,
    ):
        self.spark = events.sparkSession
        self.definition = definition
        summary = definition.summary() | Summary(sums={"events": "1"})
        self._totals = materialize(
            summary.aggregate(
                with_defaults(events), SESSION, sample and with_defaults(sample)
            )
        )
        self.features = finalize_session_features(self._totals, definition).selectExpr(
            *SESSION_COLUMNS
        )

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        exports_path: str,
        definition: FeatureDefinition = TRAINING,
    ) -> Self:
        exports = read_exports(spark, exports_path)
        return cls(exports.events(), definition, exports.sample().events())

    def holdout(self) -> Holdout:
        return stratified_holdout(self.features, SESSION_KEY)

    def describe(self) -> dict:
        event_stats = self._totals.selectExpr(
            "coalesce(sum(events), 0) AS events"
        ).first()
        session_stats = self.features.selectExpr(
            "count(*) AS sessions", "avg(label) AS purchase_rate"
        ).first()
        return event_stats.asDict() | session_stats.asDict()


def _fit_trees(holdout: Holdout) -> BoostedTrees | None:
    return fit_boosted_trees(holdout.rows.where(IS_TRAIN), FEATURES)


def _fit_network(holdout: Holdout) -> NetworkFit:
    return fit_network(
        holdout.rows.where(f"{IS_TRAIN} AND balanced"), FEATURES, SESSION_KEY
    )


def train_purchase_trees(table: TrainingTable) -> JobResult:
    """Fit the class-weighted trees on the 80% training split and score all sessions."""
    holdout = table.holdout()
    scored = with_scores(holdout.rows, FEATURES, {"buy_prob": _fit_trees(holdout)})
    predictions = materialize(scored.select(*SESSION, "label", "split", "buy_prob"))
    return finish_job(
        "purchase trees",
        predictions,
        **auc_report(predictions.where(IS_TEST), {"test_auc": "buy_prob"}),
    )


def train_purchase_network(table: TrainingTable) -> JobResult:
    """Fit the network on the class-balanced training sessions and score all sessions."""
    holdout = table.holdout()
    fit = _fit_network(holdout)
    scored = with_scores(holdout.rows, FEATURES, {"buy_prob": fit.network})
    predictions = materialize(
        scored.select(*SESSION, "label", "split", "balanced", "buy_prob")
    )
    metrics = auc_report(
        predictions.where(_IS_BALANCED_TEST), {"balanced_test_auc": "buy_prob"}
    )
    return finish_job(
        "purchase network", predictions, passes=max(len(fit.losses) - 1, 0), **metrics
    )


def flag_anomalous_sessions(
    features: DataFrame, forest: IsolationForest | None
) -> JobResult:
    """Score sessions with an isolation forest and flag the most anomalous."""
    scored = with_scores(features, FEATURES, {"anomaly_score": forest})
    flagged, anomaly_share = flag_anomalies(
        materialize(scored.select(*SESSION, "n", "anomaly_score"))
    )
    return finish_job("anomalies", flagged, anomaly_share=anomaly_share)


def train_anomaly_forest(table: TrainingTable) -> JobResult:
    """Fit the unsupervised isolation forest on all sessions and flag the most anomalous."""
    return flag_anomalous_sessions(
        table.features, fit_isolation_forest(table.features, FEATURES, SESSION_KEY)
    )


def fit_session_models(table: TrainingTable, holdout: Holdout) -> SessionModels:
    """Fit the three models concurrently."""
    trees, network_fit, forest = run_concurrently(
        table.spark,
        lambda: _fit_trees(holdout),
        lambda: _fit_network(holdout),
        lambda: fit_isolation_forest(table.features, FEATURES, SESSION_KEY),
    )
    return SessionModels(trees, network_fit.network, forest, table.definition)


def train_session_models(table: TrainingTable, models_path: str) -> JobResult:
    """Fit and save the three models, then reload and evaluate them."""
    holdout = table.holdout()
    fit_session_models(table, holdout).save(table.spark, models_path)
    scored = materialize(
        SessionModels.load(table.spark, models_path)
        .score(holdout.rows)
        .drop(*FEATURES, "held_back")
    )
    test_scores = {
        "trees": only_if(IS_TEST, "buy_prob_xgb"),
        "network": only_if(_IS_BALANCED_TEST, "buy_prob_mlp"),
    }
    (flagged, anomaly_share), auc, stats = run_concurrently(
        table.spark,
        lambda: flag_anomalies(scored),
        lambda: auc_report(scored, test_scores),
        table.describe,
    )
    train_counts = holdout.train.values()
    test_counts = holdout.test.values()
    metric_rows = (
        ("trees", sum(train_counts), sum(test_counts), "test_auc", auc["trees"]),
        (
            "network",
            2 * min(train_counts),
            2 * min(test_counts),
            "balanced_test_auc",
            auc["network"],
        ),
        (
            "forest",
            stats["sessions"],
            stats["sessions"],
            "anomaly_share",
            anomaly_share,
        ),
    )
    columns = ("model", "n_fit", "n_eval", "measure", "metric")
    metrics = [dict(zip(columns, row, strict=True)) for row in metric_rows]
    return finish_job("training", flagged.drop("balanced"), **stats, models=metrics)
