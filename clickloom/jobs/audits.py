"""Purchase model audits: feature ablation, target leakage, cross-validation and champion/challenger."""

import statistics
from datetime import date

from pyspark.sql import DataFrame

from clickloom.functions import extend
from clickloom.functions.numbers import only_if
from clickloom.functions.times import utc_start_of_day
from clickloom.jobs import JobResult, finish_job
from clickloom.jobs.training import TrainingTable
from clickloom.models.boosting import (
    ModelVariant,
    fit_boosted_trees,
    fit_boosted_variants,
)
from clickloom.models.scoring import with_scores, with_scores_by_group
from clickloom.models.store import load_purchase_trees, save_purchase_trees
from clickloom.operators.evaluation import (
    auc_report,
    unpivot_scores,
    precision_recall,
    roc_auc,
)
from clickloom.operators.events import clean_events
from clickloom.operators.profiles import DEFAULT_CUTOFF
from clickloom.operators.reports import conversion_by_cart, fill_missing_keys
from clickloom.operators.sampling import (
    IS_TEST,
    IS_TRAIN,
    stratified_holdout,
    with_folds,
)
from clickloom.operators.sessions import (
    FEATURE_SETS,
    FEATURES,
    LEAKY,
    SESSION,
    SESSION_KEY,
    TRAINING,
    finalize_session_features,
    guarded_and_leaky_features,
)
from clickloom.schemas import Schema
from clickloom.sources.storage import Location, materialize

NUM_FOLDS = 5

_ABLATION_SCHEMA = Schema(
    feature_set="string",
    n_features="int",
    n_train="bigint",
    n_test="bigint",
    test_positives="bigint",
    tp="bigint",
    fp="bigint",
    auc="double",
    precision_rate="double",
    recall_rate="double",
)


def audit_feature_sets(table: TrainingTable) -> JobResult:
    """Refit the model on each feature subset, using the same split, to measure the impact of cart features."""
    holdout = table.holdout()
    variants = [ModelVariant(columns) for columns in FEATURE_SETS.values()]
    models = fit_boosted_variants(holdout.rows.where(IS_TRAIN), variants)
    test_df = holdout.rows.where(IS_TEST)
    for (name, columns), model in zip(FEATURE_SETS.items(), models, strict=True):
        test_df = with_scores(test_df, columns, {f"prob_{name}": model})
    scored_df = materialize(
        unpivot_scores(test_df, {name: f"prob_{name}" for name in FEATURE_SETS})
    )
    metrics_df = precision_recall(scored_df, ["model"]).join(
        roc_auc(scored_df, ["model"]), "model"
    )
    feature_counts = ", ".join(
        f"'{name}', {len(columns)}" for name, columns in FEATURE_SETS.items()
    )
    result_df = extend(
        fill_missing_keys(metrics_df, "model", list(FEATURE_SETS)).fillna(
            0, ["tp", "fp", "precision_rate", "recall_rate"]
        ),
        feature_set="model",
        n_features=f"map({feature_counts})[model]",
        n_train=f"{sum(holdout.train.values())}L",
        n_test=f"{sum(holdout.test.values())}L",
        test_positives=f"{holdout.test[1]}L",
    )
    cart_conversion = [
        row.asDict() for row in conversion_by_cart(table.features).collect()
    ]
    return finish_job(
        "feature audit",
        _ABLATION_SCHEMA.conform(result_df),
        conversion_by_cart=cart_conversion,
    )


def audit_leakage(events: DataFrame) -> JobResult:
    """Measure target leakage by training with and without purchase events in the features, on the same split."""
    holdout = stratified_holdout(
        materialize(guarded_and_leaky_features(events)), SESSION_KEY
    )
    feature_sets = {
        "prob_guarded": FEATURES,
        "prob_leaky": [LEAKY + name for name in FEATURES],
    }
    models = fit_boosted_variants(
        holdout.rows.where(IS_TRAIN), list(map(ModelVariant, feature_sets.values()))
    )
    scored_df = holdout.rows
    for (name, columns), model in zip(feature_sets.items(), models, strict=True):
        scored_df = with_scores(scored_df, columns, {name: model})
    result_df = materialize(scored_df.select(*SESSION, "label", "split", *feature_sets))
    auc = auc_report(
        result_df.where(IS_TEST),
        {"guarded_auc": "prob_guarded", "leaky_auc": "prob_leaky"},
    )
    inflation = None if None in auc.values() else auc["leaky_auc"] - auc["guarded_auc"]
    return finish_job("leakage audit", result_df, **auc, inflation=inflation)


def cross_validate_trees(table: TrainingTable, num_folds: int = NUM_FOLDS) -> JobResult:
    """Compute the out-of-fold purchase probability for every session."""
    fold_ids = range(1, num_folds + 1)
    sessions = with_folds(table.features, SESSION_KEY, num_folds)
    models = fit_boosted_variants(
        sessions, [ModelVariant(FEATURES, f"fold <> {n}") for n in fold_ids]
    )
    scored_df = with_scores_by_group(
        sessions, FEATURES, "fold", dict(zip(fold_ids, models, strict=True)), "buy_prob"
    )
    result_df = materialize(scored_df.select(*SESSION, "label", "fold", "buy_prob"))
    auc_by_fold = auc_report(
        result_df, {f"fold_{n}": only_if(f"fold = {n}", "buy_prob") for n in fold_ids}
    )
    valid_aucs = [auc for auc in auc_by_fold.values() if auc is not None]
    mean_auc, std_auc = (
        (statistics.fmean(valid_aucs), statistics.pstdev(valid_aucs))
        if valid_aucs
        else (None, None)
    )
    return finish_job(
        "cross-validation",
        result_df,
        auc=auc_by_fold,
        mean_auc=mean_auc,
        auc_spread=std_auc,
    )


def run_champion_challenger(
    events: DataFrame,
    champion_path: str,
    challenger_path: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> JobResult:
    """Train a challenger model on events before the cutoff and compare it with the saved champion.

    Both are evaluated on sessions that start on or after the cutoff. The challenger is saved to
    ``challenger_path``, which must be empty so that no existing model is overwritten.
    """
    spark = events.sparkSession
    if Location(spark, challenger_path).names():
        raise FileExistsError(f"{challenger_path} is already in use")
    champion = load_purchase_trees(spark, champion_path)
    flagged_df = extend(
        clean_events(events).where("event_time IS NOT NULL"),
        early=f"event_time < {utc_start_of_day(cutoff)}",
    )
    period_totals = materialize(
        TRAINING.summary().aggregate(flagged_df, [*SESSION, "early"])
    )
    train_df = period_totals.where("early")
    test_df = period_totals.where("NOT early").join(train_df, SESSION, "anti")

    challenger = fit_boosted_trees(finalize_session_features(train_df), FEATURES)
    save_purchase_trees(spark, challenger, challenger_path)
    scored_df = with_scores(
        finalize_session_features(test_df),
        FEATURES,
        {"saved_prob": champion, "new_prob": challenger},
    )
    result_df = materialize(
        scored_df.select(*SESSION, "label", "saved_prob", "new_prob")
    )
    return finish_job(
        "challenge",
        result_df,
        **auc_report(result_df, {"saved_auc": "saved_prob", "new_auc": "new_prob"}),
    )
