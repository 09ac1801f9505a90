"""Tests for model training, using synthetic signals and brute-force reference implementations."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from clickloom.models import network
from clickloom.models.boosting import (
    BoostingParams,
    ModelVariant,
    fit_boosted_trees,
    fit_boosted_variants,
)
from clickloom.models.forest import fit_isolation_forest
from clickloom.models.matrices import iter_chunks, log_loss, sigmoid
from clickloom.models.quantiles import exact_quantiles
from clickloom.models.scoring import with_scores_by_group
from clickloom.models.shards import Shards
from clickloom.models.store import SessionModels, load_purchase_network
from clickloom.models.trees import BoostedTrees, tree_record
from clickloom.operators.sessions import FEATURES, SERVING, TRAINING
from clickloom.plans.sessions import session_features
from tests.support import auc, collect_sorted_rows

INPUTS = ["x0", "x1", "x2", "x3"]
FEW_TREES = BoostingParams(trees=6, depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Create a synthetic dataset with four features from 0 to 9 and a noisy label based on the first two."""
    feature_exprs = (
        f"pmod(xxhash64(id, {i}), 10) AS {name}" for i, name in enumerate(INPUTS)
    )
    label_expr = "int(x0 + x1 + pmod(xxhash64(id, 'noise'), 6) > 15) AS label"
    return spark.range(4_000).selectExpr(
        "id", *feature_exprs, label_expr, "id % 7 = 0 AS held_back"
    )


def collect_features_and_labels(df) -> tuple[np.ndarray, np.ndarray]:
    pdf = df.toPandas()
    return pdf[INPUTS].to_numpy(float), pdf.label.to_numpy()


def brute_force_step(x, gradient, hessian, params, max_depth) -> np.ndarray:
    """Return each row's margin update from a greedy tree built by exhaustive split search on the raw rows."""

    def evaluate_leaf(rows):
        shrunk_grad = np.sign(gradient[rows].sum()) * max(
            abs(gradient[rows].sum()) - params.l1, 0
        )
        return -shrunk_grad / (hessian[rows].sum() + params.l2), shrunk_grad**2 / (
            hessian[rows].sum() + params.l2
        )

    leaf_value, parent_gain = evaluate_leaf(slice(None))
    splits = (
        [column < threshold for column in x.T for threshold in np.unique(column)[1:]]
        if max_depth
        else []
    )
    splits = [
        left
        for left in splits
        if min(hessian[left].sum(), hessian[~left].sum()) >= params.min_child_weight
    ]
    gains = [
        evaluate_leaf(left)[1] + evaluate_leaf(~left)[1] - parent_gain
        for left in splits
    ]
    step = np.full(len(x), params.learning_rate * leaf_value)
    if gains and max(gains) > 1e-6:
        for mask in (splits[np.argmax(gains)], ~splits[np.argmax(gains)]):
            step[mask] = brute_force_step(
                x[mask], gradient[mask], hessian[mask], params, max_depth - 1
            )
    return step


@pytest.mark.parametrize(
    "params",
    [
        BoostingParams(trees=12),
        replace(FEW_TREES, l1=3.0, l2=20.0, balance_classes=False),
    ],
)
def test_boosted_trees_match_brute_force_reference(planted, params):
    x, y = collect_features_and_labels(planted)
    odds = y.mean() / (1 - y.mean())
    weights = np.where((y == 1) & params.balance_classes, 1 / odds, 1)
    margin = np.full(len(y), 0.0 if params.balance_classes else np.log(odds))
    for _ in range(params.trees):
        p = sigmoid(margin)
        margin += brute_force_step(
            x, weights * (p - y), weights * p * (1 - p), params, params.depth
        )
    model = fit_boosted_trees(planted, INPUTS, params=params)
    assert model.margin(x) == pytest.approx(margin, abs=1e-5)


@pytest.mark.parametrize("sign", [1, -1])
def test_boosted_trees_learn_rare_signal(spark, sign):
    df = spark.range(300_000).selectExpr(
        f"if(id < 200, {sign} * (id + 1), 0) AS x0", "int(id < 200) AS label"
    )
    model = fit_boosted_trees(df, ["x0"], params=BoostingParams(trees=2, depth=2))
    negative_score, *positive_scores = model.score(sign * np.arange(201.0)[:, None])
    assert negative_score < min(positive_scores)


def test_held_out_fold_does_not_leak_into_its_model(planted):
    folds = [ModelVariant(["fine", "x1"], f"id % 5 <> {fold}") for fold in range(2)]
    original, perturbed = (
        fit_boosted_variants(
            planted.selectExpr("*", f"x0 + id / 4000 + {shift} AS fine"),
            folds,
            params=FEW_TREES,
        )
        for shift in ("0", "if(id % 5 = 0, 3.3, 0)")
    )
    assert (
        original[0].records == perturbed[0].records
        and original[1].records != perturbed[1].records
    )


def test_exact_quantiles_use_all_rows_across_partitions(spark):
    df = spark.range(1, 200_001, 1, 7).selectExpr("id", "if(id = 77, 5, 0) AS spike")
    assert exact_quantiles(df, ["id", "spike"], [0, 0.05, 1]).tolist() == [
        [1, 0],
        [10_000, 0],
        [200_000, 5],
    ]


def test_jointly_fitted_variants_match_separate_fits(planted):
    variants = [
        ModelVariant(["x3", "x1"], "id < 3000"),
        ModelVariant(INPUTS, "label = 0"),
        ModelVariant(INPUTS, "id >= 1000"),
    ]
    first_model, single_class_model, last_model = fit_boosted_variants(
        planted, variants, params=FEW_TREES
    )
    standalone_model = fit_boosted_trees(
        planted.where("id < 3000").repartition(3), ["x3", "x1"], params=FEW_TREES
    )
    assert (
        first_model.records == standalone_model.records and single_class_model is None
    )
    scored_pdf = with_scores_by_group(
        planted, INPUTS, "label", {0: None, 1: last_model}, "p"
    ).toPandas()
    x, y = collect_features_and_labels(planted)
    assert (
        scored_pdf.p[y == 0].isna().all()
        and scored_pdf.p[y == 1].tolist() == last_model.score(x[y == 1]).tolist()
    )


def test_boosting_is_deterministic_under_cache_eviction(spark, planted, monkeypatch):
    params = replace(FEW_TREES, trees=12, row_share=0.8)
    baseline_model = fit_boosted_trees(planted, INPUTS, params=params)
    original_total = Shards.total

    def evict_cache_and_aggregate(shards, map_fn):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_total(shards, map_fn)

    monkeypatch.setattr(Shards, "total", evict_cache_and_aggregate)
    assert (
        fit_boosted_trees(planted, INPUTS, params=params).records
        == baseline_model.records
    )


def test_multi_stage_aggregation_sums_all_shards(planted, monkeypatch):
    monkeypatch.setattr("clickloom.models.shards.MAX_SHARD_ROWS", 50)
    with Shards(
        planted, 4_000, ["id"], INPUTS, lambda shard_id, matrix: matrix
    ) as shards:
        count, sums = shards.total(lambda matrix: [1, matrix.sum(axis=0)])
    assert (
        count == 80
        and sums.tolist()
        == collect_features_and_labels(planted)[0].sum(axis=0).tolist()
    )


@pytest.mark.parametrize("shard_rows", [250, 50])
def test_driver_collects_one_aggregate_per_pass_regardless_of_shard_count(
    planted, monkeypatch, shard_rows
):
    monkeypatch.setattr("clickloom.models.shards.MAX_SHARD_ROWS", shard_rows)
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    with Shards(
        planted, 4_000, ["id"], INPUTS, lambda shard_id, matrix: matrix
    ) as shards:
        first, second = (
            shards.total(lambda matrix: [np.full(20_000, len(matrix) / 7)])[0]
            for _ in range(2)
        )
    assert [len(results) for results in collected] == [1, 1]
    assert first == pytest.approx(4_000 / 7) and first.tolist() == second.tolist()


def test_more_shards_yield_same_fold_models_without_collecting_more_data(
    planted, monkeypatch
):
    folds = [ModelVariant(INPUTS * 4, f"id % 5 <> {fold}") for fold in range(5)]
    params = BoostingParams(trees=1)
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )

    def fit_folds(num_shards: int) -> tuple[list, int]:
        collected.clear()
        monkeypatch.setattr(
            "clickloom.models.shards.shard_count", lambda num_rows: num_shards
        )
        records = [
            model.records
            for model in fit_boosted_variants(planted, folds, params=params)
        ]
        return records, len(pickle.dumps(collected))

    (baseline_trees, baseline_bytes), (resharded_trees, resharded_bytes) = fit_folds(
        2
    ), fit_folds(16)
    assert resharded_trees == baseline_trees and resharded_bytes <= baseline_bytes


def test_boosting_learns_signal_with_row_and_column_subsampling(planted):
    params = replace(FEW_TREES, trees=20, row_share=0.8, column_share=0.5)
    model = fit_boosted_trees(planted.where("id < 3000"), INPUTS, params=params)
    x, y = collect_features_and_labels(planted.where("id >= 3000"))
    assert auc(model.score(x), y) > 0.93
    assert all(len(set(tree["split_feature"]) - {-1}) <= 2 for tree in model.records)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = [
        (rng.normal(size=shape), rng.normal(size=shape[1]))
        for shape in ((3, 5), (5, 4), (4, 1))
    ]
    x = rng.normal(size=(20, 3))
    y = rng.integers(2, size=20)

    def compute_loss() -> float:
        activations = x
        for weights, biases in layers:
            logits = activations @ weights + biases
            activations = np.maximum(logits, 0)
        return (
            log_loss(logits[:, 0], y).sum()
            + 0.05 * sum((weights**2).sum() for weights, _ in layers)
        ) / 20

    numerical_gradient = []
    for flat_params in (param.reshape(-1) for layer in layers for param in layer):
        for i in range(len(flat_params)):
            base_loss = compute_loss()
            flat_params[i] += 1e-7
            numerical_gradient.append((compute_loss() - base_loss) / 1e-7)
            flat_params[i] -= 1e-7
    assert network.loss_gradient(layers, x, y, 0.1) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_network_stops_early_and_is_robust_to_extreme_outlier(spark, planted):
    outlier_df = spark.sql("SELECT -1, 10000000, 10000000, 0, 0, 0, false")
    fit = network.fit_network(
        planted.where("id < 3000").union(outlier_df), INPUTS, "id"
    )
    x, y = collect_features_and_labels(planted.where("id >= 3000"))
    assert auc(fit.network.score(x), y) > 0.95
    assert [layer["n_out"] for layer in fit.network.records] == [128, 64, 32, 1]
    assert len(fit.losses) < 200
    x, y = collect_features_and_labels(planted.where("id < 3000 AND held_back"))
    assert np.square(y - fit.network.score(x)).mean() == pytest.approx(min(fit.losses))


def test_network_stops_early_on_duplicated_rows(planted):
    duplicated_df = planted.where("id < 2000").selectExpr(
        "*", "explode(sequence(0, 59)) AS copy"
    )
    df = duplicated_df.selectExpr(
        "id * 60 + copy AS id", *INPUTS, "label", "copy < 9 AS held_back"
    )
    assert len(network.fit_network(df, INPUTS, "id").losses) < 100


@pytest.mark.parametrize("batch_size", [5, 2_000])
def test_early_stopping_patience_is_ten_epochs_regardless_of_batch_size(
    planted, batch_size
):
    zero_lr_params = network.NetworkParams(
        hidden=(2,), batch_size=batch_size, learning_rate=0
    )
    assert (
        len(network.fit_network(planted, INPUTS, "id", params=zero_lr_params).losses)
        == 1 + 10
    )


def test_network_scores_are_independent_of_row_position_and_bounded_for_extreme_inputs(
    spark, tiny
):
    model = load_purchase_network(spark, tiny)
    x = np.random.default_rng(0).uniform(0, 9, (700, 9))
    batch_scores = np.concatenate([model.score(chunk) for chunk in iter_chunks(x)])
    assert batch_scores.tolist() == [model.score(row[None])[0] for row in x]
    extreme_scores = model.score(np.vstack([np.eye(9), np.ones(9)]) * 1.7e308)
    assert ((extreme_scores >= 0) & (extreme_scores <= 1)).all()


def test_isolation_forest_detects_outliers_regardless_of_partitioning(spark):
    feature_exprs = (
        f"sin(id * {i + 2}) + if(id % 100 = 0, 40 + id % 17, 0) AS {name}"
        for i, name in enumerate(INPUTS)
    )
    df = spark.range(30_000).selectExpr(
        "id", *feature_exprs, "int(id % 100 = 0) AS label"
    )
    forest = fit_isolation_forest(df, INPUTS, "id")
    x, is_outlier = collect_features_and_labels(df)
    scores = forest.score(x)
    assert (
        scores[is_outlier == 1].max() < np.percentile(scores, 5)
        and -1 <= scores.min()
        and scores.max() < 0
    )
    assert [tree["node_size"][0] for tree in forest.records] == [256] * 100
    assert (
        forest.records == fit_isolation_forest(df.repartition(3), INPUTS, "id").records
    )


def test_isolation_forest_handles_single_row_and_empty_input(planted):
    assert fit_isolation_forest(planted.limit(1), INPUTS, "id").score(
        np.zeros((1, 4))
    ) == [-0.5]
    assert fit_isolation_forest(planted.limit(0), INPUTS, "id") is None


@pytest.mark.parametrize(
    ("root", "complaint"),
    [
        ((9, 1.0, 1, 2, 0.0), "feature"),
        ((0, 1.0, 1, 3, 0.0), "outside its tree"),
        ((0, 1.0, 1, 1, 0.0), "one parent"),
    ],
)
def test_malformed_trees_are_rejected(root, complaint):
    leaf = (-1, 0.0, -1, -1, 1.0)
    with pytest.raises(ValueError, match=complaint):
        BoostedTrees(
            [tree_record(BoostedTrees.SCHEMA, 0, [root, leaf, leaf])], len(FEATURES)
        )


def test_mismatched_layer_shapes_are_rejected(spark, tiny):
    layers = load_purchase_network(spark, tiny).records
    for invalid_layers in (layers[1:], layers[:-1], []):
        with pytest.raises(ValueError):
            network.Network(invalid_layers, len(FEATURES))


def test_save_overwrites_existing_models_and_preserves_scores(spark, tiny, tmp_path):
    original = SessionModels.load(spark, tiny)
    features_df = session_features(spark, tiny)
    assert original.definition == SERVING
    for models in (original, replace(original, network=None, definition=TRAINING)):
        models.save(spark, str(tmp_path))
        reloaded = SessionModels.load(spark, str(tmp_path))
        assert reloaded.definition == models.definition
        assert collect_sorted_rows(reloaded.score(features_df)) == collect_sorted_rows(
            models.score(features_df)
        )


def test_load_raises_when_models_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="is missing"):
        SessionModels.load(spark, str(tmp_path))
