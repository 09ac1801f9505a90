import pytest

from clickloom.operators import evaluation
from clickloom.schemas import Schema
from clickloom.session import session_settings
from tests.support import auc, collect_sorted_rows, table

SCORED = Schema(model="string", score="double", label="int")
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_auc_ties_count_half_and_threshold_is_inclusive(spark):
    scored_df = table(
        spark,
        SCORED,
        [("m", 0.9, 1), ("m", 0.5, 1), ("m", 0.5, 0), ("m", 0.1, 0), ("one", 0.2, 1)],
    )
    assert collect_sorted_rows(
        evaluation.roc_auc(scored_df, ["model"]), "model", "auc"
    ) == [("m", 0.875), ("one", None)]
    metrics_df = evaluation.precision_recall(scored_df, ["model"])
    assert collect_sorted_rows(metrics_df) == [
        ("m", 2, 1, 0, 1, 2 / 3, 1.0),
        ("one", 0, 0, 1, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "score",
    ["sin(id) + label", "round(sin(id) + label)", "0.5 + (sin(id) + label) * 1e-5"],
)
def test_exact_and_approx_auc_match_rank_based_reference(spark, score):
    scored_df = spark.range(20_000).selectExpr(
        "'m' AS model", "int(id % 7 = 0) AS label", f"{score} AS score"
    )
    pdf = scored_df.toPandas()
    expected = auc(pdf.score, pdf.label)
    with session_settings(spark, NO_COALESCE_CONF):
        assert evaluation.roc_auc(scored_df, ["model"]).first().auc == pytest.approx(
            expected, abs=1e-12
        )
    assert evaluation.approx_roc_auc(scored_df, ["model"]).first().auc == pytest.approx(
        expected, abs=0.002
    )


def test_ks_distance_is_correct_across_partitions(spark):
    weighted_df = spark.range(5_000).selectExpr(
        "id % 2 AS g", "id AS value", "double(xxhash64(id) % 10) AS weight"
    )
    expected = (
        weighted_df.toPandas()
        .groupby("g")
        .weight.apply(lambda weights: weights.cumsum().abs().max())
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            dict(collect_sorted_rows(evaluation.ks_distance(weighted_df, ["g"])))
            == expected.to_dict()
        )
