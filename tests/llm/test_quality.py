import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import queries
from clickloom.llm.boosted_trees import fit_trees
from clickloom.llm.corpus import balanced_sample
from clickloom.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from clickloom.schemas import Schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_pandas_table,
    add_conflicting_columns,
)
from tests.support import auc, collect_sorted_rows, table

LABELS = Schema(doc_id="bigint", label="int")


def test_text_statistics_are_independent_of_adjacent_rows():
    stats = compute_text_statistics(
        pa.array(["go go", None, "go go go go\nNOW! 42 ##", "## x", " "])
    )
    expected = {
        "log_words": np.log(8),
        "mean_word_bytes": 16 / 7,
        "words_per_line": 3.5,
        "short_word_share": 6 / 7,
        "letterless_word_share": 2 / 7,
        "distinct_word_share": 4 / 7,
        "top_word_share": 4 / 7,
        "echoed_word_share": 3 / 7,
        "repeated_3gram_share": 1 / 5,
        "lower_case_share": 8 / 16,
        "upper_case_share": 3 / 16,
        "digit_share": 2 / 16,
        "exclamation_share": 1 / 16,
        "symbol_share": 2 / 16,
    }
    assert dict(zip(STATISTICS, stats[2], strict=True)) == pytest.approx(
        dict.fromkeys(STATISTICS, 0) | expected
    )
    assert not stats[[1, 4]].any()


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(6_000, 4))
    labels = ((rows[:, 0] > 0.3) & (rows[:, 2] < 0) | (rows[:, 1] > 1.5)).astype(int)
    model = fit_trees(
        rows[:5_000], labels[:5_000] ^ (rng.random(5_000) < 0.05), np.ones(5_000)
    )
    assert np.mean((model.probabilities(rows[5_000:]) > 0.5) == labels[5_000:]) > 0.98

    def get_leaf_value(row, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves, strict=True))
    log_odds = np.array(
        [
            model.base + sum(get_leaf_value(row, *tree) for tree in trees)
            for row in rows[:50]
        ]
    )
    assert model.probabilities(rows[:50]) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_query_accuracy_on_held_out_documents(spark, small):
    scored = queries.quality_scores(spark, small).toPandas()
    held_out = scored[scored.held_out].merge(read_pandas_table(small, "labels"))
    assert (
        len(scored) == len(read_pandas_table(small, "documents"))
        and ((scored.score >= 0.3) == scored.predicted).all()
    )
    assert (
        auc(held_out.score, held_out.quality) > 0.97
        and (held_out.predicted == held_out.quality).mean() > 0.95
    )


def test_balanced_sample_is_bounded_keeps_minority_class_and_ignores_partitioning(
    spark,
):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 9 THEN 2 WHEN id > 99 THEN id % 2 END AS label"
    )
    first, second = (
        collect_sorted_rows(balanced_sample(df.repartition(n), "label", 300)[0])
        for n in (1, 5)
    )
    assert first == second and np.bincount(
        [label for _, label in first]
    ) == pytest.approx([100, 100, 9], rel=0.25)
    assert all(
        balanced_sample(df.where("label < 2"), "label", size)[0].count() <= size
        for size in (1, 20, 21, 50)
    )


def test_training_on_sample_preserves_class_priors(spark):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "'all alike' AS text", "int(id % 10 > 0) AS label"
    )
    model = fit_quality_model(docs, docs, max_examples=600)
    assert score_quality(docs.limit(1), model).first().quality == pytest.approx(
        0.9, abs=0.02
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(-7, 1), (1, 1), (1, 1), (None, 0), (-6, None)], 0.7, 1)],
)
def test_scores_all_edge_case_rows_with_few_or_no_labels(spark, labels, low, high):
    docs = add_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS.items(), *[(None, "a"), (1, "b " * 400_000)] * 2]
        ),
        "quality",
    )
    model = fit_quality_model(docs, table(spark, LABELS, labels))
    assert (
        score_quality(docs, model).where(f"quality BETWEEN {low} AND {high}").count()
        == docs.count()
    )
    assert not score_quality(make_documents(spark, []), model).collect()
