import pytest

from clickloom.operators import sampling
from clickloom.plans import sessions
from tests.support import collect_sorted_rows


def make_labelled_rows(spark, negatives: int, positives: int):
    df = spark.range(negatives + positives)
    return df.selectExpr(
        "id", "'it' || chr(39) || id AS key", f"int(id < {positives}) AS label"
    )


@pytest.mark.parametrize(
    ("negatives", "positives"), [(9_003, 997), (12, 40), (8, 2), (7, 0), (0, 0)]
)
def test_splits_and_balanced_samples_have_exact_sizes(spark, negatives, positives):
    pdf = sampling.stratified_holdout(
        make_labelled_rows(spark, negatives, positives), "key"
    ).rows.toPandas()

    def count_by_label(mask):
        return [int((mask & (pdf.label == label)).sum()) for label in (0, 1)]

    is_test = pdf.split == "test"
    is_train = pdf.split == "train"
    assert count_by_label(is_test | is_train) == [negatives, positives]
    assert count_by_label(is_test) == [round(negatives / 5), round(positives / 5)]
    for split_mask in (is_train, is_test):
        assert (
            count_by_label(split_mask & pdf.balanced)
            == [min(count_by_label(split_mask))] * 2
        )
    assert count_by_label(pdf.held_back) == count_by_label(
        pdf.held_back & is_train & pdf.balanced
    )
    assert (
        count_by_label(pdf.held_back)
        == [int(0.15 * min(count_by_label(is_train)) + 0.5)] * 2
    )


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_rows(spark, 4_000, 1_000)
    split_df = sampling.stratified_holdout(df, "key").rows
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        sampling.stratified_holdout(df.repartition(5, "key"), "key").rows
    )
    assert collect_sorted_rows(split_df) != collect_sorted_rows(
        sampling.stratified_holdout(df, "key", seed=1).rows
    )
    pdf = split_df.toPandas()
    assert (pdf.split == "test").groupby(pdf.id // 500).mean().between(0.14, 0.26).all()


def test_folds_differ_in_size_by_at_most_one_within_each_label(spark):
    pdf = sampling.with_folds(make_labelled_rows(spark, 103, 9), "key", 5).toPandas()
    fold_sizes = pdf.groupby(["label", "fold"]).size().unstack()
    assert list(fold_sizes.columns) == [1, 2, 3, 4, 5]
    assert sorted(fold_sizes.loc[0]) == [20, 20, 21, 21, 21] and sorted(
        fold_sizes.loc[1]
    ) == [1, 2, 2, 2, 2]


def test_sampling_plans_cover_training_table_with_same_split(spark, awkward):
    split_df = sessions.stratified_split(spark, awkward)
    balanced_df = sessions.balance_classes(spark, awkward)
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        balanced_df.drop("kept")
    )
    assert collect_sorted_rows(split_df.drop("split")) == collect_sorted_rows(
        sessions.session_features(spark, awkward), "user_session", "label"
    )
