import pytest

from clickloom.operators import sessions
from clickloom.operators.events import clean_events
from clickloom.plans.sessions import session_features
from tests.support import make_event_log, get_physical_plan, collect_sorted_rows

COLUMNS = (
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_session",
)
EVENTS = [
    dict(zip(COLUMNS, row))
    for row in [
        ("view", 11, "a.phone", "acme", 100.0, "s1"),
        ("view", 12, "a.phone", "bolt", 50.0, "s1"),
        ("cart", 11, "a.phone", "acme", 100.0, "s1"),
        ("purchase", 13, "b.tv", "core", 900.0, "s1"),
        ("view", 14, "", None, 0.0, "s2"),
        ("view", 14, None, "", float("nan"), "s2"),
        ("purchase", 15, "b.tv", "acme", 20.0, "s3"),
        ("view", 16, "b.tv", "acme", 30.0, None),
        ("signup", 11, "a.phone", "acme", 100.0, "s4"),
    ]
]
UNPRICED_SESSION = ("s2", 2, 2, 0, 0, 1, 0, 0, 0, 0, 0)
SIGNUP_SESSION = ("s4", 1, 0, 0, 0, 1, 1, 1, 100, 100, 0)


@pytest.mark.parametrize(
    ("definition", "buyers"),
    [
        (sessions.TRAINING, [("s1", 3, 2, 1, 1 / 3, 2, 1, 2, 100, 50, 1)]),
        (
            sessions.SERVING,
            [
                ("s1", 4, 2, 1, 0.25, 3, 2, 3, 900, 50, 1),
                ("s3", 1, 0, 0, 0, 1, 1, 1, 20, 20, 1),
            ],
        ),
        (
            sessions.PROTOTYPE,
            [
                ("s1", 4, 2, 1, 0.25, 2, 1, 2, 100, 50, 1),
                ("s3", 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
            ],
        ),
    ],
    ids=list(sessions.DEFINITIONS),
)
def test_feature_definitions_differ_only_in_purchase_handling(
    spark, definition, buyers
):
    features_df = sessions.session_features(make_event_log(spark, EVENTS), definition)
    assert collect_sorted_rows(features_df) == sorted(
        [*buyers, UNPRICED_SESSION, SIGNUP_SESSION]
    )


def test_purchases_change_labels_without_leaking_into_training_features(spark):
    purchases = [
        EVENTS[3] | {"user_session": session} for session in ("s1", "s2", "s4")
    ]
    before_df, after_df = (
        sessions.session_features(make_event_log(spark, events))
        for events in (EVENTS, purchases + EVENTS)
    )
    assert collect_sorted_rows(before_df.drop("label")) == collect_sorted_rows(
        after_df.drop("label")
    )
    assert collect_sorted_rows(after_df) == collect_sorted_rows(
        sessions.attach_labels(before_df, make_event_log(spark, purchases))
    )


def test_clean_events_is_idempotent(spark):
    cleaned_df = clean_events(make_event_log(spark, EVENTS))
    assert collect_sorted_rows(clean_events(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_features_use_one_pruned_scan_and_one_shuffle_without_skew(spark, tiny, capsys):
    session_features(spark, tiny).explain("formatted")
    plan_tree, details = capsys.readouterr().out.split("\n\n", 1)
    assert (
        plan_tree.count("Scan"),
        plan_tree.count("Exchange"),
        plan_tree.count("Expand"),
    ) == (1, 1, 0)
    assert "PushedFilters: [IsNotNull(user_session)" in details
    assert "event_time" not in details and "user_id" not in details


def test_skewed_session_adds_one_partial_aggregate_shuffle_but_no_scan_or_join(
    spark, medium
):
    plan = get_physical_plan(session_features(spark, medium))
    assert [
        plan.count(node) for node in ("Scan", "Generate", "Exchange", "Join", "Expand")
    ] == [1, 1, 2, 0, 0]
