"""Compare each Spark query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from clickloom.plans import (
    events,
    events_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    sessions,
    sessions_sql,
    streams,
    streams_sql,
    users,
    users_sql,
)
from tests.support import assert_same_table, run_duckdb_query


def match_queries_to_sql(query_module, sql_module) -> list:
    """Return a pytest parameter set for each query in the module that has a SQL statement of the same name."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]


CORE_QUERIES = (
    match_queries_to_sql(events, events_sql)
    + match_queries_to_sql(sessions, sessions_sql)
    + match_queries_to_sql(scoring, scoring_sql)
)
OTHER_QUERIES = (
    match_queries_to_sql(monitoring, monitoring_sql)
    + match_queries_to_sql(users, users_sql)
    + match_queries_to_sql(streams, streams_sql)
)


@pytest.fixture(scope="module")
def results(request, in_background, awkward, tiny):
    """Submit the Spark queries for the selected tests and return futures keyed by query and data directory."""
    data_dir_by_test = {test_on_awkward_rows: awkward, test_on_the_sample_shop: tiny}
    selected_items = [
        item for item in request.session.items if item.function in data_dir_by_test
    ]
    cases = [
        (item.callspec.params["query"], data_dir_by_test[item.function])
        for item in selected_items
    ]
    return {
        case: in_background(
            lambda spark, query, data_dir: query(spark, data_dir).toArrow(), *case
        )
        for case in cases
    }


@pytest.mark.parametrize(("query", "statement"), CORE_QUERIES + OTHER_QUERIES)
def test_on_awkward_rows(results, awkward, query, statement):
    assert_same_table(
        results[query, awkward].result(), run_duckdb_query(awkward, statement)
    )


@pytest.mark.parametrize(("query", "statement"), CORE_QUERIES)
def test_on_the_sample_shop(results, tiny, query, statement):
    assert_same_table(results[query, tiny].result(), run_duckdb_query(tiny, statement))


def test_metric_upsert_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, awkward
):
    merged = monitoring.upsert_metric_store(spark, awkward).toArrow()
    assert_same_table(
        merged.drop(["id"]),
        run_duckdb_query(awkward, monitoring_sql.MERGED_METRICS_WITHOUT_IDS),
    )
    id_by_key = {row["metric_key"]: row["id"] for row in merged.to_pylist()}
    assert len(set(id_by_key.values())) == len(id_by_key)
    assert all(
        id_by_key[row["metric_key"]] == row["id"]
        for row in run_duckdb_query(awkward, "FROM metric_store").to_pylist()
    )


def test_user_features_match_sql_and_cover_all_clusters(spark, awkward):
    user_features = users.build_user_features(spark, awkward).toArrow()
    assert_same_table(
        user_features.drop(["cluster"]),
        run_duckdb_query(awkward, users_sql.USER_FEATURES_WITHOUT_CLUSTER),
    )
    assert set(user_features["cluster"].to_pylist()) == {0, 1, 2, 3}
