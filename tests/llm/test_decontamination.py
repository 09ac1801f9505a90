import pytest

from clickloom.llm import decontamination, queries
from clickloom.llm.decontamination import drop_contaminated, find_contamination
from clickloom.schemas import Schema
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_pandas_table,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

ITEMS = Schema(item_id="bigint", text="string")


def test_contamination_query_matches_brute_force(spark, small):
    reference = brute_force.compute_contamination(
        read_document_texts(small),
        read_pandas_table(small, "benchmark").itertuples(index=False),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(matched_positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(matched_positions),
        )
        for doc_id, (n_words, matched_positions, item_ids) in reference.items()
    ]
    assert sorted(
        collect_sorted_rows(queries.benchmark_contamination(spark, small))
    ) == sorted(expected)


@pytest.mark.parametrize("filter_cells", [decontamination.MAX_FILTER_CELLS, 1])
def test_edge_case_items_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    items = [(n, generate_text(n, 5 + n, 2)) for n in range(15)] + [
        (9, "ONE"),
        (10, "one"),
        (10, "one"),
        (None, "Été, w7"),
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "echo " * 12),
        (23, generate_text("long", 300)),
    ]
    texts = {
        n: generate_text(-n, n % 50, 2).replace(" ", ", " if n % 2 else "\n")
        for n in range(150)
    } | EDGE_CASE_TEXTS
    texts |= {
        200: "Echo-" * 30_000,
        201: "echo " * 9,
        202: "x Été W7_one",
        203: "été w7",
        204: generate_text("long", 9_000),
    }
    result = find_contamination(
        add_conflicting_columns(make_documents(spark, texts), "words"),
        add_conflicting_columns(table(spark, ITEMS, items)),
    )
    assert {
        row.doc_id: (
            row.n_words,
            {position for span in row.spans for position in range(*span)},
            row.item_ids,
        )
        for row in result.collect()
        if row.n_hit == sum(stop - start for start, stop in row.spans)
    } == brute_force.compute_contamination(texts, items)


def test_partial_containment_tolerates_one_substitution_at_any_position(spark):
    words = list("abcdefghij")
    texts = {
        position: " ".join(
            ["x", *words[:position], "other", *words[position + 1 :], "y"]
        )
        for position in range(10)
    }
    texts |= {10: "a b other d e f g other i j", 11: " ".join(words[:9])}
    result = find_contamination(
        make_documents(spark, texts),
        table(spark, ITEMS, [(1, " ".join(words))]),
        containment=0.6,
    )
    assert dict(collect_sorted_rows(result, "doc_id", "n_hit")) == dict.fromkeys(
        range(10), 10
    ) | {10: 0, 11: 0}


def test_joins_only_on_rarest_shingle_per_window(spark, monkeypatch):
    captured_probes = []
    original_probes = decontamination._probes
    monkeypatch.setattr(
        decontamination,
        "_probes",
        lambda *args: captured_probes.append(original_probes(*args))
        or captured_probes[0],
    )
    texts = dict.fromkeys(range(300), "which of the following is true") | {
        300: "which of the following is a newt"
    }
    result = find_contamination(
        make_documents(spark, texts), table(spark, ITEMS, [(1, texts[300])])
    )
    assert (
        collect_sorted_rows(result.where("n_hit > 0"), "doc_id")
        == collect_sorted_rows(captured_probes[0].dropna(), "doc_id")
        == [(300,)]
    )


def test_drop_contaminated_handles_null_ids_duplicates_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        make_documents(
            spark, [(None, "a"), (1, "a"), (1, "a"), (2, "a leak"), (3, None)]
        ),
        "n_hit",
    )
    clean_docs = drop_contaminated(docs, table(spark, ITEMS, [(1, "leak")]))
    assert clean_docs.columns == docs.columns and collect_sorted_rows(
        clean_docs, "doc_id"
    ) == [(1,), (3,)]


def test_empty_tables(spark):
    assert collect_sorted_rows(
        find_contamination(make_documents(spark, {1: "a b"}), ITEMS.empty(spark))
    ) == [(1, 2, 0, [], [])]
    assert not find_contamination(
        make_documents(spark, []), table(spark, ITEMS, [(1, "a")])
    ).collect()
