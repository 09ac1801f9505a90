import pytest

from clickloom.llm import queries, substrings
from clickloom.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_query_matches_brute_force(spark, small):
    texts = read_document_texts(small)
    word_counts = {
        doc_id: len(brute_force.words_of(text)) for doc_id, text in texts.items()
    }
    expected = {
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in brute_force.deduplicate_substrings(texts).items()
    }
    assert sorted(
        collect_sorted_rows(queries.repeated_passages(spark, small))
    ) == sorted(expected)


@pytest.mark.parametrize(("width", "partitions"), [(1, 3), (7, 1), (7, 13), (20, 5)])
def test_frequent_passages_long_texts_and_edge_cases_match_brute_force(
    spark, monkeypatch, width, partitions
):
    monkeypatch.setattr(substrings, "BUCKET_TEXT_BYTES", 50_000)
    texts = {
        n: f"{generate_text(n, n % 40, 3)} {generate_text('hot', 25) * (n % 3 == 0)}\n{generate_text(-n, 9)}"
        for n in range(600)
    }
    texts |= EDGE_CASE_TEXTS | {
        700: "echo " * 50_000,
        701: generate_text("long", 60_000),
        702: generate_text("long", 30_000),
    }
    deduped_df = remove_repeated_passages(
        make_documents(spark, texts).repartition(partitions), width
    )
    assert {
        doc_id: brute_force.words_of(text)
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    } == (brute_force.deduplicate_substrings(texts, width))


def test_merges_removed_intervals_and_preserves_whitespace_in_retained_passages(spark):
    texts = {
        1: "a b c",
        2: "x y z",
        3: " é\tq\na  b c x y z\n\nr  s a b c \n",
        4: "A b c",
        5: "x\ny\nz",
        6: None,
    }
    deduped_df = remove_repeated_passages(make_documents(spark, texts), width=3)
    assert collect_sorted_rows(
        deduped_df,
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "flatten(transform(removed, s -> array(s.start, s.stop)))",
    ) == [
        (1, "a b c", 3, 0, []),
        (2, "x y z", 3, 0, []),
        (3, " é\tq\nr  s", 13, 9, [2, 8, 10, 13]),
        (4, "A b c", 3, 0, []),
        (5, "", 3, 3, [0, 3]),
        (6, None, 0, 0, []),
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        make_documents(
            spark,
            [(None, "a b"), (1, "a b"), (1, "a b"), (2, None), (2, "a b c"), (2, "a")],
        )
    )
    deduped_df = remove_repeated_passages(docs, width=2)
    assert deduped_df.columns == [*docs.columns, "n_words", "n_removed"]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "row", "size(removed)"
    ) == [(1, "a b", "clash", 0), (2, "c", "clash", 1)]


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_passages(make_documents(spark, [])).collect()
