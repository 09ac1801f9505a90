from itertools import pairwise, product

import numpy as np
import pytest

from clickloom.llm import queries
from clickloom.llm.crf import LinearChainCRF
from clickloom.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_pandas_table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, small):
    return fit_language_model(
        queries.read_table(spark, small, "documents").where("doc_id % 2 = 0")
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    emissions = rng.uniform(0.01, 1, (lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros_like(emissions)
    expected_transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.array(
            [
                emissions[positions, path].prod()
                * np.exp(transitions[path[:-1], path[1:]].sum())
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_marginals[positions, path] += probability
            for transition in pairwise(path):
                expected_transition_counts[transition] += probability
    marginals, transition_counts = LinearChainCRF(
        np.empty(0), transitions
    ).forward_backward(emissions, lengths)
    assert marginals == pytest.approx(
        expected_marginals
    ) and transition_counts == pytest.approx(expected_transition_counts)


def test_query_accuracy_on_held_out_documents(spark, small):
    docs = read_pandas_table(small, "documents")
    predictions = queries.document_languages(spark, small).toPandas().merge(docs)
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_detects_language_boundaries(spark, small, model):
    held_out = (
        read_pandas_table(small, "documents")
        .merge(read_pandas_table(small, "labels"))
        .query("doc_id % 2 == 1 and quality == 1")
    )
    lines = [
        (row.lang, max(row.text.split("\n"), key=len).split()[:15])
        for row in held_out.itertuples()
    ]
    cases = [
        (a, b)
        for a, b in pairwise(lines)
        if a[0] != b[0] and len(a[1]) == len(b[1]) == 15
    ]
    predictions = identify_languages(
        make_documents(spark, enumerate(" ".join(a[1] + b[1]) for a, b in cases)), model
    ).collect()
    is_correct = []
    for row in predictions:
        spans = (
            (segment.language, row.text.encode()[segment.start : segment.stop].split())
            for segment in row.segments
        )
        labels = [language for language, words in spans for _ in words]
        is_correct += [
            label == cases[row.doc_id][position >= 15][0]
            for position, label in enumerate(labels)
        ]
    assert len(cases) > 50 and np.mean(is_correct) > 0.95
    assert (
        model.chain.transitions.argmax(axis=1) == np.arange(len(model.languages))
    ).all()


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    texts = EDGE_CASE_TEXTS | {
        1: "42 ?! ٣—€",
        2: "語",
        3: "the " * 60_000 + "und der die " * 30_000,
    }
    docs = add_conflicting_columns(
        make_documents(spark, [*texts.items(), *[(None, "the")] * 2]), "language"
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.language in model.languages and 0 < row.confidence <= 1
        else:
            assert (row.language, row.confidence, row.segments) == ("und", 0, [])
    (multilingual_row,) = (row for row in rows if row.doc_id == 3)
    assert (multilingual_row.language, multilingual_row.confidence) == (
        "de",
        pytest.approx(0.6, abs=0.02),
    )


def test_handles_empty_input_null_labels_and_single_language(spark, model):
    assert not identify_languages(make_documents(spark, []), model).collect()
    docs = make_documents(spark, {1: "some words", 2: None})
    for lang_expr, expected in (("string(NULL)", ("und", 0)), ("'xx'", ("xx", 1))):
        fitted_model = fit_language_model(docs.selectExpr("*", f"{lang_expr} AS lang"))
        assert collect_sorted_rows(
            identify_languages(docs, fitted_model), "doc_id", "language", "confidence"
        ) == [(1, *expected), (2, "und", 0)]
