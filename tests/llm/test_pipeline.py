"""Test the pipeline stages on synthetic cases. The insult is made up for the test."""

import zlib

import pytest

import corpus_pipeline
from clickloom.llm import queries
from clickloom.llm.corpus import materialize_step
from clickloom.sources.tables import table_location
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    generate_text,
    read_pandas_table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_each_stage_removes_only_expected_documents(spark, small):
    passage = generate_text("passage", 60)
    benchmark_text = read_pandas_table(small, "benchmark").text[0]
    texts = {
        1: f"{generate_text(1, 100)} {passage}",
        2: f"You stupid idiot {generate_text(2, 100)} moron",
        3: f"{generate_text(1, 100)} {passage}",
        4: apply_random_edits(f"{generate_text(1, 100)} {passage}", 4, 2),
        5: f"{generate_text(5, 100)}\n{passage} end",
        6: passage,
        7: f"{generate_text(7, 100)} {benchmark_text}",
        8: None,
        9: "",
    }
    input_df = make_documents(spark, [*texts.items(), (9, ""), (None, "no id")])
    docs = add_conflicting_columns(
        input_df.selectExpr("*", "CAST(length(text) AS long) n_chars"),
        "toxicity",
        "n_words",
        "n_removed",
    )
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_step(stage(spark, docs, small))
        assert docs.dtypes == expected_dtypes and collect_sorted_rows(
            docs.select("toxicity", "n_words", "removed").distinct()
        ) == [("clash",) * 3]
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
        )
    assert [
        before - after
        for before, after in zip([{None, *texts}, *ids_by_stage], ids_by_stage)
    ] == [{2}, {None, 3, 4}, {6}, {7}]
    expected_text = f"{generate_text(5, 100)}\nend"
    assert collect_sorted_rows(docs.where("doc_id = 5"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]
    assert collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs, small), "doc_id"
    ) == [(1,), (5,), (8,), (9,)]


def test_end_to_end_pipeline_packs_most_of_sample_corpus(
    spark, tiny, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "clickloom.sources.storage.shared_folder", lambda spark: str(tmp_path)
    )
    packed = corpus_pipeline.run(spark, tiny).toPandas()
    docs = read_pandas_table(tiny, "documents")
    retained_docs = docs[docs.doc_id.isin(packed.doc_id)]
    assert retained_docs.text.is_unique and 0.7 * len(docs) < len(retained_docs) < len(
        docs
    )
    assert packed.groupby("sequence_id").length.sum().max() <= queries.SEQUENCE_TOKENS
    assert len(list(tmp_path.iterdir())) == len(corpus_pipeline.STAGES)


def test_all_stages_handle_empty_input(spark, tiny):
    docs = make_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_step(stage(spark, docs, tiny))
    assert docs.isEmpty() and "sequence_id" in docs.columns


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tiny, tmp_path, query):
    docs = read_pandas_table(tiny, "documents")
    labels = read_pandas_table(tiny, "labels")
    id_hashes = [
        df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))
        for df in (docs, labels)
    ]
    docs.loc[id_hashes[0] % 4 == 2, ["lang", "source"]] = "changed"
    labels.loc[id_hashes[1] % 5 == 0, ["quality", "toxic"]] ^= 1
    for name, df in (("documents", docs), ("labels", labels)):
        df.to_parquet(table_location(str(tmp_path), name))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, tiny)
    )
