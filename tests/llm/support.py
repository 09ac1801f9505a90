"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import extend
from clickloom.schemas import Schema
from clickloom.sources.tables import table_location
from tests.support import table

DOCUMENTS = Schema(doc_id="bigint", text="string")

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row result count block bucket destination token label digest item offset lane draw shard removed".split()

EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\r\n\v\f",
    -5: "\x00    \U0001f600 é",
    -4: "x" * 300_000,
    2**63 - 1: "one",
}


def make_documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS, rows.items() if isinstance(rows, Mapping) else rows)


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names or types could interfere with an operator."""
    conflicting_exprs = dict.fromkeys([*CONFLICTING_COLUMNS, *extra_cols], "'clash'")
    return extend(df, **conflicting_exprs, **{"odd.name": "1", "tags": "map('a', 1)"})


def generate_text(seed: object, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Delete, replace or insert words at random positions in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def read_pandas_table(data_dir: str, name: str):
    return pq.read_table(table_location(data_dir, name)).to_pandas()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    docs = read_pandas_table(data_dir, "documents")
    return dict(zip(docs.doc_id, docs.text, strict=True))
