"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the columns of ``docs``. ``sf_dir`` is the data directory, which also holds the labels and the
benchmark. Null and empty texts pass every filter, and empty input yields empty output. From the second stage
on, rows with a null ID are dropped and rows that share an ID are treated as a single document.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.corpus import configure_small_batches, materialize_result
from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.jaccard import drop_near_duplicates
from clickloom.llm.queries import build_packing_plan, read_table, training_labels
from clickloom.llm.substrings import remove_repeated_passages
from clickloom.llm.toxicity import drop_toxic, learn_lexicon


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a lexicon learned from the labelled documents."""
    configure_small_batches(spark)
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, learn_lexicon(training_docs, training_labels(spark, sf_dir, "toxic"))
    )


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster linked by a shingle Jaccard similarity of 0.75 or more."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, update ``n_chars``, and drop fully removed documents."""
    configure_small_batches(spark)
    passthrough_struct = F.struct(
        F.lit(0).alias("text"),
        *(docs[f"`{name}`"] for name in docs.columns if name != "text"),
    )
    deduplicated_docs = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough_struct.alias("row"))
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.expr("if(n_removed > 0, length(text), row.n_chars)")
    retained_docs = deduplicated_docs.where("n_removed = 0 OR n_removed < n_words")
    return retained_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def filter_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", filter_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", filter_contamination),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
