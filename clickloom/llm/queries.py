"""Queries that run the operators with production settings on the standard tables in a data directory.

Every query processes the full table. Large operator outputs are reported as digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import named_exprs
from clickloom.llm import (
    decontamination,
    jaccard,
    language,
    quality,
    sharding,
    substrings,
    toxicity,
)
from clickloom.llm.html_text import extract_main_text
from clickloom.llm.neighbours import nearest_neighbours
from clickloom.llm.packing import pack_pieces
from clickloom.llm.tokens import tokenize_into_pieces
from clickloom.sources.tables import table_location

QUALITY_THRESHOLD = 0.3
SHARD_TREE = sharding.ShardTree.regular(regions=2, racks=4, shards=5)
RECORD_OVERHEAD_BYTES = 16
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Holdout predicates: matching documents are excluded from training.
_LABEL_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"
_LANGUAGE_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 = 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({_LABEL_HELD_OUT})")
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def _select_predictions(
    scored_df: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    prediction_expr = f"CAST({score_col} >= {threshold}D AS int)"
    return scored_df.select(
        "doc_id",
        *named_exprs(
            held_out=_LABEL_HELD_OUT, score=score_col, predicted=prediction_expr
        ),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where("vec_id % 100 = 0")
    ).withColumnRenamed("distance", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) n_chars"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the holdout labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, sf_dir, "quality"))
    return _select_predictions(
        quality.score_quality(docs, model), "quality", QUALITY_THRESHOLD
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = (
        r"trim(regexp_replace(text, '[\\x09-\\x0D\\x20]{2,}|[\\x09-\\x0D]', ' '))"
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(coalesce({normalized_text}, ''), 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned without the holdout labels."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(docs, lexicon), "toxicity", toxicity.THRESHOLD
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a connected component, using a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard.JaccardJoin(read_table(spark, sf_dir, "documents")).components()


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a digest of the matching item ids."""
    docs, benchmark_items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    summary_cols = named_exprs(
        n_items="CAST(size(item_ids) AS long)",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return decontamination.find_contamination(docs, benchmark_items).select(
        "doc_id", "n_words", "n_hit", *summary_cols
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.where(f"NOT ({_LANGUAGE_HELD_OUT})"))
    predictions_df = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id",
        *named_exprs(
            held_out=_LANGUAGE_HELD_OUT, lang_pred="language", score="confidence"
        ),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard after adding a 41st."""
    text_bytes = "CAST(coalesce(text, '') AS binary)"
    metadata_cols = named_exprs(
        size=f"length({text_bytes}) + {RECORD_OVERHEAD_BYTES}L",
        text_crc32=f"crc32({text_bytes})",
        law="'key'",
    )
    records_df = read_table(spark, sf_dir, "documents").select("doc_id", *metadata_cols)
    sharded_df = sharding.assign_shards(records_df, SHARD_TREE)
    rebalanced_shard = SHARD_TREE.grown().shard_of("doc_id").alias("grown_shard")
    return sharded_df.select(
        *records_df.columns, "shard", "slot", rebalanced_shard, "region", "rack"
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in packed 4,096-token sequences, with a checksum of its token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"),
        SEQUENCE_TOKENS,
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))
