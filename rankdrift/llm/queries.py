"""Queries that run each operator with production settings on the full tables in a data directory."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    col,
    crc32,
    get,
    size,
)

from rankdrift.llm import pieces
from rankdrift.llm.decontamination import find_contamination
from rankdrift.llm.embedding_dedup import find_near_duplicate_vectors
from rankdrift.llm.language_id import fit_language_model, identify_languages
from rankdrift.llm.line_dedup import dedup_lines
from rankdrift.llm.near_dedup import find_near_duplicates
from rankdrift.llm.token_counts import COUNT_COLUMNS, Vocabulary, count_tokens
from rankdrift.llm.toxicity import fit_toxicity_model, score_toxicity
from rankdrift.llm.url_filter import ALLOW, BLOCK, apply_url_rules

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3

# Default URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_piece_model(path: str | None = None) -> pieces.PieceModel:
    """Load the SentencePiece model at ``path``, or the default model in ``$TOKENIZER_DIR``."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return pieces.PieceModel.parse(model_path.read_bytes())


def held_out() -> Column:
    """Return whether a document is in the fixed 25% holdout excluded from classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def encoded_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_and_verify(docs, read_piece_model(model)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str, rules=URL_RULES) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules_df = spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules_df).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and highest-coverage match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    max_coverage = array_max("matches.coverage")
    best_match = get(
        "matches", (array_position("matches.coverage", max_coverage) - 1).cast("int")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        best_match.item_id.alias("item_id"),
        best_match.coverage.alias("coverage"),
        array_size(best_match.tiles).alias("n_tiles"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its number of single-language spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    n_spans = size("spans").alias("n_spans")
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's word count and greedy WordPiece token count."""
    vocabulary = Vocabulary.of_piece_model(read_piece_model(model))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).select("doc_id", *COUNT_COLUMNS)
