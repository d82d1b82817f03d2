"""Pipeline that converts a dataset's ``documents`` into deduplicated, decontaminated token ids.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns, including any extra ones, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rankdrift.functions import evaluate_once
from rankdrift.llm.decontamination import drop_contaminated
from rankdrift.llm.frames import packed, store, unpack_rows
from rankdrift.llm.language_id import fit_language_model, identify_languages
from rankdrift.llm.line_dedup import dedup_lines, has_word
from rankdrift.llm.near_dedup import drop_near_duplicates
from rankdrift.llm.pieces import encode_and_verify
from rankdrift.llm.queries import held_out, read_piece_model, read_table

# Low enough to keep documents that contain long quotations in other languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and set ``lang`` to its prediction.

    Drops documents that score below ``MIN_LANGUAGE_SCORE`` and those whose text is null, empty or
    has no letters. If no document is labelled, the result is empty.
    Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs.filter(~held_out()))
    predictions = identify_languages(packed(docs, text=col("text")), model)
    return unpack_rows(
        predictions.filter(col("score") >= MIN_LANGUAGE_SCORE), lang=col("lang_pred")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped if deduplication removes all its words. Null and empty texts pass through
    unchanged, and duplicate rows have the same lines removed.
    """
    deduped = dedup_lines(packed(docs, doc_id=col("doc_id"), text=col("text")))
    deduped = deduped.withColumn("text", evaluate_once(col("text")))
    filtered = deduped.filter((col("n_removed") == 0) | has_word(col("text")))
    return unpack_rows(filtered, text=col("text"), n_chars=length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and drop duplicate rows.

    Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing half or 13 words of a ``benchmark`` item; keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` to every row; null texts get null ids."""
    return encode_and_verify(docs, read_piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
