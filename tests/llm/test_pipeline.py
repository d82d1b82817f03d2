"""End-to-end tests for the corpus pipeline on sample documents and edge cases."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rankdrift.llm.frames import store
from tests.feeds import make_df
from tests.llm import corpus

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_drops_expected_documents(spark, corpus_dir):
    rng = random.Random(1)
    first, second, third, long_text = (
        " ".join(corpus.generate_random_words(rng, count))
        for count in (60, 60, 60, 50_000)
    )
    benchmark_text = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    dropped_by = {
        None: "language_id",
        "": "language_id",
        "1 + 1": "language_id",
        f"{first}\n{second}": None,
        f"{second}\n\n{first.upper()}": "line_dedup",
        f"{first} {second}": "near_dedup",
        f"Quoted: {benchmark_text}": "decontamination",
        f"{first}\n{third}": None,
        long_text: None,
    }
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in enumerate(dropped_by)]
    docs = corpus.with_colliding_columns(
        make_df(spark, rows * 2, SCHEMA), "score", "n_removed", "matches"
    )
    remaining, input_dtypes = dict(enumerate(dropped_by.values())), docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, corpus_dir))
        remaining = {
            doc_id: drop_stage
            for doc_id, drop_stage in remaining.items()
            if drop_stage != name
        }
        assert {row["doc_id"] for row in corpus.collect_sorted_dicts(docs)} == set(
            remaining
        )
    result = corpus.collect_sorted_dicts(docs)
    assert [row["text"] for row in result] == [f"{first}\n{second}", third, long_text]
    assert all(
        row["round_trip"] and row["n_chars"] == len(row["text"]) for row in result
    )
    corpus.assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert stage(spark, make_df(spark, [], SCHEMA), corpus_dir).count() == 0


def test_pipeline_keeps_most_documents_and_deduplicates_lines(
    spark, corpus_dir, sample_texts
):
    rows = corpus.collect_sorted_dicts(corpus_pipeline.run(spark, corpus_dir))
    all_lines = (line for row in rows for line in row["text"].split("\n"))
    lines = [line for line in all_lines if any(map(str.isalnum, line))]
    assert 0.8 * len(sample_texts) < len(rows) < len(set(sample_texts))
    assert len(lines) == len(set(lines)) and all(row["round_trip"] for row in rows)
