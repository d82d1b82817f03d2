"""Tests for Viterbi decoding, span detection on synthetic languages, and held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from rankdrift.llm import queries
from rankdrift.llm.language_id import (
    LanguageModel,
    viterbi_decode_spans,
    fit_language_model,
    identify_languages,
)
from rankdrift.llm.words import sizes_to_offsets
from tests.llm import corpus

ALPHABETS = {"front": "abcdefghi", "back": "inopqrstu", "cyrillic": "абвгдежзи"}
SCORES = st.tuples(*[st.integers(-6, 0)] * 2, st.sampled_from([0, -3, -np.inf]))


def generate_text(language: str, num_words: int) -> str:
    return " ".join(
        corpus.generate_random_words(
            random.Random(num_words), num_words, ALPHABETS[language]
        )
    )


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    return LanguageModel.of_texts(
        {name: [generate_text(name, 5_000)] for name in sorted(ALPHABETS)}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(SCORES, max_size=5), min_size=1, max_size=4), st.integers(0, 5)
)
def test_viterbi_score_matches_exhaustive_search(texts, penalty):
    def score_path(text, labels) -> float:
        switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(word[label] for word, label in zip(text, labels)) - penalty * switches
        )

    scores = np.array([word for text in texts for word in text], np.float32).reshape(
        -1, 3
    )
    offsets = sizes_to_offsets(list(map(len, texts)))
    starts, languages = viterbi_decode_spans(scores, offsets, penalty)
    labels = np.repeat(languages, np.diff(starts, append=len(scores)))
    for text, path in zip(texts, np.split(labels, offsets[1:-1])):
        assert score_path(text, path) == max(
            score_path(text, x) for x in product(range(3), repeat=len(text))
        )


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = queries.read_table(spark, corpus_dir, "documents")
    corrupted_label = when(queries.held_out(), "wrong").otherwise(col("lang"))
    docs.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = corpus.collect_sorted_dicts(
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
    assert all(0 <= row["score"] <= 1 and row["lang_pred"] != "wrong" for row in rows)


def test_spans_split_on_passages_and_scripts_but_not_single_words(spark, model):
    segments = [
        (
            "front",
            f"{generate_text('front', 30)} {generate_text('back', 1)} {generate_text('front', 31)}",
        ),
        ("back", generate_text("back", 12)),
        ("cyrillic", "юля"),
        ("front", generate_text("front", 9)),
    ]
    text = " -- ".join(segment for _, segment in segments)
    (row,) = corpus.collect_sorted_dicts(
        identify_languages(corpus.documents(spark, [text]), model)
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == segments
    letter_counts = [sum(map(str.isalpha, segment)) for _, segment in segments]
    assert row["lang_pred"] == "front"
    assert row["score"] == pytest.approx(
        (letter_counts[0] + letter_counts[3]) / sum(letter_counts)
    )


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, model):
    cases = {
        None: ("und", 0),
        "": ("und", 0),
        "12 + 3 \u0301": ("und", 0),
        "日本語": ("back", 0),
        f"{generate_text('back', 20_000)} {generate_text('front', 80_000)}": (
            "front",
            0.8,
        ),
    }
    docs = corpus.with_colliding_columns(corpus.documents(spark, cases), "score")
    rows = corpus.collect_sorted_dicts(identify_languages(docs.union(docs), model))
    assert [(row["lang_pred"], round(row["score"], 2)) for row in rows[::2]] == list(
        cases.values()
    )
    assert rows[::2] == rows[1::2]
    corpus.assert_colliding_columns_preserved(rows)
    assert identify_languages(corpus.documents(spark, []), model).count() == 0


def test_language_is_undetermined_without_training_labels(spark):
    docs = corpus.documents(spark, ["some text"]).withColumn(
        "lang", lit(None).cast("string")
    )
    (row,) = corpus.collect_sorted_dicts(
        identify_languages(docs, fit_language_model(docs))
    )
    assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
