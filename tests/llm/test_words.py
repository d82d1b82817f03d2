"""Tests for word tokenization, hashing and caching, and for training data sampling."""

from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rankdrift.llm.sampling import MAX_CLASSES, SampleSize, sample_labelled_texts
from rankdrift.llm.words import (
    WordCache,
    between_blanks,
    letters,
    letters_and_digits,
    split_words,
)
from tests.llm.corpus import documents


@pytest.mark.parametrize("fold", [letters, letters_and_digits, between_blanks])
@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text()))
def test_split_words_returns_contiguous_word_characters(fold, texts):
    words = split_words(texts, fold, split_unspaced=False)
    hashes = {}
    for i, text in enumerate(texts):
        runs = groupby(text or "", lambda char: fold(char) is not None)
        expected = ["".join(run) for is_word, run in runs if is_word]
        doc_slice = slice(*words.offsets[i : i + 2])
        assert [
            text[start:end]
            for start, end in zip(words.start[doc_slice], words.end[doc_slice])
        ] == expected
        for word, word_hash in zip(expected, words.hashes()[doc_slice]):
            assert hashes.setdefault("".join(map(fold, word)), word_hash) == word_hash
    assert len(set(hashes.values())) == len(hashes)


def test_unspaced_scripts_are_tokenized_per_character():
    words = split_words(["ab日本cd"], letters)
    assert list(zip(words.start, words.end)) == [(0, 2), (2, 3), (3, 4), (4, 6)]


@pytest.mark.parametrize(("capacity", "last_call"), [(2**20, []), (1, ["bb"])])
def test_word_cache_computes_only_cache_misses(capacity, last_call):
    calls = []

    def compute_lengths(words):
        calls.append(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, capacity)
    for words in (["bb", "a", "bb"], ["ccc", "a"], ["bb"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert calls[1:] == [["a", "bb"], ["ccc"], last_call]


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [None, "", *(f"text {i:05}" for i in range(2, 900))])
    labels_df = docs_df.select("doc_id", (col("doc_id") > 3).alias("label"))
    sample = sample_labelled_texts(
        docs_df, labels_df, SampleSize(documents=64, chars=10_000)
    )
    assert (
        sorted(sample[False]) == ["text 00002", "text 00003"]
        and len(sample[True]) == 64
    )
    smaller_sample = sample_labelled_texts(
        docs_df.repartition(5), labels_df, SampleSize(documents=64, chars=95)
    )
    assert smaller_sample[True] == sample[True][:10]


def test_sampling_rejects_too_many_classes(spark):
    docs_df = documents(spark, ["text"] * (MAX_CLASSES + 1))
    with pytest.raises(ValueError, match="different labels"):
        sample_labelled_texts(
            docs_df,
            docs_df.select("doc_id", docs_df.doc_id.alias("label")),
            SampleSize(1, 1),
        )
