"""Tests for SimHash on long lines."""

import random

import pytest
from pyspark.sql import functions as F

from rankdrift.llm.line_dedup import dedup_lines
from rankdrift.llm.simhash import with_simhash
from tests.comparison import assert_rows
from tests.feeds import make_df
from tests.llm import corpus
from tests.llm.test_line_dedup import compute_simhashes


def test_repeating_all_words_preserves_simhash(spark):
    words = corpus.generate_random_words(random.Random(1), 5)
    hashes = compute_simhashes(
        spark, [" ".join(words * repeats) for repeats in (1, 100, 20_000)]
    )
    assert len(set(hashes.values())) == 1


def test_simhash_batches_words_per_row_and_ignores_word_order(spark):
    rng = random.Random(1)
    word_lists = [corpus.generate_random_words(rng, count) for count in range(1, 14)]
    rows = [
        (len(words), trial, rng.sample(words, len(words)))
        for words in word_lists
        for trial in range(5)
    ]
    lines_df = make_df(spark, rows, "size INT, turn INT, words ARRAY<STRING>")
    hashed_df = (
        with_simhash(lines_df, "size", "turn", rows=F.count("*"))
        .drop("turn")
        .distinct()
    )
    assert_rows(
        hashed_df.drop("simhash"), [(size, (size + 3) // 4) for size in range(1, 14)]
    )


@pytest.mark.parametrize("count", [500, 2_000, 20_000])
def test_long_near_duplicate_lines_have_small_hamming_distance(spark, count):
    pairs = _generate_near_duplicates(random.Random(1), count)
    hashes = compute_simhashes(spark, [line for pair in pairs for line in pair])
    assert max((hashes[a] ^ hashes[b]).bit_count() for a, b in pairs) <= 9


def test_removes_long_near_duplicate_lines(spark):
    rng = random.Random(1)
    pairs = [
        pair
        for count in (500, 2_000, 20_000)
        for pair in _generate_near_duplicates(rng, count)
    ]
    rows = corpus.collect_sorted_dicts(
        dedup_lines(corpus.documents(spark, map("\n".join, pairs)))
    )
    assert [row["n_removed"] for row in rows] == [1] * len(pairs)


def _generate_near_duplicates(
    rng: random.Random, num_words: int
) -> list[tuple[str, str]]:
    originals = [
        (corpus.generate_random_words(rng, num_words), percent)
        for percent in (1, 2) * 3
    ]
    return [
        (
            " ".join(words),
            " ".join(
                corpus.replace_random_words(rng, words, num_words * percent // 100)
            ),
        )
        for words, percent in originals
    ]
