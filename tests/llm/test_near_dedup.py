"""Tests for SuperMinHash and near-duplicate grouping against brute-force references."""

import random
import re

import numpy as np

from rankdrift.llm import queries
from rankdrift.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    superminhash,
)
from rankdrift.llm.words import GOLDEN_GAMMA, mix64
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm import corpus


def shingles(text: str | None) -> set[tuple]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def test_near_duplicate_documents_match_duckdb(spark, corpus_dir):
    result_df = queries.near_duplicate_documents(spark, corpus_dir)
    assert_matches_sql(
        result_df, queries.get_duckdb_sql("near_duplicate_documents"), corpus_dir
    )


def test_chains_dense_clusters_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    original, passage, chain, long_words, threshold_words = (
        corpus.generate_random_words(rng, count)
        for count in (120, 60, 200, 200_000, 44)
    )
    variants = [
        corpus.replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(80)
    ]
    shared_prefix = [
        passage + corpus.generate_random_words(rng, rng.randint(8, 40))
        for _ in range(60)
    ]
    windows = [chain[start : start + 80] for start in range(0, 120, 8)]
    threshold_cases = [threshold_words, threshold_words[:34], threshold_words[11:]]
    texts = [
        " ".join(words)
        for words in [*variants, *shared_prefix, *windows, *threshold_cases]
    ]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:150_010]),
        "A\tb",
        "a B ",
        "É b",
        "é b",
    ]
    texts += corpus.EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    roots = corpus.brute_force_components(
        shingle_sets,
        lambda a, b: a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b)),
    )
    expected = [
        (i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)
    ]
    assert_rows(find_near_duplicates(corpus.documents(spark, texts)), expected)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (None, "one"),
        (4, "ONE"),
        (4, "ONE"),
        (9, "one"),
        (5, None),
        (6, None),
        (None, "two"),
    ]
    deduped = corpus.collect_sorted_dicts(
        drop_near_duplicates(
            corpus.with_colliding_columns(corpus.make_documents_df(spark, rows))
        )
    )
    expected = [(4, "ONE"), (5, None), (6, None), (None, "two")]
    assert [(row["doc_id"], row["text"]) for row in deduped] == expected
    corpus.assert_colliding_columns_preserved(deduped)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus.documents(spark, [])).count() == 0


def test_early_termination_preserves_signatures():
    num_slots, rng = 24, np.random.default_rng(1)
    sets = [
        rng.integers(2**63, size=size, dtype=np.uint64) for size in (0, 1, 2, 9, 300)
    ]
    for elements, signature in zip(sets, superminhash(sets, num_slots)):
        expected = [2**64 - 1] * num_slots
        for element in elements:
            order = list(range(num_slots))
            hashes = mix64(
                element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            )
            for rank, hash_value in enumerate(hashes.tolist()):
                swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                expected[order[rank]] = min(
                    expected[order[rank]], (rank << 32) + hash_value % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**63, size=(1_000, 40), dtype=np.uint64)
    left, right = (
        superminhash(list(subsets), 200) for subsets in (unions[:, :35], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.75) < 0.005
    assert estimates.var() < 0.65 * (0.75 * 0.25 / 200)
    assert (left == right).reshape(-1, 40, 5).all(axis=2).any(axis=1).all()
