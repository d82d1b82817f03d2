"""Test greedy string tiling against brute force, and detection of injected benchmark passages."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankdrift.llm import queries
from rankdrift.llm.decontamination import (
    BLOCK_CHARS,
    SeedIndex,
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from tests.feeds import make_df
from tests.llm import corpus

ITEM_SCHEMA = "item_id BIGINT, text STRING"
WORD_LISTS = st.lists(st.integers(0, 2), max_size=30)


def brute_force_tiles(item: list, text: list, min_tile: int) -> list[tuple]:
    item, text, tiles = [*item, "taken"], [*text, "used"], []
    while True:
        neg_length, item_start, text_start = min(
            (
                -next(n for n, (a, b) in enumerate(zip(item[i:], text[j:])) if a != b),
                i,
                j,
            )
            for i in range(len(item))
            for j in range(len(text))
        )
        if (length := -neg_length) < min_tile:
            return tiles
        tiles.append((item_start, text_start, length))
        item[item_start : item_start + length] = ["taken"] * length
        text[text_start : text_start + length] = ["used"] * length


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, text, min_tile):
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(text, np.uint64), min_tile
    )
    assert actual == brute_force_tiles(item, text, min_tile)


@settings(deadline=None, database=None)
@given(st.lists(WORD_LISTS, max_size=4), st.lists(WORD_LISTS, min_size=1, max_size=4))
def test_seed_index_finds_all_matches(items, texts):
    def join_words(word_lists: list[list[int]]) -> list[str]:
        return [" ".join(map(str, words)) for words in word_lists]

    actual = SeedIndex(list(range(len(items))), join_words(items), 3, 0.5).matches(
        join_words(texts)
    )
    for text, matches in zip(texts, actual.to_pylist()):
        covered_counts = [
            sum(tile[2] for tile in brute_force_tiles(item, text, 3)) for item in items
        ]
        coverages = [
            count / max(len(item), 1) for count, item in zip(covered_counts, items)
        ]
        expected = [
            (item_id, coverage)
            for item_id, coverage in enumerate(coverages)
            if coverage >= 0.5
        ]
        assert [(match["item_id"], match["coverage"]) for match in matches] == expected


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, corpus_dir, sample_texts
):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    rows = corpus.collect_sorted_dicts(
        queries.benchmark_contamination(spark, corpus_dir)
    )
    expected_flags = [
        any(item["text"] in text for item in items) for text in sample_texts
    ]
    assert (
        any(expected_flags) and [row["contaminated"] for row in rows] == expected_flags
    )


@pytest.mark.parametrize(
    "block_chars", [BLOCK_CHARS, 250], ids=["one block", "several blocks"]
)
def test_handles_reordered_partial_edge_case_and_long_texts(spark, block_chars):
    rng = random.Random(1)
    first, second, filler = (
        corpus.generate_random_words(rng, count) for count in (20, 40, 300_000)
    )
    items = [
        (1, " ".join(first)),
        (None, " ".join(second)),
        (3, "x"),
        (4, None),
        (5, ""),
    ] * 2
    cases = [
        (first[12:] + ["and"] + first[6:12] + ["then,"] + first[:6], [(1, 1.0)]),
        (first[:10], [(1, 0.5)]),
        (first[:9] * 3, []),
        (first[::-1], []),
        (
            [word.upper() + "!\n" for word in first + second[:30]],
            [(None, 0.75), (1, 1.0)],
        ),
        (filler + first, [(1, 1.0)]),
    ]
    texts = [" ".join(words) for words, _ in cases] + corpus.EDGE_CASE_TEXTS
    docs_df = corpus.with_colliding_columns(corpus.documents(spark, texts), "matches")
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    rows = corpus.collect_sorted_dicts(
        find_contamination(
            docs_df.union(docs_df), benchmark_df, block_chars=block_chars
        )
    )
    matches = [
        [(m["item_id"], m["coverage"]) for m in row["matches"]] for row in rows[::2]
    ]
    assert matches == [expected for _, expected in cases] + [[]] * len(
        corpus.EDGE_CASE_TEXTS
    )
    tiles = [
        texts[0][t["start"] : t["end"]].split() for t in rows[0]["matches"][0]["tiles"]
    ]
    assert tiles == [first[12:], first[6:12], first[:6]] and rows[::2] == rows[1::2]
    corpus.assert_colliding_columns_preserved(rows)


def test_long_passage_matches_despite_low_item_coverage(spark):
    item = corpus.generate_random_words(random.Random(1), 100)
    passages = [
        item[20:32],
        item[20:32] * 2,
        item[20:33],
        item[60:67] + item[:6],
        item[:49],
    ]
    docs_df = corpus.documents(spark, map(" ".join, passages))
    rows = corpus.collect_sorted_dicts(
        find_contamination(docs_df, make_df(spark, [(1, " ".join(item))], ITEM_SCHEMA))
    )
    coverages = [[match["coverage"] for match in row["matches"]] for row in rows]
    assert coverages == [[], [], [0.13], [0.13], [0.49]]


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs_df = corpus.with_colliding_columns(
        corpus.documents(spark, ["a b c d", "a b c"]), "contaminated"
    )
    benchmark_df = make_df(spark, [(1, "A, b c d.")], ITEM_SCHEMA)
    assert (
        corpus.collect_sorted_dicts(drop_contaminated(docs_df, benchmark_df))
        == corpus.collect_sorted_dicts(docs_df)[1:]
    )
    assert drop_contaminated(docs_df, make_df(spark, [], ITEM_SCHEMA)).count() == 2
    assert drop_contaminated(corpus.documents(spark, []), benchmark_df).count() == 0
