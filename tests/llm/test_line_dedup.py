"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from rankdrift.llm import frames, line_dedup
from rankdrift.llm.line_dedup import are_similar, dedup_lines, edit_distance_upper_bound
from rankdrift.llm.simhash import block_masks, with_simhash
from tests.comparison import assert_rows, collect_sorted_rows
from tests.feeds import make_df
from tests.llm import corpus


def compute_simhashes(spark, lines) -> dict[str, int]:
    df = make_df(
        spark, enumerate(map(str.split, lines)), "key INT, words ARRAY<STRING>"
    )
    return {
        lines[key]: simhash % 2**64
        for key, simhash in collect_sorted_rows(with_simhash(df, "key"))
    }


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [3, 9])
def test_keeps_one_line_per_duplicate_group(spark, max_distance):
    rng, lines = random.Random(1), []
    for _ in range(12):
        words = corpus.generate_random_words(rng, 20)
        for _ in range(8):
            # A line with shuffled words has the same SimHash but is not a near-duplicate.
            lines += [
                " ".join(words),
                " ".join(rng.choice([words, rng.sample(words, 20)])),
            ]
            words = corpus.replace_random_words(rng, words, 1)
    rng.shuffle(lines)

    def is_near_duplicate(a: str, b: str) -> bool:
        # An edit changes at most two character bigrams, so unrelated lines can be rejected early.
        max_edits = max(len(a), len(b)) // 10
        missing_bigrams = (Counter(pairwise(a)) - Counter(pairwise(b))).total()
        return missing_bigrams <= 2 * max_edits and levenshtein(a, b) <= max_edits

    roots = set(corpus.brute_force_components(lines, is_near_duplicate))
    assert len(roots) < len(set(lines)) - 20
    starts = range(0, len(lines), 4)
    retained = [
        [lines[i] for i in range(start, start + 4) if i in roots] for start in starts
    ]
    docs = corpus.documents(
        spark, ["\n".join(lines[start : start + 4]) for start in starts]
    )
    expected = [
        (doc_id, "\n".join(doc_lines), 4, 4 - len(doc_lines))
        for doc_id, doc_lines in enumerate(retained)
    ]
    assert_rows(dedup_lines(docs, max_distance), expected)


def test_removes_lines_at_similarity_threshold(spark):
    rng, pairs = random.Random(1), {}
    for num_words in (10, 20, 60, 200):
        originals = [corpus.generate_random_words(rng, num_words) for _ in range(150)]
        candidates = [
            (words, corpus.replace_random_words(rng, words, max(num_words // 12, 1)))
            for words in originals
        ]
        pairs[num_words] = [
            (" ".join(a), " ".join(b))
            for a, b in candidates
            if 10 * sum(max(len(x), len(y)) for x, y in zip(a, b) if x != y)
            <= len(" ".join(a))
        ]
    # Single-word lines with one synthetic typo per ten letters.
    for num_typos in (1, 2, 3):
        originals = [
            "".join(corpus.generate_random_words(rng, 10))[: 10 * num_typos]
            for _ in range(100)
        ]
        pairs[num_typos] = [
            (word, word[:5] + "z" * num_typos + word[5 + num_typos :])
            for word in originals
        ]
    docs = corpus.make_documents_df(
        spark, [(n, "\n".join(pair)) for n in pairs for pair in pairs[n]]
    )
    removed_counts = dict(
        collect_sorted_rows(dedup_lines(docs).groupBy("doc_id").sum("n_removed"))
    )
    assert min(removed_counts[n] / len(pairs[n]) for n in pairs) >= 0.9
    assert sum(removed_counts.values()) >= 0.98 * sum(map(len, pairs.values()))


def test_upper_bound_is_never_below_edit_distance(spark):
    rng = random.Random(1)
    word_lists = [
        rng.choices(["a", "bb", "ccc", "éd"], k=rng.randint(1, 9)) for _ in range(600)
    ]
    pairs = make_df(
        spark, zip(word_lists, word_lists[1:]), "a ARRAY<STRING>, b ARRAY<STRING>"
    )
    for a, b, bound in collect_sorted_rows(
        pairs.withColumn("bound", edit_distance_upper_bound(pairs.a, pairs.b))
    ):
        assert levenshtein(" ".join(a), " ".join(b)) <= bound
    edits = make_df(
        spark, [("x one y z".split(), "x three y no z".split())], pairs.schema.toDDL()
    )
    assert_rows(
        edits.select(edit_distance_upper_bound(edits.a, edits.b)), [(len("three no "),)]
    )


@pytest.mark.parametrize("exact_chars", [4, 99])
def test_edit_distance_is_within_bounds(spark, exact_chars):
    rng = random.Random(1)
    words = ["", "a", "ab", "bab", "éd", "è7", "𠀀z"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(600)]
    rows = [(a, b, a.split(" "), b.split(" ")) for a, b in pairwise(lines)]
    pairs = make_df(
        spark, rows, "a STRING, b STRING, words ARRAY<STRING>, others ARRAY<STRING>"
    )
    lower_col = line_dedup.edit_distance_lower_bound(
        *map(line_dedup.letter_counts, (pairs.a, pairs.b))
    )
    upper_col = edit_distance_upper_bound(pairs.words, pairs.others, exact_chars)
    for a, b, lower, upper in collect_sorted_rows(
        pairs.select("a", "b", lower_col, upper_col)
    ):
        counts_a, counts_b = (Counter(re.sub("[^ a-z]", "?", line)) for line in (a, b))
        assert lower == max(
            (counts_a - counts_b).total(), (counts_b - counts_a).total()
        )
        assert lower <= levenshtein(a, b) <= upper


def test_upper_bound_is_tight_for_typos_and_inserted_words(spark):
    words = corpus.generate_random_words(random.Random(1), 600)
    # Add a synthetic typo to every third word.
    with_typos = [word + "z" * (i % 3 == 0) for i, word in enumerate(words)]
    with_insertions = [*words[:300], *"123456", *words[300:]]
    # The replaced word reappears shortly afterwards, which must not misalign the lines.
    repeated_word_pair = (
        "x the one two the y z".split(),
        "x she one two the y z".split(),
    )
    cases = [(words, with_typos), (words, with_insertions), repeated_word_pair]
    pairs = make_df(spark, cases, "a ARRAY<STRING>, b ARRAY<STRING>")
    assert_rows(
        pairs.select(edit_distance_upper_bound(pairs.a, pairs.b, 64)),
        [(200,), (12,), (1,)],
    )


@pytest.mark.parametrize("bound_from", [0, 1_000])
def test_trimming_common_prefix_and_suffix_preserves_similarity_result(
    spark, bound_from
):
    rng, cases = random.Random(1), []
    for _ in range(600):
        prefix, middle_a, middle_b, suffix = (
            "".join(rng.choices("aé ", k=rng.randrange(9))) for _ in "1234"
        )
        a = prefix + middle_a + suffix
        b = prefix + middle_b + suffix
        cases.append((a, b, levenshtein(a, b) <= max(len(a), len(b)) // 4))
    pairs = make_df(spark, [case[:2] for case in cases], "a STRING, b STRING")
    assert_rows(
        pairs.select("*", are_similar(pairs.a, pairs.b, 0.75, bound_from)), cases
    )


def test_parity_bitmaps_separate_unrelated_short_lines_from_near_duplicates(spark):
    rng = random.Random(1)
    originals = [
        " ".join(corpus.generate_random_words(rng, 20))[:50] for _ in range(100)
    ]
    # Add five synthetic typos to each line.
    variants = [
        "".join("z" if i % 10 == 5 else c for i, c in enumerate(line))
        for line in originals
    ]
    rows = [(i, 0, len(line), line, [0]) for i, line in enumerate(originals + variants)]
    schema = (
        "node BIGINT, simhash BIGINT, chars INT, short STRING, anchors ARRAY<SMALLINT>"
    )
    anchored_df = line_dedup._with_anchors(make_df(spark, rows, schema))
    bitmaps = {
        line: parity
        for line, *parity in collect_sorted_rows(
            anchored_df.select("short", "parity0", "parity1")
        )
    }

    def hamming_distance(a: str, b: str) -> int:
        return sum(
            ((x ^ y) % 2**64).bit_count() for x, y in zip(bitmaps[a], bitmaps[b])
        )

    assert (
        max(map(hamming_distance, originals, variants))
        <= 20
        < min(map(hamming_distance, originals, originals[1:]))
    )


def test_most_paragraph_typos_flip_at_most_three_simhash_bits(spark):
    rng = random.Random(1)
    originals = [corpus.generate_random_words(rng, 60) for _ in range(300)]
    pairs = [
        (" ".join(words), " ".join(corpus.replace_random_words(rng, words, 1)))
        for words in originals
    ]
    hashes = compute_simhashes(spark, [line for pair in pairs for line in pair])
    assert sum((hashes[a] ^ hashes[b]).bit_count() <= 3 for a, b in pairs) >= 0.9 * len(
        pairs
    )
    assert (
        min(
            (hashes[a] ^ hashes[b]).bit_count()
            for (a, _), (b, _) in combinations(pairs, 2)
        )
        > 9
    )


@pytest.mark.parametrize("lines", [0, 10**6, 10**9, 10**12])
def test_block_masks_tolerate_any_three_bit_flips(lines):
    masks = block_masks(3, lines)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    expected_collisions = sum(
        lines / 2 ** (mask % 2**64).bit_count() for mask in masks
    ) / len(masks)
    assert expected_collisions < 200


def test_handles_edge_cases_long_texts_and_duplicate_rows_without_python_udfs(
    spark, monkeypatch, capsys
):
    checkpoint = frames.checkpoint
    monkeypatch.setattr(frames, "checkpoint", lambda df: df.explain() or checkpoint(df))
    long_line = " ".join(corpus.generate_random_words(random.Random(1), 20_000))
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, "Été, 1 x!\r\n---\n\n  ÉTÉ 1\tx\n---", "Été, 1 x!\r\n---\n\n---", 5, 1),
        (4, "twice\nno id", "twice", 2, 1),
        (4, "twice\nno id", "twice", 2, 1),
        (5, long_line, long_line, 1, 0),
        (6, f"{long_line}s\nown", "own", 2, 1),
        (7, "again\n" * 30_000, "again\n", 30_001, 29_999),
        (8, "Twice.", "", 1, 1),
        (None, "No id", "No id", 1, 0),
    ]
    docs = corpus.with_colliding_columns(
        corpus.make_documents_df(spark, [case[:2] for case in cases]), "n_lines"
    )
    result = dedup_lines(docs)
    expected = [(doc_id, *rest) for doc_id, _, *rest in cases]
    assert_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)
    corpus.assert_colliding_columns_preserved(corpus.collect_sorted_dicts(result))
    result.explain()
    plans = capsys.readouterr().out
    assert "levenshtein" in plans and not re.search(
        "Python|Pandas|MapInArrow|Cartesian", plans
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(corpus.documents(spark, [])).count() == 0
