"""Helpers for building small corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.feeds import make_df

# Synthetic texts covering non-Latin scripts, control characters and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "12 + 3 = 15!",
    "x",
    "  Straße\u00a0ÉTÉ  İstanbul\0nul\n\n    indented\u2028",
    "日本語のテキスト 😀😀 привет ́",
]

# Names of the operators' output and intermediate columns, plus one name that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "result",
    "document",
    "node",
    "line",
    "lines",
    "kept",
    "key",
    "turn",
    "a.b",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id BIGINT, text STRING")


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*COLLIDING_COLUMNS, *extra_columns])
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def collect_sorted_dicts(df: DataFrame, sort_column: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries in ascending order of ``sort_column``, nulls last."""
    return df.toArrow().sort_by(sort_column).to_pylist()


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` words replaced at random."""
    edited = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), generate_random_words(rng, num_edits)
    ):
        edited[index] = word
    return edited


def brute_force_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component by checking all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
