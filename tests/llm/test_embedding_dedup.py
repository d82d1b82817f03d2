"""Tests for E8 lattice hashing and embedding deduplication against a brute-force reference."""

from math import inf, nan

import numpy as np
import pytest

from rankdrift.llm import queries
from rankdrift.llm.embedding_dedup import TILE_ROWS, find_near_duplicate_vectors
from rankdrift.llm.lattice import LatticeHash, e8_neighbours, nearest_e8
from tests.comparison import assert_matches_sql, assert_rows
from tests.feeds import make_df
from tests.llm.corpus import brute_force_components, with_colliding_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2_000, 8))
    centres = nearest_e8(points)
    offsets = e8_neighbours()
    assert len(np.unique(offsets, axis=0)) == 240 and np.array_equal(
        nearest_e8(offsets), offsets
    )
    assert (centres.sum(axis=1) % 2 == 0).all() and (
        centres % 1 == centres[:, :1] % 1
    ).all()
    assert ((points - centres) @ offsets.T).max() <= 1


@pytest.mark.parametrize("dimensions", [3, 64, 768])
def test_lattice_hash_recall_at_similarity_threshold(dimensions):
    a, noise = map(unit, np.random.default_rng(1).normal(size=(2, 4_000, dimensions)))
    b = 0.98 * a + (1 - 0.98**2) ** 0.5 * unit(
        noise - (noise * a).sum(axis=1)[:, None] * a
    )
    lattice = LatticeHash()
    collisions = [
        (lattice.cells(b, table, 0.98) == lattice.cells(a, table, 0.98)[:, :1]).any(
            axis=1
        )
        for table in range(lattice.tables)
    ]
    assert np.any(collisions, axis=0).mean() >= 0.999


def test_near_duplicate_vectors_match_duckdb(spark, corpus_dir):
    result_df = queries.near_duplicate_vectors(spark, corpus_dir)
    assert_matches_sql(
        result_df, queries.get_duckdb_sql("near_duplicate_vectors"), corpus_dir
    )


@pytest.mark.parametrize("tile_rows", [TILE_ROWS, 25])
def test_dense_cluster_chain_and_duplicates_match_brute_force(
    spark, configure, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 170})
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + rng.normal(0, 0.12, (200, 32))
    angles = np.arange(12)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [cluster, cluster[:30], 3 * cluster[:5], chain, rng.normal(size=(99, 32))]
    )
    vectors = rng.permutation(vectors)
    labels = rng.choice(2, len(vectors), p=[0.9, 0.1])
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    roots = brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])
    expected = [
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in enumerate(roots)
    ]
    df = make_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert_rows(find_near_duplicate_vectors(df, tile_rows=tile_rows), expected)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (200, [1.0, 1.0], None),
        (201, [1.0, 1.0], None),
        (202, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (5, [1e-300] * 2, 1),
        (7, [1e300] * 2, 1),
        (7, [1e300] * 2, 1),
        (None, [2.0, 2.1], 1),
    ]
    expected += [
        (5, 3, 5, True),
        (7, 3, 5, False),
        (7, 3, 5, False),
        (None, 3, 5, False),
    ]
    assert_rows(
        find_near_duplicate_vectors(
            with_colliding_columns(make_df(spark, rows, SCHEMA), "content")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], SCHEMA)).count() == 0
