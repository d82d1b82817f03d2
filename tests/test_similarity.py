"""Test return-profile similarity search and minimum-variance portfolios against brute force."""

from itertools import combinations

import numpy as np
import pytest

from rankdrift import plans
from rankdrift.operators.min_variance import min_variance_weights, min_norm_weights
from rankdrift.operators.similarity import nearest_neighbours, find_similarity_edges
from tests.comparison import load_profiled_returns, collect_sorted_rows
from tests.feeds import make_df


def generate_clustered_profiles(count: int, clusters: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(clusters, 30))
    points = centroids[rng.integers(clusters, size=count)] + rng.normal(
        0, noise, (count, 30)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_profiles_df(spark, profiles: np.ndarray):
    rows = [(str(index), list(profile)) for index, profile in enumerate(profiles)]
    return make_df(spark, rows, "key STRING, profile ARRAY<DOUBLE>")


def make_candidates_df(spark, points: np.ndarray):
    rows = [("group", str(index), list(point)) for index, point in enumerate(points)]
    return make_df(spark, rows, "group STRING, key STRING, deviations ARRAY<DOUBLE>")


def compute_transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency | adjacency.T | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable @ reachable
    return reachable


def brute_force_min_variance(points: np.ndarray) -> float:
    """Return the minimum variance over asset subsets whose unconstrained optimum is long-only."""
    min_variance = np.inf
    for size in range(1, len(points) + 1):
        for subset in map(np.array, combinations(points, size)):
            kkt_matrix = np.block(
                [[subset @ subset.T, np.ones((size, 1))], [np.ones(size), 0]]
            )
            weights = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[-1], rcond=None)[0][
                :-1
            ]
            if (weights >= 0).all():
                min_variance = min(
                    min_variance, np.sum((weights @ subset / weights.sum()) ** 2)
                )
    return min_variance


def test_similarity_edges_match_all_pairs_connectivity(spark):
    profiles = generate_clustered_profiles(150, clusters=12, noise=0.6)
    edges = collect_sorted_rows(
        find_similarity_edges(make_profiles_df(spark, profiles), 0.8, block_profiles=40)
    )
    adjacency = np.zeros((150, 150), dtype=bool)
    for a, b in edges:
        adjacency[int(a), int(b)] = True
    assert 1 < len(np.unique(compute_transitive_closure(adjacency), axis=0)) < 150
    assert (
        compute_transitive_closure(adjacency)
        == compute_transitive_closure(profiles @ profiles.T >= 0.8)
    ).all()


def test_finds_neighbours_with_few_probed_cells_and_many_duplicate_profiles(spark):
    profiles = generate_clustered_profiles(1_200, clusters=10, noise=0.9)
    profiles[:400] = profiles[0]
    scores = profiles @ profiles.T
    np.fill_diagonal(scores, -np.inf)
    sorted_scores = -np.sort(-scores)

    result_pdf = nearest_neighbours(
        make_profiles_df(spark, profiles),
        5,
        cell_profiles=20,
        probed_cells=8,
        block_profiles=100,
    ).toPandas()
    keys = result_pdf["key"].astype(int)
    neighbours = result_pdf["neighbour"].astype(int)
    assert len(set(zip(keys, neighbours))) == len(result_pdf) == 5 * 1_200
    assert np.allclose(result_pdf["correlation"], scores[keys, neighbours])
    assert (
        np.mean(
            result_pdf["correlation"]
            >= sorted_scores[keys, result_pdf["position"] - 1] - 0.05
        )
        >= 0.95
    )


def test_coin_neighbours_are_the_most_correlated_coins(spark, mixed_dir):
    corr_matrix = load_profiled_returns(mixed_dir).corr()
    result_pdf = (
        plans.approx_coin_neighbours(spark, mixed_dir)
        .toPandas()
        .sort_values("position")
    )
    assert set(result_pdf["coin_id"]) == set(corr_matrix)
    for coin, neighbours in result_pdf.groupby("coin_id"):
        assert list(neighbours["position"]) == [1, 2, 3, 4, 5]
        assert np.allclose(
            neighbours["correlation"], corr_matrix[coin].drop(coin).nlargest(5)
        )
        assert np.allclose(
            neighbours["correlation"], corr_matrix[coin][neighbours["neighbour_id"]]
        )


@pytest.mark.parametrize("seed", range(20))
def test_min_norm_weights_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(rng.random(), 1, (6, rng.integers(2, 9))) * rng.lognormal(
        size=(6, 1)
    )
    points[5] = points[0]
    weights = min_norm_weights(points)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.sum((weights @ points) ** 2) == pytest.approx(
        brute_force_min_variance(points), abs=1e-12
    )


def test_candidates_outside_initial_pool_receive_weights(spark):
    points = np.random.default_rng(1).normal(0.3, 1, (9, 12))
    candidates_df = make_candidates_df(spark, points)
    weights_pdf = (
        min_variance_weights(candidates_df, pool_size=3).toPandas().sort_values("key")
    )
    assert (weights_pdf["weight"] > 0).sum() > 3
    assert np.allclose(
        weights_pdf["variance"],
        np.sum((weights_pdf["weight"].to_numpy() @ points) ** 2),
    )
    assert np.allclose(
        weights_pdf["variance"], brute_force_min_variance(points), rtol=1e-3
    )


@pytest.mark.parametrize("pool_size", [2, 9])
def test_high_variance_series_hedges_portfolio_with_tiny_weight(spark, pool_size):
    points = np.array(
        [[1.0, 1.0, 0.0], [1.0, 0.0, 1.0], [-1e24, 0.0, 0.0], [1e9, 1e9, 1e9]]
    )
    weights_pdf = min_variance_weights(
        make_candidates_df(spark, points), pool_size
    ).toPandas()
    assert np.allclose(
        weights_pdf.sort_values("key")["weight"], [0.5, 0.5, 1e-24, 0], atol=0
    )
    assert np.allclose(weights_pdf["variance"], 0.5)


def test_category_portfolios_have_minimum_variance(spark, samples):
    data_dir = str(samples / "sf0.01")
    returns = load_profiled_returns(data_dir)
    portfolios = (
        plans.min_variance_portfolios(spark, data_dir).toPandas().groupby("category")
    )
    assert len(portfolios) > 10
    for _, holdings in portfolios:
        coin_returns = returns[holdings["coin_id"]]
        deviations = (coin_returns - coin_returns.mean()).to_numpy().T / np.sqrt(
            len(coin_returns) - 1
        )
        assert holdings["weight"].min() >= 0 and holdings[
            "weight"
        ].sum() == pytest.approx(1)
        assert set(holdings["n_coins"]) == {len(holdings)}
        assert np.allclose(
            holdings["portfolio_variance"],
            (coin_returns @ holdings["weight"].to_numpy()).var(),
        )
        assert np.allclose(
            holdings["portfolio_variance"],
            brute_force_min_variance(deviations),
            rtol=1e-3,
        )
