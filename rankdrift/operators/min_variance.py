"""Long-only minimum-variance portfolios for groups with any number of candidates.

A series' deviations from its mean form a vector whose squared norm is its variance, so the optimal
portfolio is the minimum-norm point in the candidates' convex hull. It needs no more holdings than
there are days in the series. Each task therefore optimizes only a bounded pool of candidates.
Spark then tests the rest against that portfolio and adds those that would improve it to the pool,
repeating until none remain.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, count, lit, sqrt, zip_with

from rankdrift.operators.joins import join_summary
from rankdrift.operators.ranking import top_n_per_group
from rankdrift.operators.reshape import union_by_name
from rankdrift.runtime import checkpoint

POOL_SIZE = 256
MAX_PASSES = 100
# A portfolio that no candidate improves by this margin is within twice the margin of the optimum.
RELATIVE_MARGIN = 1e-4
# Correlations and variances below these respective thresholds are treated as rounding error.
ROUNDING_MARGIN = 1e-7
NEGLIGIBLE_VARIANCE = 1e-13

_CANDIDATE_COLUMNS = ["group", "key", "deviations"]
_SOLUTION_SCHEMA = "group STRING, key STRING, deviations ARRAY<DOUBLE>, weight DOUBLE, mix ARRAY<DOUBLE>"


def min_variance_weights(
    candidates: DataFrame, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Compute the minimum-variance portfolio weights for each group.

    Expects the columns ``group``, ``key`` and ``deviations``. Returns ``group``, ``key``, the
    group's number of ``candidates``, the ``weight`` and the portfolio ``variance``. Weights are
    non-negative and sum to 1 in each group.
    """
    candidates = checkpoint(candidates.select(_CANDIDATE_COLUMNS))
    pool = top_n_per_group(
        candidates, ["group"], [_dot("deviations", "deviations"), "key"], pool_size
    )
    for _ in range(MAX_PASSES):
        holdings = checkpoint(
            pool.select(_CANDIDATE_COLUMNS)
            .groupBy("group")
            .applyInPandas(_solve_pool, _SOLUTION_SCHEMA)
        )
        portfolios = holdings.select(
            "group", "mix", _dot("mix", "mix").alias("variance")
        ).distinct()
        inactive_df = candidates.join(holdings, ["group", "key"], "left_anti")
        improving_df = _filter_improving_candidates(
            join_summary(inactive_df, portfolios, ["group"], "inner")
        )
        if improving_df.isEmpty():
            break
        new_candidates = top_n_per_group(
            improving_df, ["group"], ["covariance", "key"], pool_size
        )
        pool = union_by_name([holdings.where(col("weight") > 0), new_candidates])
    else:
        raise RuntimeError(f"The weights did not settle in {MAX_PASSES} passes.")

    group_stats = (
        candidates.groupBy("group")
        .agg(count("*").alias("candidates"))
        .join(portfolios, "group")
    )
    weighted_df = candidates.join(
        holdings.select("group", "key", "weight"), ["group", "key"], "left"
    )
    return join_summary(
        weighted_df.fillna({"weight": 0.0}), group_stats.drop("mix"), ["group"]
    ).select("group", "key", "candidates", "weight", "variance")


def _filter_improving_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose ``covariance`` with their group's portfolio is below its variance."""
    variance = col("variance")
    rounding_tolerance = ROUNDING_MARGIN * sqrt(
        variance * _dot("deviations", "deviations")
    )
    reduces_variance = (
        col("covariance") < variance * (1 - RELATIVE_MARGIN) - rounding_tolerance
    )
    covariance_df = candidates.withColumn("covariance", _dot("deviations", "mix"))
    return covariance_df.where((variance > NEGLIGIBLE_VARIANCE) & reduces_variance)


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _solve_pool(pool: pd.DataFrame) -> pd.DataFrame:
    pool = pool.sort_values("key")
    points = np.stack(pool["deviations"].to_numpy())
    weights = min_norm_weights(points)
    return pool.assign(weight=weights, mix=[weights @ points] * len(pool))[weights > 0]


def min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the rows of ``points``.

    Uses Wolfe's algorithm (1976).
    """
    weights = np.zeros(len(points))
    weights[np.argmin((points**2).sum(axis=1))] = 1.0
    while True:
        portfolio = weights @ points
        # Normalize the directions; otherwise a high-variance series would always look steepest.
        steepest_idx = np.argmin(
            (points - portfolio) @ portfolio / _safe_row_norms(points - portfolio)
        )
        active_set = np.union1d(np.flatnonzero(weights), steepest_idx)
        new_weights = _descend_active_set(points, weights, active_set)
        if np.sum((new_weights @ points) ** 2) >= (portfolio @ portfolio) * (1 - 1e-14):
            return weights / weights.sum()
        weights = new_weights


def _descend_active_set(
    points: np.ndarray, weights: np.ndarray, active_set: np.ndarray
) -> np.ndarray:
    """Step towards the active set's affine minimizer, dropping points whose weight reaches 0."""
    weights = weights.copy()
    active_set = active_set[np.argsort((points[active_set] ** 2).sum(axis=1))]
    while True:
        base = points[active_set[0]]
        others = points[active_set[1:]]
        norms = _safe_row_norms(others - base)
        coefficients = (
            np.linalg.lstsq((others - base).T / norms, -base, rcond=None)[0] / norms
        )
        target = np.concatenate([[1 - coefficients.sum()], coefficients])
        if (target >= 0).all():
            weights[active_set] = target
            return weights
        current = weights[active_set]
        max_steps = np.full(len(target), np.inf)
        np.divide(current, current - target, out=max_steps, where=target < 0)
        leaving_idx = np.argmin(max_steps)
        weights[active_set] = np.maximum(
            current + max_steps[leaving_idx] * (target - current), 0
        )
        weights[active_set[leaving_idx]] = 0
        active_set = np.delete(active_set, leaving_idx)


def _safe_row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, replacing 0 with 1 to avoid division by zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1.0)
