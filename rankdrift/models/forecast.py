"""Forecast each protocol's TVL."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, isnotnull, log

from rankdrift.functions.numbers import finite
from rankdrift.models.features import (
    MOMENTUM_COLUMNS,
    clip,
    weighted_sum,
    with_momentum,
)
from rankdrift.operators.series import value_at_day_offset
from rankdrift.plans.charts import STUDY_END
from rankdrift.plans.histories import (
    get_daily_tvl,
    explode_history_points,
    read_histories,
)
from rankdrift.runtime import checkpoint

# Log growth beyond this is a collapse or bad data; clipping stops outliers from skewing the fit.
MAX_GROWTH = 0.5
# Shrinks the weights towards 0 about as much as a few zero-growth examples would.
RIDGE_PENALTY = 1e-3


def tvl_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = STUDY_END, horizon_days: int = 7
) -> DataFrame:
    """Forecast each protocol's TVL ``horizon_days`` after the cutoff, alongside the actual value.

    A single linear model for all protocols predicts growth from momentum, trained only on outcomes
    known by the cutoff. Without training data, the forecast falls back to the last value.
    """
    horizon = timedelta(days=horizon_days)
    points = explode_history_points(read_histories(spark, data_dir)).filter(
        col("tvl") > 0
    )
    series = get_daily_tvl(points).filter(col("day") <= cutoff + horizon)
    examples = checkpoint(
        with_momentum(series.select("slug", "day", "tvl"), "slug", "tvl")
        .withColumn("actual_tvl", value_at_day_offset("tvl", ["slug"], horizon_days))
        .filter(col("day") <= cutoff)
    )
    train_df = examples.filter(
        (col("day") <= cutoff - horizon) & isnotnull("actual_tvl")
    )
    predicted_growth = _fit_ridge(
        train_df, clip(log("actual_tvl") - log("tvl"), MAX_GROWTH)
    )
    forecast = finite(col("tvl") * exp(clip(predicted_growth, MAX_GROWTH)))
    return examples.filter(col("day") == cutoff).select(
        "slug",
        col("tvl").alias("last_tvl"),
        "actual_tvl",
        coalesce(forecast, "tvl").alias("forecast_tvl"),
    )


def _fit_ridge(train_df: DataFrame, target: Column) -> Column:
    """Fit a ridge regression on the momentum features and return its prediction expression.

    A single aggregation computes the twenty sums needed for the normal equations.
    """
    products = [
        F.sum(col(a) * col(b))
        for a in MOMENTUM_COLUMNS
        for b in [*MOMENTUM_COLUMNS, "target"]
    ]
    sums = train_df.withColumn("target", target).agg(*products).fillna(0.0).first()
    moments = np.reshape(sums, (len(MOMENTUM_COLUMNS), -1))
    regularized_gram = moments[:, :-1] + RIDGE_PENALTY * np.eye(len(MOMENTUM_COLUMNS))
    return weighted_sum(
        MOMENTUM_COLUMNS, np.linalg.solve(regularized_gram, moments[:, -1])
    )
