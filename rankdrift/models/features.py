"""Feature helpers shared by the models. Features are point-in-time and never use later days."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, lit, log, when

MOMENTUM_DAYS = (3, 7, 14, 28)
MOMENTUM_COLUMNS = [f"momentum_{days}d" for days in MOMENTUM_DAYS]

# Larger daily changes in log TVL come from exploits or bad data and carry no trend signal.
MAX_DAILY_MOVE = 0.1


def clip(value: Column, bound: float) -> Column:
    """Clip a value to ``[-bound, bound]``, preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def weighted_sum(features: Sequence[str], weights: Iterable[float]) -> Column:
    """Build a linear model's score as a column expression, so no model is shipped to the tasks."""
    return sum(
        col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )


def with_momentum(series: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add rolling means of daily log growth over observed days, treating missing growth as 0.

    Each mean uses a difference of cumulative sums, so its cost is independent of window length.
    """
    window = Window.partitionBy(key_col).orderBy("day")
    log_growth = log(value_col) - log(lag(value_col).over(window))
    daily_growth = log_growth / datediff("day", lag("day").over(window))
    clipped_growth = coalesce(clip(col("move"), MAX_DAILY_MOVE), lit(0.0))
    rolling_means = {
        name: (col("trend") - lag("trend", days, 0.0).over(window)) / days
        for name, days in zip(MOMENTUM_COLUMNS, MOMENTUM_DAYS)
    }
    return (
        series.withColumn("move", daily_growth)
        .withColumn("trend", F.sum(clipped_growth).over(window))
        .withColumns(rolling_means)
        .drop("move", "trend")
    )
