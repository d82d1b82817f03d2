"""Select the latest rows per key, overall or per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lag,
    lead,
    max_by,
    posexplode,
    struct,
    when,
)

from rankdrift.functions.times import utc_day


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row in ``order_by`` order. Each task shuffles only one row per key."""
    value_columns = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*key).agg(latest.alias("latest")).select(*key, "latest.*")


def filter_to_latest_time(df: DataFrame, time_col: str) -> DataFrame:
    """Keep all rows at the latest timestamp. The subquery result is pushed down to the scan."""
    return df.filter(col(time_col) == df.agg(F.max(time_col)).scalar())


def daily_close_times(df: DataFrame, time_col: str) -> DataFrame:
    """Return the last timestamp of each UTC ``day``. One row per day, so it is safe to broadcast."""
    return df.groupBy(utc_day(time_col).alias("day")).agg(
        F.max(time_col).alias(time_col)
    )


def filter_to_daily_close(df: DataFrame, time_col: str) -> DataFrame:
    """Keep the rows at the last timestamp of each UTC day and add a ``day`` column."""
    return df.join(broadcast(daily_close_times(df, time_col)), time_col)


def day_over_day(
    df: DataFrame, runs: DataFrame, time_col: str, key: Sequence[str], value_col: str
) -> DataFrame:
    """Compare each day's last run with the last run of the previous available day.

    Returns one row per ``day`` and ``key``, with ``value_col`` as ``before`` and ``now``. Either
    is null if the key was absent from that run. The first day produces no rows. ``runs`` must
    contain every run timestamp, including those missing from ``df``. Each row is exploded to both
    days that use it, so a single aggregation pairs and deduplicates the rows.
    """
    day_window = Window.orderBy("day")
    has_earlier_day = lag("day").over(day_window).isNotNull()
    target_days = array(lead("day").over(day_window), when(has_earlier_day, col("day")))
    day_lookup = daily_close_times(runs, time_col).select(
        time_col, target_days.alias("days")
    )
    return (
        df.join(broadcast(day_lookup), time_col)
        .select(*key, value_col, posexplode("days").alias("side", "day"))
        .filter(col("day").isNotNull())
        .groupBy("day", *key)
        .agg(
            F.max(when(col("side") == 0, col(value_col))).alias("before"),
            F.max(when(col("side") == 1, col(value_col))).alias("now"),
        )
    )
