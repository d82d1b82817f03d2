"""Operators for daily time series in long format: one row per key and ``day``.

A series has at most one row per calendar day, which bounds the size of every per-key window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_and,
    col,
    collect_set,
    count,
    datediff,
    explode,
    first,
    isnull,
    lag,
    last,
    lit,
    unix_date,
    when,
)

from rankdrift.functions import ColumnOrName
from rankdrift.functions.numbers import relative_change
from rankdrift.functions.statistics import pearson
from rankdrift.operators.joins import join_summary
from rankdrift.operators.tiles import BLOCK_KEYS, block_count, join_tiles

# An epoch day no real date maps to. Each series gets a null row there so every pair is joined.
_SENTINEL_DAY = -(2**31)


def day_range_window(key: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a per-key window over calendar day offsets ``start`` to ``end``; negative is earlier."""
    return Window.partitionBy(*key).orderBy(unix_date("day")).rangeBetween(start, end)


def value_at_day_offset(
    value_col: ColumnOrName, key: Sequence[str], offset_days: int
) -> Column:
    """Return the key's value at an exact calendar day offset, or null if that day has no row."""
    return first(value_col).over(day_range_window(key, offset_days, offset_days))


def with_calendar_returns(series: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add ``daily_return`` relative to the previous calendar day, or null if that day is missing."""
    key_window = Window.partitionBy(key).orderBy("day")
    is_consecutive = datediff("day", lag("day").over(key_window)) == 1
    change = relative_change(value_col, lag(value_col).over(key_window))
    return series.withColumn("daily_return", when(is_consecutive, change))


def forward_fill(series: DataFrame, key: str, value_col: str) -> DataFrame:
    """Expand each key to every day present in ``series`` and forward-fill missing values.

    ``filled`` flags the forward-filled values. Days before a key's first value stay null.
    """
    all_days = series.agg(collect_set("day")).scalar()
    keys_df = series.select(key).distinct().withColumn("days", all_days)
    date_spine = keys_df.select(key, explode("days").alias("day"))
    last_value = last(value_col, ignorenulls=True).over(
        Window.partitionBy(key).orderBy("day")
    )
    return date_spine.join(series, [key, "day"], "left").select(
        key,
        "day",
        last_value.alias(value_col),
        (isnull(value_col) & last_value.isNotNull()).alias("filled"),
    )


def with_panel_returns(panel: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add ``daily_return`` relative to the panel's previous day, and a per-day ``complete`` flag.

    A day is incomplete if any key's change is undefined: it has no previous value, or goes from
    0 to 0. An increase from 0 has no finite return either, but doesn't make the day incomplete.
    """
    previous_value = lag(value_col).over(Window.partitionBy(key).orderBy("day"))
    is_defined = previous_value.isNotNull() & (
        (previous_value != 0) | (col(value_col) != 0)
    )
    returns = panel.withColumns(
        {
            "daily_return": relative_change(value_col, previous_value),
            "defined": is_defined,
        }
    )
    completeness_df = returns.groupBy("day").agg(bool_and("defined").alias("complete"))
    return join_summary(returns, completeness_df, ["day"]).drop("defined")


def correlation_matrix(
    returns: DataFrame,
    keys_df: DataFrame,
    pair_columns: tuple[str, str],
    block_keys: int = BLOCK_KEYS,
) -> DataFrame:
    """Compute the lower triangle of the ``daily_return`` correlation matrix.

    ``keys_df`` contains only the key column of ``returns``, with one row per series. The result
    has one row per pair: the two keys in ``pair_columns`` (greater key first), the number of days
    on which both have a return (``n_days``) and their ``correlation``.
    """
    (key,) = keys_df.columns
    sentinel_rows = keys_df.select(key, lit(_SENTINEL_DAY), lit(None).cast("double"))
    valid_returns = _drop_null_returns(returns, key).withColumn("day", unix_date("day"))
    num_blocks = block_count(keys_df.count(), block_keys)
    return (
        _lower_triangle(valid_returns.union(sentinel_rows), pair_columns, num_blocks)
        .groupBy(*pair_columns)
        .agg(count("x").alias("n_days"), pearson("x", "y").alias("correlation"))
    )


def rolling_correlation(
    returns: DataFrame,
    key: str,
    pair_columns: tuple[str, str],
    window_days: int,
    min_days: int,
) -> DataFrame:
    """Compute pairwise correlations over a trailing window, for each day both series have a return.

    Windows with fewer than ``min_days`` overlapping returns are dropped.
    """
    valid_returns = _drop_null_returns(returns, key)
    num_blocks = block_count(valid_returns.agg(approx_count_distinct(key)).first()[0])
    rolling_window = day_range_window(pair_columns, 1 - window_days, 0)
    return (
        _lower_triangle(valid_returns, pair_columns, num_blocks)
        .select(
            "day",
            *pair_columns,
            count("x").over(rolling_window).alias("n_days"),
            pearson("x", "y", rolling_window).alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def _drop_null_returns(returns: DataFrame, key: str) -> DataFrame:
    return returns.select(key, "day", "daily_return").filter(
        col("daily_return").isNotNull()
    )


def _lower_triangle(
    returns: DataFrame, pair_columns: tuple[str, str], num_blocks: int
) -> DataFrame:
    left_key, right_key = pair_columns
    join_sides = returns.toDF(left_key, "day", "x"), returns.toDF(right_key, "day", "y")
    return join_tiles(
        *join_sides, pair_columns, (num_blocks, num_blocks), ["day"]
    ).filter(col(left_key) > col(right_key))
