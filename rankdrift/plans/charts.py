"""Transform fetched price charts into price points, daily closes and returns.

Fetches of the same coin overlap and may conflict. For each millisecond timestamp the latest fetch
is kept, with ties broken by the highest value. Every step uses partial aggregation, so repeated
fetches of a coin are reduced before the shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    lit,
    sort_array,
    stddev_samp,
    struct,
    transform,
)

from rankdrift.functions.numbers import finite
from rankdrift.functions.statistics import has_variation
from rankdrift.functions.times import from_epoch_millis, start_of_day, utc_day
from rankdrift.operators.series import with_calendar_returns
from rankdrift.sources.feeds import PRICE_CHARTS

BENCHMARKS = ("bitcoin", "ethereum")

# Default date range for price analyses, and the trailing window length for return profiles.
STUDY_START = date(2021, 3, 1)
STUDY_END = date(2022, 3, 12)
PROFILE_DAYS = 30


def read_all_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price chart fetches, for analyses that explode the charts of every coin."""
    return PRICE_CHARTS.read(spark, data_dir)


def read_charts_of(spark: SparkSession, data_dir: str, coins: DataFrame) -> DataFrame:
    """Read the fetches for the checkpointed ``coins``, filtering before arrays are exploded."""
    return PRICE_CHARTS.read(spark, data_dir).join(coins, "coin_id", "left_semi")


def select_distinct_coins(protocols: DataFrame, *columns: str) -> DataFrame:
    """Select distinct rows of ``columns`` and ``coin_id`` for protocols that have a coin."""
    with_coin = protocols.filter(col("gecko_id") != "")
    return with_coin.select(*columns, col("gecko_id").alias("coin_id")).distinct()


def with_benchmarks(coins: DataFrame) -> DataFrame:
    """Add the benchmark coins to a DataFrame of ``coin_id`` values and deduplicate."""
    benchmarks = coins.sparkSession.range(1).select(explode(lit(list(BENCHMARKS))))
    return coins.union(benchmarks).distinct()


def explode_chart_points(
    charts: DataFrame, series: str = "prices", value_col: str = "price"
) -> DataFrame:
    """Explode a chart series into points with a valid time and value, keeping duplicates."""
    pairs = charts.select("coin_id", "fetched_at", explode(series).alias("pair"))
    points = pairs.select(
        "coin_id",
        from_epoch_millis(get("pair", 0)).alias("price_time"),
        "fetched_at",
        finite(get("pair", 1)).alias(value_col),
    )
    return points.filter(isnotnull("price_time") & isnotnull(value_col))


def filter_date_range(points: DataFrame, start: date, end: date) -> DataFrame:
    """Keep points from 00:00 UTC on ``start`` through 00:00 UTC on ``end``, inclusive."""
    return points.filter(
        col("price_time").between(start_of_day(start), start_of_day(end))
    )


def deduplicate_price_points(points: DataFrame) -> DataFrame:
    """Keep the most recently fetched price for each coin and millisecond timestamp."""
    key = ["coin_id", "price_time"]
    latest = F.max(struct("fetched_at", "price")).alias("best")
    return points.groupBy(key).agg(latest).select(*key, "best.*")


def get_last_value_per_day(points: DataFrame, value_col: str) -> DataFrame:
    """Return the last value for each coin and UTC ``day``."""
    last = F.max(struct("price_time", "fetched_at", value_col))[value_col]
    return points.groupBy("coin_id", utc_day("price_time").alias("day")).agg(
        last.alias(value_col)
    )


def get_daily_closes(charts: DataFrame) -> DataFrame:
    """Return the last positive ``price`` for each coin and day."""
    return get_last_value_per_day(
        explode_chart_points(charts).filter(col("price") > 0), "price"
    )


def compute_daily_returns(
    charts: DataFrame, period: tuple[date, date] | None = None
) -> DataFrame:
    """Compute ``daily_return`` per coin where a prior-day close exists, optionally in a period."""
    closes = get_daily_closes(charts)
    if period:
        closes = closes.filter(
            col("day").between(period[0] - timedelta(days=1), period[1])
        )
    returns = with_calendar_returns(closes, "coin_id", "price")
    return returns.filter(isnotnull("daily_return")).drop("price")


def build_return_profiles(charts: DataFrame, last_day: date, days: int) -> DataFrame:
    """Build profiles for coins with non-constant returns covering all ``days`` up to ``last_day``.

    ``profile`` holds those returns in date order, mean-centred and scaled to unit L2 norm, and
    ``volatility`` is their sample standard deviation.
    """
    returns = compute_daily_returns(
        charts, (last_day - timedelta(days=days - 1), last_day)
    )
    coin_stats = returns.groupBy("coin_id").agg(
        sort_array(collect_list(struct("day", "daily_return"))).alias("returns"),
        avg("daily_return").alias("mean"),
        finite(stddev_samp("daily_return")).alias("volatility"),
        has_variation("daily_return").alias("varies"),
    )
    l2_norm = col("volatility") * (days - 1) ** 0.5
    profile = transform(
        "returns.daily_return", lambda value: (value - col("mean")) / l2_norm
    )
    is_eligible = (
        (array_size("returns") == days) & col("varies") & (col("volatility") > 0)
    )
    return coin_stats.filter(is_eligible).select(
        "coin_id", profile.alias("profile"), "volatility"
    )
