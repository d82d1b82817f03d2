"""Coin prices: aligned time series, risk metrics and valuations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_samp,
    struct,
    when,
)

from rankdrift.functions.numbers import safe_divide, relative_change, total
from rankdrift.functions.statistics import pearson, slope
from rankdrift.functions.times import utc_day
from rankdrift.operators.joins import join_summary, get_asof_points, join_asof_points
from rankdrift.operators.latest import filter_to_latest_time
from rankdrift.operators.reshape import union_by_name
from rankdrift.operators.series import with_calendar_returns
from rankdrift.operators.tiles import complete_grid
from rankdrift.plans import charts
from rankdrift.plans.listings import read_listings
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.plans.screens import CATEGORY_LEADERS, Screen
from rankdrift.runtime import checkpoint, run_in_parallel, resolve_output_dir
from rankdrift.sinks.exports import write_csv, write_panel


def get_screened_coins(
    protocols: DataFrame, screen: Screen = CATEGORY_LEADERS
) -> DataFrame:
    """Return the coins that pass the screen in the latest snapshot, plus the benchmarks."""
    leaders = screen.leaders(
        filter_to_latest_time(protocols, SNAPSHOT_TIME), "gecko_id"
    )
    return checkpoint(charts.with_benchmarks(charts.select_distinct_coins(leaders)))


def screened_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screen: Screen = CATEGORY_LEADERS,
    start: date = charts.STUDY_START,
    end: date = charts.STUDY_END,
) -> DataFrame:
    """Align the screened coins' prices on exact millisecond timestamps, without filling gaps.

    Also writes two CSV exports: ``panel``, with one column per coin, and ``unfetched_coins``,
    the screened coins with no successful fetch.
    """
    export_dir = resolve_output_dir(spark, output_dir, "screened-prices")
    coins = get_screened_coins(read_protocols(spark, data_dir), screen)
    fetches = charts.read_charts_of(spark, data_dir, coins).filter(isnotnull("prices"))
    successful_fetches = checkpoint(fetches.select("coin_id", "fetched_at", "prices"))
    points = charts.filter_date_range(
        charts.explode_chart_points(successful_fetches), start, end
    )
    prices = checkpoint(charts.deduplicate_price_points(points).drop("fetched_at"))
    unfetched_coins = coins.join(
        successful_fetches.select("coin_id").distinct(), "coin_id", "left_anti"
    )
    aligned_prices, _, _ = run_in_parallel(
        spark,
        lambda: complete_grid(prices, "price_time", "coin_id"),
        lambda: write_panel(prices, "price_time", "coin_id", "price", export_dir),
        lambda: write_csv(unfetched_coins, f"{export_dir}/unfetched_coins"),
    )
    return aligned_prices


def align_benchmark_prices(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = "bitcoin",
    start: date = charts.STUDY_START,
    end: date = charts.STUDY_END,
) -> DataFrame:
    """Align coin and benchmark prices by timestamp, keeping unmatched points from both sides.

    Benchmark points are limited to each coin's time range, using a range join bucketed by day.
    """
    raw_points = charts.explode_chart_points(charts.read_all_charts(spark, data_dir))
    deduplicated = charts.deduplicate_price_points(
        charts.filter_date_range(raw_points, start, end)
    )
    points = checkpoint(deduplicated.drop("fetched_at"))
    coin_points = points.filter(col("coin_id") != benchmark)
    time_ranges = coin_points.groupBy("coin_id").agg(
        F.min("price_time").alias("first"), F.max("price_time").alias("last")
    )
    benchmark_points = points.filter(col("coin_id") == benchmark).select(
        utc_day("price_time").alias("day"),
        "price_time",
        col("price").alias("benchmark_price"),
    )
    coin_days = time_ranges.withColumn(
        "day", explode(sequence(utc_day("first"), utc_day("last")))
    )
    benchmark_in_range = join_summary(
        coin_days, benchmark_points, ["day"], "inner"
    ).filter(col("price_time").between(col("first"), col("last")))
    return (
        union_by_name([coin_points, benchmark_in_range])
        .groupBy("coin_id", "price_time")
        .agg(
            F.max("price").alias("price"),
            F.max("benchmark_price").alias("benchmark_price"),
        )
    )


def snapshot_price_asof(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = "ethereum",
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return each protocol's coin price and benchmark-denominated TVL as of each snapshot.

    If benchmark-denominated TVL is flat, changes in TVL came from prices rather than deposits.
    """
    coin_id = col("gecko_id").alias("coin_id")
    protocols = read_protocols(spark, data_dir).select(
        "id", SNAPSHOT_TIME, coin_id, "native_tvl"
    )
    points = charts.explode_chart_points(
        charts.read_all_charts(spark, data_dir)
    ).filter(col("price") > 0)
    asof_kwargs = {"key": "coin_id", "at": SNAPSHOT_TIME}
    asof_prices = checkpoint(
        get_asof_points(
            points, protocols, time="price_time", tolerance=max_age, **asof_kwargs
        )
    )
    benchmark_prices = asof_prices.filter(col("coin_id") == benchmark).select(
        SNAPSHOT_TIME, col("price").alias("benchmark_price")
    )
    priced_protocols = join_asof_points(protocols, asof_prices, **asof_kwargs)
    return join_summary(priced_protocols, benchmark_prices, [SNAPSHOT_TIME]).select(
        "id",
        SNAPSHOT_TIME,
        col("coin_id").alias("gecko_id"),
        "price",
        "price_time",
        safe_divide("native_tvl", "benchmark_price").alias("tvl_in_benchmark"),
    )


def coin_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's total return, daily volatility and maximum drawdown."""
    closes = charts.get_daily_closes(charts.read_all_charts(spark, data_dir))
    running_max = F.max("price").over(Window.partitionBy("coin_id").orderBy("day"))
    total_return = relative_change(max_by("price", "day"), min_by("price", "day"))
    return (
        with_calendar_returns(closes, "coin_id", "price")
        .withColumn("drawdown", 1 - col("price") / running_max)
        .groupBy("coin_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_days"),
            total_return.alias("total_return"),
            stddev_samp("daily_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def coin_benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of each coin's daily returns against each benchmark."""
    fetches = charts.read_all_charts(spark, data_dir)
    benchmark_returns = charts.compute_daily_returns(
        fetches.filter(col("coin_id").isin(*charts.BENCHMARKS))
    )
    # Small enough to broadcast: at most one row per benchmark and calendar day.
    market_returns = broadcast(
        benchmark_returns.toDF("benchmark", "day", "market_return")
    )
    return (
        charts.compute_daily_returns(fetches)
        .join(market_returns, "day")
        .filter(col("coin_id") != col("benchmark"))
        .groupBy("coin_id", "benchmark")
        .agg(
            count("*").alias("n_days"),
            slope("daily_return", "market_return").alias("beta"),
            pearson("daily_return", "market_return").alias("correlation"),
        )
    )


def price_to_sales(
    spark: SparkSession,
    data_dir: str,
    take_rate: float = 0.003,
    first_day: date = date(2021, 4, 1),
    last_day: date = date(2022, 3, 31),
) -> DataFrame:
    """Divide each coin's latest fully diluted valuation by its estimated 12-month revenue.

    Revenue is trading volume times ``take_rate``, which defaults to a typical swap fee of 0.3%.
    """
    if not 0 < take_rate <= 1:
        raise ValueError("The take rate must be above 0 and at most 1.")
    fdv_column = "fully_diluted_valuation"
    valuations = (
        read_listings(spark, data_dir)
        .filter(isnotnull(fdv_column))
        .groupBy(col("id").alias("coin_id"))
        .agg(F.max(struct("fetched_at", fdv_column))[fdv_column].alias("fdv"))
    )
    points = charts.explode_chart_points(
        charts.read_all_charts(spark, data_dir), "total_volumes", "volume"
    )
    volumes = (
        charts.get_last_value_per_day(points, "volume")
        .filter(col("day").between(first_day, last_day))
        .groupBy("coin_id")
        .agg(count("*").alias("volume_days"), total("volume").alias("volume_12m"))
    )
    revenue = when(col("volume_12m") > 0, col("volume_12m") * take_rate)
    return (
        valuations.join(volumes, "coin_id", "left")
        .fillna(0, ["volume_days", "volume_12m"])
        .withColumn("take_rate", lit(float(take_rate)))
        .withColumn("price_to_sales", safe_divide("fdv", revenue))
    )
