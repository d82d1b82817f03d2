"""Portfolio construction and backtesting for the coins of top-ranked protocols."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, product, transform

from rankdrift.operators.components import with_connected_component
from rankdrift.operators.joins import join_summary
from rankdrift.operators.latest import (
    filter_to_latest_time,
    daily_close_times,
    filter_to_daily_close,
)
from rankdrift.operators.measures import Ranking
from rankdrift.operators.min_variance import min_variance_weights
from rankdrift.operators.ranking import top_ranked
from rankdrift.operators.similarity import (
    PROBED_CELLS,
    nearest_neighbours,
    find_similarity_edges,
)
from rankdrift.plans import charts
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.plans.ranks import MCAP_IN_CATEGORY, TVL_IN_CATEGORY
from rankdrift.plans.screens import CATEGORY_LEADERS, Screen
from rankdrift.runtime import checkpoint


def get_top_ranked_coins(
    protocols: DataFrame, ranking: Ranking, top_ranks: int
) -> DataFrame:
    """Return the coins of each segment's top-ranked protocols in the latest snapshot."""
    columns = ["id", SNAPSHOT_TIME, "gecko_id", ranking.segment, ranking.metric]
    latest_snapshot = filter_to_latest_time(protocols, SNAPSHOT_TIME).select(columns)
    leaders = top_ranked(
        latest_snapshot, ranking, top_ranks, scope=SNAPSHOT_TIME, key=["id"]
    )
    coins = leaders.select(ranking.segment, col("gecko_id").alias("coin_id"))
    return checkpoint(coins.distinct())


def leader_portfolio_returns(
    spark: SparkSession, data_dir: str, screen: Screen = CATEGORY_LEADERS
) -> DataFrame:
    """Backtest an equal-weighted portfolio of the screened coins, rebalanced daily.

    ``growth`` is the compounded value of one unit invested on the first day.
    """
    protocols = read_protocols(spark, data_dir)
    leaders = screen.leaders(
        filter_to_daily_close(protocols, SNAPSHOT_TIME), "day", "gecko_id"
    )
    holdings = checkpoint(charts.select_distinct_coins(leaders, "day"))
    returns = charts.compute_daily_returns(
        charts.read_charts_of(spark, data_dir, holdings)
    )
    portfolio_returns = (
        holdings.join(
            returns.withColumn("day", date_sub("day", 1)), ["coin_id", "day"], "left"
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("holdings"),
            F.count("daily_return").alias("priced"),
            avg("daily_return").alias("next_day_return"),
        )
    )
    days = (
        daily_close_times(protocols, SNAPSHOT_TIME)
        .select("day")
        .join(portfolio_returns, "day", "left")
        .fillna(0)
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    growth = product(1 + col("next_day_return")).over(Window.orderBy("day"))
    return days.withColumn("growth", growth)


def min_variance_portfolios(
    spark: SparkSession,
    data_dir: str,
    top_ranks: int = 10,
    last_day: date = charts.STUDY_END,
    days: int = charts.PROFILE_DAYS,
) -> DataFrame:
    """Compute long-only minimum-variance weights for each category's top-ranked coins."""
    coins = get_top_ranked_coins(
        read_protocols(spark, data_dir), TVL_IN_CATEGORY, top_ranks
    )
    fetches = charts.read_charts_of(spark, data_dir, coins)
    candidates = coins.join(
        charts.build_return_profiles(fetches, last_day, days), "coin_id"
    ).select(
        col("category").alias("group"),
        col("coin_id").alias("key"),
        transform("profile", lambda value: value * col("volatility")).alias(
            "deviations"
        ),
    )
    weights = min_variance_weights(candidates)
    return weights.toDF(
        "category", "coin_id", "n_coins", "weight", "portfolio_variance"
    )


def correlated_coin_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    top_ranks: int = 30,
    last_day: date = charts.STUDY_END,
    days: int = charts.PROFILE_DAYS,
) -> DataFrame:
    """Group large-cap coins into connected components, linked by highly correlated returns.

    Holding several coins from the same group provides little diversification.
    """
    coins = get_top_ranked_coins(
        read_protocols(spark, data_dir), MCAP_IN_CATEGORY, top_ranks
    )
    fetches = charts.read_charts_of(spark, data_dir, coins)
    profiles = charts.build_return_profiles(fetches, last_day, days)
    profiles = checkpoint(profiles.select(col("coin_id").alias("key"), "profile"))
    members = with_connected_component(
        profiles.select("key"), "key", find_similarity_edges(profiles, threshold)
    )
    groups = members.groupBy("component").agg(
        F.min("key").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(members, groups, ["component"]).select(
        col("key").alias("coin_id"), "group_id", "group_size"
    )


def approx_coin_neighbours(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    last_day: date = charts.STUDY_END,
    days: int = charts.PROFILE_DAYS,
    probed_cells: int = PROBED_CELLS,
) -> DataFrame:
    """Find each coin's approximate nearest neighbours by return correlation.

    Coins are indexed in cells of 1,000 or more; each search probes the nearest ``probed_cells``.
    """
    profiles = charts.build_return_profiles(
        charts.read_all_charts(spark, data_dir), last_day, days
    )
    keyed_profiles = profiles.withColumnRenamed("coin_id", "key")
    neighbours = nearest_neighbours(keyed_profiles, count, probed_cells=probed_cells)
    return neighbours.select("key", "position", "neighbour", "correlation").toDF(
        "coin_id", "position", "neighbour_id", "correlation"
    )
