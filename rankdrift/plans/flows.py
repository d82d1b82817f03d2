"""Day-over-day TVL flows, based on the last snapshot of each day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    when,
)

from rankdrift.functions import evaluate_once
from rankdrift.functions.numbers import finite, total
from rankdrift.operators.latest import day_over_day
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols


def category_capital_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's daily change in TVL.

    closing = opening + inflow - outflow + joined - left. Flows only count protocols that were in
    the category on both days, so a new listing or a category change isn't mistaken for deposits.
    """
    protocols = read_protocols(spark, data_dir).fillna({"native_tvl": 0.0})
    previous, current = col("before"), col("now")
    return (
        day_over_day(
            protocols, protocols, SNAPSHOT_TIME, ["category", "id"], "native_tvl"
        )
        .filter(isnotnull("category"))
        .groupBy("day", "category")
        .agg(
            total(previous).alias("opening_tvl"),
            total(when(current > previous, current - previous)).alias("inflow"),
            total(when(current < previous, previous - current)).alias("outflow"),
            total(when(previous.isNull(), current)).alias("joined_tvl"),
            total(when(current.isNull(), previous)).alias("left_tvl"),
            total(current).alias("closing_tvl"),
        )
    )


def cross_chain_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the TVL that multichain protocols moved from one chain to another each day.

    A protocol's losses on some chains are matched pro rata with its gains on others, so the amount
    moved never exceeds its total loss or gain. Matching is limited to each protocol's own chain
    list, and the results are partially aggregated before the shuffle.
    """
    protocols = read_protocols(spark, data_dir)
    listed_tvls = map_filter(
        "chain_tvls", lambda chain, _: array_contains("chains", chain)
    )
    multichain = protocols.filter(array_size("chains") > 1)
    # Spark cannot compare maps, so convert them to entry arrays for the day-over-day pairing.
    deposits = multichain.withColumn("deposits", map_entries(listed_tvls))
    changes = map_zip_with(
        map_from_entries("before"),
        map_from_entries("now"),
        lambda _, a, b: finite(b - a),
    )
    daily_changes = (
        day_over_day(deposits, protocols, SNAPSHOT_TIME, ["id"], "deposits")
        .select("day", evaluate_once(changes).alias("changes"))
        .withColumn("losses", map_filter("changes", lambda _, change: change < 0))
        .withColumn("gains", map_filter("changes", lambda _, change: change > 0))
        .withColumn(
            "turnover", greatest(-_sum_map_values("losses"), _sum_map_values("gains"))
        )
    )
    return (
        daily_changes.select("*", explode("losses").alias("from_chain", "loss"))
        .select("*", explode("gains").alias("to_chain", "gain"))
        .groupBy("day", "from_chain", "to_chain")
        .agg(
            F.sum(-col("loss") * (col("gain") / col("turnover"))).alias("moved_tvl"),
            count("*").alias("protocols"),
        )
    )


def _sum_map_values(map_col: str) -> Column:
    return aggregate(map_values(map_col), lit(0.0), lambda acc, x: acc + x)
