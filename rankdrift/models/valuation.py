"""Estimate a protocol's fair market cap from its TVL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, exp, isnotnull, log, when

from rankdrift.functions.numbers import safe_divide
from rankdrift.functions.statistics import slope
from rankdrift.operators.joins import join_summary
from rankdrift.plans.protocols import (
    SNAPSHOT_TIME,
    read_protocols,
    deduplicate_protocols,
)

MIN_PEERS = 3


def valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each protocol's peer-implied fair market cap and premium (below 1 is undervalued).

    Regresses log mcap on log TVL by least squares, per snapshot and category. The fit needs only
    moments, so all groups are fitted in a single aggregation.
    """
    valid_df = read_protocols(spark, data_dir).filter(
        isnotnull("category") & (col("mcap") > 0) & (col("native_tvl") > 0)
    )
    deduped_df = deduplicate_protocols(valid_df, "category", "mcap", "native_tvl")
    x, y = log("native_tvl"), log("mcap")
    regression_stats = deduped_df.groupBy(SNAPSHOT_TIME, "category").agg(
        count("*").alias("peers"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        when(count("*") >= MIN_PEERS, slope(y, x)).alias("slope"),
    )
    fair_mcap = exp(col("mean_y") + col("slope") * (x - col("mean_x")))
    return join_summary(
        deduped_df, regression_stats, [SNAPSHOT_TIME, "category"], "inner"
    ).select(
        "id",
        SNAPSHOT_TIME,
        "category",
        "peers",
        fair_mcap.alias("fair_mcap"),
        safe_divide("mcap", fair_mcap).alias("premium"),
    )
