"""Approximate market-wide aggregates using mergeable sketches of bounded size per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from rankdrift.functions.times import utc_day
from rankdrift.operators.search import with_bucket_index
from rankdrift.operators.series import day_range_window
from rankdrift.plans.protocols import (
    SNAPSHOT_TIME,
    explode_chains,
    read_protocols,
    deduplicate_protocols,
)
from rankdrift.plans.segments import PRIMARY_SEGMENT_TYPES, explode_primary_segments
from rankdrift.runtime import checkpoint

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2 ** 14 HyperLogLog registers give a distinct count with a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# Gives a percentile resolution of 0.4 percent.
PERCENTILE_STEPS = 256


def approx_valuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 of mcap/TVL per category and native chain, across all snapshots."""
    valid_df = read_protocols(spark, data_dir).filter(
        (col("mcap") > 0) & (col("native_tvl") > 0)
    )
    quantiles = percentile_approx("mcap_nativetvl", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        explode_primary_segments(
            deduplicate_protocols(valid_df, *PRIMARY_SEGMENT_TYPES, "mcap_nativetvl")
        )
        .dropna()
        .groupBy("segment_type", "segment")
        .agg(
            count("*").alias("n"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )


def approx_active_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct protocols with positive TVL per chain over a trailing 7-day window."""
    active_df = explode_chains(read_protocols(spark, data_dir)).filter(
        col("tvl_chain_specific") > 0
    )
    # Hash the IDs first because the sketch ignores empty strings.
    daily_df = active_df.groupBy("chain", utc_day(SNAPSHOT_TIME).alias("day")).agg(
        hll_sketch_agg(xxhash64("id"), DISTINCT_SKETCH_BITS).alias("sketch")
    )
    rolling_sketch = hll_union_agg("sketch").over(day_range_window(["chain"], -6, 0))
    return daily_df.select(
        "chain", "day", hll_sketch_estimate(rolling_sketch).alias("active_7d")
    )


def approx_tvl_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each protocol's percentile: the fraction of its snapshot with equal or lower TVL.

    Rows are bucketed by their snapshot's approximate quantiles, which avoids sorting the snapshot.
    """
    df = deduplicate_protocols(
        read_protocols(spark, data_dir).withColumnRenamed("native_tvl", "tvl"), "tvl"
    )
    df = df.filter(isnotnull("tvl"))
    fractions = ", ".join(
        f"{step / PERCENTILE_STEPS}D" for step in range(1, PERCENTILE_STEPS)
    )
    quantiles = percentile_approx("tvl", expr(f"array({fractions})"), QUANTILE_ACCURACY)
    # Sketch results depend on merge order, so checkpoint to give every row the same quantiles.
    quantiles_df = checkpoint(
        df.groupBy(SNAPSHOT_TIME).agg(quantiles.alias("quantiles"))
    )
    bucketed_df = with_bucket_index(
        df.join(quantiles_df, SNAPSHOT_TIME, "left"),
        "reached",
        "tvl",
        "quantiles",
        PERCENTILE_STEPS - 1,
    )
    percentile = (col("reached") + 1) / PERCENTILE_STEPS
    return bucketed_df.select(
        "id", SNAPSHOT_TIME, "tvl", percentile.alias("percentile")
    )
