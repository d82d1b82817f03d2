"""Totals and averages per market segment.

A segment's type is its grouping column: ``category``, ``native_chain`` or the listed
``chain``. Segment names are matched exactly, and protocols with a null segment are excluded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    avg,
    col,
    count,
    isnotnull,
    lit,
    when,
)

from rankdrift.functions.numbers import safe_divide, total
from rankdrift.functions.times import in_date_range
from rankdrift.operators.latest import filter_to_daily_close
from rankdrift.operators.measures import Ranking, Total
from rankdrift.operators.ranking import rank_segments
from rankdrift.operators.reshape import explode_variants, union_by_name
from rankdrift.operators.series import value_at_day_offset
from rankdrift.plans.protocols import (
    SNAPSHOT_TIME,
    get_deployments,
    explode_chains,
    read_protocols,
    deduplicate_protocols,
)
from rankdrift.runtime import checkpoint

# The TVL column to aggregate for each segment type.
SEGMENT_TVL_COLUMNS = {
    "category": "native_tvl",
    "native_chain": "native_tvl",
    "chain": "tvl_chain_specific",
}
# Segment types with a single value per protocol.
PRIMARY_SEGMENT_TYPES = ("category", "native_chain")


def get_segment_members(protocols: DataFrame, segment_type: str) -> DataFrame:
    """Return a row per cleaned protocol and segment of the given type, keeping duplicates."""
    if segment_type not in SEGMENT_TVL_COLUMNS:
        raise ValueError(
            f"The segment type must be one of {', '.join(SEGMENT_TVL_COLUMNS)}."
        )
    df = explode_chains(protocols) if segment_type == "chain" else protocols
    return df.filter(isnotnull(segment_type))


def explode_primary_segments(df: DataFrame) -> DataFrame:
    """Unpivot ``category`` and ``native_chain`` into ``segment_type`` and ``segment``."""
    variants = (
        {"segment_type": lit(name), "segment": name} for name in PRIMARY_SEGMENT_TYPES
    )
    return df.select("*", explode_variants(variants)).drop(*PRIMARY_SEGMENT_TYPES)


def sum_by_segment(df: DataFrame, segment: str, *metrics: str) -> DataFrame:
    """Sum metrics per segment and snapshot. ``df`` must already be deduplicated."""
    sums = (total(metric).alias(metric) for metric in metrics)
    return df.filter(isnotnull(segment)).groupBy(segment, SNAPSHOT_TIME).agg(*sums)


def compute_segment_totals(
    protocols: DataFrame, segment_type: str, *metrics: str
) -> DataFrame:
    """Deduplicate cleaned protocols and sum their metrics per segment and snapshot."""
    members = deduplicate_protocols(
        get_segment_members(protocols, segment_type), segment_type, *metrics
    )
    return sum_by_segment(members, segment_type, *metrics)


def compute_all_segment_totals(protocols: DataFrame) -> DataFrame:
    """Sum ``mcap`` and ``tvl`` per snapshot, ``segment_type`` and ``segment``."""
    primary_members = explode_primary_segments(
        deduplicate_protocols(protocols, *PRIMARY_SEGMENT_TYPES, "mcap", "native_tvl")
    )
    deployments = deduplicate_protocols(
        get_deployments(protocols), "chain", "mcap", "tvl_chain_specific"
    )
    members = [
        primary_members.withColumnRenamed("native_tvl", "tvl").filter(
            isnotnull("segment")
        ),
        deployments.withColumn("segment_type", lit("chain")).withColumnsRenamed(
            {"chain": "segment", "tvl_chain_specific": "tvl"}
        ),
    ]
    return (
        union_by_name(members)
        .groupBy(SNAPSHOT_TIME, "segment_type", "segment")
        .agg(total("mcap").alias("mcap"), total("tvl").alias("tvl"))
    )


def native_chain_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market cap and protocol-wide TVL per native chain and snapshot."""
    return compute_segment_totals(
        read_protocols(spark, data_dir), "native_chain", "mcap", "native_tvl"
    )


def category_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market cap and TVL per category and snapshot."""
    return compute_segment_totals(
        read_protocols(spark, data_dir), "category", "mcap", "native_tvl"
    )


def chain_specific_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum TVL per chain and snapshot, counting only each protocol's TVL on that chain."""
    totals = compute_segment_totals(
        read_protocols(spark, data_dir), "chain", "tvl_chain_specific"
    )
    return totals.withColumnRenamed("chain", "chains")


def segment_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the protocols' valuation ratios per category and native chain.

    This is an unweighted mean, not a ratio of totals, so small and large protocols count equally.
    """
    protocols = deduplicate_protocols(
        read_protocols(spark, data_dir), *PRIMARY_SEGMENT_TYPES, "mcap_nativetvl"
    )
    return (
        explode_primary_segments(protocols)
        .filter(isnotnull("segment"))
        .groupBy("segment_type", "segment", SNAPSHOT_TIME)
        .agg(
            count("*").alias("protocols"),
            count("mcap_nativetvl").alias("rated"),
            avg("mcap_nativetvl").alias("mean_ratio"),
        )
    )


def chain_mcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the market cap of the protocols deployed on each chain, with a multichain subtotal.

    A multichain protocol counts in full on each chain, so totals are not additive across chains.
    """
    is_multichain = array_size(array_distinct(array_compact("chains"))) > 1
    protocols = read_protocols(spark, data_dir).withColumn("multichain", is_multichain)
    return (
        deduplicate_protocols(get_deployments(protocols), "chain", "mcap", "multichain")
        .groupBy("chain", SNAPSHOT_TIME)
        .agg(
            count("*").alias("protocols"),
            total("mcap").alias("mcap"),
            total(when(col("multichain"), col("mcap"))).alias("multichain_mcap"),
        )
    )


def drill_down(protocols: DataFrame, segment_type: str, segment: str) -> DataFrame:
    """Return one segment's members per snapshot, with their ranks and the segment's totals."""
    members = (
        get_segment_members(protocols, segment_type)
        .filter(col(segment_type) == segment)
        .select(
            lit(segment_type).alias("segment_type"),
            SNAPSHOT_TIME,
            "id",
            col(segment_type).alias("segment"),
            "name",
            "mcap",
            col(SEGMENT_TVL_COLUMNS[segment_type]).alias("tvl"),
        )
    )
    measures = [
        Ranking("rank_mcap", "segment", "mcap"),
        Ranking("rank_tvl", "segment", "tvl"),
        Total("segment_mcap", "segment", "mcap"),
        Total("segment_tvl", "segment", "tvl"),
    ]
    return rank_segments(
        members, measures, scope=SNAPSHOT_TIME, key=["id"], repeats=True
    )


def segment_drilldown(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[tuple[str, str]] = (
        ("category", "Swap Venues"),
        ("native_chain", "Velmora"),
        ("chain", "Velmora"),
    ),
    first_day: date = date(2022, 3, 1),
    last_day: date = date(2022, 3, 31),
) -> DataFrame:
    """Drill down into segments, given as (type, name) pairs, over a UTC date range."""
    protocols = read_protocols(spark, data_dir).filter(
        in_date_range(SNAPSHOT_TIME, first_day, last_day)
    )
    return union_by_name(drill_down(protocols, *segment) for segment in segments)


def segment_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's and native chain's daily TVL market share and its 7-day lag."""
    daily_closes = filter_to_daily_close(read_protocols(spark, data_dir), SNAPSHOT_TIME)
    totals = (
        explode_primary_segments(
            deduplicate_protocols(
                daily_closes, "day", *PRIMARY_SEGMENT_TYPES, "native_tvl"
            )
        )
        .groupBy("day", "segment_type", "segment")
        .agg(total("native_tvl").alias("tvl"))
    )
    # Drop the null segment only after computing the market total, which must include its TVL.
    market_total = Total("market_tvl", "segment_type", "tvl")
    segment_key = ["segment_type", "segment"]
    return (
        rank_segments(checkpoint(totals), [market_total], scope="day", key=segment_key)
        .filter(isnotnull("segment"))
        .withColumn("share", safe_divide("tvl", "market_tvl"))
        .withColumn("share_week_ago", value_at_day_offset("share", segment_key, -7))
        .drop("market_tvl")
    )
