"""Reports on the provider's TVL histories, which include data from before the first snapshot."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    posexplode,
    struct,
    try_divide,
    when,
)

from rankdrift.functions.numbers import finite
from rankdrift.functions.times import from_epoch_seconds, utc_day
from rankdrift.operators.joins import asof_join
from rankdrift.operators.latest import latest_per_key
from rankdrift.operators.measures import Ranking, Total
from rankdrift.operators.ranking import rank_segments
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.runtime import checkpoint
from rankdrift.sources.feeds import TVL_HISTORIES

# Fetch IDs are not chronological; they are only a tiebreaker.
FETCH_ORDER = ["fetched_at", "fetch_id"]


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each slug's ``history`` from its latest successful fetch, which supersedes older ones."""
    successful_fetches = TVL_HISTORIES.read(spark, data_dir).filter(isnotnull("tvl"))
    fetches = successful_fetches.select(
        "slug", *FETCH_ORDER, col("tvl").alias("history")
    )
    return latest_per_key(fetches, ["slug"], FETCH_ORDER).select("slug", "history")


def explode_history_points(
    histories: DataFrame, key: Sequence[str] = ("slug",)
) -> DataFrame:
    """Explode ``history`` into points with their array ``position``, dropping rows with nulls."""
    points = histories.select(*key, posexplode("history")).select(
        *key,
        from_epoch_seconds("col.date").alias("point_time"),
        col("pos").alias("position"),
        finite("col.total_liquidity_usd").alias("tvl"),
    )
    return points.dropna()


def get_daily_tvl(points: DataFrame, key: Sequence[str] = ("slug",)) -> DataFrame:
    """Return the last point per key and UTC day, breaking ties by the highest array position."""
    daily_points = points.groupBy(*key, utc_day("point_time").alias("day")).agg(
        F.max(struct("point_time", "position", "tvl")).alias("last"),
        count("*").alias("n_points"),
    )
    return daily_points.select(*key, "day", "last.point_time", "last.tvl", "n_points")


def tvl_history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each protocol's latest fetched history as a daily series. Gaps are not filled."""
    return get_daily_tvl(explode_history_points(read_histories(spark, data_dir)))


def tvl_reconciliation(
    spark: SparkSession,
    data_dir: str,
    allowed_gap: float = 0.05,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Reconcile each protocol's snapshots with its history to find restated or incorrect TVL.

    The gap is the absolute difference between the two values, divided by the larger magnitude.
    """
    snapshots = read_protocols(spark, data_dir).select(
        "id", SNAPSHOT_TIME, "slug", "native_tvl"
    )
    points = explode_history_points(read_histories(spark, data_dir))
    snapshot_tvl = col("native_tvl")
    history_tvl = col("tvl")
    relative_diff = try_divide(
        F.abs(snapshot_tvl - history_tvl),
        greatest(F.abs(snapshot_tvl), F.abs(history_tvl)),
    )
    return (
        asof_join(
            snapshots,
            points,
            key="slug",
            time="point_time",
            at=SNAPSHOT_TIME,
            tolerance=max_age,
        )
        .withColumn(
            "gap", when(snapshot_tvl == history_tvl, 0.0).otherwise(relative_diff)
        )
        .groupBy("id")
        .agg(
            count("*").alias("snapshots"),
            count("gap").alias("compared"),
            count_if(col("gap") > allowed_gap).alias("mismatches"),
            F.max("gap").alias("max_gap"),
        )
    )


def historical_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily TVL ranks and totals within each category over the full history.

    Histories have no category, so each protocol uses the category from its latest snapshot row.
    """
    protocols = read_protocols(spark, data_dir).select(
        "id", SNAPSHOT_TIME, "slug", "category"
    )
    latest_protocols = latest_per_key(protocols, ["id"], [SNAPSHOT_TIME]).dropna()
    # Repartition by protocol before exploding, so protocols sharing a slug are processed in parallel.
    key = ["id", "category"]
    histories = latest_protocols.join(
        read_histories(spark, data_dir), "slug"
    ).repartition(*key)
    daily_tvl = get_daily_tvl(explode_history_points(histories, key), key).select(
        "id", "day", "category", "tvl"
    )
    measures = [
        Ranking("rank_tvl_cat", "category", "tvl"),
        Total("category_tvl", "category", "tvl"),
    ]
    return rank_segments(checkpoint(daily_tvl), measures, scope="day", key=["id"])
