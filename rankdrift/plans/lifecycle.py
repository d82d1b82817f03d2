"""Protocol renames, listing periods and shared tokens, which explain discontinuities in ranks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
)

from rankdrift.functions.times import utc_day
from rankdrift.operators.components import with_connected_component
from rankdrift.operators.joins import join_summary
from rankdrift.plans.protocols import (
    SNAPSHOT_TIME,
    read_protocols,
    deduplicate_protocols,
)
from rankdrift.runtime import checkpoint


def protocol_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each protocol's name, category and native chain.

    A version is valid until the next one starts. Absence from a snapshot doesn't close it.
    """
    tracked_cols = ["name", "category", "native_chain"]
    history_window = Window.partitionBy("id").orderBy(SNAPSHOT_TIME)
    state = struct(*tracked_cols)
    versions = (
        deduplicate_protocols(read_protocols(spark, data_dir), *tracked_cols)
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(history_window)))
        .withColumn("version", count_if("changed").over(history_window))
        .groupBy("id", "version", *tracked_cols)
        .agg(F.min(SNAPSHOT_TIME).alias("valid_from"), count("*").alias("snapshots"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select(
        "id",
        "version",
        *tracked_cols,
        "valid_from",
        valid_to.alias("valid_to"),
        "snapshots"
    )


def protocol_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods (spells) during which each protocol was listed.

    Only days with a snapshot count, so a collector outage doesn't end a period.
    """
    listed_days = read_protocols(spark, data_dir).select(
        "id", utc_day(SNAPSHOT_TIME).alias("day")
    )
    # One row per calendar day: small enough to sort in a single partition and to broadcast.
    run_days = listed_days.select("day").distinct()
    run_days = run_days.withColumn(
        "from_end", row_number().over(Window.orderBy(desc("day")))
    )

    # Gaps and islands: the two opposing row numbers have a constant sum over consecutive run days.
    row_num = row_number().over(Window.partitionBy("id").orderBy("day"))
    periods = (
        listed_days.distinct()
        .join(broadcast(run_days), "day")
        .withColumn("mark", col("from_end") + row_num)
        .groupBy("id", "mark")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("run_days"),
            (F.min("from_end") == 1).alias("ongoing"),
        )
    )
    period_num = (
        row_number().over(Window.partitionBy("id").orderBy("first_day")).cast("bigint")
    )
    return periods.select(
        "id", period_num.alias("spell"), "first_day", "last_day", "run_days", "ongoing"
    )


def protocol_token_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group protocols that share a coin, directly or transitively, across all snapshots.

    Segment totals count a shared coin's market cap once per family member.
    """
    providers = ["gecko_id", "cmc_id"]
    coin_cols = (nullif(col(name), lit("")).alias(name) for name in providers)
    protocol_coins = checkpoint(
        read_protocols(spark, data_dir).select("id", *coin_cols).distinct()
    )

    # Link each protocol to the lowest protocol ID for its coin to avoid generating all pairs.
    coin_refs = protocol_coins.unpivot("id", providers, "provider", "coin").filter(
        isnotnull("coin")
    )
    min_ids = coin_refs.groupBy("provider", "coin").agg(F.min("id").alias("b"))
    edges = join_summary(
        coin_refs.withColumnRenamed("id", "a"), min_ids, ["provider", "coin"], "inner"
    )

    members = with_connected_component(protocol_coins, "id", edges)
    families = members.groupBy("component").agg(
        F.min("id").alias("family_id"),
        count_distinct("id").alias("family_size"),
        count_distinct("gecko_id").alias("family_coins"),
    )
    protocols = members.select("id", "component").distinct()
    return join_summary(protocols, families, ["component"]).drop("component")
