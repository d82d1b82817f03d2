"""Upsert jobs for tables that hold one current row per key.

Each merge keeps the highest version of a key, so upserts are idempotent and batches can arrive in
any order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct

from rankdrift.functions.times import subtract_duration
from rankdrift.operators.reshape import union_by_name
from rankdrift.plans.charts import (
    explode_chart_points,
    read_all_charts,
    deduplicate_price_points,
)
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sinks.table import Table
from rankdrift.sinks.warehouse import Warehouse

CURRENT_PROTOCOLS = Table(
    "current_protocols",
    """id STRING, name STRING, category STRING, native_chain STRING, native_tvl DOUBLE,
    mcap DOUBLE, first_seen TIMESTAMP, last_seen TIMESTAMP""",
)
PRICE_POINTS = Table(
    "price_points",
    "coin_id STRING, price_time TIMESTAMP, price DOUBLE, fetched_at TIMESTAMP",
    timed_by="price_time",
    split_by="month",
)


def upsert_protocols(warehouse: Warehouse, protocols: DataFrame) -> None:
    """Upsert cleaned snapshot rows, keeping the latest record for each protocol.

    A snapshot contains nearly every protocol, so the whole table is overwritten.
    """
    value_cols = ["name", "category", "native_chain", "native_tvl", "mcap"]
    updates = protocols.select(
        "id",
        *value_cols,
        col(SNAPSHOT_TIME).alias("first_seen"),
        col(SNAPSHOT_TIME).alias("last_seen"),
    )
    merged = (
        union_by_name([updates, warehouse.read(CURRENT_PROTOCOLS)])
        .groupBy("id")
        .agg(
            max_by(struct(*value_cols), "last_seen").alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    with warehouse.load() as load:
        load.replace(CURRENT_PROTOCOLS, merged.select("*", "newest.*"))


def read_current_protocols(warehouse: Warehouse) -> DataFrame:
    """Return all known protocols, flagging those in the latest snapshot as ``active``."""
    protocols = warehouse.read(CURRENT_PROTOCOLS)
    return protocols.withColumn(
        "active", col("last_seen") == protocols.agg(F.max("last_seen")).scalar()
    )


def protocol_current_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    recent_window: timedelta = timedelta(days=7),
) -> DataFrame:
    """Load the current protocols table from the full feed and return it.

    The latest snapshot is loaded first so the table is usable immediately. Recent snapshots and
    then older ones are backfilled in separate batches.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    protocols = read_protocols(spark, data_dir)
    snapshot_time = col(SNAPSHOT_TIME)
    latest_time = protocols.agg(F.max(SNAPSHOT_TIME)).scalar()
    is_old = snapshot_time < subtract_duration(latest_time, recent_window)
    for batch_filter in (
        snapshot_time == latest_time,
        (snapshot_time < latest_time) & ~is_old,
        is_old,
    ):
        upsert_protocols(warehouse, protocols.filter(batch_filter))
    return read_current_protocols(warehouse)


def merge_price_points(warehouse: Warehouse, charts: DataFrame) -> None:
    """Upsert new and revised price points from ``charts``, rewriting only the affected days."""
    key_cols = ["coin_id", "price_time"]
    version = struct("fetched_at", "price")
    incoming = deduplicate_price_points(explode_chart_points(charts))
    with warehouse.load() as load:
        if warehouse.is_empty(PRICE_POINTS):
            load.append(PRICE_POINTS, incoming)
            return
        incoming = load.hold(incoming)
        existing = warehouse.read(PRICE_POINTS, PRICE_POINTS.days_of(incoming))
        joined = incoming.join(
            existing.select(*key_cols, version.alias("stored")), key_cols, "left"
        )
        updates = load.hold(joined.filter(isnull("stored") | (version > col("stored"))))
        if days := PRICE_POINTS.days_of(updates):
            unchanged = warehouse.read(PRICE_POINTS, days).join(
                updates, key_cols, "left_anti"
            )
            load.replace(PRICE_POINTS, union_by_name([updates, unchanged]), days)


def price_points(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all fetched charts into one price per coin and millisecond, and return the table."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    merge_price_points(warehouse, read_all_charts(spark, data_dir))
    return warehouse.read(PRICE_POINTS)
