"""Backfill stored history from the raw feed after a transform has been fixed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.plans.ranks import TVL_IN_CATEGORY, rank_protocols
from rankdrift.runtime import checkpoint
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sinks.table import Table
from rankdrift.sinks.warehouse import Warehouse

RANK_HISTORY = Table(
    "category_tvl_ranks",
    "id STRING, ingestion_time TIMESTAMP, category STRING, rank_tvl_cat BIGINT",
    timed_by=SNAPSHOT_TIME,
)


def reconcile_table(
    warehouse: Warehouse, table: Table, source_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Sync a time-partitioned table with ``source_df``, overwriting only the days that differ.

    Returns the changed rows: the key columns, an ``action`` (inserted, updated or deleted) and the
    ``old`` and ``new`` values as structs.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        value_columns = (
            column for column in table.schema.names if column not in key_columns
        )
        return table.conform(df).select(
            *key_columns, struct(*value_columns).alias(alias)
        )

    target_df = pack_values(warehouse.read(table), "old")
    joined = checkpoint(
        target_df.join(pack_values(source_df, "new"), list(key_columns), "full")
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changes = joined.filter(~old.eqNullSafe(new)).withColumn("action", action)
    if days := table.days_of(changes):
        replacement_df = joined.filter(new.isNotNull() & table.is_on(days))
        with warehouse.load() as load:
            load.replace(table, replacement_df.select(*key_columns, "new.*"), days)
    return changes


def build_rank_history(protocols: DataFrame) -> DataFrame:
    """Rank the cleaned protocols by TVL within each category and snapshot."""
    return rank_protocols(protocols, ["category", "native_tvl"], [TVL_IN_CATEGORY])


def rebuild_rank_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored rank history from the raw snapshots and report the rows that changed."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    rebuilt_ranks = build_rank_history(read_protocols(spark, data_dir))
    return reconcile_table(
        warehouse, RANK_HISTORY, rebuilt_ranks, ["id", SNAPSHOT_TIME]
    ).select(
        "id",
        SNAPSHOT_TIME,
        coalesce("new", "old")["category"].alias("category"),
        "action",
        col("old.rank_tvl_cat").alias("old_rank"),
        col("new.rank_tvl_cat").alias("new_rank"),
    )
