"""Streaming jobs on protocol snapshots, whose rows may be split across arbitrary micro-batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lit, struct, unix_micros

from rankdrift.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    expand_dates,
    start_of_day,
    utc_day,
)
from rankdrift.jobs import tables
from rankdrift.jobs.protocol_loads import HOME_SEGMENT_TOTALS, stage_ranks
from rankdrift.operators.latest import latest_per_key
from rankdrift.operators.reshape import union_by_name
from rankdrift.plans.movers import lag_in_segment
from rankdrift.plans.protocols import SNAPSHOT_TIME, clean
from rankdrift.plans.ranks import (
    PROTOCOL_DETAIL_COLUMNS,
    TVL_IN_CATEGORY,
    rank_protocols,
)
from rankdrift.sinks.table import Table
from rankdrift.sinks.warehouse import Load, Warehouse
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS
from rankdrift.streaming.runner import StreamJob

# An exodus is a drop in TVL to at most this fraction of its peak in the lookback window.
EXODUS_THRESHOLD_RATIO = 0.5
PEAK_LOOKBACK_DAYS = 7

_BASE_SCHEMA = "id STRING, ingestion_time TIMESTAMP, category STRING"
_SNAPSHOT_TABLE_OPTIONS = {"delivery": ("id", SNAPSHOT_TIME), "timed_by": SNAPSHOT_TIME}

RANK_SHIFTS = Table(
    "rank_shifts",
    f"{_BASE_SCHEMA}, rank_tvl_cat BIGINT, previous_time TIMESTAMP, shift BIGINT",
    bookkeeping="native_tvl DOUBLE, previous_rank BIGINT",
    **_SNAPSHOT_TABLE_OPTIONS,
)
LAST_RANKS = Table("last_category_ranks", f"{_BASE_SCHEMA}, rank_tvl_cat BIGINT")
TVL_READINGS = Table(
    "tvl_readings", f"{_BASE_SCHEMA}, tvl DOUBLE", **_SNAPSHOT_TABLE_OPTIONS
)
EXODUS_ALERTS = Table(
    "exodus_alerts",
    f"{_BASE_SCHEMA}, tvl DOUBLE, peak_tvl DOUBLE",
    timed_by=SNAPSHOT_TIME,
    split_by="month",
)


def _prepare_snapshot_rows(raw: DataFrame) -> DataFrame:
    return clean(raw).select(
        "id", SNAPSHOT_TIME, *PROTOCOL_DETAIL_COLUMNS, "chains", "chain_tvls"
    )


def _prepare_category_tvl(raw: DataFrame) -> DataFrame:
    return clean(raw).select("id", SNAPSHOT_TIME, "category", "native_tvl")


def _update_snapshot_tables(load: Load, protocols: DataFrame) -> None:
    if not load.warehouse.is_empty(tables.CLEAN_PROTOCOLS):
        raise ValueError(
            "The ranks in this warehouse leave out quarantined rows; name another."
        )
    stage_ranks(load, protocols)


def _update_rank_shifts(load: Load, protocols: DataFrame) -> None:
    """Rerank each (snapshot, category) group with new rows and update the dependent later rows.

    Only days on which a row's rank or predecessor changes are rewritten.
    """
    warehouse = load.warehouse
    join_keys = ["id", SNAPSHOT_TIME]
    new_df = load.hold(
        warehouse.unseen(RANK_SHIFTS, protocols.filter(isnotnull("category")))
    )
    new_days = RANK_SHIFTS.days_of(new_df)
    if not new_days:
        return
    existing_df = warehouse.read(RANK_SHIFTS, new_days)
    affected_groups_df = new_df.select(SNAPSHOT_TIME, "category").distinct()
    peers_df = existing_df.join(
        affected_groups_df, affected_groups_df.columns, "left_semi"
    )
    ranked_df = rank_protocols(
        union_by_name([new_df, peers_df]), ["category", "native_tvl"], [TVL_IN_CATEGORY]
    )
    changed_df = load.hold(ranked_df.subtract(existing_df.select(ranked_df.columns)))
    updates_df = load.hold(
        _recompute_affected_shifts(warehouse, changed_df, since=new_days[0])
    )

    days = RANK_SHIFTS.days_of(updates_df)
    unchanged_df = warehouse.read(RANK_SHIFTS, days).join(
        updates_df, join_keys, "left_anti"
    )
    load.replace(RANK_SHIFTS, union_by_name([updates_df, unchanged_df]), days)
    candidates_df = union_by_name(
        [updates_df.withColumn("fresh", lit(True)), warehouse.read(LAST_RANKS)]
    )
    load.replace(
        LAST_RANKS,
        latest_per_key(candidates_df, ["id", "category"], [SNAPSHOT_TIME, "fresh"]),
    )


def _recompute_affected_shifts(
    warehouse: Warehouse, changed_df: DataFrame, since: date
) -> DataFrame:
    """Return the new or reranked rows and their immediate successors, with recomputed shifts.

    A protocol's last row before ``since`` may be arbitrarily old, but older days are not scanned.
    That row is either its latest overall (in ``LAST_RANKS``), or the predecessor recorded in its
    first row on or after ``since``.
    """
    rank_column = TVL_IN_CATEGORY.name
    is_recent = col(SNAPSHOT_TIME) >= start_of_day(since)
    days = [day for day in warehouse.stored_days(RANK_SHIFTS) if day >= since]
    recent_df = warehouse.read(RANK_SHIFTS, days).join(
        changed_df, ["id", "category"], "left_semi"
    )
    predecessors_df = recent_df.select(
        "id", "previous_time", "category", "previous_rank"
    )
    earlier_df = warehouse.read(LAST_RANKS).union(predecessors_df).filter(~is_recent)
    predecessor = struct("previous_time", "previous_rank")
    unchanged_df = recent_df.join(
        changed_df, ["id", SNAPSHOT_TIME], "left_anti"
    ).withColumn("stored_pointer", predecessor)
    return (
        union_by_name([changed_df, unchanged_df, earlier_df])
        .withColumn("previous_time", lag_in_segment(SNAPSHOT_TIME, "category"))
        .withColumn("previous_rank", lag_in_segment(rank_column, "category"))
        .withColumn("shift", col("previous_rank") - col(rank_column))
        .filter(is_recent & ~predecessor.eqNullSafe(col("stored_pointer")))
        .drop("stored_pointer")
    )


def detect_exodus_alerts(readings_df: DataFrame) -> DataFrame:
    """Return the first reading of each consecutive run at or below the exodus threshold."""
    protocol_window = Window.partitionBy("id").orderBy("micros")
    lookback_window = protocol_window.rangeBetween(
        -PEAK_LOOKBACK_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND, -1
    )
    peak = col("peak_tvl")
    return (
        readings_df.withColumn("micros", unix_micros(SNAPSHOT_TIME))
        .withColumn("peak_tvl", F.max("tvl").over(lookback_window))
        .withColumn(
            "low",
            peak.isNotNull()
            & (peak > 0)
            & (col("tvl") <= peak * EXODUS_THRESHOLD_RATIO),
        )
        .withColumn("was_low", lag("low", default=False).over(protocol_window))
        .filter(col("low") & ~col("was_low"))
        .select(*readings_df.columns, peak)
    )


def _update_alerts(load: Load, protocols: DataFrame) -> None:
    readings_df = protocols.withColumnRenamed("native_tvl", "tvl").filter(
        isnotnull("tvl")
    )
    appended = load.append_new(TVL_READINGS, readings_df.distinct())
    if not appended.rows:
        return
    # An alert depends on its own lookback window and on that of the previous reading.
    dependency_days = 2 * PEAK_LOOKBACK_DAYS
    affected_days = expand_dates(appended.days, after=dependency_days)
    alerts_df = detect_exodus_alerts(
        load.read(TVL_READINGS, expand_dates(affected_days, before=dependency_days))
    )
    load.replace(
        EXODUS_ALERTS,
        alerts_df.filter(utc_day(SNAPSHOT_TIME).isin(affected_days)),
        affected_days,
    )


_FEEDS = (PROTOCOL_SNAPSHOTS,)
SNAPSHOT_TABLES_JOB = StreamJob(
    "snapshot_tables", _FEEDS, _update_snapshot_tables, _prepare_snapshot_rows
)
RANK_SHIFT_JOB = StreamJob(
    "rank_shift", _FEEDS, _update_rank_shifts, _prepare_category_tvl
)
CAPITAL_EXODUS_JOB = StreamJob(
    "capital_exodus", _FEEDS, _update_alerts, _prepare_category_tvl
)


def stream_snapshot_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the two rank tables and three segment total tables, and return their TVL metrics."""
    warehouse = SNAPSHOT_TABLES_JOB.catch_up(spark, data_dir, warehouse_dir)
    ranks_df = warehouse.read(tables.PROTOCOL_RANKS)
    for table, segment in HOME_SEGMENT_TOTALS.items():
        tvl = col("native_tvl").alias(f"{segment}_tvl")
        totals_df = warehouse.read(table).select(SNAPSHOT_TIME, segment, tvl)
        ranks_df = ranks_df.join(totals_df, [SNAPSHOT_TIME, segment], "left")
    return ranks_df.select(
        col("source_id").alias("id"),
        *(SNAPSHOT_TIME, "category", "native_chain", "native_tvl"),
        *("rank_tvl_cat", "rank_tvl_native_chain", "category_tvl", "native_chain_tvl"),
    )


def stream_rank_shift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each protocol's category TVL rank and shift, correcting for late-arriving rows."""
    warehouse = RANK_SHIFT_JOB.catch_up(spark, data_dir, warehouse_dir)
    return warehouse.read(RANK_SHIFTS).select(RANK_SHIFTS.column_names)


def stream_capital_exodus(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Alert once when a protocol's TVL drops to at most half of its trailing 7-day peak.

    Late-arriving rows may add or retract alerts.
    """
    return CAPITAL_EXODUS_JOB.catch_up(spark, data_dir, warehouse_dir).read(
        EXODUS_ALERTS
    )
