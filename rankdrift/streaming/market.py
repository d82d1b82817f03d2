"""Streaming jobs on the polled market feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    min_by,
    struct,
    unix_micros,
)

from rankdrift.functions.numbers import safe_divide
from rankdrift.functions.times import (
    MICROS_PER_SECOND,
    expand_dates,
    time_bucket,
    utc_day,
    utc_hour,
)
from rankdrift.jobs import tables
from rankdrift.jobs.document_loads import stage_defi_feed, stage_global_feed
from rankdrift.operators.reshape import union_by_name
from rankdrift.plans.market import defi_figure, total_market_cap_usd, updated_at
from rankdrift.runtime import run_in_parallel
from rankdrift.sinks.table import Table
from rankdrift.sinks.warehouse import Load
from rankdrift.sources.documents import (
    DEFI_PAYLOADS,
    GLOBAL_PAYLOADS,
    DocumentFeed,
    filter_accepted,
)
from rankdrift.streaming.runner import POLL_INTERVAL_SECONDS, StreamJob, filter_by_feed

# A single missed poll does not count as an outage.
OUTAGE_THRESHOLD_SECONDS = 2 * POLL_INTERVAL_SECONDS

MARKET_OBSERVATIONS = Table(
    "market_observations",
    "updated_at TIMESTAMP, usd DOUBLE",
    delivery=("updated_at", "usd"),
    timed_by="updated_at",
    split_by="month",
)
HOURLY_MARKET = Table(
    "hourly_market",
    """hour_start TIMESTAMP, observations BIGINT, open_usd DOUBLE, close_usd DOUBLE,
    low_usd DOUBLE, high_usd DOUBLE""",
    timed_by="hour_start",
    split_by="month",
)

_POLL_SCHEMA = "poll_id BIGINT, fetched_at TIMESTAMP"
_POLL_TABLE_OPTIONS = {
    "delivery": ("poll_id",),
    "timed_by": "fetched_at",
    "split_by": "month",
}
_GLOBAL_METRICS_SCHEMA = "total_market_cap_usd DOUBLE"
_DEFI_METRICS_SCHEMA = "defi_market_cap DOUBLE, reported_dominance DOUBLE"

ACCEPTED_POLLS = Table("accepted_polls", _POLL_SCHEMA, **_POLL_TABLE_OPTIONS)
POLL_SLOTS = Table(
    "poll_slots",
    "first_poll TIMESTAMP, last_poll TIMESTAMP, polls BIGINT",
    timed_by="first_poll",
    split_by="month",
)
GLOBAL_POLLS = Table(
    "global_polls", f"{_POLL_SCHEMA}, {_GLOBAL_METRICS_SCHEMA}", **_POLL_TABLE_OPTIONS
)
DEFI_POLLS = Table(
    "defi_polls", f"{_POLL_SCHEMA}, {_DEFI_METRICS_SCHEMA}", **_POLL_TABLE_OPTIONS
)
POLL_PAIRS = Table(
    "poll_pairs",
    f"{_POLL_SCHEMA}, {_GLOBAL_METRICS_SCHEMA}, {_DEFI_METRICS_SCHEMA}, computed_dominance DOUBLE",
    **_POLL_TABLE_OPTIONS,
)


def _parse_accepted_documents(feed: DocumentFeed, batch: DataFrame) -> DataFrame:
    return filter_accepted(feed.parse(filter_by_feed(feed, batch)))


def _seconds_between(start: Column | str, end: str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def _append_histories(load: Load, batch: DataFrame) -> None:
    run_in_parallel(
        batch.sparkSession,
        lambda: stage_global_feed(load, filter_by_feed(GLOBAL_PAYLOADS, batch)),
        lambda: stage_defi_feed(load, filter_by_feed(DEFI_PAYLOADS, batch)),
    )


def _update_hourly_market(load: Load, batch: DataFrame) -> None:
    observations_df = _parse_accepted_documents(GLOBAL_PAYLOADS, batch).select(
        updated_at(), total_market_cap_usd()
    )
    appended = load.append_new(
        MARKET_OBSERVATIONS,
        observations_df.toDF("updated_at", "usd").dropna().distinct(),
    )
    if not appended.rows:
        return
    sort_key = struct("updated_at", "usd")
    by_hour = load.read(MARKET_OBSERVATIONS, appended.days).groupBy(
        utc_hour("updated_at").alias("hour_start")
    )
    hourly_df = by_hour.agg(
        count("*").alias("observations"),
        F.min(sort_key)["usd"].alias("open_usd"),
        F.max(sort_key)["usd"].alias("close_usd"),
        F.min("usd").alias("low_usd"),
        F.max("usd").alias("high_usd"),
    )
    load.replace(HOURLY_MARKET, hourly_df, appended.days)


def _update_poll_slots(load: Load, batch: DataFrame) -> None:
    """Aggregate polls into time slots too short to contain an outage.

    This bounds the row count regardless of how many collectors run.
    """
    appended = load.append_new(
        ACCEPTED_POLLS, _parse_accepted_documents(GLOBAL_PAYLOADS, batch)
    )
    if not appended.rows:
        return
    slots_df = (
        load.read(ACCEPTED_POLLS, appended.days)
        .groupBy(
            utc_day("fetched_at"), time_bucket("fetched_at", OUTAGE_THRESHOLD_SECONDS)
        )
        .agg(
            F.min("fetched_at").alias("first_poll"),
            F.max("fetched_at").alias("last_poll"),
            count("*").alias("polls"),
        )
    )
    load.replace(POLL_SLOTS, slots_df, appended.days)


def _join_polls(load: Load, batch: DataFrame) -> None:
    global_df = _parse_accepted_documents(GLOBAL_PAYLOADS, batch).select(
        "*", total_market_cap_usd()
    )
    defi_df = _parse_accepted_documents(DEFI_PAYLOADS, batch).select(
        "*",
        defi_figure("defi_market_cap"),
        defi_figure("defi_dominance").alias("reported_dominance"),
    )
    appended_global, appended_defi = run_in_parallel(
        batch.sparkSession,
        lambda: load.append_new(GLOBAL_POLLS, global_df),
        lambda: load.append_new(DEFI_POLLS, defi_df),
    )
    # Include adjacent days because a poll's two documents may fall on either side of midnight.
    days = expand_dates([*appended_global.days, *appended_defi.days], before=1, after=1)
    pairs_df = (
        load.read(GLOBAL_POLLS, days)
        .join(
            load.read(DEFI_POLLS, days).withColumnRenamed("fetched_at", "defi_at"),
            "poll_id",
        )
        .filter(
            F.abs(_seconds_between("fetched_at", "defi_at")) <= POLL_INTERVAL_SECONDS
        )
    )
    dominance = safe_divide(100 * col("defi_market_cap"), "total_market_cap_usd")
    load.append_new(POLL_PAIRS, pairs_df.withColumn("computed_dominance", dominance))


_BOTH_FEEDS = (GLOBAL_PAYLOADS, DEFI_PAYLOADS)
MARKET_HISTORY_JOB = StreamJob("market_history", _BOTH_FEEDS, _append_histories)
HOURLY_MARKET_JOB = StreamJob(
    "hourly_market", (GLOBAL_PAYLOADS,), _update_hourly_market
)
FEED_COVERAGE_JOB = StreamJob("feed_coverage", (GLOBAL_PAYLOADS,), _update_poll_slots)
POLL_PAIRS_JOB = StreamJob("poll_pairs", _BOTH_FEEDS, _join_polls)


def stream_market_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new documents to the three market history tables and return their key metrics."""
    warehouse = MARKET_HISTORY_JOB.catch_up(spark, data_dir, warehouse_dir)
    metrics = [
        (tables.MARKET_CAP_SHARE, col("coin"), "market_cap_percentage"),
        (tables.MARKET_TOTALS, lit("usd"), "total_market_cap_usd"),
        (tables.DEFI_SHARE, lit("defi_dominance"), "defi_dominance"),
    ]
    return union_by_name(
        warehouse.read(table).select(
            lit(table.name).alias("history"),
            "poll_id",
            measure.alias("measure"),
            "ingestion_timestamp",
            col(value_column).alias("value"),
        )
        for table, measure, value_column in metrics
    )


def stream_hourly_market(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate deduplicated total market cap updates by hour of the provider's timestamp."""
    return HOURLY_MARKET_JOB.catch_up(spark, data_dir, warehouse_dir).read(
        HOURLY_MARKET
    )


def stream_feed_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize successful polls, returning each session and the length of the preceding outage."""
    slots_df = FEED_COVERAGE_JOB.catch_up(spark, data_dir, warehouse_dir).read(
        POLL_SLOTS
    )
    # The unpartitioned window holds at most 57 slots per calendar day.
    window = Window.orderBy("first_poll")
    return (
        slots_df.withColumn(
            "gap", _seconds_between(lag("last_poll").over(window), "first_poll")
        )
        .withColumn(
            "stretch", count_if(col("gap") > OUTAGE_THRESHOLD_SECONDS).over(window)
        )
        .groupBy("stretch")
        .agg(
            F.min("first_poll").alias("first_poll"),
            F.max("last_poll").alias("last_poll"),
            F.sum("polls").alias("polls"),
            floor(min_by("gap", "first_poll")).alias("gap_seconds"),
        )
        .drop("stretch")
    )


def stream_poll_pairs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each poll's global and DeFi documents to compare reported and computed dominance."""
    return POLL_PAIRS_JOB.catch_up(spark, data_dir, warehouse_dir).read(POLL_PAIRS)
