"""Long-running service for the streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.streaming import market, protocols
from rankdrift.streaming.runner import POLL_INTERVAL_SECONDS

STREAM_JOBS = {
    job.name: job
    for job in (
        market.MARKET_HISTORY_JOB,
        market.HOURLY_MARKET_JOB,
        market.FEED_COVERAGE_JOB,
        market.POLL_PAIRS_JOB,
        protocols.SNAPSHOT_TABLES_JOB,
        protocols.RANK_SHIFT_JOB,
        protocols.CAPITAL_EXODUS_JOB,
    )
}


def follow_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    jobs: Sequence[str] = tuple(STREAM_JOBS),
    every_seconds: int = POLL_INTERVAL_SECONDS,
) -> None:
    """Run streaming jobs concurrently until one of them fails or is stopped."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    selected_jobs = [STREAM_JOBS[name] for name in jobs]
    spark.streams.resetTerminated()
    queries = []
    try:
        queries.extend(
            job.start(warehouse, data_dir, every_seconds) for job in selected_jobs
        )
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
