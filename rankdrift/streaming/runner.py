"""Micro-batch runner for streaming jobs.

Rows in these feeds can arrive arbitrarily late, so no watermark could evict streaming state and it
would grow unbounded. The jobs keep their state in warehouse tables instead, and a micro-batch reads
and rewrites only the affected days. Each micro-batch is one atomic load that skips already loaded
deliveries, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rankdrift.operators.reshape import union_by_name
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sinks.warehouse import Load
from rankdrift.sources.feeds import Feed

# How often the collectors poll the market feeds.
POLL_INTERVAL_SECONDS = 780
# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 256 * 2**30
# Compact a day once more than this many micro-batches have appended to it, so that a table's file
# count and batch metadata grow with the number of days rather than the number of polls.
BATCHES_PER_DAY = 12


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over the union of ``feeds``, with each row's source in the ``feed`` column.

    ``prepare`` is a stateless transformation applied to the stream itself, so it prunes the scan.
    ``apply`` adds one micro-batch of prepared rows to a load.
    """

    name: str
    feeds: tuple[Feed, ...]
    apply: Callable[[Load, DataFrame], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self,
        warehouse: ParquetWarehouse,
        data_dir: str,
        every_seconds: int | None = POLL_INTERVAL_SECONDS,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the query from its checkpoint. With ``every_seconds=None``, stop once caught up."""
        spark = warehouse.spark
        stream_df = union_by_name(
            feed.read_stream(spark, data_dir, batch_bytes).withColumn(
                "feed", lit(feed.name)
            )
            for feed in self.feeds
        )

        def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with warehouse.load() as load:
                self.apply(load, batch_df)
            for change in load.changes:
                warehouse.compact(change.table, BATCHES_PER_DAY)

        writer = self.prepare(stream_df).writeStream.foreachBatch(load_batch)
        writer = writer.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{self.name}"
        )
        if every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every_seconds} seconds").start()

    def catch_up(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> ParquetWarehouse:
        """Process everything that has arrived since the last run, then stop."""
        warehouse = ParquetWarehouse(spark, warehouse_dir)
        self.start(warehouse, data_dir, every_seconds=None).awaitTermination()
        return warehouse


def filter_by_feed(feed: Feed, batch_df: DataFrame) -> DataFrame:
    """Return the rows of a micro-batch that came from ``feed``."""
    return batch_df.filter(col("feed") == feed.name)
