"""Atomic loads across multiple tables.

Each write in a run is staged as a separate *batch*, which is invisible to readers until the whole
run is committed. A run that fails or loses executors therefore leaves every table unchanged
and can safely be retried::

    with warehouse.load() as load:
        load.append_new(history, df)
        load.replace(totals, new_totals, days)
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, concat_ws, count, lit

from rankdrift.operators.copies import except_all_by_key
from rankdrift.operators.reshape import union_by_name
from rankdrift.sinks.table import Table

log = logging.getLogger(__name__)

# UTC partition dates, or None for the whole table.
Days = Sequence[date] | None


@dataclass(frozen=True)
class Batch:
    """Metadata for a single write: its ID, row count and partition dates."""

    id: str
    rows: int
    days: Sequence[date]

    @classmethod
    def of(cls, batch_id: str, observation: Observation) -> "Batch":
        """Create a batch from the metrics collected by :func:`observe_write_metrics`."""
        metrics = observation.get
        days = sorted(map(date.fromisoformat, metrics["days"].split()))
        return cls(batch_id, metrics["rows"], days)


def observe_write_metrics(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and distinct ``day`` values on write."""
    observation = Observation()
    days = concat_ws(" ", collect_set("day").cast("array<string>"))
    return (
        df.observe(observation, count("*").alias("rows"), days.alias("days")),
        observation,
    )


@dataclass(frozen=True)
class Change:
    """A batch to add to a table, overwriting the existing rows for the days in ``replaces``."""

    table: Table
    batch: Batch
    replaces: Days


class Warehouse(ABC):
    """A set of tables, each supporting concurrent readers but only one load at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: Table, days: Days = None) -> DataFrame:
        """Read committed rows, or an empty DataFrame with the table's schema if never loaded."""

    @abstractmethod
    def is_empty(self, table: Table) -> bool:
        """Return whether the table is known to be empty, without scanning it."""

    @abstractmethod
    def stored_days(self, table: Table) -> list[date]:
        """Return the sorted dates for which a time-partitioned table has rows."""

    @abstractmethod
    def write_batch(self, table: Table, df: DataFrame) -> Batch:
        """Stage rows as an uncommitted batch."""

    @abstractmethod
    def read_batch(self, table: Table, batch: Batch) -> DataFrame:
        """Read a batch, whether or not it has been committed."""

    @abstractmethod
    def publish(self, changes: Sequence[Change]) -> None:
        """Commit a run, making all of its changes visible atomically."""

    @contextmanager
    def load(self) -> Iterator["Load"]:
        """Start a load that is committed if the block exits without an error."""
        load = Load(self)
        try:
            yield load
        finally:
            for cached_df in reversed(load.held):
                cached_df.unpersist()
        if load.changes:
            self.publish(load.changes)
        for change in load.changes:
            log.info("Wrote %d rows to %s.", change.batch.rows, change.table.name)

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Return rows with new delivery keys, plus additional duplicates if the table keeps them.

        Only the partition dates present in ``df`` are scanned.
        """
        if self.is_empty(table):
            return df
        existing_df = self.read(table, table.days_of(df) if table.timed_by else None)
        if table.keeps_repeats:
            return except_all_by_key(df, existing_df, table.delivery)
        return df.join(
            existing_df.select(*table.delivery), list(table.delivery), "left_anti"
        )

    def days_with_unseen(self, table: Table, df: DataFrame) -> Days:
        """Return the dates for which ``df`` has new rows, or None if the table is empty."""
        return None if self.is_empty(table) else table.days_of(self.unseen(table, df))

    def sizes(self, tables: Iterable[Table]) -> DataFrame:
        """Return ``table_name``, ``total_rows`` counted in storage and ``n_columns`` per table."""
        return union_by_name(
            self.read(table).agg(
                lit(table.name).alias("table_name"),
                count("*").alias("total_rows"),
                lit(len(table.column_names)).cast("bigint").alias("n_columns"),
            )
            for table in tables
        )

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)


class Load:
    """The staged writes of one run. Different tables may be written from different threads."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.changes: list[Change] = []
        self.held: list[DataFrame] = []

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the run ends. Lost partitions are recomputed."""
        self.held.append(df.persist())
        return df

    def read(self, table: Table, days: Sequence[date]) -> DataFrame:
        """Read a table's committed rows for ``days``, plus all rows this run has staged for it."""
        staged_batches = [
            change.batch for change in self.changes if change.table == table
        ]
        staged_dfs = (
            self.warehouse.read_batch(table, batch) for batch in staged_batches
        )
        return union_by_name([*staged_dfs, self.warehouse.read(table, days)])

    def append(self, table: Table, df: DataFrame) -> Batch:
        """Append rows without checking for duplicates."""
        return self.replace(table, df, days=())

    def append_new(self, table: Table, df: DataFrame) -> Batch:
        """Append only rows with new delivery keys, so that replays are idempotent."""
        return self.append(table, self.warehouse.unseen(table, df))

    def replace(self, table: Table, df: DataFrame, days: Days = None) -> Batch:
        """Overwrite the given ``days`` with ``df``, or the whole table if ``days`` is None."""
        batch = self.warehouse.write_batch(table, table.conform(df))
        if batch.rows or days is None or days:
            self.changes.append(Change(table, batch, days))
        return batch

    def recompute(
        self,
        table: Table,
        df: DataFrame,
        days: Days,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Batch:
        """Recompute the given days of a table with interdependent rows, such as rankings.

        ``transform`` receives the union of incoming and existing rows for those days, which may
        contain duplicates, and must return the complete output for those days.
        """
        incoming_df = df if days is None else df.filter(table.is_on(days))
        return self.replace(
            table,
            transform(union_by_name([incoming_df, self.warehouse.read(table, days)])),
            days,
        )
