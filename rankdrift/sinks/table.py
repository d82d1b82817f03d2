"""Definition of a stored table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from rankdrift.functions.times import in_date_range, utc_day


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    Attributes:
        columns: Data columns, as DDL.
        bookkeeping: Lineage columns that trace a row to its source, as DDL.
        delivery: Key columns that identify the source of a row, such as a poll. Makes appends
            idempotent: rows whose delivery key is already stored are skipped.
        timed_by: Timestamp column whose UTC date is the partition date, allowing reads and
            overwrites to target specific days. All rows of a delivery must fall on the same day.
        split_by: Partition granularity. Low-volume tables are partitioned by month.
        in_arrival_order: Whether rows come directly from a feed, so that each task covers few days
            and writes need no shuffle.
        keeps_repeats: Whether to retain duplicate deliveries, including late-arriving ones.
    """

    name: str
    columns: str
    bookkeeping: str = ""
    delivery: tuple[str, ...] = ()
    timed_by: str | None = None
    split_by: Literal["day", "month"] = "day"
    in_arrival_order: bool = False
    keeps_repeats: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The full storage schema, with lineage columns first."""
        return StructType.fromDDL(
            ", ".join(filter(None, [self.bookkeeping, self.columns]))
        )

    @cached_property
    def column_names(self) -> list[str]:
        """The data column names, excluding lineage columns."""
        return StructType.fromDDL(self.columns).names

    @property
    def day(self) -> Column:
        """The partition date expression; null if the table has no ``timed_by`` column."""
        return utc_day(self.timed_by) if self.timed_by else lit(None).cast("date")

    def is_on(self, days: Sequence[date]) -> Column:
        """Build a filter for the given partition dates that supports predicate pushdown."""
        return in_date_range(self.timed_by, min(days), max(days)) & self.day.isin(*days)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns by name to match the schema. Raise if any is missing."""
        if missing_cols := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"The rows for {self.name} lack {', '.join(sorted(missing_cols))}."
            )
        return df.to(self.schema)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from any plan."""
        null_df = spark.range(1).select(lit(None).cast(self.schema).alias("row"))
        return null_df.select("row.*").limit(0)

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the sorted partition dates in ``df``. One value per day is safe to collect."""
        return sorted(df.agg(collect_set(self.day)).first()[0])
