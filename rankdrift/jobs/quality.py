"""Stage snapshots and run data quality checks before publishing them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    exists,
    greatest,
    isnull,
    lag,
    lit,
    when,
)

from rankdrift.functions.numbers import finite
from rankdrift.jobs.protocol_loads import is_no_integer
from rankdrift.operators.reshape import union_by_name
from rankdrift.plans.protocols import SNAPSHOT_TIME, tvl_for_chain
from rankdrift.runtime import run_in_parallel
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sinks.table import Table
from rankdrift.sinks.warehouse import Load
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS

# A snapshot below this fraction of the previous one's protocol count is treated as incomplete.
MIN_ROW_COUNT_RATIO = 0.5

STAGED_SNAPSHOTS = Table(
    "staged_snapshots",
    PROTOCOL_SNAPSHOTS.schema,
    delivery=PROTOCOL_SNAPSHOTS.key,
    timed_by=SNAPSHOT_TIME,
    in_arrival_order=True,
    keeps_repeats=True,
)
PUBLISHED_SNAPSHOTS = replace(STAGED_SNAPSHOTS, name="published_snapshots")
QUALITY_FAULTS = Table(
    "quality_faults",
    "id STRING, ingestion_time TIMESTAMP, failed_checks ARRAY<STRING>",
    timed_by=SNAPSHOT_TIME,
    split_by="month",
)
QUALITY_REPORT = Table(
    "quality_report",
    """ingestion_time TIMESTAMP, protocols BIGINT, repeated_rows BIGINT, bad_id BIGINT,
    bad_audits BIGINT, bad_tvl BIGINT, no_segment BIGINT, unpriced_chain BIGINT,
    published BOOLEAN""",
)


def row_failure_conditions() -> dict[str, Column]:
    """Return the quality checks for raw rows. Each condition is true on failure and never null."""

    def is_missing_tvl(chain: Column) -> Column:
        return chain.isNotNull() & tvl_for_chain(chain).isNull()

    return {
        "bad_id": is_no_integer("id"),
        "bad_audits": is_no_integer("audits"),
        "bad_tvl": coalesce(finite("tvl") < 0, lit(True)),
        "no_segment": isnull("category") | isnull("chain"),
        "unpriced_chain": coalesce(exists("chains", is_missing_tvl), lit(False)),
    }


def stage_and_validate(load: Load, raw_df: DataFrame) -> None:
    """Stage new raw rows, record failed checks, and publish the snapshots that are complete enough.

    Late-arriving rows can complete an unpublished snapshot or make the next one look incomplete, so
    the ``published`` flag is recomputed from the report for all snapshots.
    """
    warehouse = load.warehouse
    checks = row_failure_conditions()
    previous_report = warehouse.read(QUALITY_REPORT)
    days = load.append_new(STAGED_SNAPSHOTS, raw_df).days
    if not days:
        return

    staged = load.read(STAGED_SNAPSHOTS, days)
    checked = load.hold(
        staged.withColumns(checks).groupBy("id", SNAPSHOT_TIME, *checks).count()
    )
    failed_checks = array_compact(array(*(when(col(name), name) for name in checks)))
    invalid_df = checked.filter(greatest(*checks)).withColumn(
        "failed_checks", failed_checks
    )
    counts = checked.groupBy(SNAPSHOT_TIME).agg(
        count("*").alias("protocols"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *(count_if(name).alias(name) for name in checks),
    )
    report_batch, _ = run_in_parallel(
        raw_df.sparkSession,
        lambda: load.replace(
            QUALITY_REPORT, _with_published_flag(counts, previous_report)
        ),
        lambda: load.replace(QUALITY_FAULTS, invalid_df, days),
    )

    report = warehouse.read_batch(QUALITY_REPORT, report_batch)
    if days := PUBLISHED_SNAPSHOTS.days_of(report.subtract(previous_report)):
        candidates = load.read(STAGED_SNAPSHOTS, days)
        passed = report.filter("published").select(SNAPSHOT_TIME)
        load.replace(
            PUBLISHED_SNAPSHOTS,
            candidates.join(passed, SNAPSHOT_TIME, "left_semi"),
            days,
        )


def _with_published_flag(counts: DataFrame, previous_report: DataFrame) -> DataFrame:
    snapshots = union_by_name(
        [counts, previous_report.join(counts, SNAPSHOT_TIME, "left_anti")]
    )
    # An unpartitioned window is safe here because there is only one row per run.
    prev_count = lag("protocols", default=0).over(Window.orderBy(SNAPSHOT_TIME))
    return snapshots.withColumn(
        "published", col("protocols") >= prev_count * MIN_ROW_COUNT_RATIO
    )


def staged_quality_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage and validate the protocol feed, and return the stored per-snapshot quality report."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        stage_and_validate(load, PROTOCOL_SNAPSHOTS.read(spark, data_dir))
    return warehouse.read(QUALITY_REPORT)
