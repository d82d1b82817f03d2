"""Jobs that export tables to files. Each builds its result by reading those files back."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    map_keys,
    schema_of_variant,
    try_variant_get,
    when,
)

from rankdrift.functions.numbers import (
    DECIMAL_PATTERN,
    finite,
    parse_number,
    safe_divide,
    total,
)
from rankdrift.functions.times import start_of_day
from rankdrift.jobs import tables
from rankdrift.jobs.document_loads import MARKET_HISTORIES
from rankdrift.operators.joins import join_summary
from rankdrift.operators.latest import filter_to_latest_time
from rankdrift.operators.reshape import union_by_name
from rankdrift.plans.histories import FETCH_ORDER, read_histories
from rankdrift.plans.listings import (
    METRIC_COLUMNS,
    get_top_coins_by_market_cap,
    read_listings,
)
from rankdrift.plans.market import defi_rows, share_rows, totals_rows
from rankdrift.plans.protocols import (
    SNAPSHOT_TIME,
    read_protocols,
    deduplicate_protocols,
)
from rankdrift.runtime import checkpoint, run_in_parallel, resolve_output_dir
from rankdrift.sinks.exports import CsvHistory, export, read_csv, write_csv
from rankdrift.sinks.table import Table
from rankdrift.sources.documents import (
    DEFI_PAYLOADS,
    GLOBAL_PAYLOADS,
    OVERVIEW_PAYLOADS,
)
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS, SECTOR_PROJECTS, TVL_HISTORIES
from rankdrift.sources.lake import land_snapshots, read_lake

# Listing categories for all DeFi coins and for DeFi index coins.
DEFI_LISTINGS = ("decentralized-finance-defi", "defi-index")


def protocol_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current protocols with their TVL history as two parallel arrays.

    Protocols without a history are included. Fetch errors are written to ``failed_fetches``.
    """
    export_dir = resolve_output_dir(spark, output_dir, "protocol-histories")
    fetches = TVL_HISTORIES.read(spark, data_dir)
    latest_snapshot = filter_to_latest_time(
        read_protocols(spark, data_dir), SNAPSHOT_TIME
    )
    tvl = col("native_tvl").alias("tvl")
    protocols = latest_snapshot.select("id", "name", "slug", tvl, "mcap").distinct()
    export_df = protocols.join(read_histories(spark, data_dir), "slug", "left").select(
        *protocols.columns,
        col("history.date").alias("date_history"),
        F.transform("history.total_liquidity_usd", finite).alias("tvl_history"),
    )
    failures = (
        fetches.filter(isnull("tvl")).select("slug", *FETCH_ORDER, "message").distinct()
    )
    exported, _ = run_in_parallel(
        spark,
        lambda: export(export_df, export_dir),
        lambda: write_csv(failures, f"{export_dir}/failed_fetches"),
    )
    return exported


def ratio_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the protocols as CSV and flag exported rows where mcap / TVL divides by zero."""
    export_dir = f"{resolve_output_dir(spark, output_dir, 'protocols')}/csv"
    protocols = read_protocols(spark, data_dir).withColumnRenamed("native_tvl", "tvl")
    export_df = deduplicate_protocols(protocols, "name", "tvl", "mcap")
    write_csv(export_df, export_dir)
    audited = read_csv(spark, export_dir, export_df.schema).withColumns(
        {"mcap_to_tvl": safe_divide("mcap", "tvl"), "failed": col("tvl").eqNullSafe(0)}
    )
    failures = audited.groupBy(SNAPSHOT_TIME).agg(
        count_if("failed").alias("snapshot_failures")
    )
    return join_summary(audited, failures, [SNAPSHOT_TIME]).select(
        *audited.columns, "snapshot_failures"
    )


def coin_listing_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = DEFI_LISTINGS,
    count: int = 100,
) -> DataFrame:
    """Export each listing's top coins by market cap, with one directory per given category."""
    export_dir = resolve_output_dir(spark, output_dir, "coin-listings")
    listings = read_listings(spark, data_dir)

    def export_category(category: str) -> DataFrame:
        category_df = listings.filter(col("category_id") == category)
        coins = get_top_coins_by_market_cap(
            category_df, count, "symbol", "name", *METRIC_COLUMNS
        )
        return export(coins, f"{export_dir}/{quote(category, safe='')}")

    return union_by_name(
        run_in_parallel(spark, *(partial(export_category, name) for name in categories))
    )


def project_sectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the second provider's project names and sectors without cleaning them."""
    sector = col("category").alias("sector")
    projects = SECTOR_PROJECTS.read(spark, data_dir).select("name", sector)
    return export(projects, resolve_output_dir(spark, output_dir, "project-sectors"))


def market_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten and export the market overviews, with one row per payload, sector and measure.

    Numbers, quoted or not, populate ``number_value`` and other strings populate ``text_value``.
    Both are null for any other type.
    """
    measures = (
        OVERVIEW_PAYLOADS.read_accepted(spark, data_dir)
        .select("*", explode("content").alias("sector", "measures"))
        .select("*", explode("measures").alias("measure", "value"))
        .withColumn("text", try_variant_get("value", "$", "string"))
    )
    is_text = (schema_of_variant("value") == "STRING") & ~col("text").rlike(
        DECIMAL_PATTERN
    )
    export_df = measures.select(
        "payload_id",
        "sector",
        "measure",
        "fetched_at",
        parse_number("text").alias("number_value"),
        when(is_text, col("text")).alias("text_value"),
    )
    return export(export_df, resolve_output_dir(spark, output_dir, "market-overview"))


def market_csv_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] = (date(2022, 3, 1),),
) -> DataFrame:
    """Append the polled payloads to the three CSV market histories in batches.

    Each date in ``batch_starts`` begins a new batch, based on fetch time. Returns each history's
    row count before and after each batch and its control total, computed from the written files.
    """
    export_dir = resolve_output_dir(spark, output_dir, "market-histories")
    start_flags = (
        (col("fetched_at") >= start_of_day(day)).cast("int") for day in batch_starts
    )
    batch_number = sum(start_flags, lit(1))

    def append_batches(
        table: Table, transform: Callable, documents: DataFrame
    ) -> DataFrame:
        history = CsvHistory(spark, export_dir, table)
        reports = []
        for batch in range(1, len(batch_starts) + 2):
            before = history.read()
            history.append_new(transform(documents.filter(batch_number == batch)))
            reports.append(_compute_growth_stats(table, batch, before, history.read()))
        return union_by_name(reports)

    global_documents, defi_documents = run_in_parallel(
        spark,
        lambda: checkpoint(GLOBAL_PAYLOADS.read_accepted(spark, data_dir)),
        lambda: checkpoint(DEFI_PAYLOADS.read_accepted(spark, data_dir)),
    )
    reports = run_in_parallel(
        spark,
        lambda: append_batches(tables.MARKET_CAP_SHARE, share_rows, global_documents),
        lambda: append_batches(tables.MARKET_TOTALS, totals_rows, global_documents),
        lambda: append_batches(tables.DEFI_SHARE, defi_rows, defi_documents),
    )
    return union_by_name(reports)


def _compute_growth_stats(
    table: Table, batch: int, before: DataFrame, after: DataFrame
) -> DataFrame:
    value = col(MARKET_HISTORIES[table])
    tagged = [
        before.select(lit(1).alias("before")),
        after.select(lit(1).alias("after"), value),
    ]
    return union_by_name(tagged).agg(
        lit(table.name).alias("history"),
        lit(batch).cast("bigint").alias("batch"),
        F.count("before").alias("rows_before"),
        F.count("after").alias("rows_after"),
        F.sum(value).alias("value_sum"),
    )


def scan_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the raw protocol rows in a JSON data lake and return each snapshot's control totals."""
    lake_dir = resolve_output_dir(spark, output_dir, "protocol-lake")
    land_snapshots(PROTOCOL_SNAPSHOTS.read(spark, data_dir), lake_dir)
    sizes = {
        "list_entries": array_size("chains"),
        "map_entries": array_size(map_keys("chain_tvls")),
        "description_chars": length("description"),
    }
    return (
        read_lake(spark, lake_dir)
        .groupBy(SNAPSHOT_TIME)
        .agg(
            F.count("*").alias("records"),
            count_distinct("id").alias("protocols"),
            *(
                coalesce(F.sum(size), lit(0)).alias(name)
                for name, size in sizes.items()
            ),
            total("tvl").alias("tvl_sum"),
        )
    )
