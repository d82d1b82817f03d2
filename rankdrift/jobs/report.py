"""Load metrics for a run, computed from the stored tables and the rows the run changed."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from rankdrift.jobs import tables
from rankdrift.operators.reshape import explode_variants, union_by_name
from rankdrift.plans.protocols import SNAPSHOT_TIME
from rankdrift.sinks.table import Table

# Tables in which a new protocol causes its entire snapshot to be overwritten.
SNAPSHOT_OVERWRITE_TABLES = (
    tables.PROTOCOL_RANKS,
    tables.PROTOCOL_CHAIN_RANKS,
    tables.NATIVE_CHAIN_AGG,
    tables.CATEGORY_AGG,
    tables.CHAIN_SPECIFIC_AGG,
)

TableFrames = Mapping[Table, DataFrame]


def build_load_report(
    after: TableFrames,
    new_tables: Collection[Table],
    inserted: TableFrames,
    deleted: TableFrames,
) -> DataFrame:
    """Return ``rows_written``, ``total_rows``, ``n_columns`` and ``rank_sum`` per ``table_name``.

    Rows are grouped by snapshot for ranks and totals, by payload for the TVL series, and otherwise
    by table. A rewritten group counts in full; any other counts by its net row change. That change
    is the full row count for ``new_tables`` and ``inserted`` minus ``deleted`` for the rest, so
    unchanged history is scanned only once, through the post-load tables in ``after``.
    """
    tagged = [
        *(
            _tag_report_rows(t, df, stored=True, growth=int(t in new_tables))
            for t, df in after.items()
        ),
        *(
            _tag_report_rows(t, df, stored=False, growth=1)
            for t, df in inserted.items()
        ),
        *(
            _tag_report_rows(t, df, stored=False, growth=-1)
            for t, df in deleted.items()
        ),
    ]
    sums = (F.sum(name).alias(name) for name in ("after", "growth", "ranks"))
    grouped = union_by_name(tagged).groupBy("table_name", "snapshot", "payload")
    growth = col("growth")
    has_new_rows = bool_or(growth > 0).over(Window.partitionBy("snapshot", "payload"))
    is_whole_table = isnull("snapshot") & isnull("payload")
    rows_written = when(is_whole_table, growth).when(has_new_rows, col("after"))
    metrics = grouped.agg(*sums).withColumn("written", rows_written)
    table_metadata = explode_variants(
        {"table_name": lit(table.name), "columns": lit(len(table.column_names))}
        for table in after
    )
    return (
        union_by_name([metrics, metrics.sparkSession.range(1).select(table_metadata)])
        .groupBy("table_name")
        .agg(
            F.sum("written").alias("rows_written"),
            F.sum("after").alias("total_rows"),
            F.sum("columns").alias("n_columns"),
            F.sum("ranks").alias("rank_sum"),
        )
        .fillna(0)
    )


def _tag_report_rows(
    table: Table, df: DataFrame, *, stored: bool, growth: int
) -> DataFrame:
    ranks = (
        coalesce(name, lit(0)) for name in table.column_names if name.startswith("rank")
    )
    return df.select(
        lit(table.name).alias("table_name"),
        (col(SNAPSHOT_TIME) if table in SNAPSHOT_OVERWRITE_TABLES else lit(None)).alias(
            "snapshot"
        ),
        (col("payload_id") if table is tables.TOTAL_TVL else lit(None)).alias(
            "payload"
        ),
        sum(ranks if stored else (), lit(0)).alias("ranks"),
        lit(int(stored)).alias("after"),
        lit(growth).alias("growth"),
    )
