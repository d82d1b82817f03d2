"""Correlation reports on category and leading-coin returns, for diversification analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from rankdrift.functions.times import utc_day
from rankdrift.operators import series
from rankdrift.plans import charts
from rankdrift.plans.prices import get_screened_coins
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.plans.screens import CATEGORY_LEADERS, Screen
from rankdrift.plans.segments import category_agg, compute_segment_totals
from rankdrift.runtime import checkpoint, resolve_output_dir
from rankdrift.sinks.exports import read_csv, write_csv, write_panel

# CSV headers for the category totals exchanged with dashboards.
TOTALS_HEADERS = {
    SNAPSHOT_TIME: "Ingestion Time",
    "category": "Category",
    "mcap": "Mcap",
    "native_tvl": "Native Tvl",
}

_CATEGORY_PAIR = ("category_a", "category_b")


def get_daily_mcaps(totals: DataFrame) -> DataFrame:
    """Return each category's ``mcap`` from the last snapshot containing it on each UTC day."""
    grouped = totals.groupBy("category", utc_day(SNAPSHOT_TIME).alias("day"))
    return checkpoint(grouped.agg(max_by("mcap", SNAPSHOT_TIME).alias("mcap")))


def correlate_categories(totals: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """Correlate daily category mcap returns over days complete for all included categories."""
    mcaps = get_daily_mcaps(totals)
    is_included = ~col("category").isin(*excluded)
    panel = series.forward_fill(mcaps, "category", "mcap").filter(is_included)
    returns = series.with_panel_returns(panel, "category", "mcap").filter("complete")
    categories = mcaps.filter(is_included).select("category").distinct()
    return series.correlation_matrix(checkpoint(returns), categories, _CATEGORY_PAIR)


def _read_daily_mcaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_mcaps(
        compute_segment_totals(read_protocols(spark, data_dir), "category", "mcap")
    )


def category_mcap_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per day with parallel arrays of category names and market caps.

    Also exports a wide-format CSV with one column per category. Gaps are not filled.
    """
    mcaps = _read_daily_mcaps(spark, data_dir)
    export_dir = resolve_output_dir(spark, output_dir, "category-panel")
    write_panel(mcaps, "day", "category", "mcap", export_dir)
    # Array size is bounded by the number of categories, regardless of the number of protocols.
    categories = mcaps.agg(sort_array(collect_set("category"))).scalar()
    daily_maps = mcaps.groupBy("day").agg(
        map_from_entries(collect_list(struct("category", "mcap"))).alias("present")
    )
    ordered_mcaps = transform(
        "categories", lambda name: try_element_at("present", name)
    )
    return daily_maps.withColumn("categories", categories).select(
        "day", "categories", ordered_mcaps.alias("mcaps")
    )


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward-filled daily mcaps and returns per category, flagging days complete for all."""
    panel = series.forward_fill(_read_daily_mcaps(spark, data_dir), "category", "mcap")
    return series.with_panel_returns(panel, "category", "mcap").select(
        "category", "day", "mcap", "filled", "daily_return", "complete"
    )


def category_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded: Sequence[str] = ("Reserve Currencies",),
) -> DataFrame:
    """Compute the correlation of daily mcap returns for every pair of categories.

    The totals are exported as CSV and then read back, so the analysis is reproducible from the
    published file alone.
    """
    export_dir = f"{resolve_output_dir(spark, output_dir, 'category-correlation')}/category_totals"
    totals = (
        category_agg(spark, data_dir)
        .select(*TOTALS_HEADERS)
        .toDF(*TOTALS_HEADERS.values())
    )
    write_csv(totals, export_dir)
    exported_totals = read_csv(spark, export_dir, totals.schema).toDF(*TOTALS_HEADERS)
    return correlate_categories(exported_totals, excluded)


def rolling_category_correlation(
    spark: SparkSession, data_dir: str, days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compute pairwise category correlations over a rolling window. Gaps are not filled."""
    returns = series.with_calendar_returns(
        _read_daily_mcaps(spark, data_dir), "category", "mcap"
    )
    return series.rolling_correlation(
        returns, "category", _CATEGORY_PAIR, days, min_days
    )


def leader_coin_correlation(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = CATEGORY_LEADERS,
    first_day: date = charts.STUDY_START,
    last_day: date = charts.STUDY_END,
) -> DataFrame:
    """Compute pairwise correlations of daily price returns for screened coins and benchmarks."""
    coins = get_screened_coins(read_protocols(spark, data_dir), screen)
    price_charts = charts.read_charts_of(spark, data_dir, coins)
    returns = checkpoint(
        charts.compute_daily_returns(price_charts, (first_day, last_day))
    )
    return series.correlation_matrix(returns, coins, ("coin_a", "coin_b"))
