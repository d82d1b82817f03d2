"""The coin category catalog and its listings. A listing is one fetch of a category's coins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, try_variant_get

from rankdrift.functions.json_text import parse_json
from rankdrift.functions.numbers import finite, parse_number
from rankdrift.functions.times import parse_instant
from rankdrift.operators.joins import join_summary
from rankdrift.operators.ranking import top_n_per_group
from rankdrift.sources.feeds import COIN_CATEGORIES, COIN_MARKETS

LISTING_KEY = ["category_id", "fetched_at"]
METRIC_COLUMNS = [
    "current_price",
    "market_cap",
    "total_volume",
    "fully_diluted_valuation",
    "total_supply",
]

_DETAILS_SCHEMA = "STRUCT<market_cap: STRING, volume_24h: STRING, updated_at: STRING>"


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read coin listings, replacing non-finite metrics with null. Duplicates are kept."""
    return COIN_MARKETS.read(spark, data_dir).withColumns(
        {name: finite(name) for name in METRIC_COLUMNS}
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing per category, since a category can be missing from a fetch."""
    latest_fetches = listings.groupBy("category_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return join_summary(listings, latest_fetches, LISTING_KEY, "left_semi")


def get_top_coins_by_market_cap(
    listings: DataFrame, count: int, *columns: str
) -> DataFrame:
    """Return the top ``count`` coins per listing by market cap, with nulls last."""
    coins = listings.select(
        *dict.fromkeys([*LISTING_KEY, "id", "market_cap", *columns])
    ).distinct()
    top_coins = top_n_per_group(
        coins, LISTING_KEY, [desc_nulls_last("market_cap"), "id"], count
    )
    return top_coins.select(*LISTING_KEY, "id", "position", *columns)


def top_coins_per_category(
    spark: SparkSession, data_dir: str, count: int = 30
) -> DataFrame:
    """Return the largest coins in each catalog category's latest listing, labelled by category."""
    columns = ["symbol", "market_cap", "total_volume"]
    coins = get_top_coins_by_market_cap(
        get_latest_listings(read_listings(spark, data_dir)), count, *columns
    )
    return coins.join(COIN_CATEGORIES.read(spark, data_dir), "category_id").select(
        col("category_id").alias("category"),
        "id",
        col("name").alias("category_name"),
        "position",
        *columns,
    )


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin categories with their parsed details and the coin count of their latest listing."""
    coin_counts = (
        get_latest_listings(read_listings(spark, data_dir))
        .groupBy("category_id", col("fetched_at").alias("listed_at"))
        .agg(count_distinct("id").alias("listed_coins"))
    )
    catalog = (
        COIN_CATEGORIES.read(spark, data_dir)
        .withColumn(
            "details", try_variant_get(parse_json("details"), "$", _DETAILS_SCHEMA)
        )
        .select(
            "category_id",
            "name",
            parse_number("details.market_cap").alias("market_cap"),
            parse_number("details.volume_24h").alias("volume_24h"),
            parse_instant("details.updated_at").alias("updated_at"),
        )
    )
    return catalog.join(coin_counts, "category_id", "left").fillna({"listed_coins": 0})
