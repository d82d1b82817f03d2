"""Jobs that populate the raw feeds by making API requests from the executors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    struct,
    to_json,
    try_variant_get,
    when,
)

from rankdrift.functions import evaluate_once
from rankdrift.functions.json_text import parse_json
from rankdrift.operators.ranking import top_n_per_group
from rankdrift.operators.reshape import union_by_name
from rankdrift.plans.protocols import read_protocols
from rankdrift.plans.requests import (
    COINS_PER_PAGE,
    LISTING_PATH,
    REQUEST_KEY_COLUMNS,
    build_required_requests,
)
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sinks.table import Table
from rankdrift.sources.answers import NO_ID, typed_rows, unpack
from rankdrift.sources.feeds import (
    COIN_CATEGORIES,
    COIN_MARKETS,
    PRICE_CHARTS,
    TVL_HISTORIES,
)
from rankdrift.sources.fetch import Transport, fetch, fetch_pages

FETCHED_RESPONSES = Table(
    "fetched_answers",
    "kind STRING, request_key STRING, path STRING, fetched_at TIMESTAMP, body STRING, error STRING",
)
LISTING_PAGES = Table(
    "listing_pages",
    "request_key STRING, page BIGINT, path STRING, fetched_at TIMESTAMP, body STRING, error STRING",
)
LISTED_COINS = Table("listed_coins", f"{COIN_MARKETS.schema}, page BIGINT, path STRING")
FAILED_PAGES = Table(
    "failed_pages",
    "category_id STRING, page BIGINT, path STRING, reason STRING, error STRING",
)

_RESPONSE_SCHEMA = (
    "STRUCT<tvl: ARRAY<VARIANT>, prices: ARRAY<VARIANT>, message: STRING>"
)


def fetch_histories(
    spark: SparkSession,
    data_dir: str,
    transport: Transport,
    warehouse_dir: str | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Fetch each slug and coin once, store the responses, and return each request's status.

    The ``status`` is ``ok`` with the number of data points, ``missing`` if the key was not found,
    or ``error`` with the provider's or the transport's message.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    responses = fetch(
        build_required_requests(read_protocols(spark, data_dir)), transport, num_tasks
    )
    with warehouse.load() as load:
        load.replace(
            FETCHED_RESPONSES, responses.withColumn("fetched_at", current_timestamp())
        )

    parsed_body = evaluate_once(
        try_variant_get(parse_json("body"), "$", _RESPONSE_SCHEMA)
    )
    points = when(col("kind") == "slug", col("answer.tvl")).otherwise(
        col("answer.prices")
    )
    status = (
        when(isnull("body") & isnull("error"), "missing")
        .when(points.isNull(), "error")
        .otherwise("ok")
    )
    stored_responses = warehouse.read(FETCHED_RESPONSES).withColumn(
        "answer", parsed_body
    )
    return stored_responses.select(
        *REQUEST_KEY_COLUMNS,
        "path",
        status.alias("status"),
        array_size(points).cast("bigint").alias("n_points"),
        when(status == "error", coalesce("error", "answer.message")).alias("message"),
    )


def import_fetched_answers(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> None:
    """Append the responses from the latest fetch to the TVL history and price chart feeds."""
    stored_responses = ParquetWarehouse(spark, warehouse_dir).read(FETCHED_RESPONSES)
    error_body = to_json(struct(col("error").alias("message")))
    responses = stored_responses.withColumn("body", coalesce("body", error_body))
    for kind, feed in [("slug", TVL_HISTORIES), ("coin", PRICE_CHARTS)]:
        feed.append(
            typed_rows(unpack(feed, responses.filter(col("kind") == kind))), data_dir
        )


def fetch_category_listings(
    spark: SparkSession,
    data_dir: str,
    transport: Transport,
    warehouse_dir: str | None = None,
    currency: str = "usd",
    num_tasks: int | None = None,
) -> DataFrame:
    """Fetch each catalog category's paginated coin listing and store the responses and coins.

    Returns each coin with ``status`` ok and the ``page`` and ``path`` where it first appeared.
    A failed page stops pagination for that category only and yields one row with ``status`` error.
    """

    def build_page_path(category: str, page: int) -> str:
        return LISTING_PATH % (currency, category, COINS_PER_PAGE, page)

    keys = COIN_CATEGORIES.read(spark, data_dir).withColumnRenamed(
        "category_id", "request_key"
    )
    pages = fetch_pages(keys, transport, build_page_path, COINS_PER_PAGE, num_tasks)
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        batch = load.replace(
            LISTING_PAGES, pages.withColumn("fetched_at", current_timestamp())
        )
        records = load.hold(
            unpack(COIN_MARKETS, warehouse.read_batch(LISTING_PAGES, batch))
        )
        # Deduplicate: a coin can appear on two pages if its market cap drops between requests.
        coins = top_n_per_group(
            typed_rows(records, "page", "path"), ["category_id", "id"], ["page"], 1
        )
        load.replace(LISTED_COINS, coins)
        failed_pages = records.filter(col("reason") != NO_ID)
        load.replace(
            FAILED_PAGES, failed_pages.withColumn("category_id", col("request_key"))
        )
    results = union_by_name(
        warehouse.read(table).withColumn("status", lit(status))
        for table, status in [(LISTED_COINS, "ok"), (FAILED_PAGES, "error")]
    )
    return results.select(
        "category_id",
        "id",
        "status",
        "page",
        "path",
        "name",
        "current_price",
        "market_cap",
    )
