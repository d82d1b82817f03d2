"""Plan API requests for TVL histories and price charts, and report unresolved keys."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    floor,
    format_string,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from rankdrift.functions.times import start_of_day, utc_day
from rankdrift.operators.latest import filter_to_latest_time
from rankdrift.operators.measures import Ranking
from rankdrift.operators.ranking import rank_segments
from rankdrift.operators.reshape import union_by_name
from rankdrift.plans.charts import (
    BENCHMARKS,
    STUDY_START,
    explode_chart_points,
    select_distinct_coins,
    with_benchmarks,
)
from rankdrift.plans.histories import FETCH_ORDER, explode_history_points
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.runtime import checkpoint
from rankdrift.sources.feeds import PRICE_CHARTS, TVL_HISTORIES

# Provider API paths for a protocol's history, a coin's chart and a page of a category's coins.
HISTORY_PATH = "protocol/%s"
CHART_PATH = "coins/%s/market_chart/range"
LISTING_PATH = (
    "coins/markets?vs_currency=%s&category=%s&order=market_cap_desc"
    "&per_page=%d&page=%d&sparkline=false"
)
COINS_PER_PAGE = 100

REQUEST_KEY_COLUMNS = ["kind", "request_key"]


@dataclass(frozen=True)
class Endpoint:
    """URL template and rate limit for one kind of request.

    Attributes:
        url: The URL template. Supports ``{key}``, ``{currency}``, and the ``{start}`` and
            ``{end}`` of the time range in epoch seconds.
        since: The earliest date to request.
        per_batch: The maximum number of requests between pauses, if the provider has a rate limit.
    """

    url: str
    currency: str = "usd"
    since: date = STUDY_START
    per_batch: int | None = None
    pause_seconds: int = 65

    def address(self, key: Column, last_point_time: Column, now: Column) -> Column:
        """Build the URL for an incremental fetch, starting at the key's last known point."""
        start = greatest(start_of_day(self.since), last_point_time)
        time_range = {"start": unix_seconds(start), "end": unix_seconds(now)}
        values = {"key": key, "currency": self.currency, None: "", **time_range}
        parts = (
            (text, values[name]) for text, name, _, _ in Formatter().parse(self.url)
        )
        return concat(*(lit(part) for pair in parts for part in pair))


# Placeholder URLs in the providers' formats, and the coin provider's rate limit.
ENDPOINTS = {
    "slug": Endpoint("https://tvl.example/protocol/{key}"),
    "coin": Endpoint(
        "https://coins.example/api/v3/coins/{key}/market_chart/range"
        "?vs_currency={currency}&from={start}&to={end}",
        per_batch=45,
    ),
}


def with_request_columns(df: DataFrame, kind: str, key_column: str) -> DataFrame:
    """Add the request's ``kind`` (slug or coin), ``request_key`` and ``path`` columns."""
    path = format_string({"slug": HISTORY_PATH, "coin": CHART_PATH}[kind], key_column)
    return df.withColumns(
        {"kind": lit(kind), "request_key": col(key_column), "path": path}
    )


def build_required_requests(protocols: DataFrame) -> DataFrame:
    """Build one request per distinct slug and coin in ``protocols``, plus the benchmarks."""
    slugs = protocols.select("slug").filter(col("slug") != "").distinct()
    coins = with_benchmarks(select_distinct_coins(protocols))
    requests = union_by_name(
        [
            with_request_columns(slugs, "slug", "slug"),
            with_request_columns(coins, "coin", "coin_id"),
        ]
    )
    return requests.select(*REQUEST_KEY_COLUMNS, "path")


def unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slugs and coins with no successful fetch, with their attempt count and last error."""
    histories = with_request_columns(
        TVL_HISTORIES.read(spark, data_dir), "slug", "slug"
    )
    charts = with_request_columns(PRICE_CHARTS.read(spark, data_dir), "coin", "coin_id")
    fetches = union_by_name(
        df.select(
            *REQUEST_KEY_COLUMNS,
            *FETCH_ORDER,
            "message",
            isnotnull(points_column).alias("succeeded")
        )
        for df, points_column in [(histories, "tvl"), (charts, "prices")]
    )
    fetch_status = fetches.groupBy(REQUEST_KEY_COLUMNS).agg(
        bool_or("succeeded").alias("succeeded"),
        count_distinct("fetch_id").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        max_by("message", struct(*FETCH_ORDER)).alias("message"),
    )
    return (
        build_required_requests(read_protocols(spark, data_dir))
        .join(fetch_status, REQUEST_KEY_COLUMNS, "left")
        .fillna({"succeeded": False, "attempts": 0})
        .filter(~col("succeeded"))
        .drop("path", "succeeded")
    )


def history_refresh_plan(
    spark: SparkSession, data_dir: str, endpoints: Mapping[str, Endpoint] = ENDPOINTS
) -> DataFrame:
    """Plan the requests that backfill missing and stale histories up to the latest snapshot.

    A listed slug or coin needs a refresh if it has no point on or after that snapshot's UTC day.
    Each request has a ``url``, a rate-limited ``batch`` number (benchmarks first), and the
    ``wait_seconds`` before that batch can be sent.
    """
    protocols = read_protocols(spark, data_dir)
    histories = TVL_HISTORIES.read(spark, data_dir).withColumnRenamed("tvl", "history")
    prices = explode_chart_points(PRICE_CHARTS.read(spark, data_dir))
    points = [
        with_request_columns(explode_history_points(histories), "slug", "slug"),
        with_request_columns(prices, "coin", "coin_id").withColumnRenamed(
            "price_time", "point_time"
        ),
    ]
    high_watermarks = (
        union_by_name(points)
        .groupBy(REQUEST_KEY_COLUMNS)
        .agg(F.max("point_time").alias("last_point"))
    )
    key = col("request_key")
    last_point = col("last_point")
    pending = checkpoint(
        build_required_requests(filter_to_latest_time(protocols, SNAPSHOT_TIME))
        .join(high_watermarks, REQUEST_KEY_COLUMNS, "left")
        .withColumn("now", protocols.agg(F.max(SNAPSHOT_TIME)).scalar())
        .filter(last_point.isNull() | (utc_day(last_point) < utc_day("now")))
        .withColumns({"plan": lit(1), "urgency": key.isin(*BENCHMARKS).cast("int")})
    )
    priority_rankings = [Ranking("turn", "kind", "urgency")]
    queued = rank_segments(
        pending, priority_rankings, scope="plan", key=REQUEST_KEY_COLUMNS, ordinal=True
    )

    def build_schedule(endpoint: Endpoint) -> Column:
        batch_index = floor((col("turn") - 1) / (endpoint.per_batch or math.inf))
        return struct(
            endpoint.address(key, last_point, col("now")).alias("url"),
            (batch_index + 1).alias("batch"),
            (batch_index * endpoint.pause_seconds).alias("wait_seconds"),
        )

    schedule = coalesce(
        *(when(col("kind") == kind, build_schedule(e)) for kind, e in endpoints.items())
    )
    return queued.withColumn("own", schedule).select(
        *REQUEST_KEY_COLUMNS, last_point, "own.*"
    )
