"""Feeds of raw JSON documents, landed as received.

A body may be missing, truncated, an HTML page or an error object. Each feed declares the JSON path
and type of its content. Numbers are declared as strings because providers quote them
inconsistently. A field of the wrong type becomes null without affecting the other fields.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    isnull,
    map_contains_key,
    trim,
    try_variant_get,
    when,
)

from rankdrift.functions import evaluate_once
from rankdrift.functions.json_text import parse_json
from rankdrift.functions.numbers import parse_whole
from rankdrift.functions.times import from_epoch_seconds
from rankdrift.sources.feeds import Feed


@dataclass(frozen=True, kw_only=True)
class DocumentFeed(Feed):
    """A feed with one JSON ``body`` per row.

    Attributes:
        content_path: JSON path to the content within the body.
        content_type: Data type of the content, as DDL.
        is_usable: Validation predicate for the content, which is null on a type mismatch.
    """

    content_path: str
    content_type: str
    is_usable: Callable[[Column], Column] = isnotnull

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Parse each document into one row with its key, ``fetched_at`` and typed ``content``.

        Rejected documents have a ``reason`` and retain their ``body``; both are null otherwise.
        Deduplication runs after parsing so that accepted bodies are never shuffled.
        """
        return self._parse_all(raw_df).dropDuplicates(list(self.key))

    def read_accepted(
        self,
        spark: SparkSession,
        data_dir: str,
        project: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the accepted documents in ``data_dir``, deduplicated by key.

        ``project`` runs before the only shuffle and must return one row per document, with its key.
        """
        accepted_df = filter_accepted(self._parse_all(self.read(spark, data_dir)))
        return project(accepted_df).dropDuplicates(list(self.key))

    def _parse_all(self, raw_df: DataFrame) -> DataFrame:
        passthrough_cols = [*self.key, "fetched_at", "body"]
        content = try_variant_get("document", self.content_path, self.content_type)
        rejection_reason = (
            when(self.is_usable(col("content")), None)
            .when(isnull("body") | (trim("body") == ""), "empty body")
            .when(col("malformed"), "malformed JSON")
            .otherwise("unexpected content")
        )
        return (
            raw_df.select(
                *passthrough_cols, evaluate_once(parse_json("body")).alias("document")
            )
            .withColumns(
                {"malformed": isnull("document"), "content": evaluate_once(content)}
            )
            .select(*passthrough_cols, "content", rejection_reason.alias("reason"))
            .withColumn("body", when(isnotnull("reason"), col("body")))
        )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed documents with valid ``content``."""
    return parsed_df.filter(isnull("reason")).drop("reason", "body")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected documents with their raw ``body`` and rejection ``reason``."""
    return parsed_df.filter(isnotnull("reason")).drop("content")


def provider_updated_at(content: Column) -> Column:
    """Return when the provider last updated a market-wide document, possibly days before fetch."""
    return from_epoch_seconds(parse_whole(content["updated_at"]))


def _is_not_error_object(content: Column) -> Column:
    return ~map_contains_key(content, "status") & ~map_contains_key(content, "error")


_POLL_SCHEMA = "poll_id BIGINT, fetched_at TIMESTAMP, body STRING"
_PAYLOAD_SCHEMA = "payload_id BIGINT, fetched_at TIMESTAMP, body STRING"

GLOBAL_PAYLOADS = DocumentFeed(
    "global_payloads",
    _POLL_SCHEMA,
    key=("poll_id",),
    content_path="$.data",
    content_type="""STRUCT<active_cryptocurrencies: STRING, markets: STRING,
        total_market_cap: STRUCT<usd: STRING>, market_cap_percentage: MAP<STRING, STRING>,
        updated_at: STRING>""",
    is_usable=lambda content: provider_updated_at(content).isNotNull(),
)

DEFI_PAYLOADS = DocumentFeed(
    "defi_payloads",
    _POLL_SCHEMA,
    key=("poll_id",),
    content_path="$.data",
    content_type="""STRUCT<defi_market_cap: STRING, eth_market_cap: STRING,
        defi_to_eth_ratio: STRING, trading_volume_24h: STRING, defi_dominance: STRING,
        top_coin_name: STRING, top_coin_defi_dominance: STRING>""",
)

CATEGORY_PAYLOADS = DocumentFeed(
    "category_payloads",
    _PAYLOAD_SCHEMA,
    key=("payload_id",),
    content_path="$.data",
    content_type="""ARRAY<STRUCT<id: STRING, name: STRING, market_cap: STRING,
        num_tokens: STRING, volume: STRING, last_updated: STRING>>""",
)

TOTAL_TVL_PAYLOADS = DocumentFeed(
    "total_tvl_payloads",
    _PAYLOAD_SCHEMA,
    key=("payload_id",),
    content_path="$",
    content_type="ARRAY<STRUCT<date: STRING, totalLiquidityUSD: STRING>>",
    is_usable=lambda content: array_size(content) > 0,
)

OVERVIEW_PAYLOADS = DocumentFeed(
    "overview_payloads",
    _PAYLOAD_SCHEMA,
    key=("payload_id",),
    content_path="$",
    content_type="MAP<STRING, MAP<STRING, VARIANT>>",
    is_usable=_is_not_error_object,
)

DOCUMENT_FEEDS = (
    GLOBAL_PAYLOADS,
    DEFI_PAYLOADS,
    CATEGORY_PAYLOADS,
    TOTAL_TVL_PAYLOADS,
    OVERVIEW_PAYLOADS,
)
