"""Definitions of the eleven warehouse tables and the per-feed quarantine tables.

Protocol ids are stored as integers. ``source_id`` preserves the raw id, because that string is the
protocol's natural key. Batch jobs quarantine rows with a non-integer id, while streaming jobs keep
them with a null ``id``. A warehouse must therefore load its ranks from only one of the two.
"""

from rankdrift.sinks.table import Table
from rankdrift.sources.feeds import Feed

_POLL_TIME_SCHEMA = (
    "ingestion_timestamp TIMESTAMP, ingestion_date DATE, ingestion_time STRING"
)
_POLL_TABLE_OPTIONS = {
    "bookkeeping": "poll_id BIGINT",
    "delivery": ("poll_id",),
    "timed_by": "ingestion_timestamp",
    "split_by": "month",
}
_PROTOCOL_TABLE_OPTIONS = {
    "bookkeeping": "source_id STRING",
    "delivery": ("source_id", "ingestion_time"),
    "timed_by": "ingestion_time",
}
_SEGMENT_TABLE_OPTIONS = {"timed_by": "ingestion_time", "split_by": "month"}

MARKET_CAP_SHARE = Table(
    "market_cap_share",
    f"coin STRING, market_cap_percentage DOUBLE, {_POLL_TIME_SCHEMA}",
    **_POLL_TABLE_OPTIONS,
)

MARKET_TOTALS = Table(
    "market_totals",
    f"active_cryptocurrencies BIGINT, markets BIGINT, total_market_cap_usd DOUBLE, {_POLL_TIME_SCHEMA}",
    **_POLL_TABLE_OPTIONS,
)

DEFI_SHARE = Table(
    "defi_share",
    f"""defi_dominance DOUBLE, defi_market_cap DOUBLE, defi_to_eth_ratio DOUBLE,
    eth_market_cap DOUBLE, top_coin_defi_dominance DOUBLE, top_coin_name STRING,
    trading_volume_24h DOUBLE, {_POLL_TIME_SCHEMA}""",
    **_POLL_TABLE_OPTIONS,
)

CATEGORY_FEED = Table(
    "category_feed",
    """id STRING, category STRING, market_cap DOUBLE, num_tokens BIGINT, volume DOUBLE,
    last_updated TIMESTAMP""",
    bookkeeping="payload_id BIGINT, fetched_at TIMESTAMP",
    delivery=("payload_id",),
    timed_by="fetched_at",
    split_by="month",
)

TOTAL_TVL = Table(
    "total_tvl",
    "date DATE, total_liquidity_usd DOUBLE",
    bookkeeping="payload_id BIGINT, fetched_at TIMESTAMP, whole_payload BOOLEAN",
    delivery=("date",),
)

CLEAN_PROTOCOLS = Table(
    "clean_protocols",
    """id BIGINT, name STRING, symbol STRING, native_chain STRING, audits BIGINT,
    audit_note STRING, gecko_id STRING, cmc_id STRING, category STRING, chains ARRAY<STRING>,
    slug STRING, native_tvl DOUBLE, chain_tvls STRING, change_1d DOUBLE, change_7d DOUBLE,
    staking DOUBLE, fdv DOUBLE, mcap DOUBLE, mcap_nativetvl DOUBLE, ingestion_time TIMESTAMP""",
    in_arrival_order=True,
    keeps_repeats=True,
    **_PROTOCOL_TABLE_OPTIONS,
)

PROTOCOL_RANKS = Table(
    "protocol_ranks",
    """id BIGINT, name STRING, symbol STRING, native_chain STRING, audits BIGINT,
    audit_note STRING, gecko_id STRING, cmc_id STRING, category STRING, native_tvl DOUBLE,
    mcap DOUBLE, mcap_nativetvl DOUBLE, ingestion_time TIMESTAMP,
    rank_mcap_native_chain BIGINT, rank_tvl_native_chain BIGINT, rank_mcap_cat BIGINT,
    rank_tvl_cat BIGINT, rank_mcap_tvl_native_chain BIGINT, rank_mcap_tvl_cat BIGINT""",
    **_PROTOCOL_TABLE_OPTIONS,
)

PROTOCOL_CHAIN_RANKS = Table(
    "protocol_chain_ranks",
    """id BIGINT, name STRING, symbol STRING, gecko_id STRING, chains STRING,
    ingestion_time TIMESTAMP, tvl_chain_specific DOUBLE, rank BIGINT""",
    **_PROTOCOL_TABLE_OPTIONS,
)

NATIVE_CHAIN_AGG = Table(
    "native_chain_agg",
    "native_chain STRING, ingestion_time TIMESTAMP, mcap DOUBLE, native_tvl DOUBLE",
    **_SEGMENT_TABLE_OPTIONS,
)

CATEGORY_AGG = Table(
    "category_agg",
    "category STRING, ingestion_time TIMESTAMP, mcap DOUBLE, native_tvl DOUBLE",
    **_SEGMENT_TABLE_OPTIONS,
)

CHAIN_SPECIFIC_AGG = Table(
    "chain_specific_agg",
    "chains STRING, ingestion_time TIMESTAMP, tvl_chain_specific DOUBLE",
    **_SEGMENT_TABLE_OPTIONS,
)

WAREHOUSE_TABLES = (
    MARKET_CAP_SHARE,
    MARKET_TOTALS,
    DEFI_SHARE,
    CATEGORY_FEED,
    CLEAN_PROTOCOLS,
    TOTAL_TVL,
    PROTOCOL_RANKS,
    PROTOCOL_CHAIN_RANKS,
    NATIVE_CHAIN_AGG,
    CATEGORY_AGG,
    CHAIN_SPECIFIC_AGG,
)


def get_quarantine_table(feed: Feed) -> Table:
    """Return the table that stores a feed's rejected rows unmodified, each with a ``reason``."""
    return Table(
        f"rejected_{feed.name}",
        f"{feed.schema}, reason STRING",
        delivery=feed.key,
        timed_by=feed.time,
        split_by="month",
    )
