"""Raw feed definitions and schemas.

A feed is the Parquet file or directory ``<name>.parquet`` in a data directory. Rows may be late or
duplicated, and any non-key value may be null, non-finite or otherwise invalid.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default Spark ignores files over a week older than the newest, such as a restored backfill.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}


@dataclass(frozen=True)
class Feed:
    """A raw table. ``key`` is the deduplication key and ``time`` the ingestion timestamp column."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    time: str | None = "fetched_at"

    def path(self, data_dir: str) -> str:
        """Return the feed's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows with the declared schema, including duplicates."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def append(self, df: DataFrame, data_dir: str) -> None:
        """Append rows to the feed. Replaying an append only adds duplicates."""
        df.to(StructType.fromDDL(self.schema)).write.parquet(
            self.path(data_dir), mode="append"
        )

    def read_stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int
    ) -> DataFrame:
        """Read the feed as a file stream, with about ``batch_bytes`` per micro-batch."""
        reader = spark.readStream.schema(self.schema)
        reader = reader.options(
            **UNLIMITED_FILE_AGE_OPTIONS, maxBytesPerTrigger=batch_bytes
        )
        # File streams require a literal path to be a directory; a glob also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


PROTOCOL_RECORD_SCHEMA = """
    id STRING, name STRING, symbol STRING, chain STRING, audits STRING, audit_note STRING,
    gecko_id STRING, cmc_id STRING, category STRING, chains ARRAY<STRING>, slug STRING,
    tvl DOUBLE, chain_tvls MAP<STRING, DOUBLE>, change_1d DOUBLE, change_7d DOUBLE,
    staking DOUBLE, fdv DOUBLE, mcap DOUBLE, description STRING
"""

# One record per protocol and run. A snapshot is all rows with the same ingestion_time.
PROTOCOL_SNAPSHOTS = Feed(
    "protocol_snapshots",
    f"{PROTOCOL_RECORD_SCHEMA}, ingestion_time TIMESTAMP",
    key=("id", "ingestion_time"),
    time="ingestion_time",
)

# One response per protocol history request; tvl is null if the request failed.
TVL_HISTORIES = Feed(
    "tvl_histories",
    """fetch_id BIGINT, slug STRING, fetched_at TIMESTAMP,
    tvl ARRAY<STRUCT<date: BIGINT, total_liquidity_usd: DOUBLE>>, message STRING""",
    key=("fetch_id",),
)

# One response per coin chart request, as [epoch milliseconds, value] pairs.
PRICE_CHARTS = Feed(
    "price_charts",
    """fetch_id BIGINT, coin_id STRING, fetched_at TIMESTAMP, prices ARRAY<ARRAY<DOUBLE>>,
    market_caps ARRAY<ARRAY<DOUBLE>>, total_volumes ARRAY<ARRAY<DOUBLE>>, message STRING""",
    key=("fetch_id",),
)

# One row per coin and listing. A listing is identified by category_id and fetched_at.
COIN_MARKETS = Feed(
    "coin_markets",
    """id STRING, category_id STRING, fetched_at TIMESTAMP, symbol STRING, name STRING,
    current_price DOUBLE, market_cap DOUBLE, total_volume DOUBLE,
    fully_diluted_valuation DOUBLE, total_supply DOUBLE""",
    key=("id", "category_id", "fetched_at"),
)

# The catalog of coin categories; details is a JSON object.
COIN_CATEGORIES = Feed(
    "coin_categories",
    "category_id STRING, name STRING, details STRING",
    key=("category_id",),
    time=None,
)

# A second provider's project list, which has no key.
SECTOR_PROJECTS = Feed(
    "sector_projects",
    "name STRING, category STRING, chain STRING, locked_usd DOUBLE",
    time=None,
)
