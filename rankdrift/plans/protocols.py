"""The cleaned protocol table, which is the input to all protocol analytics.

*TVL* is a protocol's total value locked and *mcap* the market cap of its coin. A protocol belongs
to one category and one *native* chain, and is deployed on any number of *listed* chains.
"""

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    isnotnull,
    lit,
    to_json,
    try_element_at,
)

from rankdrift.functions import ColumnOrName
from rankdrift.functions.numbers import finite, finite_values, parse_digits, safe_divide
from rankdrift.operators.reshape import deduplicate_column_names
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS

SNAPSHOT_TIME = "ingestion_time"


def clean(raw_df: DataFrame) -> DataFrame:
    """Cast the raw columns and add the valuation ratio (mcap / TVL), without dropping rows.

    Missing audit counts become 0; malformed counts and non-finite numbers become null. The
    TVL map is left unchanged because rebuilding it is expensive: access it through
    :func:`tvl_for_chain` or :func:`chain_tvls_json`.
    """
    return raw_df.select(*_cleaned_columns())


@cache
def _cleaned_columns() -> tuple[ColumnOrName, ...]:
    # Cached because nearly every query uses these expressions and each takes several JVM calls.
    tvl, mcap = finite("tvl"), finite("mcap")
    return (
        "id",
        "name",
        "symbol",
        col("chain").alias("native_chain"),
        parse_digits(coalesce("audits", lit("0"))).alias("audits"),
        "audit_note",
        "gecko_id",
        "cmc_id",
        "category",
        "chains",
        "slug",
        tvl.alias("native_tvl"),
        "chain_tvls",
        *(
            finite(name).alias(name)
            for name in ("change_1d", "change_7d", "staking", "fdv")
        ),
        mcap.alias("mcap"),
        safe_divide(mcap, tvl).alias("mcap_nativetvl"),
        SNAPSHOT_TIME,
    )


def read_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the feed, keeping duplicates. Unused columns are pruned from the scan."""
    return clean(PROTOCOL_SNAPSHOTS.read(spark, data_dir))


def deduplicate_protocols(protocols: DataFrame, *columns: str) -> DataFrame:
    """Return one row per protocol and snapshot, with the given columns.

    Duplicates are exact copies, so a hash aggregation removes them, starting on the map side.
    """
    return protocols.select("id", SNAPSHOT_TIME, *columns).distinct()


def tvl_for_chain(chain: ColumnOrName) -> Column:
    """Look up ``chain`` in the TVL map, returning null if the value is missing or non-finite."""
    return finite(try_element_at("chain_tvls", chain))


def chain_tvls_json() -> Column:
    """Serialize the TVL map to JSON for sinks that don't support map types."""
    return to_json(finite_values("chain_tvls"))


def explode_chains(protocols: DataFrame) -> DataFrame:
    """Explode to one row per listed ``chain``, with its TVL as ``tvl_chain_specific``.

    Only the ``chains`` array produces rows; other TVL map keys, such as staking, are ignored.
    A protocol with no listed chains keeps one row with a null chain.
    """
    return (
        protocols.withColumn("chain", explode_outer(array_distinct("chains")))
        .withColumn("tvl_chain_specific", tvl_for_chain("chain"))
        .drop("chains", "chain_tvls")
    )


def get_deployments(protocols: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_chains` with a non-null chain, keeping duplicates."""
    return explode_chains(protocols).filter(isnotnull("chain"))


def clean_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table in its 20-column storage schema, with the TVL map as JSON."""
    return read_protocols(spark, data_dir).withColumn("chain_tvls", chain_tvls_json())


def protocol_lookup(
    spark: SparkSession, data_dir: str, protocol_id: str = "118"
) -> DataFrame:
    """Return one protocol's cleaned record per snapshot. The id filter is pushed down."""
    columns = [
        "name",
        "category",
        "native_chain",
        "audits",
        "native_tvl",
        "mcap",
        "mcap_nativetvl",
    ]
    protocol_rows = read_protocols(spark, data_dir).filter(col("id") == protocol_id)
    return deduplicate_protocols(protocol_rows, *columns).select(
        SNAPSHOT_TIME, "id", *columns
    )


def chain_tvl_columns(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("Velmora", "Quorvex", "Kesh.Net", "staking"),
) -> DataFrame:
    """Extract the given TVL map keys into columns, e.g. Kesh.Net becomes ``tvl_kesh_net``."""
    names = deduplicate_column_names(
        [re.sub(r"\W+", "_", f"tvl_{key}").lower() for key in keys]
    )
    tvl_columns = {name: tvl_for_chain(lit(key)) for name, key in zip(names, keys)}
    return deduplicate_protocols(
        read_protocols(spark, data_dir).withColumns(tvl_columns), "name", *names
    )


def chain_tvl_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the TVL map to long format; ``listed`` distinguishes chains from keys like staking.

    Rows with a null name or value are dropped.
    """
    entries = read_protocols(spark, data_dir).select("*", explode("chain_tvls"))
    is_listed = coalesce(array_contains("chains", col("key")), lit(False))
    return (
        entries.select(
            "id",
            SNAPSHOT_TIME,
            col("key").alias("chains"),
            "name",
            finite("value").alias("tvl_chain_specific"),
            is_listed.alias("listed"),
        )
        .filter(isnotnull("name") & isnotnull("tvl_chain_specific"))
        .distinct()
    )
