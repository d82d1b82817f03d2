"""Protocol rankings per segment and snapshot.

Percentage changes favour tiny protocols and rise with the whole market. A rank does neither,
which is why the other reports build on ranks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankdrift.operators.measures import Measure, Ranking, Total
from rankdrift.operators.ranking import rank_segments
from rankdrift.operators.sizing import Extent
from rankdrift.plans.protocols import (
    SNAPSHOT_TIME,
    get_deployments,
    explode_chains,
    read_protocols,
)

MCAP_IN_NATIVE_CHAIN = Ranking("rank_mcap_native_chain", "native_chain", "mcap")
TVL_IN_NATIVE_CHAIN = Ranking("rank_tvl_native_chain", "native_chain", "native_tvl")
MCAP_IN_CATEGORY = Ranking("rank_mcap_cat", "category", "mcap")
TVL_IN_CATEGORY = Ranking("rank_tvl_cat", "category", "native_tvl")
# Rank in ascending order: a low valuation ratio means the coin is cheap relative to TVL.
VALUATION_IN_NATIVE_CHAIN = Ranking(
    "rank_mcap_tvl_native_chain", "native_chain", "mcap_nativetvl", largest_first=False
)
VALUATION_IN_CATEGORY = Ranking(
    "rank_mcap_tvl_cat", "category", "mcap_nativetvl", largest_first=False
)
TVL_ON_CHAIN = Ranking("rank_tvl_chain_specific", "chain", "tvl_chain_specific")

PROTOCOL_RANKINGS = (
    MCAP_IN_NATIVE_CHAIN,
    TVL_IN_NATIVE_CHAIN,
    MCAP_IN_CATEGORY,
    TVL_IN_CATEGORY,
    VALUATION_IN_NATIVE_CHAIN,
    VALUATION_IN_CATEGORY,
)
RANKED_COLUMNS = ("native_chain", "category", "mcap", "native_tvl", "mcap_nativetvl")
PROTOCOL_DETAIL_COLUMNS = (
    "name",
    "symbol",
    "native_chain",
    "audits",
    "audit_note",
    "gecko_id",
    "cmc_id",
    "category",
    "native_tvl",
    "mcap",
    "mcap_nativetvl",
)
CHAIN_DETAIL_COLUMNS = ("name", "symbol", "gecko_id", "chain", "tvl_chain_specific")


def rank_protocols(
    protocols: DataFrame,
    columns: Sequence[str],
    measures: Sequence[Measure] = PROTOCOL_RANKINGS,
    ordinal: bool = False,
    extent: Extent | None = None,
) -> DataFrame:
    """Return one row per cleaned protocol and snapshot, with ``columns`` and their measures."""
    df = protocols.select("id", SNAPSHOT_TIME, *columns)
    return rank_segments(
        df,
        measures,
        scope=SNAPSHOT_TIME,
        key=["id"],
        ordinal=ordinal,
        repeats=True,
        extent=extent,
    )


def rank_deployments(
    chain_rows: DataFrame,
    columns: Sequence[str] = ("chain", "tvl_chain_specific"),
    ordinal: bool = False,
    extent: Extent | None = None,
) -> DataFrame:
    """Return one row per protocol, snapshot and listed chain, with ``columns`` and its TVL rank."""
    df = chain_rows.select("id", SNAPSHOT_TIME, *columns)
    key = ["id", "chain"]
    return rank_segments(
        df,
        [TVL_ON_CHAIN],
        scope=SNAPSHOT_TIME,
        key=key,
        ordinal=ordinal,
        repeats=True,
        extent=extent,
    )


def build_protocol_rank_table(
    protocols: DataFrame, extent: Extent | None = None
) -> DataFrame:
    """Return the detail columns of cleaned protocols with their six dense ranks."""
    ranked = rank_protocols(protocols, PROTOCOL_DETAIL_COLUMNS, extent=extent)
    return ranked.select(
        "id",
        *PROTOCOL_DETAIL_COLUMNS,
        SNAPSHOT_TIME,
        *(r.name for r in PROTOCOL_RANKINGS),
    )


def build_chain_rank_table(
    chain_rows: DataFrame, extent: Extent | None = None
) -> DataFrame:
    """Dense-rank the output of :func:`explode_chains` by TVL within each chain.

    ``extent`` describes the protocol table, since a protocol appears at most once per chain.
    """
    return rank_deployments(chain_rows, CHAIN_DETAIL_COLUMNS, extent=extent).select(
        "id",
        "name",
        "symbol",
        "gecko_id",
        col("chain").alias("chains"),
        SNAPSHOT_TIME,
        "tvl_chain_specific",
        col(TVL_ON_CHAIN.name).alias("rank"),
    )


def protocol_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each protocol by mcap, TVL and valuation within its native chain and its category."""
    return build_protocol_rank_table(read_protocols(spark, data_dir))


def protocol_chain_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each protocol's TVL and rank on each of its listed chains."""
    return build_chain_rank_table(explode_chains(read_protocols(spark, data_dir)))


def ordinal_rank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six ordinal ranks (no ties) of protocols with positive mcap, for research."""
    protocols_with_mcap = read_protocols(spark, data_dir).filter(col("mcap") > 0)
    return rank_protocols(protocols_with_mcap, RANKED_COLUMNS, ordinal=True)


def ordinal_chain_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ordinal TVL ranks (no ties) per listed chain for protocols with positive mcap."""
    protocols_with_mcap = read_protocols(spark, data_dir).filter(col("mcap") > 0)
    ranked = rank_deployments(get_deployments(protocols_with_mcap), ordinal=True)
    return ranked.withColumnRenamed(TVL_ON_CHAIN.name, "position")


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven ranks and the segment totals per protocol, snapshot and listed chain.

    The ``chains`` array is carried through protocol ranking and exploded afterwards, which
    avoids joining the rank tables and totals.
    """
    protocol_totals = [
        Total("category_agg_mcap", "category", "mcap"),
        Total("category_agg_tvl", "category", "native_tvl"),
        Total("native_chain_agg_mcap", "native_chain", "mcap"),
        Total("native_chain_agg_tvl", "native_chain", "native_tvl"),
    ]
    chain_totals = [
        Total("chain_specific_agg_mcap", "chain", "mcap"),
        Total("chain_specific_agg_tvl", "chain", "tvl_chain_specific"),
    ]
    protocols = read_protocols(spark, data_dir)
    columns = ["name", "gecko_id", *RANKED_COLUMNS, "chains", "chain_tvls"]
    ranked = rank_protocols(protocols, columns, [*PROTOCOL_RANKINGS, *protocol_totals])
    chain_rows = rank_segments(
        explode_chains(ranked),
        [TVL_ON_CHAIN, *chain_totals],
        scope=SNAPSHOT_TIME,
        key=["id", "chain"],
        sized_by=explode_chains(protocols),
    )
    measures = [*PROTOCOL_RANKINGS, TVL_ON_CHAIN, *protocol_totals, *chain_totals]
    return chain_rows.select(
        *("id", SNAPSHOT_TIME, "chain", "name", "gecko_id", "native_chain", "category"),
        *("mcap", "native_tvl", "tvl_chain_specific"),
        *(measure.name for measure in measures),
    )
