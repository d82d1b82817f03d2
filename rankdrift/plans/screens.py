"""Screens: select the top segments of each snapshot, then the top protocols within them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from rankdrift.operators.measures import Ranking
from rankdrift.operators.ranking import rank_segments, top_ranked, top_n_per_group
from rankdrift.operators.reshape import explode_variants
from rankdrift.plans.protocols import SNAPSHOT_TIME, explode_chains, read_protocols
from rankdrift.plans.ranks import (
    TVL_IN_CATEGORY,
    TVL_ON_CHAIN,
    VALUATION_IN_NATIVE_CHAIN,
)
from rankdrift.plans.segments import compute_all_segment_totals, compute_segment_totals
from rankdrift.runtime import checkpoint, run_in_parallel


@dataclass(frozen=True)
class Screen:
    """Screening criteria for cleaned protocols.

    Attributes:
        ranking: How protocols are ranked.
        total_of: The metric summed to rank the segments; ties are broken by name.
        top_segments: The number of segments to select per snapshot.
        top_ranks: The maximum dense rank that qualifies as a leader.
        largest_first: Whether to select the largest or the smallest segments.
        segment_type: The segment type to screen. Defaults to the one ``ranking`` uses.
    """

    ranking: Ranking = TVL_IN_CATEGORY
    total_of: str = "native_tvl"
    top_segments: int = 10
    top_ranks: int = 3
    largest_first: bool = True
    segment_type: str | None = None

    def segments(self, protocols: DataFrame) -> DataFrame:
        """Return the selected segments with their ``segment_total`` and ``segment_position``."""
        totals = compute_segment_totals(protocols, self._screened, self.total_of)
        order_by = [
            desc(self.total_of) if self.largest_first else self.total_of,
            self._screened,
        ]
        selected_segments = top_n_per_group(
            totals, [SNAPSHOT_TIME], order_by, self.top_segments, "segment_position"
        )
        return selected_segments.withColumnRenamed(self.total_of, "segment_total")

    def leaders(self, protocols: DataFrame, *columns: str) -> DataFrame:
        """Return the leaders of the selected segments, with their rank and the given columns."""
        candidates = self._candidates(protocols, *columns)
        rank_fn = partial(top_ranked, candidates, self.ranking, self.top_ranks)
        return self._in_kept_segments(rank_fn, protocols)

    def members(self, protocols: DataFrame, *columns: str) -> DataFrame:
        """Rank all protocols in the selected segments and flag the leaders as ``selected``."""
        candidates = self._candidates(protocols, *columns)
        rank_fn = partial(rank_segments, candidates, [self.ranking], repeats=True)
        is_leader = coalesce(col(self.ranking.name) <= self.top_ranks, lit(False))
        return self._in_kept_segments(rank_fn, protocols).withColumn(
            "selected", is_leader
        )

    @property
    def _screened(self) -> str:
        return self.segment_type or self.ranking.segment

    @property
    def _key(self) -> list[str]:
        return (
            ["id", "chain"]
            if "chain" in (self._screened, self.ranking.segment)
            else ["id"]
        )

    def _candidates(self, protocols: DataFrame, *columns: str) -> DataFrame:
        df = explode_chains(protocols) if "chain" in self._key else protocols
        required_columns = [
            "id",
            SNAPSHOT_TIME,
            self._screened,
            self.ranking.segment,
            self.ranking.metric,
        ]
        return df.select(*dict.fromkeys([*required_columns, *columns]))

    def _in_kept_segments(
        self, rank_fn: Callable[..., DataFrame], protocols: DataFrame
    ) -> DataFrame:
        # The two sides of the join trigger independent Spark jobs, so run them in parallel.
        ranked, selected_segments = run_in_parallel(
            protocols.sparkSession,
            lambda: rank_fn(scope=SNAPSHOT_TIME, key=self._key),
            lambda: checkpoint(self.segments(protocols)),
        )
        return ranked.join(selected_segments, [SNAPSHOT_TIME, self._screened])


CATEGORY_LEADERS = Screen()
CHAIN_LEADERS = Screen(TVL_ON_CHAIN, total_of="tvl_chain_specific")
CHEAPEST_IN_NATIVE_CHAINS = Screen(VALUATION_IN_NATIVE_CHAIN, total_of="mcap")


def top_segments(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the largest and smallest segments of each type, by mcap and by TVL, per snapshot."""
    totals = compute_all_segment_totals(read_protocols(spark, data_dir))
    variants = explode_variants(
        {"metric": lit(metric), "direction": lit(direction), "total": metric}
        for metric in ("mcap", "tvl")
        for direction in ("largest", "smallest")
    )
    sort_key = when(col("direction") == "largest", -col("total")).otherwise(
        col("total")
    )
    group_columns = [SNAPSHOT_TIME, "segment_type", "metric", "direction"]
    selected_segments = top_n_per_group(
        totals.select("*", variants), group_columns, [sort_key, "segment"], count
    )
    return selected_segments.select(*group_columns, "position", "segment", "total")


def segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three protocols by TVL in each of the ten largest categories, per snapshot."""
    return CATEGORY_LEADERS.leaders(
        read_protocols(spark, data_dir), "name", "gecko_id"
    ).select(
        "id",
        SNAPSHOT_TIME,
        "name",
        "gecko_id",
        "category",
        col("segment_position").alias("category_position"),
        col("segment_total").alias("category_tvl"),
        "native_tvl",
        TVL_IN_CATEGORY.name,
    )


def chain_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three protocols on each of the top ten chains, both by TVL, per snapshot."""
    return CHAIN_LEADERS.leaders(read_protocols(spark, data_dir), "name").select(
        "id",
        SNAPSHOT_TIME,
        "chain",
        "name",
        col("segment_position").alias("chain_position"),
        col("segment_total").alias("chain_tvl"),
        "tvl_chain_specific",
        TVL_ON_CHAIN.name,
    )


def top_native_chain_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all protocols of the top ten native chains by mcap.

    Those with the three lowest valuation ratios on each chain are flagged as ``selected``.
    """
    return CHEAPEST_IN_NATIVE_CHAINS.members(read_protocols(spark, data_dir)).select(
        "id",
        SNAPSHOT_TIME,
        "native_chain",
        col("segment_total").alias("native_chain_mcap"),
        "mcap_nativetvl",
        VALUATION_IN_NATIVE_CHAIN.name,
        "selected",
    )
