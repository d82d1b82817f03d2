"""Rank changes between snapshots.

A *shift* is the previous rank minus the current rank, so a positive shift is an improvement. Ranks
are not comparable across segments, so the previous rank comes from the protocol's last appearance
in the same segment, regardless of its age.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    median,
    struct,
    when,
)

from rankdrift.functions.numbers import relative_change
from rankdrift.operators.latest import filter_to_daily_close
from rankdrift.operators.measures import Ranking
from rankdrift.operators.ranking import rank_segments, top_n_per_group
from rankdrift.operators.reshape import explode_variants
from rankdrift.operators.series import value_at_day_offset
from rankdrift.plans import ranks
from rankdrift.plans.protocols import SNAPSHOT_TIME, get_deployments, read_protocols
from rankdrift.plans.segments import compute_all_segment_totals
from rankdrift.runtime import checkpoint

CATEGORY_SIZE_RANKINGS = {"mcap": ranks.MCAP_IN_CATEGORY, "tvl": ranks.TVL_IN_CATEGORY}
NATIVE_CHAIN_SIZE_RANKINGS = {
    "mcap": ranks.MCAP_IN_NATIVE_CHAIN,
    "tvl": ranks.TVL_IN_NATIVE_CHAIN,
}


def lag_in_segment(column: str, segment: str, appearances: int = 1) -> Column:
    """Lag ``column`` by ``appearances`` rows within each protocol and segment.

    Each window partition has one row per snapshot, regardless of segment size.
    """
    return lag(column, appearances).over(
        Window.partitionBy("id", segment).orderBy(SNAPSHOT_TIME)
    )


def shift_of(ranking: Ranking, appearances: int = 1) -> Column:
    """Return the number of ranks a protocol gained over the given number of appearances."""
    return lag_in_segment(ranking.name, ranking.segment, appearances) - col(
        ranking.name
    )


def get_top_movers(
    rank_changes: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Return each group's largest rises and falls from ``previous_rank`` to ``current_rank``."""
    shift = col("previous_rank") - col("current_rank")
    movers = rank_changes.filter(shift != 0).withColumns(
        {"shift": shift, "direction": when(shift > 0, "up").otherwise("down")}
    )
    group_cols = [SNAPSHOT_TIME, *group_cols, "direction"]
    top_movers = top_n_per_group(
        movers, group_cols, [F.abs("shift").desc(), "id"], count
    )
    return top_movers.select(
        *group_cols, "position", "id", "previous_rank", "current_rank", "shift"
    )


def get_top_movers_by_metric(
    protocols: DataFrame, rankings: dict[str, Ranking], count: int
) -> DataFrame:
    """Return the top movers for rankings of a single segment type, labelled by ``metric``."""
    (segment,) = {ranking.segment for ranking in rankings.values()}
    columns = [segment, *(ranking.metric for ranking in rankings.values())]
    members = protocols.filter(isnotnull(segment))
    ranked = ranks.rank_protocols(members, columns, list(rankings.values()))
    with_previous = ranked.withColumns(
        {
            f"previous_{r.name}": lag_in_segment(r.name, segment)
            for r in rankings.values()
        }
    )
    per_metric = explode_variants(
        {
            "metric": lit(metric),
            "previous_rank": f"previous_{r.name}",
            "current_rank": r.name,
        }
        for metric, r in rankings.items()
    )
    return get_top_movers(
        with_previous.select("*", per_metric), [segment, "metric"], count
    )


def rank_shift(spark: SparkSession, data_dir: str, appearances: int = 1) -> DataFrame:
    """Compute the shift in each of a protocol's six ranks for every snapshot."""
    ranked = ranks.rank_protocols(read_protocols(spark, data_dir), ranks.RANKED_COLUMNS)
    shifts = [
        shift_of(ranking, appearances).alias(ranking.name.replace("rank_", "shift_"))
        for segment in ("native_chain", "category")
        for ranking in ranks.PROTOCOL_RANKINGS
        if ranking.segment == segment
    ]
    # Repartition by protocol only, so the windows for both segment types share one shuffle.
    return ranked.repartition("id").select(
        "id", SNAPSHOT_TIME, "category", "native_chain", *shifts
    )


def category_rank_movers(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top risers and fallers in mcap and TVL rank per category and snapshot."""
    return get_top_movers_by_metric(
        read_protocols(spark, data_dir), CATEGORY_SIZE_RANKINGS, count
    )


def native_chain_rank_movers(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top risers and fallers in mcap and TVL rank per native chain and snapshot."""
    return get_top_movers_by_metric(
        read_protocols(spark, data_dir), NATIVE_CHAIN_SIZE_RANKINGS, count
    )


def chain_rank_movers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top risers and fallers in TVL rank per listed chain and snapshot."""
    deployments = get_deployments(read_protocols(spark, data_dir))
    ranked = ranks.rank_deployments(deployments).withColumnRenamed(
        ranks.TVL_ON_CHAIN.name, "current_rank"
    )
    rank_changes = ranked.withColumn(
        "previous_rank", lag_in_segment("current_rank", "chain")
    )
    return get_top_movers(rank_changes, ["chain"], count)


def segment_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by total mcap and TVL, and compute their rank shifts.

    Categories, native chains and listed chains are ranked separately.
    """
    totals = checkpoint(compute_all_segment_totals(read_protocols(spark, data_dir)))
    key = ["segment_type", "segment"]
    rankings = [
        Ranking(f"rank_{metric}", "segment_type", metric) for metric in ("mcap", "tvl")
    ]
    window = Window.partitionBy(key).orderBy(SNAPSHOT_TIME)
    shifts = {
        f"shift_{r.metric}": lag(r.name).over(window) - col(r.name) for r in rankings
    }
    return rank_segments(totals, rankings, scope=SNAPSHOT_TIME, key=key).withColumns(
        shifts
    )


def off_radar_risers(
    spark: SparkSession, data_dir: str, days: int = 7, leading_ranks: int = 3
) -> DataFrame:
    """Find protocols that were not category leaders and at least halved their rank over ``days``.

    The metric itself must have increased, which excludes gains caused only by others declining.
    """
    closes = filter_to_daily_close(
        read_protocols(spark, data_dir), SNAPSHOT_TIME
    ).filter(isnotnull("category"))
    rankings = list(CATEGORY_SIZE_RANKINGS.values())
    ranked = ranks.rank_protocols(
        closes, ["day", "category", "mcap", "native_tvl"], rankings
    )
    value_cols = [
        name for ranking in rankings for name in (ranking.name, ranking.metric)
    ]
    earlier = value_at_day_offset(struct(*value_cols), ["id", "category"], -days)
    per_metric = explode_variants(
        {
            "metric": lit(metric),
            "category": "category",
            "earlier_rank": f"earlier.{ranking.name}",
            "current_rank": ranking.name,
            "earlier_value": f"earlier.{ranking.metric}",
            "current_value": ranking.metric,
        }
        for metric, ranking in CATEGORY_SIZE_RANKINGS.items()
    )
    rank_changes = ranked.withColumn("earlier", earlier).select("id", "day", per_metric)
    return rank_changes.filter(
        (col("earlier_rank") > leading_ranks)
        & (col("current_rank") * 2 <= col("earlier_rank"))
        & (col("current_value") > col("earlier_value"))
    )


def mover_signal_backtest(
    spark: SparkSession, data_dir: str, days: int = 7, count: int = 5
) -> DataFrame:
    """Backtest whether rank shifts select larger, more persistent risers than percentage changes.

    Each day, both signals pick the top ``count`` risers per category over the past ``days``. The
    report gives the overlap between the signals, and each signal's median pick size and forward
    return over the next ``days``. Medians are exact, as a group has at most ``count`` picks per
    category.
    """
    closes = filter_to_daily_close(read_protocols(spark, data_dir), SNAPSHOT_TIME)
    rankings = list(CATEGORY_SIZE_RANKINGS.values())
    ranked = ranks.rank_protocols(
        closes, ["day", "category", "mcap", "native_tvl"], rankings
    )
    values = struct(
        "category", *(name for r in rankings for name in (r.name, r.metric))
    )
    earlier, later = (
        value_at_day_offset(values, ["id"], offset) for offset in (-days, days)
    )
    per_signal = explode_variants(
        {
            "metric": lit(metric),
            "signal": lit(signal),
            "score": score,
            "size": f"earlier.{r.metric}",
            "value": r.metric,
            "later_value": f"later.{r.metric}",
        }
        for metric, r in CATEGORY_SIZE_RANKINGS.items()
        for signal, score in [
            ("rank", col(f"earlier.{r.name}") - col(r.name)),
            ("percent", relative_change(r.metric, f"earlier.{r.metric}")),
        ]
    )
    candidates = (
        ranked.withColumns({"earlier": earlier, "later": later})
        .filter(col("earlier.category") == col("category"))
        .select("id", "day", "category", per_signal)
        .filter((col("size") > 0) & (col("value") > 0) & (col("score") > 0))
    )
    group_cols = ["day", "metric", "signal"]
    return (
        top_n_per_group(
            candidates, [*group_cols, "category"], [desc("score"), "id"], count
        )
        .withColumn(
            "signals", F.count("*").over(Window.partitionBy("day", "metric", "id"))
        )
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("picks"),
            count_if(col("signals") == 2).alias("shared"),
            median("size").alias("median_size"),
            F.count("later_value").alias("followed"),
            median(relative_change("later_value", "value")).alias("median_return"),
        )
    )
