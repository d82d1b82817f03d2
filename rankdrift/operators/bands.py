"""Exact ranking within groups that are too large to sort in a single task.

A large group is range-partitioned by its sort order into *bands* of roughly equal row count.
Each band is ranked independently, then offset by the number of ranks in the preceding bands.
Band boundaries come from a sample, which affects only load balancing, not correctness.
They include the row key, so even a value shared by most rows is spread across many bands.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from rankdrift.operators.measures import Ranking
from rankdrift.operators.reshape import explode_variants
from rankdrift.operators.search import with_bucket_index
from rankdrift.operators.sizing import skew_threshold_rows
from rankdrift.runtime import checkpoint

# Boundaries and offsets are broadcast, so cap the band count and use larger bands beyond it.
MAX_BANDS = 200_000
# Bands are hash-partitioned, so each task needs many small bands for the load to balance.
BANDS_PER_TASK = 32
SAMPLES_PER_BAND = 25

_GROUP_COLUMNS = ["ranking", "scope", "segment"]


def rank_in_bands(
    df: DataFrame,
    rankings: Sequence[Ranking],
    scope: str,
    key: str,
    ordinal: bool,
    num_rows: int,
) -> DataFrame:
    """Return ``scope``, ``key`` and the rank columns for each row that has at least one rank.

    ``df`` must be deduplicated, and ``num_rows`` is its approximate row count. Each row is
    exploded into one narrow row per ranking so that all rankings share a single shuffle.
    """
    ranking_variants = explode_variants(
        {"ranking": lit(index), "segment": ranking.segment, "score": ranking.score}
        for index, ranking in enumerate(rankings)
    )
    exploded_df = (
        df.select(col(scope).alias("scope"), col(key).alias("key"), ranking_variants)
        .filter(isnotnull("segment") & (isnotnull("score") | ordinal))
        .withColumn("place", struct(isnull("score").alias("last"), "score", "key"))
    )
    rows_per_band = max(
        skew_threshold_rows(df, num_rows) / BANDS_PER_TASK,
        num_rows * len(rankings) / MAX_BANDS,
    )
    band_window = Window.partitionBy("band", *_GROUP_COLUMNS)
    score_order = asc_nulls_last("score")
    if ordinal:
        local_rank = row_number().over(band_window.orderBy(score_order, "key"))
    else:
        local_rank = dense_rank().over(band_window.orderBy(score_order))
    ranked_df = checkpoint(
        _with_band(exploded_df, rows_per_band).withColumn("rank", local_rank)
    )

    group_rank = col("rank") + coalesce("offset", lit(0))
    rank_columns = (
        F.max(when(col("ranking") == index, group_rank)).alias(ranking.name)
        for index, ranking in enumerate(rankings)
    )
    return (
        ranked_df.join(
            broadcast(_compute_band_offsets(ranked_df, ordinal)),
            [*_GROUP_COLUMNS, "band"],
            "left",
        )
        .groupBy(col("scope").alias(scope), col("key").alias(key))
        .agg(*rank_columns)
    )


def _with_band(df: DataFrame, rows_per_band: float) -> DataFrame:
    """Replace the ``place`` sort key with a ``band`` index. Small groups get a single band."""
    boundaries = checkpoint(
        df.sample(min(SAMPLES_PER_BAND / rows_per_band, 1.0), seed=1)
        .withColumn(
            "number",
            row_number().over(Window.partitionBy(_GROUP_COLUMNS).orderBy("place")),
        )
        .filter(col("number") % SAMPLES_PER_BAND == 0)
        .groupBy(_GROUP_COLUMNS)
        .agg(sort_array(collect_list("place")).alias("limits"))
    )
    max_boundaries = boundaries.agg(F.max(array_size("limits"))).first()[0] or 0
    joined_df = df.join(broadcast(boundaries), _GROUP_COLUMNS, "left")
    return with_bucket_index(joined_df, "band", "place", "limits", max_boundaries).drop(
        "place", "limits"
    )


def _compute_band_offsets(ranked_df: DataFrame, ordinal: bool) -> DataFrame:
    """Return each band's rank offset within its group, omitting zero offsets."""
    band_stats = ranked_df.groupBy(*_GROUP_COLUMNS, "band").agg(
        F.max("rank").alias("ranks"),
        F.min("score").alias("best"),
        F.max("score").alias("worst"),
    )
    group_window = Window.partitionBy(_GROUP_COLUMNS).orderBy("band")
    # A tie that spans two bands counts as a single dense rank.
    tie_spans_bands = lag("worst").over(group_window).eqNullSafe(col("best")) & lit(
        not ordinal
    )
    return (
        band_stats.withColumn("new_ranks", col("ranks") - tie_spans_bands.cast("int"))
        .withColumn("offset", F.sum("new_ranks").over(group_window) - col("ranks"))
        .filter(col("offset") > 0)
        .select(*_GROUP_COLUMNS, "band", "offset")
    )
