"""Ranks, totals and top-N queries over groups of any size. See :mod:`.measures` for terminology."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    isnotnull,
    lag,
    spark_partition_id,
    struct,
    when,
)

from rankdrift.functions import ColumnOrName
from rankdrift.functions.numbers import total
from rankdrift.operators.bands import rank_in_bands
from rankdrift.operators.joins import join_summary
from rankdrift.operators.measures import Measure, Ranking, Total
from rankdrift.operators.sizing import Extent, find_skewed_segments
from rankdrift.runtime import checkpoint


def rank_segments(
    rows: DataFrame,
    measures: Sequence[Measure],
    *,
    scope: str,
    key: Sequence[str],
    ordinal: bool = False,
    repeats: bool = False,
    sized_by: DataFrame | None = None,
    extent: Extent | None = None,
) -> DataFrame:
    """Add a column for each measure. The value is null where the segment is null.

    Groups are counted first to detect skew. Without skew, all measures of a segment share one
    shuffle. Otherwise only keys and metrics are ranked, with large groups range-partitioned (see
    :mod:`.bands`), and the full rows are shuffled once to join the results back.

    Args:
        scope: A non-null column that, together with a segment, defines a group.
        key: The columns that identify a row within its ``scope``.
        ordinal: Number the rows 1 to n, with null metrics last and ties broken by ``key``. By
            default ranks are dense: ties share a rank, and a null metric gets a null rank.
        repeats: Whether ``rows`` may contain exact duplicates that need to be deduplicated.
        sized_by: A DataFrame with the same keys, segments and metrics that is cheaper to scan.
        extent: The size of the source table, if known.
    """
    output_columns = [*rows.columns, *(measure.name for measure in measures)]
    segments = list(dict.fromkeys(measure.segment for measure in measures))

    def apply_windows(df: DataFrame) -> DataFrame:
        for segment in segments:
            segment_measures = [
                measure for measure in measures if measure.segment == segment
            ]
            df = _with_window_measures(
                df,
                segment_measures,
                scope,
                key,
                ordinal,
                repeats and segment == segments[0],
            )
        return df.select(output_columns)

    sizing_df = rows if sized_by is None else sized_by
    # Null-segment rows are salted by key, which doesn't help if they are duplicates of one row.
    skewed_segments = find_skewed_segments(
        sizing_df, scope, segments, null_is_group=repeats, extent=extent
    )
    if not skewed_segments:
        return apply_windows(rows)

    # Groups never span scopes, so only scopes with skewed groups need the more expensive plan.
    sizes, min_scopes, max_scopes = zip(*skewed_segments.values())
    in_skewed_range = col(scope).between(min(min_scopes), max(max_scopes))
    key_struct = struct(*key).alias("_key")
    input_columns = dict.fromkeys(
        [*segments, *(measure.metric for measure in measures)]
    )
    narrow_df = checkpoint(
        sizing_df.filter(in_skewed_range)
        .select(scope, key_struct, *input_columns)
        .distinct()
    )
    skewed_df = rows.filter(in_skewed_range).select("*", key_struct)
    if repeats:
        # Duplicates may be the cause of the skew, so deduplicate map-side before the shuffle.
        skewed_df = skewed_df.dropDuplicates([scope, "_key"])
    measures_df = _compute_skewed_measures(
        narrow_df, measures, scope, ordinal, max(sizes)
    )
    joined_df = skewed_df.join(measures_df, [scope, "_key"], "left").select(
        output_columns
    )
    return apply_windows(rows.filter(~in_skewed_range)).union(joined_df)


def _compute_skewed_measures(
    narrow_df: DataFrame,
    measures: Sequence[Measure],
    scope: str,
    ordinal: bool,
    num_rows: int,
) -> DataFrame:
    """Compute measures per ``scope`` and ``_key`` without shuffling a whole group to one task."""
    result_df = narrow_df
    totals = [measure for measure in measures if isinstance(measure, Total)]
    for segment in dict.fromkeys(measure.segment for measure in totals):
        sums = (total(m.metric).alias(m.name) for m in totals if m.segment == segment)
        result_df = join_summary(
            result_df, narrow_df.groupBy(scope, segment).agg(*sums), [scope, segment]
        )
    if rankings := [measure for measure in measures if isinstance(measure, Ranking)]:
        ranks_df = rank_in_bands(narrow_df, rankings, scope, "_key", ordinal, num_rows)
        result_df = (
            result_df.join(ranks_df, [scope, "_key"], "left") if totals else ranks_df
        )
    return result_df.select(scope, "_key", *(measure.name for measure in measures))


def _with_window_measures(
    rows: DataFrame,
    measures: Sequence[Measure],
    scope: str,
    key: Sequence[str],
    ordinal: bool,
    repeats: bool,
) -> DataFrame:
    """Add the measures of one segment with a single shuffle and one sort per ranking."""
    segment = measures[0].segment
    has_segment = isnotnull(segment)
    # Null-segment rows belong to no group, so salt them to avoid sorting them in one partition.
    rows = rows.withColumn("_scatter", when(~has_segment, F.hash(*key)))
    group_window = Window.partitionBy(scope, segment, "_scatter")
    first_sort_order = [
        measure.order for measure in measures if isinstance(measure, Ranking)
    ][:1]

    if repeats:
        # The first sort makes duplicates adjacent, so deduplication needs no extra shuffle.
        key_struct = struct(*key)
        is_duplicate = key_struct.eqNullSafe(
            lag(key_struct).over(group_window.orderBy(*first_sort_order, *key))
        )
        rows = rows.withColumn("_copy", is_duplicate).filter(~col("_copy"))

    def build_measure_column(measure: Measure) -> Column:
        if isinstance(measure, Total):
            frame = (Window.unboundedPreceding, Window.unboundedFollowing)
            unbounded_window = group_window.orderBy(*first_sort_order).rowsBetween(
                *frame
            )
            return when(has_segment, total(measure.metric, unbounded_window))
        if ordinal:
            rank = F.row_number().over(group_window.orderBy(measure.order, *key))
            return when(has_segment, rank.cast("bigint"))
        rank = dense_rank().over(group_window.orderBy(measure.order))
        return when(has_segment & isnotnull(measure.metric), rank.cast("bigint"))

    return rows.withColumns(
        {measure.name: build_measure_column(measure) for measure in measures}
    )


def top_n_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Filtering on the uncast row number lets Spark limit each group to ``count`` rows per task
    before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    top_df = rows.withColumn(position_col, row_number).filter(
        col(position_col) <= count
    )
    return top_df.withColumn(position_col, col(position_col).cast("bigint"))


def top_ranked(
    rows: DataFrame, ranking: Ranking, count: int, *, scope: str, key: Sequence[str]
) -> DataFrame:
    """Add a dense rank and return the distinct rows ranked at most ``count``, including ties.

    A group's top rows must also be top rows within their own partition, so each partition is
    pre-filtered to reduce the shuffle. The remaining candidates are still checked for skew,
    because they may all be tied.
    """
    rank = col(ranking.name)
    partition_window = Window.partitionBy(scope, ranking.segment, "_task").orderBy(
        ranking.order
    )
    candidates = checkpoint(
        rows.filter(isnotnull(ranking.segment) & isnotnull(ranking.metric))
        .withColumn("_task", spark_partition_id())
        .withColumn(ranking.name, dense_rank().over(partition_window))
        .filter(rank <= count)
        .select(rows.columns)
    )
    ranked_df = rank_segments(candidates, [ranking], scope=scope, key=key, repeats=True)
    return ranked_df.filter(rank <= count)
