"""Skew-tolerant joins: group summary lookups and as-of joins."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, sequence, struct

from rankdrift.functions.times import subtract_duration, time_bucket
from rankdrift.operators.reshape import union_by_name
from rankdrift.runtime import checkpoint

# Number of time buckets that an as-of join's lookback window is split into.
_BUCKETS_PER_TOLERANCE = 4


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a ``summary`` that has few rows per join key.

    Spark estimates an aggregate's size from its input, so it would shuffle all ``rows`` on a few
    hot keys before discovering that the summary is small. Checkpointing the summary first avoids
    this. Spark broadcasts it if its materialized size is within the broadcast threshold;
    otherwise both sides are shuffled and adaptive query execution splits the skewed partitions.
    """
    return rows.join(checkpoint(summary), list(on), how)


def get_asof_points(
    points: DataFrame,
    runs: DataFrame,
    *,
    key: str,
    time: str,
    at: str,
    tolerance: timedelta
) -> DataFrame:
    """Return each key's latest point as of each distinct ``at`` timestamp in ``runs``.

    A point is valid from its ``time`` until ``tolerance`` has elapsed. Timestamp ties resolve to
    the greatest point, comparing the remaining columns from left to right.

    Each point is joined to the few runs that follow it within the tolerance, and the latest is
    selected using partial aggregation. This avoids sorting each key's history, so a hot key costs
    no more than any other.
    """
    bucket_seconds = max(
        1, math.ceil(tolerance.total_seconds() / _BUCKETS_PER_TOLERANCE)
    )
    lookback_start = subtract_duration(at, tolerance)
    bucket_range = sequence(
        time_bucket(lookback_start, bucket_seconds), time_bucket(at, bucket_seconds)
    )
    run_buckets = runs.select(at).distinct().withColumn("_slot", explode(bucket_range))
    bucketed_points = points.withColumn("_slot", time_bucket(time, bucket_seconds))
    point_struct = struct(
        time, *(name for name in points.columns if name not in (key, time))
    )
    return (
        join_summary(bucketed_points, run_buckets, ["_slot"], "inner")
        .filter(col(time).between(lookback_start, col(at)))
        .groupBy(key, at)
        .agg(F.max(point_struct).alias("point"))
        .select(key, at, "point.*")
    )


def asof_join(
    rows: DataFrame,
    points: DataFrame,
    *,
    key: str,
    time: str,
    at: str,
    tolerance: timedelta
) -> DataFrame:
    """Left-join each distinct row to its latest point as of ``at``, within ``tolerance``.

    ``at`` is the timestamp of the run that produced the row; see :func:`get_asof_points`.
    """
    asof_points = get_asof_points(
        points, rows, key=key, time=time, at=at, tolerance=tolerance
    )
    return join_asof_points(rows, asof_points, key=key, at=at)


def join_asof_points(
    rows: DataFrame, asof_points: DataFrame, *, key: str, at: str
) -> DataFrame:
    """Left-join distinct rows to the output of :func:`get_asof_points`. Null keys skip the join."""
    joined_df = (
        rows.filter(isnotnull(key)).distinct().join(asof_points, [key, at], "left")
    )
    return union_by_name([joined_df, rows.filter(isnull(key)).distinct()])
