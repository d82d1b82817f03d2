"""Skew detection: count rows per group to find groups that are too large for one task.

The session config ``spark.rankdrift.taskRows`` sets the maximum number of rows from one group
that a single task should sort or buffer.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

TASK_ROWS_CONF = "spark.rankdrift.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def skew_threshold_rows(df: DataFrame, size: int) -> float:
    """Return the row count above which a group is skewed in a table of ``size`` rows.

    A group is skewed if it exceeds the per-task row limit, or if it exceeds both a tenth of that
    limit and a sixth of the table, which would make its task a straggler.
    """
    task_rows = int(df.sparkSession.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    return min(task_rows, max(task_rows / 10, size / 6))


class Extent(NamedTuple):
    """A table's total row count and an upper bound on the row count of its largest scope."""

    rows: int
    largest_scope: int

    @classmethod
    def of(cls, observation: Observation) -> "Extent":
        """Build an extent from the metrics collected by :func:`observe_extent`."""
        metrics = observation.get
        return cls(metrics["rows"], metrics["largest_scope"] or metrics["rows"])


def observe_extent(df: DataFrame, scope: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the :class:`Extent` of ``df`` when an action runs.

    Scope sizes are estimated with a fixed-size sketch. With thousands of scopes it may overcount
    or return no top item, in which case skew detection just falls back to counting the groups.
    """
    observation = Observation()
    # The sketch counts nulls separately and may rank them above a larger scope; hashes are non-null.
    largest_scope = get(call_function("approx_top_k", xxhash64(scope), lit(1)), 0)[
        "count"
    ]
    metrics = count("*").alias("rows"), largest_scope.alias("largest_scope")
    return df.observe(observation, *metrics), observation


class SkewStats(NamedTuple):
    """A segment column's total row count and its first and last scope with a skewed group."""

    rows: int
    first: Any
    last: Any


def find_skewed_segments(
    df: DataFrame,
    scope: str,
    segments: Sequence[str],
    *,
    null_is_group: bool = False,
    extent: Extent | None = None,
) -> dict[str, SkewStats]:
    """Return skew statistics for each segment column that has a skewed group in any scope.

    A group cannot be larger than its scope, so a known ``extent`` can rule out skew without a scan.
    """
    if extent and extent.largest_scope <= skew_threshold_rows(df, extent.rows):
        return {}
    group_counts = (
        df.select(scope, posexplode(array(*segments)).alias("_type", "_name"))
        .filter(isnotnull("_name") | null_is_group)
        .groupBy(scope, "_type", "_name")
        .agg(count("*").alias("rows"))
    )
    # The table size isn't known yet, so flag scopes using the lowest possible skew threshold.
    candidate_scope = when(col("rows") > skew_threshold_rows(df, size=0), col(scope))
    segment_stats = group_counts.groupBy("_type").agg(
        F.max("rows"), F.sum("rows"), F.min(candidate_scope), F.max(candidate_scope)
    )
    return {
        segments[index]: SkewStats(total_rows, first, last)
        for index, max_group_rows, total_rows, first, last in segment_stats.take(
            len(segments)
        )
        if max_group_rows > skew_threshold_rows(df, total_rows)
    }
