"""Tests for how many times batch loads scan their source feeds and target tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from rankdrift.jobs import tables
from rankdrift.operators import sizing
from rankdrift.sources import documents
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS
from tests.comparison import collect_sorted_rows
from tests.feeds import march_time, make_df, march_date


def count_scans(df: DataFrame) -> Counter:
    """Count scans per feed or table in the optimized plan, excluding cached relations."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = (leaves.apply(i) for i in range(leaves.size()))
    paths = (
        leaf.relation().location().rootPaths().head().toString()
        for leaf in relations
        if leaf.nodeName() == "LogicalRelation"
    )
    return Counter(re.sub("/batch=.*", "", path).rpartition("/")[2] for path in paths)


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Record the feed or table name for each scan in subsequent write, persist and collect calls."""
    scanned_sources = []

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args):
            scanned_sources.extend(
                count_scans(self._df if cls is DataFrameWriter else self).elements()
            )
            return original_method(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet")
    for method_name in ("persist", "collect"):
        spy_on(type(spark.range(0)), method_name)
    return scanned_sources


@pytest.mark.parametrize("scopes", [3, 50_000])
def test_extent_never_underestimates_largest_scope(spark, scopes):
    df = make_df(spark, [(n,) for n in [*range(scopes), 0, None]], "run BIGINT")
    observed_df, observation = sizing.observe_extent(df, "run")
    observed_df.write.format("noop").mode("append").save()
    extent = sizing.Extent.of(observation)
    assert extent.rows == scopes + 2
    assert extent.largest_scope == 2 if scopes == 3 else extent.largest_scope >= 2


def get_write_counts(report_df: DataFrame) -> dict:
    return {
        name: (new_rows, row_count)
        for name, new_rows, row_count, _, _ in collect_sorted_rows(report_df)
        if new_rows or row_count
    }


def count_scanned_rows(plan) -> int:
    """Return the total output row count of the scan nodes in an executed plan."""
    if plan.nodeName().startswith("Scan"):
        return plan.metrics().apply("numOutputRows").value()
    if plan.nodeName().endswith("QueryStage"):
        return count_scanned_rows(plan.plan())
    return sum(
        count_scanned_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
