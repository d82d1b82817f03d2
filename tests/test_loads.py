"""Tests for batch loads with reruns, incremental input and feed failures."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, translate, when

from rankdrift import jobs, plans
from rankdrift.jobs import quality, rebuild, tables
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sources import documents
from rankdrift.sources.feeds import PRICE_CHARTS, PROTOCOL_SNAPSHOTS
from tests.comparison import assert_rows, collect_sorted_rows
from tests.feeds import march_time, make_chart, epoch_seconds, march_date, make_protocol


def count_completed_runs(warehouse_dir: str) -> int:
    return len(list(Path(warehouse_dir).glob("_runs/*.json")))


def make_tvl_series(*points: tuple[int, float]) -> list[dict]:
    return [
        {"date": epoch_seconds(march_time(day)), "totalLiquidityUSD": value}
        for day, value in points
    ]


def test_late_rows_publish_one_snapshot_and_quarantine_the_next(spark, feeds, target):
    def load_and_count_published(row_counts_by_day: dict[int, int]) -> list[tuple]:
        rows = [
            make_protocol(n, march_time(day), tvl=n)
            for day, count in row_counts_by_day.items()
            for n in range(count)
        ]
        jobs.staged_quality_checks(
            spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows), target
        )
        published_df = warehouse.read(quality.PUBLISHED_SNAPSHOTS)
        return collect_sorted_rows(published_df.groupBy("ingestion_time").count())

    warehouse = ParquetWarehouse(spark, target)
    assert load_and_count_published({1: 4, 2: 1, 3: 2}) == [
        (march_time(1), 4),
        (march_time(3), 2),
    ]
    # The late batch duplicates the on-time row. Both copies are kept, as in a single load.
    assert load_and_count_published({2: 5}) == [(march_time(1), 4), (march_time(2), 6)]
    failure_counts_df = (
        warehouse.read(quality.QUALITY_FAULTS).groupBy("failed_checks").count()
    )
    assert_rows(failure_counts_df, [(["no_segment"], 11)])


def test_rebuild_rewrites_only_changed_days(spark, feeds, target):
    rows = [
        make_protocol(n, march_time(day), category="A", tvl=n)
        for day in (1, 2)
        for n in (1, 2)
    ]
    feeds.deliver(PROTOCOL_SNAPSHOTS, rows)
    warehouse = ParquetWarehouse(spark, target)
    ranks_df = plans.protocol_ranks(spark, feeds.path)
    is_corrupted_day = rebuild.RANK_HISTORY.day == march_date(2)
    with warehouse.load() as load:
        shifted_id = when(is_corrupted_day, translate("id", "12", "23")).otherwise(
            col("id")
        )
        load.append(rebuild.RANK_HISTORY, ranks_df.withColumn("id", shifted_id))

    assert_rows(
        jobs.rebuild_rank_history(spark, feeds.path, target),
        [
            ("1", march_time(2), "A", "inserted", None, 2),
            ("2", march_time(2), "A", "updated", 2, 1),
            ("3", march_time(2), "A", "deleted", 1, None),
        ],
    )
    assert_rows(jobs.rebuild_rank_history(spark, feeds.path, target), [])
    assert_rows(warehouse.runs().select("run", "rows_written"), [(1, 4), (2, 2)])


def test_upsert_does_not_overwrite_newer_record_with_late_row(spark, feeds, target):
    feeds.deliver(PROTOCOL_SNAPSHOTS, [make_protocol(1, march_time(20), tvl=5.0)])
    jobs.protocol_current_upsert(spark, feeds.path, target)
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        [make_protocol(1, march_time(1), name="Old"), make_protocol(2, march_time(19))],
    )
    current_df = jobs.protocol_current_upsert(spark, feeds.path, target)
    assert_rows(
        current_df.select(
            "id", "name", "native_tvl", "first_seen", "last_seen", "active"
        ),
        [
            ("1", None, 5.0, march_time(1), march_time(20), True),
            ("2", None, None, march_time(19), march_time(19), False),
        ],
    )


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "reversed"])
def test_price_merge_is_independent_of_arrival_order(spark, feeds, target, order):
    fetches = [
        make_chart("coin", march_time(5), [(march_time(1), 1.0), (march_time(2), 9.0)]),
        make_chart(
            "coin",
            march_time(6),
            [(march_time(2), 2.0), (march_time(3), 3.0), (march_time(3), 2.5)],
        ),
    ]
    for fetch in [*fetches[::order], fetches[0]]:
        merged_df = jobs.price_points(
            spark, feeds.deliver(PRICE_CHARTS, [fetch]), target
        )
    expected = [
        (march_time(1), 1.0, march_time(5)),
        (march_time(2), 2.0, march_time(6)),
        (march_time(3), 3.0, march_time(6)),
    ]
    assert_rows(merged_df.drop("coin_id"), expected)
    assert count_completed_runs(target) == 2
