"""Test that streams match batch results despite out-of-order data, duplicates and restarts."""

import json
import threading
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from rankdrift import streaming
from rankdrift.jobs import tables
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sources.documents import (
    DEFI_PAYLOADS,
    GLOBAL_PAYLOADS,
    TOTAL_TVL_PAYLOADS,
)
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS
from rankdrift.streaming.market import (
    HOURLY_MARKET,
    HOURLY_MARKET_JOB,
    MARKET_HISTORY_JOB,
)
from tests.comparison import assert_rows
from tests.feeds import (
    march_time,
    make_document,
    make_df,
    make_global_body,
    make_protocol,
)

POLL_FEEDS = [GLOBAL_PAYLOADS, DEFI_PAYLOADS]
FEEDS_BY_STREAM = {
    streaming.stream_market_history: POLL_FEEDS,
    streaming.stream_hourly_market: POLL_FEEDS,
    streaming.stream_feed_coverage: POLL_FEEDS,
    streaming.stream_poll_pairs: POLL_FEEDS,
    streaming.stream_snapshot_tables: [PROTOCOL_SNAPSHOTS],
    streaming.stream_rank_shift: [PROTOCOL_SNAPSHOTS],
    streaming.stream_capital_exodus: [PROTOCOL_SNAPSHOTS],
}


def test_replaying_written_but_unacknowledged_batch_is_idempotent(spark, feeds, target):
    def write_then_fail(load, batch):
        with load.warehouse.load() as inner_load:
            HOURLY_MARKET_JOB.apply(inner_load, batch)
        raise ConnectionError

    for poll_id in (1, 2):
        body = make_global_body(march_time(1, minutes=poll_id), usd=poll_id)
        feeds.deliver(GLOBAL_PAYLOADS, [make_document(poll_id, march_time(2), body)])
    failing_job = replace(HOURLY_MARKET_JOB, apply=write_then_fail)
    warehouse = ParquetWarehouse(spark, target)
    with pytest.raises(StreamingQueryException):
        failing_job.start(
            warehouse, feeds.path, every_seconds=None, batch_bytes=1
        ).awaitTermination()
    assert_rows(warehouse.read(HOURLY_MARKET).select("observations"), [(1,)])
    hourly_df = streaming.stream_hourly_market(spark, feeds.path, target)
    assert_rows(hourly_df, [(march_time(1), 2, 1.0, 2.0, 1.0, 2.0)])


def test_rank_shifts_look_back_beyond_recomputed_days(spark, feeds, target):
    def make_snapshot(day: int, **tvls: float) -> list[dict]:
        return [
            make_protocol(name, march_time(day), category="A", tvl=tvl)
            for name, tvl in tvls.items()
        ]

    for rows in (
        make_snapshot(1, a=3, b=2, c=1) + make_snapshot(9, a=1, b=2),
        make_snapshot(5, a=1, d=2),
        make_snapshot(12, c=5, d=1),
    ):
        shifts_df = streaming.stream_rank_shift(
            spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows), target
        )
    assert_rows(
        shifts_df.dropna().select("id", "ingestion_time", "previous_time", "shift"),
        [
            ("a", march_time(5), march_time(1), -1),
            ("a", march_time(9), march_time(5), 0),
            ("b", march_time(9), march_time(1), 1),
            ("c", march_time(12), march_time(1), 2),
            ("d", march_time(12), march_time(5), -1),
        ],
    )


def test_late_row_rewrites_only_its_day_and_next_observation_days(spark, feeds, target):
    rows = [
        make_protocol("a", march_time(day), category="A", tvl=1) for day in range(1, 7)
    ]
    for batch in (rows, [make_protocol("b", march_time(2), category="A", tvl=2)]):
        feeds.deliver(PROTOCOL_SNAPSHOTS, batch)
        shifts_df = streaming.stream_rank_shift(spark, feeds.path, target)
    changed_df = shifts_df.filter("shift != 0").select("ingestion_time", "shift")
    assert_rows(changed_df, [(march_time(2), -1), (march_time(3), 1)])
    runs_df = (
        ParquetWarehouse(spark, target).runs().filter("table_name = 'rank_shifts'")
    )
    assert_rows(runs_df.select("run", "rows_written"), [(1, 6), (2, 3)])


def test_late_observation_updates_alert_time(spark, feeds, target):
    def ingest_and_get_alerts(tvl_by_day: dict[int, float]):
        feeds.deliver(
            PROTOCOL_SNAPSHOTS,
            [make_protocol(1, march_time(d), tvl=tvl) for d, tvl in tvl_by_day.items()],
        )
        return streaming.stream_capital_exodus(spark, feeds.path, target).drop(
            "id", "category"
        )

    assert_rows(
        ingest_and_get_alerts({1: 100, 8: 50, 15: 20}), [(march_time(8), 50.0, 100.0)]
    )
    assert_rows(ingest_and_get_alerts({3: 40}), [(march_time(3), 40.0, 100.0)])


def test_late_poll_merges_two_coverage_sessions(spark, feeds, target):
    def ingest_and_get_sessions(*offset_seconds: int):
        polls = [
            make_document(s, march_time(2, seconds=s), make_global_body(march_time(1)))
            for s in offset_seconds
        ]
        return streaming.stream_feed_coverage(
            spark, feeds.deliver(GLOBAL_PAYLOADS, polls), target
        )

    start = march_time(2, seconds=-1560)
    end = march_time(2, seconds=1560)
    assert_rows(
        ingest_and_get_sessions(-1560, 1560),
        [(start, start, 1, None), (end, end, 1, 3120)],
    )
    assert_rows(ingest_and_get_sessions(0), [(start, end, 3, None)])


def test_follow_feeds_ingests_new_rows_until_stopped(spark, feeds, target):
    warehouse = ParquetWarehouse(spark, target)
    args = (spark, feeds.deliver(GLOBAL_PAYLOADS, []), target, ["hourly_market"], 1)
    stream_thread = threading.Thread(
        target=streaming.follow_feeds, args=args, daemon=True
    )
    stream_thread.start()
    poll_df = make_df(
        spark,
        [(1, march_time(2), json.dumps(make_global_body(march_time(1), 5)))],
        GLOBAL_PAYLOADS.schema,
    )
    GLOBAL_PAYLOADS.append(poll_df, feeds.path)

    deadline = time.monotonic() + 120
    while warehouse.is_empty(HOURLY_MARKET) and time.monotonic() < deadline:
        time.sleep(0.2)
    for query in spark.streams.active:
        query.stop()
    stream_thread.join(60)
    assert not stream_thread.is_alive()
    assert_rows(warehouse.read(HOURLY_MARKET), [(march_time(1), 1, 5.0, 5.0, 5.0, 5.0)])
