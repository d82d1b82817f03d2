"""Tests that exported rows round-trip through files unchanged."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from rankdrift import jobs, plans
from rankdrift.functions.numbers import nullify_non_finite, finite_values
from rankdrift.sinks.exports import export, read_csv, write_json, write_panel
from rankdrift.sources.documents import DEFI_PAYLOADS, GLOBAL_PAYLOADS
from rankdrift.sources.feeds import (
    COIN_MARKETS,
    PRICE_CHARTS,
    PROTOCOL_SNAPSHOTS,
    TVL_HISTORIES,
)
from rankdrift.sources.lake import land_snapshots, read_lake
from tests import odd_rows
from tests.comparison import assert_rows, collect_sorted_rows
from tests.feeds import (
    march_time,
    make_chart,
    epoch_seconds,
    make_df,
    make_history,
    make_protocol,
)


def read_csv_rows(directory: str) -> list[list[str]]:
    """Return the header and sorted rows, using a CSV parser independent of Spark."""
    tables = []
    for path in Path(directory).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            tables.append(list(csv.reader(csv_file)))
    return [tables[0][0], *sorted(row for table in tables for row in table[1:])]


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (
            "a STRING, b STRING",
            [(a, b) for a in odd_rows.TEXTS for b in odd_rows.TEXTS],
        ),
        (
            "a STRING, b STRING",
            [("a", "b"), ("nul\0byte", "\\N"), ("\u2028", "x" * 300_000)],
        ),
        (
            "t TIMESTAMP, x DOUBLE",
            [(march_time(13, microseconds=1), 0.1 + 0.2), (None, 5e-324)],
        ),
        (
            "a ARRAY<DOUBLE>, b ARRAY<STRING>",
            [([], None), ([None, 1.5], odd_rows.TEXTS)],
        ),
        ("a STRING, b STRING", []),
    ],
    ids=["odd text", "header-like and control text", "precision", "lists", "no rows"],
)
def test_csv_and_json_round_trip(spark, target, schema, rows):
    source_df = make_df(spark, rows, schema)
    assert collect_sorted_rows(export(source_df, target)) == collect_sorted_rows(
        source_df
    )
    assert collect_sorted_rows(
        read_csv(spark, f"{target}/csv", source_df.schema)
    ) == collect_sorted_rows(source_df)


def test_export_does_not_overwrite_existing_output(spark, target):
    export(make_df(spark, [(1, 2)], "a INT, b INT"), target)
    with pytest.raises(AnalysisException, match="already exists"):
        export(make_df(spark, [(3, 4)], "a INT, b INT"), target)
    assert read_csv_rows(f"{target}/csv") == [["a", "b"], ["1", "2"]]


def test_partial_export_can_be_retried(spark, target):
    df = make_df(spark, [(1, ""), (2, None)], "a INT, b STRING")
    write_json(df, f"{target}/json")
    Path(target, "csv").mkdir()
    for _ in range(2):
        assert_rows(export(df, target), [(1, ""), (2, None)])
    assert read_csv_rows(f"{target}/csv") == [["a", "b"], ["1", ""], ["2", ""]]


def test_panel_disambiguates_colliding_column_names(spark, target):
    keys = ["", "A", "a", "day", 'v2.`0`,\n"']
    cells = [(1, key, value) for value, key in enumerate(keys)] + [
        (2, "a", 9),
        (2, "A", None),
    ]
    for _ in range(2):
        write_panel(
            make_df(spark, cells, "day INT, key STRING, n INT"),
            "day",
            "key",
            "n",
            target,
        )
    assert read_csv_rows(f"{target}/panel") == [
        ["day", " (2)", "A", "a (2)", "day (2)", keys[-1]],
        ["1", "0", "1", "2", "3", "4"],
        ["2", "", "", "9", "", ""],
    ]


def test_panel_supports_high_cardinality_categories(spark, feeds, target):
    categories = [f"c{n:04}" for n in range(1_001)]
    rows = [
        make_protocol(n, march_time(1), category=category, mcap=n)
        for n, category in enumerate(categories)
    ]
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        [*rows, make_protocol(7, march_time(2), category=categories[-1], mcap=0.5)],
    )
    plans.category_mcap_panel(spark, feeds.path, target)
    assert read_csv_rows(f"{target}/panel") == [
        ["day", *categories],
        ["2022-03-01", *(f"{n}.0" for n in range(1_001))],
        ["2022-03-02", *[""] * 1_000, "0.5"],
    ]


def test_category_totals_are_exported_with_display_headers(spark, feeds, target):
    feeds.deliver(
        PROTOCOL_SNAPSHOTS, [make_protocol(1, march_time(1), category="A, b", mcap=2)]
    )
    plans.category_correlation(spark, feeds.path, target)
    assert read_csv_rows(f"{target}/category_totals") == [
        ["Ingestion Time", "Category", "Mcap", "Native Tvl"],
        ["2022-03-01T00:00:00.000000Z", "A, b", "2.0", "0.0"],
    ]


def test_coin_listings_are_exported_per_category(spark, feeds, target):
    coins = [("a/b", "x", None), ("a/b", "y", 1.0), ("a/b", "z", 1.0), ("c", "x", 5.0)]
    fields = ("category_id", "id", "market_cap")
    feeds.deliver(
        COIN_MARKETS,
        [dict(zip(fields, coin), fetched_at=march_time(1)) for coin in coins],
    )
    jobs.coin_listing_export(
        spark, feeds.path, target, categories=["a/b", "c"], count=2
    )
    rows_by_category = {
        name: read_csv_rows(f"{target}/{name}/csv") for name in ("a%2Fb", "c")
    }
    assert [row[2:4] for row in rows_by_category["a%2Fb"]] == [
        ["id", "position"],
        ["y", "1"],
        ["z", "2"],
    ]
    assert [row[2:4] for row in rows_by_category["c"]] == [
        ["id", "position"],
        ["x", "1"],
    ]


def test_landing_rerun_appends_only_late_rows_including_duplicates(
    spark, feeds, target
):
    row = make_protocol(1, march_time(1), tvl=2.0)
    for batch, expected_count in [
        ([row], 1),
        ([], 1),
        ([row, make_protocol(2, march_time(1), tvl=2.0)], 3),
    ]:
        totals_df = jobs.scan_json_records(
            spark, feeds.deliver(PROTOCOL_SNAPSHOTS, batch), target
        )
        assert_rows(
            totals_df.select("records", "tvl_sum"),
            [(expected_count, 2.0 * expected_count)],
        )


def test_feed_round_trips_through_lake_json_arrays(spark, feeds, target, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = odd_rows.ROWS_BY_FEED[PROTOCOL_SNAPSHOTS]
    raw_df = PROTOCOL_SNAPSHOTS.read(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows))
    land_snapshots(raw_df, target, file_bytes=50_000)

    arrays = [
        json.loads(path.read_bytes()) for path in Path(target).glob("snapshot=*/part-*")
    ]
    assert len(arrays) > len({row["ingestion_time"] for row in rows})
    assert sum(map(len, arrays)) == len(rows)
    finite_columns = nullify_non_finite(raw_df.schema) | {
        "chain_tvls": finite_values("chain_tvls")
    }
    assert_rows(
        read_lake(spark, target),
        collect_sorted_rows(raw_df.withColumns(finite_columns)),
    )


def test_single_input_file_is_landed_by_multiple_tasks(spark, feeds, target, configure):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    configure({f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings})
    rows = [make_protocol(protocol_id, march_time(1)) for protocol_id in range(4_000)]
    land_snapshots(
        PROTOCOL_SNAPSHOTS.read(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows)), target
    )

    arrays = [
        json.loads(path.read_bytes()) for path in Path(target).glob("snapshot=*/part-*")
    ]
    assert max(map(len, arrays)) < sum(map(len, arrays)) == len(rows)


def test_failed_fetch_is_reported_and_preserves_history(spark, feeds, target):
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        [make_protocol(1, march_time(1), slug="a"), make_protocol(2, march_time(1))],
    )
    failed_fetch = make_history(
        "a", march_time(3), None, fetch_id=7, message="slow down"
    )
    feeds.deliver(
        TVL_HISTORIES,
        [
            make_history("a", march_time(2), [(march_time(1), 2.5)]),
            failed_fetch,
            failed_fetch,
        ],
    )
    jobs.protocol_history_export(spark, feeds.path, target)
    assert read_csv_rows(f"{target}/csv")[1:] == [
        ["1", "", "a", "", "", f"[{epoch_seconds(march_time(1))}]", "[2.5]"],
        ["2", "", "", "", "", "", ""],
    ]
    expected_failure = ["a", "2022-03-03T00:00:00.000000Z", "7", "slow down"]
    assert read_csv_rows(f"{target}/failed_fetches")[1:] == [expected_failure]


def test_price_panel_has_one_column_per_fetched_coin(spark, feeds, target):
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        [make_protocol(1, march_time(1), category="A", tvl=1, gecko_id="a.b")],
    )
    prices = {
        "a.b": [(march_time(1), 1.0)],
        "bitcoin": [(march_time(2), 2.0)],
        "ethereum": None,
    }
    feeds.deliver(
        PRICE_CHARTS,
        [make_chart(coin, march_time(5), points) for coin, points in prices.items()],
    )
    plans.screened_price_history(spark, feeds.path, target)
    assert read_csv_rows(f"{target}/panel") == [
        ["price_time", "a.b", "bitcoin"],
        ["2022-03-01T00:00:00.000000Z", "1.0", ""],
        ["2022-03-02T00:00:00.000000Z", "", "2.0"],
    ]
    assert read_csv_rows(f"{target}/unfetched_coins") == [["coin_id"], ["ethereum"]]
