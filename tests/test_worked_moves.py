"""Test change-over-time reports against hand-computed results, covering ties, nulls and gaps."""

import pytest

from rankdrift import plans
from rankdrift.plans.requests import Endpoint
from rankdrift.sources.documents import CATEGORY_PAYLOADS
from rankdrift.sources.feeds import (
    COIN_MARKETS,
    PRICE_CHARTS,
    PROTOCOL_SNAPSHOTS,
    SECTOR_PROJECTS,
    TVL_HISTORIES,
)
from tests.comparison import assert_rows
from tests.feeds import (
    march_time,
    make_chart,
    epoch_seconds,
    make_history,
    march_date,
    make_protocol,
)


def make_segment_protocols(
    day: int, segment: str | None = "A", **tvls: float | None
) -> list[dict]:
    """Build protocols with matching id, coin id and slug, using `segment` for all segment types."""
    fields = {"category": segment, "chain": segment, "chains": [segment]}
    return [
        make_protocol(
            name, march_time(day), tvl=tvl, chain_tvls={segment or "": tvl}, **fields
        )
        | {"gecko_id": name, "slug": name}
        for name, tvl in tvls.items()
    ]


@pytest.mark.parametrize(
    "report",
    [
        plans.category_rank_movers,
        plans.native_chain_rank_movers,
        plans.chain_rank_movers,
    ],
)
def test_rank_movers(spark, feeds, report):
    rows = (
        make_segment_protocols(1, a=9, b=5, c=5, d=1, e=None)
        + make_segment_protocols(2, a=1, b=7, c=7, e=3)
        + make_segment_protocols(4, d=2)
    )
    movers_df = report(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows))
    assert_rows(
        movers_df.select(
            "ingestion_time", "direction", "position", "id", "previous_rank", "shift"
        ),
        [
            (march_time(2), "up", 1, "b", 2, 1),
            (march_time(2), "up", 2, "c", 2, 1),
            (march_time(2), "down", 1, "a", 1, -2),
            (march_time(4), "up", 1, "d", 3, 2),
        ],
    )


def test_segment_rank_shift(spark, feeds):
    rows = (
        make_segment_protocols(1, "A", a=2, b=3)
        + make_segment_protocols(1, "B", c=5)
        + make_segment_protocols(1, "C", d=None)
    )
    rows += (
        make_segment_protocols(1, None, e=9)
        + make_segment_protocols(2, "A", a=1)
        + make_segment_protocols(2, "C", d=2)
        + make_segment_protocols(3, "B", c=1)
    )
    shifts_df = plans.segment_rank_shift(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows))
    expected_per_segment_type = [
        (march_time(1), "A", 5.0, 1, None),
        (march_time(1), "B", 5.0, 1, None),
        (march_time(1), "C", 0.0, 2, None),
        (march_time(2), "A", 1.0, 2, -1),
        (march_time(2), "C", 2.0, 1, 1),
        (march_time(3), "B", 1.0, 1, 0),
    ]
    columns = ["ingestion_time", "segment", "tvl", "rank_tvl", "shift_tvl"]
    assert_rows(shifts_df.select(columns), expected_per_segment_type * 3)


def test_off_radar_risers(spark, feeds):
    rows = make_segment_protocols(
        1, a=90, b=80, leader=70, riser=60, shrunk=60, slow=50, unknown=None
    )
    rows += make_segment_protocols(2, gap=1)
    rows += make_segment_protocols(
        8, leader=99, riser=99, unknown=99, gap=99, shrunk=59, slow=51
    )
    risers_df = plans.off_radar_risers(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows))
    assert_rows(risers_df, [("riser", march_date(8), "tvl", "A", 4, 1, 60.0, 99.0)])


def test_master_table(spark, feeds):
    multichain_fields = {
        "chains": ["A", "B", "A"],
        "chain_tvls": {"A": 1.0, "staking": 9.0},
        "mcap": 8.0,
    }
    rows = [
        make_segment_protocols(1, a=4)[0] | multichain_fields,
        *make_segment_protocols(1, b=4, c=None),
        *make_segment_protocols(1, None, d=7),
    ]
    master_df = plans.master_table(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows * 2))
    rank_cols = ["rank_tvl_cat", "rank_mcap_tvl_cat", "rank_tvl_chain_specific"]
    total_cols = [
        "category_agg_tvl",
        "chain_specific_agg_tvl",
        "chain_specific_agg_mcap",
    ]
    assert_rows(
        master_df.select("id", "chain", *rank_cols, *total_cols),
        [
            ("a", "A", 1, 1, 2, 8.0, 5.0, 8.0),
            ("a", "B", 1, 1, None, 8.0, 0.0, 8.0),
            ("b", "A", 1, None, 1, 8.0, 5.0, 8.0),
            ("c", "A", None, None, None, 8.0, 5.0, 8.0),
            ("d", None, None, None, None, None, None, None),
        ],
    )


def test_category_returns(spark, feeds):
    mcaps = [
        (1, "A", 10),
        (2, "A", 10),
        (2, "B", None),
        (4, "B", 4),
        (5, "A", 15),
        (5, "B", 2),
    ]
    rows = [
        make_protocol(name, march_time(day), category=name, mcap=mcap)
        for day, name, mcap in mcaps
    ]
    assert_rows(
        plans.category_returns(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows)),
        [
            ("A", march_date(1), 10.0, False, None, False),
            ("A", march_date(2), 10.0, False, 0.0, False),
            ("A", march_date(4), 10.0, True, 0.0, True),
            ("A", march_date(5), 15.0, False, 0.5, True),
            ("B", march_date(1), None, False, None, False),
            ("B", march_date(2), 0.0, False, None, False),
            ("B", march_date(4), 4.0, False, None, True),
            ("B", march_date(5), 2.0, False, -0.5, True),
        ],
    )


def test_leader_portfolio_returns(spark, feeds):
    rows = (
        make_segment_protocols(1, a=9, b=8, c=7, tied=7, fourth=6)
        + make_segment_protocols(2, a=None)
        + make_segment_protocols(4, a=1)
    )
    prices = {
        "a": {1: 10, 2: 12, 4: 8, 5: 4},
        "tied": {1: 5, 2: 7},
        "fourth": {1: 1, 2: 9},
    }
    prices["b"] = {1: 1, 3: 9}
    charts = [
        make_chart(coin, march_time(9), [(march_time(d), p) for d, p in series.items()])
        for coin, series in prices.items()
    ]
    feeds.deliver(PRICE_CHARTS, charts)
    assert_rows(
        plans.leader_portfolio_returns(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows)),
        [
            (march_date(1), 4, 2, 0.3, 1.3),
            (march_date(2), 0, 0, 0.0, 1.3),
            (march_date(4), 1, 1, -0.5, 0.65),
        ],
    )


def test_tvl_reconciliation(spark, feeds):
    rows = (
        make_segment_protocols(1, a=100, b=0)
        + make_segment_protocols(2, a=80, b=None)
        + make_segment_protocols(5, a=1)
        + [make_protocol("c", march_time(1))]
    )
    points_by_slug = {
        "a": [(march_time(1), 99.0), (march_time(1), 100.0)],
        "b": [(march_time(1), 0.0)],
    }
    feeds.deliver(
        TVL_HISTORIES,
        [
            make_history(slug, march_time(9), points)
            for slug, points in points_by_slug.items()
        ],
    )
    assert_rows(
        plans.tvl_reconciliation(spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows * 2)),
        [("a", 3, 2, 1, 0.2), ("b", 2, 1, 0, 0.0), ("c", 1, 0, 0, None)],
    )


def test_price_to_sales(spark, feeds):
    def make_volume_chart(fetch_day: int, *points: tuple) -> dict:
        row = make_chart("a", march_time(fetch_day), list(points))
        return row | {"total_volumes": row["prices"]}

    earlier_chart = make_volume_chart(
        5,
        (march_time(1), 999.0),
        (march_time(1, hours=9), 500.0),
        (march_time(3), 400.0),
        (march_time(4), None),
    )
    feeds.deliver(
        PRICE_CHARTS,
        [
            earlier_chart,
            make_volume_chart(
                6, (march_time(1, hours=9), 600.0), (march_time(40), 999.0)
            ),
        ],
    )
    fields = ("id", "fetched_at", "fully_diluted_valuation")
    coins = [
        ("a", march_time(1), 1.0),
        ("a", march_time(2), 60.0),
        ("a", march_time(3), None),
        ("b", march_time(1), 5.0),
    ]
    feeds.deliver(
        COIN_MARKETS, [dict(zip(fields, coin), category_id="x") for coin in coins]
    )
    assert_rows(
        plans.price_to_sales(spark, feeds.path),
        [("a", 60.0, 2, 1_000.0, 0.003, 20.0), ("b", 5.0, 0, 0.0, 0.003, None)],
    )


def test_mover_signal_backtest(spark, feeds):
    rows = make_segment_protocols(1, big=100, second=90, tied=90, tiny=1, unknown=None)
    rows += make_segment_protocols(8, big=100, second=180, tied=180, tiny=5, unknown=1)
    rows += make_segment_protocols(15, None, second=90)
    backtest_df = plans.mover_signal_backtest(
        spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows), count=2
    )
    expected_per_signal = [
        ("rank", 2, 1, 90.0, 1, -0.5),
        ("percent", 2, 1, 45.5, 1, -0.5),
    ]
    assert_rows(
        backtest_df,
        [(march_date(8), "tvl", *metrics) for metrics in expected_per_signal],
    )


def test_history_refresh_plan(spark, feeds):
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        make_segment_protocols(1, gone=1) + make_segment_protocols(5, a=1, z=1),
    )
    feeds.deliver(
        TVL_HISTORIES,
        [
            make_history("a", march_time(5), [(march_time(5), 1.0)]),
            make_history("z", march_time(5), None),
        ],
    )
    stale_chart = make_chart(
        "a", march_time(5), [(march_time(3), 1.0), (march_time(5), None)]
    )
    feeds.deliver(
        PRICE_CHARTS,
        [stale_chart, make_chart("bitcoin", march_time(5), [(march_time(5), 1.0)])],
    )
    coin_endpoint = Endpoint(
        "{key}/{currency}/{start}-{end}",
        "eur",
        march_date(2),
        per_batch=2,
        pause_seconds=30,
    )
    refresh_plan_df = plans.history_refresh_plan(
        spark, feeds.path, {"slug": Endpoint("{key}"), "coin": coin_endpoint}
    )
    assert_rows(
        refresh_plan_df.drop("request_key"),
        [
            ("slug", None, "z", 1, 0),
            (
                "coin",
                None,
                f"ethereum/eur/{epoch_seconds(march_time(2))}-{epoch_seconds(march_time(5))}",
                1,
                0,
            ),
            (
                "coin",
                march_time(3),
                f"a/eur/{epoch_seconds(march_time(3))}-{epoch_seconds(march_time(5))}",
                1,
                0,
            ),
            (
                "coin",
                None,
                f"z/eur/{epoch_seconds(march_time(2))}-{epoch_seconds(march_time(5))}",
                2,
                30,
            ),
        ],
    )
