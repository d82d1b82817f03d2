"""Test reports on small market datasets against hand-computed results."""

import pytest

from rankdrift import plans
from rankdrift.plans.protocols import read_protocols
from rankdrift.plans.ranks import MCAP_IN_CATEGORY
from rankdrift.plans.screens import Screen
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS
from tests.comparison import assert_rows, collect_sorted_rows
from tests.feeds import FeedDirectory, march_time, march_date, make_protocol

MARKET = [
    (
        1,
        1,
        "East",
        "Swap",
        100,
        200,
        ["East", "West"],
        {"East": 70, "West": 30, "staking": 5},
    ),
    (1, 2, "East", "Swap", 50, 200, ["East"], {"East": 50}),
    (1, 3, "East", "Loan", 0, 80, ["East", "North"], {"East": 0}),
    (1, 4, "West", "Swap", 30, None, ["West"], {"West": 30}),
    (1, 5, "East", None, 10, 0, [], {}),
    (2, 1, "East", "Swap", 40, 200, ["East", "West"], {"East": 4, "West": 36}),
    (2, 2, "East", "Swap", 90, 200, ["East"], {"East": 90}),
    (2, 6, "East", "Swap", 60, 20, ["East"], {"East": 60}),
]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    fields = ["chain", "category", "tvl", "mcap", "chains", "chain_tvls"]
    rows = [
        make_protocol(protocol_id, march_time(day), **dict(zip(fields, values)))
        for day, protocol_id, *values in MARKET
    ]
    return FeedDirectory(tmp_path_factory.mktemp("market")).deliver(
        PROTOCOL_SNAPSHOTS, rows * 2
    )


@pytest.fixture
def snapshot(spark, market):
    """Return a function that selects columns from a report for one day's snapshot."""

    def select_snapshot(report, day: int, *columns: str):
        df = report(spark, market)
        return df.filter(df.ingestion_time == f"{march_date(day)}T00:00:00Z").select(
            *columns
        )

    return select_snapshot


def test_protocol_ranks_computes_six_dense_ranks(snapshot):
    ranks_df = snapshot(plans.protocol_ranks, 1, "*")
    assert_rows(
        ranks_df.select("id", "mcap_nativetvl", ranks_df.colRegex("`rank_.*`")),
        [
            ("1", 2.0, 1, 1, 1, 1, 2, 1),
            ("2", 4.0, 1, 2, 1, 2, 3, 2),
            ("3", None, 2, 4, 1, 1, None, None),
            ("4", None, None, 1, None, 3, None, None),
            ("5", 0.0, 3, 3, None, None, 1, None),
        ],
    )


def test_chain_rows_are_derived_from_chains_array(snapshot):
    assert_rows(
        snapshot(
            plans.protocol_chain_ranks, 1, "id", "chains", "tvl_chain_specific", "rank"
        ),
        [
            ("1", "East", 70.0, 1),
            ("1", "West", 30.0, 1),
            ("2", "East", 50.0, 2),
            ("3", "East", 0.0, 3),
            ("3", "North", None, None),
            ("4", "West", 30.0, 1),
            ("5", None, None, None),
        ],
    )


def test_segment_totals_skip_nulls(snapshot):
    native_chains_df = snapshot(
        plans.native_chain_agg, 1, "native_chain", "mcap", "native_tvl"
    )
    assert_rows(native_chains_df, [("East", 480.0, 160.0), ("West", 0.0, 30.0)])
    categories_df = snapshot(plans.category_agg, 1, "category", "mcap", "native_tvl")
    assert_rows(categories_df, [("Swap", 400.0, 180.0), ("Loan", 80.0, 0.0)])
    chains_df = snapshot(plans.chain_specific_agg, 1, "chains", "tvl_chain_specific")
    assert_rows(chains_df, [("East", 120.0), ("West", 60.0), ("North", 0.0)])


def test_rank_shift_is_positive_for_improved_rank_and_null_for_new_protocol(snapshot):
    shifts_df = snapshot(plans.rank_shift, 2, "id", "shift_tvl_cat")
    assert_rows(shifts_df, [("1", -2), ("2", 1), ("6", None)])


def test_capital_flows_reconcile_with_tvl_change(spark, market):
    assert_rows(
        plans.category_capital_flows(spark, market),
        [
            (march_date(2), "Swap", 180.0, 40.0, 60.0, 60.0, 30.0, 190.0),
            (march_date(2), "Loan", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows(
        plans.cross_chain_flows(spark, market),
        [(march_date(2), "East", "West", 6.0, 1)],
    )


def test_screen_can_select_smallest_segments(spark, market):
    screen = Screen(
        MCAP_IN_CATEGORY, "mcap", top_segments=1, top_ranks=1, largest_first=False
    )
    leaders_df = screen.leaders(read_protocols(spark, market)).select(
        "ingestion_time", "id"
    )
    assert_rows(
        leaders_df, [(march_time(1), "3"), (march_time(2), "1"), (march_time(2), "2")]
    )


def test_screen_can_override_segment_type(spark, market):
    screen = Screen(
        MCAP_IN_CATEGORY, "mcap", top_segments=2, top_ranks=1, segment_type="chain"
    )
    leaders_df = screen.leaders(read_protocols(spark, market))
    second_day_df = leaders_df.filter(
        leaders_df.ingestion_time == "2022-03-02T00:00:00Z"
    )
    assert_rows(
        second_day_df.select("chain", "id"),
        [("East", "1"), ("East", "2"), ("West", "1")],
    )


def test_unknown_segment_type_raises(spark, market):
    with pytest.raises(ValueError, match="segment type"):
        plans.segment_drilldown(spark, market, [("sector", "Swap")])


def test_missing_day_has_zero_return_and_constant_series_has_null_correlation(
    spark, feeds
):
    mcaps = {"A": [100, 110, 99, 118.8], "B": [50, 60, None, 30], "C": [7, 7, 7, 7]}
    rows = [
        make_protocol(category, march_time(day), category=category, mcap=mcap)
        for category, values in mcaps.items()
        for day, mcap in enumerate(values)
        if mcap
    ]
    correlations_df = plans.category_correlation(
        spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows)
    )
    assert collect_sorted_rows(correlations_df) == [
        ("B", "A", 3, pytest.approx(-0.544705, abs=1e-6)),
        ("C", "A", 3, None),
        ("C", "B", 3, None),
    ]
