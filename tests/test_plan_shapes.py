"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rankdrift import plans
from rankdrift.operators import sizing
from rankdrift.operators.joins import join_summary
from rankdrift.plans.protocols import read_protocols
from tests.feeds import march_time


@pytest.fixture
def plan_of(spark, mixed_dir, capsys):
    def explain(query) -> str:
        query(spark, mixed_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(plan_of, monkeypatch):
    """Return a function that lists a query's intermediate write plans, then its final plan."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda query: plan_of(query).split("== Physical Plan ==")[1:]


def find_shuffle_inputs(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (plans.clean_protocols, 0),
        (plans.protocol_chain_ranks, 1),
        (plans.tvl_history_points, 1),
        (plans.protocol_ranks, 2),
        (plans.rank_shift, 3),
        (plans.master_table, 3),
    ],
)
def test_plan_has_one_scan_and_no_extra_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )


def test_aggregation_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(plans.category_agg)
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "id",
        "category",
        "tvl",
        "mcap",
        "ingestion_time",
    ]


def test_id_and_time_filters_are_pushed_down(plan_of):
    assert "EqualTo(id,118)" in plan_of(plans.protocol_lookup)
    assert (
        plan_of(plans.segment_drilldown).count("GreaterThanOrEqual(ingestion_time") == 3
    )


@pytest.mark.parametrize("query", [plans.segment_leaders, plans.top_coins_per_category])
def test_top_n_limit_is_applied_before_shuffle(all_plans_of, query):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", "".join(all_plans_of(query))
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.align_benchmark_prices,
        plans.snapshot_price_asof,
        plans.screened_price_history,
    ],
)
def test_price_charts_are_scanned_and_exploded_once(all_plans_of, configure, query):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan_text = "".join(all_plans_of(query))
    assert (
        plan_text.count("price_charts.parquet")
        == plan_text.count("explode(prices")
        == 1
    )


def test_skewed_groups_shuffle_full_rows_once_without_materializing_them(
    all_plans_of, configure
):
    configure({sizing.TASK_ROWS_CONF: 8, "spark.sql.autoBroadcastJoinThreshold": -1})
    *intermediate_plans, final_plan = all_plans_of(plans.protocol_ranks)
    assert intermediate_plans and not any(
        "audit_note" in plan for plan in intermediate_plans
    )
    # During deduplication, full rows are shuffled as aggregation buffers.
    full_row_shuffles = [
        columns
        for columns in find_shuffle_inputs(final_plan)
        if re.search("audit_note|valueSet", columns)
    ]
    # Snapshots without skew keep their two shuffles, which salt rows with a null segment.
    assert ["_scatter" in columns for columns in full_row_shuffles] == [
        True,
        True,
        False,
    ]


def test_summary_is_broadcast_only_if_materialized_size_is_within_threshold(
    plan_of, configure
):
    def make_count_query(*key_cols: str):
        def query(spark, data_dir):
            protocols_df = read_protocols(spark, data_dir)
            return join_summary(
                protocols_df, protocols_df.groupBy(*key_cols).count(), key_cols
            )

        return query

    configure({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    assert "BroadcastExchange" in plan_of(make_count_query("category"))
    assert "BroadcastExchange" not in plan_of(make_count_query("id", "native_tvl"))
