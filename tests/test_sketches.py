"""Test sketch-based estimates against exact results."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from rankdrift import plans
from rankdrift.plain_sql import prepend_shared_definitions
from rankdrift.sources.feeds import PROTOCOL_SNAPSHOTS
from tests.comparison import collect_sorted_rows, run_sql
from tests.feeds import march_time, make_protocol


def run_exact_query(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(prepend_shared_definitions(sql), data_dir).to_pandas()


def test_approx_valuation_quantiles_are_within_rank_error_bound(spark, mixed_dir):
    ratios = run_exact_query(
        """SELECT segment_type, segment, mcap_nativetvl FROM memberships
        WHERE segment_type <> 'chain' AND mcap > 0 AND tvl > 0""",
        mixed_dir,
    ).groupby(["segment_type", "segment"])["mcap_nativetvl"]
    estimates = collect_sorted_rows(plans.approx_valuation_quantiles(spark, mixed_dir))
    assert {row[:2]: row[2] for row in estimates} == ratios.size().to_dict()
    for segment_type, segment, n, *quantiles in estimates:
        sorted_ratios = np.sort(ratios.get_group((segment_type, segment)))
        for probability, quantile in zip([0.1, 0.5, 0.9], quantiles):
            ranks = np.flatnonzero(sorted_ratios == quantile) + 1
            assert np.abs(ranks - probability * n).min() <= 0.001 * n + 1


def test_approx_active_protocols_are_close_to_exact_count(spark, mixed_dir):
    exact_counts_pdf = run_exact_query(
        """WITH active AS (SELECT DISTINCT chain, day, id FROM chain_rows
            WHERE tvl_chain_specific > 0)
        SELECT d.chain, d.day, count(DISTINCT id) AS n
        FROM (SELECT DISTINCT chain, day FROM active) d
        JOIN active a ON a.chain = d.chain AND a.day BETWEEN d.day - 6 AND d.day GROUP BY ALL""",
        mixed_dir,
    )
    merged_pdf = (
        plans.approx_active_protocols(spark, mixed_dir)
        .toPandas()
        .merge(exact_counts_pdf, how="outer")
    )
    assert np.allclose(merged_pdf["active_7d"], merged_pdf["n"], rtol=0.03)


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, feeds, mixed_dir):
    tvls = np.random.default_rng(1).lognormal(3, 3, 30_000).round()
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        [make_protocol(n, march_time(50), tvl=x) for n, x in enumerate(tvls)],
    )
    feeds.deliver(PROTOCOL_SNAPSHOTS, pq.read_table(PROTOCOL_SNAPSHOTS.path(mixed_dir)))

    percentiles_pdf = (
        plans.approx_tvl_percentile(spark, feeds.path).toArrow().to_pandas()
    )
    non_null_tvl_pdf = run_exact_query(
        "SELECT id FROM protocols WHERE native_tvl IS NOT NULL", feeds.path
    )
    assert len(percentiles_pdf) == len(non_null_tvl_pdf)
    for _, snapshot in percentiles_pdf.sort_values("tvl").groupby("ingestion_time"):
        error = snapshot["percentile"] - snapshot["tvl"].rank(method="max", pct=True)
        assert error.abs().max() <= 0.005 + 1 / len(snapshot)
        assert snapshot["percentile"].is_monotonic_increasing
        assert snapshot.groupby("tvl")["percentile"].nunique().max() == 1
