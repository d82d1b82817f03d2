"""Reports on the raw feeds. Each takes a SparkSession and data directory and returns a DataFrame."""

from rankdrift.plans.correlations import (
    category_correlation,
    category_mcap_panel,
    category_returns,
    leader_coin_correlation,
    rolling_category_correlation,
)
from rankdrift.plans.flows import category_capital_flows, cross_chain_flows
from rankdrift.plans.histories import (
    historical_category_ranks,
    tvl_history_points,
    tvl_reconciliation,
)
from rankdrift.plans.lifecycle import (
    protocol_listing_spells,
    protocol_segment_history,
    protocol_token_families,
)
from rankdrift.plans.listings import category_catalog, top_coins_per_category
from rankdrift.plans.movers import (
    category_rank_movers,
    chain_rank_movers,
    mover_signal_backtest,
    native_chain_rank_movers,
    off_radar_risers,
    rank_shift,
    segment_rank_shift,
)
from rankdrift.plans.portfolios import (
    approx_coin_neighbours,
    correlated_coin_groups,
    leader_portfolio_returns,
    min_variance_portfolios,
)
from rankdrift.plans.prices import (
    align_benchmark_prices,
    coin_benchmark_beta,
    coin_risk_profile,
    price_to_sales,
    screened_price_history,
    snapshot_price_asof,
)
from rankdrift.plans.protocols import (
    chain_tvl_columns,
    chain_tvl_entries,
    clean_protocols,
    protocol_lookup,
)
from rankdrift.plans.ranks import (
    master_table,
    ordinal_chain_ranks,
    ordinal_rank_tables,
    protocol_chain_ranks,
    protocol_ranks,
)
from rankdrift.plans.requests import history_refresh_plan, unresolved_keys
from rankdrift.plans.screens import (
    chain_leaders,
    segment_leaders,
    top_native_chain_members,
    top_segments,
)
from rankdrift.plans.segments import (
    category_agg,
    chain_mcap,
    chain_specific_agg,
    native_chain_agg,
    segment_drilldown,
    segment_mean_ratio,
    segment_share_trend,
)
from rankdrift.plans.sketches import (
    approx_active_protocols,
    approx_tvl_percentile,
    approx_valuation_quantiles,
)

__all__ = [
    "align_benchmark_prices",
    "approx_active_protocols",
    "approx_coin_neighbours",
    "approx_tvl_percentile",
    "approx_valuation_quantiles",
    "category_agg",
    "category_capital_flows",
    "category_catalog",
    "category_correlation",
    "category_mcap_panel",
    "category_rank_movers",
    "category_returns",
    "chain_leaders",
    "chain_mcap",
    "chain_rank_movers",
    "chain_specific_agg",
    "chain_tvl_columns",
    "chain_tvl_entries",
    "clean_protocols",
    "coin_benchmark_beta",
    "coin_risk_profile",
    "correlated_coin_groups",
    "cross_chain_flows",
    "historical_category_ranks",
    "history_refresh_plan",
    "leader_coin_correlation",
    "leader_portfolio_returns",
    "master_table",
    "min_variance_portfolios",
    "mover_signal_backtest",
    "native_chain_agg",
    "native_chain_rank_movers",
    "off_radar_risers",
    "ordinal_chain_ranks",
    "ordinal_rank_tables",
    "price_to_sales",
    "protocol_chain_ranks",
    "protocol_listing_spells",
    "protocol_lookup",
    "protocol_ranks",
    "protocol_segment_history",
    "protocol_token_families",
    "rank_shift",
    "rolling_category_correlation",
    "screened_price_history",
    "segment_drilldown",
    "segment_leaders",
    "segment_mean_ratio",
    "segment_rank_shift",
    "segment_share_trend",
    "snapshot_price_asof",
    "top_coins_per_category",
    "top_native_chain_members",
    "top_segments",
    "tvl_history_points",
    "tvl_reconciliation",
    "unresolved_keys",
]
