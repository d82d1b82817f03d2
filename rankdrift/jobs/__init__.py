"""Batch jobs that store or export tables. Each is safe to retry after a failure.

Jobs write to the given directory, defaulting to a new directory in shared storage.
"""

from rankdrift.jobs.exports import (
    coin_listing_export,
    market_csv_history,
    market_overview,
    project_sectors,
    protocol_history_export,
    ratio_failures,
    scan_json_records,
)
from rankdrift.jobs.fetching import (
    fetch_category_listings,
    fetch_histories,
    import_fetched_answers,
)
from rankdrift.jobs.quality import staged_quality_checks
from rankdrift.jobs.rebuild import rebuild_rank_history
from rankdrift.jobs.upserts import price_points, protocol_current_upsert

__all__ = [
    "coin_listing_export",
    "fetch_category_listings",
    "fetch_histories",
    "import_fetched_answers",
    "market_csv_history",
    "market_overview",
    "price_points",
    "project_sectors",
    "protocol_current_upsert",
    "protocol_history_export",
    "ratio_failures",
    "rebuild_rank_history",
    "scan_json_records",
    "staged_quality_checks",
]
