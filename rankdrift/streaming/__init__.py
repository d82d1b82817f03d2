"""Structured Streaming jobs.

Each ``stream_*`` function processes all available feed data and returns the result.
``follow_feeds`` runs the same jobs indefinitely.
"""

from rankdrift.streaming.market import (
    stream_feed_coverage,
    stream_hourly_market,
    stream_market_history,
    stream_poll_pairs,
)
from rankdrift.streaming.protocols import (
    stream_capital_exodus,
    stream_rank_shift,
    stream_snapshot_tables,
)
from rankdrift.streaming.service import follow_feeds

__all__ = [
    "follow_feeds",
    "stream_capital_exodus",
    "stream_feed_coverage",
    "stream_hourly_market",
    "stream_market_history",
    "stream_poll_pairs",
    "stream_rank_shift",
    "stream_snapshot_tables",
]
