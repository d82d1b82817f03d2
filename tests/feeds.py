"""Helpers for building small raw feeds. All names and values in the tests are synthetic."""

import json
import os
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankdrift.sources import documents, feeds
from rankdrift.sources.feeds import Feed

ALL_FEEDS = (
    feeds.PROTOCOL_SNAPSHOTS,
    feeds.TVL_HISTORIES,
    feeds.PRICE_CHARTS,
    feeds.COIN_MARKETS,
    feeds.COIN_CATEGORIES,
    feeds.SECTOR_PROJECTS,
    *documents.DOCUMENT_FEEDS,
)

_fetch_ids = count(10**15)


class FeedDirectory:
    """A data directory in which each delivery is written as one Parquet file."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._deliveries = count()

    def deliver(
        self, feed: Feed, rows: Iterable[dict] | pa.Table, days_old: int = 0
    ) -> str:
        """Write rows to a new feed file backdated by ``days_old`` and return the data directory."""
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(list(rows), _arrow_schema(feed.schema))
        feed_dir = Path(feed.path(self.path))
        feed_dir.mkdir(parents=True, exist_ok=True)
        file = feed_dir / f"delivery-{next(self._deliveries)}.parquet"
        pq.write_table(rows, file)
        backdate(file, days_old)
        return self.path


def backdate(file: Path, days: int) -> None:
    mtime = file.stat().st_mtime - timedelta(days=days).total_seconds()
    os.utime(file, (mtime, mtime))


def split_feeds_randomly(
    data_dir: str, source_feeds: Iterable[Feed], num_splits: int
) -> list[dict[Feed, pa.Table]]:
    """Randomly split the feeds' rows, so that each split has late-arriving rows for all days.

    Duplicates of a row may end up in different splits.
    """
    splits = [{} for _ in range(num_splits)]
    for feed in source_feeds:
        table = pq.read_table(feed.path(data_dir))
        split_ids = pa.array(
            random.Random(feed.name).choices(range(num_splits), k=len(table))
        )
        for split_id, split in enumerate(splits):
            split[feed] = table.filter(pc.equal(split_ids, split_id))
    return splits


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, interpreting naive timestamps as UTC."""
    arrow_schema = _arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def march_time(day: int, **offset) -> datetime:
    """Return a naive UTC timestamp on a day of March 2022; day 0 is February 28."""
    return datetime(2022, 2, 28) + timedelta(days=day, **offset)


def march_date(day: int) -> date:
    return march_time(day).date()


def epoch_seconds(time: datetime) -> int:
    return (time - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_protocol(protocol_id: int | str, time: datetime, **fields) -> dict:
    return {"id": str(protocol_id), "ingestion_time": time, **fields}


def make_history(
    slug: str, time: datetime, points: list[tuple] | None, **fields
) -> dict:
    """Build a TVL history row from (time, value) points; None represents a failed fetch."""
    tvl = points and [
        {"date": ts and epoch_seconds(ts), "total_liquidity_usd": value}
        for ts, value in points
    ]
    return {
        "fetch_id": next(_fetch_ids),
        "slug": slug,
        "fetched_at": time,
        "tvl": tvl,
        **fields,
    }


def make_chart(coin: str, time: datetime, points: list[tuple] | None, **fields) -> dict:
    """Build a price chart row from (time, price) points; None represents a failed fetch."""
    prices = points and [[epoch_seconds(ts) * 1000.0, price] for ts, price in points]
    row = {
        "fetch_id": next(_fetch_ids),
        "coin_id": coin,
        "fetched_at": time,
        "prices": prices,
    }
    return row | fields


def make_document(document_id: int, time: datetime, body) -> dict:
    """Build a raw document row for any feed, JSON-encoding a body that is not a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "poll_id": document_id,
        "payload_id": document_id,
        "fetched_at": time,
        "body": text,
    }


def make_global_body(update_time: datetime, usd=None, **fields) -> dict:
    return {
        "data": {
            "updated_at": epoch_seconds(update_time),
            "total_market_cap": {"usd": usd},
            **fields,
        }
    }
