"""Tests for fetching and importing, using file-backed provider stubs and synthetic responses."""

import json
import uuid
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl

import pytest

from rankdrift import jobs, plans
from rankdrift.sources.feeds import COIN_CATEGORIES, COIN_MARKETS, PROTOCOL_SNAPSHOTS
from rankdrift.sources.fetch import RoutedTransport, UrlTransport, fetch
from tests.comparison import assert_rows
from tests.feeds import march_time, epoch_seconds, make_df, march_date, make_protocol

HISTORY = {
    "name": "extra",
    "tvl": [{"date": epoch_seconds(march_time(1)), "totalLiquidityUSD": 2.5}],
}


def save(path: Path, response) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(response, indent=1), encoding="utf-8")


def test_each_key_is_requested_once_and_failures_are_recorded(
    spark, feeds, target, tmp_path
):
    responses = {
        "protocol/good": json.dumps(HISTORY),
        "protocol/refused": '{"message": "slow down"}',
        "coins/bitcoin/market_chart/range": '{"prices": []}',
    }

    def fake_transport(path: str) -> str | None:
        (tmp_path / f"{uuid.uuid4()}.request").write_text(path)
        if "unreachable" in path:
            raise TimeoutError("no answer")
        return responses.get(path)

    slugs = ["good", "good", "refused", "unreachable", "", None]
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        [make_protocol(n, march_time(1), slug=slug) for n, slug in enumerate(slugs)],
    )
    outcomes_df = jobs.fetch_histories(spark, feeds.path, fake_transport, target)
    assert_rows(
        outcomes_df.drop("kind", "path"),
        [
            ("good", "ok", 1, None),
            ("refused", "error", None, "slow down"),
            ("unreachable", "error", None, "TimeoutError: no answer"),
            ("bitcoin", "ok", 0, None),
            ("ethereum", "missing", None, None),
        ],
    )
    assert outcomes_df.count() == len(list(tmp_path.glob("*.request")))

    jobs.import_fetched_answers(spark, feeds.path, target)
    assert_rows(
        plans.tvl_history_points(spark, feeds.path),
        [("good", march_date(1), march_time(1), 2.5, 1)],
    )
    assert_rows(
        plans.unresolved_keys(spark, feeds.path).select("request_key", "message"),
        [
            ("refused", "slow down"),
            ("unreachable", "TimeoutError: no answer"),
            ("ethereum", None),
        ],
    )


def test_url_transport_escapes_path(spark, tmp_path):
    save(tmp_path / "protocol" / "a b?#", 7)
    requests_df = make_df(spark, [("protocol/a b?#",)], "path STRING")
    assert_rows(
        fetch(requests_df, UrlTransport(tmp_path.as_uri())),
        [("protocol/a b?#", "7", None)],
    )


def test_url_transport_suppresses_only_404_errors(monkeypatch):
    def raise_http_error(request, timeout):
        status = int(
            request.full_url.removeprefix("https://example.org/").removesuffix("?a=b")
        )
        raise HTTPError(request.full_url, status, "refused", {}, None)

    monkeypatch.setattr("rankdrift.sources.fetch.urlopen", raise_http_error)
    transport = UrlTransport("https://example.org", {"a": "b"})
    assert transport("404") is UrlTransport("https://example.org")("404?a=b") is None
    with pytest.raises(HTTPError):
        transport("429")


def test_listing_pagination_stops_at_last_page_or_first_error(
    spark, feeds, target, tmp_path
):
    coin_counts = {"short": 1, "exact": 100, "long": 201, "failing": 500}

    def fake_transport(path: str) -> str | None:
        (tmp_path / f"{uuid.uuid4()}.request").write_text(path)
        query = dict(parse_qsl(path.partition("?")[2]))
        category = query["category"]
        offset = 100 * (int(query["page"]) - 1)
        if category == "failing" and offset:
            raise TimeoutError
        coins = [
            {"id": n, "name": query["vs_currency"]}
            for n in range(coin_counts.get(category, 0))
        ]
        return json.dumps(coins[offset : offset + 100]) if coins else None

    feeds.deliver(
        COIN_CATEGORIES, [{"category_id": name} for name in [*coin_counts, "unknown"]]
    )
    routed_transport = RoutedTransport({"coins": fake_transport})
    coins_df = jobs.fetch_category_listings(
        spark, feeds.path, routed_transport, target, currency="eur"
    )
    assert_rows(
        coins_df.groupBy("category_id", "status", "page", "name").count(),
        [
            ("short", "ok", 1, "eur", 1),
            ("exact", "ok", 1, "eur", 100),
            *(
                ("long", "ok", page, "eur", size)
                for page, size in enumerate([100, 100, 1], 1)
            ),
            ("failing", "ok", 1, "eur", 100),
            ("failing", "error", 2, None, 1),
            ("unknown", "error", 1, None, 1),
        ],
    )
    requested_paths = [path.read_text() for path in tmp_path.glob("*.request")]
    assert len(requested_paths) == len(set(requested_paths)) == 9
