"""Edge-case rows for every feed. All data is synthetic, including the corrupted payloads."""

import json
import random
from math import inf, nan

from rankdrift.sources import documents, feeds
from tests.feeds import (
    march_time,
    make_chart,
    make_document,
    epoch_seconds,
    make_global_body,
    make_history,
    make_protocol,
)

TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    'a "quote", a comma',
    '""',
    "two\nlines",
    "carriage\rreturn\r\n",
    "back\\slash\\",
    "#hash",
    "null",
    "\ufeffmarked",
    "Straße 金庫 🪙",
]
NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -5.0, 0.25, 7.0, 7.0, 3e10]

_CHAINS = [None, "", "Velmora", "velmora", "Velmora ", "Kesh.Net", "\uff5e", "🪙"]
_COINS = [None, "", "bitcoin", "odd-flat", "odd-zigzag", "odd-failed", "odd-unknown"]
_SLUGS = [None, "", "odd", "odd-empty", "odd-failed", "odd/%s"]
_TIMES = [
    *(march_time(day, hours=23) for day in (1, 2, 8, 9, 12, 13, 14)),
    march_time(13, hours=24, microseconds=-1),
    march_time(40),
]


def _make_protocols() -> list[dict]:
    choice = random.Random(1).choice
    ids = [
        *range(900_001, 900_020),
        "0118",
        "",
        " 7",
        "12\n",
        "x1",
        "٣",
        "9" * 18,
        "9" * 19,
    ]
    rows = [
        make_protocol(
            protocol_id,
            ingestion_time,
            name=choice(TEXTS),
            chain=choice(_CHAINS),
            category=choice([None, "", "Swap Venues", "Odd", "odd", "Odd.`v2`", "day"]),
            audits=choice([None, "2", "2", "007", "", "-1", "1.0"]),
            audit_note=choice([*TEXTS, "long " * 8_000]),
            description=choice(TEXTS),
            gecko_id=choice(_COINS),
            cmc_id=choice([None, "", "bitcoin"]),
            slug=choice(_SLUGS),
            chains=choice([None, [], [None], _CHAINS, _CHAINS[2:4] * 2]),
            chain_tvls=choice(
                [None, [], *[[(chain, choice(NUMBERS)) for chain in _CHAINS[1:]]] * 4]
            ),
            **{
                column: choice(NUMBERS)
                for column in ("tvl", "mcap", "change_1d", "staking", "fdv")
            },
        )
        for ingestion_time in _TIMES
        for protocol_id in ids
    ]
    return rows + rows[::7]


def _make_histories() -> list[dict]:
    points = [
        (march_time(i // 2, hours=22), value) for i, value in enumerate(NUMBERS * 3)
    ]
    rows = [
        make_history("odd", march_time(20), [(march_time(1), 99.0)]),
        make_history("odd", march_time(21), [(march_time(1), 98.0)]),
        make_history("odd", march_time(21), [(None, 1.0), *reversed(points)]),
        make_history("odd", march_time(22), None, message="a later failure"),
        make_history("odd-empty", march_time(21), []),
        make_history("odd-failed", march_time(21), None, message="first"),
        make_history("odd-failed", march_time(21), None),
        make_history("", march_time(21), points),
    ]
    return rows * 2


def _make_charts() -> list[dict]:
    noon_ms = epoch_seconds(march_time(3, hours=12)) * 1000.0
    malformed_points = [
        None,
        [],
        [noon_ms],
        [None, 1.0],
        [nan, 1.0],
        [inf, 1.0],
        *([noon_ms, n] for n in NUMBERS),
    ]
    days = range(-30, 15)
    rows = [
        make_chart(
            "odd-flat", march_time(20), [(march_time(day), 2.0) for day in days]
        ),
        make_chart(
            "odd-zigzag",
            march_time(20),
            [(march_time(day), 2.0 + day % 3) for day in days],
        ),
        make_chart(
            "odd-zigzag",
            march_time(21),
            [
                (march_time(4), 0.0),
                (march_time(5), None),
                (march_time(6), 1.0),
                (march_time(6), 1.5),
            ],
        ),
        make_chart("odd-failed", march_time(20), None, message="unknown coin"),
        make_chart(
            "",
            march_time(20),
            None,
            prices=malformed_points,
            total_volumes=malformed_points,
        ),
        make_chart("bitcoin", march_time(20), [(march_time(3, seconds=1), 40_000.0)]),
    ]
    return rows * 2


def _make_listings() -> list[dict]:
    common_fields = {"category_id": "defi-index", "fetched_at": march_time(40)}
    rows = [
        {
            "id": coin_id,
            "name": name,
            "market_cap": market_cap,
            "fully_diluted_valuation": market_cap,
            **common_fields,
        }
        for coin_id, name, market_cap in zip(
            reversed(TEXTS[1:]), TEXTS, NUMBERS + [9.0]
        )
    ]
    return rows * 2


def _make_documents(*bodies) -> list[dict]:
    valid_json = json.dumps(bodies[0])
    corrupted_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "<html>Bad gateway</html>",
        valid_json[:-1],
    ]
    unexpected_bodies = [
        valid_json + "<html>",
        valid_json + valid_json,
        {"error": "no"},
        {"data": None},
        {"data": "text"},
    ]
    rows = [
        make_document(10**15 + i, march_time(13, minutes=i * 70), body)
        for i, body in enumerate([*bodies, *corrupted_bodies, *unexpected_bodies])
    ]
    return rows * 2


_FIELDS = {
    "a": "1.5",
    "b": None,
    "c": "NaN",
    "d": True,
    "e": [1],
    "f": {},
    "": -2,
    "A": "1,5",
}
_CATEGORY = {
    "id": "a",
    "num_tokens": 1.5,
    "last_updated": "2022-03-13T02:30:00.5-03:30",
}

ROWS_BY_FEED = {
    feeds.PROTOCOL_SNAPSHOTS: _make_protocols(),
    feeds.TVL_HISTORIES: _make_histories(),
    feeds.PRICE_CHARTS: _make_charts(),
    feeds.COIN_MARKETS: _make_listings(),
    feeds.COIN_CATEGORIES: [
        {"category_id": f"odd-{i}", "name": name, "details": row["body"]}
        for i, (name, row) in enumerate(
            zip(
                TEXTS,
                _make_documents(
                    {"market_cap": "12", "updated_at": "2022-03-01T01:00:00"}
                ),
            )
        )
    ],
    feeds.SECTOR_PROJECTS: [
        {"name": name, "category": category} for name in TEXTS for category in TEXTS
    ],
    documents.GLOBAL_PAYLOADS: _make_documents(
        make_global_body(
            march_time(13), "12.5", markets=7.0, market_cap_percentage=_FIELDS
        ),
        make_global_body(
            march_time(13),
            0,
            markets=7.5,
            active_cryptocurrencies="8",
            market_cap_percentage=[1],
        ),
        {
            "data": {
                "updated_at": str(epoch_seconds(march_time(2))),
                "total_market_cap": {"USD": 1, "eur": 2},
            }
        },
        {"data": {"updated_at": epoch_seconds(march_time(2)), "total_market_cap": 5}},
        {"data": {"updated_at": "soon"}},
        {"data": [{"updated_at": epoch_seconds(march_time(2))}]},
        [make_global_body(march_time(2), 1)],
    ),
    documents.DEFI_PAYLOADS: _make_documents(
        {
            "data": {
                "defi_dominance": 1.015,
                "defi_market_cap": "0.125",
                "top_coin_name": "",
            }
        },
        {
            "data": {
                "defi_dominance": "Infinity",
                "defi_market_cap": 3,
                "eth_market_cap": {},
            }
        },
        {"data": {}},
        {"data": []},
    ),
    documents.CATEGORY_PAYLOADS: _make_documents(
        {"data": [_CATEGORY, _CATEGORY]},
        {
            "data": [
                None,
                7,
                {},
                {"name": " x ", "num_tokens": "3", "last_updated": "yesterday"},
            ]
        },
        {"data": []},
        {"data": {"id": "a"}},
    ),
    documents.TOTAL_TVL_PAYLOADS: [
        *_make_documents(
            [{"date": epoch_seconds(march_time(50)), "totalLiquidityUSD": "NaN"}],
            [{"date": None}],
        ),
        make_document(
            10**16,
            march_time(60),
            [None, {"date": str(epoch_seconds(march_time(51, hours=1)))}, {"date": 0}],
        ),
    ],
    documents.OVERVIEW_PAYLOADS: _make_documents(
        {
            "All": _FIELDS,
            "None": None,
            "Empty": {},
            "Text": "x",
            "": dict(enumerate(TEXTS)),
        },
        {"All": {"total": 1}, "status": None},
    ),
}
