"""Tests for WARC revisit resolution, using synthetic crawl data."""

import random

from pyspark.sql.functions import col

from rankdrift.llm import warc
from rankdrift.llm.warc import canonical_url, parse_records, resolve_revisits
from tests.comparison import assert_rows
from tests.feeds import march_time, make_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_sorted_dicts,
    with_colliding_columns,
)

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def make_record(
    record_type, record_id, url, seconds, status, headers=(), payload=b"", fields=()
) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + payload
    )
    warc_headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {seconds if isinstance(seconds, str) else march_time(13, seconds=seconds).isoformat()}Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def make_response(
    record_id, url, seconds, headers=(), payload=b"page", status=200, fields=()
) -> bytes:
    return make_record(
        "response", record_id, url, seconds, status, headers, payload, fields
    )


def make_revisit(record_id, url, seconds, headers=(), fields=()) -> bytes:
    return make_record(
        "revisit",
        record_id,
        url,
        seconds,
        304,
        headers,
        fields=[REVISIT_PROFILE_HEADER, *fields],
    )


def parse_and_resolve_revisits(spark, records):
    raw_df = with_colliding_columns(
        make_df(spark, [(record,) for record in records], "record BINARY"),
        "outcome",
        "url",
    )
    return resolve_revisits(parse_records(raw_df))


def test_revisit_resolves_to_latest_prior_full_response(spark):
    rng = random.Random(1)

    def random_url_and_time() -> tuple[str, int]:
        return f"http://{rng.choice('aaaabcd')}/", rng.randrange(
            60
        ) * 1_800 + rng.randint(-1, 1)

    responses = [
        (*random_url_and_time(), f"r{n}", rng.choice([200, 200, 404]))
        for n in range(120)
    ]
    revisits = [(*random_url_and_time(), f"v{n}") for n in range(300)]
    records = [
        make_response(record_id, url, seconds, [], record_id.encode(), status)
        for url, seconds, record_id, status in responses
    ]
    records += [
        make_revisit(record_id, url, seconds) for url, seconds, record_id in revisits
    ]
    expected = []
    for url, seconds, record_id in revisits:
        candidates = [
            r[1:3] for r in responses if r[0] == url and r[1] < seconds and r[3] == 200
        ]
        original_id = max(candidates)[1] if candidates else None
        expected.append((record_id, original_id, original_id and original_id.encode()))
    resolved_df = parse_and_resolve_revisits(spark, records * 2).select(
        "record_id", "original_id", "payload"
    )
    assert_rows(resolved_df, expected * 2)


def test_payloads_are_joined_in_batches(spark, monkeypatch):
    original_store, stored_dfs = warc.store, []

    def store_spy(df, **options):
        stored_dfs.append(original_store(df, **options))
        return stored_dfs[-1]

    monkeypatch.setattr(warc, "store", store_spy)
    records = [
        make_response(f"r{n}", f"http://{n}", 0, payload=b"%d" % n) for n in range(200)
    ]
    records += [make_revisit(f"v{n}", f"http://{n}", 1) for n in range(200)]
    resolved_df = parse_and_resolve_revisits(spark, records).select(
        "record_id", "payload"
    )
    assert_rows(resolved_df, [(f"v{n}", b"%d" % n) for n in range(200)])
    batch_sizes = [df.count() for df in stored_dfs if "payload" in df.columns]
    assert max([*batch_sizes, 200 - sum(batch_sizes)]) < 80


def test_cache_validators_determine_outcome(spark):
    strong_etag = 'ETag: "1"'
    weak_etag = 'ETag: W/"1"'
    last_modified = "Last-Modified: Monday"
    cases = [
        ([strong_etag], [strong_etag], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([weak_etag], [strong_etag], "mismatch"),
        ([strong_etag, last_modified], ['ETag: "2"', last_modified], "mismatch"),
        ([last_modified], [strong_etag], "mismatch"),
        ([strong_etag, last_modified], [last_modified], "resolved"),
        ([last_modified], ["Last-Modified: Tuesday"], "mismatch"),
        ([], [], "resolved"),
        ([last_modified], [], "unvalidated"),
    ]
    records = [
        make_response(f"r{n}", f"http://{n}", 0, case[0])
        for n, case in enumerate(cases)
    ]
    records += [
        make_revisit(n, f"http://{n}", 1, case[1]) for n, case in enumerate(cases)
    ]
    records += [
        make_response(
            "r",
            "http://digest",
            0,
            [strong_etag],
            fields=["WARC-Payload-Digest: sha1:A"],
        ),
        make_revisit(
            "digest", "http://digest", 1, [strong_etag], ["WARC-Payload-Digest: sha1:B"]
        ),
    ]
    rows = collect_sorted_dicts(parse_and_resolve_revisits(spark, records), "record_id")
    assert [row["outcome"] for row in rows] == [case[2] for case in cases] + [
        "mismatch"
    ]
    for row in rows:
        expected = (200, b"page") if row["outcome"] == "resolved" else (304, None)
        assert (row["status"], row["payload"]) == expected


def test_merges_only_allowed_headers_and_preserves_full_payload(spark):
    payload = bytes(range(256)) * 8_000 + b"\r\n\r\nend"
    original_headers = [
        "Content-Length: 9",
        "Link: old",
        "X-Hop: old",
        "Server: a\r\n\tb",
        "Link: older",
    ]
    revisit_headers = [
        "content-length: 0",
        "LINK: a:b",
        "Link: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    records = [
        make_response("r", "http://é/", 0, original_headers, payload),
        make_revisit("v", "HTTP://É:80#x", 9, revisit_headers),
    ]
    (row,) = collect_sorted_dicts(
        parse_and_resolve_revisits(spark, records), "record_id"
    )
    assert [tuple(header.values()) for header in row["headers"]] == [
        ("content-length", "9"),
        ("x-hop", "old"),
        ("server", "a b"),
        ("link", "a:b"),
        ("link", "c"),
    ]
    assert row["payload"] == payload and row["canonical_url"] == "http://é/"
    assert_colliding_columns_preserved([row])


def test_malformed_records_are_not_used_as_originals(spark):
    records = [
        *(None, b"", b"\xff\xfe no record"),
        make_response("empty", "http://a", 0, payload=b""),
        make_response("cut off", "http://a", 1, payload=b"x" * 50)[:-20],
        make_response("truncated", "http://a", 2, fields=["WARC-Truncated: length"]),
        make_response("undated", "http://a", "never"),
        make_response("nowhere", "", 0),
        make_record("revisit", "other profile", "http://a", 5, 200),
        make_revisit("good", "http://a", 5),
        make_revisit("no date", "http://a", "never"),
        make_revisit("no url", "", 5),
    ]
    assert_rows(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "outcome", "original_id", "payload"
        ),
        [
            ("good", "resolved", "empty", b""),
            ("no date", "no_original", None, None),
            ("no url", "no_original", None, None),
        ],
    )
    assert parse_and_resolve_revisits(spark, []).count() == 0


def test_canonical_urls(spark):
    cases = [
        ("<HTTPS://User@Example.ORG:443?Q=1#top>", "https://example.org/?Q=1"),
        ("http://example.org:443/A/", "http://example.org:443/A/"),
        ("dns:example.org", None),
        (None, None),
    ]
    urls_df = make_df(spark, cases, "url STRING, expected STRING")
    assert_rows(urls_df.select("url", canonical_url(col("url"))), cases)
