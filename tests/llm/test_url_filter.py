"""Tests for the URL filter's range join against brute-force matching. All URLs are synthetic."""

import random

from rankdrift.llm import queries
from rankdrift.llm.url_filter import apply_url_rules
from tests.comparison import assert_matches_sql, assert_rows
from tests.feeds import make_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_sorted_dicts,
    with_colliding_columns,
)

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"


def test_url_verdicts_match_duckdb(spark, corpus_dir):
    verdicts = queries.url_verdicts(spark, corpus_dir)
    assert_matches_sql(verdicts, queries.get_duckdb_sql("url_verdicts"), corpus_dir)


def test_nested_and_tied_rules_across_many_ranges(spark):
    rng = random.Random(1)

    def generate_address() -> tuple[str, str]:
        labels = rng.choices(
            ["a", "ab", "a-b", "é", "😀", "\uffee"], k=rng.randint(1, 4)
        )
        host = ".".join(labels)
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("a/.!é", k=rng.randint(0, 3)))]
        )

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(150)]
    addresses = [generate_address() for _ in range(1_500)] + [generate_address()] * 800
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = make_df(
        spark, enumerate(f"http://{host}{path}?q" for host, path in addresses), PAGES
    )
    assert_rows(
        apply_url_rules(pages, make_df(spark, rules * 2, RULES), "block").drop("url"),
        expected,
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        *queries.URL_RULES,
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/", None),
    ]
    rules += [("NET", None, "block"), ("com", "/#", "block")]
    long_host = "a." * 20_000 + "com"
    long_path = "/de/" + "x" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "x://": ("", "", None, "allow"),
        "HTTP://É.Example.ORG/es/?u=ftp://b": (
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org#/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://com/#": ("com", "/", None, "allow"),
        "http://a.net": ("a.net", "", "net", "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
    }
    pages = with_colliding_columns(
        make_df(spark, enumerate(cases), PAGES), "host", "verdict"
    )
    rows = collect_sorted_dicts(
        apply_url_rules(pages, make_df(spark, rules, RULES)), "page_id"
    )
    assert {
        r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows
    } == cases
    assert_colliding_columns_preserved(rows)


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_df(spark, [], PAGES), make_df(spark, queries.URL_RULES, RULES)
        ).count()
        == 0
    )
    result_df = apply_url_rules(
        make_df(spark, [(None, "x://a/b")], PAGES), make_df(spark, [], RULES)
    )
    assert_rows(result_df, [(None, "x://a/b", "a", "/b", None, "allow")])
