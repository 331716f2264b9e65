"""Tests for URL rule matching against a brute-force scan of all rules. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpora import executed_plan, table, with_clashing_columns

from hoopstats.llm import urls
from hoopstats.llm.queries import URL_RULES
from hoopstats.llm.urls import build_rule_index, apply_url_rules
from support.rows import assert_rows

RULES = "host string, path string, verdict string"


def make_pages(spark, page_urls):
    return with_clashing_columns(table(spark, "url string", zip(page_urls)))


def brute_force_best_rule(rules, host: str, path: str) -> tuple:
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matching_rules)[:1:-1] if matching_rules else (None, "allow")


def test_parses_and_classifies_edge_case_urls(spark):
    long_host = "a." * 100_000 + "net"
    expected = [
        (
            "https://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("http://example.com/de#/", "example.com", "/de", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("://É.org/fr/x://y.net/\n", "É.org", "/fr/x://y.net/\n", "org/fr/", "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/", "http://")
        ],
    ]
    result_df = apply_url_rules(
        make_pages(spark, (row[0] for row in expected)),
        build_rule_index(table(spark, RULES, URL_RULES)),
    )
    assert_rows(result_df, "url host path rule verdict", *expected)
    assert "Exchange" not in executed_plan(result_df)


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["many shards", "colliding digests"]
)
def test_rule_index_matches_brute_force(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(urls, "_digests", np.vectorize(len, otypes=[np.int64]))
    rng = random.Random(4)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/ü"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    index = build_rule_index(
        table(spark, RULES, rules), shard_bytes=10**6 if colliding else 1000
    )
    url_parts = [random_host_and_path() for _ in range(500)]
    expected = [
        (f"http://{host}{path}", *brute_force_best_rule(rules, host, path))
        for host, path in url_parts
    ]
    assert_rows(
        apply_url_rules(make_pages(spark, (row[0] for row in expected)), index),
        "url rule verdict",
        *expected,
    )


def test_handles_edge_case_rules_and_empty_input(spark):
    edge_case_rules = [
        ("A.org", None, "allow"),
        (None, "/", "allow"),
        ("b", ".org", "allow"),
        ("c", "", None),
    ]
    rules_df = table(spark, RULES, edge_case_rules)
    pages_df = make_pages(spark, ["x://a.org", "x://b.org", "x://c"])
    result_df = apply_url_rules(pages_df, build_rule_index(rules_df), default="block")
    assert_rows(
        result_df, "rule verdict", ("a.org", "allow"), (None, "block"), ("c", "block")
    )
    empty_index = build_rule_index(rules_df.limit(0))
    assert_rows(apply_url_rules(pages_df, empty_index), "verdict", *[("allow",)] * 3)
    assert apply_url_rules(pages_df.limit(0), empty_index).isEmpty()
    with pytest.raises(ValueError, match="max_bytes"):
        build_rule_index(rules_df, max_bytes=10)
