"""Tests for URL filtering rules and host reputation. All URLs are synthetic."""

from __future__ import annotations

import pytest

from flowloom.llm.queries import URL_RULES
from flowloom.llm.url_filter import evaluate_urls
from tests.llm.corpora import make_documents_df


def make_pages_df(spark, rows):
    return make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def make_labelled_urls_df(spark, counts_by_host: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", page < num_good)
        for host, (num_good, total) in counts_by_host.items()
        for page in range(total)
    ]
    return spark.createDataFrame(
        [*rows, ("http://unlabelled.org/", None)], "url string, good boolean"
    )


def test_applies_rules_and_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 500_000
    expected = {
        "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com"
        + long_path: ("example.com", long_path, "example.com/en/", "block"),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, "allow"),
        "see ftp://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://me@É.net:80/es/": ("me@É.net:80", "/es/", None, "allow"),
        "http://[::1]:80/": ("[::1]:80", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected)] * 2 + [(None, None)]
    results = evaluate_urls(
        make_pages_df(spark, rows), make_labelled_urls_df(spark, {}), URL_RULES
    ).collect()
    assert sorted((row[:5] for row in results), key=repr) == sorted(
        ((page_id, *expected[url]) for page_id, url in rows), key=repr
    )


def test_reputation_shrinks_towards_domain_and_suffix_priors(any_scale):
    counts_by_host = {
        f"{host}.good{site}.co.uk": (9, 10) for site in range(6) for host in "abc"
    }
    counts_by_host |= {f"{host}.spam.co.uk": (0, 10) for host in "abcd"} | {
        f"site{site}.zip": (0, 6) for site in range(20)
    }
    counts_by_host |= {
        "unlucky.good0.co.uk": (0, 1),
        "hacked.good1.co.uk": (1, 60),
        "honest.spam.co.uk": (14, 14),
    }
    hosts_by_verdict = {
        "allow": [
            "a.good0.co.uk",
            "unlucky.good0.co.uk",
            "honest.spam.co.uk",
            "new.co.uk",
            "unlabelled.org",
            "[::1]",
        ],
        "block": [
            "a.spam.co.uk",
            "hacked.good1.co.uk",
            "new.site1.zip:8080",
            "new.zip",
        ],
    }
    urls = [
        f"http://{host}/" for hosts in hosts_by_verdict.values() for host in hosts
    ] * 5 + ["http://new.zip/safe/"]
    results = evaluate_urls(
        make_pages_df(any_scale, enumerate(urls)),
        make_labelled_urls_df(any_scale, counts_by_host),
        {"zip/safe/": "allow"},
    ).collect()
    rows_by_host = {row.host: row for row in results if not row.rule}
    assert len(results) == len(urls) and [
        row.verdict for row in results if row.rule
    ] == ["allow"]
    assert all(
        rows_by_host[host].verdict == verdict
        for verdict, hosts in hosts_by_verdict.items()
        for host in hosts
    )
    assert rows_by_host["unlucky.good0.co.uk"].reputation > 0.5
    assert all(0 < row.reputation < row.upper_bound < 1 for row in results)


def test_posterior_for_single_labelled_page(spark):
    (row,) = evaluate_urls(
        make_pages_df(spark, {1: "http://a.b.org/"}),
        make_labelled_urls_df(spark, {"a.b.org": (0, 1)}),
        {},
    ).collect()
    assert row.reputation == pytest.approx(1 / 3 * (10 / 11) ** 3)


def test_empty_table(spark):
    assert (
        evaluate_urls(
            make_pages_df(spark, {}),
            make_labelled_urls_df(spark, {}).limit(0),
            URL_RULES,
        ).collect()
        == []
    )
