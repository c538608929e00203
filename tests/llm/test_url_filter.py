"""Tests for URL rules and host reputation on synthetic crawls."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from casemill.llm import urls
from casemill.llm.queries import URL_RULES
from casemill.llm.url_filter import host_reputation, classify_urls, looks_like_junk
from tests.llm.corpus import assert_keeps_clashing_columns, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def make_crawl(spark, rows):
    return spark.createDataFrame(rows, "url string, bad boolean").coalesce(2)


def make_host_rows(host, bad=0, good=0, unlabelled=0):
    labels = [True] * bad + [False] * good + [None] * unlabelled
    return [(f"https://{host}/page", label) for label in labels]


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://M.Example.org/es/1?x#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=a://b/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_clashing_columns(
        make_crawl(spark, [(row[0], None) for row in expected])
    )
    classified = classify_urls(pages, F.col("bad"), URL_RULES)
    assert_same_rows(
        collect_rows(classified, "url", "host", "path", "rule", "verdict"), expected
    )
    assert_keeps_clashing_columns(classified, "host")


def test_domain_reputation_propagates_to_hosts(spark):
    rows = make_host_rows("unlucky.fine.test", bad=1) + make_host_rows(
        "new.farm.test", unlabelled=1
    )
    for n in range(8):
        rows += make_host_rows(f"h{n}.farm.test", bad=19, good=1) + make_host_rows(
            f"h{n}.fine.test", 1, 19
        )
    verdicts = dict(
        collect_rows(
            classify_urls(make_crawl(spark, rows), F.col("bad")), "host", "verdict"
        )
    )
    blocked = {host for host, verdict in verdicts.items() if verdict == "block"}
    assert blocked == {"new.farm.test", *(f"h{n}.farm.test" for n in range(8))}


def test_siblings_of_one_large_bad_host_are_not_blocked(spark):
    rows = make_host_rows("rogue.mixed.test", bad=4_000) + make_host_rows(
        "new.mixed.test", unlabelled=1
    )
    rows += make_host_rows("quiet.mixed.test", good=20) + make_host_rows(
        "calm.mixed.test", good=20
    )
    blocked = classify_urls(make_crawl(spark, rows), F.col("bad")).filter(
        "verdict = 'block'"
    )
    assert set(collect_rows(blocked, "host")) == {("rogue.mixed.test",)}


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, rows, true_rates = Random(1), [], {}
    for domain in range(60):
        domain_mean = rng.betavariate(2, 4)
        for host in (f"h{n}.d{domain}.test" for n in range(8)):
            true_rates[host] = rng.betavariate(20 * domain_mean, 20 * (1 - domain_mean))
            bad_count = sum(rng.random() < true_rates[host] for _ in range(5))
            rows += make_host_rows(host, bad_count, 5 - bad_count)
    hosts = host_reputation(make_crawl(spark, rows), F.col("bad")).collect()
    shrinkage_error = sum((row.bad_share - true_rates[row.host]) ** 2 for row in hosts)
    raw_error = sum(
        (row.bad / row.labelled - true_rates[row.host]) ** 2 for row in hosts
    )
    assert shrinkage_error < raw_error / 2
    assert (
        0.9
        < sum(row.lower_bound <= true_rates[row.host] for row in hosts) / len(hosts)
        < 0.99
    )


def test_extracts_registered_domains(spark):
    expected = [
        ("", ""),
        ("192.0.2.1:80", "192.0.2.1"),
        ("a.b.example.co.uk", "example.co.uk"),
        ("localhost", "localhost"),
        ("me@www.example.com.:8080", "example.com"),
        ("x.ann.pages.example", "ann.pages.example"),
    ]
    hostname = urls.host_name(F.col("host"))
    domain = urls.registered_domain(
        hostname, urls.public_suffix(hostname, ["pages.example"])
    )
    hosts = spark.createDataFrame(expected, "host string, wanted string")
    assert collect_rows(hosts.select("host", domain)) == expected


def test_detects_junk_content_and_handles_empty_crawl(spark):
    expected = [
        (None, None),
        ("", False),
        ("CASINO", True),
        ("a$$$ b### c", True),
        ("betsy", False),
    ]
    pages = spark.createDataFrame(expected, "html string, wanted boolean")
    assert (
        collect_rows(pages.select("html", looks_like_junk(F.col("html")))) == expected
    )
    assert classify_urls(make_crawl(spark, []), F.col("bad"), URL_RULES).isEmpty()
