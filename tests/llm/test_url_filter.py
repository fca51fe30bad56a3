"""Judging addresses by rules and a list, against a direct computation."""

import random
from urllib.parse import parse_qsl, urlencode, urlsplit

from strata.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "shop.com/fr/sale")]


def spelled_alike(url):
    """The host without www. and the port, the path, and the parameters that matter."""
    parts = urlsplit(url)
    query = sorted((k, v) for k, v in parse_qsl(parts.query) if not k.startswith("utm_") and k != "ref")
    return parts.hostname.removeprefix("www."), parts.path.rstrip("/"), urlencode(query)


def expected(url, listed):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    parts = urlsplit(url)
    host, path = parts.netloc.lower(), parts.path
    fitting = [(len(rule), rule, says) for says, rule in RULES for h, _, p in [rule.partition("/")]
               if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
    if fitting:
        _, rule, says = max(fitting)
        return host, path, rule, says
    return host, path, None, "block" if spelled_alike(url) in listed else "allow"


def test_verdicts_equal_a_direct_computation(spark):
    rng = random.Random(8)
    hosts = ["a.net", "WWW.a.net", "a.net:80", "b.example.org", "notorg", "shop.com", "x.shop.com", "c.com", "é.net"]
    paths = ["", "/", "/fr/sale/1", "/fr/", "/es/1", "/page", "/page/", "/Page", "/en/://x"]
    ends = ["", "#top", "?id=1", "?utm_source=f&id=1", "?b=2&a=1", "?a=1&b=2&ref=x#y", "?"]
    make = lambda: f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(ends)}"
    urls = [None, "", "no scheme", *(make() for _ in range(600))]
    listed = [None, "junk", *(make() for _ in range(60))]
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(urls)],
                                  "page_id long, url string, verdict string, block string").repartition(3)
    blocked = spark.createDataFrame([(u,) for u in listed * 2], "url string")
    keys = {spelled_alike(u) for u in listed if u and "://" in u}
    # One block of the filter is full, so nearly every page is joined with the list.
    for most_blocks in (1, 1 << 18):
        got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, blocked, RULES, most_blocks).collect()}
        assert got == {i: (u, *expected(u, keys)) for i, u in enumerate(urls)}
    assert {"block", "allow"} == {r[4] for r in got.values() if r[3] is None}


def test_empty_tables_and_lists(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (None, "http://a.net/x")], "page_id long, url string")
    assert url_filter.judge_urls(pages.limit(0), pages).count() == 0
    assert [r.verdict for r in url_filter.judge_urls(pages, pages.limit(0)).collect()] == ["allow"] * 2
    assert [r.verdict for r in url_filter.judge_urls(pages, pages).collect()] == ["block"] * 2


def test_the_filter_keeps_every_listed_address(spark):
    addresses = spark.range(3000).selectExpr("concat('host', id, '.net/page') AS canonical")
    words = url_filter.bloom_filter(addresses, 128)
    bits = url_filter._bits("canonical")
    both = addresses.withColumn("block", url_filter._block("canonical", 128)).join(words, "block")
    assert both.where(" AND ".join(f"word{i} IS NOT NULL" for i in range(len(bits)))).count() == 3000
    for i, bit in enumerate(bits):
        assert both.where(both[f"word{i}"].bitwiseAND(bit) == 0).count() == 0
