"""Judge web pages by their address: a few rules, then a long list of single addresses."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

WORDS = 8  # 64-bit words of a filter block; every address sets one bit in each
#: Query parameters that tell where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else ''."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: str) -> Column:
    """What follows the host, up to a query or fragment; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: str) -> Column:
    """One spelling for all addresses of a page.

    Dropped are the scheme, ``www.``, a default port, a slash at the end, the
    fragment and tracking parameters; other parameters are sorted.  Null if the
    url is null or has no ``://``."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    wanted = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(F.contains(F.col(url), F.lit("://")),
                  F.when(F.size(wanted) > 0, F.concat(page, F.lit("?"), F.array_join(wanted, "&"))).otherwise(page))


def _bits(address: str) -> list[Column]:
    """The bit that an address sets in each word of its block."""
    places = F.xxhash64(address, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(places, 6 * i).bitwiseAND(63).cast("int"))
            for i in range(WORDS)]


def _block(address: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks))


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the column ``canonical``: a row for each block
    of 512 bits that holds any of them."""
    return addresses.groupBy(_block("canonical", blocks).alias("block")).agg(
        *(F.bit_or(bit).alias(f"word{i}") for i, bit in enumerate(_bits("canonical"))))


def rule_for(host: str, path: str, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` that fits and what it says; null if none does.

    A rule is ('allow' or 'block', address), such as ``example.org/en/``.  It
    fits its host and all subdomains, where the path starts as the rule's does.
    Of two equally long ones, the later in the alphabet counts."""
    name = verdict = F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rest = rule.partition("/")
        rule_host = rule_host.lower()
        fits = (((F.col(host) == rule_host) | F.col(host).endswith(f".{rule_host}"))
                & F.col(path).startswith(slash + rest))
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = (),
               most_blocks: int = 1 << 18) -> DataFrame:
    """Allow or block each of ``pages`` (page_id, url).

    The longest fitting rule decides.  Other pages are blocked if ``listed``
    (url) names them in any spelling, and allowed if not:

    1. A blocked Bloom filter of the listed addresses, with about 13 bits for
       each, is broadcast.  It has at most ``most_blocks`` blocks of 64 bytes,
       so it takes 16 MB at most.  A longer list makes it fuller, which lets
       more pages through to the next step but never loses one.
    2. Only pages that pass the filter are joined with the list itself, which
       removes the false positives.

    Returns a row per page: page_id, url, host, path, rule and verdict.  A url
    that is null or has no ``://`` has an empty host and path, and is allowed.
    Null and repeated addresses in the list change nothing; repeated pages are
    judged alike.  Other columns are ignored.  Everything is built-in Spark
    functions.
    """
    addresses = saved(listed.select(canonical("url").alias("canonical")).where("canonical IS NOT NULL").distinct(),
                      "listed-urls")
    blocks = min(most_blocks, 1 << (addresses.count() // 40).bit_length())
    rule, verdict = rule_for("host", "path", rules)
    tested = (pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"),
                           canonical("url").alias("canonical"))
              .withColumns({"rule": rule, "verdict": verdict, "block": _block("canonical", blocks)})
              .join(F.broadcast(bloom_filter(addresses, blocks)), "block", "left"))
    set_bits = [F.col(f"word{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(_bits("canonical"))]
    possible = F.coalesce(F.col("rule").isNull() & F.col("canonical").isNotNull() & reduce(Column.__and__, set_bits),
                          F.lit(False))
    columns = ["page_id", "url", "host", "path", "rule"]
    found = (tested.where(possible).join(addresses.withColumn("blocked", F.lit("block")), "canonical", "left")
             .select(*columns, F.coalesce("blocked", F.lit("allow")).alias("verdict")))
    return found.unionAll(tested.where(~possible).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict")))
