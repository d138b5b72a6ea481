"""Allow or block page URLs by host rules and a list of URLs behind a blocked Bloom filter."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegraph.session import materialize

# (host, path, verdict): a rule covers its host, all subdomains, and paths that start with its path.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Query parameters that only say where a visitor came from.
TRACKING_PARAMETERS = "utm_[a-z]+|ref|gclid|fbclid"

FILTER_WORDS = 4  # 64-bit words in a block; each listed URL sets two bits in every word
BITS_PER_URL = 16
MAX_BROADCAST_BYTES = 64 << 20


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, A-Z lower-cased; empty without `://`."""
    return _lower_ascii(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of one page; null without a host.

    Drops the scheme, a leading `www.`, default ports, the fragment, tracking parameters and
    closing slashes, and lower-cases the host.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), "^www\\.", ""), ":(80|443)$", "")
    query = F.regexp_extract(_after_scheme(url), "^[^?#]*\\?([^#]*)", 1)
    query = F.regexp_replace(query, f"(?:^|(?<=&))(?:{TRACKING_PARAMETERS})=[^&]*(?:&|$)", "")
    query = F.regexp_replace(query, "&$", "")
    page = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(host != "", F.when(query != "", F.concat(page, F.lit("?"), query)).otherwise(page))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], what: str) -> Column:
    """The longest rule that covers (host, path): its text (`what` = "rule") or its verdict; else null."""
    found = F.lit(None).cast("string")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(covers, F.lit(rule_host + rule_path if what == "rule" else verdict)).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _masks(url: Column) -> list[Column]:
    """For each word of a block, the two bits that a URL sets."""
    bits = F.xxhash64(url, F.lit("bits"))
    at = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int") for i in range(2 * FILTER_WORDS)]
    one = F.lit(1).cast("long")
    shift = lambda n: F.call_function("shiftleft", one, n)
    return [shift(at[2 * i]).bitwiseOR(shift(at[2 * i + 1])) for i in range(FILTER_WORDS)]


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of column `listed` as rows (block, w0, w1, ...)."""
    marked = urls.select(_block(F.col("listed"), blocks).alias("block"), *(m.alias(f"m{i}") for i, m in enumerate(_masks(F.col("listed")))))
    return marked.groupBy("block").agg(*(F.bit_or(f"m{i}").alias(f"w{i}") for i in range(FILTER_WORDS)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """(page_id, url, host, path, canonical, rule, listed, verdict) for every row of `pages`.

    A page takes the verdict of the longest host rule that covers it; otherwise it is blocked
    when its canonical URL is in `listed` (column url), else allowed. Each page reads one
    block of the Bloom filter; only possible hits go on to the exact join with the list, so
    most pages are never shuffled and no page is blocked by a false positive. The filter is
    broadcast while it stays below 64 MB and joined by block beyond that.

    Null URLs and URLs without `://` have an empty host and path, fit no rule, and are
    allowed. Repeated pages are judged alike; an empty list blocks nothing.
    """
    names = materialize(listed.select(canonical_url(F.col("url")).alias("listed")).filter("listed is not null").distinct(), "listed-urls")
    blocks = max(1, names.count() * BITS_PER_URL // (64 * FILTER_WORDS))
    bloom = bloom_filter(names, blocks)
    if blocks * 8 * (FILTER_WORDS + 1) <= MAX_BROADCAST_BYTES:
        bloom = F.broadcast(bloom)
    url = F.col("url")
    read = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("canonical"))
    read = read.withColumn("page_block", F.coalesce(_block(F.col("canonical"), blocks), F.lit(0)))
    inside = F.col("canonical").isNotNull()
    for i, mask in enumerate(_masks(F.col("canonical"))):
        inside = inside & (F.col(f"w{i}").bitwiseAND(mask) == mask)
    seen = read.join(bloom, read["page_block"] == bloom["block"], "left").withColumn("possible", F.coalesce(inside, F.lit(False)))
    hits = seen.filter("possible").join(names, F.col("canonical") == F.col("listed"), "left").withColumn("on_list", F.col("listed").isNotNull())
    misses = seen.filter("not possible").withColumn("on_list", F.lit(False))
    columns = ["page_id", "url", "host", "path", "canonical", "on_list"]
    judged = hits.select(columns).unionAll(misses.select(columns))
    host, path = F.col("host"), F.col("path")
    method = F.when(F.col("on_list"), "block").otherwise("allow")
    return judged.select(
        "page_id", "url", "host", "path", "canonical",
        rule_for(host, path, rules, "rule").alias("rule"),
        F.col("on_list").alias("listed"),
        F.coalesce(rule_for(host, path, rules, "verdict"), method).alias("verdict"),
    )
