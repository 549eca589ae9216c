"""Judging URLs by a rule list and by a large list of exact addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host, path prefix, verdict); a rule holds for its host and all subdomains.
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
WORDS_PER_BLOCK = 8
MOST_BLOCKS = 1 << 16  # of 8 words each: the filter is never larger than 4 MB
KEYS_PER_BLOCK = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lowered;
    empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str, str]], host: str = "host", path: str = "path") -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    fits = [F.when(((F.col(host) == h) | F.col(host).endswith(f".{h}")) & F.col(path).startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def filter_bits(code: Column) -> list[Column]:
    """For each word of a filter block, the one bit that a key sets there."""
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(code, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
            for k in range(WORDS_PER_BLOCK)]


def blocked_bloom(listed: DataFrame, key: str) -> tuple[DataFrame, int]:
    """A blocked Bloom filter as a table: one row for each used block with its
    words. All bits of a key lie in one block, so a probe is one hash lookup.
    Beyond ``MOST_BLOCKS`` blocks the filter stops growing and passes more
    false positives, which cost time but no correctness."""
    n_blocks = max(1, min(MOST_BLOCKS, -(-listed.count() // KEYS_PER_BLOCK)))
    bits = filter_bits(F.xxhash64(F.lit("bits"), key))
    table = (listed.select(F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("_block"),
                           *[b.alias(f"_w{k}") for k, b in enumerate(bits)])
             .groupBy("_block").agg(*[F.bit_or(f"_w{k}").alias(f"_w{k}") for k in range(WORDS_PER_BLOCK)]))
    return table, n_blocks


def possible_hits(rows: DataFrame, listed: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: false only where ``key`` is not in ``listed``. The
    filter is broadcast, so no row is shuffled."""
    table, n_blocks = blocked_bloom(listed, key)
    hit = F.col("_w0").isNotNull()
    for k, bit in enumerate(filter_bits(F.xxhash64(F.lit("bits"), key))):
        hit = hit & (F.col(f"_w{k}").bitwiseAND(bit) == bit)
    return (rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(n_blocks)))
            .join(F.broadcast(table), "_block", "left").select(*rows.columns, F.coalesce(hit, F.lit(False)).alias(flag)))


def in_list(rows: DataFrame, listed: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``key`` is among the distinct values of
    ``listed``. The filter answers for most rows at once; only its possible hits
    go through an exact hash join, which removes its errors."""
    probed = possible_hits(rows, listed, key, "_possible")
    exact = listed.select(F.col(key).alias("_listed"))
    possible = (probed.where("_possible").join(exact, F.col(key) == F.col("_listed"), "left")
                .select(*rows.columns, F.col("_listed").isNotNull().alias(flag)))
    return possible.unionByName(probed.where("NOT _possible").select(*rows.columns, F.lit(False).alias(flag)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES,
               url: str = "url") -> DataFrame:
    """``pages`` with host, path, canonical address, rule and verdict.

    The longest fitting rule decides; without one, an address in ``listed``
    (column ``address``: host and path, without a slash at its end) is blocked
    and any other allowed. A URL that is null or has no ``://`` has an empty
    host and path; no rule fits it and it is never listed. Repeated rows are
    judged each; columns of ``pages`` named like an output are replaced."""
    added = ["host", "path", "address", "rule", "verdict"]
    located = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    located = located.withColumn("address", F.concat("host", F.regexp_replace("path", "/+$", "")))
    wanted = listed.select("address").where("address != ''").distinct()
    judged = in_list(located, wanted, "address", "_blocked").withColumn("_rule", matching_rule(rules))
    return judged.select(
        *[c for c in pages.columns if c not in added], "host", "path", "address", "_rule.rule",
        F.coalesce("_rule.verdict", F.when(F.col("_blocked"), "block").otherwise("allow")).alias("verdict"))


def ambiguous_addresses(pages: DataFrame, url: str = "url") -> DataFrame:
    """Addresses that the crawl met under several spellings (other scheme, query
    or fragment): traps and session links that a crawl should not follow."""
    address = F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""))
    return (pages.select(address.alias("address"), url).groupBy("address")
            .agg(F.min(url).alias("a"), F.max(url).alias("b")).where("a != b AND address != ''").select("address"))


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict on each page's URL by the default rules, then by the crawl's own
    list of ambiguous addresses."""
    urls = pages.select("page_id", "url")
    return judge_urls(urls, ambiguous_addresses(urls)).select("page_id", "host", "path", "rule", "verdict")
