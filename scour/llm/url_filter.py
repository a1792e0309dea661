"""URL filters: declared host and path rules, then a list of blocked canonical URLs behind a blocked Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a filter block: one bit of each is set by a URL.
WORDS = 8
#: The largest filter, in blocks of 64 bytes. It bounds what is broadcast; a longer list only lets more URLs through to the exact join.
MOST_BLOCKS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty for a null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page: no scheme, fragment, default port, tracking parameters or final slash; null if it has no host."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"))), "&")
    bare = F.concat(F.regexp_replace(host(url), r":(80|443)$", ""), F.regexp_replace(path(url), r"/+$", ""))
    return F.when(host(url) != "", F.concat(bare, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _place(url: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The filter block of a URL, and its bit in each word of the block."""
    bits = F.xxhash64(url, F.lit(1))
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]
    return F.pmod(F.xxhash64(url), F.lit(blocks)), masks


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """``block, w0 .. w7``: the filter of the URLs in ``listed``; blocks without a URL have no row."""
    block, masks = _place(F.col("listed"), blocks)
    return listed.groupBy(block.alias("block")).agg(*(F.bit_or(m).alias(f"w{i}") for i, m in enumerate(masks)))


def _rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def judge(pages: DataFrame, blocked: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict``, the last ``allow`` or ``block``.

    ``rules`` are pairs of a verdict and ``host/path``; a rule fits its host and all
    subdomains where the path starts with its own, and the longest one decides.
    Other pages are blocked if their canonical URL is in ``blocked.url``. The filter
    lets most unlisted URLs pass at once; only possible hits go to the exact join,
    which removes false positives. A null URL has an empty host and path, and is allowed.
    """
    listed = blocked.select(canonical(F.col("url")).alias("listed")).where("listed is not null").distinct()
    blocks = min(MOST_BLOCKS, max(1, listed.count() * 12 // (64 * WORDS) + 1))
    url = F.col("url")
    parts = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("canonical"))
    rule, verdict = _rule(rules, F.col("host"), F.col("path"))
    block, masks = _place(F.col("canonical"), blocks)
    probed = parts.select("*", rule.alias("rule"), verdict.alias("ruled"), block.alias("block"), F.array(*masks).alias("masks"))
    held = F.lit(True)
    for i in range(WORDS):
        held &= F.col(f"w{i}").bitwiseAND(F.col("masks")[i]) != 0
    possible = F.coalesce(held, F.lit(False)) & F.col("ruled").isNull()
    seen = probed.join(F.broadcast(bloom_filter(listed, blocks)), "block", "left").withColumn("possible", possible)
    decided = seen.where("not possible").select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("allow")).alias("verdict"))
    hits = seen.where("possible").join(listed, F.col("canonical") == F.col("listed"), "left")
    return decided.union(hits.select("page_id", "host", "path", "rule", F.when(F.col("listed").isNull(), "allow").otherwise("block").alias("verdict")))
