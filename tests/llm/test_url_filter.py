"""URL verdicts on a whole table, against plain splitting of every URL."""

from __future__ import annotations

import re

from scour.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "com/de/")]


def split(url):
    """Host, path and query of a URL."""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path, _, query = rest[len(host):].partition("#")[0].partition("?")
    return host.lower(), path, query


def page_of(url):
    """One spelling for all URLs of a page."""
    host, path, query = split(url)
    kept = sorted(p for p in query.split("&") if p and not re.match("(utm_[a-z]+|ref|fbclid|gclid)(=|$)", p))
    return host and (re.sub(":(80|443)$", "", host), path.rstrip("/"), tuple(kept))


def plain(url, listed):
    host, path, _ = split(url)
    fitting = [(len(text), text, verdict) for verdict, text in RULES for site, _, start in [text.partition("/")]
               if (host == site or host.endswith("." + site)) and path.startswith("/" + start)]
    if fitting:
        return host, path, *max(fitting)[1:]
    return host, path, None, "block" if page_of(url) and page_of(url) in listed else "allow"


def test_verdicts_equal_plain_splitting(spark, sf0001):
    # Made-up odd URLs next to those of the table.
    odd = [None, "", "no url", "://", "http://", "HTTP://A.Example.ORG/es/x?y#z", "http://x.net?q=1&utm_source=a", "http://x.net:80/?q=1", "http://x.net/#a?b", "a://b://c/d", "http://y.net/p//"]
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").union(
        spark.createDataFrame([(-1 - i, url) for i, url in enumerate(odd)], "page_id long, url string"))
    rows = pages.collect()
    blocked = [r.url for r in rows if r.page_id % 7 == 0] + ["https://x.net/?ref=b&q=1", "http://y.net/p", None]
    listed = {page_of(url) for url in blocked}
    got = url_filter.judge(pages, spark.createDataFrame([(url,) for url in blocked], "url string"), RULES).collect()
    want = {r.page_id: plain(r.url, listed) for r in rows}
    assert {verdict for *_, verdict in want.values()} == {"allow", "block"} and len(got) == len(rows)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == want
    assert url_filter.judge(pages.limit(0), pages.select("url"), RULES).count() == 0
