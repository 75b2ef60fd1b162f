"""Page verdicts: rules by host and path, and the hosts' links where no rule fits. All pages are made up."""

from __future__ import annotations

import re

import pytest

from labelforge.llm import link_trust

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SCHEMA = "page_id long, url string, html string, rule string"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def judged(spark, rules, pages):
    df = spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(pages)], SCHEMA)
    return {r["page_id"]: tuple(r)[1:] for r in link_trust.judge_pages(df, rules).collect()}


def plain(url):
    host, path = "", ""
    if url is not None and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p) for h, p, _ in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None


def test_rules(spark, rules):
    urls = ["https://a.EXAMPLE.net/en/1?x=/de/", "https://example.net/fr/", "http://net/", "http://anet/", "http://x.net",
            "http://x.net?q", "http://b.org/fr/x#y", "http://b.org/frx", "http://notexample.com/de/", "x://Ä.example.com/de/a b",
            None, "", "no scheme.net/", "http://", "http://a.net/://b.org/fr/", "http://x\n.net/y\nz"]
    got = judged(spark, rules, [(u, None) for u in urls])
    assert [got[i][:3] for i in range(len(urls))] == [plain(u) for u in urls]
    verdicts = {h + p: v for h, p, v in RULES}
    assert all(v == verdicts[rule] for _, _, rule, v in got.values() if rule)


def test_distrust_runs_against_links_and_trust_along_them(spark, rules):
    pages = [("http://bad.net/", '<a href="http://victim.com">'), ("http://fan.com/", "<A HREF='//bad.net/x'>"),
             ("http://fan-of-fan.com/", "<a href=http://fan.com>"), ("http://victim.com/", ""),
             ("http://good.org/fr/", '<a href="http://torn.com/">'), ("http://torn.com/", '<a href="http://bad2.net/">'),
             ("http://bad2.net/", ""), ("http://part.example.com/de/1", ""), ("http://part.example.com/en/1", ""),
             ("http://part.example.com/en/2", "")]
    got = [v[3] for _, v in sorted(judged(spark, rules, pages).items())]
    assert got == ["block", "block", "block", "allow", "allow", "allow", "block", "block", "allow", "allow"]


def test_repeated_rows_and_empty_table(spark, rules):
    df = spark.createDataFrame([(1, "http://a.net/", None, None)] * 3 + [(None, None, None, None)], SCHEMA)
    assert sorted(r["verdict"] for r in link_trust.judge_pages(df, rules).collect()) == ["allow", "block", "block", "block"]
    assert link_trust.judge_pages(df.limit(0), rules).count() == 0
