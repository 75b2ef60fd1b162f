"""Allow or block web pages by rules on hosts and paths, and by the company that their hosts keep.

Pages that no rule fits are judged by their host. Trust starts at hosts with allowed pages and follows
links; distrust starts at hosts with blocked pages and runs against links, to those that link there.
Both are personalised PageRank over the hosts' links, worked out with joins and sums alone.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.llm.components import spread_join
from labelforge.session import materialize

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
DAMPING = 0.85  # the share of a host's score that comes from its neighbours
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: str) -> Column:
    """A url's host, lower-cased; empty for null and texts without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, URL, 1)), F.lit(""))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def judge_by_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled`` (its verdict) to rows with ``host`` and ``path``; null where no rule fits.

    A rule (host, path, verdict) fits its host and all subdomains, where the path starts with the rule's. The
    longest wins; of equal ones the first by text. Rules are looked up once per host.
    """
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = F.concat("domain", "path")
    facts = F.struct((-F.length(named)).alias("order"), named.alias("rule"), "path", "verdict")
    by_host = urls.select("host").distinct().withColumn("domain", F.explode(domains)).join(
        rules.withColumnRenamed("host", "domain"), "domain").groupBy("host").agg(
        F.sort_array(F.collect_set(facts)).alias("_rules"))  # as many as there are rules for the host's domains
    fitting = F.filter("_rules", lambda r: F.startswith(F.col("path"), r["path"]))
    found = spread_join(urls, by_host, ["host"], F.struct(*urls.columns), "left")
    found = found.withColumn("_rule", F.get(fitting, F.lit(0)))
    return found.select(*urls.columns, F.col("_rule.rule").alias("rule"), F.col("_rule.verdict").alias("ruled"))


def host_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and ``n``, counted before they are shuffled."""
    targets = F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1)))
    links = pages.select(host_of(url).alias("source"), targets.alias("target"))
    return links.select("source", lower_ascii(F.col("target")).alias("target")).where(
        (F.col("source") != "") & (F.col("source") != F.col("target"))).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n"))


def flows(links: DataFrame) -> DataFrame:
    """What share of a host's score each neighbour gets: trust along links, distrust against them."""
    both = links.select(F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n"))))
    totals = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    return spread_join(both, totals, ["kind", "host"], F.col("to")).select(
        "kind", "host", "to", (F.col("n") / F.col("total")).alias("share"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 0.001,
                 most_rounds: int = 60) -> DataFrame:
    """Scores (kind, host, score) of all hosts that trust or distrust reaches from ``seeds`` (kind, host, seed).

    A host's score is (1 - damping) of its seed plus damping of what its neighbours pass on. Rounds end when no score
    changes by more than ``tolerance``. Each is written to the shared checkpoint folder.
    """
    shares = materialize(flows(links), "host-flows")
    start = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("score"))
    scores = materialize(start, "host-scores")
    if shares.isEmpty():
        return scores
    for _ in range(most_rounds):
        passed = spread_join(shares, scores, ["kind", "host"], F.col("to")).select(
            "kind", F.col("to").alias("host"), (F.col("share") * F.col("score") * damping).alias("score"))
        new = start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        before = scores.withColumnRenamed("score", "before")
        after = materialize(new.join(before, ["kind", "host"], "left"), "host-scores")
        change = after.agg(F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0]
        scores = after.drop("before")
        if change is None or change <= tolerance * (1 - damping):
            break
    return scores


def judge_pages(pages: DataFrame, rules: DataFrame, limit: float = 0.5, page_id: str = "page_id", url: str = "url",
                html: str = "html") -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    A fitting rule decides. Other pages are blocked when their host's distrust exceeds its trust by more than ``limit``
    times what a host has whose pages are all blocked and that nobody links to. A host's seeds are the shares of
    its pages that rules allow and block, so a rule on one folder doesn't condemn a whole host. Pages without a
    host are allowed. Repeated rows are judged alike and returned as often; an empty table gives an empty result.
    """
    urls = pages.select(F.col(page_id).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = materialize(judge_by_rules(urls, rules), "ruled-pages")
    share = ruled.where("host != ''").groupBy("host").agg(
        F.avg(F.coalesce((F.col("ruled") == "allow").cast("double"), F.lit(0.0))).alias("trust"),
        F.avg(F.coalesce((F.col("ruled") == "block").cast("double"), F.lit(0.0))).alias("distrust"))
    seeds = share.unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0")
    scores = spread_trust(seeds, host_links(pages, url, html))
    net = F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(-F.col("score")))
    bad = scores.groupBy("host").agg(net.alias("net")).where(F.col("net") > limit * (1 - DAMPING)).select(
        "host", F.lit("block").alias("judged"))
    return spread_join(ruled, bad, ["host"], F.struct("page_id", "path"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "judged", F.lit("allow")).alias("verdict"))
