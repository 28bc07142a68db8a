"""URL filtering by rules and by trust that spreads over links between hosts.

Rules name a host (with its subdomains) and the start of a path; the longest
that fits decides. Other URLs are judged by their host, with personalised PageRank
over host edges: readers start on every page, and from a host they go on along one
of its links, or stay for another of its pages, or stop. A host's trust is the share
of its readers who started on an allowed page. Its distrust is the share who started
on a blocked page when links are followed backwards, as who links to bad hosts is
suspect. A rank is shared out over all links of the host that gives it, so a link
from a host that links everywhere is worth little. A host is blocked when its
distrust is more than ``BLOCKED_SHARE`` and more than its trust; a few blocked pages
on it or on a host beside it do not condemn its other pages.

A null URL or one without "://" has an empty host and path and no links. All of
it is DataFrame work; hosts and edges are never collected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import read_table, saved, sized

DAMPING = 0.85
#: Ranks are settled when none changes by more than this share over four rounds.
TOLERANCE = 1e-4
#: A host of one page whose only link leads to a host of one blocked page has a distrust of 0.42.
BLOCKED_SHARE = 0.4
#: A host and the domain above it count as linked both ways by so much of a link.
FAMILY_LINK = 0.1


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))

    lower = F.translate(part("://([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": part("://[^/?#]*([^?#]*)")})


def rule_for(rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = (F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")
        fits = host & F.col("path").startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def host_edges(pages: DataFrame) -> DataFrame:
    """(a, b, links): links from pages of host a to host b, and a weak one each
    way between a host and the domain above it, which its owner controls."""
    pattern = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/"'?#\s>]+)"""
    linked = F.explode(F.regexp_extract_all("html", F.lit(pattern), F.lit(1)))
    links = pages.select(F.col("host").alias("a"), linked.alias("b")).withColumn("b", F.lower("b"))
    links = links.groupBy("a", "b").agg(F.count("*").cast("double").alias("links"))
    hosts = pages.select("host").distinct().where("host like '%.%.%'")
    above = hosts.select(F.col("host").alias("a"), F.regexp_replace("host", r"^[^.]*\.", "").alias("b"), F.lit(FAMILY_LINK).alias("links"))
    family = above.union(above.select(F.col("b").alias("a"), F.col("a").alias("b"), "links"))
    return links.union(family).where("a <> b and a <> ''").groupBy("a", "b").agg(F.sum("links").alias("links"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, rank): each host's seed (kind, host, rank) plus the ranks that
    reach it over edges (kind, a, b, share), each kind on its own, until they settle.
    They do, as the shares that a host gives sum to at most ``DAMPING``."""
    ranks, change = seeds, 1.0
    while change > TOLERANCE:
        before = ranks
        for _ in range(4):
            moved = edges.join(ranks.withColumnRenamed("host", "a"), ["kind", "a"])
            moved = moved.select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = seeds.union(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = saved(ranks, "host_ranks")
        both = ranks.join(before.withColumnRenamed("rank", "old"), ["kind", "host"], "left")
        change = both.agg(F.max(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0))) / F.col("rank"))).first()[0] or 0.0
    return ranks


def host_verdicts(pages: DataFrame) -> DataFrame:
    """(host, trust, distrust), both from 0 to 1, from pages with host, html and ruled verdict."""
    ruled = {k: F.count_if(F.coalesce(F.col("verdict") == k, F.lit(False))).alias(k) for k in ("allow", "block")}
    own = saved(pages.where("host <> ''").groupBy("host").agg(F.count("*").alias("pages"), *ruled.values()), "host_pages")
    # For either direction one rank of the readers who started on marked pages, and one of all readers.
    starts = F.expr("stack(4, 'allow', allow, 'from all', pages, 'block', block, 'to all', pages) as (kind, rank)")
    seeds = own.select("host", starts).where("rank > 0").select("kind", "host", F.col("rank").cast("double").alias("rank"))

    def ways(a: str, b: str, *kinds: str) -> DataFrame:
        return edges.select(F.col(a).alias("a"), F.col(b).alias("b"), "links", F.explode(F.array(*map(F.lit, kinds))).alias("kind"))

    edges = saved(host_edges(pages), "host_edges")
    both = ways("a", "b", "allow", "from all").union(ways("b", "a", "block", "to all"))
    # A page keeps its reader on the host as much as one link leads away. The ranks
    # count arrivals from other hosts only; per_link sums up the stays in between.
    away = both.groupBy("kind", "a").agg(F.sum("links").alias("out"))
    away = away.join(own.select(F.col("host").alias("a"), "pages"), "a", "left")
    away = away.select("kind", "a", (DAMPING / (F.col("out") + (1 - DAMPING) * F.coalesce("pages", F.lit(0)))).alias("per_link"))
    shares = both.join(away, ["kind", "a"]).select("kind", "a", "b", (F.col("links") * F.col("per_link")).alias("share"))
    ranks = spread(saved(shares, "host_shares"), saved(seeds, "host_seeds"))
    by_kind = {k: F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)) for k in ("allow", "from all", "block", "to all")}

    def share(part: str, whole: str) -> Column:
        return F.when(by_kind[whole] > 0, by_kind[part] / by_kind[whole]).otherwise(0.0)

    return ranks.groupBy("host").agg(share("allow", "from all").alias("trust"), share("block", "to all").alias("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` (url, html) with host, path, rule (null if none fits) and verdict."""
    ruled = with_host_and_path(pages).withColumn("__ruled", rule_for(rules))
    hosts = host_verdicts(ruled.select("host", "html", F.col("__ruled.verdict").alias("verdict")))
    bad = saved(hosts.where(F.col("distrust") > F.greatest("trust", F.lit(BLOCKED_SHARE))).select("host", F.lit("block").alias("__by_host")), "blocked_hosts")
    verdict = F.coalesce("__ruled.verdict", "__by_host", F.lit("allow"))
    joined = ruled.join(sized(bad), "host", "left")
    return joined.withColumns({"rule": F.col("__ruled.rule"), "verdict": verdict}).drop("__ruled", "__by_host")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page; repeated rows each get theirs."""
    return judge_urls(read_table(spark, source_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")
