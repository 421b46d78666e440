"""Judge urls by rules and, where none fits, by trust that spreads over links.

Hosts that the rules allow are seeds of trust, hosts that they block are seeds
of distrust. Both spread by personalised PageRank: trust runs along links,
distrust against them, as a site that links to bad hosts is suspect and not
the other way round. A host is blocked when distrust holds the larger part of
what reaches it.

Links to other hosts connect hosts directly. A link inside a site names a
section; hosts built from one template link the same sections, so a section is
a node between them that passes on both trust and distrust. The graph stays as
large as the links themselves, however many hosts share a section.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

#: (host and path, verdict): a rule holds for the host and its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
DAMPING = 0.7
#: Scores are settled when three steps together move no more than this part of them.
SETTLED = 0.001
STEPS_PER_TABLE = 3
BLOCK_ABOVE = 0.5
LINK = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from its slash up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that holds for a url, or null."""
    def holds(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    by_length = sorted((rule for rule, _ in rules), key=len, reverse=True)
    return F.coalesce(*[F.when(holds(rule), F.lit(rule)) for rule in by_length], F.lit(None).cast("string"))


def rule_verdict(rule: Column, rules) -> Column:
    return F.coalesce(*[F.when(rule == name, F.lit(verdict)) for name, verdict in rules], F.lit(None).cast("string"))


def site_links(pages: DataFrame) -> DataFrame:
    """Links counted by host and target: another host, or a section such as ``/news``."""
    target = (F.when(F.col("link").startswith("//"), url_host(F.concat(F.lit("http:"), "link")))
              .when(F.instr("link", "://") > 0, url_host(F.col("link")))
              .when(F.col("link").startswith("/"), F.regexp_extract("link", r"^/[^/?#]*", 0)))
    return (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
            .select("host", target.alias("target"))
            .where("host != '' AND target != '' AND host != target")
            .groupBy("host", "target").agg(F.count(F.lit(1)).alias("links")))


def _shares(links: DataFrame) -> DataFrame:
    """Of what a node passes on, the part that each neighbour gets, for trust and distrust."""
    inside = F.col("target").startswith("/")
    ways = F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("host").alias("src"), F.col("target").alias("dst")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("src"), F.col("host").alias("dst")),
        F.when(inside, F.struct(F.lit("trust").alias("kind"), F.col("target").alias("src"), F.col("host").alias("dst"))),
        F.when(inside, F.struct(F.lit("distrust").alias("kind"), F.col("host").alias("src"), F.col("target").alias("dst"))))
    edges = (links.select("links", F.explode(ways).alias("way")).where("way IS NOT NULL")
             .select("way.kind", "way.src", "way.dst", "links"))
    totals = edges.groupBy("kind", "src").agg(F.sum("links").alias("all_links"))
    return edges.join(totals, ["kind", "src"]).select("kind", "src", "dst", (F.col("links") / F.col("all_links")).alias("share"))


def host_trust(links: DataFrame, seeds: DataFrame, *, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust of every host that a seed reaches.

    ``links`` has ``host``, ``target`` and ``links``; ``seeds`` has ``kind``
    (trust or distrust), ``node`` and ``weight``. Each kind adds up to at most 1
    over all nodes, so the two compare. Each step moves at most ``damping`` times as
    much as the one before, so the scores settle on any graph.
    """
    work = Workspace(links.sparkSession)
    shares = work.keep(_shares(links), "shares")
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("all"))
    start = work.keep(seeds.join(totals, "kind").select("kind", "node", (F.col("weight") / F.col("all")).alias("score")), "start")
    again = start.select("kind", "node", (F.col("score") * (1 - damping)).alias("score"))
    scores, moved, table = start, math.inf, 0
    while moved > settled:
        before, table = scores, table + 1
        for _ in range(STEPS_PER_TABLE):
            passed = (scores.withColumnRenamed("node", "src").join(shares, ["kind", "src"])
                      .select("kind", F.col("dst").alias("node"), (F.col("score") * F.col("share") * damping).alias("score")))
            scores = passed.unionByName(again).groupBy("kind", "node").agg(F.sum("score").alias("score"))
        scores = work.keep(scores, f"scores{table}")
        change = scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("kind", "node").agg(F.sum("score").alias("by"))
        moved = change.agg(F.sum(F.abs("by"))).first()[0] or 0.0
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return (scores.where("NOT startswith(node, '/')").groupBy(F.col("node").alias("host"))
            .agg(part("trust").alias("trust"), part("distrust").alias("distrust")))


def judge_urls(pages: DataFrame, rules=RULES, *, block_above: float = BLOCK_ABOVE) -> DataFrame:
    """Verdict on each url of ``pages`` (``page_id``, ``url``, ``html``).

    Returns a row per row of ``pages``. A null url, or one without ``://``, has
    an empty host and path and is allowed unless a rule says otherwise, as is a
    host that no seed reaches. A null or empty html has no links. ``rules`` is a
    list short enough to write down. Other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = (located.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("by_rule", rule_verdict(F.col("rule"), rules)))
    seeds = (ruled.where("rule IS NOT NULL")
             .groupBy(F.when(F.col("by_rule") == "allow", "trust").otherwise("distrust").alias("kind"),
                      F.col("host").alias("node"))
             .agg(F.count(F.lit(1)).alias("weight")))
    work = Workspace(pages.sparkSession)
    trust = work.keep(host_trust(site_links(pages.select(host.alias("host"), "html")), seeds), "hosts")
    suspect = F.col("distrust") > block_above * (F.col("trust") + F.col("distrust"))
    return (ruled.join(trust, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", F.when(suspect, F.lit("block")), F.lit("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of the crawl by the rules and the trust of its host."""
    return judge_urls(read_source(spark, folder, "pages"))
