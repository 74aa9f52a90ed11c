"""Judge URLs by host rules and, where none fits, by trust that flows over links between hosts.

Rules name a host and the start of a path, such as ``example.com/en/``. A rule fits
its host and all subdomains; the longest fitting rule decides. Hosts seed by their pages
that a rule fits; the others say nothing about them. Where the rules allow most of these,
the host seeds a personalised PageRank along host links (trust). Where they block most,
it seeds another against the links (distrust): who links to a blocked host is suspect. A page without a rule is blocked if its host's distrust exceeds its trust
by a threshold.

Host links come from absolute links in the pages, and from each host to its parent
domain and back. Everything here is DataFrame functions. A null URL, or one without
``://``, has an empty host and path; null page ids and pages are kept.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

Rule = tuple[str, str]  # (host/path, "allow" or "block")

RULES: tuple[Rule, ...] = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

ABSOLUTE_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_part(url: Column, group: int) -> Column:
    """Part 1: host, after the first ``://``. Part 2: path, up to ``?`` or ``#``. Empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null. The list is part of the plan: keep it short."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        name, slash, rest = rule.partition("/")
        fit = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Distinct (source, target) pairs of different hosts, with ``share``, one part in the source's targets."""
    host = lower_ascii(url_part(F.col(url_col), 1))
    linked = (pages.where(F.col(html_col).contains("//"))
              .select(host.alias("source"), F.explode(F.array_distinct(
                  F.regexp_extract_all(F.col(html_col), F.lit(ABSOLUTE_LINK), F.lit(1)))).alias("target"))
              .select("source", lower_ascii(F.col("target")).alias("target")))
    hosts = pages.select(host.alias("source")).distinct()
    parents = hosts.select("source", F.regexp_replace("source", r"^[^.]*\.", "").alias("target")).where("target like '%.%'")
    links = (linked.union(parents).union(parents.select("target", "source"))
             .where("source != target and source != '' and target != ''").distinct())
    degree = links.groupBy("source").agg((1 / F.count("*")).alias("share"))
    return links.join(degree, "source")


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 8) -> DataFrame:
    """Trust and distrust of each host after ``rounds`` steps of personalised PageRank.

    ``seeds`` has host, trust and distrust. Both kinds of score move in one table
    whose ``kind`` keeps them apart. Only scores by host are shuffled.
    """
    backward = links.groupBy("target").agg((1 / F.count("*")).alias("share"))
    moves = materialize(links.select(F.lit("trust").alias("kind"), "source", "target", "share").union(
        links.drop("share").join(backward, "target").select(F.lit("distrust"), F.col("target"), F.col("source"), "share")))
    start = materialize(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0"))
    scores = start
    for _ in range(rounds):
        moved = (moves.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
                 .select("kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")))
        fresh = start.select("kind", "host", ((1 - damping) * F.col("score")).alias("score"))
        scores = materialize(moved.union(fresh).groupBy("kind", "host").agg(F.sum("score").alias("score")))
    pick = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(pick("trust"), pick("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", threshold: float = 0.1) -> DataFrame:
    """Per page: id, host, path, rule, verdict (allow or block), and the host's trust and distrust."""
    url = F.col(url_col)
    parts = pages.select(id_col, lower_ascii(url_part(url, 1)).alias("host"), url_part(url, 2).alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    # A host seeds by as much as the pages with this verdict outnumber those with the other.
    share = lambda verdict: F.greatest(F.lit(0.0), 2 * F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0)) - 1)
    seeds = judged.where("host != '' and fit is not null").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = propagate(host_links(pages, url_col, html_col), seeds)
    known = judged.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    suspect = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return known.select(id_col, "host", "path", F.col("fit.rule").alias("rule"),
                        F.coalesce("fit.verdict", suspect).alias("verdict"), "trust", "distrust")
