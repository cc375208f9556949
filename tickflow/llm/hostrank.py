"""URL filter: explicit rules first, then trust and distrust spread over the graph of hosts.

Hosts with allowed pages pass trust along links (personalised PageRank), and
hosts with blocked pages pass distrust back to the hosts that link to them.
Besides links between pages, a host is tied to the domain it lies under.
A page without a rule is blocked if its host's distrust exceeds its trust and a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import settled, small_side

# (verdict, host and path): a rule holds for the host and all its subdomains, below the path.
DEFAULT_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                 ("block", "net/es/"), ("block", "net/fr/"))
DAMPING = 0.5
# Less distrust than this comes from neighbours alone, or from very few of a host's own pages.
LEAST_DISTRUST = 0.1
# Of a seed's score, less than a hundredth is still on its way after so many steps.
STEPS = 7
LINK = r"""(?i)\b(?:href|src)\s*+=\s*+["']?(?:https?:)?(//[^"'\s<>]++)"""


def host_of(rest: Column) -> Column:
    """Host of what follows ``://``, with A-Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), capitals, capitals.lower())


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host`` and ``path``, both empty for a url that is null or has no ``://``."""
    url = F.col(url_col).cast("string")
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return pages.withColumn("host", host_of(rest)).withColumn("path", F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1))


def _by_rules(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null without one; of equal rules, blocking wins."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: (len(r[1]), r[0] == "block")):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs of hosts: links in ``html``, and each host with the domains it lies under."""
    links = pages.select("host", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(LINK), 1), lambda link: host_of(F.substring(link, 3, 1 << 30))))).alias("target"))
    linked = links.select(F.col("host").alias("source"), "target").where("source != target AND source != '' AND target != ''").distinct()
    hosts = pages.select("host").union(linked.select("target")).distinct()
    labels = F.split("host", r"\.")
    # a.b.c.d lies under b.c.d, and that under c.d.
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda k: F.struct(
        F.array_join(F.slice(labels, k, F.size(labels)), ".").alias("source"),
        F.array_join(F.slice(labels, k + 1, F.size(labels)), ".").alias("target")))
    under = hosts.where(F.size(labels) > 2).select(F.explode(steps).alias("step")).select("step.*").where(
        F.col("target").contains("."))
    return linked.union(under).union(under.select("target", "source")).distinct()


def host_scores(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """(host, trust, distrust) from seeds (host, trust, distrust) of 0 to 1 each, over ``edges`` (source, target)."""
    ways = edges.select(F.lit("trust").alias("kind"), "source", "target").union(
        edges.select(F.lit("distrust"), "target", "source"))
    shares = ways.groupBy("kind", "source").agg((1 / F.count("*")).alias("share"))
    ways = settled(ways.join(shares, ["kind", "source"]))
    start = settled(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")).where("seed > 0"))
    given = start.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    scores = given
    for _ in range(STEPS):
        passed = ways.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        scores = settled(given.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")))
    score_of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(score_of("trust"), score_of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict (allow or block), trust, distrust.

    ``rules`` is a hand-kept list of some hundreds at most.  A host's seed is the share of its pages
    that a rule allows or blocks.  Hosts that nothing reaches have no distrust and are allowed, as
    are pages without a url.  Null html has no links; repeated rows count again in their host's shares.
    """
    rule, verdict = _by_rules(rules)
    known = with_host_and_path(pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html")))
    judged = known.withColumn("rule", rule).withColumn("ruled", verdict)
    share = lambda kind: F.avg(F.coalesce((F.col("ruled") == kind).cast("double"), F.lit(0.0)))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = settled(host_scores(seeds, host_edges(known.select("host", "html"))))
    return judged.drop("html", "url").join(small_side(scores), "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(
            (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= LEAST_DISTRUST), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
