"""URL rules, and the reputation that links carry from hosts the rules know to hosts they don't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Links to other hosts: absolute, or without a scheme.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""
STEPS_A_TABLE = 5


def url_host(url: Column) -> Column:
    """Host of a URL in small letters; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule (``host/path``) that fits, or null.

    A rule fits its host and all subdomains where the path starts with its own.
    Of rules of one length the first in code-point order wins.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        at_host = (F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))
        return at_host & F.startswith(F.col(path), F.lit(slash + start))

    longest = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``host, target``: for each page (``url, html``), the other hosts that it links to, each once."""
    hosts = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lambda link: F.translate(
        F.regexp_extract(link, "//([^/?#]*)", 1), CAPITALS, SMALL)))
    return pages.select(url_host(F.col("url")).alias("host"), F.explode(hosts).alias("target"))


def spread_reputation(seeds: DataFrame, links: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` holds ``host, trust, distrust``, one row a host; ``links`` holds
    ``host, target``, one row for each page that links.  Trust flows to the
    hosts that trusted ones link to, distrust to the hosts that link to bad
    ones, each link weighed by its share of the pages.  Returns the same columns
    as ``seeds`` for every host that anything reaches.

    Links are counted per pair of hosts first.  A step is one join and one
    sum with partial sums in each task, so a host that everyone links to is no
    burden; the steps are written every few rounds.
    """
    pairs = links.filter("host <> target and host <> '' and target <> ''").groupBy("host", "target").agg(F.count("*").alias("n"))
    pairs = stored(pairs, "host-links")
    both = pairs.select(F.lit("trust").alias("kind"), "host", F.col("target").alias("next"), "n").union(
        pairs.select(F.lit("distrust"), "target", "host", "n"))
    sums = both.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    flows = stored(both.join(sums, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("all")).alias("share")), "host-flows")

    start = stored(seeds.select("host", F.expr("stack(2, 'trust', double(trust), 'distrust', double(distrust)) as (kind, mark)")).filter(
        "mark > 0").select("kind", "host", "mark"), "host-seeds")
    now = start
    for step in range(1, steps + 1):
        moved = now.join(flows, ["kind", "host"]).select("kind", F.col("next").alias("host"), (damping * F.col("mark") * F.col("share")).alias("mark"))
        kept = start.select("kind", "host", ((1 - damping) * F.col("mark")).alias("mark"))
        now = kept.union(moved).groupBy("kind", "host").agg(F.sum("mark").alias("mark"))
        if step % STEPS_A_TABLE == 0:
            now = stored(now, "host-marks")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mark"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str], links: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by the rules for its URL, or else by its host's reputation.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``rules`` map ``host/path``
    to ``allow`` or ``block``; ``links`` (``host, target``) default to those in the
    pages.  A host starts with the shares of its pages that the rules allow and
    block, and is blocked if more distrust than trust reaches it; a host without
    any evidence is allowed.  Returns ``page_id, host, path, rule, verdict`` for
    every row, repeated ones included.  A null URL, or one without ``://``, has
    an empty host and path and is allowed.
    """
    prepare(pages.sparkSession)
    found = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn(
        "rule", fitting_rule(rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    by_rule = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")
    judged = found.withColumn("by_rule", by_rule)
    seeds = judged.filter("host <> ''").groupBy("host").agg(
        (F.count_if(F.col("by_rule") == "allow") / F.count("*")).alias("trust"),
        (F.count_if(F.col("by_rule") == "block") / F.count("*")).alias("distrust"))
    bad = spread_reputation(seeds, host_links(pages) if links is None else links).filter("distrust > trust").select(
        "host", F.lit("block").alias("by_host"))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "by_host", F.lit("allow")).alias("verdict"))
