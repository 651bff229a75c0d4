"""URL filters: allow and block rules, and link-graph propagation for what they leave open.

Rules name a host and a path prefix.  Pages that a rule covers seed their hosts with
trust or distrust.  Trust flows along links from trusted hosts (personalised
PageRank); distrust flows against them, to the hosts that link to blocked ones.  A
host takes on distrust by the share of its own links that go to distrusted hosts,
however many others link there too.  A host whose distrust exceeds its trust by more
than a threshold is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import store

DAMPING = 0.85
ROUNDS = 20
THRESHOLD = 0.5   # share of evidence, on a scale where a host with only blocked pages has distrust 1
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Pages of ``host`` and its subdomains whose path starts with ``path`` get ``verdict``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    authority = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    host = F.translate(authority, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, NULL if none does; of equally long ones, block wins."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    return F.coalesce(*(F.when(f, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for f, r in zip(fits, ordered)), none)


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """Scores passed along edges: ``seeds(host, seed)`` and ``edges(src, dst, share)`` to ``(host, score)``.

    Each round a host passes ``damping`` of its score on along its edges, by share,
    on top of what its seed gives it.  Incoming scores are summed before they are
    shuffled, so a host that everyone links to is no hot spot.
    """
    if edges.isEmpty():
        return seeds.withColumnRenamed("seed", "score")
    score = seeds.withColumnRenamed("seed", "score")
    for number in range(rounds):
        passed = (edges.join(score.withColumnRenamed("host", "src"), "src").where("score > 0")
                  .groupBy(F.col("dst").alias("host")).agg(F.sum(F.col("share") * F.col("score") * damping).alias("seed")))
        score = seeds.unionByName(passed).groupBy("host").agg(F.sum("seed").alias("score"))
        if number % 5 == 4:
            score = store(score, "host-scores")
    return score


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = THRESHOLD) -> DataFrame:
    """Verdict for every ``pages(page_id, url, html)`` row: ``(page_id, host, path, rule, verdict, trust, distrust)``.

    The longest fitting rule decides.  Elsewhere the host's scores decide, and a host
    without evidence against it is allowed, as is a URL without a host.  Links of a
    host to itself carry nothing; a host's other links count once per page.  Each
    carries an even share of the trust that the host gives and of the distrust that
    it gets.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("match", longest_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: (F.count(F.when(F.col("match.verdict") == verdict, 1)) / F.count("*"))
    hosts = store(judged.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), F.lower))
    links = store(pages.select(host.alias("src"), F.explode(targets).alias("dst")).where("src <> '' and src <> dst")
                  .groupBy("src", "dst").count(), "host-links")

    totals = links.groupBy("src").agg(F.sum("count").alias("all"))
    forward = links.join(totals, "src").select("src", "dst", (F.col("count") / F.col("all")).alias("share"))
    back = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "share")
    trust = propagate(hosts.select("host", F.col("allowed").alias("seed")), forward).withColumnRenamed("score", "trust")
    distrust = propagate(hosts.select("host", F.col("blocked").alias("seed")), back).withColumnRenamed("score", "distrust")
    scores = trust.join(distrust, "host", "full")
    either = lambda name: F.coalesce(name, F.lit(0.0)).alias(name)
    by_host = F.when(F.coalesce("distrust", F.lit(0.0)) - F.coalesce("trust", F.lit(0.0)) > threshold, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_host).alias("verdict"), either("trust"), either("distrust"))
