"""URL filter: rules for hosts and paths, and for all other pages a verdict by the company a host keeps.

Trust starts at hosts whose pages the rules allow and follows links (personalised PageRank).  Distrust starts at
hosts whose pages are blocked and follows links backwards: who links to bad hosts is suspect.  A host is blocked
where distrust clearly outweighs trust.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.exchange import small
from riskframe.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The host of a link to an absolute address, with or without its scheme.
LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"
DAMPING = 0.85
TOLERANCE = 0.01
PASSES_PER_WRITE = 4
MARGIN = 1.0


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def parents(host: str | Column) -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: the rules of each distinct host and of the domains above it, the longest first."""
    split = rules.where("rule is not null").distinct().select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct((-F.length("rule")).alias("rank"), "rule", "verdict",
                 F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1).alias("path")).alias("found"))
    above = hosts.select("host", F.explode(parents("host")).alias("domain"))
    return above.join(split, "domain").groupBy("host").agg(F.array_sort(F.collect_list("found")).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)`` between distinct hosts: links in pages, and a host with the domain above it.

    The weight of a link is the number of pages that hold it; hosts and their domain count as linked once each way.
    Top-level domains take no part.
    """
    linked = pages.select("host", F.explode(F.array_distinct("links")).alias("target"))
    linked = linked.groupBy(F.col("host").alias("source"), "target").agg(F.count("*").alias("weight"))
    known = linked.select("source").union(linked.select("target")).union(pages.select("host")).distinct().toDF("host")
    chain = F.filter(parents("host"), lambda name: F.contains(name, F.lit(".")))
    steps = F.transform(F.sequence(F.lit(0), F.size("chain") - 2), lambda k: F.struct(F.get("chain", k), F.get("chain", k + 1)))
    above = known.select(chain.alias("chain")).where("size(chain) > 1").select(F.explode(steps).alias("pair")).select("pair.*")
    above = above.toDF("source", "target").distinct()
    both = above.union(above.select("target", "source")).withColumn("weight", F.lit(1).cast("long"))
    return linked.union(both).where("source != target and source != '' and target != ''").groupBy("source", "target").agg(
        F.sum("weight").alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(host, trust, distrust)`` for all hosts that a seed reaches; ``seeds`` has these columns too.

    Each is the stationary share of a walk that starts at its seeds and returns there with probability 1 - damping,
    or always from a host without a way on.  Trust walks along links, distrust against them.  The scores add up walks
    of growing length; those left out make up less than ``tolerance`` of the whole.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    into = links.groupBy("target").agg(F.sum("weight").alias("into"))
    shares = links.join(out, "source").join(into, "target")
    onward = F.struct(F.col("source").alias("host"), F.col("target").alias("next"),
                      (damping * F.col("weight") / F.col("out")).alias("trust_part"), F.lit(0.0).alias("distrust_part"))
    back = F.struct(F.col("target").alias("host"), F.col("source").alias("next"),
                    F.lit(0.0).alias("trust_part"), (damping * F.col("weight") / F.col("into")).alias("distrust_part"))
    steps = shares.select(F.explode(F.array(onward, back)).alias("step")).groupBy("step.host", "step.next").agg(
        F.sum("step.trust_part").alias("trust_part"), F.sum("step.distrust_part").alias("distrust_part"))
    steps, start = small(cut_lineage(steps)), cut_lineage(seeds.select("host", "trust", "distrust"))
    scores = start
    for turn in range(1, math.ceil(math.log(tolerance) / math.log(damping))):
        moved = scores.join(steps, "host").select(F.col("next").alias("host"), F.col("trust") * F.col("trust_part"),
                                                  F.col("distrust") * F.col("distrust_part"))
        scores = start.union(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        scores = cut_lineage(scores) if turn % PASSES_PER_WRITE == 0 else scores
    scores = cut_lineage(scores)
    whole = [value or 1.0 for value in scores.agg(F.sum("trust"), F.sum("distrust")).first()]
    return scores.select("host", (F.col("trust") / whole[0]).alias("trust"), (F.col("distrust") / whole[1]).alias("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, margin: float = MARGIN) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``trust`` and ``distrust`` for every row of ``pages``.

    A rule such as ``example.net/en/`` fits its host and all subdomains if the path starts with the rule's; the longest
    decides.  Other pages are blocked if their host's distrust exceeds its trust by more than ``margin`` times the mean
    score of a host; so a few blocked pages in a large domain do not condemn its other hosts.  An address that is null or has no ``://`` has an empty host and path, fits no rule
    and is allowed; null pages hold no links.
    """
    address = F.coalesce("url", F.lit(""))
    read = pages.select("page_id", _lower(F.regexp_extract(address, ADDRESS, 1)).alias("host"),
                        F.regexp_extract(address, ADDRESS, 2).alias("path"),
                        F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), _lower).alias("links"))
    read = cut_lineage(read)
    by_host = small(cut_lineage(rules_by_host(read.select("host").distinct(), rules)))
    found = F.get(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    ruled = read.join(by_host, "host", "left").select("page_id", "host", "path", found.alias("found"))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")).where(
        "host != '' and trust + distrust > 0")
    scores = propagate(host_links(read), seeds)
    mean = 1.0 / max(1, scores.count())
    blocked = F.col("distrust") - F.col("trust") > margin * mean
    return ruled.join(small(scores), "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
