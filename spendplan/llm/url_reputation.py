"""URL filters: hand-written rules first, then the reputation of hosts.

A host's share of good pages is estimated from labelled pages by empirical
Bayes. Few labels say little, so each estimate is shrunk towards the one
above it: a host towards its registered domain, that towards its suffix, that
towards all pages. How far is learned from how much the members of a level
differ (the beta-binomial's overdispersion). A host passes if the lower bound
of its share is high enough.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendplan.llm.shared import stored

#: (verdict, host and path prefix); the longest that fits a page decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Public suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "co.za", "com.mx", "com.tr")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty for null and for text without "://"."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null if none fits."""
    name, verdict = F.when(F.lit(False), ""), F.when(F.lit(False), "")
    for said, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        name, verdict = name.when(fits, rule), verdict.when(fits, said)
    return name, verdict


def shrunk(level: DataFrame, name: str) -> DataFrame:
    """Add ``share``, the level's posterior mean, and ``strength``, the pages that its prior counts for.

    ``level``: good, labelled (counts), prior (the share one level up).
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    off = F.pow(F.col("good") - F.col("labelled") * F.col("prior"), F.lit(2)) / spread
    moments = level.agg(F.sum(off), F.sum("labelled"), F.sum(F.col("labelled") * (F.col("labelled") - 1))).first()
    excess, pairs = (moments[0] or 0) - (moments[1] or 0), moments[2] or 0
    overlap = min(max(excess / pairs if pairs else 0.5, 0.001), 0.9)
    strength = F.lit(1 / overlap - 1)
    return level.withColumn("strength", strength).withColumn(
        name, (F.col("good") + strength * F.col("prior")) / (F.col("labelled") + strength))


def host_reputation(pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Every host with its estimated ``share`` of good pages and the lower ``bound`` of it.

    ``pages``: host, good (1, 0 or null where unlabelled). Ports don't matter
    to a host's domain. An IP address is a domain of its own, and all addresses
    share one suffix.
    """
    name = F.regexp_replace("host", r":\d*$", "")
    address = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    labels = F.split(name, r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    three = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), 3), ".")
    long = two.isin(*LONG_SUFFIXES)
    hosts = stored(pages.groupBy("host").agg(F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).select(
        "*", F.when(address, name).when(long, three).otherwise(two).alias("domain"),
        F.when(address, "[]").when(long, two).otherwise(F.element_at(labels, -1)).alias("suffix")))
    counts = [F.sum("labelled").alias("labelled"), F.sum("good").alias("good")]
    total = hosts.agg(*counts).first()
    overall = ((total["good"] or 0) + 1) / ((total["labelled"] or 0) + 2)
    suffixes = shrunk(stored(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(overall))), "above").select("suffix", F.col("above").alias("prior"))
    domains = stored(hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes, "suffix"))
    domains = shrunk(domains, "above").select("domain", F.col("above").alias("prior"))
    rated = shrunk(stored(hosts.join(domains, "domain")), "share")
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + F.col("strength") + 1))
    return rated.select("host", "labelled", "share", (F.col("share") - deviations * error).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, least: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, the ``rule`` that fits (or null) and the ``verdict``, allow or block.

    ``pages``: page_id, url. ``outcomes``: page_id, good (1 or 0), for some
    pages. Where no rule fits, a page is allowed if its host's share of good
    pages is at least ``least`` by its lower bound. Null ids have no outcome;
    repeated pages are judged each; an id with several outcomes has their worst.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    worst = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    rated = stored(host_reputation(rows.join(worst, "page_id", "left")).select("host", "bound"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return rows.join(rated, "host").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("bound") >= least, "allow").otherwise("block")).alias("verdict"), "bound")
