"""Decide which web pages to keep: explicit rules first, host reputation for the rest.

The reputation of a host is the share of its judged pages that were blocked.
Hosts with few judged pages say little by themselves, so each level borrows
from the one above: host from registered domain, domain from suffix, suffix
from all pages.  How much it borrows is estimated from the data (a
beta-binomial prior fitted by moments).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.session import materialize
from poolscope.sources.tables import read_table

# (verdict, host and its subdomains, start of the path)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Second-level labels that belong to the suffix under a two-letter country code.
SHARED_SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct<verdict, rule>; null if none does."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + prefix).alias("rule"))).otherwise(chosen)
    return chosen


def _suffix_labels(labels: Column) -> Column:
    """How many labels the public suffix has: 2 for names like ``co.uk``, else 1."""
    two = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(SHARED_SECOND_LEVEL)
    return F.when(two, 2).otherwise(1)


def _shrink(level: DataFrame, prior: Column) -> DataFrame:
    """Posterior of each row's blocked share, from counts ``judged`` and ``blocked`` and the mean ``prior`` above it.

    The prior's strength comes from how far the rows' shares spread around
    their priors beyond what chance explains; two numbers leave the cluster.
    """
    n, k, var = F.col("judged"), F.col("blocked"), prior * (1 - prior)
    spread = level.agg(F.sum((k - n * prior) * (k - n * prior) - n * var).alias("excess"), F.sum(n * (n - 1) * var).alias("pairs")).first()
    share = (spread["excess"] or 0.0) / spread["pairs"] if spread["pairs"] else 0.0
    strength = 1 / min(max(share, 0.001), 0.5) - 1
    total = n + strength
    mean = (k + strength * prior) / total
    return level.withColumns({"mean": mean, "deviation": F.sqrt(mean * (1 - mean) / (total + 1))})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior blocked share of every host.

    ``outcomes`` has ``host`` and ``blocked`` (true, false, or null for pages
    not judged yet).  Returns host, judged, blocked, mean, deviation.  Without
    any judged page every share is 0.5 with a wide deviation.
    """
    host = F.regexp_replace(F.coalesce("host", F.lit("")), ":[0-9]*$", "")
    counts = (outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host"))
              .agg(F.count("blocked").alias("judged"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("blocked")))
    labels = counts.withColumn("labels", F.split(host, "\\.")).withColumn("tail", _suffix_labels(F.col("labels")))
    # One row per host, written so that the levels below don't each read all pages.
    named = materialize(labels.select(
        "host", "judged", "blocked",
        F.array_join(F.expr("slice(labels, greatest(size(labels) - tail, 1), size(labels))"), ".").alias("domain"),
        F.array_join(F.expr("slice(labels, greatest(size(labels) - tail + 1, 1), size(labels))"), ".").alias("suffix")))
    total = named.agg(F.sum("judged").alias("n"), F.sum("blocked").alias("k")).first()
    overall = F.lit(((total["k"] or 0) + 0.5) / ((total["n"] or 0) + 1))
    sums = [F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")]
    suffixes = _shrink(named.groupBy("suffix").agg(*sums), overall).select("suffix", F.col("mean").alias("suffix_mean"))
    domains = _shrink(named.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix"), F.col("suffix_mean"))
    hosts = named.join(domains.select("suffix", "domain", F.col("mean").alias("domain_mean")), ["suffix", "domain"])
    return _shrink(hosts, F.col("domain_mean")).select("host", "judged", "blocked", "mean", "deviation")


def filter_urls(pages: DataFrame, rules=RULES, limit: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits and the verdict.

    Pages that a rule settles are the judged outcomes; all others are blocked
    when the lower bound of their host's blocked share (``deviations`` below
    the mean) is above ``limit``.  A null url, or one without ``://``, has an
    empty host and path, which no rule fits.  Repeated pages keep their rows;
    an empty table gives none; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(ruled.select("host", (F.col("found.verdict") == "block").alias("blocked")))
    bound = F.col("mean") - deviations * F.col("deviation")
    verdicts = reputation.select("host", F.when(bound > limit, "block").otherwise("allow").alias("reputation"), F.col("mean").alias("blocked_share"))
    return ruled.join(verdicts, "host").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "reputation").alias("verdict"), "blocked_share")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page by its url."""
    return filter_urls(read_table(spark, root, "pages"))
