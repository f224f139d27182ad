"""URL filters: explicit host and path rules first, then an empirical-Bayes reputation of hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.graphs import join_split

Z = 1.645             # a one-sided 95 % bound
BLOCK_ABOVE = 0.5     # blocked once the bad share surely exceeds this
LEAST_PRIOR, MOST_PRIOR = 2.0, 200.0   # bounds of a prior's weight, in pages
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end; empty if the url has no host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. ``rules``: (verdict, host/path); a
    rule fits its host and all hosts below it where the path starts with the rule's path."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _prior(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean and weight of the beta prior shared by the ``groups`` (pages, bad) of each ``by``, by
    the method of moments; groups that differ little make a heavy prior."""
    pages, bad = F.col("pages"), F.col("bad")
    total = groups.groupBy(*by).agg(
        F.sum(pages).alias("pages"), F.sum(bad).alias("bad"), F.count(F.lit(1)).alias("groups"),
        F.sum(bad * bad / pages).alias("squares"), F.sum(pages * pages).alias("sizes"),
    )
    mean = F.col("bad") / pages
    spread = F.col("squares") - pages * mean * mean - (F.col("groups") - 1) * mean * (1 - mean)
    between = F.greatest(spread / F.greatest(pages - F.col("sizes") / pages, F.lit(1.0)), F.lit(1e-6))
    weight = F.greatest(F.lit(LEAST_PRIOR), F.least(F.lit(MOST_PRIOR), mean * (1 - mean) / between - 1))
    return total.withColumn("weight", F.when(F.col("groups") > 1, weight).otherwise(LEAST_PRIOR))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, bad_share, at_least) from labelled pages (host, bad boolean).

    The bad share of all pages is the prior of each suffix, the suffix's posterior mean that of
    its registered domains, and a domain's that of its hosts, so hosts with few labelled pages
    stay close to their domain. The registered domain is a host's last two labels, the suffix
    its last. ``at_least`` is the lower end of a one-sided 95 % interval for the bad share.
    """
    hosts = outcomes.where("host <> '' and bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad")
    )
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    domains = _prior(hosts, ["suffix", "domain"])
    suffixes = _prior(domains.select("suffix", "pages", "bad"), ["suffix"])
    everything = _prior(suffixes.select("pages", "bad"), [])

    def shrunk(weight: str, mean: str) -> Column:
        return (F.col("bad") + F.col(weight) * F.col(mean)) / (F.col("pages") + F.col(weight))

    top = everything.select(F.col("weight").alias("w"), ((F.col("bad") + 0.5) / (F.col("pages") + 1)).alias("m"))
    suffixes = suffixes.join(F.broadcast(top), how="cross").select("suffix", F.col("weight").alias("w"), shrunk("w", "m").alias("m"))
    domains = domains.join(suffixes, "suffix").select("domain", F.col("weight").alias("w"), shrunk("w", "m").alias("m"))
    share, count = shrunk("w", "m"), F.col("pages") + F.col("w")
    bound = share - Z * F.sqrt(share * (1 - share) / (count + 1))
    return hosts.join(domains, "domain").select("host", share.alias("bad_share"), F.greatest(bound, F.lit(0.0)).alias("at_least"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), id_col: str = "page_id",
    url_col: str = "url", block_above: float = BLOCK_ABOVE,
) -> DataFrame:
    """(id_col, host, path, rule, verdict, bad_share) for every row of ``pages``.

    The longest of ``rules`` that fits a url decides. Otherwise the url is blocked if its host's
    bad share is above ``block_above`` with 95 % certainty. ``outcomes`` (url, bad boolean) are
    labelled pages; hosts without any, and urls without a host, are allowed. A null url has an
    empty host and path.
    """
    judged = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    known = host_reputation(outcomes.select(url_host(F.col("url")).alias("host"), "bad"))
    joined = join_split(judged, known, "host", "left")
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("at_least") > block_above, "block").otherwise("allow")
    return joined.withColumn("ruled", ruled).select(
        F.col("id").alias(id_col), "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", verdict).alias("verdict"), "bad_share",
    )
