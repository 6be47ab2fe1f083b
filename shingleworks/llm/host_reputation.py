"""Judge URLs by rules and, where none fits, by their host's reputation.

A host's share of good pages is estimated by empirical Bayes.  The overall
share is the prior of each public suffix, a suffix's estimate that of its
registered domains, and a domain's estimate that of its hosts.  How strongly a
level draws on the one above is fitted to the data: little when groups differ
a lot, much when they are alike.  Hosts with few pages thus lean on their
domain.  A host is poor when it is clearly worse than the overall share, the
prior that all hosts have in common.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shingleworks.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to the path; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule, verdict`` of the longest of ``rules`` that fits, else null.

    A rule is ``(verdict, host + path)``.  It fits its host and all subdomains
    when the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``share``, the good share of each group, drawn towards its ``prior``, and the share's ``variance``.

    The prior's strength, in pages, comes from how much the groups' shares vary
    beyond chance (the moments of a beta-binomial distribution).  A group that
    leans on its prior is as uncertain as that prior, too.  Groups without
    pages have their prior as share.
    """
    spread = F.col("n") * F.pow(F.col("good") / F.nullif(F.col("n"), F.lit(0)) - F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior")))
    fit = groups.agg(F.sum(spread).alias("spread"), F.count(spread).alias("groups"), F.sum("n").alias("n")).first()
    more = (fit["spread"] - fit["groups"]) / (fit["n"] - fit["groups"]) if fit["groups"] and fit["n"] > fit["groups"] else 0.0
    alike = min(max(more, 1e-4), 0.99)
    strength = 1 / alike - 1
    own = F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1)
    return groups.withColumn("share", (F.col("good") + F.col("prior") * strength) / (F.col("n") + strength)).withColumn(
        "variance", own + F.col("prior_variance") * F.pow(strength / (F.col("n") + strength), 2))


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """``host, n, good, share, low, high, overall``: each host's share of good pages with its bounds, and that of all pages.

    ``outcomes`` has ``url`` and boolean ``good``; rows with a null in ``good``
    don't count, but their hosts are listed, with their domain's share if they
    have no others.  The bounds are two standard deviations of the posterior
    away.  ``suffixes`` lists public suffixes of several labels, like "co.uk".
    """
    host = F.regexp_replace(url_host(F.col("url")), r":\d*$", "")
    hosts = outcomes.groupBy(host.alias("host")).agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    long_suffix = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    suffix = F.when(long_suffix.isin(list(suffixes)), long_suffix).otherwise(F.substring_index("host", ".", -1))
    labels = F.when(long_suffix.isin(list(suffixes)), 3).otherwise(2)
    domain = F.concat_ws(".", F.slice(F.reverse(F.split("host", r"\.")), F.lit(1), labels))
    hosts = written(hosts.withColumn("suffix", suffix).withColumn("domain", domain), "hosts")
    # one good and one bad page are added, so that no prior is 0 or 1
    overall = hosts.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share")).first()["share"]

    def grouped(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    prior = F.col("share").alias("prior"), F.col("variance").alias("prior_variance")
    by_suffix = _shrunk(grouped("suffix").select("*", F.lit(overall).alias("prior"), F.lit(0.0).alias("prior_variance"))).select("suffix", *prior)
    by_domain = _shrunk(grouped("suffix", "domain").join(by_suffix, "suffix")).select("domain", *prior)
    by_host = _shrunk(hosts.join(by_domain, "domain"))
    deviation = F.sqrt("variance")
    return by_host.select(
        "host", "n", "good", "share", (F.col("share") - 2 * deviation).alias("low"), (F.col("share") + 2 * deviation).alias("high"), F.lit(overall).alias("overall"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", least: float | None = None, suffixes: Sequence[str] = ()) -> DataFrame:
    """``row, host, path, rule, verdict, share``: allow or block each input row.

    The longest fitting rule decides.  Without one, a host is blocked when
    even the upper bound of its share of good pages is below ``least``, by
    default the share of all pages.  Hosts that ``outcomes`` doesn't list are
    allowed.  A url that is null or has no ``://`` has an
    empty host and path.
    """
    known = written(host_reputation(outcomes, suffixes), "host-reputation").select(
        F.col("host").alias("_host"), "share", (F.col("high") < (F.col("overall") if least is None else least)).alias("poor"))
    rows = pages.select(F.struct("*").alias("row"))
    split = rows.select("row", url_host(rows["row"][url]).alias("host"), url_path(rows["row"][url]).alias("path"))
    judged = split.join(known, F.regexp_replace("host", r":\d*$", "") == F.col("_host"), "left")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("poor"), "block").otherwise("allow")
    return judged.select("row", "host", "path", rule["rule"].alias("rule"), F.coalesce(rule["verdict"], own).alias("verdict"), "share")
