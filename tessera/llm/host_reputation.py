"""URL filter: explicit host rules, and a reputation for all other hosts from labelled pages.

A host with few labelled pages says little by itself. Its share of good pages is therefore drawn
towards that of its registered domain, the domain's towards its suffix and the suffix's towards
all pages, through beta-binomial priors whose strength comes from the data (empirical Bayes). A
host is blocked only when even the upper bound of its share is low.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.public_suffixes import RULES

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null when none does.

    A rule is a host and the start of a path, such as ``example.com/en/``, and holds for subdomains too.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def shrink(groups: DataFrame, level: str, parent: Column) -> DataFrame:
    """Add ``<level>_mean`` and ``<level>_weight``, the posterior of each group given its parent's mean.

    ``groups`` has ``n`` labelled pages of which ``good`` are good. The prior's strength is the one at
    which the groups' spread around their parents is what binomial noise and the prior together give.
    """
    base = groups.withColumn("_prior", parent)
    noise = F.col("_prior") * (1 - F.col("_prior"))
    seen = base.where(F.col("n") > 0)
    spread = seen.agg(F.sum(F.pow(F.col("good") - F.col("n") * F.col("_prior"), 2) / F.col("n")).alias("around"),
                      F.sum(noise).alias("noise"), F.sum(F.col("n") * noise).alias("whole"))
    share = (F.col("around") - F.col("noise")) / (F.col("whole") - F.col("noise"))
    strength = spread.select(F.coalesce(F.least(F.greatest(1 / F.when(share > 0, share) - 1, F.lit(2.0)), F.lit(1000.0)),
                                        F.lit(1000.0))).scalar()
    return (base.withColumn("_strength", strength)
            .withColumn(f"{level}_weight", F.col("_strength") + F.col("n"))
            .withColumn(f"{level}_mean", (F.col("_strength") * F.col("_prior") + F.col("good")) / F.col(f"{level}_weight"))
            .drop("_prior", "_strength"))


def with_domains(hosts: DataFrame) -> DataFrame:
    """Add each host's public ``suffix``, such as ``co.uk``, and its registered ``domain``, one label more."""
    rules = defaultdict(list)
    for rule in RULES:
        rules[rule.rpartition(".")[2]].append(rule)
    table = hosts.sparkSession.createDataFrame(pa.table({"_top": list(rules), "_rules": list(rules.values())}))
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    listed = lambda name: F.array_contains("_rules", name)
    size = F.lit(1)
    for n in range(2, max(rule.count(".") for rule in RULES) + 2):
        fits = listed(last(n)) | (listed(F.concat(F.lit("*."), last(n - 1))) & ~listed(F.concat(F.lit("!"), last(n))))
        size = F.when((F.size(labels) >= n) & fits, F.lit(n)).otherwise(size)
    return (hosts.withColumn("_top", F.element_at(labels, -1)).join(table, "_top", "left").withColumn("_size", size)
            .withColumn("suffix", last(F.col("_size"))).withColumn("domain", last(F.col("_size") + 1)).drop("_top", "_rules", "_size"))


def host_scores(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, n, mean, bound`` for every host: labelled pages, posterior share of good ones and its upper bound.

    ``pages`` has ``page_id`` and ``host``; ``outcomes`` has ``page_id`` and ``good`` (1 or 0).
    """
    known = outcomes.where(F.col("page_id").isNotNull() & F.col("good").isNotNull()).groupBy("page_id").agg(F.min("good").alias("good"))
    hosts = (pages.select("page_id", "host").join(known, "page_id", "left").groupBy("host")
             .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")))
    hosts = with_domains(hosts)
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains = total(hosts, "domain", "suffix")
    suffixes = total(domains, "suffix")
    overall = suffixes.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("mean")).scalar()
    suffixes = shrink(suffixes, "suffix", F.coalesce(overall, F.lit(0.5))).select("suffix", "suffix_mean")
    domains = shrink(domains.join(suffixes, "suffix"), "domain", F.col("suffix_mean")).select("domain", "domain_mean")
    hosts = shrink(hosts.join(domains, "domain"), "host", F.col("domain_mean"))
    mean = F.col("host_mean")
    return hosts.select("host", "n", mean.alias("mean"),
                        (mean + 1.64 * F.sqrt(mean * (1 - mean) / (F.col("host_weight") + 1))).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], min_bound: float = 0.6) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``mean`` and ``bound`` for every row of ``pages``.

    The longest matching rule decides; without one a page is blocked when the bound of its host is under
    ``min_bound``. Urls that are null or lack ``://`` share the empty host and path. Repeated rows are
    judged alike, and labels without a page have no effect.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bound") < min_bound, "block").otherwise("allow")
    return (judged.join(host_scores(parts, outcomes), "host", "left")
            .select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", own).alias("verdict"), "mean", "bound"))
