"""URL filtering by host rules and by empirical-Bayes host reputation.

Labelled page outcomes are rare for most hosts, so a host's rate of bad pages is shrunk
towards that of its registered domain, the domain's towards its public suffix, and the
suffix's towards the rate of all pages. Each level's posterior mean is the next level's
beta prior, worth ``strength`` pages; a host without labelled pages is judged by that prior
alone. A page is blocked when its host's bad rate exceeds ``max_bad`` even at the posterior's
lower bound. Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ``(verdict, prefix)`` where a prefix is a host, which covers its subdomains, and the start of a path.
Rule = tuple[str, str]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL or a text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else NULL."""
    fits = []
    for verdict, prefix in sorted(rules, key=lambda rule: (-len(rule[1]), rule[1])):
        name, slash, start = prefix.partition("/")
        covered = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        fits.append(F.when(covered, F.struct(F.lit(prefix).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string, verdict:string>")


def suffix_rules(spark: SparkSession) -> DataFrame:
    """``(tail, exception, labels)``: hosts that end in ``tail`` have a public suffix of so many labels.

    The list is Mozilla's; names in other scripts also stand in their ASCII form.
    """
    rules = set()
    for line in Path(__file__).with_name("public_suffix_list.dat").read_text("utf-8").splitlines():
        if line and not line.startswith("//"):
            rule = line.split()[0]
            tail, labels = rule.lstrip("!").removeprefix("*."), rule.count(".") + (not rule.startswith("!"))
            rules |= {(name, rule.startswith("!"), labels) for name in (tail, tail.encode("idna").decode())}
    return spark.createDataFrame(pa.table(dict(zip(("tail", "exception", "labels"), map(list, zip(*sorted(rules)))))))


def with_domains(hosts: DataFrame) -> DataFrame:
    """Adds the public ``suffix`` and the registered ``domain``, one label more, to distinct hosts.

    The longest rule decides, exceptions first; without one the suffix is the last label. A user
    name, a port and a final dot don't count. An IP address is its own domain and suffix.
    """
    hosts = hosts.withColumn("name", F.regexp_replace("host", r"^.*@|:\d*$|\.+(:\d*)?$", ""))
    address = F.col("name").rlike(r"^(\d{1,3}(\.\d{1,3}){3}|\[.*\])$")
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(F.split("name", r"\.")), F.lit(6))),
                        lambda n: F.call_function("substring_index", F.col("name"), F.lit("."), -n))
    fits = (hosts.select("host", F.explode(tails).alias("tail")).join(F.broadcast(suffix_rules(hosts.sparkSession)), "tail")
            .groupBy("host").agg(F.max(F.struct("exception", "labels"))["labels"].cast("int").alias("labels")))
    labels = F.coalesce("labels", F.lit(1))

    def ending(size: Column) -> Column:
        return F.when(address, F.col("name")).otherwise(F.call_function("substring_index", F.col("name"), F.lit("."), -size))

    return (hosts.join(fits, "host", "left").withColumns({"suffix": ending(labels), "domain": ending(labels + 1)})
            .drop("labels", "name"))


def host_reputation(outcomes: DataFrame, strength: float = 20.0, z: float = 1.645) -> DataFrame:
    """``(host, pages, bad, rate, low)`` of every host in ``(host, bad)``, one row a page.

    ``bad`` is 0, 1 or, for a page without label, NULL; ``pages`` counts the labelled ones.
    ``rate`` is the posterior mean of the host's bad share and ``low`` its lower bound, ``z``
    posterior deviations below. Under a suffix without any labelled page, ``rate`` is that of all
    pages, which says nothing about the host, and ``low`` is NULL. Rows without host are ignored.
    """
    hosts = (outcomes.where("host is not null").groupBy("host")
             .agg(F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad")))
    hosts = with_domains(hosts)
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("pages").alias("domain_pages"), F.sum("bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_pages").alias("suffix_pages"),
                                             F.sum("domain_bad").alias("suffix_bad"))
    everything = suffixes.agg(F.sum("suffix_pages").alias("all_pages"), F.sum("suffix_bad").alias("all_bad"))

    def shrunk(bad: str, pages: str, prior: str) -> Column:
        return (F.col(bad) + strength * F.col(prior)) / (F.col(pages) + strength)

    # One row holds the overall counts.
    suffixes = (suffixes.join(F.broadcast(everything))
                .withColumn("overall", (F.col("all_bad") + 1) / (F.col("all_pages") + 2))
                .withColumn("suffix_rate", shrunk("suffix_bad", "suffix_pages", "overall")).select("suffix", "suffix_pages", "suffix_rate"))
    domains = (domains.join(suffixes, "suffix")
               .withColumn("domain_rate", shrunk("domain_bad", "domain_pages", "suffix_rate"))
               .select("domain", "suffix_pages", "domain_rate"))
    rate = F.col("rate")
    return (hosts.join(domains, "domain").withColumn("rate", shrunk("bad", "pages", "domain_rate"))
            .withColumn("low", F.when(F.col("suffix_pages") > 0,
                                      rate - z * F.sqrt(rate * (1 - rate) / (F.col("pages") + strength + 1))))
            .select("host", "pages", "bad", "rate", "low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), max_bad: float = 0.5,
               strength: float = 20.0, z: float = 1.645) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_rate)`` for every row of ``(page_id, url)``.

    The longest fitting rule decides. Without one, the page is blocked if its host's
    reputation, learned from ``outcomes (page_id, bad)``, is bad beyond doubt, and
    allowed otherwise. A host without labelled pages has the reputation of its domain, or else
    of its suffix; if neither has labelled pages, it is allowed. A NULL url or one without
    ``://`` has an empty host and path and fits no rule. Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = (outcomes.select("page_id", "bad").where("page_id is not null")
                .groupBy("page_id").agg(F.max("bad").alias("bad")))
    known = host_reputation(parsed.join(labelled, "page_id", "left").select("host", "bad"), strength, z)
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("low") > max_bad, "block").otherwise("allow")
    return (parsed.withColumn("fit", fit).join(known.select("host", "rate", "low"), "host", "left")
            .select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"),
                    F.col("rate").alias("bad_rate")))
