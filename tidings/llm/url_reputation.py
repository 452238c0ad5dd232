"""Page filter by URL rules and empirical-Bayes host reputation.

Written rules decide first. Every other page is judged by its host: the share
of good pages that the host's labelled pages suggest, shrunk towards its
registered domain, which is shrunk towards its suffix, and that towards all
pages. Each level is a beta prior for the next one down, with a strength that
the spread of the labelled outcomes themselves gives (beta-binomial moments).
A host is allowed if the lower bound of its posterior share is high enough,
so hosts with few labels are judged mostly by the company they keep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidings.llm.common import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Public suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct ``rule``, ``verdict``; null if none does.

    ``rules`` is a hand-written list: each is one comparison in the plan.
    """
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        fit = F.when(here, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fit)
    return fit


def registered_domain(host: Column, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*suffixes), F.substring_index(host, ".", -3)).otherwise(last_two)


def _prior_strength(groups: DataFrame, parent_rate: str) -> float:
    """How many labelled pages the parent's rate is worth to a group (columns ``n``, ``good``).

    The moment estimate of the beta-binomial: the less the groups' shares
    vary beyond binomial noise, the more the parent's rate counts.
    """
    m = F.col(parent_rate)
    x = groups.where("n > 0").agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - m, 2)), F.sum(F.col("n") * m * (1 - m)),
    ).first()
    if not x[0] or x[0] < 2 or not x[4]:
        return 10.0
    noise = x[4] / x[1]
    between = (x[3] - (x[0] - 1) * noise) / max(1e-9, x[1] - x[2] / x[1])
    return min(1e4, max(1.0, noise / between - 1)) if between > 0 else 1e4


def host_reputation(hosts: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior ``share`` of good pages and its lower ``bound`` for each ``host``.

    ``hosts`` has one row per host with labelled pages ``n`` and good ones ``good``.
    """
    placed = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", F.expr("if(instr(domain, '.') > 0, substring(domain, instr(domain, '.') + 1), domain)"))
    total = placed.agg(F.sum("good"), F.sum("n")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)

    def level(keys: list[str], parents: DataFrame | None, name: str) -> tuple[DataFrame, float]:
        groups = placed.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        groups = groups.join(parents, keys[1:]) if parents is not None else groups.withColumn("above", F.lit(overall))
        s = _prior_strength(groups, "above")
        return groups.withColumn(name, (F.col("good") + s * F.col("above")) / (F.col("n") + s)), s

    suffixes, _ = level(["suffix"], None, "rate")
    domains, _ = level(["domain", "suffix"], suffixes.select("suffix", F.col("rate").alias("above")), "rate")
    named, s = level(["host", "domain"], domains.select("domain", F.col("rate").alias("above")), "share")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + s + 1))
    return named.select("host", "share", F.greatest(F.lit(0.0), F.col("share") - z * deviation).alias("bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``share``, ``bound`` for every row of ``pages``.

    ``outcomes``: ``page_id`` and ``good`` (1 or 0; null says nothing; of
    several for a page their mean counts). A null url or one without ``://``
    has an empty host and path, and is judged as the pages of the empty host.
    Without any outcome every host has the neutral share of one half.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    known = outcomes.where("good is not null").groupBy("page_id").agg(F.avg("good").alias("good"))
    hosts = parts.select("page_id", "host").join(known, "page_id", "left").groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good")
    )
    judged = parts.withColumn("_fit", matching_rule(F.col("host"), F.col("path"), rules)).join(host_reputation(hosts), "host", "left")
    method = F.when(F.col("bound") >= least, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", F.col("_fit.rule").alias("rule"), F.coalesce("_fit.verdict", method).alias("verdict"), "share", "bound")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page; a page's outcome is the quality label with its id."""
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return judge_pages(table(spark, folder, "pages"), labels)
