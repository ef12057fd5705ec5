"""URL filters: explicit rules first, then the reputation of the page's host.

Pages that a rule decides are labelled outcomes. Their counts give each host a
blocked rate, shrunk step by step: the suffix towards all pages, the registered
domain towards its suffix, the host towards its domain. Every step is a
beta-binomial model whose prior strength comes from how much the rates of that
level differ (method of moments). A host is blocked when even the lower bound of
its posterior rate is above the limit, and the outcomes of the host or its domain
show as much without any prior, so a host with few or no outcomes stays.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.common import lower_ascii, materialize


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path prefix."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        on_host = (host == self.host) | host.endswith("." + self.host)
        return on_host & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased; empty without ``://`` or for null."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _pick(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits, else null."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        out = F.when(rule.fits(host, path), F.lit(value(rule))).otherwise(out)
    return out


def _shrunk(level: DataFrame, parent_rate: Column) -> DataFrame:
    """Add ``rate`` and ``strength``: the posterior blocked rate of each row's
    ``blocked`` of ``n`` outcomes under a beta prior around ``parent_rate``.

    The prior's strength is the method-of-moments estimate over all rows of the
    level: how far their rates spread around the parent's beyond chance.
    """
    level = level.withColumn("prior", parent_rate)
    m = level.where("n > 0").agg(
        F.sum((F.col("blocked") - F.col("n") * F.col("prior")) ** 2 / F.col("n")).alias("spread"),
        F.sum(F.col("prior") * (1 - F.col("prior"))).alias("chance"),
        F.sum((F.col("n") - 1) * F.col("prior") * (1 - F.col("prior"))).alias("room"),
    ).first()
    share = 0.0
    if m["room"]:
        share = min(max((m["spread"] - m["chance"]) / m["room"], 0.001), 0.999)
    strength = (1 - share) / share if share else 1.0
    return level.withColumn("strength", F.lit(strength)).withColumn(
        "rate", (F.col("blocked") + F.lit(strength) * F.col("prior")) / (F.col("n") + F.lit(strength))
    )


def _own_lower(n: Column, blocked: Column, z: float) -> Column:
    """Lower bound of the blocked rate from these outcomes alone (Jeffreys prior)."""
    rate = (blocked + 0.5) / (n + 1)
    return rate - F.lit(z) * F.sqrt(rate * (1 - rate) / (n + 2))


# Below two-letter country domains, hosts are also registered under these labels: example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_levels(host: Column, suffixes: Collection[str]) -> tuple[Column, Column]:
    """The suffix of a host, below which anyone can register a domain, and its registered
    domain, one label longer. The suffix is the longest of ``suffixes`` that fits, else a
    shared label with its country's, else the last label."""
    labels = lambda n: F.substring_index(host, ".", -n)
    shared = host.rlike(rf"(^|\.)({'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")
    suffix, domain = F.when(shared, labels(2)).otherwise(labels(1)), F.when(shared, labels(3)).otherwise(labels(2))
    for known in sorted(suffixes, key=len):
        fits, n = (host == known) | host.endswith("." + known), known.count(".") + 1
        suffix, domain = F.when(fits, known).otherwise(suffix), F.when(fits, labels(n + 1)).otherwise(domain)
    return suffix, domain


def host_rates(outcomes: DataFrame, z: float, suffixes: Collection[str] = ()) -> DataFrame:
    """``(host, n, blocked, rate, lower)`` from ``outcomes(host, blocked)``, where
    ``blocked`` is 0 or 1, or null for a page without an outcome.

    ``lower`` lies ``z`` posterior standard deviations below ``rate``, but not above
    what the outcomes of the host or of its domain show by themselves. For suffixes and
    domains see ``host_levels``.
    """
    suffix, domain = host_levels(F.col("host"), suffixes)
    hosts = materialize(
        outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
        .withColumn("domain", domain)
        .withColumn("suffix", suffix),
        "host-outcomes",
    )
    sums = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    total = hosts.agg(*sums).first()
    overall = ((total["blocked"] or 0) + 0.5) / ((total["n"] or 0) + 1.0)
    keep = lambda df, key, name: df.select(key, F.col("rate").alias(name))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums), F.lit(overall))
    domains = _shrunk(
        hosts.groupBy("suffix", "domain").agg(*sums).join(keep(suffixes, "suffix", "up"), "suffix"), F.col("up")
    )
    above = domains.select("domain", F.col("rate").alias("up"), _own_lower(F.col("n"), F.col("blocked"), z).alias("shown"))
    out = _shrunk(hosts.join(above, "domain"), F.col("up"))
    sd = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("strength") + 1))
    shown = F.greatest("shown", _own_lower(F.col("n"), F.col("blocked"), z))
    lower = F.greatest(F.lit(0.0), F.least(F.col("rate") - F.lit(z) * sd, shown))
    return out.select("host", "n", "blocked", "rate", lower.alias("lower"))


def judge_urls(
    pages: DataFrame, rules: list[Rule], limit: float = 0.5, z: float = 1.645, suffixes: Collection[str] = ()
) -> DataFrame:
    """One row per row of ``pages(page_id, url)``: ``page_id, host, path, rule,
    verdict, rate, lower``.

    ``rule`` names the longest fitting rule and decides ``verdict``. Without one,
    the page is blocked when its host's ``lower`` bound exceeds ``limit``. A null
    url, or one without ``://``, has an empty host and path and shares the
    reputation of other such pages. ``suffixes`` names further domains below which anyone
    can register, such as those of hosting services. Repeated rows are judged alike and each
    counts as an outcome; further columns are ignored; an empty table gives none.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parsed.select(
        "*",
        _pick(rules, F.col("host"), F.col("path"), lambda r: r.name).cast("string").alias("rule"),
        _pick(rules, F.col("host"), F.col("path"), lambda r: "allow" if r.allow else "block").cast("string").alias("ruled"),
    )
    rates = materialize(
        host_rates(ruled.select("host", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0).alias("blocked")), z, suffixes),
        "host-rates",
    )
    verdict = F.coalesce("ruled", F.when(F.col("lower") > F.lit(limit), "block").otherwise("allow"))
    return ruled.join(rates.select("host", "rate", "lower"), "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "rate", "lower"
    )
