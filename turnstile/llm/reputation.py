"""Filter urls by explicit rules and by the reputation of their hosts.

A host's rate of bad pages is estimated from labelled pages.  Hosts with few
of them borrow from their registered domain, domains from their suffix, and
suffixes from the whole: each level's estimate is the beta prior of the next.
How strongly a prior weighs is itself estimated, from how far the rates of
hosts differ beyond what chance explains.  A host is blocked only if the lower
bound of its estimated rate is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A host is blocked if its rate of bad pages is above this with a margin of so many standard deviations.
BAD_RATE = 0.5
MARGIN = 1.64


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the host in ``place`` and its subdomains, where the path begins as in ``place``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.place.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for NULL and for what has no ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _moments(counts: DataFrame) -> tuple[float, float]:
    """The overall bad rate, and how many pages a prior is worth."""
    share = F.col("bad") / F.col("pages")
    row = counts.agg(
        F.sum("bad").alias("bad"), F.sum("pages").alias("pages"), F.var_pop(share).alias("spread"),
        F.avg(1 / F.col("pages")).alias("chance"),
    ).first()
    if not row.pages:
        return 0.0, 1.0
    rate = row.bad / row.pages
    noise = rate * (1 - rate)
    beyond_chance = row.spread - noise * row.chance
    return rate, min(1000.0, max(1.0, noise / beyond_chance - 1)) if beyond_chance > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Estimated rate of bad pages per host of ``outcomes`` (host, bad 0 or 1): ``host``, ``pages``, ``rate``, ``lower``.

    A row of ``outcomes`` is a page, or so many as its column ``pages`` says.
    The registered domain is a host's last two labels, the suffix its last.
    Rows without host or outcome do not count; without any row there is no host.
    """
    known = outcomes.filter("host is not null and bad is not null")
    pages = F.col("pages") if "pages" in outcomes.columns else F.lit(1)
    hosts = known.groupBy("host").agg(F.sum(pages).alias("pages"), F.sum(pages * F.col("bad").cast("int")).alias("bad"))
    hosts = hosts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    rate, worth = _moments(hosts)

    def estimates(level: str, prior: Column, counts: DataFrame) -> DataFrame:
        return counts.withColumn(f"{level}_rate", (F.col("bad") + worth * prior) / (F.col("pages") + worth)).drop("bad", "pages")

    totals = lambda *keys: hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = estimates("suffix", F.lit(rate), totals("suffix"))
    domains = estimates("domain", F.col("suffix_rate"), totals("domain", "suffix").join(suffixes, "suffix")).select("domain", "domain_rate")
    posterior = (F.col("bad") + worth * F.col("domain_rate")) / (F.col("pages") + worth)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + worth + 1))
    return (
        hosts.join(domains, "domain").select("host", "pages", posterior.alias("rate"))
        .withColumn("lower", F.col("rate") - MARGIN * deviation)
    )


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Each row of ``pages`` as the struct ``page`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; where none fits, ``verdict`` is
    ``block`` for hosts of bad reputation and ``allow`` for all others, those
    never labelled and urls without a host included.
    """
    parts = pages.select(F.struct("*").alias("page"), *(c.alias(n) for n, c in zip(("host", "path"), url_parts(F.col(url)), strict=True)))
    ranked = sorted(rules, key=lambda r: -len(r.place))
    fitting = F.coalesce(
        *[F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
    bad = reputation.filter(F.col("lower") > BAD_RATE).select("host", F.lit("block").alias("by_host"))
    return (
        parts.withColumn("fitting", fitting).join(bad, "host", "left")
        .select("page", "host", "path", F.col("fitting.rule").alias("rule"), F.coalesce("fitting.verdict", "by_host", F.lit("allow")).alias("verdict"))
    )
