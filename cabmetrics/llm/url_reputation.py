"""Judge page addresses by explicit rules and by the reputation of their hosts.

Pages that a rule allows or blocks are labelled outcomes.  Their blocked share
is estimated per public suffix, registered domain and host with beta-binomial
models: each level's estimate is shrunk towards its parent's, more strongly the
fewer labelled pages it has.  A page without a rule is blocked when the lower
posterior bound of its host's blocked share exceeds one half.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.tables import stored


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host followed by a path prefix, as in ``example.org/es/``."""

    site: str
    allow: bool

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


#: Suffixes of two labels under which names are registered; any other suffix is the last label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au",
                      "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au",
                      "org.uk")


@dataclass(frozen=True)
class Reputation:
    """``z``: width of the posterior bound in standard deviations.
    ``limit``: blocked share above which a host is refused.
    ``strengths``: least and greatest number of labelled pages that a parent's
    share may count for; the number itself is fitted to the data.
    ``suffixes``: the suffixes of two labels, for example from a public suffix list."""

    z: float = 1.64
    limit: float = 0.5
    strengths: tuple[float, float] = (1.0, 1000.0)
    suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _fits(rule: UrlRule) -> Column:
    own = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
    return own & F.col("path").startswith(rule.path)


def _first_fit(rules: Sequence[UrlRule], value) -> Column:
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.site)):  # the longest is asked first
        out = F.when(_fits(rule), F.lit(value(rule))).otherwise(out)
    return out


def _shrunk(children: DataFrame, bounds: tuple[float, float]) -> DataFrame:
    """Shrink the children's blocked shares towards ``parent_share``; adds ``share`` and ``strength``.

    The beta prior's strength k is fitted by moments: with n labelled pages, the
    squared distance of a child's share m from its parent's is
    m (1 - m) (1 + (n - 1) / (k + 1)) / n on average.
    """
    m, n = F.col("parent_share"), F.col("labelled")
    spread = F.sum(n * F.pow(F.col("blocked") / n - m, 2) / (m * (1 - m)))
    rho = (spread - F.count("*")) / F.nullif(F.sum(n) - F.count("*"), F.lit(0))
    fitted = children.where(n > 0).agg(
        F.greatest(F.lit(bounds[0]), F.least(F.lit(bounds[1]), F.when(rho > 0, 1 / rho - 1).otherwise(bounds[1])))
        .alias("k")).scalar()
    return (children.withColumn("strength", fitted)
            .withColumn("share", (F.col("blocked") + m * F.col("strength")) / (n + F.col("strength"))))


def host_reputation(hosts: DataFrame, settings: Reputation = Reputation()) -> DataFrame:
    """Posterior of the blocked share for hosts with counts ``pages``, ``labelled`` and ``blocked``.

    Returns host, domain, suffix, the counts, ``share`` (posterior mean) and
    ``bound`` (lower posterior bound).  Without any labelled page the overall
    share counts as one half.
    """
    labels = F.split(F.col("host"), r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    width = F.when(two.isin(*settings.suffixes), 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    named = hosts.withColumns({"suffix": tail(width), "domain": tail(width + 1)})
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    domains = named.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + 1)
                            / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("overall"))
    fit, spark = settings.strengths, hosts.sparkSession
    # each level is read several times, so its small table is stored
    suffixes = stored(spark, _shrunk(suffixes.withColumn("parent_share", overall.scalar()), fit), "suffixes")
    domains = stored(spark, _shrunk(
        domains.join(suffixes.select("suffix", F.col("share").alias("parent_share")), "suffix"), fit), "domains")
    hosts = _shrunk(named.join(domains.select("domain", F.col("share").alias("parent_share")), "domain"), fit)
    share, weight = F.col("share"), F.col("labelled") + F.col("strength")
    return hosts.select(
        "host", "domain", "suffix", "pages", "labelled", "blocked", "share",
        (share - settings.z * F.sqrt(share * (1 - share) / (weight + 1))).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], settings: Reputation = Reputation()) -> DataFrame:
    """Give every page its host, path, the fitting rule and a verdict.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Returns
    ``page_id, host, path, rule, verdict, blocked_share``, one row per input
    row.  The longest fitting rule decides; without one, the host's reputation
    does.  A NULL address or one without ``://`` has an empty host and path and
    is judged as the host ``''``.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).select(
        "page_id", "host", "path",
        _first_fit(rules, lambda r: r.site).cast("string").alias("rule"),
        _first_fit(rules, lambda r: r.allow).cast("boolean").alias("allowed"))
    hosts = stored(pages.sparkSession, judged.groupBy("host").agg(
        F.count("*").alias("pages"), F.count("allowed").alias("labelled"),
        F.count_if(~F.col("allowed")).alias("blocked")), "hosts")
    known = host_reputation(hosts, settings).select("host", "share", "bound")
    allowed = F.coalesce("allowed", F.col("bound") <= settings.limit)
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.when(allowed, "allow").otherwise("block").alias("verdict"),
        F.col("share").alias("blocked_share"))
