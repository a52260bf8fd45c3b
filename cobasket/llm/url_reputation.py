"""URL filtering based on manual allow/block rules and host reputation.

Labelled pages indicate how often a host serves bad pages, but most hosts have few or no labels. The
bad-page rate is therefore estimated with a three-level hierarchical beta-binomial model: each host
is shrunk towards its registered domain, each domain towards its public suffix, and each suffix
towards the whole crawl. The prior strength at each level is estimated from the labels. A host is
blocked only when even the lower credible bound of its rate exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from cobasket.llm.documents import store
from cobasket.plans.limits import MAX_ROWS_PER_KEY
from cobasket.plans.skew import Salting
from cobasket.validation import require_one_of, require_fraction

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = tuple("""
    ac.jp ac.uk blogspot.com co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br
    com.cn com.hk com.mx com.sg com.tr com.tw edu.au github.io gov.au gov.uk ne.jp net.au or.jp
    org.au org.uk
    """.split())

_HOST_LEVELS = ("site", "domain", "suffix", "crawl")

# Prior strength as a page pseudo-count. The default applies if no parent has two children to compare.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        require_one_of(("allow", "block"), verdict=self.verdict)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``(page_id, host, path, rule, verdict, domain, n_labelled, bad_rate, bad_rate_low)``.

    ``pages`` has ``page_id`` and ``url``, and each input row produces one output row. ``outcomes``
    has ``url`` and the boolean ``bad``; duplicates are each counted, and rows without a host or an
    outcome are ignored, as are other columns. The longest matching rule applies, and block rules win
    ties. If no rule matches, a page is blocked if ``bad_rate_low`` exceeds ``max_bad_rate``. A null
    URL or one without ``://`` gets an empty host and path, and the crawl-wide rate. With no outcomes
    the rate is 1/2.
    """
    require_fraction(max_bad_rate=max_bad_rate)
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"confidence must be at least 0.5 and below 1, not {confidence!r}"
        )
    url = col("url").cast("string")
    host = url_host(url).alias("host")
    path = url_path(url).alias("path")
    parsed = store(pages.select("page_id", host, path))
    labelled = outcomes.select(host, col("bad").cast("int"))
    reputations = store(
        _estimate_host_reputations(
            parsed.frame.select("host").distinct(), labelled, suffixes
        )
    ).frame

    salting = Salting.measure(parsed.frame, "host", MAX_ROWS_PER_KEY.of(pages))
    scored = salting.scatter(parsed.frame, "page_id").join(
        salting.replicate(reputations), salting.keys
    )
    lower_bound = beta_lower_bound(col("bad_rate"), col("weight"), confidence)
    scored = scored.withColumns(
        {"fit": _longest_matching_rule(rules), "bad_rate_low": lower_bound}
    )
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return scored.select(
        *("page_id", "host", "path", "fit.rule"),
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        *("domain", "n_labelled", "bad_rate", "bad_rate_low"),
    )


def beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Return the one-sided lower credible bound for a rate of ``mean`` over ``weight`` pages.

    The rate exceeds the bound with probability ``confidence``, under a beta distribution with a
    pseudo-count of 0.5 added to each class. The quantile uses Paulson's cube-root approximation
    because Spark has no inverse beta function.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha = mean * weight + 0.5
    beta = (1 - mean) * weight + 0.5
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    discriminant = greatest(
        mean_a**2 * var_b + mean_b**2 * var_a - z * z * var_a * var_b, lit(0.0)
    )
    root = (mean_a**2 - z * z * var_a) / (mean_a * mean_b + z * sqrt(discriminant))
    return 1 - beta / (alpha * greatest(root, lit(0.0)) ** 3 + beta)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    match_type = "struct<rule string, verdict string>"
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(match_type),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast(match_type))


def _with_host_levels(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add a column for each of the :data:`_HOST_LEVELS`.

    ``site`` is the host without userinfo or port. An IP address is treated as its own domain.
    """
    site = col("site")
    suffix_depth = lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [suffix for suffix in suffixes if suffix.count(".") + 1 == depth]
        suffix_depth = when(
            substring_index(site, ".", -depth).isin(candidates), depth
        ).otherwise(suffix_depth)
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                last_labels(suffix_depth + 1)
            ),
            "suffix": when(is_ip_address, "[address]").otherwise(
                last_labels(suffix_depth)
            ),
            "crawl": lit(0),
        }
    )


def _estimate_host_reputations(
    hosts: DataFrame, labelled: DataFrame, suffixes: Collection[str]
) -> DataFrame:
    """Return each host's posterior mean ``bad_rate`` and effective sample size ``weight``."""
    counts = (
        labelled.filter("host <> '' AND bad IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").cast("double").alias("pages"),
            F.sum("bad").cast("double").alias("bad"),
        )
    )
    level_counts, strengths = _pool_counts_by_level(_with_host_levels(counts, suffixes))
    n_pages, n_bad = level_counts["crawl"].agg(F.sum("pages"), F.sum("bad")).first()
    crawl_rate = ((n_bad or 0) + 0.5) / ((n_pages or 0) + 1)

    hosts = _with_host_levels(hosts, suffixes).withColumn("bad_rate", lit(crawl_rate))
    for level in reversed(strengths):
        strength = strengths[level]
        n_pages = zeroifnull("pages")
        n_bad = zeroifnull("bad")
        posterior = {
            "bad_rate": (strength * col("bad_rate") + n_bad) / (strength + n_pages),
            "weight": strength + n_pages,
            "n_labelled": n_pages.cast("long"),
        }
        hosts = hosts.join(
            level_counts[level].select(level, "pages", "bad"), level, "left"
        )
        hosts = hosts.withColumns(posterior).drop("pages", "bad")
    return hosts.select("host", "domain", "n_labelled", "bad_rate", "weight")


def _pool_counts_by_level(
    counts: DataFrame,
) -> tuple[dict[str, DataFrame], dict[str, float]]:
    """Return each level's ``pages`` and ``bad`` counts, and the strength of its parent's prior.

    Pages of the same child are correlated, so they carry less information about the parent than the
    same number of independent pages. Counts are discounted to their effective sample size, so one
    very large host cannot get its siblings blocked.
    """

    def aggregate_counts(df: DataFrame, level: str, discount: Column) -> DataFrame:
        sums = [F.sum(col(name) * discount).alias(name) for name in ("pages", "bad")]
        return store(
            df.groupBy(*_HOST_LEVELS[_HOST_LEVELS.index(level) :]).agg(*sums)
        ).frame

    level_counts = {"site": aggregate_counts(counts, "site", lit(1))}
    strengths = {}
    for level, parent in pairwise(_HOST_LEVELS):
        strength = strengths[level] = _estimate_prior_strength(
            level_counts[level], parent
        )
        discount = (strength + 1) / (strength + col("pages"))
        level_counts[parent] = aggregate_counts(level_counts[level], parent, discount)
    return level_counts, strengths


def _estimate_prior_strength(child_counts: DataFrame, parent: str) -> float:
    """Estimate the prior strength from overdispersion among siblings, by the method of moments."""
    parent_stats = child_counts.groupBy(parent).agg(
        expr("count(*) - 1 AS freedom"),
        expr("sum(bad) / sum(pages) * (1 - sum(bad) / sum(pages)) AS variance"),
        expr("sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages) AS scatter"),
        expr("sum(pages) - sum(pages * pages) / sum(pages) AS leverage"),
    )
    excess_variance, max_excess_variance = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (leverage - freedom))"
    ).first()
    if (max_excess_variance or 0) < 1e-6:
        return _DEFAULT_STRENGTH
    correlation = max(excess_variance / max_excess_variance, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)
