"""Allow or block URLs using explicit rules, falling back to an empirical Bayes host reputation.

The bad-page rate follows a three-level beta-binomial model. A suffix shrinks towards the global rate, a registered
domain towards its suffix, and a host towards its domain, with stronger shrinkage at levels whose groups vary less. A
host is blocked only if the lower credible bound of its rate is high, so a small sample alone never blocks a host.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.corpus import WORD_PATTERN, left_join_lookup, lower_ascii
from loanloom.llm.text_cnn import TextCnn
from loanloom.llm.toxicity import score_texts
from loanloom.workspace import checkpoint, releasing_checkpoints

# Common two-label public suffixes. Pass the full Public Suffix List if complete coverage matters.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.sg",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_AUTHORITY_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_DOMAIN_LEVELS = ("suffix", "domain", "host")
# Default intraclass correlation, used when no group has at least two pages, and the range estimates are clamped to.
_UNKNOWN_CORRELATION = 0.1
_CORRELATION_RANGE = (0.001, 0.5)


class UrlRule(NamedTuple):
    """Rule matching ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _AUTHORITY_AND_PATH, group)


def _normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")


def label_pages(pages: DataFrame, model: TextCnn, min_words: int = 20) -> DataFrame:
    """Label an unreviewed crawl from each page's full visible text, returning ``url`` and ``bad``.

    A page is bad if ``model`` scores it 0.5 or more, or it has fewer than ``min_words`` words or more than one symbol
    per five words. Pages often include their hostname, which is masked so that only content affects host reputation.
    Null pages get a null label, empty pages are bad, and duplicate rows are each labelled.
    """
    hostname = _normalise_host(F.lower(_extract_url_part(1)))
    # Skip hostnames without a dot, which could match part of an ordinary word.
    mask = F.when(hostname.contains("."), hostname).otherwise("")
    text = F.replace(F.lower(F.regexp_replace("html", _MARKUP, " ")), mask, F.lit(" "))
    n_words, n_symbols = F.regexp_count("text", F.lit(WORD_PATTERN)), F.regexp_count(
        "text", F.lit("[#*$%|]")
    )
    page_texts = pages.select("url", text.alias("text")).select(
        "url",
        (n_words < F.greatest(5 * n_symbols, F.lit(min_words))).alias("thin"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    is_bad = F.when(F.col("thin").isNotNull(), F.col("thin") | (F.col("score") >= 0.5))
    return score_texts(page_texts, model).select("url", is_bad.alias("bad"))


def _add_domain_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and a constant ``root`` column. An IP address is its own domain."""
    hostname = _normalise_host(F.col("host"))
    n_suffix_labels = F.when(
        F.substring_index(hostname, ".", -2).isin(*suffixes), 2
    ).otherwise(1)
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*)$")

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                last_labels(n_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(last_labels(n_suffix_labels)),
            "root": F.lit(""),
        }
    )


def _estimate_intraclass_correlation(groups: DataFrame) -> float:
    """Estimate the intraclass correlation by the method of moments, given each group's ``expected`` rate."""
    variance = "expected * (1 - expected)"
    covariance = "(pow(n_bad - n * expected, 2) - n_bad * (1 - 2 * expected) - n * expected * expected) / (n * (n - 1))"
    estimate = (
        groups.filter("n >= 2")
        .selectExpr(f"try_divide(sum({covariance}), sum({variance}))")
        .first()[0]
    )
    low, high = _CORRELATION_RANGE
    return _UNKNOWN_CORRELATION if estimate is None else min(max(estimate, low), high)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a beta distribution, using Paulson's cube-root approximation."""
    z = NormalDist().inv_cdf(confidence)
    p, q = 1 / (9 * alpha), 1 / (9 * beta)
    a, b = 1 - p, 1 - q
    root = (a * a - z * z * p) / (
        a * b + z * F.sqrt(a * a * q + b * b * p - z * z * p * q)
    )
    odds = F.pow(root, 3) * alpha / beta
    return F.when(a > z * F.sqrt(p), odds / (1 + odds)).otherwise(0.0)


@releasing_checkpoints
def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``n`` (labelled pages), ``n_bad``, ``bad_rate`` and ``lower_bound`` for each ``host``.

    ``outcomes`` must have ``url`` and ``bad``. Null labels are not counted, but their host still gets a rate from its
    domain. URLs without a host are dropped. The bottom-up pass weights each group by its effective sample size, so one
    large host cannot dominate its domain. The top-down pass excludes each group's own observations from its prior.
    """
    pages = outcomes.select(
        lower_ascii(_extract_url_part(1)).alias("host"), F.col("bad").cast("int")
    )
    hosts = pages.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("n_bad")
    )
    groups = _add_domain_hierarchy(checkpoint(hosts).filter("host != ''"), suffixes)

    level_stats = []
    for depth in reversed(range(len(_DOMAIN_LEVELS))):
        *ancestors, parent = ("root", *_DOMAIN_LEVELS)[: depth + 1]
        pooled = checkpoint(
            groups.groupBy(parent).agg(
                F.expr("(sum(n_bad) + 0.5) / (sum(n) + 1) AS expected")
            )
        )
        correlation = _estimate_intraclass_correlation(
            left_join_lookup(groups, pooled, parent, [_DOMAIN_LEVELS[depth]])
        )
        weight = F.expr(f"1 / (1 + greatest(n - 1, 0) * {correlation}D)")
        groups = groups.withColumns(
            {"sent": F.col("n") * weight, "sent_bad": F.col("n_bad") * weight}
        )
        level_stats.append((groups, _DOMAIN_LEVELS[depth], parent, 1 / correlation - 1))
        groups = checkpoint(
            groups.groupBy(*ancestors, parent).agg(
                F.sum("sent").alias("n"), F.sum("sent_bad").alias("n_bad")
            )
        )

    posterior = groups.selectExpr(
        "root", "n_bad + 0.5 AS alpha", "n - n_bad + 0.5 AS beta"
    )
    for groups, level, parent, concentration in reversed(level_stats):
        parent_posterior = checkpoint(posterior.select(parent, "alpha", "beta"))
        leave_one_out_count = F.expr("alpha + beta - sent")
        prior_rate = F.expr("alpha - sent_bad") / leave_one_out_count
        # Prior strength is limited by both the between-group variance and the uncertainty in the parent's rate.
        prior_strength = (
            concentration
            * leave_one_out_count
            / (concentration + leave_one_out_count + 1)
        )
        posterior = left_join_lookup(groups, parent_posterior, parent, [level]).select(
            level,
            "n",
            "n_bad",
            (prior_rate * prior_strength + F.col("n_bad")).alias("alpha"),
            ((1 - prior_rate) * prior_strength + F.col("n") - F.col("n_bad")).alias(
                "beta"
            ),
        )
    # A pseudocount of 0.5 per class keeps the bound defined and conservative when the posterior is very flat.
    lower_bound = beta_lower_bound(
        F.col("alpha") + 0.5, F.col("beta") + 0.5, confidence
    )
    return posterior.select(
        "host",
        "n",
        "n_bad",
        F.expr("alpha / (alpha + beta) AS bad_rate"),
        lower_bound.alias("lower_bound"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == "block",
        ),
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(is_match, rule_struct).otherwise(best_match)
    return best_match


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` for each page.

    The longest matching rule applies; ties prefer the longer host, then a block rule. If no rule matches, a page is
    blocked when its host's lower bound exceeds ``max_bad_rate`` and allowed otherwise, including when the host has no
    reputation. Null URLs and URLs without ``://`` get an empty host and path. Duplicate rows and null ids are
    classified like any other row. Empty input gives an empty result.
    """
    parsed = pages.select(
        "page_id",
        lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    enriched = left_join_lookup(
        parsed,
        reputation.select("host", "bad_rate", "lower_bound"),
        "host",
        ["page_id"],
    )
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return enriched.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "lower_bound",
    )
