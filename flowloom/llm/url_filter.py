"""URL filtering by explicit rules, falling back to an empirical Bayes host reputation when no rule matches.

The model is hierarchical: a host's good-page rate has a beta prior centred on the estimate for its registered domain,
the domain's prior on its public suffix, and the suffix's prior on the global rate. The prior strength at each level is
estimated from the variance between its groups. A host is blocked only if its posterior upper bound is below the
threshold, so a single bad page is not enough to block it, while a new host under a bad domain starts with a low score.
Implemented with native Spark expressions (no UDFs).
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.llm.corpus import materialize_lookup_table, text_or_empty
from flowloom.operators.skew import HeavyKeys
from flowloom.scratch import ScratchDirectory

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(?:[0-9.]+|\[.*\])$"

# Common second-level public suffixes under country-code TLDs, such as co.uk or com.au.
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$"

# Prior strength as a pseudo-count of pages. The default applies when no group has two labelled pages to estimate it from.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class ReputationConfig:
    """Thresholds for blocking a host: its good-page rate must be below ``min_good_rate`` at the given ``confidence``."""

    min_good_rate: float = 0.5
    confidence: float = 0.95


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty if ``://`` is missing."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Ties are broken lexicographically."""
    matches = [F.lit(None).cast("struct<rule string, verdict string>")]
    for rule in sorted(rules, key=lambda text: (-len(text), text)):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule} must be {ALLOW} or {BLOCK}")
        rule_host, slash, rule_path = rule.partition("/")
        is_match = (
            (host == rule_host.lower()) | host.endswith(f".{rule_host.lower()}")
        ) & path.startswith(slash + rule_path)
        matches.append(
            F.when(
                is_match,
                F.struct(*alias_columns(rule=F.lit(rule), verdict=F.lit(rules[rule]))),
            )
        )
    return F.coalesce(*matches)


def _extract_domain_and_suffix(host: Column) -> list[Column]:
    """Extract the registered ``domain`` and public ``suffix``. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", ""
    )
    is_ip = hostname.rlike(_IP_ADDRESS_PATTERN)
    has_second_level_suffix = hostname.rlike(_SECOND_LEVEL_SUFFIX_PATTERN)

    def last_labels(count: int) -> Column:
        return F.when(
            has_second_level_suffix, F.substring_index(hostname, ".", -count - 1)
        ).otherwise(F.substring_index(hostname, ".", -count))

    return alias_columns(
        domain=F.when(is_ip, hostname).otherwise(last_labels(2)),
        suffix=F.when(is_ip, "").otherwise(last_labels(1)),
    )


def _with_beta_posterior(group_counts: DataFrame) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta``, given each group's ``good`` and ``labelled`` counts and ``prior`` mean.

    The prior strength is the beta-binomial method-of-moments estimate: the variance in excess of the binomial, per
    pair of pages, equals the intraclass correlation 1 / (strength + 1).
    """
    good = F.col("good")
    labelled = F.col("labelled").cast("double")
    prior = F.col("prior")
    excess_variance = (good - labelled * prior) ** 2 / (prior * (1 - prior)) - labelled
    # Weight groups by page count rather than pair count so that one very large host cannot dominate the estimate.
    correlation_expr = F.try_divide(
        F.sum(excess_variance / labelled), F.sum(labelled - 1)
    )
    (correlation,) = group_counts.filter(labelled > 1).agg(correlation_expr).first()
    strength = _DEFAULT_STRENGTH
    if correlation is not None:
        strength = max(1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1, _MIN_STRENGTH)
    return group_counts.withColumns(
        {
            "alpha": strength * prior + good,
            "beta": strength * (1 - prior) + labelled - good,
        }
    )


def compute_host_reputation(
    hosts: DataFrame, labelled_urls: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return a lookup table of ``reputation`` (posterior mean) and ``upper_bound`` for each ``host`` in either input.

    ``labelled_urls`` has one row per page, with its ``url`` and a ``good`` label. Null labels count as unlabelled.
    """
    good = F.col("good").cast("boolean").cast("int")
    host_labels = labelled_urls.select(
        extract_host(text_or_empty("url")).alias("host"), good.alias("good")
    )
    host_counts = (
        host_labels.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(
            *alias_columns(
                good=F.count_if(F.col("good") == 1), labelled=F.count("good")
            )
        )
    )
    alpha, beta = F.col("alpha"), F.col("beta")
    sums = alias_columns(good=F.sum("good"), labelled=F.sum("labelled"))
    mean = alpha / (alpha + beta)
    with ScratchDirectory(hosts.sparkSession, "reputation") as scratch:
        host_counts = scratch.keep(
            host_counts.select("*", *_extract_domain_and_suffix(F.col("host"))), "hosts"
        )
        total_good, total_labelled = (
            value or 0 for value in host_counts.agg(*sums).first()
        )
        suffixes = (
            host_counts.groupBy("suffix")
            .agg(*sums)
            .withColumn("prior", F.lit((total_good + 1) / (total_labelled + 2)))
        )
        suffix_priors = materialize_lookup_table(
            _with_beta_posterior(suffixes).select("suffix", mean.alias("prior")),
            scratch,
        )
        domains = (
            host_counts.groupBy("domain", "suffix")
            .agg(*sums)
            .join(suffix_priors, "suffix")
        )
        domain_priors = materialize_lookup_table(
            _with_beta_posterior(domains).select(
                "domain", "suffix", mean.alias("prior")
            ),
            scratch,
        )
        posteriors = _with_beta_posterior(
            host_counts.join(domain_priors, ["domain", "suffix"])
        )

        # Use the Wilson score upper bound, which approximates the beta quantile well even for rates near 0.
        z = NormalDist().inv_cdf(confidence)
        n = alpha + beta
        upper_bound = (alpha + z * z / 2 + z * F.sqrt(alpha * beta / n + z * z / 4)) / (
            n + z * z
        )
        return materialize_lookup_table(
            posteriors.select(
                "host", *alias_columns(reputation=mean, upper_bound=upper_bound)
            )
        )


def evaluate_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Mapping[str, str],
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``reputation`` and ``upper_bound`` for each page.

    ``rules`` maps patterns like ``example.com/en/`` to ``allow`` or ``block``. A rule matches its host and all
    subdomains by path prefix, and the longest match takes precedence. See ``compute_host_reputation`` for the schema
    of ``labelled_urls``.

    A null URL, or one without ``://``, gets an empty host and path; the empty host is scored like any other. Without
    labels, every URL not blocked by a rule is allowed. Duplicate rows and null ids are preserved, extra columns are
    ignored, and empty input gives empty output.
    """
    url = text_or_empty("url")
    parsed_urls = pages.select(
        "page_id", *alias_columns(host=extract_host(url), path=extract_path(url))
    )
    scores = compute_host_reputation(parsed_urls, labelled_urls, config.confidence)
    reputation_verdict = F.when(
        F.col("upper_bound") < config.min_good_rate, BLOCK
    ).otherwise(ALLOW)
    return (
        HeavyKeys.find(parsed_urls, "host")
        .join(parsed_urls, scores, ["host"], "left")
        .withColumn("fit", _match_longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("verdict", F.coalesce("fit.verdict", reputation_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            "verdict",
            "reputation",
            "upper_bound",
        )
    )
