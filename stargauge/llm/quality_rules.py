"""Rule-based quality filtering for documents and their hosts.

If most of a host's documents fail a rule, all of its documents are blocked. Small samples give
noisy estimates, so each host's failure rate is shrunk towards a beta prior fitted across all
hosts (Kleinman, "Proportions with Extraneous Variance", 1973).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.documents import join_findings, with_fields, temp_column_name
from stargauge.llm.text_statistics import text_statistics
from stargauge.scratch import materialize

# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


class QualityRules(NamedTuple):
    """Per-document thresholds, and the estimated failure rate above which a host is blocked."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 70
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Prior on a host's failure rate, as pseudo-counts of ``alpha`` failures and ``beta`` passes."""

    alpha: float
    beta: float


def extract_host(source: Column) -> Column:
    """Extract the lower-case domain of a URL or source name, without ``www.``; null if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.nullif(F.rtrim(F.regexp_extract(F.lower(source), pattern, 1)), F.lit(""))


def _build_failure_flags(counts: Column, rules: QualityRules) -> dict[str, Column]:
    n_words = counts["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    symbols_failed = (
        100 * counts["n_symbols"] > rules.max_symbols_per_100_words * n_words
    )
    lines_failed = (
        100 * counts["n_dup_lines"] > rules.max_dup_line_percent * counts["n_lines"]
    )
    return {
        "base_failed": base_failed,
        "rules_failed": base_failed | symbols_failed | lines_failed,
    }


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior to each host's ``host_docs`` and ``host_failures`` by the method of moments.

    Less overdispersion between hosts gives a stronger prior. If dispersion cannot be estimated,
    e.g. with one host or one document per host, the weakest allowed prior is used.
    """
    docs = F.col("host_docs").cast("double")
    failures = F.col("host_failures").cast("double")
    n_hosts, n_docs, n_failures, squared_sizes, squared_failures = hosts.agg(
        F.count("*"),
        F.sum(docs),
        F.sum(failures),
        F.sum(docs**2),
        F.sum(failures**2 / docs),
    ).first()
    if not n_hosts:
        return BetaPrior(1.0, 1.0)
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    sum_squares = squared_failures - n_docs * mean**2
    denom = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    correlation = (sum_squares - variance * (n_hosts - 1)) / denom if denom > 0 else 1.0
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate per-document ``rules_failed`` flags into one row per ``host``.

    ``host_failure_rate`` is the posterior mean, and ``host_blocked`` is true if it exceeds the
    threshold. Documents without a host are excluded.
    """
    hosts = materialize(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if("rules_failed").alias("host_failures"),
        ),
        "hosts",
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("host_failures") + alpha) / (F.col("host_docs") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def _apply_rules(docs: DataFrame, source_col: str, rules: QualityRules) -> DataFrame:
    doc_stats = docs.select(
        "doc_id",
        extract_host(F.col(source_col)).alias("host"),
        text_statistics().alias("counts"),
    )
    doc_stats = doc_stats.withColumns(_build_failure_flags(F.col("counts"), rules))
    return with_fields(doc_stats, F.col("counts")).drop("counts")


def evaluate_documents(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, host statistics and quality flags.

    ``source_col`` names the column with the URL or source. ``base_failed`` flags texts that are
    too short or too repetitive, including null and empty ones; ``rules_failed`` also covers too
    many symbols or duplicate lines. A document is ``kept`` if it passes every rule and its host
    is not blocked.

    A document without a host has null host statistics and is evaluated on the rules alone. Texts
    are never truncated, and a value exactly at a threshold passes. Duplicate rows each count
    towards their host and each produce an output row; ids may be null. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    rule_results = materialize(_apply_rules(docs, source_col, rules), "checked")
    hosts = evaluate_hosts(rule_results, rules).withColumnRenamed("host", "key")
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return join_findings(rule_results, F.col("host"), hosts).withColumns(
        {"host_blocked": is_blocked, "kept": ~F.col("rules_failed") & ~is_blocked}
    )


def drop_low_quality(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` keeps, with all their columns.

    Text statistics are recomputed, which is cheaper than shuffling the texts to join the results.
    """
    hosts = evaluate_hosts(_apply_rules(docs, source_col, rules), rules)
    blocked_hosts = hosts.filter("host_blocked").select(F.col("host").alias("key"))
    counts_col = temp_column_name()
    return (
        join_findings(docs, extract_host(F.col(source_col)), blocked_hosts, "left_anti")
        .withColumn(counts_col, text_statistics())
        .filter(~_build_failure_flags(F.col(counts_col), rules)["rules_failed"])
        .drop(counts_col)
    )
