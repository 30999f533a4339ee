"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its remaining documents are rejected too. Raw failure
rates could reject a host because of one bad page, so each rate is shrunk towards the global rate
using a beta prior fitted across hosts (empirical Bayes). Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from spokecast.functions.numeric import as_column
from spokecast.llm.frames import bind_once
from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import stage, stage_as_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRulesConfig:
    """Failure thresholds for documents and hosts.

    A document fails if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams of ``window_words`` words. A host
    fails if its smoothed failure rate exceeds ``max_host_rate``. The prior's effective sample size
    is at least ``least_prior_documents``, regardless of the variance between hosts.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_host_rate: float = 0.5
    least_prior_documents: float = 2.0


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, given by its mean and effective sample size in documents."""

    mean: float
    documents: float


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once, compared by 64-bit hash."""

    def count_covered_words(starts: Column) -> Column:
        """Sum the n-gram lengths, clipping each at the next start so that overlaps count once."""
        lengths = transform(
            starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(ngram_size))
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["key"].isin(
                get(sorted_ngrams, i - 1)["key"], get(sorted_ngrams, i + 1)["key"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda key, pos: struct(key.alias("key"), pos.alias("at"))
        )
        duplicate_starts = bind_once(sort_array(ngrams), find_duplicate_starts)
        # Most texts have no repeated n-grams, and a hash set detects that much faster than a sort.
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats, bind_once(duplicate_starts, count_covered_words)
        ).otherwise(0)

    def hash_ngram(word: Column, i: Column) -> Column:
        return xxhash64(
            word, *(get(words, i + offset) for offset in range(1, ngram_size))
        )

    start_words = F.slice(words, 1, size(words) - ngram_size + 1)
    return when(
        size(words) > ngram_size,
        bind_once(transform(start_words, hash_ngram), count_repeated_words),
    ).otherwise(0)


def compute_text_metrics(text: Column, window_words: int = 5) -> Column:
    """Return a struct of counts computed over the full text, all 0 for null text.

    ``n_words`` counts whitespace-delimited words, ``word_chars`` their code points, and
    ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts words in repeated n-grams, including the first
    occurrence.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words, window_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_metrics)


def extract_url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def fit_prior(hosts: DataFrame, min_documents: float = 2.0) -> BetaPrior:
    """Fit a beta prior to ``host_failures`` out of ``host_documents`` by the method of moments.

    The overdispersion between hosts gives the intraclass correlation ``rho`` of documents on the
    same host, and the prior's effective sample size is ``1 / rho - 1`` (Kleinman, 1973). Hosts are
    pooled if there is no overdispersion or only one host. With no hosts, the mean is 0.
    """
    n_hosts, n_docs, n_failures, sum_sq_docs, sum_weighted_sq_rates = hosts.selectExpr(
        "count(*)",
        "sum(host_documents)",
        "sum(host_failures)",
        "sum(pow(host_documents, 2))",
        "sum(pow(host_failures, 2) / host_documents)",
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, min_documents)
    mean = n_failures / n_docs
    excess_var = (
        sum_weighted_sq_rates - n_failures * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    max_excess_var = mean * (1 - mean) * (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
    prior_weight = (
        max_excess_var / excess_var - 1
        if min(excess_var, max_excess_var) > 1e-9
        else n_docs
    )
    return BetaPrior(mean, float(max(min_documents, min(prior_weight, n_docs))))


def _compute_document_metrics(
    docs: DataFrame, row: Column, host: Column | str, rules: QualityRulesConfig
) -> DataFrame:
    """Return each document's ``row`` struct, ``host``, text metrics and ``base_failed`` flag."""
    # A generator expression is evaluated once per row, however its columns are used downstream.
    metrics = inline(array(compute_text_metrics(col("text"), rules.window_words)))
    n_words = col("n_words")
    fails_rules = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    metrics_df = docs.select(row.alias("row"), as_column(host).alias("host"), metrics)
    return metrics_df.withColumn("base_failed", fails_rules)


def _evaluate_hosts(metrics_df: DataFrame, rules: QualityRulesConfig) -> DataFrame:
    """Return each host's document and failure counts, smoothed failure rate and failure flag."""
    hosts = stage(
        metrics_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            count_if("base_failed").alias("host_failures"),
        )
    )
    prior = fit_prior(hosts, rules.least_prior_documents)
    smoothed_rate = (col("host_failures") + prior.mean * prior.documents) / (
        col("host_documents") + prior.documents
    )
    return hosts.withColumns(
        {"host_rate": smoothed_rate, "host_failed": smoothed_rate > rules.max_host_rate}
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRulesConfig = QualityRulesConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, the counts from ``compute_text_metrics``, and the rule results.

    ``base_failed`` is the document-level result. ``host_rate`` is the smoothed failure rate of the
    ``host``, based on ``host_failures`` out of ``host_documents``, and ``host_failed`` flags rates
    above the threshold. ``kept`` is true if neither failed. Values equal to a threshold pass.

    Null text has no words and fails. Rows with a null host are evaluated on the document rules
    only. Duplicate rows are each counted and returned. Other columns are ignored, and empty input
    produces empty output.
    """
    metrics_df = stage_as_table(
        _compute_document_metrics(docs, struct("doc_id"), host, rules)
    )
    hosts = _evaluate_hosts(metrics_df, rules)
    return (
        lookup_join(
            metrics_df, hosts, "host", "left", salt_by=["row.doc_id", "word_chars"]
        )
        .withColumn("host_failed", expr("host_failed IS TRUE"))
        .selectExpr("row.doc_id", "*", "NOT (base_failed OR host_failed) AS kept")
        .drop("row")
    )


def filter_by_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRulesConfig = QualityRulesConfig(),
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, preserving all columns.

    Metrics are computed once, and only passing documents are staged in full. These are anti-joined
    against just the failed hosts that have a passing document, which avoids shuffling the documents
    as long as that host list can be broadcast.
    """
    row_if_passed = when(~col("base_failed"), col("row"))
    metrics_df = stage_as_table(
        _compute_document_metrics(docs, struct("*"), host, rules).select(
            row_if_passed.alias("row"), "host", "n_words", "base_failed"
        )
    )
    failed_hosts = _evaluate_hosts(metrics_df, rules).filter(
        "host_failed AND host_failures < host_documents"
    )
    passed_docs = metrics_df.filter("NOT base_failed")
    salt_by = ["row.doc_id", "n_words"]
    return lookup_join(
        passed_docs, failed_hosts.select("host"), "host", "left_anti", salt_by
    ).select("row.*")
