"""Tests for the quality rule metrics and for filtering hosts by smoothed failure rate."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokecast.llm import queries
from spokecast.llm.quality_rules import (
    fit_prior,
    evaluate_documents,
    filter_by_quality_rules,
    extract_url_host,
)
from spokecast.operators.joins import BROADCAST_BYTES_CONF
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_host_documents(spark, host_counts):
    """Build a documents DataFrame from a ``{host: (failing, passing)}`` mapping of document counts."""
    rows = [
        (text, None, host)
        for host, (failing, passing) in host_counts.items()
        for text in ["too short"] * failing + [generate_text(0, 10)] * passing
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_sample_metrics_match_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert collect_sorted(result_df, *BASE_COLUMNS) == sorted(
        (n, *reference_metrics(text)) for n, text in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()


def test_edge_cases_repeats_and_thresholds_match_reference(spark):
    rng = random.Random(8)
    repeated = "a b c d e a b c d e "
    texts = [
        generate_text(0, 9),
        generate_text(0, 10),
        repeated + generate_text(0, 40),
        repeated + generate_text(0, 39),
    ]
    texts += ["a " * 5, "a " * 6]
    texts += [
        "".join(rng.choices("ab#  \n\r", k=rng.randrange(300))) for _ in range(80)
    ]
    rows = [*EDGE_CASE_TEXTS, *enumerate(texts, 100)]
    actual = collect_sorted(evaluate_documents(documents(spark, rows)), *BASE_COLUMNS)
    assert actual == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert [row[-1] for row in actual if row[0] in range(100, 104)] == [
        True,
        False,
        False,
        True,
    ]


def test_host_filter_drops_low_quality_host_but_keeps_small_sample_host(either_spark):
    host_counts = {f"fine{i}": (i % 3, 20) for i in range(40)}
    docs = make_host_documents(
        either_spark, host_counts | {"bad": (17, 3), "unlucky": (2, 1), None: (9, 1)}
    )
    base_passed_df = evaluate_documents(docs).filter("NOT base_failed")
    assert (
        collect_sorted(base_passed_df.filter("host_failed OR NOT kept"), "host")
        == [("bad",)] * 3
    )
    assert 0.07 < base_passed_df.filter("host = 'unlucky'").first().host_rate < 0.5
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == 40 * 20 + 2


def reference_host_rates(host_counts):
    """Return smoothed failure rates, estimating the prior weight from the between-host variance."""
    sizes = {host: sum(counts) for host, counts in host_counts.items()}
    total = sum(sizes.values())
    mean = sum(failing for failing, _ in host_counts.values()) / total
    sum_squares = sum(
        size * (host_counts[host][0] / size - mean) ** 2 for host, size in sizes.items()
    )
    binomial_term = sum(1 - size / total for size in sizes.values())
    max_term = sum(size * (1 - size / total) for size in sizes.values())
    correlation = (sum_squares / (mean * (1 - mean)) - binomial_term) / (
        max_term - binomial_term
    )
    prior_weight = max(2, min(1 / correlation - 1, total)) if correlation > 0 else total
    return {
        host: (host_counts[host][0] + mean * prior_weight)
        / (sizes[host] + prior_weight)
        for host in sizes
    }


@pytest.mark.parametrize("likeness", [0.2, 4, 1000])
def test_host_rates_and_verdicts_match_reference(spark, likeness):
    rng, host_counts = random.Random(likeness), {}
    for host in range(30):
        size, rate = rng.randrange(1, 30), rng.betavariate(likeness, likeness)
        failing = sum(rng.random() < rate for _ in range(size))
        host_counts[f"host{host}"] = failing, size - failing
    rates = reference_host_rates(host_counts)
    result_df = evaluate_documents(make_host_documents(spark, host_counts))
    assert collect_sorted(result_df, "host", "base_failed", "host_rate", "kept") == [
        (host, failed, pytest.approx(rates[host]), not failed and rates[host] <= 0.5)
        for host, (failing, passing) in sorted(host_counts.items())
        for failed in [False] * passing + [True] * failing
    ]


def test_texts_are_not_shuffled_when_hosts_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "500")
    host_counts = {f"fine{i}": (0, 5) for i in range(100)}
    host_counts |= {f"junk{i}": (9, 0) for i in range(30)} | {"bad": (17, 3)}
    filtered_df = filter_by_quality_rules(make_host_documents(session, host_counts))
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.count() == 100 * 5


def test_host_exactly_at_threshold_passes(spark):
    result_df = evaluate_documents(make_host_documents(spark, {"only": (2, 2)}))
    assert (
        collect_sorted(result_df, "host_rate", "kept")
        == [(0.5, False)] * 2 + [(0.5, True)] * 2
    )


def test_fit_prior_recovers_beta_distribution(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 200, 4000)
    rows = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    prior = fit_prior(
        make_df(spark, rows, "host_documents bigint, host_failures bigint")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://WWW.Example.org:8080/a",
        "http://example.org./b?c",
        "not a url",
        None,
    ]
    docs = documents(
        spark, [(doc_id, "", None, url) for doc_id, url in enumerate(urls)]
    )
    actual = collect_sorted(
        evaluate_documents(docs, extract_url_host(col("source"))),
        "host",
        "host_documents",
    )
    assert actual == [(None, None)] * 2 + [("example.org", 2)] * 2


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_documents(no_docs).collect() == []
