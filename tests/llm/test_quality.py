import statistics
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import quality
from skyledger.plain_sql import load_plain_sql
from tests.llm.support import (
    WORD_PATTERN,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.comparing import assert_same_rows, run_sql


def compute_expected_signals(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_rules_match_sql_reference(spark, sample_dir):
    expected = run_sql(sample_dir, load_plain_sql(quality.quality_rules))
    result = quality.quality_rules(spark, sample_dir)
    assert result.toArrow().schema.types == expected.schema.types
    assert_same_rows(result, expected.to_pylist())


def test_signals_match_reference_on_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\n \nx\nx\r\n#<>",
        "ab c d a bc d",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 10))
    docs = documents(spark, rows, clashing=True).selectExpr("*", "'old' AS KEPT")
    evaluated_rows = quality.evaluate_documents(docs).collect()
    assert len(evaluated_rows) == len(rows)
    assert_extra_columns_preserved(evaluated_rows)
    for row in evaluated_rows:
        assert tuple(row[name] for name in quality.SIGNALS) == compute_expected_signals(
            row.text or ""
        )
        assert row.kept == (row.n_words >= 50)


def test_base_rules_at_threshold_boundaries(spark):
    def make_repetitive_text(n_words):
        return f"{generate_text(1, n_words)} {generate_text(2, 100 - 2 * n_words)} {generate_text(1, n_words)}"

    docs = documents(
        spark,
        enumerate(
            [
                generate_text(0, 49),
                generate_text(0, 50),
                make_repetitive_text(25),
                make_repetitive_text(26),
            ]
        ),
    )
    evaluated_rows = quality.evaluate_documents(docs).orderBy("doc_id").collect()
    assert [row.base_failed for row in evaluated_rows] == [True, False, False, True]


def test_drops_passing_documents_from_spam_host_but_not_small_sample_host(spread_out):
    hosts = {f"good{n}.example": (2 + n % 3, 20) for n in range(10)}
    hosts |= {
        "hot.example": (30, 300),
        "spam.example": (54, 60),
        "tiny.example": (2, 3),
    }
    rows = [
        (
            n,
            "too short" if n < n_failed else generate_text(n),
            f"https://{'WWW.' * (n % 2)}{host}/{n}",
        )
        for host, (n_failed, n_docs) in hosts.items()
        for n in range(n_docs)
    ]
    evaluated_rows = quality.evaluate_documents(documents(spread_out, rows)).collect()
    assert {
        row.host for row in evaluated_rows if not row.base_failed and not row.kept
    } == {"spam.example"}
    rates = {row.host: row.host_failure_rate for row in evaluated_rows}
    assert rates["tiny.example"] < 0.55 and 0.8 < rates["spam.example"] < 0.9


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(3, 9, 5000)).tolist())
    hosts_df = spark.createDataFrame(counts, "n_docs long, n_failed long")
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((0.25, 12), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_documents(documents(spark, [])).collect() == []


def test_host_rejection_matches_reference_beta_posterior(spark):
    hosts = {
        "a": (40, 38),
        "b": (3, 3),
        "c": (60, 5),
        "d": (25, 1),
        "e": (1, 1),
        "f": (30, 17),
    }
    hosts |= {f"usual {index}": (10, 2 + index % 3) for index in range(14)}
    rates = [n_failed / n_docs for n_docs, n_failed in hosts.values()]
    mean = statistics.mean(rates)
    sampling_noise = statistics.mean(1 / n for n, _ in hosts.values())
    correlation = (
        statistics.variance(rates) / (mean * (1 - mean)) - sampling_noise
    ) / (1 - sampling_noise)
    alpha, beta = (
        proportion * (1 / correlation - 1) for proportion in (mean, 1 - mean)
    )
    assert alpha + beta > 2
    rows, expected = [], []
    for host, (n_docs, n_failed) in hosts.items():
        a, b = alpha + n_failed, beta + n_docs - n_failed
        rate = a / (a + b)
        stddev = (a * b / ((a + b) ** 2 * (a + b + 1))) ** 0.5
        for index in range(n_docs):
            is_kept = index >= n_failed and rate - 2 * stddev <= max(0.5, mean)
            expected.append(
                dict(doc_id=len(rows), host_failure_rate=rate, kept=is_kept)
            )
            rows.append(
                (
                    len(rows),
                    "too short" if index < n_failed else generate_text(index),
                    host,
                )
            )
    evaluated_df = quality.evaluate_documents(documents(spark, rows))
    assert_same_rows(
        evaluated_df.select("doc_id", "host_failure_rate", "kept"), expected
    )
    assert {row.host for row in evaluated_df.filter("host_rejected").collect()} == {"a"}
