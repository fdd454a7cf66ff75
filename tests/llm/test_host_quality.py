"""Test quality metrics against a Python reference, and the effect of host reputation on document filtering."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelworks.llm import queries
from reelworks.llm.host_quality import MEASURES, fit_beta_prior, evaluate_documents
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    words,
)
from tests.rows import make_df


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 20 or 100 * n_repeated_words > 30 * len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_reference_for_edge_cases_and_boundary_values(spark):
    phrase = generate_text(1, 9)
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        f"{phrase} {generate_text(3, 42)} {phrase}",
        f"{phrase} {generate_text(3, 41)} {phrase}",
        phrase,
        phrase,
    ]
    texts += ["a " * 8, "a " * 9, "x\nx\n x\nX\n\n\n \n \nx\r\nx", "#*$%&|<> @!?"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = evaluate_documents(
        documents(spark, rows).coalesce(1).withColumn("source", F.lit(None))
    )
    expected = [
        (*row, None, None, "ordinary")
        for row in (reference_quality_metrics(*row) for row in rows)
    ]
    assert_rows_equal(
        result_df.select(
            "doc_id",
            *MEASURES,
            "base_failed",
            "host",
            "host_failure_rate",
            "host_verdict",
        ),
        expected,
    )
    assert [row[6] for row in expected[:4]] == [True, False, False, True]


def test_host_is_blocked_or_trusted_only_with_sufficient_evidence(spark):
    good, borderline, short = (
        generate_text(0, 50),
        generate_text(0, 50) + " ########",
        "too short",
    )
    texts_by_url = {
        "https://www.Spam.example/page?x=1": [short] * 90 + [good] * 10,
        "careful.example": [good] * 400 + [borderline, short],
        "unlucky.example": [short, good],
        "lucky.example": [good, good],
        **{
            f"usual{n}.example": [good] * (25 - n % 3)
            + [short] * (4 + n % 3)
            + [borderline]
            for n in range(20)
        },
    }
    rows = [
        (hash(text) % 1000, text, url)
        for url, texts in texts_by_url.items()
        for text in texts
    ]
    result_df = evaluate_documents(
        with_conflicting_columns(
            make_df(spark, rows, doc_id="bigint", text="string", url="string")
        ),
        "url",
    )
    outcomes = {
        (row.host, row.host_verdict, row.n_words, row.kept)
        for row in result_df.collect()
    }
    assert {
        row
        for row in outcomes
        if row[0] == "usual0.example" or not row[0].startswith("usual")
    } == {
        ("spam.example", "blocked", 2, False),
        ("spam.example", "blocked", 50, False),
        ("careful.example", "trusted", 2, False),
        ("careful.example", "trusted", 50, True),
        ("careful.example", "trusted", 51, True),
        ("unlucky.example", "ordinary", 2, False),
        ("unlucky.example", "ordinary", 50, True),
        ("lucky.example", "ordinary", 50, True),
        ("usual0.example", "ordinary", 2, False),
        ("usual0.example", "ordinary", 50, True),
        ("usual0.example", "ordinary", 51, False),
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    hosts = zip(doc_counts, rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))))
    assert fit_beta_prior(
        make_df(spark, hosts, documents="bigint", failures="bigint")
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[(10, 3)], [(1, 0), (1, 1)], [(5, 0), (9, 0)], [(5, 5), (9, 0)]]
)
def test_fit_beta_prior_handles_zero_variance_and_extreme_rates(spark, hosts):
    alpha, beta = fit_beta_prior(
        make_df(spark, hosts, documents="bigint", failures="bigint")
    )
    assert alpha / (alpha + beta) == pytest.approx(
        sum(row[1] for row in hosts) / sum(row[0] for row in hosts)
    )


def test_sample_metrics_match_reference_and_good_documents_are_kept(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.01"
    actual = queries.host_quality(spark, snapshot_dir).toArrow()
    expected = [
        reference_quality_metrics(*row)
        for row in stored_rows(snapshot_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(actual.select(["doc_id", *MEASURES, "base_failed"]), expected)
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in actual.to_pylist()
        if not row["base_failed"]
    }
    labels = stored_rows(snapshot_dir, "labels", "doc_id", "quality")
    good_docs_kept = [
        kept_by_id[doc_id] for doc_id, label in labels if label and doc_id in kept_by_id
    ]
    assert np.mean(good_docs_kept) > 0.99


def test_empty_input_returns_no_rows(no_documents):
    assert evaluate_documents(no_documents, "host").collect() == []
