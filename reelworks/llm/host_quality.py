"""Evaluate documents against heuristic quality rules, and classify hosts by their documents' failure rate.

Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts. This avoids
blocking or trusting a host based on a few documents, while large hosts stay close to their observed rate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    get_byte_view,
    mix64,
    row_sums,
)
from reelworks.llm.tasks import Batches, map_slices, select_texts
from reelworks.llm.urls import host_of
from reelworks.llm.words import Parts, split_lines, split_words
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.scratch import stage

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8
# Minimum and maximum prior strength, as a document pseudo-count. The maximum applies if all hosts fail at the same rate.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality, and for classifying hosts by their smoothed failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    word_lengths: tuple[float, float] = (2.5, 12.0)
    trusted_below: float = 0.02
    blocked_above: float = 0.5

    def base_failed(self) -> Column:
        """Flag documents that are too short or too repetitive. These are rejected regardless of host."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def doubtful(self) -> Column:
        """Flag documents that fail a soft rule, which valid text such as code or poetry sometimes does."""
        n_words, (min_length, max_length) = F.col("n_words"), self.word_lengths
        return (
            (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_dup_lines_per_word * n_words)
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )

    def verdict(self, rate: Column) -> Column:
        """Classify a host as 'trusted', 'ordinary' or 'blocked' by its failure rate."""
        blocked = F.when(rate > self.blocked_above, "blocked")
        return blocked.when(rate < self.trusted_below, "trusted").otherwise("ordinary")


def evaluate_documents(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``doc_id``, ``MEASURES`` columns, ``base_failed``, ``kept``, ``doubtful``, ``host``,
    ``host_failure_rate`` and ``host_verdict``. ``source_col`` names the column that holds a URL or hostname.

    A document is kept unless it fails a base rule, its host is blocked, or it fails a soft rule (``doubtful``)
    and its host is not trusted. Both kinds of failure count towards the host's failure rate.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the
    words covered by an 8-gram that occurs more than once in the text.

    Null and empty texts get 0 for every measure and fail; long texts are measured in full. A value equal to its
    threshold passes. Rows without a host get the 'ordinary' verdict and a null rate. Duplicate rows and rows with
    a null id count like any other. Other columns are ignored, and empty input gives empty output.
    """
    schema = ", ".join(
        ["doc_id bigint", "host string", *(f"{name} bigint" for name in MEASURES)]
    )
    measures_df = map_slices(
        select_texts(docs, host_of(F.col(source_col)).alias("host")),
        _compute_measures,
        schema,
    )
    failure_flags = {"base_failed": rules.base_failed(), "doubtful": rules.doubtful()}
    flagged_df = stage(measures_df.withColumns(failure_flags), "rule-failures")
    rates_df = estimate_host_failure_rates(
        flagged_df.select(
            "host", (F.col("base_failed") | F.col("doubtful")).alias("failed")
        )
    )
    joined_df = join_lookup(
        flagged_df,
        Lookup.of(rates_df.select("host", "host_failure_rate")),
        ["host"],
        "left",
    )
    verdict = rules.verdict(F.col("host_failure_rate"))
    is_kept = (
        ~F.col("base_failed")
        & (verdict != "blocked")
        & (~F.col("doubtful") | (verdict == "trusted"))
    )
    host_columns = ["host", "host_failure_rate", verdict.alias("host_verdict")]
    return joined_df.select(
        "doc_id",
        *MEASURES,
        "base_failed",
        is_kept.alias("kept"),
        "doubtful",
        *host_columns,
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate (``host``, ``failed``) rows into per-host ``documents``, ``failures`` and posterior mean failure rate."""
    aggregations = [
        F.count("*").alias("documents"),
        F.count_if("failed").alias("failures"),
    ]
    hosts = stage(
        outcomes.where(F.col("host").isNotNull()).groupBy("host").agg(*aggregations),
        "hosts",
    )
    alpha, beta = fit_beta_prior(hosts)
    return hosts.withColumn(
        "host_failure_rate",
        (F.col("failures") + alpha) / (F.col("documents") + alpha + beta),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    Its variance is that of the observed rates minus the sampling variance expected for hosts of those sizes.
    """
    n = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    num_hosts, total_docs, total_failures, sum_sq_docs, weighted_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(failures),
        F.sum(n * n),
        F.sum(failures * failures / n),
    ).first()
    if not num_hosts:
        return 1.0, 1.0
    mean, (lower, upper) = total_failures / total_docs, PRIOR_STRENGTHS
    excess = (
        weighted_sq_rates - total_failures * mean - mean * (1 - mean) * (num_hosts - 1)
    )
    max_excess = (
        mean * (1 - mean) * (total_docs - sum_sq_docs / total_docs - (num_hosts - 1))
    )
    strength = (
        min(upper, max(lower, max_excess / excess - 1))
        if excess > 0 and max_excess > 0
        else upper
    )
    return mean * strength, (1 - mean) * strength


def _compute_measures(slices: Batches) -> Batches:
    for batch in slices:
        texts = batch["text"]
        words, (content, bounds) = split_words(texts), get_byte_view(texts)
        measures = [
            words.counts,
            row_sums(pc.utf8_length(words.values).to_numpy(), words.bounds),
            np.diff(np.searchsorted(np.flatnonzero(IS_SYMBOL[content]), bounds)),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["host"], *measures], ["doc_id", "host", *MEASURES]
        )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_lines(texts)
    lines = lines.where(
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    distinct_keys = np.unique(lines.owners << 32 | lines.encoded()[0])
    return lines.counts - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _count_repeated_words(words: Parts) -> np.ndarray:
    word_ids = words.encoded()[0]
    row_idx = words.owners
    num_ngrams = max(0, len(word_ids) - REPEAT_WORDS + 1)
    starts = np.flatnonzero(row_idx[:num_ngrams] == row_idx[REPEAT_WORDS - 1 :])
    word_hashes = mix64(word_ids)
    ngram_hashes = mix64(~row_idx[:num_ngrams])
    for offset in range(REPEAT_WORDS):
        ngram_hashes = (
            ngram_hashes * HASH_MULTIPLIER + word_hashes[offset : offset + num_ngrams]
        )
    order = starts[np.argsort(ngram_hashes[starts])]
    duplicate_idx = np.flatnonzero(ngram_hashes[order[1:]] == ngram_hashes[order[:-1]])
    is_repeat_start = np.zeros(REPEAT_WORDS - 1 + len(word_ids), bool)
    is_repeat_start[
        REPEAT_WORDS - 1 + order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ] = True
    cumulative_repeats = sizes_to_offsets(is_repeat_start)
    return row_sums(
        cumulative_repeats[REPEAT_WORDS:] > cumulative_repeats[:-REPEAT_WORDS],
        words.bounds,
    )
