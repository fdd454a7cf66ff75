"""Score document toxicity from the total weight of lexicon matches, normalized by word count.

The lexicon can be handwritten or trained on labelled documents. Training computes the document frequency of
each word and stem in the toxic and clean classes, and selects the terms that predict toxicity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.lexicon import STEM_WILDCARD, Lexicon, normalize_texts
from reelworks.llm.tasks import (
    Batches,
    map_slices,
    apply_text_udf,
    select_texts,
    sanitize_text,
)
from reelworks.llm.words import split_words
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.scratch import stage

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
MAX_ENTRIES = 20_000
STEM_LENGTHS = (4, 5, 7)
# Priors: about 0.1% of terms are insults, and 90% of the texts containing an insult are toxic.
INSULT_ODDS = 0.001
INSULT_PRECISION = 0.9
MIN_LOG_ODDS = -2
# When weighting a term, each clean text counts as much as this many toxic texts.
TOXIC_PER_CLEAN = 4
# Added to every text's word count so that a single match does not flag a short text as toxic.
PADDING_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with a logistic calibration that maps the square root of match weight per word to a score."""

    lexicon: Lexicon
    intercept: float = -5.0
    slope: float = 80.0

    def score(self, spark: SparkSession, texts: Column) -> Column:
        """Score non-null texts from 0 to 1. All texts without a match get the same minimum score."""
        return 1 / (
            1
            + F.exp(
                -self.intercept
                - self.slope * _compute_raw_score(spark, self.lexicon, texts)
            )
        )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. The score depends only on the row's full text.

    Null or empty texts get the minimum score. Duplicate rows and rows with a null id are scored as
    usual. Other columns are ignored, and empty input produces empty output.
    """
    return select_texts(docs).select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.where(model.score(docs.sparkSession, sanitize_text()) < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Train a model on the documents that have a label in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash, and the lexicon is capped at ``max_entries``
    entries. Its allowlist combines ``exceptions`` with the clean words that start with a lexicon stem.
    Null labels and ids are ignored, conflicting labels resolve to toxic, and texts are deduplicated.
    If either class has no examples, the model is empty and scores no text as toxic.
    """
    spark = docs.sparkSession
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = Lookup.of(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_df = join_lookup(select_texts(docs), sampled_labels, ["doc_id"])
    examples = stage(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")),
        "toxicity-examples",
    )
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(Lexicon({}))

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = (
        map_slices(examples, _count_terms, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(*sums)
    )
    counts = stage(counts, "toxicity-terms")
    weights = _compute_term_weights(
        counts, examples.where("toxic"), base_rate, max_entries
    )
    if not weights:
        return ToxicityModel(Lexicon({}))
    lexicon = Lexicon(
        weights, [*exceptions, *_find_stem_exceptions(counts, weights, max_entries)]
    )

    # Rounding limits the collected histogram to a thousand bins per label.
    raw_score = F.round(_compute_raw_score(spark, lexicon, F.col("text")), 3).alias(
        "strength"
    )
    histogram = (
        examples.select(raw_score, "toxic")
        .groupBy("strength", "toxic")
        .count()
        .collect()
    )
    return ToxicityModel(
        lexicon, *_fit_platt_scaling(*np.array(sorted(histogram), float).T)
    )


def _compute_raw_score(spark: SparkSession, lexicon: Lexicon, texts: Column) -> Column:
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(np.sqrt(lexicon.rates(batch.to_pylist(), PADDING_WORDS)))

    return apply_text_udf(spark, score_batch, "double", texts)


def _count_terms(slices: Batches) -> Batches:
    """Yield the toxic and clean document frequencies of each word and stem, per slice."""
    for batch in slices:
        words = split_words(pa.array(normalize_texts(batch["text"].to_pylist())))
        (codes, unique_words), doc_indices = words.encoded(), words.owners
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for length in (0, *STEM_LENGTHS):
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(unique_words, 0, length), STEM_WILDCARD, ""
            )
            terms = (stems if length else unique_words).dictionary_encode()
            has_term = (pc.utf8_length(unique_words).to_numpy() >= length)[codes]
            pairs = np.sort(
                (doc_indices << 32 | terms.indices.to_numpy()[codes])[has_term]
            )
            pair_docs, pair_terms = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], 2**32
            )
            counts = np.bincount(
                2 * pair_terms + is_toxic[pair_docs],
                minlength=2 * len(terms.dictionary),
            )
            clean, toxic = counts[0::2], counts[1::2]
            yield pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic, "clean": clean}
            ).filter(toxic + clean > 0)


def _compute_term_weights(
    counts: DataFrame, toxic_texts: DataFrame, base_rate: float, max_entries: int
) -> dict[str, float]:
    """Weight each term by the posterior probability that it is an insult rather than a chance occurrence,
    multiplied by a conservative estimate of its precision.

    Near-duplicates of one toxic text would make all its rare words look like insults. Those words always
    appear in the same context, so a term's toxic count is capped at its number of distinct contexts.
    """
    per_toxic = log(INSULT_PRECISION / base_rate)
    per_clean = log((1 - INSULT_PRECISION) / (1 - base_rate))

    def log_odds(n_toxic: Column | int, n_clean: Column | int) -> Column | float:
        return log(INSULT_ODDS) + per_toxic * n_toxic + per_clean * n_clean

    max_log_odds = log_odds(F.col("toxic"), F.col("clean"))
    candidates, dominated_stems = [], set()
    for row in (
        counts.where(max_log_odds > MIN_LOG_ODDS)
        .orderBy(max_log_odds.desc(), "term")
        .take(max_entries)
    ):
        # Skip a stem that ranks below a term it is a prefix of, since it would only add false positives.
        if row.term not in dominated_stems:
            candidates.append(row)
        dominated_stems.update(
            row.term[:length] + STEM_WILDCARD for length in STEM_LENGTHS
        )
    unweighted = Lexicon({row.term: 1.0 for row in candidates})

    def extract_contexts(slices: Batches) -> Batches:
        for batch in slices:
            texts = normalize_texts(batch["text"].to_pylist())
            contexts = {
                (term, _get_word_context(text, start))
                for text in texts
                for start, term in unweighted.matches(text)
            }
            if contexts:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*contexts)],
                    ["term", "neighbours"],
                )

    contexts_df = map_slices(
        toxic_texts, extract_contexts, "term string, neighbours string"
    )
    context_counts = dict(contexts_df.distinct().groupBy("term").count().collect())
    term_stats = [
        (term, min(n_toxic, context_counts.get(term, 0)), n_toxic, n_clean)
        for term, n_toxic, n_clean in candidates
    ]
    return {
        term: capped_count
        / (n_toxic + TOXIC_PER_CLEAN * n_clean)
        / (1 + exp(-log_odds(capped_count, n_clean)))
        for term, capped_count, n_toxic, n_clean in term_stats
        if log_odds(capped_count, n_clean) > MIN_LOG_ODDS
    }


def _get_word_context(normalized: str, start: int) -> str:
    """Return the words on either side of the word whose leading space is at ``start``."""
    end = normalized.find(" ", start + 1)
    return (
        normalized[normalized.rfind(" ", 0, start) + 1 : start]
        + normalized[end : normalized.find(" ", end + 1)]
    )


def _find_stem_exceptions(
    counts: DataFrame, weights: dict[str, float], limit: int
) -> list[str]:
    term = F.col("term")
    stems = [
        entry.removesuffix(STEM_WILDCARD)
        for entry in weights
        if entry.endswith(STEM_WILDCARD)
    ]
    has_stem = F.greatest(
        *(F.left(term, F.lit(length)).isin(stems) for length in STEM_LENGTHS)
    )
    false_positives = counts.where(
        (F.col("clean") > F.col("toxic")) & ~term.endswith(STEM_WILDCARD) & has_stem
    )
    return [
        row.term for row in false_positives.orderBy(F.desc("clean"), "term").take(limit)
    ]


def _fit_platt_scaling(
    raw_scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method with balanced class weights. Label smoothing keeps the
    slope finite when the classes are perfectly separable.
    """
    class_sizes = np.where(labels > 0, counts @ labels, counts @ (1 - labels))
    targets = (labels * class_sizes + 1) / (class_sizes + 2)
    weights = counts / class_sizes
    design = np.column_stack([np.ones_like(raw_scores), raw_scores])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (weights * scores * (1 - scores)) @ design
        coefficients += np.linalg.lstsq(
            hessian, design.T @ (weights * (targets - scores))
        )[0]
    return float(coefficients[0]), max(0.0, float(coefficients[1]))
