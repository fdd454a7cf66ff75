"""Score documents by their likelihood under a language model trained on the corpus.

A text's *tokens* are its ASCII-lowercased words followed by one end token. A maximum-entropy model predicts
each token's *symbol* (its word class). A frequent token has a dedicated symbol; the others share one with
alphabetically adjacent tokens and split its probability by their exact counts. The counts stay in a
DataFrame, so the vocabulary size is unbounded.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import from_bytes
from reelworks.llm.maxent import (
    END,
    MIN_HASH_ROWS,
    SYMBOLS,
    StoredMaxEnt,
    hash_rows_for,
)
from reelworks.llm.tasks import Batches, map_slices, apply_text_udf, select_texts
from reelworks.llm.words import Parts, WordTable, prefix_keys, split_words
from reelworks.operators.joins import join_salted
from reelworks.scratch import stage

# Words are never empty, so this cannot collide with a real word.
END_TOKEN = ""
SMOOTHING = 0.1
DEDICATED_SYMBOLS = 3 * SYMBOLS // 4
# Limits on the number and byte length of the tokens whose counts are broadcast. The rest are looked up with a join.
MAX_COMMON_TOKENS = 2**18
MAX_COMMON_BYTES = 32
# Learning rate schedule: one gradient step per rate, each on a disjoint subset of the documents.
RATES = (0.5, 0.45, 0.35, 0.25, 0.2)
# Each task sends a model-sized gradient, so even the smallest model needs this many tokens per task to justify it.
MIN_TOKENS_PER_TASK = 1_000_000
DOC_SUMS_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_rest double, rare array<string>"


@dataclass(frozen=True)
class Alphabet:
    """The common ``tokens`` with their ``counts`` and ``symbols``, and the range boundaries of the shared symbols."""

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    boundaries: np.ndarray

    @classmethod
    def of(cls, common: pa.Table, n_texts: int) -> "Alphabet":
        """Build an alphabet from the common words' ``token`` and ``count`` columns and the number of end tokens."""
        common = common.sort_by([("count", "descending"), ("token", "ascending")])
        # Sort alphabetically so that words in a class share a prefix and therefore tend to follow the same words.
        dedicated = common[: DEDICATED_SYMBOLS - 1].sort_by("token")
        shared = common[DEDICATED_SYMBOLS - 1 :].sort_by("token")
        table = pa.concat_tables(
            [
                pa.table([[END_TOKEN], [n_texts]], schema=common.schema),
                dedicated,
                shared,
            ]
        )
        tokens = table["token"].combine_chunks()
        prefixes = prefix_keys(tokens)
        stride = len(shared) // (SYMBOLS - DEDICATED_SYMBOLS) + 1
        boundaries = np.unique(prefixes[DEDICATED_SYMBOLS + stride :: stride])
        symbols = DEDICATED_SYMBOLS + np.searchsorted(boundaries, prefixes, "right")
        symbols[: len(dedicated) + 1] = np.arange(len(dedicated) + 1)
        return cls(
            tokens, table["count"].to_numpy(), symbols.astype(np.uint16), boundaries
        )

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is -1 for tokens outside the common vocabulary."""
        indices = self._table.places_of(tokens)
        symbols = self.symbols[indices]
        is_rare = indices < 0
        symbols[is_rare] = DEDICATED_SYMBOLS + np.searchsorted(
            self.boundaries, prefix_keys(tokens.filter(is_rare)), "right"
        )
        return symbols, np.where(is_rare, -1, self.counts[indices])

    def spell(self, words: Parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode tokenized texts as symbols, counts and per-text offsets, appending an end token to each text."""
        (symbols, counts), ends = self.look_up(words.values), words.bounds[1:]
        offsets = words.bounds + np.arange(len(words.bounds))
        return (
            np.insert(symbols, ends, END),
            np.insert(counts, ends, self.counts[END]),
            offsets,
        )

    @cached_property
    def _table(self) -> WordTable:
        return WordTable(self.tokens)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its per-token ``counts`` and the ``total`` and ``distinct`` number of training tokens.

    ``masses`` holds the sum of smoothed token counts per symbol; each shared symbol also includes one unknown word.
    """

    counts: DataFrame
    total: int
    distinct: int
    alphabet: Broadcast
    masses: np.ndarray
    maxent: StoredMaxEnt

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        hash_rows: int | None = None,
        max_common: int = MAX_COMMON_TOKENS,
    ) -> "LanguageModel":
        """Train on all rows without sampling: one pass to count tokens, then one epoch of gradient steps.

        A null or empty text is a single end token, and duplicate rows count every time. Empty input gives an empty
        vocabulary. ``max_common`` limits the broadcast size. By default, ``hash_rows`` scales with the token count.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        partial_counts = map_slices(
            texts.select("text"), _count_tokens, "token string, count bigint"
        )
        counts = stage(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        alphabet, total, distinct = _build_alphabet_and_totals(counts, max_common)
        hash_rows = hash_rows_for(total) if hash_rows is None else hash_rows
        alphabet_bc = spark.sparkContext.broadcast(alphabet)
        masses = _compute_symbol_masses(counts, alphabet_bc)

        def encode_texts(batch: pa.Array) -> pa.Array:
            symbols, _, offsets = alphabet_bc.value.spell(_tokenize(batch))
            return from_bytes(symbols, offsets)

        step_col = F.pmod(F.xxhash64("doc_id", "text"), F.lit(len(RATES))).alias("step")
        encoded = texts.select(
            apply_text_udf(spark, encode_texts, "binary", F.col("text")).alias(
                "symbols"
            ),
            step_col,
        )
        encoded = stage(encoded, "symbols", "step")
        maxent = StoredMaxEnt.untrained(masses, hash_rows)
        n_tasks = max(
            1,
            ceil(
                total / len(RATES) / (MIN_TOKENS_PER_TASK * hash_rows / MIN_HASH_ROWS)
            ),
        )
        for step, learning_rate in enumerate(RATES):
            maxent = maxent.stepped(
                encoded.where(F.col("step") == step).coalesce(n_tasks), learning_rate
            )
        return cls(counts, total, distinct, alphabet_bc, masses, maxent)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per row.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under a smoothed
        unigram model, where a token has probability ``(count + 0.1) / (total + 0.1 * (distinct + 1))``.

        A null or empty text is a single end token. Duplicate rows and rows with a null id are scored like any
        other. Other columns are ignored; empty input gives empty output.
        """
        alphabet_bc = self.alphabet
        maxent = self.maxent
        log_masses = np.log10(np.maximum(self.masses, SMOOTHING))

        def compute_doc_sums(slices: Batches) -> Batches:
            for batch in slices:
                words = _tokenize(batch["text"])
                symbols, counts, offsets = alphabet_bc.value.spell(words)
                log_counts = np.log10(np.where(counts < 0, 1, counts + SMOOTHING))
                log_rest = (
                    maxent.load().log10_probabilities(symbols) - log_masses[symbols]
                )
                sums = [
                    np.add.reduceat(values, offsets[:-1])
                    for values in (1 * (counts > 0), log_counts, log_rest)
                ]
                rare = words.where(np.delete(counts, offsets[1:] - 1) < 0)
                columns = [
                    batch["doc_id"],
                    np.diff(offsets),
                    *sums,
                    pa.ListArray.from_arrays(rare.bounds, rare.values),
                ]
                yield pa.record_batch(
                    columns,
                    ["doc_id", "n_tokens", "n_known", "log_counts", "log_rest", "rare"],
                )

        doc_sums = map_slices(select_texts(docs), compute_doc_sums, DOC_SUMS_SCHEMA)
        doc_sums = stage(
            doc_sums.withColumn("row", F.monotonically_increasing_id()), "scores"
        )
        known_rare = join_salted(
            doc_sums.select("row", F.explode("rare").alias("token")),
            self.counts,
            ["token"],
        )
        # Rare tokens are scored as unknown by default; this term corrects for those seen in training.
        correction = F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain")
        joined = doc_sums.withColumn("n_rare", F.size("rare")).drop("rare")
        joined = joined.join(
            known_rare.groupBy("row").agg(F.count("*").alias("found"), correction),
            "row",
            "left",
        )
        log_counts = (
            F.col("log_counts")
            + F.col("n_rare") * log10(SMOOTHING)
            + F.coalesce("gain", F.lit(0.0))
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
            (
                log_counts
                - F.col("n_tokens")
                * log10(self.total + SMOOTHING * (self.distinct + 1))
            ).alias("base_score"),
            (log_counts + F.col("log_rest")).alias("score"),
        )


def _tokenize(texts: pa.Array) -> Parts:
    return split_words(pc.ascii_lower(texts))


def _count_tokens(slices: Batches) -> Batches:
    for batch in slices:
        token_counts = _tokenize(batch["text"]).values.value_counts()
        yield pa.record_batch(token_counts.flatten(), ["token", "count"])
        yield pa.record_batch(
            {"token": pa.array([END_TOKEN], batch["text"].type), "count": [len(batch)]}
        )


def _compute_symbol_masses(counts: DataFrame, alphabet_bc: Broadcast) -> np.ndarray:
    def look_up_symbols(tokens: pa.Array) -> pa.Array:
        return pa.array(alphabet_bc.value.look_up(tokens)[0], pa.int32())

    masses = np.zeros(SYMBOLS)
    masses[
        DEDICATED_SYMBOLS : DEDICATED_SYMBOLS + len(alphabet_bc.value.boundaries) + 1
    ] = SMOOTHING
    encoded = counts.select(
        apply_text_udf(
            counts.sparkSession, look_up_symbols, "int", F.col("token")
        ).alias("symbol"),
        "count",
    )
    for symbol, n_distinct, count in (
        encoded.groupBy("symbol").agg(F.count("*"), F.sum("count")).collect()
    ):
        masses[symbol] += count + SMOOTHING * n_distinct
    masses[END] = alphabet_bc.value.counts[END] + SMOOTHING
    return masses


def _build_alphabet_and_totals(
    counts: DataFrame, max_common: int
) -> tuple[Alphabet, int, int]:
    """Return the alphabet and the total and distinct token counts, using a count histogram to pick common tokens."""
    is_eligible = F.octet_length("token").between(1, MAX_COMMON_BYTES)
    bucket = F.when(is_eligible, F.floor(16 * F.log2("count"))).otherwise(-1)
    end_count = F.sum(
        F.when(F.col("token") == END_TOKEN, F.col("count")).otherwise(0)
    ).alias("ends")
    aggregates = [
        F.count("*").alias("distinct"),
        F.sum("count").alias("total"),
        end_count,
    ]
    histogram = sorted(
        counts.groupBy(bucket.alias("level")).agg(*aggregates).collect(), reverse=True
    )
    cumulative_sizes = np.cumsum([row.distinct for row in histogram])
    cutoff = max(
        (
            row.level
            for row, size in zip(histogram, cumulative_sizes)
            if size > max_common
        ),
        default=-1,
    )
    alphabet = Alphabet.of(
        counts.where(bucket > cutoff).toArrow(), sum(row.ends for row in histogram)
    )
    return (
        alphabet,
        sum(row.total for row in histogram),
        sum(row.distinct for row in histogram),
    )
