"""Queries that run the operators with production settings on a directory of ``<table>.parquet`` tables.

Where an operator outputs text or token ids, the queries return digests so that results are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.decontamination import find_leaks
from reelworks.llm.host_quality import evaluate_documents
from reelworks.llm.language_model import LanguageModel
from reelworks.llm.line_dedup import drop_repeated_lines
from reelworks.llm.packing import pack_related
from reelworks.llm.simhash import near_duplicate_groups
from reelworks.llm.style_tree import extract_main_text
from reelworks.llm.tasks import sanitize_text
from reelworks.llm.token_records import TokenRecords
from reelworks.llm.tokens import Vocabulary
from reelworks.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
    score_documents,
)
from reelworks.scratch import new_scratch_path

RECORD_TOKENIZER = "byte_bpe_50k.json"
RECORD_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
# (held-out fold, number of folds) for each model.
TOXICITY_HELD_OUT = (1, 3)
LANGUAGE_HELD_OUT = (0, 10)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_vocabulary(
    spark: SparkSession, filename: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    )


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out third."""
    train_labels = read_table(spark, data_dir, "labels").where(
        ~is_in_fold(*TOXICITY_HELD_OUT)
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids as binary records, then read them back and summarize each record."""
    records = TokenRecords(spark, new_scratch_path(spark, "token-records"))
    vocabulary = load_vocabulary(spark, RECORD_TOKENIZER, tokenizer_dir)
    records.write(read_table(spark, data_dir, "documents"), vocabulary, RECORD_END_ID)
    n_tokens = F.shiftright(F.octet_length("ids"), 2).cast("bigint")
    return records.read().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last document."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), keep="last", with_counts=True
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's smoothed failure rate, and whether it is kept."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a trained lexicon and flag documents held out from training."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_in_fold(*TOXICITY_HELD_OUT).alias("held_out"), "score", predicted
    )


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 4096-token sequences and return the position of each document piece."""
    vocabulary = load_vocabulary(spark, PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_related(
        read_table(spark, data_dir, "documents"), vocabulary, PACKING_END_ID
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(*LANGUAGE_HELD_OUT)
    model = LanguageModel.train(docs.where(~is_held_out))
    train_tokens = F.lit(model.total).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains the item with at most 15% of words edited."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
