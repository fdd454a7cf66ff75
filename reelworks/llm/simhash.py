"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelworks.llm.arrays import get_byte_view, concat_ranges
from reelworks.llm.hamming import MAX_PAIR_LEAVES, find_spanning_edges
from reelworks.llm.tasks import apply_text_udf, select_texts, sanitize_text
from reelworks.llm.words import split_words
from reelworks.operators.components import connected_components
from reelworks.operators.joins import join_salted
from reelworks.scratch import materialize_and_count, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(
    spark: SparkSession, texts: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a non-null text column as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed with
    XXH64. A shorter text forms a single shingle. A bit is set if it is set in more than half of the hashes,
    so ties give 0. A text with no words has fingerprint 0.
    """
    return apply_text_udf(
        spark,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        texts,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_pair_leaves: int = MAX_PAIR_LEAVES,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``text_hash`` per row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the lowest ``doc_id`` in the connected component. The search is exact.
    ``max_pair_leaves`` bounds per-task memory and does not affect the result.

    Null, empty and blank texts share fingerprint 0. Long texts are not truncated. Rows with a duplicate id
    are fingerprinted separately and distinguished by ``text_hash``; fingerprints with the same lowest id are
    treated as linked. Rows with a null id create no links and have a null component. Other columns are
    ignored. Empty input returns an empty result.
    """
    spark, text = docs.sparkSession, F.col("text")
    fingerprinted = stage(
        select_texts(docs).select(
            "doc_id",
            fingerprint(spark, text, shingle_words).alias("fingerprint"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "fingerprints",
    )
    # Partial aggregation removes duplicates before the shuffle: the graph has one vertex per distinct fingerprint.
    docs_with_id = fingerprinted.where(F.col("doc_id").isNotNull())
    vertices, n_vertices = materialize_and_count(
        docs_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("vertex"))
    )
    components = connected_components(
        find_spanning_edges(vertices, n_vertices, max_distance, max_pair_leaves)
    )
    min_ids = components.groupBy("component").agg(F.min("vertex").alias("least"))
    labels = vertices.join(
        join_salted(components, min_ids, ["component"]), "vertex", "left"
    ).select("fingerprint", F.coalesce("least", "vertex").alias("component_id"))
    return join_salted(fingerprinted, labels, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
            "component_id"
        ),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no group and are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    dedup_keys = ["doc_id", "text_hash"]
    representatives = groups.where(F.col("doc_id") == F.col("component_id")).select(
        *dedup_keys
    )
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    # Spark drops duplicates in each task before the shuffle, and the join reuses the window's partitioning.
    row_num = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("text_hash"))
    deduplicated = (
        keyed_docs.where(F.col("doc_id").isNotNull())
        .withColumn("copy", row_num)
        .where(F.col("copy") == 1)
    )
    return (
        deduplicated.join(representatives, dedup_keys, "semi")
        .select("row.*")
        .union(docs.where(F.col("doc_id").isNull()))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    byte_view, word_offsets = get_byte_view(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    buffer = byte_view.tobytes()
    spans = zip(memoryview(word_offsets[starts]), memoryview(word_offsets[ends] - 1))
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], SEED) for start, end in spans),
        np.uint64,
        len(starts),
    )

    # Per-text byte histograms take 8 passes over the hashes; counting bits directly would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ BYTE_TO_BITS
        )
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )
