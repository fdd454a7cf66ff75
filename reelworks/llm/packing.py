"""Pack related documents into fixed-length training sequences.

Each document is linked to its nearest BM25 neighbour in the corpus. The resulting trees are concatenated
and split into shards of bounded size. Each task builds a BM25 inverted index for its shard, starts a
sequence with an unused document (the *seed*), and appends the most similar unused documents in descending
score order until the sequence is full.
A document that overflows is split and its remainder seeds the next sequence, so only the last sequence of a
shard needs padding. Based on Staniszewski et al., 2023, "Structured Packing in LLM Training".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.arrays import sizes_to_offsets, from_bytes, concat_ranges
from reelworks.llm.neighbours import (
    DOCUMENT_BYTES,
    find_nearest_neighbours,
    build_root_paths,
    bm25_idf,
    bm25_tf,
    extract_terms,
)
from reelworks.llm.tasks import (
    Batches,
    map_slices,
    slice_bounds,
    select_texts,
    sanitize_text,
)
from reelworks.llm.tokens import Vocabulary
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.scratch import materialize, materialize_and_count

MAX_SEQUENCE_TOKENS = 4096
SHARD_BYTES = 6 * 2**20
SHARDS_PER_BLOCK = 2
CROWD = 4
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_related(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    sequence_length: int = MAX_SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document in full, append ``eos_id``, and assign every token to exactly one sequence piece.

    Each output row is a *piece*: ``length`` tokens from position ``start`` of a document with ``doc_tokens``
    tokens, placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as little-endian uint32.
    Sequence ids are not contiguous. The result is independent of input partitioning unless many rows share
    both id and text.

    Null or empty text encodes to just ``eos_id``, and long documents span as many sequences as needed.
    Duplicate rows and rows with a null id are packed normally. Ties between neighbours go to the lowest id.
    Other columns are ignored. Empty input returns an empty result.
    """
    if sequence_length < 1:
        raise ValueError("sequence_tokens must be at least 1")

    def pack_shard(key: tuple[pa.Scalar, ...], shard_docs: pa.Table) -> pa.Table:
        shard_docs = shard_docs.sort_by(
            [("doc_id", "ascending"), ("draw", "ascending")]
        )
        texts = shard_docs["text"].combine_chunks()
        encoded = [
            vocabulary.encode(texts[start:end], eos_id)
            for start, end in slice_bounds(texts)
        ]
        token_counts = np.concatenate([np.diff(bounds) for _, bounds in encoded])
        # Sorting by document aligns the pieces with the shard's concatenated token ids.
        pieces = sorted(
            _pack_sequences(Bm25Index.of(texts), token_counts, sequence_length)
        )
        doc_idx, start, length, sequence_idx, offset = map(np.array, zip(*pieces))
        token_ids = from_bytes(
            np.concatenate([ids for ids, _ in encoded]), sizes_to_offsets(length)
        )
        sequence_id = (key[0].as_py() << 32) + sequence_idx
        columns = [
            shard_docs["doc_id"].take(doc_idx),
            start,
            length,
            token_counts[doc_idx],
            sequence_id,
            offset,
            token_ids,
        ]
        return pa.table(
            columns, [column.split()[0] for column in PIECE_SCHEMA.split(",")]
        )

    return (
        _assign_shards(docs, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_shard, PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = MAX_SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``n_tokens``, ``doc_ids``, ``lengths`` and ``ids``.
    ``ids`` is padded to ``sequence_length`` unless the token count is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )

    def concat_ids(acc: Column, ids: Column) -> Column:
        return F.concat(acc, ids)

    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        concat_ids(F.aggregate("pieces.ids", F.lit(b""), concat_ids), padding).alias(
            "ids"
        ),
    )


@dataclass(frozen=True)
class Bm25Index:
    """Inverted index for one shard. As is usual in sharded search, term weights use shard-local statistics.

    Term ``t`` occurs in ``documents[postings[t]:postings[t + 1]]``, with BM25 ``weights`` at the same positions.
    The postings of document ``d`` are ``by_document[entries[d]:entries[d + 1]]``.
    """

    postings: np.ndarray
    terms: np.ndarray
    documents: np.ndarray
    weights: np.ndarray
    entries: np.ndarray
    by_document: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bm25Index":
        """Index lowercased terms that occur in at least two documents, since only those can match a neighbour."""
        words, n_docs = extract_terms(texts), len(texts)
        codes, vocabulary = words.encoded()
        pairs, term_freq = np.unique(
            codes.astype(np.int64) * n_docs + words.owners, return_counts=True
        )
        terms, documents = np.divmod(pairs, n_docs)
        doc_freq = np.bincount(terms, minlength=len(vocabulary))
        is_shared = doc_freq[terms] > 1
        terms = terms[is_shared]
        documents = documents[is_shared]
        term_freq = term_freq[is_shared]

        weights = bm25_idf(doc_freq, n_docs)[terms] * bm25_tf(
            term_freq, words.counts[documents], words.counts.mean()
        )
        by_document = np.argsort(
            documents.astype(np.min_scalar_type(n_docs)), kind="stable"
        )
        doc_offsets = sizes_to_offsets(np.bincount(documents, minlength=n_docs))
        return cls(
            sizes_to_offsets(np.where(doc_freq > 1, doc_freq, 0)),
            terms,
            documents,
            weights,
            doc_offsets,
            by_document,
        )

    def scores(self, seed: int) -> np.ndarray:
        """Return each document's BM25 score, using all terms of the seed document as the query."""
        query = self.terms[
            self.by_document[self.entries[seed] : self.entries[seed + 1]]
        ]
        hits = concat_ranges(
            self.postings[query], self.postings[query + 1] - self.postings[query]
        )
        return np.bincount(
            self.documents[hits], self.weights[hits], minlength=len(self.entries) - 1
        )

    def neighbours(self, seed: int, is_unused: np.ndarray) -> Iterator[int]:
        """Yield unused documents by descending score. Non-matching documents come last, so none is skipped."""
        scores = np.where(is_unused, self.scores(seed), -1.0)
        while scores[best_idx := int(scores.argmax())] >= 0:
            scores[best_idx] = -1
            yield best_idx


def _pack_sequences(
    index: Bm25Index, token_counts: np.ndarray, capacity: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents greedily, yielding ``(doc_idx, start, length, sequence_idx, offset)`` for each piece."""
    is_unused = np.ones(len(token_counts), bool)
    n_packed = 0
    seed = None
    while is_unused.any():
        # If no document overflows into this sequence, seed it with the first unused document.
        for doc_idx in (
            [int(is_unused.argmax())]
            if seed is None
            else index.neighbours(seed, is_unused)
        ):
            is_unused[doc_idx], first_sequence, start, size = (
                False,
                n_packed // capacity,
                0,
                int(token_counts[doc_idx]),
            )
            while start < size:
                sequence_idx, offset = divmod(n_packed, capacity)
                length = min(size - start, capacity - offset)
                yield doc_idx, start, length, sequence_idx, offset
                start = start + length
                n_packed = n_packed + length
            if n_packed // capacity > first_sequence:
                break
        seed = doc_idx if n_packed % capacity else None


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each document a ``shard`` and distribute the shards round-robin across shuffle partitions.

    Distinct texts occupy consecutive byte ranges, each sized to hold all duplicates of that text. A document is
    hashed to an offset in its text's range, which determines its shard, so heavily duplicated texts can span shards.
    """
    texts = select_texts(
        docs,
        F.xxhash64("doc_id", sanitize_text()).alias("draw"),
        F.xxhash64(sanitize_text()).alias("key"),
    )
    spark = docs.sparkSession
    spans = Lookup.of(_compute_text_spans(texts, shard_bytes))

    def add_shard_ids(slices: Batches) -> Batches:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in slices:
            salts, start, size = (
                batch[name].to_numpy() for name in ("draw", "start", "size")
            )
            # Rows with equal id and text hash alike, so re-salt large groups. The seeded RNG keeps retries deterministic.
            _, inverse, counts = np.unique(
                salts, return_inverse=True, return_counts=True
            )
            salts = np.where(
                counts[inverse] > CROWD, rng.integers(2**63, size=len(salts)), salts
            )
            shard_ids = pa.array((start + salts % size) // shard_bytes, pa.int32())
            yield batch.select(["doc_id", "text", "draw"]).append_column(
                "shard", shard_ids
            )

    sharded = map_slices(
        join_lookup(texts, spans, ["key"]),
        add_shard_ids,
        "doc_id bigint, text string, draw bigint, shard int",
    )
    return sharded.repartitionById(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "shard"
    )


def _compute_text_spans(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Return a byte range (``start``, ``size``) per ``key``, ordered so each text precedes those that link to it."""
    total_bytes = F.sum(F.octet_length("text").cast("bigint") + DOCUMENT_BYTES).alias(
        "size"
    )
    sizes = texts.groupBy("key").agg(F.count("*").alias("copies"), total_bytes)
    sizes, _, n_docs, distinct_bytes = materialize_and_count(
        sizes, F.col("copies"), F.expr("size div copies")
    )
    # Force a sort-merge join: Spark estimates the search result's size from its few block pairs and would broadcast it.
    neighbours = find_nearest_neighbours(
        texts, n_docs, distinct_bytes // (SHARDS_PER_BLOCK * shard_bytes) + 1
    ).hint("merge")
    edges = sizes.join(neighbours, "key", "left").select(
        "key", F.coalesce("neighbour", "key").alias("neighbour")
    )
    partitioned = build_root_paths(edges).join(sizes, "key").repartitionByRange("path")
    partitioned = materialize(partitioned.withColumn("part", F.spark_partition_id()))
    part_sizes = dict(partitioned.groupBy("part").agg(F.sum("size")).collect())
    part_offsets = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
        initial=0,
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("part").orderBy("path")
    ) - F.col("size")
    return partitioned.select(
        "key",
        (F.lit(list(part_offsets))[F.col("part")] + local_offset).alias("start"),
        "size",
    )
