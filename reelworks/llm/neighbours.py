"""Find each text's nearest BM25 neighbour in the corpus, and order the texts along the resulting edges.

Distinct texts are partitioned into blocks, each with an inverted index weighted by corpus-wide statistics. Every
block queries every block with all of its texts' terms, starting with nearby blocks. A query skips a block only
when an upper bound proves that nothing in it can match the best score so far. The search is therefore exact, and
its runtime is quadratic in the number of distinct texts. Task count, shuffle size and storage grow only linearly:
the indexes are stored in the shared folder, and each task loads a few at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import (
    sizes_to_offsets,
    get_byte_view,
    from_bytes,
    mix64,
    owners,
    concat_ranges,
)
from reelworks.llm.tasks import Batches, resolve_file_system, map_slices, apply_text_udf
from reelworks.llm.words import Parts, split_words
from reelworks.operators.joins import join_salted
from reelworks.scratch import materialize, materialize_and_count, new_scratch_path

BM25_K1, BM25_B = 1.2, 0.75
PUNCTUATION = "!\"'(),.:;?[]"
# Per-document overhead added to the text size, which limits the number of short documents in a block or shard.
DOCUMENT_BYTES = 256
# A term shared by one in this many text pairs is cheaper to score by matrix multiplication than from its postings.
DENSE_ONE_IN = 200
# Exceeds the relative rounding error between a score and its upper bound, per summed term.
ROUNDING_TOLERANCE = 2.0**-22
# Tuning parameters that control work distribution and per-task memory. They do not affect the best scores.
PREFIX_CHARS = 1000
MAX_GROUPS = 256
BANDS_PER_DOUBLING = 16
TASKS_PER_BLOCK = 2
BLOCKS_PER_QUERY_GROUP = 3
MATRIX_CELLS = 2**22
SCORES_PER_STEP = 2**20
POSTINGS_PER_STRIP = 8
STRIPS_PER_STEP = 2**13
RARE_POSTINGS = 16
INDEX_SCHEMA = """block int, keys binary, lengths binary, words bigint, postings binary, documents binary,
    frequencies binary, vocabulary array<struct<part int, terms binary, holders binary>>"""
DOC_FREQUENCY_SCHEMA = "block int, part int, holders binary"
CANDIDATE_SCHEMA = "block int, key bigint, neighbour bigint, score float"


def extract_terms(texts: pa.Array) -> Parts:
    """Split texts into lowercased words with surrounding punctuation stripped."""
    words = split_words(pc.ascii_lower(texts))
    return Parts(pc.ascii_trim(words.values, PUNCTUATION), words.bounds)


def bm25_idf(holders: np.ndarray, count: int) -> np.ndarray:
    """Compute the BM25 IDF from document frequencies (``holders``) in a corpus of ``count`` documents."""
    return np.log1p((count - holders + 0.5) / (holders + 0.5))


def bm25_tf(
    term_freqs: np.ndarray, lengths: np.ndarray, mean_length: float
) -> np.ndarray:
    """Compute the BM25 term frequency weight, normalized by document length."""
    return (
        term_freqs
        * (BM25_K1 + 1)
        / (
            term_freqs
            + BM25_K1 * (1 - BM25_B + BM25_B * lengths / max(mean_length, 1e-9))
        )
    )


def find_nearest_neighbours(texts: DataFrame, count: int, n_blocks: int) -> DataFrame:
    """Return each ``key`` and its ``neighbour``: the key of the top-scoring other text for a query of all its terms.

    ``texts`` has ``count`` rows, each with a non-null ``text`` and a ``key`` shared by duplicates, and is partitioned
    into about ``n_blocks`` blocks. All duplicates count towards the statistics. Scores are single precision, and
    ties go to the lowest key. Texts that share no term with any other are omitted.
    """
    spark = texts.sparkSession
    folder = new_scratch_path(spark, "bm25")

    def build_index(block: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        return _index(block[0].as_py(), docs, parts=n_blocks)

    indexes = (
        _partition_by_block(texts, n_blocks)
        .groupBy("block")
        .applyInArrow(build_index, INDEX_SCHEMA)
    )
    indexes.write.parquet(f"{folder}/indexes", partitionBy="block", compression="zstd")
    indexes = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/indexes")

    # Each term appears at most once per block vocabulary, so there are no hot keys.
    vocabularies = indexes.select("block", F.inline("vocabulary")).repartitionById(
        n_blocks, "part"
    )
    doc_freqs = (
        vocabularies.groupBy("part")
        .applyInArrow(_sum_doc_frequencies, DOC_FREQUENCY_SCHEMA)
        .repartitionById(n_blocks, "block")
    )
    doc_freqs.write.parquet(f"{folder}/totals", partitionBy="block", compression="zstd")
    word_counts = dict(
        indexes.where(F.col("words") > 0).select("block", "words").collect()
    )
    block_ids = sorted(word_counts)
    mean_length = sum(word_counts.values()) / max(count, 1)
    # Group the query blocks so that each index is loaded and weighted once per group.
    query_groups = [
        block_ids[i : i + BLOCKS_PER_QUERY_GROUP]
        for i in range(0, len(block_ids), BLOCKS_PER_QUERY_GROUP)
    ]

    def load_postings(target_ids: Iterable[int]) -> Iterator[_PostingsBlock]:
        return (
            _PostingsBlock(_IndexBlock(folder, block), count, mean_length)
            for block in target_ids
        )

    def search_nearby(batches: Batches) -> Batches:
        for i in (i for batch in batches for i in batch["id"].to_pylist()):
            query_id, group = block_ids[i], query_groups[i // BLOCKS_PER_QUERY_GROUP]
            targets = load_postings(
                [query_id, *(block for block in group if block != query_id)]
            )
            yield from _search_blocks(
                [_QueryBlock(_IndexBlock(folder, query_id))], targets
            )

    def search_remaining(batches: Batches) -> Batches:
        pairs = (
            divmod(pair, len(block_ids))
            for batch in batches
            for pair in batch["id"].to_pylist()
        )
        for group, group_pairs in groupby(
            pairs, key=lambda pair: query_groups[pair[0]]
        ):
            targets = load_postings(
                block_ids[i] for _, i in group_pairs if block_ids[i] not in group
            )
            queries = (
                _QueryBlock(
                    _IndexBlock(folder, block), _stored(f"{folder}/nearby", block)
                )
                for block in group
            )
            yield from _search_blocks(list(queries), targets)

    nearby = spark.range(
        len(block_ids), numPartitions=max(len(block_ids), 1)
    ).mapInArrow(search_nearby, CANDIDATE_SCHEMA)
    nearby.write.parquet(f"{folder}/nearby", partitionBy="block", compression="zstd")
    pairs = spark.range(
        len(query_groups) * len(block_ids),
        numPartitions=max(TASKS_PER_BLOCK * len(block_ids), 1),
    )
    candidates = pairs.mapInArrow(search_remaining, CANDIDATE_SCHEMA).where(
        F.col("score") > 0
    )
    best = F.min_by("neighbour", F.struct(-F.col("score"), "neighbour"))
    return candidates.groupBy("key").agg(best.alias("neighbour"))


def build_root_paths(edges: DataFrame) -> DataFrame:
    """Return each ``key`` with its ``path`` from the root of its tree, treating ``neighbour`` as its parent.

    Every neighbour must also be a key, so each chain of edges ends in a cycle, whose lowest key is the root. Sorting
    by path puts each key directly before its descendants. Pointer jumping doubles the walk length in each iteration.
    The joins use a shuffle because broadcasts would keep every iteration's walks in the application's memory.
    """
    walk, next_key = F.col("walk"), F.col("neighbour")
    is_open = ~F.array_contains(walk, next_key)
    walks = edges.select("key", F.array("key").alias("walk"), "neighbour")
    while True:
        walks, _, n_open = materialize_and_count(walks, is_open.cast("int"))
        if not n_open:
            break
        successors = walks.toDF("neighbour", "rest", "beyond")
        extended_walk = (
            F.when(is_open, F.concat(walk, "rest")).otherwise(walk).alias("walk")
        )
        new_next_key = (
            F.when(is_open, F.col("beyond")).otherwise(next_key).alias("neighbour")
        )
        walks = join_salted(walks, successors, ["neighbour"]).select(
            "key", extended_walk, new_next_key
        )
    root = F.array_min(
        F.slice(walk, F.array_position(walk, next_key).cast("int"), F.size(walk))
    )
    return walks.select(
        "key",
        F.reverse(F.slice(walk, 1, F.array_position(walk, root).cast("int"))).alias(
            "path"
        ),
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)


def _hash_leading_terms(texts: pa.Array) -> pa.Array:
    """Return the hash of each text's leading term (the most frequent in its prefix), or 0 if there is none."""
    words = extract_terms(pc.utf8_slice_codeunits(texts, 0, PREFIX_CHARS))
    lead_hashes = np.zeros(len(texts), np.uint64)
    codes, vocabulary = words.encoded()
    pairs, term_freqs = np.unique(
        codes.astype(np.int64) * len(texts) + words.owners, return_counts=True
    )
    (terms, documents), max_freqs = np.divmod(pairs, len(texts)), np.zeros(
        len(texts), np.int64
    )
    np.maximum.at(max_freqs, documents, term_freqs)
    is_leading = term_freqs == max_freqs[documents]
    np.maximum.at(
        lead_hashes,
        documents[is_leading],
        _hash_terms(vocabulary.take(terms[is_leading])),
    )
    return pa.array(lead_hashes.view(np.int64))


def _partition_by_block(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition texts by ``block``. Each task emits a text once, then only the ``copies`` count for its duplicates.

    Each frequent leading term gets dedicated blocks. This tends to separate languages, and block pairs that share
    few terms are cheap to score. Within such a group, blocks are ordered by text size band, so near-duplicates
    are compared early and long texts, which share many terms, are scored by matrix multiplication.
    """
    lead_hash = apply_text_udf(
        texts.sparkSession,
        _hash_leading_terms,
        "bigint",
        F.substring("text", 1, PREFIX_CHARS),
    )
    doc_bytes = F.octet_length("text") + DOCUMENT_BYTES
    texts = texts.select(
        "key", "text", F.floor(F.log2(doc_bytes) * BANDS_PER_DOUBLING).alias("band")
    )
    sizes = texts.select(
        "key", lead_hash.alias("lead"), "band", doc_bytes.alias("size")
    ).distinct()
    sizes = materialize(sizes.groupBy("lead", "band").agg(F.sum("size").alias("size")))
    groups = sizes.rollup("lead").agg(F.sum("size").alias("size"))
    groups = dict(groups.orderBy(F.desc("size"), "lead").take(MAX_GROUPS + 1))
    total = groups.pop(None, None) or 1
    groups = {
        term: size
        for term, size in groups.items()
        if 2 * size * n_blocks >= total and n_blocks > 1
    }
    block_counts = np.array(
        [
            ceil(size * n_blocks / total)
            for size in (*groups.values(), total - sum(groups.values()))
        ]
    )
    lead_hashes = pa.array(list(groups), pa.int64())
    block_offsets = sizes_to_offsets(block_counts)

    # Range-partition each group: its bands are consecutive byte ranges, and a key hashes to a position in its band.
    band_sizes = np.ones((len(block_counts), 32 * BANDS_PER_DOUBLING), np.int64)
    group_terms = [*groups, None]
    frequent_lead = F.when(F.col("lead").isin(list(groups)), F.col("lead")).alias(
        "frequent"
    )
    for term, band, size in (
        sizes.groupBy(frequent_lead, "band").agg(F.sum("size")).collect()
    ):
        band_sizes[group_terms.index(term), band] = size
    band_ends = band_sizes.cumsum(axis=1)

    def assign_blocks(slices: Batches) -> Batches:
        seen_keys = set()
        for batch in slices:
            keys, first_idx, copies = np.unique(
                batch["key"].to_numpy(), return_index=True, return_counts=True
            )
            unique_texts = batch["text"].take(first_idx)
            bands = batch["band"].to_numpy()[first_idx]
            group = (
                pc.index_in(_hash_leading_terms(unique_texts), lead_hashes)
                .fill_null(len(lead_hashes))
                .to_numpy()
            )
            positions = (
                band_ends[group, bands]
                - 1
                - mix64(keys).view(np.int64) % band_sizes[group, bands]
            ) / band_ends[group, -1]
            block = pa.array(
                block_offsets[group]
                + (positions * block_counts[group]).astype(np.int64),
                pa.int32(),
            )
            unique_texts = pc.if_else(
                pa.array([key in seen_keys for key in keys.tolist()]),
                None,
                unique_texts,
            )
            seen_keys.update(keys.tolist())
            yield pa.record_batch(
                {"block": block, "key": keys, "text": unique_texts, "copies": copies}
            )

    assigned = map_slices(
        texts, assign_blocks, "block int, key bigint, text string, copies bigint"
    )
    return assigned.repartitionById(int(block_offsets[-1]), "block")


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize non-negative integers in the narrowest dtype that fits, with the item size as a trailing byte."""
    downcast = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    return downcast.tobytes() + bytes([downcast.itemsize])


def _unpack_counts(packed: pa.Scalar) -> np.ndarray:
    buffer = packed.as_buffer()
    return np.frombuffer(buffer[:-1], f"u{buffer[-1]}")


def _index(block: int, docs: pa.Table, parts: int) -> pa.Table:
    """Build a block's inverted index as one ``INDEX_SCHEMA`` row. Terms are sorted and range-partitioned by hash."""
    keys, key_idx = np.unique(docs["key"].to_numpy(), return_inverse=True)
    copies = np.bincount(key_idx, docs["copies"].to_numpy()).astype(np.int64)
    text_rows = np.flatnonzero(docs["text"].is_valid().to_numpy())
    words = extract_terms(
        docs["text"]
        .take(text_rows[np.unique(key_idx[text_rows], return_index=True)[1]])
        .combine_chunks()
    )
    codes, vocabulary = words.encoded()
    hashes, ranks = np.unique(_hash_terms(vocabulary), return_inverse=True)
    pairs, term_freqs = np.unique(
        ranks[codes] * len(keys) + words.owners, return_counts=True
    )
    terms, documents = np.divmod(pairs, len(keys))
    doc_freqs = np.bincount(terms, copies[documents])
    part_offsets = np.searchsorted(
        (hashes >> 32) * parts >> 32, np.arange(parts + 1, dtype=np.uint64)
    )
    entries = [
        (part, hashes[start:end].tobytes(), _pack_counts(doc_freqs[start:end]))
        for part, (start, end) in enumerate(pairwise(part_offsets))
        if start < end
    ]
    entry_type = pa.struct(
        {"part": pa.int32(), "terms": pa.binary(), "holders": pa.binary()}
    )
    return pa.table(
        {
            "block": pa.array([block], pa.int32()),
            "keys": [keys.tobytes()],
            "lengths": [_pack_counts(words.counts)],
            "words": [int(words.counts @ copies)],
            "postings": [_pack_counts(np.bincount(terms))],
            "documents": [_pack_counts(documents)],
            "frequencies": [_pack_counts(term_freqs)],
            "vocabulary": pa.array([entries], pa.list_(entry_type)),
        }
    )


def _sum_doc_frequencies(entries: pa.Table) -> pa.Table:
    """Compute corpus-wide document frequencies for one partition of every block's vocabulary."""
    buffer, offsets = get_byte_view(entries["terms"].combine_chunks())
    terms = pa.array(buffer.view(np.uint64)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        terms, np.concatenate([_unpack_counts(packed) for packed in entries["holders"]])
    )[terms]
    doc_freqs = pa.array(
        [_pack_counts(totals[start:end]) for start, end in pairwise(offsets // 8)]
    )
    return entries.select(["block", "part"]).append_column("holders", doc_freqs)


def _stored(folder: str, block: int) -> pa.Table:
    filesystem, path = resolve_file_system(f"{folder}/block={block}")
    return pq.read_table(
        path,
        filesystem=filesystem,
        partitioning=None,
        use_threads=False,
        pre_buffer=False,
    )


class _IndexBlock:
    """An inverted index loaded from storage. Term ``t`` has ``sizes[t]`` postings starting at ``bounds[t]``."""

    def __init__(self, folder: str, block: int):
        row = _stored(f"{folder}/indexes", block)
        doc_freqs = _stored(f"{folder}/totals", block).sort_by("part")
        self.number = block
        self.keys = np.frombuffer(row["keys"][0].as_buffer(), np.int64)
        self.terms = get_byte_view(row["vocabulary"][0].values.field("terms"))[0].view(
            np.uint64
        )
        self.lengths, sizes, self.documents, self.frequencies = (
            _unpack_counts(row[name][0])
            for name in ("lengths", "postings", "documents", "frequencies")
        )
        self.holders = np.concatenate(
            [_unpack_counts(packed) for packed in doc_freqs["holders"]],
            dtype=np.float64,
        )
        self.sizes = sizes.astype(np.int64)
        self.bounds = sizes_to_offsets(sizes)

    def matrix(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a term-document matrix of posting ``values`` for the most common terms, and each term's row or -1."""
        common = np.flatnonzero(self.sizes * DENSE_ONE_IN > len(self.keys))
        common = common[
            np.argsort(-self.sizes[common], kind="stable")[
                : MATRIX_CELLS // len(self.keys)
            ]
        ]
        matrix = np.zeros((len(common), len(self.keys)), values.dtype)
        rows = np.full(len(self.terms), -1, np.int32)
        postings = concat_ranges(self.bounds[common], self.sizes[common])
        matrix[
            owners(sizes_to_offsets(self.sizes[common])), self.documents[postings]
        ] = values[postings]
        rows[common] = np.arange(len(common))
        return matrix, rows


class _QueryBlock:
    """A block of query documents. Document ``d`` contains the term ids ``held[entries[d]:entries[d + 1]]``.

    Its best neighbour so far is ``best[d]``, with score ``top[d]``. Both start from earlier ``candidates``, or at 0.
    """

    def __init__(self, block: _IndexBlock, candidates: pa.Table | None = None):
        self.number = block.number
        self.keys = block.keys
        self.terms = block.terms
        self.sizes = block.sizes
        self.matrix, self.rows = block.matrix(np.ones(len(block.documents), np.uint8))
        self.held = owners(block.bounds).astype(np.int32)[
            np.argsort(block.documents, kind="stable")
        ]
        self.counts = np.bincount(block.documents, minlength=len(block.keys))
        self.entries = sizes_to_offsets(self.counts)
        self.best, self.top = np.zeros(len(self.keys), np.int64), np.zeros(
            len(self.keys), np.float32
        )
        if candidates is not None:
            doc_idx = np.searchsorted(self.keys, candidates["key"].to_numpy())
            self.best[doc_idx], self.top[doc_idx] = (
                candidates["neighbour"].to_numpy(),
                candidates["score"].to_numpy(),
            )

    def held_by(self, doc_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated term ids of the given documents, and the per-document offsets."""
        buffer, offsets = get_byte_view(
            from_bytes(self.held, self.entries).take(doc_idx)
        )
        return buffer.view(self.held.dtype), offsets // self.held.itemsize

    def sums(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each document, sum the ``values`` of the ``terms`` it contains."""
        by_term = np.zeros(len(self.terms), values.dtype)
        sums = np.zeros(len(self.keys), values.dtype)
        by_term[terms], non_empty = values, np.flatnonzero(self.counts)
        sums[non_empty] = np.add.reduceat(
            pc.take(by_term, self.held, boundscheck=False).to_numpy(),
            self.entries[non_empty],
        )
        return sums


class _PostingsBlock:
    """A search target block. Term ``t`` occupies rows ``strips[t]:strips[t + 1]`` of ``documents`` and ``weights``.

    NumPy gathers these fixed-width strips much faster than variable-length lists. A term's last strip is padded
    with zero weights. ``ceilings[t]`` is the term's maximum weight.
    """

    def __init__(self, block: _IndexBlock, count: int, mean_length: float):
        self.keys = block.keys
        self.terms = block.terms
        self.sizes = block.sizes
        weights = bm25_tf(
            block.frequencies, block.lengths.take(block.documents), mean_length
        )
        weights *= np.repeat(bm25_idf(block.holders, count), block.sizes)
        weights = weights.astype(np.float32)
        self.matrix, self.rows = block.matrix(weights)
        self.ceilings = np.maximum.reduceat(weights, block.bounds[:-1])

        pad_sizes = -block.sizes % POSTINGS_PER_STRIP
        self.strips = sizes_to_offsets(block.sizes + pad_sizes) // POSTINGS_PER_STRIP
        is_posting = np.tile([True, False], len(pad_sizes)).repeat(
            np.column_stack([block.sizes, pad_sizes]).ravel()
        )
        # Repeatedly adding to the same document is slow, so assign the padding to documents round-robin.
        pad_docs = (np.arange(POSTINGS_PER_STRIP) % len(block.keys)).astype(
            block.documents.dtype
        )
        self.documents = np.tile(pad_docs, (self.strips[-1], 1))
        self.weights = np.zeros(self.documents.shape, np.float32)
        self.documents.reshape(-1)[is_posting], self.weights.reshape(-1)[is_posting] = (
            block.documents,
            weights,
        )


def _search_blocks(
    queries: Sequence[_QueryBlock], targets: Iterable[_PostingsBlock]
) -> Batches:
    for target in targets:
        for query in queries:
            best_keys, best_scores = query.best, query.top
            for doc_idx, scores in _score_queries(query, target):
                rows = np.arange(len(doc_idx))
                if query.keys[0] == target.keys[0]:
                    scores[rows, doc_idx] = 0
                best_idx = scores.argmax(axis=1)
                key = target.keys[best_idx]
                score = scores[rows, best_idx]
                is_better = (score > best_scores[doc_idx]) | (
                    (score == best_scores[doc_idx]) & (key < best_keys[doc_idx])
                )
                best_keys[doc_idx[is_better]], best_scores[doc_idx[is_better]] = (
                    key[is_better],
                    score[is_better],
                )
        # Free this block's memory before loading the next one.
        del target
    for query in queries:
        block = np.full(len(query.keys), query.number, np.int32)
        yield pa.record_batch(
            {
                "block": block,
                "key": query.keys,
                "neighbour": query.best,
                "score": query.top,
            }
        )


def _score_queries(
    query: _QueryBlock, target: _PostingsBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query documents that may find a better neighbour, with scores for every target document.

    The score buffer is reused, so each batch overwrites the previous one.
    """
    n_queries = len(query.keys)
    n_targets = len(target.keys)
    target_terms = np.searchsorted(target.terms, query.terms)
    query_terms = np.flatnonzero(
        target.terms.take(target_terms, mode="clip") == query.terms
    )
    target_terms = target_terms[query_terms]
    active_docs = _prune_queries(query, target, query_terms, target_terms)
    is_dense = (
        query.sizes[query_terms] * target.sizes[target_terms] * DENSE_ONE_IN
        > n_queries * n_targets
    )
    is_dense &= (query.rows[query_terms] >= 0) & (target.rows[target_terms] >= 0)
    query_matrix = query.matrix[query.rows[query_terms[is_dense]]]
    target_matrix = target.matrix[target.rows[target_terms[is_dense]]]
    sparse_terms = _SharedTerms(
        query, target, query_terms[~is_dense], target_terms[~is_dense]
    )
    for doc_idx, scores in _iter_score_batches(active_docs, n_targets):
        np.matmul(
            query_matrix.take(doc_idx, axis=1).astype(np.float32).T,
            target_matrix,
            out=scores,
        )
        sparse_terms.add_weights(doc_idx, scores)
        yield doc_idx, scores


def _prune_queries(
    query: _QueryBlock,
    target: _PostingsBlock,
    query_terms: np.ndarray,
    target_terms: np.ndarray,
) -> np.ndarray:
    """Return the query documents whose score upper bound in the target block reaches their best score so far.

    ``query_terms`` and ``target_terms`` index the shared terms in each block. The bound sums their maximum weights.
    When rare terms decide the outcome, their short posting lists are scored and the best sum tightens the bound.
    (Based on MaxScore: Turtle and Flood, 1995, "Query evaluation: strategies and optimizations".)
    """
    is_rare = target.sizes[target_terms] <= RARE_POSTINGS
    max_weights = target.ceilings[target_terms]
    common_bound, rare_bound = (
        query.sums(query_terms[mask], max_weights[mask]) for mask in (~is_rare, is_rare)
    )
    thresholds = query.top * (1 - ROUNDING_TOLERANCE * (query.counts + 2))
    rare_terms = _SharedTerms(
        query, target, query_terms[is_rare], target_terms[is_rare]
    )
    for doc_idx, scores in _iter_score_batches(
        np.flatnonzero(
            (common_bound < thresholds) & (common_bound + rare_bound >= thresholds)
        ),
        len(target.keys),
    ):
        scores.fill(0)
        rare_terms.add_weights(doc_idx, scores)
        rare_bound[doc_idx] = scores.max(axis=1)
    return np.flatnonzero(common_bound + rare_bound > thresholds)


def _iter_score_batches(
    doc_idx: np.ndarray, n_targets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of document indices, each with a reused buffer of ``n_targets`` scores per document."""
    batch_size = max(1, SCORES_PER_STEP // n_targets)
    buffer = np.empty((min(batch_size, len(doc_idx)), n_targets), np.float32)
    for start in range(0, len(doc_idx), batch_size):
        yield doc_idx[start : start + batch_size], buffer[: len(doc_idx) - start]


class _SharedTerms:
    """Shared terms scored from posting lists. Query term ``t`` has ``counts[t]`` strips starting at ``starts[t]``."""

    def __init__(
        self,
        query: _QueryBlock,
        target: _PostingsBlock,
        query_terms: np.ndarray,
        target_terms: np.ndarray,
    ):
        self.asking, self.asked = query, target
        self.starts, self.counts = np.zeros((2, len(query.terms)), np.int32)
        self.starts[query_terms], self.counts[query_terms] = (
            target.strips[target_terms],
            target.strips[target_terms + 1] - target.strips[target_terms],
        )
        self.is_shared = self.counts > 0

    def add_weights(self, doc_idx: np.ndarray, scores: np.ndarray) -> None:
        """Add these terms' weights to ``scores``: one row per ``doc_idx`` entry, one column per target document."""
        doc_terms, offsets = self.asking.held_by(doc_idx)
        shared_idx = np.flatnonzero(self.is_shared.take(doc_terms))
        terms = doc_terms.take(shared_idx).astype(np.intp)
        offsets = np.searchsorted(shared_idx, offsets)
        starts = self.starts.take(terms)
        counts = self.counts.take(terms).astype(np.intp)
        strip_offsets = sizes_to_offsets(counts)[offsets]
        batch_starts = np.flatnonzero(
            np.diff(strip_offsets[:-1] // STRIPS_PER_STEP, prepend=-1)
        ).tolist()
        for first, last in pairwise([*batch_starts, len(doc_idx)]):
            strips = concat_ranges(
                starts[offsets[first] : offsets[last]],
                counts[offsets[first] : offsets[last]],
            )
            documents = (
                self.asked.documents.take(strips, axis=0).ravel().astype(np.intp)
            )
            weights = self.asked.weights.take(strips, axis=0).ravel()
            posting_offsets = (
                strip_offsets[first : last + 1] - strip_offsets[first]
            ) * POSTINGS_PER_STRIP
            # One document's scores fit in the CPU cache, which outweighs the overhead of a call per document.
            for row, (start, end) in enumerate(
                pairwise(posting_offsets.tolist()), first
            ):
                if start < end:
                    np.add.at(scores[row], documents[start:end], weights[start:end])
