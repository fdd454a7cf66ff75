"""Test that sequence packing is lossless and that its BM25 scores match the reference formula."""

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import accumulate
from math import log
from random import Random
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelworks.llm import neighbours, queries
from reelworks.llm.neighbours import find_nearest_neighbours, build_root_paths
from reelworks.llm.packing import Bm25Index, pack_related, build_padded_sequences
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    generate_text,
    stored_rows,
)
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tests.rows import make_df


@pytest.fixture
def vocabulary(spark, tokenizer_dir):
    return queries.load_vocabulary(spark, queries.PACKING_TOKENIZER, tokenizer_dir)


@pytest.fixture
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{queries.PACKING_TOKENIZER}")


def collect_contiguous_sequences(chunks: list, capacity: int) -> list[list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, size = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets
        assert size <= capacity
    return list(sequences.values())


def reference_bm25_scores(texts: list[str]) -> list[list[float]]:
    """Return pairwise BM25 scores, using each full text as a query. Self-scores are 0."""
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for doc in term_freqs for term in doc)
    avg_length = fmean(doc.total() for doc in term_freqs)

    def score_term(term: str, doc: Counter) -> float:
        idf = log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * doc[term]
            * 2.2
            / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / avg_length))
        )

    return [
        [
            sum(score_term(term, doc) for term in query & doc if doc is not query)
            for doc in term_freqs
        ]
        for query in term_freqs
    ]


def build_local_search(
    spark, monkeypatch, texts: list[str], n_blocks: int
) -> Callable[[], list[dict]]:
    """Index the texts and return a function that runs the full search on the driver, where mocks can observe it."""
    df = make_df(spark, list(enumerate(texts)), key="bigint", text="string")
    calls = []
    original = type(df).mapInArrow
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda *args: calls.append(args) or original(*args)
    )
    find_nearest_neighbours(df, len(texts), n_blocks)
    pairs_df, search, _ = calls[-1]
    return (
        lambda: pa.Table.from_batches(search(iter(pairs_df.toArrow().to_batches())))
        .sort_by("key")
        .to_pylist()
    )


def test_bm25_scores_all_terms_of_long_query():
    texts = [generate_text(seed, 300) for seed in range(30)]
    index = Bm25Index.of(pa.array(texts))
    for query_id, expected in enumerate(reference_bm25_scores(texts)):
        scores = index.scores(query_id)
        scores[query_id] = 0
        assert scores == pytest.approx(expected)


def test_scores_match_bm25_formula():
    rng = Random(0)
    texts = [rng.choices(VOCABULARY[:25], k=rng.randrange(30)) for _ in range(40)]
    doc_freqs = Counter(term for text in texts for term in set(text))
    avg_length = fmean(map(len, texts))

    def score_term(term: str, text: list[str]) -> float:
        idf = log(1 + (40 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        tf = text.count(term)
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / avg_length))

    index = Bm25Index.of(pa.array(map(" ".join, texts)))
    for query_id, query in enumerate(texts):
        assert index.scores(query_id) == pytest.approx(
            [sum(score_term(term, text) for term in set(query)) for text in texts]
        )


def test_packs_each_token_exactly_once_for_edge_cases_and_duplicates(
    spark, vocabulary, tokenizer
):
    rows = [*((doc_id, generate_text(0, 40)) for doc_id in range(300)), *EDGE_CASE_ROWS]
    packed_df = pack_related(
        documents(spark, rows), vocabulary, 2, 128, shard_bytes=20_000
    )
    chunks = packed_df.collect()

    actual, expected = Counter(), Counter()
    for chunk in chunks:
        assert len(chunk.ids) == 4 * chunk.length > 0
        for i in range(chunk.length):
            actual[
                chunk.doc_id,
                chunk.doc_tokens,
                chunk.start + i,
                chunk.ids[4 * i : 4 * i + 4],
            ] += 1
    for doc_id, text in rows:
        token_ids = reference_token_ids(tokenizer, text, 2)
        expected.update(
            (doc_id, len(token_ids), i, as_bytes([token]))
            for i, token in enumerate(token_ids)
        )
    assert actual == expected

    partial_sequences = [
        sequence
        for sequence in collect_contiguous_sequences(chunks, 128)
        if sum(chunk.length for chunk in sequence) < 128
    ]
    rows_per_shard = Counter(
        chunk.sequence_id >> 32 for chunk in chunks if chunk.start == 0
    )
    assert len(partial_sequences) <= len(rows_per_shard)
    assert max(rows_per_shard.values()) < 60
    assert_rows_equal(
        pack_related(
            documents(spark, rows).repartition(3),
            vocabulary,
            2,
            128,
            shard_bytes=20_000,
        ),
        chunks,
    )


def test_distributes_identical_rows_across_shards_with_single_shuffle(
    spark, vocabulary
):
    packed_df = pack_related(
        documents(spark, [(None, generate_text(0, 40))] * 400),
        vocabulary,
        2,
        128,
        shard_bytes=20_000,
    )
    assert get_physical_plan(packed_df).count(") Exchange") == 1
    rows_per_shard = Counter(
        chunk.sequence_id >> 32 for chunk in packed_df.collect() if chunk.start == 0
    )
    assert rows_per_shard.total() == 400
    assert max(rows_per_shard.values()) < 60


def test_sequences_group_documents_by_topic(spark, vocabulary):
    rng, n_topics = Random(0), 5

    def generate_topic_text(topic: int) -> str:
        return " ".join(
            rng.choices(
                VOCABULARY[:10] + VOCABULARY[100 * topic + 10 : 100 * topic + 50], k=20
            )
        )

    docs_df = documents(
        spark,
        [(doc_id, generate_topic_text(doc_id % n_topics)) for doc_id in range(200)],
    )
    sequences = collect_contiguous_sequences(
        pack_related(docs_df, vocabulary, 2, 256).collect(), 256
    )
    assert fmean(map(len, sequences)) > 3
    assert (
        fmean(
            len({chunk.doc_id % n_topics for chunk in sequence}) == 1
            for sequence in sequences
        )
        > 0.8
    )


def test_multi_block_nearest_neighbours_match_brute_force(spark):
    texts = [
        f"{generate_text(seed, 20 + seed % 70)} {' '.join(VOCABULARY[: seed % 9])}"
        for seed in range(200)
    ]
    rows = [*enumerate(texts), *[(0, texts[0])] * 20, (200, "alone"), (201, "")]
    scores = reference_bm25_scores([text for _, text in rows])
    actual = dict(
        find_nearest_neighbours(
            make_df(spark, rows, key="bigint", text="string"), len(rows), 3
        ).collect()
    )
    assert sorted(actual) == list(range(200))
    for key, neighbour in actual.items():
        assert scores[key][neighbour] == pytest.approx(max(scores[key][:200]))


def test_search_task_count_scales_linearly_with_block_count(spark):
    rows = [
        (key, f"{generate_text(key // 2, 15)} {generate_text(1000 + key, 5)}")
        for key in range(200)
    ]
    neighbours_df = find_nearest_neighbours(
        make_df(spark, rows, key="bigint", text="string"), len(rows), 24
    )
    tracker = spark.sparkContext.statusTracker()
    previous_jobs = set(tracker.getJobIdsForGroup())
    # Limit each task to one file, as with production-sized blocks.
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")
    try:
        assert dict(neighbours_df.collect()) == {key: key ^ 1 for key in range(200)}
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - previous_jobs
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        <= 6 * 24
    )


def test_index_reads_are_shared_across_query_blocks(spark, monkeypatch):
    texts = [
        f"{generate_text(key // 2, 15)} {generate_text(1000 + key, 5)}"
        for key in range(200)
    ]
    search = build_local_search(spark, monkeypatch, texts, 24)
    read_spy = Mock(wraps=neighbours._stored)
    monkeypatch.setattr(neighbours, "_stored", read_spy)
    assert [candidate["neighbour"] for candidate in search()] == [
        key ^ 1 for key in range(200)
    ]
    read_counts = Counter(
        call.args[1]
        for call in read_spy.call_args_list
        if call.args[0].endswith("indexes")
    )
    assert 2 * max(read_counts.values()) < len(read_counts)


def test_top_scores_are_independent_of_batching_settings(spark, monkeypatch):
    texts = [
        f"{generate_text(seed, 20 + seed % 70)} {' '.join(VOCABULARY[: seed % 9])}"
        for seed in range(200)
    ]
    search = build_local_search(spark, monkeypatch, texts, 4)
    expected = reference_bm25_scores(texts)
    for name, value in [
        ("SCORES_PER_STEP", 500),
        ("MATRIX_CELLS", 200),
        ("STRIPS_PER_STEP", 20),
        ("MATRIX_CELLS", 0),
    ]:
        monkeypatch.setattr(neighbours, name, value)
        for candidate, scores in zip(search(), expected, strict=True):
            assert (
                candidate["score"],
                scores[candidate["neighbour"]],
            ) == pytest.approx((max(scores), max(scores)))


def test_search_prunes_blocks_that_cannot_outscore_near_duplicate(spark, monkeypatch):
    texts = [
        f"{'the ' * 9}{generate_text(key // 2, 30 + key // 2)} {generate_text(1000 + key, 2)}"
        for key in range(200)
    ]
    search = build_local_search(spark, monkeypatch, texts, 9)
    expected = reference_bm25_scores(texts)
    matmul_spy = Mock(wraps=np.matmul)
    monkeypatch.setattr(np, "matmul", matmul_spy)
    for candidate, scores in zip(search(), expected, strict=True):
        assert (candidate["neighbour"], candidate["score"]) == (
            candidate["key"] ^ 1,
            pytest.approx(max(scores)),
        )
    assert (
        sum(call.kwargs["out"].size for call in matmul_spy.call_args_list)
        < len(texts) ** 2 / 4
    )


def test_neighbour_ties_across_blocks_are_broken_by_smallest_key(spark):
    rows = [
        (key, f"the the same few words {'x' * (1 + 7 * (key * 37 % 120))}")
        for key in range(120)
    ]
    neighbours_df = find_nearest_neighbours(
        make_df(spark, rows, key="bigint", text="string"), len(rows), 12
    )
    assert dict(neighbours_df.collect()) == {key: 0 if key else 1 for key in range(120)}


def test_finds_neighbours_across_block_groups_with_many_duplicates(spark):
    texts = [
        f"{['the', 'der'][key % 2]} " * 9
        + f"{generate_text(key // 2, 25)} {generate_text(1000 + key, 9)}"
        for key in range(60)
    ]
    rows = [*enumerate(texts), (60, "the " * 70_000), *[(0, texts[0])] * 40]
    scores = reference_bm25_scores([text for _, text in rows])
    actual = dict(
        find_nearest_neighbours(
            make_df(spark, rows, key="bigint", text="string"), len(rows), 24
        ).collect()
    )
    assert sorted(actual) == list(range(61))
    assert all(actual[key] == key ^ 1 for key in range(2, 60))
    for key, neighbour in actual.items():
        assert scores[key][neighbour] == pytest.approx(max(scores[key][:61]))


def test_root_paths_start_at_smallest_key_in_cycle(spark):
    edges_df = make_df(
        spark,
        [(1, 5), (2, 1), (3, 4), (4, 5), (5, 3), (6, 6)],
        key="bigint",
        neighbour="bigint",
    )
    expected = {1: [3, 5, 1], 2: [3, 5, 1, 2], 3: [3], 4: [3, 5, 4], 5: [3, 5], 6: [6]}
    assert dict(build_root_paths(edges_df).collect()) == expected


def test_build_root_paths_does_not_broadcast(spark, monkeypatch):
    broadcast_spy = Mock(wraps=F.broadcast)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    rows = [(key, key - 1 if 0 < key < 6 else 0) for key in range(2000)]
    paths = dict(
        build_root_paths(
            make_df(spark, rows, key="bigint", neighbour="bigint")
        ).collect()
    )
    assert paths == {
        key: list(range(key + 1)) if key < 6 else [0, key] for key in range(2000)
    }
    broadcast_spy.assert_not_called()


def test_document_shares_shard_with_nearest_neighbour(spark, vocabulary):
    rows = [
        (doc_id, f"{generate_text(doc_id // 2, 15)} {generate_text(1000 + doc_id, 35)}")
        for doc_id in range(200)
    ]
    chunks = pack_related(
        documents(spark, rows), vocabulary, 2, 128, shard_bytes=20_000
    ).collect()
    shards = {chunk.doc_id: chunk.sequence_id >> 32 for chunk in chunks}
    assert len(set(shards.values())) > 5
    # A pair can only be split at a shard boundary.
    assert sum(
        shards[doc_id] != shards[doc_id + 1] for doc_id in range(0, 200, 2)
    ) < len(set(shards.values()))


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, 2, 9, 1, as_bytes([7])),
        (1, 0, 8, 2, as_bytes([5, 6])),
        (2, 0, 9, 2, as_bytes([4, 2])),
    ]
    bigint_columns = dict.fromkeys(
        ["sequence_id", "offset", "doc_id", "length"], "bigint"
    )
    chunks_df = make_df(spark, rows, **bigint_columns, ids="binary")
    expected = [
        (1, 3, [8, 9], [2, 1], as_bytes([5, 6, 7, 300, 300])),
        (2, 2, [9], [2], as_bytes([4, 2])),
    ]
    assert_rows_equal(build_padded_sequences(chunks_df, 300, 5), expected)


def test_sample_chunks_match_tokenizer_ids_with_minimal_padding(
    spark, data_dir, tokenizer
):
    snapshot_dir = f"{data_dir}/sf0.001"
    token_ids = {
        doc_id: reference_token_ids(tokenizer, text, 2)
        for doc_id, text in stored_rows(snapshot_dir, "documents", "doc_id", "text")
    }
    chunks = queries.retrieval_packing(spark, snapshot_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert 4096 * len(collect_contiguous_sequences(chunks, 4096)) - total_tokens < 4096


def test_empty_input_returns_no_chunks(no_documents, vocabulary):
    assert pack_related(no_documents, vocabulary, 2).collect() == []


def test_packs_shard_with_only_null_or_empty_text(spark, vocabulary):
    packed_df = pack_related(documents(spark, [(1, None), (2, "")]), vocabulary, 2)
    assert_rows_equal(
        packed_df,
        [(1, 0, 1, 1, 0, 0, as_bytes([2])), (2, 0, 1, 1, 0, 1, as_bytes([2]))],
    )
