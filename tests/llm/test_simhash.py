"""Test SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelworks.llm import hamming, queries
from reelworks.llm.hamming import Forest, find_spanning_edges
from reelworks.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    stored_rows,
    with_extra_values,
    words,
)
from tests.rows import make_df


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels


def reference_connected_components(
    fingerprints: np.ndarray, labels: np.ndarray, max_distance: int = 4
) -> np.ndarray:
    return propagate_min_labels(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, labels
    )


def generate_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate sorted, distinct fingerprints: random values, chains of near neighbors and a dense cluster."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(count // 3):
        fingerprints.append(rng.getrandbits(64))
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 8)))
        )
        fingerprints.append(
            2**63 + 12345
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(7)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_join_matches_brute_force_components(monkeypatch, distance):
    monkeypatch.setattr(hamming, "PAIRS_PER_STEP", 500)
    fingerprints = generate_clustered_fingerprints(distance, 1200)
    root = np.array([0])
    components = Forest.grow(fingerprints, root).connect(root, root, distance)
    assert (
        components
        == reference_connected_components(
            fingerprints, np.arange(len(fingerprints)), distance
        )
    ).all()


@pytest.mark.parametrize(
    ("claimed_count", "max_pair_leaves"), [(600, 10**6), (600, 30), (10**9, 10**6)]
)
def test_trie_partitioning_preserves_connectivity(
    spark, claimed_count, max_pair_leaves
):
    fingerprints = generate_clustered_fingerprints(5, 600)
    vertices = np.arange(len(fingerprints))
    fingerprints_df = make_df(
        spark,
        zip(fingerprints.view(np.int64), vertices),
        fingerprint="bigint",
        vertex="bigint",
    )
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    for src, dst in find_spanning_edges(
        fingerprints_df, claimed_count, 4, max_pair_leaves
    ).collect():
        adjacency[src, dst] = adjacency[dst, src] = True
    assert (
        propagate_min_labels(adjacency, vertices)
        == reference_connected_components(fingerprints, vertices)
    ).all()


def test_tied_bits_are_zero_and_single_shingle_fingerprint_equals_its_hash(spark):
    texts_df = make_df(
        spark, [("a b c d e",), ("a b c d",), ("b c d e",)], text="string"
    )
    (combined_fingerprint, _), first, second = texts_df.select(
        fingerprint(spark, texts_df.text), F.xxhash64("text")
    ).collect()
    assert first[0] == first[1]
    assert combined_fingerprint == first[0] & second[0]


def test_groups_edge_case_rows(spark):
    groups_df = near_duplicate_groups(documents(spark, EDGE_CASE_ROWS))
    component_by_doc_id = {-1: -3, -2: -3}
    expected = [
        (
            doc_id,
            f"{reference_fingerprint(text):016x}",
            component_by_doc_id.get(doc_id, doc_id),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        groups_df.select(
            "doc_id", F.format_string("%016x", "fingerprint"), "component_id"
        ),
        expected,
    )


def test_sample_groups_match_brute_force_components(spark, data_dir):
    doc_ids, texts = zip(
        *stored_rows(f"{data_dir}/sf0.01", "documents", "doc_id", "text")
    )
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    expected = zip(
        doc_ids,
        map("{:016x}".format, fingerprints),
        reference_connected_components(fingerprints, np.array(doc_ids)).tolist(),
    )
    assert_rows_equal(queries.simhash_groups(spark, f"{data_dir}/sf0.01"), expected)


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (3, text),
        (4, text.replace("ba", "BA")),
        (5, text + " more"),
        *((n, "a copy") for n in range(10, 200)),
    ]
    expected = [
        (3, text),
        (10, "a copy"),
        *(row for row in set(EDGE_CASE_ROWS) if row[0] not in (-1, -2)),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows + EDGE_CASE_ROWS)),
        with_extra_values(expected),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
