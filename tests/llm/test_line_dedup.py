"""Test line deduplication against a Python reference, and the Bloom filters it uses."""

import re
from collections import defaultdict
from hashlib import sha256
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from reelworks.llm import bloom, line_dedup, queries, sql
from reelworks.llm.line_dedup import drop_repeated_lines
from reelworks.llm.tasks import prepare
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    stored_rows,
    with_extra_values,
)

LICENCE = "This line stands in a great many documents, alas."
FOUR_TIMES = generate_text(1, 10)
ROWS = [
    *(
        (
            doc_id,
            f"{generate_text(100 + doc_id, 9)}\n{LICENCE}\n\n{'é' * 39}\n{'é' * 40}",
        )
        for doc_id in range(30)
    ),
    (30, f" \t{LICENCE.upper()}\r\n{'É' * 40}\n{LICENCE}"),
    (31, f"{LICENCE}\n{LICENCE}\n"),
    *((doc_id, f"{FOUR_TIMES}\n{FOUR_TIMES}") for doc_id in (40, 41, 42, 43, 43, None)),
    (-20, "\n".join([LICENCE, "short"] * 20_000)),
    (5, LICENCE),
    (None, LICENCE),
    *EDGE_CASE_ROWS,
]


def reference_dedup(rows, select_doc_id) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    canonical_ids = {
        line: select_doc_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_keeps_duplicate_lines_only_in_first_document(spark, as_if_large):
    expected = with_extra_values(row[:2] for row in reference_dedup(ROWS, min))
    assert_rows_equal(drop_repeated_lines(documents(spark, ROWS)), expected)


def test_bloom_filter_false_positives_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(
        bloom.Filters, "fetch", lambda filters, _: np.full(filters.nbytes // 8, -1)
    )
    result_df = drop_repeated_lines(
        documents(spark, ROWS), keep="last", with_counts=True
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_dedup(ROWS, max),
    )


def test_bloom_filter_too_large_to_broadcast_is_not_fetched(
    spark, monkeypatch, as_if_large
):
    monkeypatch.delattr(bloom.Filters, "fetch")
    monkeypatch.setattr(bloom, "BITS_PER_HASH", 10**8)
    expected = with_extra_values(row[:2] for row in reference_dedup(ROWS, min))
    assert_rows_equal(drop_repeated_lines(documents(spark, ROWS)), expected)


@pytest.mark.parametrize("max_filter_bytes", [line_dedup.MAX_FILTER_BYTES, 0])
def test_candidate_lines_use_fixed_size_digests_as_join_keys(
    spark, monkeypatch, max_filter_bytes
):
    join_spy = Mock(wraps=line_dedup.join_salted)
    monkeypatch.setattr(line_dedup, "join_salted", join_spy)
    long_line = generate_text(2, 2_000)
    rows = [
        *((doc_id, f"{long_line}\n{long_line} {doc_id % 2}") for doc_id in range(6)),
        (None, long_line),
        *EDGE_CASE_ROWS,
    ]
    result_df = drop_repeated_lines(
        documents(spark, rows), max_filter_bytes=max_filter_bytes
    )
    assert_rows_equal(
        result_df, with_extra_values(row[:2] for row in reference_dedup(rows, min))
    )
    candidates_df = join_spy.call_args.args[0]
    assert {len(candidate.key) for candidate in candidates_df.collect()} == {
        sha256().digest_size
    }


def test_candidates_join_duplicate_keys_with_shuffled_hash_join(spark, as_if_large):
    plan = get_physical_plan(drop_repeated_lines(documents(spark, ROWS)))
    assert re.findall(r"(\w+Join)\nLeft keys \[2\]: \[key#", plan) == [
        "ShuffledHashJoin"
    ]
    assert "ShuffledHashJoin Inner BuildRight" in plan


def test_merged_bloom_filters_contain_all_duplicates_with_few_false_positives(spark):
    unique_hashes, within_batch_dups, cross_batch_dups = np.split(
        np.random.default_rng(0).integers(2**64, size=150_000, dtype="u8"), 3
    )
    filters = bloom.Filters.for_hashes(250_000)
    partial_filters = pa.Table.from_batches(
        map(
            filters.fill,
            [
                np.tile(within_batch_dups, 2),
                np.append(unique_hashes, cross_batch_dups),
                cross_batch_dups,
            ],
        )
    )
    prepare(spark)
    bitset = filters.fetch(
        bloom.build_duplicate_filter(spark.createDataFrame(partial_filters))
    )
    assert filters.segments == 2
    assert filters.holds(bitset, np.append(within_batch_dups, cross_batch_dups)).all()
    assert filters.holds(bitset, unique_hashes).mean() < 0.01


def test_sample_digests_match_python_and_sql_references(spark, data_dir):
    rows = reference_dedup(
        stored_rows(f"{data_dir}/sf0.01", "documents", "doc_id", "text"), max
    )
    expected = [
        (doc_id, n_lines, n_dropped, sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in rows
    ]
    actual = queries.line_dedup(spark, f"{data_dir}/sf0.01").toArrow()
    assert_rows_equal(actual, expected)
    assert_matches_sql(actual, f"{data_dir}/sf0.01", sql.DEDUPLICATED_LINE_DIGESTS)


def test_empty_input_returns_no_rows(no_documents):
    assert drop_repeated_lines(no_documents).collect() == []


def test_rejects_min_documents_below_two(no_documents):
    with pytest.raises(ValueError, match="min_documents"):
        drop_repeated_lines(no_documents, min_documents=1)
