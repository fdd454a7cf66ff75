"""Test that piecewise encoding matches full-text tokenization and that record files round-trip exactly."""

import struct
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from reelworks.llm import queries, tokens
from reelworks.llm.token_records import (
    DamagedRecord,
    TokenRecords,
    encode_record,
    decode_records,
)
from reelworks.llm.tokens import CachingEncoder
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, stored_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\u0301",
    ".",
    ",",
    "...",
    "'s",
    "'",
]
FRAGMENTS += [
    "the",
    "Of",
    "é",
    "Σ",
    "İ",
    "12",
    "😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "<",
    "|",
    "!",
    "\0",
    "x" * 11,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@cache
def encoder_of(path: str) -> CachingEncoder:
    return CachingEncoder(Path(path).read_text())


def encoded(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, eos_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [queries.RECORD_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_dir, name, texts):
    encoder = encoder_of(f"{tokenizer_dir}/{name}")
    assert encoder.can_cut
    assert encoded(encoder, texts) == [
        reference_token_ids(encoder.tokenizer, text, 7) for text in texts
    ]


def test_encoding_handles_cache_collisions_and_overflow(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_SLOTS", 64)
    monkeypatch.setattr(tokens, "MEMORY_IDS", 700)
    encoder = CachingEncoder(Path(tokenizer_dir, queries.RECORD_TOKENIZER).read_text())
    for seed in range(30):
        text = f"{generate_text(seed // 2, 100)} {'y' * (10 + seed)} {'y' * 22}{'abc'[seed % 3] * (seed % 4)}"
        assert encoded(encoder, [text]) == [
            reference_token_ids(encoder.tokenizer, text, 7)
        ]


def test_falls_back_to_full_text_when_splitting_on_spaces_is_unsafe(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.RECORD_TOKENIZER}")
    tokenizer.normalizer = normalizers.Strip()
    encoder = CachingEncoder(tokenizer.to_str())
    assert not encoder.can_cut
    assert encoded(encoder, [" one two "]) == [
        reference_token_ids(tokenizer, " one two ", 7)
    ]


def test_record_contains_length_and_payload_with_masked_checksums():
    def compute_masked_crc(content: bytes) -> bytes:
        crc = zlib.crc32(content)
        return struct.pack(
            "<I", ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBB2H", -5, 1, 2, 65535, 0)
    assert encode_record(-5, np.array([65535, 0])) == length + compute_masked_crc(
        length
    ) + payload + compute_masked_crc(payload)


def test_detects_bit_flips_and_truncation():
    record = encode_record(None, np.array([1, 70_000]))
    assert [(doc_id, ids.tolist()) for doc_id, ids in decode_records(record * 2)] == [
        (None, [1, 70_000])
    ] * 2
    bit_flipped_records = [
        (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        for bit in range(8 * len(record))
    ]
    for corrupt_record in [
        *bit_flipped_records,
        *(record[:end] for end in range(1, len(record))),
    ]:
        with pytest.raises(DamagedRecord):
            list(decode_records(corrupt_record))


@pytest.fixture
def vocabulary(spark, tokenizer_dir):
    return queries.load_vocabulary(spark, queries.RECORD_TOKENIZER, tokenizer_dir)


@pytest.fixture
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{queries.RECORD_TOKENIZER}")


def test_records_round_trip_with_random_access_and_fail_on_corruption(
    spark, tmp_path, vocabulary, tokenizer
):
    rows = [
        *((doc_id, generate_text(doc_id, 20)) for doc_id in range(40, 0, -1)),
        *EDGE_CASE_ROWS,
    ]
    output_dir = tmp_path / "token ids 100%"
    records = TokenRecords(spark, str(output_dir))
    records.write(documents(spark, rows), vocabulary, 0, shard_bytes=1000)

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [reference_token_ids(tokenizer, text, 0) for _, text in rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, ids), initial=0),
            map(as_bytes, ids),
        )
    )
    assert list(map(tuple, records.read().collect())) == expected

    shards = sorted((output_dir / "records").iterdir())
    assert len(shards) > 5
    assert [
        token_ids.tolist()
        for shard in shards
        for _, token_ids in decode_records(shard.read_bytes())
    ] == ids

    shuffled = list(
        map(
            tuple,
            records.read(
                records.index().where("doc_id BETWEEN 1 AND 40"), seed=1
            ).collect(),
        )
    )
    assert shuffled != sorted(shuffled) == expected[-41:-1]
    odd_ids_df = records.index().where("doc_id % 2 = 1")
    assert sorted(
        map(tuple, records.read(odd_ids_df.union(odd_ids_df), seed=2).collect())
    ) == sorted(expected[-41:-1:2] * 2)

    with pytest.raises(FileExistsError):
        records.write(documents(spark, rows), vocabulary, 0)
    # Simulate corruption by truncating a shard.
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="DamagedRecord"):
        records.read().collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path, no_documents, vocabulary):
    records = TokenRecords(spark, str(tmp_path / "records"))
    records.write(no_documents, vocabulary, 0)
    assert records.read().collect() == []


def test_sample_checksums_match_reference_tokenizer(
    spark, data_dir, tokenizer, as_if_large
):
    rows = sorted(stored_rows(f"{data_dir}/sf0.001", "documents", "doc_id", "text"))
    ids = [reference_token_ids(tokenizer, text, 0) for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        for row, offset, token_ids in zip(rows, offsets, ids)
    ]
    assert_rows_equal(queries.token_records(spark, f"{data_dir}/sf0.001"), expected)
