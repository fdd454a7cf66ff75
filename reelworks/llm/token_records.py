"""Store token ids as length-delimited, checksummed binary records, with an index for random access.

Dataset directory layout::

    records/<shard>.bin   one record per document, sorted by doc_id within and across shards
    index/                Parquet: doc_id, shard, offset, n_bytes, n_tokens, shard_start
    shards/               Parquet: shard, n_records, n_bytes, n_tokens, start; written last

Record framing (all integers are little-endian, and the CRC is zlib's CRC-32)::

    uint64 length | uint32 masked CRC of the length | payload of that length | uint32 masked CRC of the payload

The payload is ``int64 doc_id | uint8 doc_id presence flag | uint8 bytes per token id (2 or 4) | token ids``.
Masking keeps the CRC effective on data that contains embedded checksums.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.tasks import (
    BATCH_BYTES,
    Batches,
    resolve_file_system,
    map_slices,
    prepare,
    select_texts,
)
from reelworks.llm.tokens import Vocabulary
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.operators.ordering import add_running_sums
from reelworks.sources import files

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
HEAD = struct.Struct("<q?B")
MASK_DELTA = 0xA282EAD8
SHARD_BYTES = 256 * 2**20
# A shard id is the partition id followed by this many bits for the sequence number within the partition.
SHARD_BITS = 20
READ_BYTES_PER_TASK = 32 * 2**20
INDEX_COLUMNS = ["doc_id", "shard", "offset", "n_bytes", "n_tokens", "shard_start"]
INDEX_SCHEMA = ", ".join(f"{column} bigint" for column in INDEX_COLUMNS)


class DamagedRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document's token ids as a framed record."""
    width = 2 if token_ids.max(initial=0) < 2**16 else 4
    payload = (
        HEAD.pack(doc_id or 0, doc_id is not None, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )
    length = LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_records(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the ``doc_id`` and token ids of each consecutive record in ``content``. No index is required."""
    remaining = memoryview(content)
    while remaining:
        length, remaining = _verify_checksum(remaining, LENGTH.size)
        payload, remaining = _verify_checksum(remaining, *LENGTH.unpack(length))
        doc_id, has_id, width = HEAD.unpack_from(payload)
        yield doc_id if has_id else None, np.frombuffer(
            payload, f"<u{width}", offset=HEAD.size
        )


@dataclass(frozen=True)
class TokenRecords:
    """A token record dataset in ``folder``, which must be accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        eos_id: int,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        """Tokenize each text, append ``eos_id``, and write the records. The folder must not already exist.

        Each row produces one record regardless of text length; a null or empty text yields only ``eos_id``.
        Null ids sort first, and ties on id are broken by a hash of the text. Other columns are ignored, and
        empty input produces an empty dataset. Shards are moved to their final path only once complete,
        and task retries are idempotent, so executor loss cannot corrupt the output.
        """
        if files.exists(self.spark, self.folder):
            raise FileExistsError(self.folder)
        files.make_folder(self.spark, records_uri := self._records())

        def write_partition(slices: Batches) -> Batches:
            sharded_records = _assign_shards(
                _encode_records(slices, vocabulary, eos_id), shard_bytes
            )
            for shard, group in groupby(sharded_records, key=itemgetter(0)):
                yield from _write_shard(
                    records_uri, shard, (record for _, record in group)
                )

        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_df = (
            select_texts(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        map_slices(sorted_df, write_partition, INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )
        size_aggs = [
            F.count("*").alias("n_records"),
            *(F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")),
        ]
        shards = add_running_sums(
            self.index().groupBy("shard").agg(*size_aggs), [], ["shard"], ["n_tokens"]
        )
        shards = shards.select(
            "shard",
            "n_records",
            "n_bytes",
            "n_tokens",
            F.col("n_tokens_before").alias("start"),
        )
        shards.write.parquet(f"{self.folder}/shards")

    def index(self) -> DataFrame:
        """Return each record's location and ``shard_start``, its token offset within the shard."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def shards(self) -> DataFrame:
        """Return each shard's size and ``start``, its global token offset."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def read(
        self, index_subset: DataFrame | None = None, seed: int | None = None
    ) -> DataFrame:
        """Read records as ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian uint32).

        ``index_subset`` holds the index rows to read and defaults to all of them. A ``seed`` shuffles the
        records deterministically: only the index is sorted, and each record is then fetched by offset.
        A corrupt record fails the read.
        """
        shards = self.shards()
        records_uri = self._records()
        num_shards, total_bytes = shards.agg(F.count("*"), F.sum("n_bytes")).first()
        starts = Lookup.counted(shards.select("shard", "start"), num_shards)
        entries = join_lookup(
            (
                self.index()
                if index_subset is None
                else index_subset.select(*INDEX_COLUMNS)
            ),
            starts,
            ["shard"],
        )
        entries = entries.select(
            "shard",
            "offset",
            "n_bytes",
            (F.col("start") + F.col("shard_start")).alias("start"),
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            ceil((total_bytes or 0) / READ_BYTES_PER_TASK),
        )
        sort_keys = [
            *([] if seed is None else [F.xxhash64(F.lit(seed), "start")]),
            "start",
        ]
        sorted_df = entries.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        prepare(self.spark)
        return sorted_df.mapInArrow(
            lambda batches: _fetch_records(records_uri, batches),
            "doc_id bigint, start bigint, ids binary",
        )

    def _records(self) -> str:
        return files.to_absolute_uri(self.spark, f"{self.folder}/records")


@dataclass(frozen=True)
class _Record:
    doc_id: int | None
    n_tokens: int
    content: bytes


def _masked_checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return CHECKSUM.pack((((crc >> 15) | (crc << 17)) + MASK_DELTA) % 2**32)


def _verify_checksum(content: memoryview, size: int) -> tuple[memoryview, memoryview]:
    """Validate the first ``size`` bytes against their trailing checksum; return them and the bytes after it."""
    end = size + CHECKSUM.size
    if content[size:end] != _masked_checksum(content[:size]):
        raise DamagedRecord(
            "a record is cut short"
            if len(content) < end
            else "a record's checksum is wrong"
        )
    return content[:size], content[end:]


def _encode_records(
    slices: Batches, vocabulary: Vocabulary, eos_id: int
) -> Iterator[_Record]:
    for batch in slices:
        token_ids, offsets = vocabulary.encode(batch["text"], eos_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            yield _Record(doc_id, len(doc_tokens), encode_record(doc_id, doc_tokens))


def _assign_shards(
    records: Iterator[_Record], shard_bytes: int
) -> Iterator[tuple[int, _Record]]:
    shard = TaskContext.get().partitionId() << SHARD_BITS
    current_bytes = 0
    for record in records:
        if current_bytes >= shard_bytes:
            shard, current_bytes = shard + 1, 0
        current_bytes += len(record.content)
        yield shard, record


def _write_shard(records_uri: str, shard: int, records: Iterator[_Record]) -> Batches:
    fs, folder = resolve_file_system(records_uri)
    tmp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    offset = 0
    token_offset = 0
    with fs.open_output_stream(tmp_path, buffer_size=2**20) as file:
        for batch in batched(records, 2**14):
            entries = []
            for record in batch:
                file.write(record.content)
                entries.append(
                    (
                        record.doc_id,
                        shard,
                        offset,
                        len(record.content),
                        record.n_tokens,
                        token_offset,
                    )
                )
                offset, token_offset = (
                    offset + len(record.content),
                    token_offset + record.n_tokens,
                )
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*entries)],
                INDEX_COLUMNS,
            )
    fs.move(tmp_path, _shard_path(folder, shard))


def _fetch_records(records_uri: str, batches: Batches) -> Batches:
    """Yield records in the order of their index entries, reading each chunk in storage order."""
    fs, folder = resolve_file_system(records_uri)
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // (BATCH_BYTES // 2)
        for start, end in _contiguous_ranges(chunk_ids[1:] != chunk_ids[:-1]):
            entries = batch[start:end]
            storage_order = np.argsort(entries["start"].to_numpy(), kind="stable")
            records = _read_shard_records(fs, folder, entries.take(storage_order))
            records = [records[i] for i in np.argsort(storage_order)]
            doc_ids = pa.array([doc_id for doc_id, _ in records], pa.int64())
            token_ids = pa.array(
                [doc_tokens.astype("<u4").tobytes() for _, doc_tokens in records],
                pa.binary(),
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": entries["start"], "ids": token_ids}
            )


def _read_shard_records(
    fs: FileSystem, folder: str, entries: pa.RecordBatch
) -> list[tuple[int | None, np.ndarray]]:
    """Read the sorted ``entries``, opening each shard once and coalescing adjacent records into one request."""
    shard, offset, size = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    is_gap = offset[1:] != (offset + size)[:-1]
    records = []
    for start, end in _contiguous_ranges(shard[1:] != shard[:-1]):
        with fs.open_input_file(_shard_path(folder, shard[start])) as file:
            for low, high in _contiguous_ranges(is_gap[start : end - 1]):
                records += decode_records(
                    file.read_at(
                        size[start + low : start + high].sum(), offset[start + low]
                    )
                )
                if len(records) != start + high:
                    raise DamagedRecord(
                        f"shard {shard[start]} does not hold the records that the index lists"
                    )
    return records


def _contiguous_ranges(is_boundary: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return half-open row ranges, where ``is_boundary[i]`` means that row ``i + 1`` starts a new range."""
    return pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(is_boundary) + 1]
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard:015d}.bin"
