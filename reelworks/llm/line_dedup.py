"""Remove lines that many documents share, such as licences, menus and quoted passages.

Two Bloom filters rule out the majority of lines, which occur in only one document. Only the remaining candidates
are shuffled, as SHA-256 digests, to get each line's exact document count and pick the document that retains it.
"""

from hashlib import sha256
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelworks.llm import bloom
from reelworks.llm.tasks import Batches, map_slices, select_texts, sanitize_text
from reelworks.llm.words import split_lines
from reelworks.operators.joins import join_null_safe, join_salted
from reelworks.scratch import stage

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
MAX_FILTER_BYTES = 64 * 2**20
ROW_KEY = ["doc_id", "text_hash"]
LINE_SCHEMA = "doc_id bigint, text_hash bigint, line int, key binary"


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    keep: Literal["first", "last"] = "first",
    with_counts: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate the lines of ``text`` across documents, preserving all rows and columns.

    A line's *key* is the line ASCII-lowercased and trimmed of ASCII whitespace. If a key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` distinct ids, its lines are dropped from
    all but the lowest (``keep="first"``) or highest of those ids. ``with_counts`` adds ``n_lines`` (counted
    before dropping) and ``n_dropped``, replacing any existing columns with those names.

    The Bloom filters use 1.5 bytes per line. The duplicate filter is broadcast if it fits in ``max_filter_bytes``;
    otherwise it stays distributed and the lines are joined to it. Either way, keys are compared by SHA-256 digest.

    A null or empty text counts as one empty line and is left unchanged. Texts and lines are never truncated.
    Duplicate rows count as one document and get the same result. A row with a null id is not counted and never
    retains a repeated line. Empty input gives empty output.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError("min_documents must be at least 2, and keep 'first' or 'last'")
    text_hash = F.xxhash64(sanitize_text()).alias("text_hash")
    candidates = stage(
        _find_duplicate_candidates(
            select_texts(docs, text_hash), min_length, max_filter_bytes
        ),
        "suspected-lines",
    )
    repeated_keys = (
        candidates.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(
            F.count("doc_id").alias("holders"),
            (F.min if keep == "first" else F.max)("doc_id").alias("keeper"),
        )
        .where(F.col("holders") >= min_documents)
    )
    # Each repeated key has at least min_documents candidates, so a hash join is cheaper than sorting the candidates.
    lines_to_drop = (
        join_salted(candidates, repeated_keys, ["key"], strategy="shuffle_hash")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line").alias("dropped"))
    )

    joined = join_null_safe(
        docs.select("doc_id", text_hash, F.struct("*").alias("row")),
        lines_to_drop,
        ROW_KEY,
        "left",
    )
    joined = joined.select(
        "row", "dropped", F.split(sanitize_text("row.text"), "\n").alias("lines")
    )
    lines, dropped = F.col("lines"), F.col("dropped")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
        lambda i: lines[i],
    )
    updated_row = F.col("row").withField(
        "text",
        F.when(dropped.isNull(), F.col("row.text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
    )
    if with_counts:
        updated_row = updated_row.withField("n_lines", F.size(lines).cast("bigint"))
        updated_row = updated_row.withField(
            "n_dropped", F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint")
        )
    return joined.select(updated_row.alias("row")).select("row.*")


class _Keys(NamedTuple):
    """Line keys that meet the minimum length, with their hashes and source row and line indices."""

    keys: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    lines: np.ndarray

    def where(self, mask: np.ndarray) -> "_Keys":
        """Return the keys where ``mask`` is true."""
        return _Keys(*(values[mask] for values in self))

    def located(self, rows: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
        """Build a ``LINE_SCHEMA`` batch of each key's location in ``rows`` and its digest, then append ``columns``."""
        row_keys = {name: rows[name].take(self.rows) for name in ROW_KEY}
        digests = pa.array([sha256(key).digest() for key in self.keys], pa.binary())
        return pa.record_batch(
            {
                **row_keys,
                "line": pa.array(self.lines, pa.int32()),
                "key": digests,
                **columns,
            }
        )


def _extract_long_line_keys(texts: pa.Array, min_length: int) -> _Keys:
    lines = split_lines(pc.ascii_lower(texts))
    keys = pc.ascii_trim_whitespace(lines.values)
    long_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    keys = keys.take(long_idx)
    rows = lines.owners[long_idx]
    key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return _Keys(
        key_bytes,
        np.fromiter(map(xxh3_64_intdigest, key_bytes), np.uint64),
        rows,
        long_idx - lines.bounds[rows],
    )


def _find_duplicate_candidates(
    texts: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return the lines whose keys may occur more than once."""
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    filters = bloom.Filters.for_hashes(texts.agg(F.sum(n_newlines + 1)).first()[0] or 0)

    def build_partial_filters(slices: Batches) -> Batches:
        return (
            filters.fill(_extract_long_line_keys(batch["text"], min_length).hashes)
            for batch in slices
        )

    duplicate_filter = bloom.build_duplicate_filter(
        map_slices(
            texts.select("text"), build_partial_filters, bloom.PARTIAL_FILTER_SCHEMA
        )
    )
    probe = _probe_map_side if filters.nbytes <= max_filter_bytes else _probe_by_join
    return probe(texts, min_length, filters, duplicate_filter)


def _probe_map_side(
    texts: DataFrame, min_length: int, filters: bloom.Filters, twice: DataFrame
) -> DataFrame:
    filter_bc = texts.sparkSession.sparkContext.broadcast(filters.fetch(twice))

    def probe(slices: Batches) -> Batches:
        for batch in slices:
            line_keys = _extract_long_line_keys(batch["text"], min_length)
            yield line_keys.where(
                filters.holds(filter_bc.value, line_keys.hashes)
            ).located(batch)

    return map_slices(texts, probe, LINE_SCHEMA)


def _probe_by_join(
    texts: DataFrame, min_length: int, filters: bloom.Filters, twice: DataFrame
) -> DataFrame:
    def build_probes(slices: Batches) -> Batches:
        for batch in slices:
            line_keys = _extract_long_line_keys(batch["text"], min_length)
            cell, bits = filters.places(line_keys.hashes)
            yield line_keys.located(batch, cell=cell, bits=bits)

    probes = stage(
        map_slices(texts, build_probes, f"{LINE_SCHEMA}, cell bigint, bits bigint"),
        "line-digests",
    )
    return bloom.held_by(twice, probes).select(*ROW_KEY, "line", "key")
