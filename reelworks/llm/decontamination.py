"""Find and remove documents that contain an exact or near-duplicate copy of a benchmark item.

Texts are tokenized into lowercase alphanumeric *words*, so matching ignores case, whitespace and
punctuation. In scripts written without spaces, each character is a word.

Windows of an item's length are CGK-embedded and looked up by bit sampling (see ``cgk``), and each collision
is verified by exact edit distance. A window is filtered out beforehand only if it provably cannot match any
item of its length. The benchmark is broadcast in blocks of bounded size; the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import (
    sizes_to_offsets,
    get_byte_view,
    from_bytes,
    owners,
    concat_ranges,
    row_sums,
)
from reelworks.llm.cgk import PatternIndex, hash_symbols, walks_for_recall
from reelworks.llm.tasks import (
    Batches,
    map_slices,
    apply_text_udf,
    select_texts,
    sanitize_text,
)
from reelworks.llm.words import Parts, split_lines, split_words
from reelworks.operators.ordering import add_running_sums
from reelworks.scratch import materialize, stage

# Walks over more words than this rarely stay aligned. A longer item is looked up by its passages, at least
# one of which has no more than its proportional share of the edits, and is then verified in full.
PASSAGE_WORDS = 64
UNKNOWN_WORD_ID = -1
BIGRAM_HASH_BITS = 20
NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Lower bound on the UTF-8 lead byte of any character matching UNSPACED_CHARACTER.
UNSPACED_LEAD_BYTE = 0xE0
WORD_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
MATCH_SCHEMA = "doc_id bigint, item_id bigint, item_line bigint, item_words bigint, edits bigint, end_word bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and target recall for fuzzy matching of benchmark items.

    A match differs by at most ``max_edit_rate`` insertions, deletions and substitutions per word of the item.
    Exact matches are always found, matches at the edit limit are found with probability ``recall``, and there
    are no false positives. Items shorter than ``min_words`` words are ignored because they match by chance.
    Lines of an item with at least ``min_line_words`` words are also matched individually, since editing or line
    deduplication may have fragmented the item. The corpus is scanned once per ``block_bytes`` of items.
    """

    max_edit_rate: float = 0.15
    recall: float = 0.95
    min_words: int = 5
    min_line_words: int = 13
    block_bytes: int = 2 * 2**20

    def allowed_edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for a pattern of ``num_words`` words."""
        return floor(self.max_edit_rate * num_words + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``; ``item_id``; ``item_line``, null if the full item matched and otherwise the
    1-based number of the longest matching line; ``item_words``, the word count of that item or line; ``edits``,
    the edit distance of its closest match; and ``end_word``, the number of document words up to the end of that
    match. Ties go to the earliest match.

    Null and empty texts match nothing, and long texts are searched in full. Null and empty items are ignored.
    Duplicate rows in either table and rows with a null id are reported like any other. Other columns are
    ignored. If either table is empty, so is the result.
    """

    def search_block(block: Broadcast) -> DataFrame:
        def match_batches(slices: Batches) -> Batches:
            for batch in slices:
                row, part, edits, end = (
                    np.array([*block.value.copies(batch["text"])], np.int64)
                    .reshape(-1, 4)
                    .T
                )
                matched_parts = block.value.parts.take(part)
                columns = [
                    batch["doc_id"].take(row),
                    *matched_parts.columns,
                    edits,
                    end,
                ]
                yield pa.record_batch(
                    columns,
                    ["doc_id", *matched_parts.column_names, "edits", "end_word"],
                )

        return map_slices(select_texts(docs), match_batches, MATCH_SCHEMA)

    return reduce(
        DataFrame.union,
        map(search_block, _broadcast_benchmark_blocks(benchmark, config)),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a benchmark item, preserving all columns."""

    def drop_block_matches(df: DataFrame, block: Broadcast) -> DataFrame:
        def is_clean(texts: pa.Array) -> pa.Array:
            return pa.array(
                ~np.isin(
                    np.arange(len(texts)),
                    [row for row, *_ in block.value.copies(texts)],
                )
            )

        return df.where(
            apply_text_udf(
                df.sparkSession, is_clean, "boolean", sanitize_text("row.text")
            )
        )

    df = docs.select(F.struct("*").alias("row"))
    for block_idx, block in enumerate(_broadcast_benchmark_blocks(benchmark, config)):
        # Materialize the remaining rows between blocks so that no worker needs two blocks at once.
        df = drop_block_matches(materialize(df) if block_idx else df, block)
    return df.select("row.*")


def find_closest_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and where the first such match ends.

    Uses Myers' (1999) bit-parallel algorithm, which encodes a column of the distance matrix as two bit vectors.
    """
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (
            (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = diag_zero & (horiz_pos << 1)
        best = min(best, (distance, end))
    return best


@dataclass(frozen=True)
class ItemBlock:
    """Search patterns for a block of benchmark items, with one index per passage length.

    ``parts`` lists the full items followed by their long lines, and ``items`` maps each part to its item.
    ``symbols`` holds their words as indices into ``vocabulary``. ``pairs`` maps each bigram hash to a bitmask
    of the passage lengths in which the bigram occurs.
    """

    matching: MatchConfig
    parts: pa.RecordBatch
    items: np.ndarray
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    pairs: np.ndarray
    indexes: list[PatternIndex]

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: pa.Array, config: MatchConfig
    ) -> "ItemBlock":
        """Index the given items. Texts must be non-null."""
        items, line_numbers, words = _split_items_and_long_lines(
            texts, config.min_line_words
        )
        item_line = pa.array(line_numbers, mask=line_numbers == 0)
        parts = pa.record_batch(
            {
                "item_id": item_ids.take(items),
                "item_line": item_line,
                "item_words": words.counts,
            }
        )
        symbols, vocabulary = words.encoded()
        num_passages = np.where(
            words.counts >= config.min_words, -(-words.counts // PASSAGE_WORDS), 0
        )
        part = owners(sizes_to_offsets(num_passages))
        ordinal = concat_ranges(np.zeros_like(num_passages), num_passages)
        starts, ends = (
            words.bounds[part] + words.counts[part] * i // num_passages[part]
            for i in (ordinal, ordinal + 1)
        )
        stream, indexes = hash_symbols(symbols), []
        bigram_hashes = _hash_bigrams(stream)
        length_masks = np.zeros(2**BIGRAM_HASH_BITS, np.uint64)
        for length in np.unique(ends - starts).tolist():
            passage_starts = starts[ends - starts == length]
            walks = walks_for_recall(
                length, config.allowed_edits(length), config.recall
            )
            indexes.append(PatternIndex.of(stream, passage_starts, walks))
            length_masks[
                bigram_hashes[passage_starts[:, None] + np.arange(length - 1)]
            ] |= 1 << (length - 1)
        return cls(
            config,
            parts,
            items,
            vocabulary,
            symbols,
            words.bounds,
            length_masks,
            indexes,
        )

    def copies(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, longest matching part, edit distance, end offset) for each text and each item it contains."""
        words = _tokenize_alphanumeric(texts)
        # Pad each text to keep windows from reaching its neighbours, so each result depends on one text only.
        padding = 2 * self.matching.allowed_edits(PASSAGE_WORDS) + 1
        bounds = padding + sizes_to_offsets(words.counts + padding)
        symbols = np.full(bounds[-1], UNKNOWN_WORD_ID, np.int32)
        symbols[concat_ranges(bounds[:-1], words.counts)] = pc.index_in(
            words.values, self.vocabulary
        ).fill_null(UNKNOWN_WORD_ID)
        best_matches: dict[tuple[int, int], tuple[int, ...]] = {}
        for row, part, start, end in self._stretches(symbols, bounds):
            pattern = self.symbols[self.bounds[part] : self.bounds[part + 1]].tolist()
            edits, match_end = find_closest_match(pattern, symbols[start:end].tolist())
            if edits <= self.matching.allowed_edits(len(pattern)):
                key = (row, self.items[part])
                match = (
                    -len(pattern),
                    edits,
                    start + match_end - int(bounds[row]),
                    part,
                )
                best_matches[key] = min(match, best_matches.get(key, match))
        return (
            (row, part, edits, end)
            for (row, _), (_, edits, end, part) in best_matches.items()
        )

    def _stretches(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield a candidate word span (row, part, start, end) around each cluster of collisions."""
        stream = hash_symbols(symbols)
        collisions = [np.zeros((2, 0), np.int64)]
        length_masks = self.pairs.take(_hash_bigrams(stream))
        known_positions = np.flatnonzero(
            (length_masks != 0)
            & (np.minimum(symbols[:-1], symbols[1:]) != UNKNOWN_WORD_ID)
        )
        length_masks = length_masks[known_positions]
        for index in self.indexes:
            length = index.walks.length
            bigram_positions = known_positions[
                (length_masks & (1 << (length - 1))) != 0
            ]
            starts = _find_candidate_windows(
                bigram_positions,
                len(symbols),
                length,
                self.matching.allowed_edits(length),
            )
            collisions.append(np.array(index.collisions(stream, starts)))
        passage_start, window_start = np.hstack(collisions)
        part = np.searchsorted(self.bounds, passage_start, "right") - 1
        size = np.diff(self.bounds)[part]
        midpoint = np.clip(
            window_start - (passage_start - self.bounds[part]) + size // 2,
            bounds[0],
            len(symbols) - 1,
        )
        order = np.lexsort([midpoint, part])
        part, size, midpoint = part[order], size[order], midpoint[order]
        row = np.searchsorted(bounds, midpoint, "right") - 1
        start = np.maximum(midpoint - size, bounds[row])
        end = np.minimum(midpoint + size + 1, bounds[row + 1])
        new_span = np.ones(len(part), bool)
        new_span[1:] = (part[1:] != part[:-1]) | (start[1:] >= end[:-1])
        return zip(
            *(
                values.tolist()
                for values in (
                    row[new_span],
                    part[new_span],
                    start[new_span],
                    end[np.roll(new_span, -1)],
                )
            )
        )


def _split_items_and_long_lines(
    texts: pa.Array, min_line_words: int
) -> tuple[np.ndarray, np.ndarray, Parts]:
    """Return each part's item index, 1-based line number (0 for the full item) and words."""
    lines = split_lines(texts)
    item_idx = np.arange(len(texts))
    sizes = _tokenize_alphanumeric(lines.values).counts
    line_items = lines.owners
    long_idx = np.flatnonzero(
        (sizes >= min_line_words) & (sizes < row_sums(sizes, lines.bounds)[line_items])
    )
    words = _tokenize_alphanumeric(
        pa.concat_arrays([texts, lines.values.take(long_idx)])
    )
    return (
        np.append(item_idx, line_items[long_idx]),
        np.append(0 * item_idx, long_idx - lines.bounds[line_items[long_idx]] + 1),
        words,
    )


def _find_candidate_windows(
    bigram_positions: np.ndarray, num_words: int, length: int, max_edits: int
) -> np.ndarray:
    """Return the start offsets of windows that share enough bigrams with the passages to be a match.

    An edit changes at most two of a window's bigrams, so this count filter has no false negatives.
    """
    min_bigrams = length - 1 - 2 * max_edits
    if min_bigrams < 1:
        return np.arange(num_words)
    last = bigram_positions[min_bigrams - 1 :]
    first = bigram_positions[: len(last)]
    min_starts = np.maximum(last - (length - 2), np.concatenate([[0], first + 1])[:-1])
    return concat_ranges(min_starts, np.maximum(first + 1 - min_starts, 0))


def _hash_bigrams(stream: np.ndarray) -> np.ndarray:
    return (3 * stream[:-1] + stream[1:]) >> (32 - BIGRAM_HASH_BITS)


def _tokenize_alphanumeric(texts: pa.Array) -> Parts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " "
    )
    if get_byte_view(normalized)[0].max(initial=0) >= UNSPACED_LEAD_BYTE:
        normalized = pc.replace_substring_regex(normalized, UNSPACED_CHARACTER, r" \0 ")
    content, bounds = get_byte_view(normalized)
    return split_words(from_bytes(WORD_BYTE_TABLE.take(content), bounds, pa.string()))


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Broadcast]:
    """Yield one or more broadcast blocks, each with at most ``block_bytes`` of items, not counting its last item."""
    row_id = F.monotonically_increasing_id().alias("serial")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text"), row_id
    )
    with_offsets = add_running_sums(
        items.withColumn("size", F.octet_length("text") + 8),
        [],
        ["item_id", "serial"],
        ["size"],
    )
    block_col = F.floor(F.col("size_before") / config.block_bytes).alias("block")
    items = stage(
        with_offsets.select("item_id", "text", block_col), "benchmark", "block"
    )
    for block_id in sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]:
        item_ids, texts = (
            items.where(F.col("block") == block_id)
            .select("item_id", "text")
            .toArrow()
            .columns
        )
        item_block = ItemBlock.of(
            item_ids.combine_chunks(), texts.combine_chunks(), config
        )
        yield benchmark.sparkSession.sparkContext.broadcast(item_block)
