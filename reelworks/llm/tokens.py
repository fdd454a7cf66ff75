"""Tokenize texts with a ``tokenizers`` file, caching the token ids of recently seen words."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelworks.llm.arrays import (
    sizes_to_offsets,
    get_byte_view,
    from_bytes,
    mix64,
    concat_ranges,
)
from reelworks.llm.words import prefix_keys

# A full cache uses about 90 MB per worker.
MEMORY_SLOTS = 2**21
MEMORY_IDS = 2**23
# A cache key is a pre-token's bytes, padded to three 64-bit integers, with its length in the last byte.
INTS_PER_KEY = 3
TEXTS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Pre-tokenization is enabled only if these texts encode identically with and without it.
PROBE_TEXTS = (
    "It's 12 o'clock,  so we go.\n\n Far away...\nof the  sea ",
    " in a b. c,d   été e.g. x\t y-z! f(x)\n1",
)
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class TokenCache:
    """A fixed-size, direct-mapped cache of token ids for short pre-tokens. A collision evicts the old entry."""

    def __init__(self) -> None:
        self.keys = np.zeros((MEMORY_SLOTS, INTS_PER_KEY), np.uint64)
        self.starts = np.zeros(MEMORY_SLOTS, np.int32)
        self.counts = np.zeros(MEMORY_SLOTS, np.int16)
        self.ids = np.zeros(MEMORY_IDS, "<u4")
        self.filled = 0

    def recall(
        self, pretokens: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of non-empty pre-tokens, calling ``encode`` for cache misses."""
        sizes = np.diff(get_byte_view(pretokens)[1])
        keys = np.column_stack(
            [prefix_keys(pretokens, skip=8 * i) for i in range(INTS_PER_KEY)]
        )
        is_cacheable = sizes < 8 * INTS_PER_KEY
        keys[:, -1] |= np.where(is_cacheable, sizes, 255).astype(np.uint64)
        slots = (
            reduce(lambda acc, part: mix64(acc ^ part), keys.T, 0) % MEMORY_SLOTS
        ).astype(np.intp)
        is_hit = (self.keys.take(slots, axis=0) == keys).all(axis=1)

        starts = self.starts[slots[is_hit]]
        counts = self.counts[slots[is_hit]]
        cached = from_bytes(
            self.ids[concat_ranges(starts, counts)], sizes_to_offsets(counts)
        )
        misses = np.flatnonzero(~is_hit)
        encoded = encode(pretokens.take(misses))
        cacheable = np.flatnonzero(is_cacheable[misses])
        to_cache = cacheable[np.unique(slots[misses[cacheable]], return_index=True)[1]]
        self._remember(
            slots[misses[to_cache]], keys[misses[to_cache]], encoded.take(to_cache)
        )
        indices = np.where(
            is_hit,
            sizes_to_offsets(is_hit)[:-1],
            len(cached) + sizes_to_offsets(~is_hit)[:-1],
        )
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _remember(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        content, offsets = get_byte_view(encoded)
        ids = content.view("<u4")
        offsets = self.filled + offsets // 4
        if offsets[-1] > MEMORY_IDS:
            self.keys[:], self.filled = 0, 0
        else:
            self.keys[slots], self.starts[slots], self.counts[slots] = (
                keys,
                offsets[:-1],
                np.diff(offsets),
            )
            self.ids[self.filled : offsets[-1]], self.filled = ids, offsets[-1]


class CachingEncoder:
    """A tokenizer backed by a token cache.

    Texts are split into *pre-tokens* at boundaries that a word-splitting tokenizer would use anyway: before a
    word's leading space, after a single newline, and between a letter and punctuation. Most pre-tokens are
    cache hits.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.memory = TokenCache()

        # Never split inside an added token, or next to whitespace that it could strip.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[
            [
                *WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        punctuation = set(string.punctuation).difference(
            "'", *(token.content for token in added_tokens)
        )
        self.ends_word = np.isin(np.arange(256), list(map(ord, punctuation)))
        spans_boundary = any(
            token.rstrip or set(token.content) & set(" \n") for token in added_tokens
        )
        probes = pa.array(PROBE_TEXTS)
        self.can_cut = not spans_boundary and self._by_pieces(probes).equals(
            self._whole(probes)
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-null texts, appending ``eos_id`` to each. Return flat token ids and per-text offsets."""
        content, offsets = get_byte_view(
            self._by_pieces(texts) if self.can_cut else self._whole(texts)
        )
        offsets //= 4
        return np.insert(content.view("<u4"), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = (
                texts[start : start + TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
            encoded.append(
                from_bytes(
                    np.fromiter(chain.from_iterable(ids), "<u4", offsets[-1]), offsets
                )
            )
        return pa.concat_arrays(encoded)

    def _by_pieces(self, texts: pa.Array) -> pa.Array:
        content, offsets = get_byte_view(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        inner = content[1:-1]
        spaces = np.flatnonzero(inner == ord(" ")) + 1
        is_boundary[spaces] = self.opens_word[content[spaces + 1]]
        # Find ASCII characters other than letters and spaces; the subtraction wraps around below "a".
        positions = (
            np.flatnonzero(
                ((inner | 32) - ord("a") >= 26) & (inner != ord(" ")) & (inner < 128)
            )
            + 1
        )
        before = content[positions - 1]
        current = content[positions]
        after = content[positions + 1]
        is_boundary[positions] = IS_LETTER[before] & self.ends_word[current]
        is_boundary[positions + 1] |= (
            (current == ord("\n"))
            & (before > ord(" "))
            & (before < 128)
            & self.opens_word[after]
        )
        # Don't split at a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = from_bytes(content, boundaries, pa.string()).dictionary_encode()
        ids, id_offsets = get_byte_view(
            self.memory.recall(pretokens.dictionary, self._whole).take(
                pretokens.indices
            )
        )
        return from_bytes(ids, id_offsets[np.searchsorted(boundaries, offsets)])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file broadcast to the executors. Each worker builds one ``CachingEncoder`` from it."""

    digest: str
    special_as_text: bool
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, special_as_text: bool = False
    ) -> "Vocabulary":
        """Read the tokenizer file on the driver and broadcast it.

        Special token strings in a text are encoded as special tokens unless ``special_as_text`` is set.
        """
        content = Path(path).read_bytes()
        return cls(
            sha256(content).hexdigest(),
            special_as_text,
            spark.sparkContext.broadcast(content.decode()),
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Run ``CachingEncoder.encode`` with this worker's encoder. Call from within a task."""
        return _get_encoder(self).encode(texts, eos_id)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> CachingEncoder:
    # Spark allocates one core per task, so tokenizer threads would compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(vocabulary.definition.value, vocabulary.special_as_text)
