"""Vectorized splitting of texts into words or lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelworks.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    get_byte_view,
    mix64,
    owners,
)

# Mask n keeps the first n bytes of a big-endian 64-bit integer.
PREFIX_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)
# A key is a word's leading bytes followed by its length, so it is unique for words shorter than this.
KEY_BYTES = 16
SLOTS_PER_WORD = 8


@dataclass(frozen=True)
class Parts:
    """The flattened words or lines of a batch of texts. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each part's source text."""
        return owners(self.bounds)

    def where(self, mask: np.ndarray) -> "Parts":
        """Filter the parts with a boolean mask."""
        return (
            self
            if mask.all()
            else Parts(self.values.filter(mask), sizes_to_offsets(mask)[self.bounds])
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the parts and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


class WordTable:
    """A reusable hash table of distinct words, avoiding the rebuild that Arrow's ``index_in`` does on every call.

    Each slot stores the first short word that hashes to it. The few long or colliding words fall back to Arrow.
    """

    def __init__(self, words: pa.Array):
        self.bits = (SLOTS_PER_WORD * len(words) + 1).bit_length()
        heads, tails, slots = self._keys(words)
        short_indices = np.flatnonzero(tails & 255 < KEY_BYTES)
        occupied_slots, first_indices = np.unique(
            slots[short_indices], return_index=True
        )
        # Empty slots point to a sentinel key that matches no word.
        self.heads = np.append(heads, np.uint64(0))
        self.tails = np.append(tails, np.uint64(255))
        self.holders = np.full(2**self.bits, len(words), np.int32)
        self.holders[occupied_slots] = short_indices[first_indices]
        overflow_indices = np.flatnonzero(self.holders[slots] != np.arange(len(words)))
        self.others = words.take(overflow_indices)
        self.other_places = np.append(overflow_indices, -1)

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return the index of each non-null word in the table's word list, or -1 if it is not found."""
        heads, tails, slots = self._keys(words)
        indices = self.holders.take(slots).astype(np.intp)
        misses = np.flatnonzero(
            (self.heads.take(indices) != heads) | (self.tails.take(indices) != tails)
        )
        indices[misses] = self.other_places[
            pc.index_in(words.take(misses), self.others).fill_null(-1).to_numpy()
        ]
        return indices

    def _keys(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.minimum(pc.binary_length(words).to_numpy(), KEY_BYTES).astype(
            np.uint64
        )
        heads = prefix_keys(words)
        tails = prefix_keys(words, skip=8) & PREFIX_MASKS[7] | sizes
        return (
            heads,
            tails,
            ((mix64(heads) ^ tails) * HASH_MULTIPLIER >> (64 - self.bits)).view(
                np.int64
            ),
        )


def split_words(texts: pa.Array) -> Parts:
    """Split texts on ASCII whitespace, dropping empty strings."""
    words = _flatten_lists(pc.ascii_split_whitespace(texts))
    return words.where(pc.binary_length(words.values).to_numpy() > 0)


def split_lines(texts: pa.Array) -> Parts:
    """Split texts on newlines. An empty text produces one empty line."""
    return _flatten_lists(pc.split_pattern(texts, "\n"))


def prefix_keys(words: pa.Array, skip: int = 0) -> np.ndarray:
    """Pack each word's first eight bytes after ``skip`` into a zero-padded integer, preserving bytewise sort order."""
    content, offsets = get_byte_view(words)
    padded = np.concatenate([content, np.zeros(skip + 8, np.uint8)])
    sliding_windows = np.ndarray(
        len(content) + 1, ">u8", padded, offset=skip, strides=(1,)
    )
    return (
        sliding_windows[offsets[:-1]]
        & PREFIX_MASKS[np.clip(np.diff(offsets) - skip, 0, 8)]
    )


def _flatten_lists(lists: pa.ListArray) -> Parts:
    return Parts(lists.flatten(), sizes_to_offsets(lists.value_lengths().to_numpy()))
