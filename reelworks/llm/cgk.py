"""Find windows of a symbol stream that are candidate matches for given patterns under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the symbol at the pointer, and a random bit derived from the step and the symbol decides whether the pointer
advances. Two walks misaligned by an edit drift until they realign and then stay aligned, so a small edit distance
gives embeddings with a small Hamming distance. Bit sampling builds a locality-sensitive hash (LSH) key from a few
positions of the embedding. This is repeated with new random bits and positions until the target recall is reached.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from reelworks.llm.arrays import mix64, concat_ranges

SAMPLES = 5
TRIALS = 400
MAX_REPETITIONS = 4096
WALKS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Walks:
    """Random walk parameters and sampled positions for each LSH repetition, for windows of ``length`` symbols.

    ``coins`` and ``samplers`` have shape (steps, repetitions). A walk takes about two steps per symbol. The steps are
    split into ``SAMPLES`` segments with boundaries in ``legs``, and each repetition samples one position per segment.
    """

    length: int
    coins: np.ndarray
    samplers: np.ndarray
    legs: np.ndarray

    @classmethod
    def draw(cls, length: int, repetitions: int) -> "Walks":
        """Generate the first ``repetitions`` walks of a fixed sequence, so adding repetitions never lowers recall."""
        segment_bounds = np.unique(np.linspace(0, 2 * length, SAMPLES + 1).astype(int))
        random_bits = mix64(
            np.arange(2 * length)[:, None] * MAX_REPETITIONS + np.arange(repetitions)
        )
        samplers = np.zeros(random_bits.shape, np.uint32)
        for start, end in zip(segment_bounds, segment_bounds[1:]):
            sample_idx = start + mix64(random_bits[start:end]).argmin(
                axis=0
            ), np.arange(repetitions)
            samplers[sample_idx] = (random_bits[sample_idx] >> 32) | 1
        return cls(length, random_bits.astype(np.uint32) | 1, samplers, segment_bounds)

    @property
    def repetitions(self) -> int:
        """Number of hash keys per window."""
        return self.coins.shape[1]

    def keys(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        prefix_filter: np.ndarray | None = None,
        fill: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash key for each window and repetition in a ``stream`` of hashed symbols.

        If ``fill`` is true, each partial key is added to ``prefix_filter`` after every segment. Otherwise, walks
        whose partial key is not in the filter are pruned, since they cannot produce a pattern's key.
        """
        rep_ids = np.tile(np.arange(self.repetitions), len(starts))
        starts = np.repeat(starts, self.repetitions)
        pointers = starts.copy()
        keys = self.coins[0][rep_ids]
        for segment_start, segment_end in zip(self.legs, self.legs[1:]):
            for step in range(
                segment_start, segment_end if len(keys) else segment_start
            ):
                symbols = stream.take(pointers, mode="clip")
                if step >= self.length:
                    # Pad with zeros past the end of the window, which stops the pointer from advancing.
                    symbols[pointers - starts == self.length] = 0
                keys += symbols * self.samplers[step].take(rep_ids)
                pointers += (symbols * self.coins[step].take(rep_ids)) >> 31
            if fill:
                prefix_filter[keys % len(prefix_filter)] = True
            elif prefix_filter is not None:
                active = np.flatnonzero(prefix_filter.take(keys % len(prefix_filter)))
                starts = starts[active]
                pointers = pointers[active]
                rep_ids = rep_ids[active]
                keys = keys[active]
        return starts, keys


@dataclass(frozen=True)
class PatternIndex:
    """LSH index for patterns of one length: the sorted ``keys`` of all repetitions and their ``patterns``."""

    walks: Walks
    sieve: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(cls, stream: np.ndarray, starts: np.ndarray, walks: Walks) -> "PatternIndex":
        """Index the windows of a hashed stream at ``starts``. Each pattern is identified by its start offset."""
        prefix_filter = np.zeros(
            2 ** (32 * len(starts) * walks.repetitions).bit_length() - 1, bool
        )
        batch_size = _batch(walks)
        batches = [
            walks.keys(stream, starts[i : i + batch_size], prefix_filter, fill=True)
            for i in range(0, len(starts), batch_size)
        ]
        patterns, keys = map(np.concatenate, zip(*batches))
        order = np.argsort(keys)
        return cls(walks, prefix_filter, keys[order], patterns[order].astype(np.int32))

    def collisions(
        self, stream: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (pattern, window start) pairs that share a key in at least one repetition."""
        pairs = [np.zeros(0, np.int64)]
        batch_size = _batch(self.walks)
        for i in range(0, len(starts), batch_size):
            windows, keys = self.walks.keys(
                stream, starts[i : i + batch_size], self.sieve
            )
            bucket_starts = np.searchsorted(self.keys, keys)
            bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
            patterns = self.patterns[concat_ranges(bucket_starts, bucket_sizes)].astype(
                np.int64
            )
            pairs.append(np.unique(patterns << 32 | np.repeat(windows, bucket_sizes)))
        return np.divmod(np.concatenate(pairs), 2**32)


def hash_symbols(symbols: np.ndarray) -> np.ndarray:
    """Hash symbols to odd 32-bit integers, as the walks' random bits require. 0 is reserved for padding."""
    return mix64(symbols).astype(np.uint32) | 1


@cache
def walks_for_recall(length: int, edits: int, recall: float) -> Walks:
    """Return walks with the fewest repetitions that reach the target ``recall`` for matches with ``edits`` edits.

    The theoretical bound is far too loose, so the count is calibrated on randomly edited patterns.
    """
    rng = np.random.default_rng(length)
    symbols = iter(range(2**62))
    originals, variants = [], []
    for _ in range(TRIALS):
        originals.append([next(symbols) for _ in range(length)])
        variant = list(originals[-1])
        for pos in sorted(rng.choice(length, edits, replace=False), reverse=True):
            variant[pos : pos + 1] = (
                [],
                [next(symbols)],
                [next(symbols), variant[pos]],
            )[rng.integers(3)]
        variants.append([*variant, *(next(symbols) for _ in range(edits))][:length])
    stream = hash_symbols(np.array(originals + variants).ravel())
    repetitions = 32
    while repetitions <= MAX_REPETITIONS:
        _, keys = Walks.draw(length, repetitions).keys(
            stream, np.arange(2 * TRIALS) * length
        )
        collides = np.equal(*keys.reshape(2, TRIALS, repetitions))
        meets_recall = np.logical_or.accumulate(collides, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return Walks.draw(length, int(meets_recall.argmax()) + 1)
        repetitions *= 2
    raise ValueError(
        f"a recall of {recall} is out of reach for {edits} edits in {length} words"
    )


def _batch(walks: Walks) -> int:
    return max(1, WALKS_PER_BATCH // walks.repetitions)
