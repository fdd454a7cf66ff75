"""Find candidate duplicate hashes with two Bloom filters: seen at least once, and seen at least twice.

Each task builds pairs of partial filters from its own rows. Pairs are merged cell by cell, and bits set in both
are marked as seen twice, so only filter cells are shuffled, never rows. A hash sets four bits in one 64-bit cell.
Partial filters are sparse and are merged one segment at a time, so a filter can be arbitrarily large.
"""

from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import from_bytes
from reelworks.llm.tasks import Batches
from reelworks.operators.joins import join_salted

# Gives a false positive rate of about 1% for hashes that occur only once.
BITS_PER_HASH = 12
PROBES = 4
CELLS_PER_SEGMENT = 2**15
PARTIAL_FILTER_SCHEMA = "segment bigint, cells binary, once binary, twice binary"


@dataclass(frozen=True)
class Filters:
    """The Bloom filter layout shared by all tasks."""

    segments: int

    @classmethod
    def for_hashes(cls, count: int) -> "Filters":
        """Return a layout sized for ``count`` hashes."""
        return cls(max(1, ceil(count * BITS_PER_HASH / 64 / CELLS_PER_SEGMENT)))

    @property
    def nbytes(self) -> int:
        """The size of one dense filter in bytes."""
        return 8 * CELLS_PER_SEGMENT * self.segments

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``cell`` index and ``bits`` mask for each unsigned hash."""
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << ((hashes >> 6 * probe) & 63) for probe in range(PROBES)]
        )
        return ((hashes >> 6 * PROBES) % (CELLS_PER_SEGMENT * self.segments)).view(
            np.int64
        ), masks.view(np.int64)

    def fill(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Build both partial filters within a task, as one ``PARTIAL_FILTER_SCHEMA`` row per non-empty segment."""
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        cell_indices, masks = self.places(unique_hashes)
        used_cells, inverse = np.unique(cell_indices, return_inverse=True)
        once, twice = np.zeros((2, len(used_cells)), np.int64)
        np.bitwise_or.at(once, inverse, masks)
        np.bitwise_or.at(twice, inverse[counts > 1], masks[counts > 1])
        segments, segment_starts = np.unique(
            used_cells // CELLS_PER_SEGMENT, return_index=True
        )
        arrays = {
            "cells": (used_cells % CELLS_PER_SEGMENT).astype(np.uint16),
            "once": once,
            "twice": twice,
        }
        columns = {
            name: from_bytes(array, np.append(segment_starts, len(used_cells)))
            for name, array in arrays.items()
        }
        return pa.record_batch({"segment": segments, **columns})

    def fetch(self, twice: DataFrame) -> np.ndarray:
        """Collect the merged filter to the driver as a dense array. Callers must check ``nbytes`` first."""
        cells = np.zeros(self.nbytes // 8, np.int64)
        sparse_cells = twice.toArrow()
        cells[sparse_cells["cell"].to_numpy()] = sparse_cells["twice"].to_numpy()
        return cells

    def holds(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Check whether a collected filter might contain each hash."""
        cell_indices, masks = self.places(hashes)
        return (cells[cell_indices] & masks) == masks


def build_duplicate_filter(parts: DataFrame) -> DataFrame:
    """Merge partial filters into a filter of all duplicate hashes: the ``twice`` bits of each non-empty ``cell``."""
    return (
        parts.repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(_merge_partial_filters, "cell bigint, twice bigint")
    )


def held_by(twice: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the ``probes`` whose ``cell`` and ``bits`` match the merged filter, without collecting the filter."""
    return join_salted(probes, twice, ["cell"]).where(
        F.col("twice").bitwiseAND(F.col("bits")) == F.col("bits")
    )


def _merge_partial_filters(batches: Batches) -> Batches:
    for segment, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("segment")
    ):
        once, twice = np.zeros((2, CELLS_PER_SEGMENT), np.int64)
        for part in parts:
            cell_indices = np.frombuffer(part["cells"], np.uint16)
            partial_once = np.frombuffer(part["once"], np.int64)
            twice[cell_indices] |= np.frombuffer(part["twice"], np.int64) | (
                once[cell_indices] & partial_once
            )
            once[cell_indices] |= partial_once
        used_cells = np.flatnonzero(twice)
        yield pa.record_batch(
            {
                "cell": segment * CELLS_PER_SEGMENT + used_cells,
                "twice": twice[used_cells],
            }
        )
