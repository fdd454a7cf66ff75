"""Link 64-bit fingerprints within a given Hamming distance, using a self-join of their binary trie.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and
prunes a pair as soon as it exceeds the threshold. It runs in three phases:

1. The top levels are skipped, since almost nothing can be pruned near the root. The bits are split into
   blocks, some of which must be identical in any two close fingerprints. Each combination of such blocks
   gets its own trie with those bits as the prefix, and within that prefix a node is only paired with itself.
2. A node pair with too many leaves for one task is split into pairs of its descendants, in Spark.
3. Tasks join the remaining pairs locally. They emit a spanning forest instead of every edge, and prune
   pairs whose leaves are all connected already, so the cost of a dense cluster is close to linear.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import sizes_to_offsets
from reelworks.llm.tasks import Batches, prepare
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.scratch import materialize, materialize_and_count

BITS = 64
# Traversal starts at a depth where uniformly distributed fingerprints give at most this many leaves per node.
LEAVES_PER_NODE = 128
MAX_PAIR_LEAVES = 2**14
DESCENT_BITS = 4
PAIRS_PER_STEP = 2**16
NODE_PAIR_KEY = ["trie", "low_node", "high_node"]


def find_spanning_edges(
    fingerprints: DataFrame,
    count: int,
    max_distance: int,
    max_pair_leaves: int = MAX_PAIR_LEAVES,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as linking all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialized table of ``count`` distinct ``fingerprint`` values, each with its ``vertex``.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    prepare(fingerprints.sparkSession)
    leaves, depth = _init_tries(fingerprints, count, max_distance)
    unskewed_dfs = []
    while depth < BITS:
        leaves = leaves.withColumns(_node_pair_columns(depth))
        skewed_df, num_skewed = materialize_and_count(
            leaves.groupBy(*NODE_PAIR_KEY)
            .count()
            .where(F.col("count") > max_pair_leaves)
            .select(*NODE_PAIR_KEY)
        )
        if not num_skewed:
            break
        skewed_pairs = Lookup.counted(skewed_df, num_skewed)
        unskewed_dfs.append(join_lookup(leaves, skewed_pairs, NODE_PAIR_KEY, "anti"))
        leaves, depth = _descend(
            materialize(join_lookup(leaves, skewed_pairs, NODE_PAIR_KEY, "semi")),
            depth,
            max_distance,
        )
    pairs = reduce(
        DataFrame.unionByName,
        unskewed_dfs,
        leaves.withColumns(_node_pair_columns(depth)),
    )
    return (
        pairs.select(
            *NODE_PAIR_KEY,
            (F.col("partner") != F.col("high_node")).alias("is_high"),
            "path",
            "vertex",
        )
        .repartition(*NODE_PAIR_KEY)
        .sortWithinPartitions(*NODE_PAIR_KEY, "is_high", F.col("path") < 0, "path")
        .mapInArrow(
            lambda batches: _link_node_pairs(batches, max_distance),
            "a bigint, b bigint",
        )
    )


def _init_tries(
    fingerprints: DataFrame, count: int, max_distance: int
) -> tuple[DataFrame, int]:
    """Return each fingerprint's ``path`` in each trie, with its own node as ``partner``, and the starting depth."""

    def prefix_depth(num_shared: int) -> int:
        return num_shared * (BITS // (max_distance + num_shared))

    choices = range(1, 5)
    num_shared = next(
        (n for n in choices if count <= LEAVES_PER_NODE << prefix_depth(n)),
        max(choices, key=prefix_depth),
    )
    width = BITS // (max_distance + num_shared)
    blocks = range(max_distance + num_shared)

    def permute_blocks(prefix_blocks: tuple[int, ...]) -> Column:
        """Move ``prefix_blocks`` to the front of the fingerprint. Bits outside any block stay at the end."""
        permuted = F.col("fingerprint").bitwiseAND(
            2 ** (BITS - width * len(blocks)) - 1
        )
        for pos, block in enumerate(
            [*prefix_blocks, *(other for other in blocks if other not in prefix_blocks)]
        ):
            bits = F.shiftrightunsigned(
                F.shiftleft("fingerprint", width * block), BITS - width
            )
            permuted = permuted.bitwiseOR(F.shiftleft(bits, BITS - width * (pos + 1)))
        return permuted

    paths = F.posexplode(
        F.array(*map(permute_blocks, combinations(blocks, num_shared)))
    ).alias("trie", "path")
    depth = prefix_depth(num_shared)
    return (
        fingerprints.select("vertex", paths).withColumn("partner", _node_prefix(depth)),
        depth,
    )


def _node_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("path", BITS - depth)


def _node_pair_columns(depth: int) -> dict[str, Column]:
    return {
        "low_node": F.least(_node_prefix(depth), "partner"),
        "high_node": F.greatest(_node_prefix(depth), "partner"),
    }


def _descend(leaves: DataFrame, depth: int, max_distance: int) -> tuple[DataFrame, int]:
    """Pair each leaf's node at the next depth with its partner's descendants that are within ``max_distance``."""
    next_depth = min(BITS, depth + DESCENT_BITS)
    children = leaves.select(
        "trie",
        _node_prefix(depth).alias("partner"),
        _node_prefix(next_depth).alias("child"),
    ).distinct()
    joined = join_lookup(
        leaves, Lookup.counted(*materialize_and_count(children)), ["trie", "partner"]
    )
    candidates = joined.where(
        F.bit_count(_node_prefix(next_depth).bitwiseXOR(F.col("child"))) <= max_distance
    )
    return (
        candidates.select("vertex", "trie", "path", F.col("child").alias("partner")),
        next_depth,
    )


def _link_node_pairs(batches: Batches, max_distance: int) -> Batches:
    for leaves in _rebatch_by_node_pair(batches):
        is_pair_start = _changes(leaves, NODE_PAIR_KEY)
        tree_starts = np.flatnonzero(is_pair_start | _changes(leaves, ["is_high"]))
        forest = Forest.grow(leaves["path"].to_numpy().view(np.uint64), tree_starts)
        # A self-pair maps to one tree in the forest; a pair of distinct nodes maps to two adjacent trees.
        self_pairs = np.flatnonzero(
            (leaves["low_node"].to_numpy() == leaves["high_node"].to_numpy())[
                tree_starts
            ]
        )
        high_trees = np.flatnonzero(~is_pair_start[tree_starts])
        roots = forest.connect(
            np.concatenate([self_pairs, high_trees - 1]),
            np.concatenate([self_pairs, high_trees]),
            max_distance,
        )
        vertices = leaves["vertex"].to_numpy()
        min_vertex = vertices.copy()
        np.minimum.at(min_vertex, roots, vertices)
        yield pa.record_batch({"a": min_vertex[roots], "b": vertices}).filter(
            min_vertex[roots] != vertices
        )


def _rebatch_by_node_pair(batches: Batches) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no node pair spans a batch boundary."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        leaves = pa.Table.from_batches([*buffered, batch])
        last_pair_start = np.flatnonzero(_changes(leaves, NODE_PAIR_KEY))[-1]
        buffered = leaves[last_pair_start:].to_batches()
        if last_pair_start:
            yield leaves[:last_pair_start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    values = [rows[column].to_numpy() for column in columns]
    return np.concatenate(
        [[True], np.any([column[1:] != column[:-1] for column in values], axis=0)]
    )


@dataclass(frozen=True)
class Forest:
    """Path-compressed tries over sorted ``paths``.

    Node ``n`` covers leaves ``first[n]`` through ``last[n]``, and ``known[n]`` is the bitmask of their common
    prefix. Its children are ``child[n]`` and ``child[n] + 1``. Root nodes are stored first.
    """

    paths: np.ndarray
    first: np.ndarray
    last: np.ndarray
    known: np.ndarray
    child: np.ndarray

    @classmethod
    def grow(cls, paths: np.ndarray, first: np.ndarray) -> "Forest":
        """Build one trie per ascending run of distinct paths. ``first`` holds the start offset of each run."""
        last = np.append(first[1:], len(paths)) - 1
        levels = []
        num_nodes = 0
        while len(first):
            suffix_mask = paths[first] ^ paths[last]
            # Every bit from the first differing bit onwards may vary within the subtree.
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            is_internal = first < last
            num_nodes = num_nodes + len(first)
            levels.append(
                (
                    first,
                    last,
                    ~suffix_mask,
                    num_nodes + 2 * sizes_to_offsets(is_internal)[:-1],
                )
            )
            first = first[is_internal]
            last = last[is_internal]
            # Vectorized binary search for each node's last leaf with a 0 at the branching bit.
            left_limit = paths[first] | (suffix_mask[is_internal] >> np.uint64(1))
            low = first
            high = last
            while (high - low > 1).any():
                middle = (low + high) // 2
                is_left = paths[middle] <= left_limit
                low = np.where(is_left, middle, low)
                high = np.where(is_left, high, middle)
            first = np.column_stack([first, high]).ravel()
            last = np.column_stack([low, last]).ravel()
        return cls(paths, *map(np.concatenate, zip(*levels)))

    def connect(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Join node pairs, linking leaves within ``max_distance``. Return the first leaf of each leaf's component."""
        roots = np.arange(len(self.paths))
        node_paths = self.paths[self.first]
        is_leaf = self.first == self.last
        # The union-find root shared by all of a node's leaves, or -1 if they are in different components.
        common_root = np.where(is_leaf, self.first, -1)
        pending = [(left_nodes, right_nodes)]
        while pending:
            left, right = pending.pop()
            diff_bits = (
                (node_paths[left] ^ node_paths[right])
                & self.known[left]
                & self.known[right]
            )
            is_connected = (common_root[left] == common_root[right]) & (
                common_root[left] >= 0
            )
            is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & ~is_connected
            left = left[is_candidate]
            right = right[is_candidate]
            is_edge = is_leaf[left] & is_leaf[right]
            if is_edge.any():
                roots = _union_trees(
                    roots, self.first[left[is_edge]], self.first[right[is_edge]]
                )
                run_ids = sizes_to_offsets(roots[1:] != roots[:-1])
                common_root = np.where(
                    run_ids[self.first] == run_ids[self.last], roots[self.first], -1
                )
            left, right = self._below(left[~is_edge], right[~is_edge])
            for i in range(0, len(left), PAIRS_PER_STEP):
                pending.append(
                    (left[i : i + PAIRS_PER_STEP], right[i : i + PAIRS_PER_STEP])
                )
        return roots

    def _below(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child pairs: three for a self-pair, otherwise two from expanding the shallower node."""
        is_self_pair = left == right
        self_child = self.child[left[is_self_pair]]
        left = left[~is_self_pair]
        right = right[~is_self_pair]
        expand_left = self.known[left] <= self.known[right]
        child = self.child[np.where(expand_left, left, right)]
        other = np.where(expand_left, right, left)
        left_nodes = np.concatenate(
            [self_child, self_child, self_child + 1, child, child + 1]
        )
        return left_nodes, np.concatenate(
            [self_child, self_child + 1, self_child + 1, other, other]
        )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of linked leaves: attach the higher root to the lower, then compress all paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
