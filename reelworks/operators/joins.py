"""Join helpers that broadcast based on measured size and salt hot keys when a shuffle is required."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelworks.scratch import materialize_and_count

# Together these limits cap a broadcast hash table at roughly 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_DIMENSION_ROWS = 10_000
# A key is hot if it has at least 1 / HOT_ONE_IN of the sampled rows. Hot keys are salted across up to SALTS tasks.
HOT_ONE_IN = 1000
SAMPLE_FRACTION = 0.01
SALTS = 512


@dataclass(frozen=True)
class Lookup:
    """The lookup side of a join: materialized ``rows``, few per key, and whether they can be broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Materialize ``rows`` and check their count and estimated size against the broadcast limits."""
        materialized, count, size_bytes = materialize_and_count(
            rows, _estimate_bytes(F.struct(*rows.columns), rows.schema)
        )
        return cls(
            materialized,
            count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES,
        )

    @classmethod
    def counted(cls, stored: DataFrame, count: int) -> "Lookup":
        """Wrap materialized rows with a known count. Size is not checked, so they must have no free text or arrays."""
        return cls(stored, count <= MAX_BROADCAST_ROWS)


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it has at most ``MAX_DIMENSION_ROWS`` rows."""
    is_small = (
        len(dimension.select().take(MAX_DIMENSION_ROWS + 1)) <= MAX_DIMENSION_ROWS
    )
    return F.broadcast(dimension) if is_small else dimension


def join_lookup(
    rows: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup (inner, left, semi or anti).

    Broadcast a small lookup to avoid shuffling ``rows``; otherwise fall back to a salted join.
    """
    if lookup.is_small:
        return (join_null_safe if null_safe else _join)(
            rows, F.broadcast(lookup.rows), keys, how
        )
    return join_salted(rows, lookup.rows, keys, how, null_safe)


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    strategy: Literal["merge", "shuffle_hash"] = "merge",
) -> DataFrame:
    """Run a salted shuffle join (inner, left, semi or anti), where ``other`` has few rows per key.

    Hot keys in ``rows`` are salted, and the matching rows of ``other`` are replicated once per salt.
    Detecting hot keys costs an extra scan of the join key columns of ``rows``.

    The "shuffle_hash" ``strategy`` avoids sorting either side. Each task instead builds a hash table from its
    partition of ``other`` and cannot spill it, so ``other`` must be the smaller side at any scale.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    num_salts = F.when(
        key_hash.isin(_find_hot_values(rows, key_hash)), SALTS
    ).otherwise(1)
    # Unlike a random salt, the partition id stays the same when a task is retried.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    join_fn = join_null_safe if null_safe else _join
    return join_fn(salted, replicated.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality (inner, left, semi or anti)."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def update_from(
    rows: DataFrame, updates: Lookup, keys: Sequence[str], column: str
) -> DataFrame:
    """Overwrite ``column``, even with null, on every row whose key is in ``updates`` (one row per key)."""
    assignments = Lookup(
        updates.rows.select(*keys, F.struct(column).alias("_update")), updates.is_small
    )
    update = F.col("_update")
    value = F.when(update.isNotNull(), update[column]).otherwise(F.col(column))
    return (
        join_lookup(rows, assignments, keys, "left")
        .withColumn(column, value)
        .select(*rows.columns)
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: an 8-byte slot plus any variable-length payload."""
    payload_bytes = F.lit(0).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            payload_bytes,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        payload_bytes = _estimate_bytes(F.map_keys(value), keys_type) + _estimate_bytes(
            F.map_values(value), values_type
        )
    return 8 + F.coalesce(payload_bytes, F.lit(0)).cast("bigint")


def _find_hot_values(rows: DataFrame, value: Column) -> list[int]:
    """Sample ``rows`` to find the hot values of a non-null expression, returning at most ``HOT_ONE_IN``."""
    counts = (
        rows.select(value.alias("value"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("value")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(HOT_ONE_IN + 1))
    sample_size = top_counts.pop(None, 0)
    return [
        candidate
        for candidate, count in top_counts.items()
        if count > 1 and count * HOT_ONE_IN >= sample_size
    ]
