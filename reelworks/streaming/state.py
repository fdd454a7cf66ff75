"""Helpers for exact distinct counts on streams, backed by Spark's state store."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALTS = 64
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_defaults(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for queries started in this context, as their state outgrows the heap.

    Existing session settings take precedence, and the configuration is restored on exit.
    """
    missing_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def deduplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key of an update-mode stream once, in the batch where it first appears.

    Single-stage deduplication would shuffle all rows for a key to one task. To avoid that skew, keys are
    first salted and deduplicated across up to ``SALTS`` tasks, then deduplicated again without the salt.
    """
    salted_df = df.select(*keys, (F.spark_partition_id() % SALTS).alias("_salt"))
    return salted_df.dropDuplicates().drop("_salt").dropDuplicates()


def with_first_seen_markers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one marker row per new key to the stream, with ``is_sighting`` true and other non-key columns null."""
    markers_df = deduplicate_keys(df, keys).withColumn("is_sighting", F.lit(True))
    return df.withColumn("is_sighting", F.lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )
