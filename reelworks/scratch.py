"""Scratch storage for intermediate results that survives executor loss.

All data is stored in the shared directory set by ``spark.checkpoint.dir``. Results are read from it
lazily, so the library never cleans it up: configure a retention policy for the directory.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in single-process local mode, as it does in tests."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="reelworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(
    df: DataFrame, *sum_cols: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint ``df``, computing its row count and the sum of each of ``sum_cols`` in the same job."""
    observation = Observation()
    sum_exprs = (F.sum(col).alias(f"size_{i}") for i, col in enumerate(sum_cols))
    checkpointed_df = materialize(
        df.observe(observation, F.count("*").alias("rows"), *sum_exprs)
    )
    return checkpointed_df, *(total or 0 for total in observation.get.values())


def stage(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a Parquet staging table in the scratch directory and read it back.

    Unlike a checkpoint, the staged table supports column and partition pruning.
    Partition columns come last in the returned schema.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, prefix)
    df.write.parquet(staging_dir, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(staging_dir)
