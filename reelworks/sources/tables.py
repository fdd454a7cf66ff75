"""Parquet tables overwritten in full or by month partition. A failed write leaves the table unchanged."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.schemas import Schema, to_ddl
from reelworks.sources import files
from reelworks.sources.exchange import FolderSwapper

# Skewed months are salted so that no bucket holds much more than 1 / NUM_SPLITS of the rows written.
NUM_SPLITS = 32
# Once files average this many rows, compacting them is not worth a full-table shuffle.
MIN_FILE_ROWS = 2_000
CURRENT_VERSION_PARTITION = "edition=current"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so no Python workers are needed."""
    if not rows:
        return empty_dataframe(spark, schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema, zip(*rows), strict=True))), to_ddl(schema)
    )


def filter_months(df: DataFrame, months: Iterable[date]) -> DataFrame:
    """Filter to the given months. On a monthly table, the other partitions are pruned."""
    return df.where(F.col("partition_month").isin(list(months)))


def count_rows_by_month(df: DataFrame) -> dict[date, int]:
    """Return the row count for each month."""
    return dict(df.groupBy("partition_month").count().collect())


def repartition_by_month(
    df: DataFrame, weights: Mapping[date, int], spread: Column
) -> DataFrame:
    """Repartition by month so the output is written as a few evenly sized files.

    Months that are skewed according to ``weights`` are salted with a hash of ``spread``, which must be
    deterministic across task retries. Unlike ``repartition``, the rebalance hint then splits any
    partition that is still too large for one task.
    """
    total_weight = sum(weights.values())
    num_buckets = F.lit(1)
    for month, weight in weights.items():
        if weight * NUM_SPLITS > total_weight:
            num_buckets = F.when(
                F.col("partition_month") == month,
                ceil(weight * NUM_SPLITS / total_weight),
            ).otherwise(num_buckets)
    salt = F.pmod(F.hash(spread), num_buckets)
    return (
        df.withColumn("_piece", salt)
        .hint("rebalance", "partition_month", "_piece")
        .drop("_piece")
    )


def ensure_clustered_by_month(df: DataFrame) -> DataFrame:
    """Repartition ``df`` by month unless it is already clustered. It must be read directly from files."""
    if is_clustered_by_month(df):
        return df
    return repartition_by_month(
        df, count_rows_by_month(df), spread=F.monotonically_increasing_id()
    )


def is_clustered_by_month(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame can be written without a shuffle, as one file per task and month.

    The scan must have enough parallelism, and tasks must average either few months or many rows per month.
    """
    num_partitions = df.rdd.getNumPartitions()
    if 2 * num_partitions < df.sparkSession.sparkContext.defaultParallelism:
        return False
    task_months_df = df.select(F.spark_partition_id().alias("task"), "partition_month")
    task_months_df = task_months_df.groupBy("task", "partition_month").count()
    num_files, num_months, num_rows = task_months_df.agg(
        F.count("*"), F.count_distinct("partition_month"), F.sum("count")
    ).first()
    return (
        num_files <= 2 * (num_partitions + num_months)
        or num_rows >= MIN_FILE_ROWS * num_files
    )


class FullRefreshTable:
    """A table under ``location`` that is overwritten in full.

    Each new version is staged and then swapped with the current one, so the table stays readable during a
    rebuild. Any access to the table rolls forward a swap that was interrupted by a crash.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._exchanges = FolderSwapper(spark, location)

    @property
    def folder(self) -> str:
        """The path of the latest committed version."""
        self._exchanges.finish()
        return f"{self.location}/{CURRENT_VERSION_PARTITION}"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self.folder)

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the current version. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
        return reader.parquet(self.folder)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read it back."""
        with self._exchanges.begin() as staging_dir:
            df.write.parquet(f"{staging_dir}/{CURRENT_VERSION_PARTITION}")
        return self.read(dict(df.dtypes))


class MonthlyTable:
    """A table under ``location``, partitioned by ``partition_month``, with its schema stored alongside the data.

    The table is created with ``schema`` if it does not exist. Partitions are swapped in full, and opening the table
    rolls forward a swap that was interrupted by a crash. There must be only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        midway: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self._exchanges = FolderSwapper(spark, location, midway)
        self._exchanges.finish()
        if not files.list_folder(spark, f"{location}/_schema"):
            self._declare(schema)

    @property
    def schema(self) -> Schema:
        """The current schema in storage order, with the partition column last."""
        latest_file = files.list_folder(self.spark, f"{self.location}/_schema")[-1]
        return json.loads(
            files.read_text(self.spark, f"{self.location}/_schema/{latest_file}")
        )

    def months(self) -> list[date]:
        """List the month partitions, including empty ones."""
        return [
            date.fromisoformat(name.partition("=")[2])
            for name in files.list_folder(self.spark, self.location)
        ]

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        self._exchanges.finish()
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self.location)

    def add_column(self, name: str, data_type: str) -> bool:
        """Add a nullable column if it is missing, without rewriting data files. Return whether it was added."""
        if name in (schema := self.schema):
            return False
        self._declare({**schema, name: data_type})
        return True

    def append(self, df: DataFrame) -> None:
        """Append rows to their month partitions."""
        self._exchanges.finish()
        self._write(df, self.location)

    def replace_months(
        self, df: DataFrame | None, clearing: Iterable[date] = ()
    ) -> None:
        """Overwrite each month partition present in ``df``, which may be derived from this table, and truncate
        any other months in ``clearing``. After crash recovery, either all changes are applied or none are.
        """
        self.replace_in_portions([] if df is None else [df], clearing)

    def replace_in_portions(
        self, batches: Iterable[DataFrame], clearing: Iterable[date] = ()
    ) -> None:
        """Overwrite months like ``replace_months``, writing ``batches`` sequentially and committing them together."""
        with self._exchanges.begin() as staging_dir:
            for batch_df in batches:
                self._write(batch_df, staging_dir)
            for month in clearing:
                if files.exists(self.spark, f"{self.location}/partition_month={month}"):
                    files.make_folder(
                        self.spark, f"{staging_dir}/partition_month={month}"
                    )

    def clear_months(self, months: Iterable[date]) -> None:
        """Truncate the given month partitions."""
        if months := list(months):
            self.replace_months(None, months)

    def _write(self, df: DataFrame, path: str) -> None:
        typed_df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.schema.items()
            )
        )
        typed_df.write.parquet(path, mode="append", partitionBy="partition_month")

    def _declare(self, schema: Schema) -> None:
        """Write a schema version, named by its column count, via a temporary file and an atomic rename."""
        ordered_schema = dict(
            sorted(schema.items(), key=lambda column: column[0] == "partition_month")
        )
        temp_path = f"{self.location}/_schema/_{uuid.uuid4().hex}"
        files.write_bytes(self.spark, temp_path, json.dumps(ordered_schema).encode())
        files.move(
            self.spark,
            temp_path,
            f"{self.location}/_schema/{len(ordered_schema):05}.json",
        )
