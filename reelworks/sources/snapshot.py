"""Snapshots: read-only directories with one ``<table>.parquet`` file or directory per source table.

A snapshot contains the film and genre tables plus recorded web service responses and landing files,
so every job can run against it offline without modifying it. A warehouse uses the same table names,
so jobs that need only films and genres can also run against a warehouse directory.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.schemas import TABLE_SCHEMAS, to_ddl
from reelworks.sources import files

# Default date range and as-of date for the built-in queries on a snapshot.
FIRST_MONTH = date(2015, 1, 1)
LAST_MONTH = date(2025, 12, 1)
AS_OF = date(2026, 1, 1)

BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class Snapshot:
    """Reads the source tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the full table."""
        return (
            self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table]))
            .parquet(self._path(table))
            .selectExpr(*TABLE_SCHEMAS[table])
        )

    def stream(self, table: str) -> DataFrame:
        """Stream the table's files in micro-batches sized to the cluster's core count."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, **files.UNLIMITED_FILE_AGE_OPTIONS
        )
        # The file stream source accepts a single file only if the path is a glob pattern.
        return (
            reader.schema(to_ddl(TABLE_SCHEMAS[table]))
            .parquet(self._path(f"{{{table}}}"))
            .selectExpr(*TABLE_SCHEMAS[table])
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
