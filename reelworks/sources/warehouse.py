"""The warehouse directory where jobs store their tables, landing files and exports."""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelworks.schemas import MOVIE_SCHEMA, Schema
from reelworks.scratch import new_scratch_path
from reelworks.sources import files
from reelworks.sources.csv import write_csv
from reelworks.sources.landing import LandingFolder
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.tables import (
    MonthlyTable,
    FullRefreshTable,
    ensure_clustered_by_month,
)


class Warehouse:
    """Manages ``<table>.parquet`` directories under ``root``, plus ``landing/`` for raw JSON and ``exports/`` for CSV.

    The ``midway`` hook runs in the middle of each film table partition swap, so recovery drills can inject a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        midway: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = spark
        self.midway = midway
        self.root = files.to_absolute_uri(spark, root)
        self.landing = LandingFolder(spark, self.path("landing"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @cached_property
    def films(self) -> MonthlyTable:
        """The film table, ``movie``: one row per fetched record and month."""
        return MonthlyTable(
            self.spark, self.path("movie.parquet"), MOVIE_SCHEMA, self.midway
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def monthly_table(self, name: str, schema: Schema) -> MonthlyTable:
        """Return the month-partitioned table ``name``, creating it if it does not exist."""
        return MonthlyTable(self.spark, self.path(f"{name}.parquet"), schema)

    def table(self, name: str) -> FullRefreshTable:
        """Return the full-refresh table ``name``."""
        return FullRefreshTable(self.spark, self.path(f"{name}.parquet"))

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read the full-refresh table ``name``."""
        return self.table(name).read(schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the full-refresh table ``name`` and read it back."""
        return self.table(name).replace(df)

    def restore(
        self, snapshot: Snapshot, tables: Collection[str] = ("movie", "genres")
    ) -> None:
        """Restore the film table's month partitions and the genre dimension from a snapshot."""
        if "movie" in tables:
            self.films.replace_months(ensure_clustered_by_month(snapshot.read("movie")))
        if "genres" in tables:
            self.replace("genres", snapshot.read("genres"))

    def export(self, name: str, df: DataFrame) -> str:
        """Overwrite the CSV export ``name`` and return its path."""
        path = self.path(f"exports/{name}.csv")
        write_csv(df, path)
        return path
