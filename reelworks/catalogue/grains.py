"""Film data at the three grains used by downstream analyses."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelworks.catalogue import cleaning, reports
from reelworks.sources.snapshot import AS_OF, Snapshot


@dataclass(frozen=True)
class Catalogue:
    """Film rows and the genre dimension, with an as-of date that sets the reporting window."""

    films: DataFrame
    genres: DataFrame
    as_of: date
    trailing_years: int = cleaning.TRAILING_YEARS

    @classmethod
    def of_snapshot(
        cls, spark: SparkSession, folder: str, as_of: date = AS_OF
    ) -> "Catalogue":
        """Create a catalogue from a snapshot's ``movie`` and ``genres`` tables."""
        snapshot = Snapshot(spark, folder)
        return cls(snapshot.read("movie"), snapshot.read("genres"), as_of)

    @property
    def first_year(self) -> int:
        """The earliest release year in the reporting window."""
        return cleaning.first_year(self.as_of, self.trailing_years)

    def genre_rows(self, *extra_columns: str) -> DataFrame:
        """Return one row per valid film row and genre in the reporting window, including duplicates.

        ``extra_columns`` may include ``release_date`` and ``partition_month``.
        """
        return self._dated_genre_rows.select(
            *cleaning.GENRE_ROW_COLUMNS, *extra_columns
        )

    def titles(self) -> DataFrame:
        """Aggregate the genre rows to one row per id, title and release year."""
        return reports.aggregate_titles(self.genre_rows(), self.genres)

    def genre_titles(self) -> DataFrame:
        """Return one row per title and genre name."""
        return reports.explode_genre_names(self.titles())

    @cached_property
    def _dated_genre_rows(self) -> DataFrame:
        return cleaning.genre_rows(
            self.films, self.genres, self.first_year, "release_date", "partition_month"
        )
