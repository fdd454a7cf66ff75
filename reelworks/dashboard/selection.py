"""Dashboard datasets (titles and genre rows) and the filters applied to both."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.cleaning import GENRE_ROW_COLUMNS
from reelworks.catalogue.grains import Catalogue
from reelworks.catalogue.reports import TITLE_REPORT_SCHEMA, split_genres
from reelworks.operators.ordering import add_row_numbers
from reelworks.plans.publish import ANALYSIS_TABLE, TITLE_TABLE
from reelworks.scratch import materialize
from reelworks.sources.jdbc import Database
from reelworks.sources.warehouse import Warehouse

DEFAULT_PERIOD_YEARS = 8


@dataclass(frozen=True)
class Selection:
    """Filters on an inclusive year range and exact genre names and titles. Unset filters are ignored."""

    year_from: int | None = None
    year_to: int | None = None
    genre_names: Sequence[str | None] = ()
    titles: Sequence[str | None] = ()


def within_years(year: Column, year_from: Column, year_to: Column) -> Column:
    """Check whether ``year`` is within the inclusive range, treating a null bound as unbounded."""
    return (year_from.isNull() | (year >= year_from)) & (
        year_to.isNull() | (year <= year_to)
    )


def read_published(database: Database, table: str, columns: Sequence[str]) -> DataFrame:
    """Read the rows of a published table that have positive revenue and non-null popularity."""
    return database.read(
        table, columns, (F.col("revenue") > 0) & F.col("popularity").isNotNull()
    )


@dataclass(frozen=True)
class Dashboard:
    """The title-level and genre-level DataFrames from which all panels are computed."""

    titles: DataFrame
    genre_rows: DataFrame

    @classmethod
    def of_catalogue(cls, catalogue: Catalogue) -> "Dashboard":
        """Build a dashboard directly from the catalogue's film rows."""
        return cls(catalogue.titles(), catalogue.genre_rows())

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> "Dashboard":
        """Build a dashboard from the monthly job's output tables, which is cheaper for repeated use."""
        return cls._of_tables(
            warehouse.read(TITLE_TABLE), warehouse.read(ANALYSIS_TABLE)
        )

    @classmethod
    def of_database(cls, database: Database) -> "Dashboard":
        """Build a dashboard from the published tables, materialized so panels don't query the database."""
        titles = read_published(database, TITLE_TABLE, list(TITLE_REPORT_SCHEMA))
        return cls._of_tables(
            materialize(titles),
            materialize(read_published(database, ANALYSIS_TABLE, GENRE_ROW_COLUMNS)),
        )

    @classmethod
    def _of_tables(cls, titles: DataFrame, genre_rows: DataFrame) -> "Dashboard":
        return cls(
            titles.withColumn("genre_names", split_genres(F.col("genres"))), genre_rows
        )

    def cached(self) -> "Dashboard":
        """Cache both DataFrames for sessions that compute multiple panels."""
        return Dashboard(self.titles.cache(), self.genre_rows.cache())

    def year_bounds(self) -> DataFrame:
        """Return one row with the minimum year, maximum year and start of the default period."""
        min_year = F.min("release_year")
        max_year = F.max("release_year")
        start = F.greatest(min_year, max_year - (DEFAULT_PERIOD_YEARS - 1))
        return self.genre_rows.agg(
            min_year.alias("min_year"),
            max_year.alias("max_year"),
            start.alias("default_from"),
        )

    def filter_options(self) -> DataFrame:
        """Return the distinct genres and titles, numbered in code-point order within each ``kind``."""
        choices = self.genre_rows.select(F.col("genre_name").alias("genre"), "title")
        options = (
            choices.unpivot([], ["genre", "title"], "kind", "option")
            .dropna()
            .distinct()
        )
        return add_row_numbers(options, ["kind"], ["option"]).drop("group_size")

    def select(self, selection: Selection) -> "Dashboard":
        """Filter both DataFrames. A title matching any selected genre keeps its full genre list."""
        predicate = within_years(
            F.col("release_year"), F.lit(selection.year_from), F.lit(selection.year_to)
        )
        if selection.titles:
            predicate &= F.col("title").isin(*selection.titles)
        titles = self.titles.where(predicate)
        genre_rows = self.genre_rows.where(predicate)
        if selection.genre_names:
            selected_genres = F.lit(list(selection.genre_names)).cast("array<string>")
            titles = titles.where(F.arrays_overlap("genre_names", selected_genres))
            genre_rows = genre_rows.where(
                F.col("genre_name").isin(*selection.genre_names)
            )
        return Dashboard(titles, genre_rows)

    def select_default(self) -> "Dashboard":
        """Return the default view: all non-null genres over the eight years ending at the latest release year."""
        is_recent = (
            F.col("release_year") >= self.year_bounds().select("default_from").scalar()
        )
        return Dashboard(
            self.titles.where(is_recent & (F.size("genre_names") > 0)),
            self.genre_rows.where(is_recent & F.col("genre_name").isNotNull()),
        )
