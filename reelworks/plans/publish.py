"""Build the derived tables and publish both reports as tables and CSV exports."""

from datetime import date

from pyspark.sql import DataFrame

from reelworks.catalogue import cleaning, reports
from reelworks.catalogue.grains import Catalogue
from reelworks.schemas import TABLE_SCHEMAS
from reelworks.sources.warehouse import Warehouse

CLEANED_TABLE = "movies_cleaned"
ANALYSIS_TABLE = "movies_analysis"
TITLE_TABLE = "movie_title_analysis"
GENRE_YEAR_TABLE = "genre_year_statistics"


def load_catalogue(warehouse: Warehouse, as_of: date) -> Catalogue:
    """Read the warehouse's film table and genre dimension into a catalogue."""
    return Catalogue(
        warehouse.films.read(), warehouse.read("genres", TABLE_SCHEMAS["genres"]), as_of
    )


def rebuild_reports(warehouse: Warehouse, catalogue: Catalogue) -> None:
    """Rebuild the cleaned table, the analysis table and both reports over all months."""
    cleaned = warehouse.replace(
        CLEANED_TABLE, cleaning.build_movies_cleaned(catalogue.films)
    )
    analysis = warehouse.replace(
        ANALYSIS_TABLE,
        cleaning.build_movies_analysis(cleaned, catalogue.genres, catalogue.first_year),
    )
    publish_title_report(
        warehouse, reports.aggregate_titles(analysis, catalogue.genres)
    )
    publish_genre_year_report(warehouse, reports.genre_year_report(analysis))


def publish_title_report(warehouse: Warehouse, titles: DataFrame) -> DataFrame:
    """Overwrite the title report's table and sorted CSV export, and return the stored table."""
    stored = warehouse.replace(TITLE_TABLE, titles.select(*reports.TITLE_REPORT_SCHEMA))
    warehouse.export(TITLE_TABLE, reports.sort_title_report(stored))
    return stored


def publish_genre_year_report(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Overwrite the genre-year report's table and sorted CSV export, and return the stored table."""
    stored = warehouse.replace(GENRE_YEAR_TABLE, report)
    warehouse.export(GENRE_YEAR_TABLE, reports.sort_genre_year_report(stored))
    return stored
