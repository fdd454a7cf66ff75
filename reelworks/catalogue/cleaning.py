"""Clean stored film rows and explode them into *genre rows*: one row per reportable film row and genre.

Rows are not deduplicated, so a film listed twice counts twice in its genres' averages.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.joins import broadcast_if_small
from reelworks.schemas import MEASURES

# The reports cover the as-of year, this many years before it, and every later year.
TRAILING_YEARS = 8
GENRE_ROW_COLUMNS = ["id", "title", "release_year", "genre_name", *MEASURES]


def first_year(as_of: date, trailing_years: int = TRAILING_YEARS) -> int:
    """Return the earliest release year covered by the reports."""
    return as_of.year - trailing_years


def filter_valid_rows(films: DataFrame) -> DataFrame:
    """Keep rows with a release date, a popularity and positive revenue, and add ``release_year``."""
    return films.where(
        F.col("release_date").isNotNull()
        & F.col("popularity").isNotNull()
        & (F.col("revenue") > 0)
    ).withColumn("release_year", F.year("release_date"))


def filter_released_since(films: DataFrame, year: int) -> DataFrame:
    """Keep rows released in ``year`` or later, comparing dates to allow Parquet predicate pushdown."""
    return films.where(F.col("release_date") >= date(year, 1, 1))


def explode_genre_ids(films: DataFrame) -> DataFrame:
    """Explode ``genre_ids`` into ``genre_id``, dropping rows with an empty or null array."""
    return films.withColumn("genre_id", F.explode("genre_ids")).drop("genre_ids")


def join_genre_names(df: DataFrame, genres: DataFrame) -> DataFrame:
    """Inner join the genre dimension on ``genre_id``. Unknown ids are dropped and duplicate entries fan out."""
    return df.join(broadcast_if_small(genres), "genre_id")


def build_movies_cleaned(films: DataFrame) -> DataFrame:
    """Build ``movies_cleaned``: valid rows from all years, exploded by genre id."""
    return explode_genre_ids(filter_valid_rows(films)).select(
        "id", "title", "release_year", *MEASURES, "genre_id"
    )


def build_movies_analysis(
    cleaned_df: DataFrame, genres: DataFrame, start_year: int
) -> DataFrame:
    """Build ``movies_analysis``: the genre rows derived from ``movies_cleaned``."""
    return join_genre_names(
        cleaned_df.where(F.col("release_year") >= start_year), genres
    ).select(*GENRE_ROW_COLUMNS)


def genre_rows(
    films: DataFrame, genres: DataFrame, start_year: int, *extra_columns: str
) -> DataFrame:
    """Build genre rows directly from film rows, retaining any ``extra_columns``."""
    exploded = explode_genre_ids(
        filter_valid_rows(filter_released_since(films, start_year))
    )
    return join_genre_names(exploded, genres).select(*GENRE_ROW_COLUMNS, *extra_columns)
