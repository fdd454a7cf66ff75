"""The four grouping levels for aggregations by genre and year."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouping_level_name() -> Column:
    """Return 'genre_year', 'genre', 'year' or 'all', treating a null key as a rolled-up dimension."""
    has_genre = F.col("genre_name").isNotNull()
    has_year = F.col("release_year").isNotNull()
    genre_level = F.when(has_year, "genre_year").otherwise("genre")
    return F.when(has_genre, genre_level).when(has_year, "year").otherwise("all")
