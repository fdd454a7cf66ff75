"""Mergeable aggregates for adding to or retracting from the genre-year report without its source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.reports import (
    GENRE_YEAR_KEY,
    GENRE_YEAR_REPORT_SCHEMA,
    aggregate_with_film_counts,
)
from reelworks.operators.moments import (
    MOMENTS_SCHEMA,
    merge_moments,
    moment_correlation,
    moment_aggregates,
)
from reelworks.schemas import Schema

SUMMARY_SCHEMA: Schema = {
    "genre_name": "string",
    "release_year": "int",
    **MOMENTS_SCHEMA,
    "nb_films": "bigint",
}


def summarise(genre_rows: DataFrame) -> DataFrame:
    """Compute the moments and film count for each genre and year."""
    return aggregate_with_film_counts(
        genre_rows, GENRE_YEAR_KEY, *moment_aggregates("popularity", "revenue")
    )


def merge(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per genre and year. They must cover disjoint sets of films."""
    return merge_moments(summaries, GENRE_YEAR_KEY, F.sum("nb_films").alias("nb_films"))


def to_report(summaries: DataFrame) -> DataFrame:
    """Convert summaries to the genre-year report."""
    metrics = summaries.select(
        *GENRE_YEAR_KEY, "mean_x", "mean_y", "nb_films", moment_correlation()
    )
    return metrics.toDF(*GENRE_YEAR_REPORT_SCHEMA)
