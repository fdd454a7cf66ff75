"""Queries that fit the models to a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.catalogue.grains import Catalogue
from reelworks.models import effects, genres, intervals, robust, segments
from reelworks.sources.snapshot import Snapshot


def correlation_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap interval for each genre's correlation to show the uncertainty in its ranking."""
    return intervals.bootstrap_correlation_intervals(
        Catalogue.of_snapshot(spark, folder).genre_titles()
    )


def robust_revenue_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-log regression per genre, using Huber loss to limit the influence of outliers."""
    return robust.fit_robust_lines(Catalogue.of_snapshot(spark, folder).genre_titles())


def revenue_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the revenue multiplier (``factor``) for popularity, each genre and each year, all else being equal."""
    return effects.fit_revenue_effects(Catalogue.of_snapshot(spark, folder).titles())


def infer_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each film's genre from its synopsis; films with a missing genre are marked 'unlabelled'."""
    snapshot = Snapshot(spark, folder)
    return genres.predict_genres(snapshot.read("movie"), snapshot.read("genres"))


def film_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign titles to six k-means clusters on log popularity and log revenue, numbered by ascending revenue."""
    return segments.segment_titles(Catalogue.of_snapshot(spark, folder).titles())
