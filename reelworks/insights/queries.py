"""Analytical queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.catalogue.grains import Catalogue
from reelworks.insights import association, revenue, sketches
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.warehouse import Warehouse


def rank_correlation_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return Spearman's correlation per genre, which is robust to outliers such as blockbusters."""
    return association.compute_rank_correlations(
        Catalogue.of_snapshot(spark, folder).genre_titles()
    )


def correlation_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five titles that most influence each genre's correlation; verify their values first."""
    return association.find_influential_titles(
        Catalogue.of_snapshot(spark, folder).genre_titles()
    )


def revenue_elasticity_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-log regression per genre; a ``slope`` of 1 means revenue doubles when popularity doubles."""
    return association.compute_elasticities(
        Catalogue.of_snapshot(spark, folder).genre_titles()
    )


def measure_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly pairwise correlations of the four measures, to compare votes and popularity as predictors."""
    return association.compute_measure_correlations(
        Catalogue.of_snapshot(spark, folder).titles()
    )


def popularity_decile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean and median revenue per genre and popularity decile, without assuming linearity."""
    return association.compute_decile_revenues(
        Catalogue.of_snapshot(spark, folder).genre_titles()
    )


def rolling_genre_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trailing 12-month correlation per genre and release month, to track it over time."""
    return association.compute_rolling_correlations(
        Catalogue.of_snapshot(spark, folder).genre_rows("release_date")
    )


def scatter_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count titles by year, log2 popularity bin and log10 revenue bin, to draw the scatter plot as a heat map."""
    return association.bin_scatter_points(Catalogue.of_snapshot(spark, folder).titles())


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 200 random titles per year for the scatter plot, each with its sampling ``weight``."""
    return sketches.sample_titles_by_year(Catalogue.of_snapshot(spark, folder).titles())


def genre_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return title, film and revenue totals at four grouping levels; summing genres would double-count titles."""
    return revenue.compute_totals(Catalogue.of_snapshot(spark, folder).titles())


def genre_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre's ``share`` of yearly revenue, year-over-year ``growth_factor`` and running total."""
    return revenue.compute_revenue_shares(Catalogue.of_snapshot(spark, folder).titles())


def top_titles_per_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 titles by revenue per genre and year, including ties, with their popularity rank."""
    return revenue.rank_top_titles(Catalogue.of_snapshot(spark, folder).genre_titles())


def genre_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the means and correlation for each genre combination found in at least 0.2% of titles."""
    return revenue.find_genre_combinations(
        Catalogue.of_snapshot(spark, folder).titles()
    )


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue concentration metrics per genre: ``gini``, ``top_tenth_share`` and ``titles_for_half``."""
    return revenue.compute_concentration(
        Catalogue.of_snapshot(spark, folder).genre_titles()
    )


def revenue_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return titles whose revenue per popularity point differs from the genre median by more than a factor of 20."""
    return revenue.find_outliers(Catalogue.of_snapshot(spark, folder).genre_titles())


def approx_distinct_films(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly film sketches, then estimate distinct films at four grouping levels from the sketches alone."""
    monthly_sketches = sketches.film_sketches(
        Catalogue.of_snapshot(spark, folder).genre_rows("partition_month")
    )
    return sketches.estimate_distinct_films(
        Warehouse.scratch(spark).replace("film_sketches", monthly_sketches)
    )


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of revenue and popularity per genre and year."""
    return sketches.estimate_measure_quantiles(
        Catalogue.of_snapshot(spark, folder).genre_rows()
    )


def approx_frequent_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find title strings that appear in at least 0.2% of film rows, which are likely placeholders or duplicates."""
    return sketches.find_frequent_titles(Snapshot(spark, folder).read("movie"))
