"""Snapshot queries for inspecting the output of individual steps of the monthly job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.catalogue import cleaning, corrections, details, paging, records, reports
from reelworks.catalogue.grains import Catalogue
from reelworks.catalogue.reports import GENRE_YEAR_KEY, TITLE_KEY
from reelworks.functions import dates
from reelworks.functions.stats import correlation_band
from reelworks.operators.joins import Lookup
from reelworks.schemas import MEASURES
from reelworks.scratch import materialize
from reelworks.sources.snapshot import Snapshot


def listed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from every complete listing, including duplicates."""
    pages = Snapshot(spark, folder).read("discover_pages")
    complete_listings = paging.compute_listing_states(
        paging.parse_page_headers(pages)
    ).where(F.col("state") == "complete")
    accepted = paging.filter_accepted_pages(pages, Lookup.of(complete_listings))
    return records.preview_records(
        accepted.withColumn("content", paging.extract_raw_results()),
        *paging.LISTING,
        "page"
    )


def page_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's ``total_pages`` and record count, using defaults for missing fields."""
    contents = paging.parse_page_contents(
        Snapshot(spark, folder).read("discover_pages")
    )
    return contents.select(
        "response_id", "total_pages", F.size("film_ids").alias("records")
    )


def landed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file name with the months that polling and loading parse from it."""
    file_name = F.col("file_name")
    return (
        Snapshot(spark, folder)
        .read("landing_chunks")
        .groupBy(file_name)
        .agg(
            F.count("*").alias("chunks"),
            F.when(
                dates.looks_like_landing_name(file_name),
                dates.parse_month_token(file_name),
            ).alias("polled_month"),
            dates.landing_month(file_name).alias("partition_month"),
        )
    )


def checked_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each month's latest delivery against the schema, counting invalid chunks and records in valid ones."""
    return (
        _read_parsed_deliveries(spark, folder)
        .groupBy("partition_month")
        .agg(*records.delivery_total_aggs())
    )


def landed_film_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the film rows parsed from the valid chunks of the latest deliveries."""
    return records.explode_film_rows(
        materialize(_read_parsed_deliveries(spark, folder))
    ).drop("revenue")


def _read_parsed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    chunks = records.filter_monthly_chunks(
        Snapshot(spark, folder).read("landing_chunks")
    )
    return records.parse_chunks(records.latest_deliveries(chunks))


def rows_without_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the film rows pending revenue enrichment."""
    return details.pending_rows(Snapshot(spark, folder).read("movie")).select(
        "partition_month", "id", "title"
    )


def films_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the films that enrichment would request, deduplicated within each month."""
    return details.pending_films(Snapshot(spark, folder).read("movie"))


def corrected_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the film ids and revenues from the correction batches, paired by array position."""
    return corrections.explode_corrections(
        Snapshot(spark, folder).read("revenue_batches")
    )


def reportable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return film rows from any year that have a release date, a popularity and positive revenue."""
    return cleaning.filter_valid_rows(Snapshot(spark, folder).read("movie")).select(
        *TITLE_KEY, *MEASURES
    )


def recent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the film rows released within the reporting window."""
    catalogue = Catalogue.of_snapshot(spark, folder)
    return cleaning.filter_released_since(catalogue.films, catalogue.first_year).select(
        "id", "title", "release_date"
    )


def film_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per film row and genre id."""
    return cleaning.explode_genre_ids(Snapshot(spark, folder).read("movie")).select(
        "partition_month", "id", "genre_id"
    )


def film_genre_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per film row and matching entry in the genre dimension."""
    return cleaning.join_genre_names(
        film_genre_ids(spark, folder), Snapshot(spark, folder).read("genres")
    )


def title_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's distinct genre names as a sorted, comma-separated string."""
    return Catalogue.of_snapshot(spark, folder).titles().select(*TITLE_KEY, "genres")


def title_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum of each measure and the revenue per popularity point for each title."""
    return Catalogue.of_snapshot(spark, folder).titles().drop("genres", "genre_names")


def sorted_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title report in export order, without writing it."""
    return reports.sort_title_report(
        Catalogue.of_snapshot(spark, folder).titles().drop("genre_names")
    )


def sorted_genre_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre and year report in export order, without writing it."""
    return reports.sort_genre_year_report(_build_genre_year_report(spark, folder))


def genre_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean popularity, mean revenue and the distinct film count per genre and year."""
    return _build_genre_year_report(spark, folder).drop(
        "popularity_revenue_correlation"
    )


def genre_year_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the popularity-revenue correlation and its strength label per genre and year."""
    correlation = F.col("popularity_revenue_correlation")
    return _build_genre_year_report(spark, folder).select(
        *GENRE_YEAR_KEY, correlation, correlation_band(correlation).alias("band")
    )


def _build_genre_year_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_year_report(Catalogue.of_snapshot(spark, folder).genre_rows())
