"""Data quality queries over a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.catalogue import details, history, reports
from reelworks.catalogue.genres import get_latest_genre_list
from reelworks.catalogue.grains import Catalogue
from reelworks.plans.enrich import fetch_pending_outcomes
from reelworks.plans.load import stage_files
from reelworks.quality import deliveries, drift, films, genres, identity, revenue
from reelworks.sources.service import RecordedService
from reelworks.sources.snapshot import FIRST_MONTH, LAST_MONTH, Snapshot
from reelworks.sources.tables import filter_months
from reelworks.sources.warehouse import Warehouse


def paging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the pagination of each month's listings.

    Counts ``bad_pages``, ``shifting_listings`` (the page count changed during pagination) and
    ``repeated_records`` (duplicates of a film already listed).
    """
    return deliveries.audit_pages(Snapshot(spark, folder).read("discover_pages"))


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return chunk and record counts for each file name and landing time.

    ``is_current`` marks a file's latest delivery; ``is_late`` marks one that arrived after a later month's.
    """
    return deliveries.build_delivery_inventory(
        Snapshot(spark, folder).read("landing_chunks")
    )


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chunks and records that would get a file rejected to ``quarantine``, and return the errors.

    ``reason`` is 'bad_json' for a whole chunk, and 'bad_type' or 'bad_date' for a record.
    """
    load_errors = deliveries.find_load_errors(
        Snapshot(spark, folder).read("landing_chunks")
    )
    return Warehouse.scratch(spark).replace("quarantine", load_errors).drop("content")


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivery's fields and JSON types, when they first appeared, and which a load silently drops."""
    return drift.detect_schema_drift(Snapshot(spark, folder).read("landing_chunks"))


def month_calendar(
    spark: SparkSession, folder: str, first: date = FIRST_MONTH, last: date = LAST_MONTH
) -> DataFrame:
    """Classify each calendar month as 'loaded', 'landed' or 'missing' to show which need a backfill."""
    snapshot = Snapshot(spark, folder)
    return deliveries.get_month_statuses(
        snapshot.read("movie"), snapshot.read("landing_chunks"), first, last
    )


def reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a reload and return the films that would be 'added', 'removed' or 'changed' in each month."""
    snapshot = Snapshot(spark, folder)
    staged = stage_files(snapshot.read("landing_chunks"))
    return deliveries.diff_films(
        filter_months(snapshot.read("movie"), staged.outcome.done), staged.rows
    )


def monthly_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly counts of rows, films pending revenue, and pending films fetched from the API."""
    snapshot = Snapshot(spark, folder)
    stored_films = snapshot.read("movie")
    counts = films.load_counts(
        stored_films, fetch_pending_outcomes(RecordedService(snapshot), stored_films)
    )
    return Warehouse.scratch(spark).replace("load_counts", counts)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each month's rows by the first cleaning rule that excludes them from the reports."""
    return films.build_cleaning_funnel(Catalogue.of_snapshot(spark, folder))


def monthly_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, empty and distinct values per month and column; a sudden shift indicates an API change."""
    return films.profile_columns(Snapshot(spark, folder).read("movie"))


def repeated_film_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return films with multiple rows, flagged as ``conflicting`` if the title, year or revenue differs.

    A conflicting title or year splits a film across multiple rows of the title report.
    """
    return films.find_duplicate_films(Snapshot(spark, folder).read("movie"))


def unknown_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return genre ids missing from the dimension; ``lost_rows`` counts rows left with no known genre."""
    snapshot = Snapshot(spark, folder)
    return genres.find_unknown_genres(snapshot.read("movie"), snapshot.read("genres"))


def popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each relisted film's ``popularity_ratio`` and ``new_votes`` relative to its previous listing."""
    return history.compute_popularity_changes(Snapshot(spark, folder).read("movie"))


def film_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group ids that refer to the same film, returning each id with its group's smallest id and size."""
    return identity.resolve_identity_groups(Snapshot(spark, folder).read("movie"))


def deduplicated_genre_year_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main report from deduplicated films to show how much duplicate rows and alternate ids distort it."""
    catalogue = Catalogue.of_snapshot(spark, folder)
    groups = identity.resolve_identity_groups(catalogue.films)
    return reports.genre_year_report(
        identity.deduplicate_films(catalogue.genre_rows(), groups)
    )


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the films lost between the listing, the landed file and the film table for each month."""
    return deliveries.reconcile(
        *map(
            Snapshot(spark, folder).read, ("discover_pages", "landing_chunks", "movie")
        )
    )


def genre_refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genres that a dimension refresh would add, remove or rename, with affected film counts."""
    snapshot = Snapshot(spark, folder)
    stored_genres = snapshot.read("genres")
    listed_genres = get_latest_genre_list(snapshot.read("genre_responses"))
    return genres.assess_refresh_impact(
        snapshot.read("movie"),
        stored_genres,
        stored_genres if listed_genres is None else listed_genres,
    )


def retry_policy_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cost and results of one to five attempts per film, to help choose a retry limit."""
    snapshot = Snapshot(spark, folder)
    return revenue.sweep_retry_limits(
        details.get_pending_ids(snapshot.read("movie")),
        snapshot.read("detail_responses"),
    )


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the revenue impact of each month's correction batches, and count those that look malformed."""
    snapshot = Snapshot(spark, folder)
    return revenue.audit_corrections(
        snapshot.read("revenue_batches"), snapshot.read("movie")
    )


def revenue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count films with reported revenue per genre and year, and show whether they are representative."""
    return revenue.compute_revenue_coverage(Catalogue.of_snapshot(spark, folder))
