"""Run each job against a snapshot in a scratch warehouse and return its output."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.catalogue import (
    cleaning,
    corrections,
    details,
    hindsight,
    history,
    records,
    reports,
)
from reelworks.catalogue.grains import Catalogue
from reelworks.dashboard.selection import read_published
from reelworks.months import month_key
from reelworks.plans import (
    drill,
    enrich,
    extract,
    load,
    monthly,
    publish,
    refresh,
    upsert,
)
from reelworks.plans.outcome import Refused
from reelworks.plans.updates import RevenueUpdates
from reelworks.schemas import MOVIE_SCHEMA, TABLE_SCHEMAS, Schema, to_ddl
from reelworks.sources.csv import read_csv
from reelworks.sources.jdbc import Database, embedded_database_url
from reelworks.sources.service import RecordedService
from reelworks.sources.snapshot import AS_OF, LAST_MONTH, Snapshot
from reelworks.sources.tables import empty_dataframe
from reelworks.sources.warehouse import Warehouse

BACKFILL_FROM = date(2017, 1, 1)
LAST_POLLED_FILE = "movies_2025-11-01_2025-11-30.json"
AS_OF_TIMESTAMPS = (
    datetime(2022, 7, 1),
    datetime(2025, 12, 10, 12),
    datetime(2026, 1, 15, 1),
)
REVENUE_COLUMNS = ["id", "title", "partition_month", "popularity", "revenue"]
RELOAD_COLUMNS = [
    "id",
    "title",
    "release_date",
    "genre_ids",
    "popularity",
    "partition_month",
    "revenue",
]


def _create_scratch_warehouse(snapshot: Snapshot, *tables: str) -> Warehouse:
    """Create a scratch warehouse seeded with the given snapshot tables."""
    warehouse = Warehouse.scratch(snapshot.spark)
    warehouse.restore(snapshot, tables)
    return warehouse


def monthly_run(
    spark: SparkSession,
    folder: str,
    month: date | str = LAST_MONTH,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the monthly job end to end and return the genre-year report.

    The result is empty if the month's listing is incomplete or its records fail validation.
    """
    table = publish.GENRE_YEAR_TABLE
    schema = reports.GENRE_YEAR_REPORT_SCHEMA
    return _run_and_read_report(
        Snapshot(spark, folder), month_key(month), as_of, [None], table, schema
    )


def monthly_run_resumed(
    spark: SparkSession,
    folder: str,
    month: date | str = LAST_MONTH,
    as_of: date = AS_OF,
) -> DataFrame:
    """Stop the monthly job after the load step, resume it, and return the title report.

    The resumed run skips completed steps and produces the same tables as an uninterrupted run.
    """
    table = publish.TITLE_TABLE
    schema = reports.TITLE_REPORT_SCHEMA
    return _run_and_read_report(
        Snapshot(spark, folder), month_key(month), as_of, ["load", None], table, schema
    )


def _run_and_read_report(
    snapshot: Snapshot,
    month: date,
    as_of: date,
    stop_steps: list[str | None],
    table: str,
    schema: Schema,
) -> DataFrame:
    warehouse = _create_scratch_warehouse(snapshot, "movie", "genres")
    try:
        for stop_after in stop_steps:
            reopened = Warehouse(snapshot.spark, warehouse.root)
            monthly.run_month(
                reopened,
                RecordedService(snapshot),
                month,
                as_of,
                "rehearsal",
                stop_after,
            )
    except Refused:
        return empty_dataframe(snapshot.spark, schema)
    return warehouse.read(table, schema)


def file_triggered_run(
    spark: SparkSession,
    folder: str,
    cursor: str = LAST_POLLED_FILE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Trigger the monthly job from the latest landing file and return the title report.

    The result is empty if the file is invalid or matches ``cursor``, the last file loaded.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = _create_scratch_warehouse(snapshot, "movie", "genres")
    load.write_cursor(warehouse, cursor)
    if monthly.run_for_new_file(
        warehouse, RecordedService(snapshot), snapshot.read("landing_chunks"), as_of
    ).skipped:
        return empty_dataframe(spark, reports.TITLE_REPORT_SCHEMA)
    return warehouse.read(publish.TITLE_TABLE, reports.TITLE_REPORT_SCHEMA)


def month_swap_recovery(
    spark: SparkSession, folder: str, month: date | str = LAST_MONTH
) -> DataFrame:
    """Load and enrich a month and apply all corrections, each with simulated crashes, and return the film table.

    Each write and its first retry crash mid-swap, while a partition is missing. No rows are lost or duplicated.
    """
    snapshot = Snapshot(spark, folder)
    months = [month_key(month)]
    warehouse = _create_scratch_warehouse(snapshot, "movie")
    updates = RevenueUpdates.of_batches(snapshot.read("revenue_batches"))
    for write_fn in (
        lambda target: load.load_months(
            target, snapshot.read("landing_chunks"), months
        ),
        lambda target: enrich.enrich_months(target, RecordedService(snapshot), months),
        lambda target: updates.write_to(target.films),
    ):
        drill.run_with_simulated_crashes(warehouse, write_fn)
    return warehouse.films.read().select(
        *RELOAD_COLUMNS[:-2], "vote_count", "partition_month", "revenue"
    )


def backfill_months(
    spark: SparkSession,
    folder: str,
    first: date | str = BACKFILL_FROM,
    last: date | str = LAST_MONTH,
) -> DataFrame:
    """Backfill a range of months and return the resulting film table.

    Complete, valid months are overwritten with new rows and refetched revenue. Other months are unchanged.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = _create_scratch_warehouse(snapshot, "movie")
    monthly.backfill(warehouse, RecordedService(snapshot), first, last)
    return warehouse.films.read().select(*RELOAD_COLUMNS)


def extract_months(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every recorded month to the landing folder and return a few raw fields from each record.

    Records are not validated yet: dates are raw strings, and fields of the wrong type are null.
    """
    warehouse = Warehouse.scratch(spark)
    service = RecordedService(Snapshot(spark, folder))
    extract.extract_months(warehouse, service, service.months())
    return records.preview_records(warehouse.landing.chunks(), "file_name")


def refresh_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the genre dimension from the latest valid genre list and return the dimension."""
    snapshot = Snapshot(spark, folder)
    warehouse = _create_scratch_warehouse(snapshot, "genres")
    extract.refresh_genres(warehouse, RecordedService(snapshot))
    return warehouse.read("genres", TABLE_SCHEMAS["genres"])


def load_month(
    spark: SparkSession, folder: str, month: date | str = LAST_MONTH
) -> DataFrame:
    """Load one month's file and return the resulting film table.

    If the file is missing or invalid, the rejection is logged and the table is unchanged.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = _create_scratch_warehouse(snapshot, "movie")
    load.load_months(warehouse, snapshot.read("landing_chunks"), [month_key(month)])
    return warehouse.films.read().select(*MOVIE_SCHEMA)


def reload_landed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Reload every month that has a landing file, without calling the service, and return the film table.

    Only the latest delivery of each file is used. If it is invalid, the month keeps its existing rows.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = _create_scratch_warehouse(snapshot, "movie")
    load.load_months(warehouse, snapshot.read("landing_chunks"))
    return warehouse.films.read().select(*RELOAD_COLUMNS)


def load_latest_file(
    spark: SparkSession, folder: str, cursor: str = LAST_POLLED_FILE
) -> DataFrame:
    """Poll once, starting from an empty film table, and return the loaded rows.

    ``cursor`` is the name of the last file loaded.
    """
    warehouse = Warehouse.scratch(spark)
    load.write_cursor(warehouse, cursor)
    poll_result = load.poll_latest_file(
        warehouse, Snapshot(spark, folder).read("landing_chunks")
    )
    name_col = F.lit(poll_result.file_name).cast("string").alias("file_name")
    return warehouse.films.read().select(
        name_col, "partition_month", "id", "title", "release_date", "popularity"
    )


def upsert_landed_films(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landing files into one row per month and film, preserving previously fetched revenue.

    ``action`` is 'inserted' for a film only in the landing files, 'kept' for one only in the existing table,
    and 'updated' otherwise.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    upsert.write_keyed_films(warehouse, snapshot.read("movie"))
    upsert.upsert_landed_files(warehouse, snapshot.read("landing_chunks"))
    return upsert.get_keyed_table(warehouse).read().select(*upsert.KEYED_FILM_SCHEMA)


def enrich_revenue(
    spark: SparkSession, folder: str, month: date | str = LAST_MONTH
) -> DataFrame:
    """Fetch one month's missing revenue from the service and return the resulting film table."""
    snapshot = Snapshot(spark, folder)
    warehouse = _create_scratch_warehouse(snapshot, "movie")
    enrich.enrich_months(warehouse, RecordedService(snapshot), [month_key(month)])
    return warehouse.films.read().select(*REVENUE_COLUMNS)


def revenue_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetch outcome, request count and wait time for each film with missing revenue."""
    snapshot = Snapshot(spark, folder)
    return enrich.request_revenue(
        RecordedService(snapshot), details.get_pending_ids(snapshot.read("movie"))
    )


def apply_revenue_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all revenue corrections to their month partitions and return the resulting film table."""
    snapshot = Snapshot(spark, folder)
    films = _create_scratch_warehouse(snapshot, "movie").films
    RevenueUpdates.of_batches(snapshot.read("revenue_batches")).write_to(films)
    return films.read().select(*REVENUE_COLUMNS)


def revenue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validity period of each corrected revenue value (SCD Type 2), so past reports can be audited.

    There is one row per month, film and ``version``. ``valid_to`` is null for the current value.
    """
    periods = corrections.build_revenue_periods(
        Snapshot(spark, folder).read("revenue_batches")
    )
    return Warehouse.scratch(spark).replace("revenue_history", periods)


def report_as_known_at(
    spark: SparkSession, folder: str, times: Sequence[datetime] = AS_OF_TIMESTAMPS
) -> DataFrame:
    """Return the genre-year report as of each timestamp in ``times``, excluding later months and corrections."""
    return hindsight.build_reports_as_of(
        *map(Snapshot(spark, folder).read, ("movie", "genres", "revenue_batches")),
        times
    )


def latest_film_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest record per film, for consumers that need current state rather than monthly listings.

    Revenue is the latest positive value, even if a later month has none.
    """
    current = history.current_films(Snapshot(spark, folder).read("movie"))
    return Warehouse.scratch(spark).replace("current_films", current)


def movies_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the film rows that have a release date, popularity and revenue, exploded by genre ID."""
    cleaned = cleaning.build_movies_cleaned(Snapshot(spark, folder).read("movie"))
    return Warehouse.scratch(spark).replace(publish.CLEANED_TABLE, cleaned)


def movies_analysis(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Write the genre rows in the reporting years for ``as_of``; both reports are built from them."""
    genre_rows = Catalogue.of_snapshot(spark, folder, as_of).genre_rows()
    return Warehouse.scratch(spark).replace(publish.ANALYSIS_TABLE, genre_rows)


def movie_title_analysis(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and export the title report: each title's genres, maximum metrics and revenue per popularity point."""
    titles = Catalogue.of_snapshot(spark, folder, as_of).titles()
    return publish.publish_title_report(Warehouse.scratch(spark), titles)


def genre_year_statistics(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and export the main report: averages, film count and correlation per genre and year."""
    report = reports.genre_year_report(
        Catalogue.of_snapshot(spark, folder, as_of).genre_rows()
    )
    return publish.publish_genre_year_report(Warehouse.scratch(spark), report)


def incremental_report_refresh(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the genre-year report, then refresh it incrementally from only the corrected months.

    The result matches a full rebuild from the corrected film table.
    """
    catalogue = Catalogue.of_snapshot(spark, folder, as_of)
    warehouse = Warehouse.scratch(spark)
    refresh.store_refreshable_report(warehouse, catalogue)
    updates = RevenueUpdates.of_batches(Snapshot(spark, folder).read("revenue_batches"))
    return refresh.refresh_genre_year_report(warehouse, catalogue, updates)


def title_report_csv_roundtrip(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Export the title report to CSV and read it back as downstream tools would see it.

    CSV does not distinguish '' from null, so both are read as null. All other values are unchanged.
    """
    titles = (
        Catalogue.of_snapshot(spark, folder, as_of)
        .titles()
        .select(*reports.TITLE_REPORT_SCHEMA)
    )
    path = Warehouse.scratch(spark).export(publish.TITLE_TABLE, titles)
    return read_csv(spark, path, to_ddl(reports.TITLE_REPORT_SCHEMA))


def database_roundtrip(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Publish the analysis table to the database at ``url`` and read it back as a dashboard would.

    Uses an embedded database if no connection string is provided.
    """
    database = Database(spark, url or embedded_database_url(spark))
    database.publish(
        publish.ANALYSIS_TABLE, Catalogue.of_snapshot(spark, folder).genre_rows()
    )
    return read_published(database, publish.ANALYSIS_TABLE, cleaning.GENRE_ROW_COLUMNS)
