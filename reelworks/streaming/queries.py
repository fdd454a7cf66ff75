"""Queries that run each streaming job to completion over a snapshot's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.dates import landing_name
from reelworks.plans.extract import extract_months
from reelworks.scratch import new_scratch_path
from reelworks.sources.service import RecordedService
from reelworks.sources.snapshot import AS_OF, Snapshot
from reelworks.sources.warehouse import Warehouse
from reelworks.streaming.corrections import CurrentRevenues
from reelworks.streaming.films import GenreYearReport, RevenueQueue, TitleReport
from reelworks.streaming.ingest import FileIngest
from reelworks.streaming.job import StreamJob
from reelworks.streaming.landed import LandedMonths
from reelworks.streaming.listings import EnrichmentLag, ListingProgress
from reelworks.streaming.requests import RequestHealth, ThrottleEpisodes

FIELDS = ["id", "title", "release_date", "genre_ids", "popularity", "vote_count"]
FIRST_WAVE_DATE = date(2025, 1, 1)


def _run_to_completion(
    job_class: type[StreamJob], snapshot: Snapshot, *job_args: object
) -> DataFrame:
    job = job_class(
        snapshot.spark, new_scratch_path(snapshot.spark, "stream"), *job_args
    )
    return job.catch_up(*map(snapshot.stream, job_class.inputs))


def file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing folder's history into an empty film table and return that table."""
    films_df = FileIngest(Warehouse.scratch(spark)).catch_up(
        Snapshot(spark, folder).stream("landing_chunks")
    )
    month = F.col("partition_month")
    return films_df.select(landing_name(month).alias("file_name"), month, *FIELDS)


def extracted_months(
    spark: SparkSession,
    folder: str,
    first_wave: date = FIRST_WAVE_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Extract months to the landing folder, process them with ``LandedMonths`` and return the film table.

    Months from ``first_wave`` onwards are extracted first. Earlier ones are backfilled while the job is stopped.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.restore(snapshot, ["genres"])
    service = RecordedService(snapshot)
    months = service.months()
    for is_recent in (True, False):
        extract_months(
            warehouse,
            service,
            [month for month in months if (month >= first_wave) == is_recent],
        )
        films_df = LandedMonths(warehouse, warehouse.landing, service, as_of).catch_up(
            warehouse.landing.arrivals()
        )
    month = F.col("partition_month")
    return films_df.select(
        landing_name(month).alias("file_name"), *FIELDS, month, "revenue"
    )


def genre_year_statistics(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the genre and year report from a stream of film rows. The result matches the batch report."""
    snapshot = Snapshot(spark, folder)
    return _run_to_completion(GenreYearReport, snapshot, snapshot.read("genres"), as_of)


def title_report(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Build the title report from a stream of film rows. The result matches the batch report."""
    snapshot = Snapshot(spark, folder)
    return _run_to_completion(TitleReport, snapshot, snapshot.read("genres"), as_of)


def pending_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (month, film) pairs with at least one streamed row missing revenue."""
    return _run_to_completion(RevenueQueue, Snapshot(spark, folder))


def revenue_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current corrected revenue per (month, film) pair and the number of ``batches`` containing the pair."""
    return _run_to_completion(CurrentRevenues, Snapshot(spark, folder))


def listing_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's ``state`` and the number of pages and records read so far."""
    return _run_to_completion(ListingProgress, Snapshot(spark, folder))


def request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the details service's responses by outcome in ten-minute windows."""
    return _run_to_completion(RequestHealth, Snapshot(spark, folder))


def throttle_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate-limiting (HTTP 429) episodes with their distinct film counts and total requested wait times."""
    return _run_to_completion(ThrottleEpisodes, Snapshot(spark, folder))


def enrichment_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return when details were fetched for each film on each page; ``answered_at`` is null if not within 24 hours."""
    return _run_to_completion(EnrichmentLag, Snapshot(spark, folder))
