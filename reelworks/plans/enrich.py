"""Fetch revenue, which listings do not include, and write it to the film table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue import details
from reelworks.plans.updates import RevenueUpdates
from reelworks.schemas import MOVIE_SCHEMA, Schema
from reelworks.scratch import materialize
from reelworks.sources.service import FilmService
from reelworks.sources.tables import repartition_by_month, filter_months
from reelworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILURES_TABLE = "fetch_failures"
FAILURE_SCHEMA: Schema = {
    "id": "bigint",
    "attempts": "int",
    "last_status": "int",
    "partition_month": "date",
}


def request_revenue(service: FilmService, ids: DataFrame) -> DataFrame:
    """Request revenue for each distinct ``movie_id`` and return the fetch outcomes."""
    return details.compute_fetch_outcomes(
        ids, service.detail_responses(ids), service.max_attempts
    )


def fetch_pending_outcomes(service: FilmService, films: DataFrame) -> DataFrame:
    """Return the fetch outcome for each pending ``partition_month`` and ``id``.

    Requests are deduplicated for films that are pending in several months.
    """
    pending = details.pending_films(films).withColumnRenamed("id", "movie_id")
    responses = service.detail_responses(details.get_pending_ids(films))
    return details.compute_fetch_outcomes(
        pending, responses, service.max_attempts
    ).withColumnRenamed("movie_id", "id")


def fetch_revenue(
    warehouse: Warehouse, service: FilmService, films: DataFrame, months: Sequence[date]
) -> RevenueUpdates:
    """Fetch revenue for the pending films in ``months`` and record failures in ``fetch_failures``."""
    outcomes = materialize(
        fetch_pending_outcomes(service, filter_months(films, months))
    )
    outcome_counts = outcomes.groupBy("outcome", "partition_month").count().collect()
    fetched_counts, failed_counts = (
        {
            row.partition_month: row["count"]
            for row in outcome_counts
            if row.outcome == outcome
        }
        for outcome in ("fetched", "failed")
    )
    log.info(
        "revenue fetched for %d films, failed for %d",
        sum(fetched_counts.values()),
        sum(failed_counts.values()),
    )
    failures_table = warehouse.monthly_table(FAILURES_TABLE, FAILURE_SCHEMA)
    failed_films = repartition_by_month(
        outcomes.where(F.col("outcome") == "failed"), failed_counts, F.col("id")
    )
    failures_table.replace_months(
        failed_films if failed_counts else None, clearing=months
    )
    return RevenueUpdates(outcomes.where(F.col("outcome") == "fetched"), fetched_counts)


def enrich_months(
    warehouse: Warehouse, service: FilmService, months: Sequence[date]
) -> list[date]:
    """Backfill missing revenue in the stored ``months`` and return the months that were rewritten.

    A fetched value, even null or 0, is applied to all of the film's rows in that month. Films whose
    fetch fails stay pending for the next run.
    """
    warehouse.films.add_column("revenue", MOVIE_SCHEMA["revenue"])
    return fetch_revenue(warehouse, service, warehouse.films.read(), months).write_to(
        warehouse.films
    )
