"""Extract monthly raw records and the genre dimension from the service into the warehouse."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from reelworks.catalogue import paging
from reelworks.catalogue.genres import get_latest_genre_list
from reelworks.operators.joins import Lookup
from reelworks.plans.outcome import Outcome
from reelworks.scratch import materialize
from reelworks.sources.service import FilmService
from reelworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def extract_months(
    warehouse: Warehouse, service: FilmService, months: Sequence[date]
) -> Outcome:
    """Write each month's raw records to the landing zone, including duplicates and unknown fields.

    A month is written only if all its listings are complete. Otherwise its existing file is kept.
    """
    pages = service.listing_pages(months)
    listings = materialize(
        paging.compute_listing_states(paging.parse_page_headers(pages))
    )
    state_counts = listings.groupBy("partition_month", "state").count().collect()

    def get_months_with_state(state: str) -> set[date]:
        return {row.partition_month for row in state_counts if row.state == state}

    rejection_reasons = {
        **dict.fromkeys(
            set(months) - get_months_with_state("complete"), "the service has no pages"
        ),
        **dict.fromkeys(get_months_with_state("waiting"), "a page is absent"),
        **dict.fromkeys(get_months_with_state("failed"), "a page failed or is damaged"),
    }
    complete_months = sorted(set(months) - set(rejection_reasons))
    if complete_months:
        listings_lookup = Lookup.counted(
            listings, sum(row["count"] for row in state_counts)
        )
        accepted_pages = paging.filter_accepted_pages(pages, listings_lookup).where(
            F.col("partition_month").isin(complete_months)
        )
        warehouse.landing.land(
            accepted_pages.select(
                "partition_month", paging.extract_raw_results().alias("content")
            )
        )
    return Outcome(complete_months, rejection_reasons).logged("extract")


def refresh_genres(warehouse: Warehouse, service: FilmService) -> bool:
    """Overwrite the genre dimension with the latest valid list; if there is none, warn and return False."""
    latest_genres = get_latest_genre_list(service.genre_responses())
    if latest_genres is None:
        log.warning("the service gave no usable genre list")
        return False
    warehouse.replace("genres", latest_genres)
    return True
