"""Interface to the film web service, exposed to jobs as three response tables.

Jobs never make HTTP calls directly. They get responses from a service and process them as DataFrames,
so live and recorded responses produce the same results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from reelworks.operators.joins import Lookup, join_lookup
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.tables import filter_months, count_rows_by_month

# Retry policy for film details: total attempts, and the delay after a 429 without a Retry-After value.
MAX_ATTEMPTS = 3
DEFAULT_WAIT_SECONDS = 1


class FilmService(Protocol):
    """Provides responses in the ``discover_pages``, ``genre_responses`` and ``detail_responses`` schemas."""

    max_attempts: int

    def listing_pages(self, months: Sequence[date]) -> DataFrame:
        """Return the catalogue listing pages for the given months."""

    def genre_responses(self) -> DataFrame:
        """Return the responses from the genre list endpoint."""

    def detail_responses(self, ids: DataFrame) -> DataFrame:
        """Return the detail responses for each distinct ``movie_id``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays the responses recorded in a snapshot."""

    snapshot: Snapshot
    max_attempts: int = MAX_ATTEMPTS

    def months(self) -> list[date]:
        """Return the sorted months that have recorded pages."""
        return sorted(count_rows_by_month(self.snapshot.read("discover_pages")))

    def listing_pages(self, months: Sequence[date]) -> DataFrame:
        return filter_months(self.snapshot.read("discover_pages"), months)

    def genre_responses(self) -> DataFrame:
        return self.snapshot.read("genre_responses")

    def detail_responses(self, ids: DataFrame) -> DataFrame:
        return join_lookup(
            self.snapshot.read("detail_responses"), Lookup.of(ids), ["movie_id"], "semi"
        )
