"""Streaming jobs that consume listing pages."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.catalogue import paging
from reelworks.catalogue.paging import LISTING
from reelworks.operators.asof import join_next_event
from reelworks.operators.joins import Lookup
from reelworks.schemas import Schema
from reelworks.scratch import materialize
from reelworks.streaming.job import StreamJob
from reelworks.streaming.tables import merge_latest

LISTING_KEY_SCHEMA: Schema = {"partition_month": "date", "listing_id": "bigint"}
PAGE_SCHEMA: Schema = {
    **LISTING_KEY_SCHEMA,
    "page": "int",
    "total_pages": "bigint",
    "records": "int",
}
PROGRESS_SCHEMA: Schema = {
    **LISTING_KEY_SCHEMA,
    "state": "string",
    "pages_read": "int",
    "records": "bigint",
}
DETAIL_RESPONSE_SCHEMA: Schema = {
    "day": "date",
    "movie_id": "bigint",
    "next_answer": "timestamp_ntz",
}
MATCH_SCHEMA: Schema = {
    "day": "date",
    "response_id": "bigint",
    "movie_id": "bigint",
    "listed_at": "timestamp_ntz",
    "answered_at": "timestamp_ntz",
}


class ListingProgress(StreamJob):
    """Tracks whether each listing is complete, failed or waiting. Only listings with new pages are recomputed."""

    inputs = ("discover_pages",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.pages = self._table("pages", PAGE_SCHEMA, timeline="partition_month")
        self.listings = self._table("listings", PROGRESS_SCHEMA, merge_latest(*LISTING))

    def prepare(self, pages_df: DataFrame) -> DataFrame:
        return (
            paging.parse_page_contents(pages_df)
            .withColumn("records", F.size("film_ids"))
            .select(*PAGE_SCHEMA)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = self.pages.write(batch_df, batch_id)
        if batch_id > 0:
            pages_df = materialize(
                pages_df.unionByName(
                    self.pages.lookup(pages_df.select(*LISTING), batch_id)
                )
            )
        listing_states = Lookup.of(paging.compute_listing_states(pages_df))
        counts_df = (
            paging.filter_accepted_pages(pages_df, listing_states)
            .groupBy(*LISTING)
            .agg(F.sum("records").alias("records"))
        )
        self.listings.write(
            listing_states.rows.join(counts_df, LISTING, "left").fillna(0, "records"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.listings.read()


class EnrichmentLag(StreamJob):
    """Matches each film on each page to its first successful details response within the next 24 hours.

    A listed film is stored immediately, with a null ``answered_at`` if unmatched, and updated when a
    first match or an earlier response arrives.
    """

    inputs = ("discover_pages", "detail_responses")

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.answers = self._table("answers", DETAIL_RESPONSE_SCHEMA, timeline="day")
        self.matches = self._table(
            "matches",
            MATCH_SCHEMA,
            merge_latest("response_id", "movie_id"),
            timeline="day",
        )

    def prepare(self, pages_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        movie_id = F.explode(F.array_distinct(F.array_compact("film_ids"))).alias(
            "movie_id"
        )
        listed_df = paging.parse_page_contents(pages_df).select(
            "response_id", movie_id, "fetched_at"
        )
        successful_df = responses_df.where(F.col("status") == HTTPStatus.OK).select(
            "movie_id", "fetched_at"
        )
        events_df = listed_df.unionByName(successful_df, allowMissingColumns=True)
        return events_df.withColumn("day", F.col("fetched_at").cast("date"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        is_detail_response = F.col("response_id").isNull()
        new_responses_df = events_df.where(is_detail_response).withColumnRenamed(
            "fetched_at", "next_answer"
        )
        responses_df = self.answers.write(new_responses_df, batch_id)
        listed_df = events_df.where(~is_detail_response).withColumnRenamed(
            "fetched_at", "listed_at"
        )
        listed_df = listed_df.withColumns(
            {"answered_at": F.lit(None).cast("timestamp_ntz"), "is_new": F.lit(True)}
        )
        if batch_id > 0:
            previously_listed_df = self.matches.lookup(
                _explode_join_days(responses_df, -1), batch_id
            )
            responses_df = responses_df.unionByName(
                self.answers.lookup(_explode_join_days(listed_df, 1), batch_id)
            )
            listed_df = listed_df.unionByName(
                previously_listed_df.withColumn("is_new", F.lit(False))
            )

        next_response_at = F.col("next_answer")
        stored_response_at = F.col("answered_at")
        is_within_window = next_response_at <= F.col("listed_at") + F.expr(
            "INTERVAL 24 HOURS"
        )
        first_response_at = F.least(
            stored_response_at, F.when(is_within_window, next_response_at)
        )
        joined_df = join_next_event(
            listed_df, responses_df, "movie_id", "listed_at", "next_answer"
        )
        changed_df = joined_df.where(
            F.col("is_new") | ~first_response_at.eqNullSafe(stored_response_at)
        )
        self.matches.write(
            changed_df.withColumn("answered_at", first_response_at), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("day")


def _explode_join_days(events_df: DataFrame, day_offset: int) -> DataFrame:
    """Return candidate (movie_id, day) join keys for each event's day and the previous (-1) or next (1) day."""
    return events_df.select(
        "movie_id",
        F.explode(F.array("day", F.date_add("day", day_offset))).alias("day"),
    )
