"""The live web service, called from executors.

Each request is a DataFrame row. Requests are sent in sequential batches, each split across ``workers`` tasks
to limit the load on the service. Each batch's responses are persisted immediately, so later actions never
resend requests, and losing an executor only repeats its partitions of one batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelworks.catalogue.paging import (
    LISTING,
    parse_page_headers,
    compute_listing_states,
)
from reelworks.operators.ordering import SLICE_COLUMN, add_slice_ids
from reelworks.schemas import TABLE_SCHEMAS
from reelworks.scratch import materialize, new_scratch_path, stage
from reelworks.sources import http
from reelworks.sources.service import MAX_ATTEMPTS

WORKERS = 8
RESPONSES_PER_BATCH = 200

# Service endpoints, relative to the base URL.
LISTING_ENDPOINT = "/discover/movie?release_date.gte=%s&release_date.lte=%s&page=%d"
GENRES_ENDPOINT = "/genre/movie/list"
DETAILS_ENDPOINT = "/movie/%d"

RESPONSE_SCHEMA = "attempt int, fetched_at timestamp_ntz, status int, retry_after string, body string, is_last boolean"

# Pickle the HTTP module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http)


@dataclass(frozen=True)
class LiveService:
    """Fetches responses through ``client`` with at most ``workers`` concurrent requests."""

    spark: SparkSession
    client: http.Client
    workers: int = WORKERS
    max_attempts: int = MAX_ATTEMPTS

    def listing_pages(self, months: Sequence[date]) -> DataFrame:
        """Fetch each month's first page, then its remaining pages, repeating if the page count grows."""
        month_col = F.explode(F.lit(list(months)).cast("array<date>")).alias(
            "partition_month"
        )
        pages_df = self._pages(
            self.spark.range(1, numPartitions=1).select(
                month_col, F.lit(1).alias("page")
            )
        )
        while not (
            remaining_df := materialize(_get_remaining_pages(pages_df))
        ).isEmpty():
            pages_df = pages_df.unionByName(self._pages(remaining_df))
        return pages_df

    def genre_responses(self) -> DataFrame:
        """Fetch the genre list."""
        responses_df = self._ask(
            self.spark.range(1, numPartitions=1), F.lit(GENRES_ENDPOINT)
        )
        return responses_df.where("is_last").select(*TABLE_SCHEMAS["genre_responses"])

    def detail_responses(self, ids: DataFrame) -> DataFrame:
        """Fetch each film's details, keeping the response from every attempt."""
        responses_df = self._ask(
            ids.select("movie_id"), F.format_string(DETAILS_ENDPOINT, "movie_id")
        )
        return responses_df.select(*TABLE_SCHEMAS["detail_responses"])

    def _pages(self, page_keys_df: DataFrame) -> DataFrame:
        month_col = F.col("partition_month")
        date_range = month_col.cast("string"), F.last_day(month_col).cast("string")
        responses_df = self._ask(
            page_keys_df, F.format_string(LISTING_ENDPOINT, *date_range, "page")
        )
        pages_df = responses_df.where("is_last").withColumn(
            "listing_id", F.unix_date(month_col).cast("bigint")
        )
        return pages_df.select(*TABLE_SCHEMAS["discover_pages"])

    def _ask(self, df: DataFrame, endpoint: Column) -> DataFrame:
        """Request ``endpoint`` for each row and return the persisted responses, one row per attempt."""
        # Partition the staged requests by batch so each batch scans only its own rows.
        requests_df = stage(
            add_slice_ids(df.withColumn("target", endpoint), ["target"]),
            "requests",
            SLICE_COLUMN,
        )
        responses_dir = new_scratch_path(self.spark, "answers")
        # With no requests, run one empty batch so there is still a table to read.
        batch_ids = sorted(
            row[SLICE_COLUMN]
            for row in requests_df.select(SLICE_COLUMN).distinct().collect()
        ) or [0]
        for batch_id in batch_ids:
            batch_df = (
                requests_df.where(F.col(SLICE_COLUMN) == batch_id)
                .drop(SLICE_COLUMN)
                .repartitionByRange(self.workers, "target")
            )
            responses_df = _answered(
                batch_df.sortWithinPartitions("target"), self.client, self.max_attempts
            )
            responses_df.write.parquet(responses_dir, mode="append")
        return self.spark.read.schema(responses_df.schema).parquet(responses_dir)


def _answered(requests: DataFrame, client: http.Client, max_attempts: int) -> DataFrame:
    """Lazily fetch responses, sequentially within each task. Every evaluation of the result resends the requests."""
    schema = StructType([*requests.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def fetch_with_retries(request: dict) -> list[dict]:
        rows = [
            {
                **request,
                **response._asdict(),
                "attempt": attempt,
                "fetched_at": datetime.now(UTC),
            }
            for attempt, response in enumerate(
                client.replies(request["target"], max_attempts), start=1
            )
        ]
        return [{**row, "is_last": row is rows[-1]} for row in rows]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for request in batch.to_pylist()
            for row in fetch_with_retries(request)
        )
        for batch_rows in batched(rows, RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return requests.mapInArrow(fetch_partition, schema).withColumn(
        "response_id", F.xxhash64("target", "attempt", "fetched_at")
    )


def _get_remaining_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages still to fetch for incomplete listings, based on ``total_pages`` of the last page read."""
    headers_df = parse_page_headers(pages_df)
    pending_df = (
        compute_listing_states(headers_df)
        .where(F.col("state") == "waiting")
        .withColumnRenamed("pages_read", "page")
    )
    # The live service has one listing per calendar month, so this side is small enough to broadcast.
    last_page_df = headers_df.join(F.broadcast(pending_df), [*LISTING, "page"])
    remaining_pages = F.sequence(F.col("page") + 1, F.col("total_pages").cast("int"))
    return last_page_df.select(
        "partition_month", F.explode(remaining_pages).alias("page")
    )
