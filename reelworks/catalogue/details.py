"""Determine the outcome of revenue requests to the details service.

======================================  ====================  ====================
Response                                With attempts left    On the last attempt
======================================  ====================  ====================
200 with a JSON object                  fetches its revenue   fetches its revenue
429                                     waits, then retries   fails
other 200, other error, timeout, none   fails                 fails
any other status, such as 204           retries               fetches null
======================================  ====================  ====================
"""

from functools import reduce
from http import HTTPStatus
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions import json
from reelworks.sources.service import DEFAULT_WAIT_SECONDS, MAX_ATTEMPTS


def pending_rows(films: DataFrame) -> DataFrame:
    """Return film rows whose revenue has not been fetched. A stored 0 means "not reported"."""
    return films.where(F.col("revenue").isNull())


def pending_films(films: DataFrame) -> DataFrame:
    """Return the distinct ``partition_month`` and ``id`` pairs with missing revenue."""
    return (
        pending_rows(films)
        .where(F.col("id").isNotNull())
        .select("partition_month", "id")
        .distinct()
    )


def get_pending_ids(films: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values with missing revenue in any month."""
    return pending_rows(films).select(F.col("id").alias("movie_id")).dropna().distinct()


def is_throttled(status: Column) -> Column:
    """Return whether the request was rate limited (HTTP 429)."""
    return status == HTTPStatus.TOO_MANY_REQUESTS


def is_error(status: Column) -> Column:
    """Return whether the status is an HTTP error other than rate limiting."""
    return (status >= HTTPStatus.BAD_REQUEST) & ~is_throttled(status)


def wait_seconds(retry_after: Column) -> Column:
    """Parse a digits-only Retry-After header as seconds, falling back to the default wait."""
    header_seconds = F.when(
        retry_after.rlike(r"\A[0-9]+\z"), retry_after.try_cast("bigint")
    )
    return F.coalesce(header_seconds, F.lit(DEFAULT_WAIT_SECONDS))


def compute_fetch_outcomes(
    ids: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Add ``outcome`` ('fetched' or 'failed'), the fetched ``revenue``, the number of ``attempts``,
    ``last_status`` and ``waited_seconds`` to each ``movie_id``.
    """
    return _compute_outcomes(ids, responses, [max_attempts]).drop("max_attempts")


def compute_outcomes_by_limit(
    ids: DataFrame, responses: DataFrame, max_limit: int
) -> DataFrame:
    """Compute fetch outcomes for every ``max_attempts`` from 1 through ``max_limit``."""
    return _compute_outcomes(ids, responses, list(range(1, max_limit + 1)))


def _compute_outcomes(
    ids: DataFrame, responses: DataFrame, attempt_limits: list[int]
) -> DataFrame:
    attempt_numbers = range(1, max(attempt_limits) + 1)

    def is_final(attempt: int) -> Column:
        status = F.col(f"_status_{attempt}")
        is_retryable = (
            is_throttled(status) | _is_inconclusive_status(status)
        ).eqNullSafe(True)
        return ~is_retryable | (F.col("max_attempts") == attempt)

    def get_final_value(field: str) -> Column:
        return F.element_at(
            F.array(*(f"_{field}_{attempt}" for attempt in attempt_numbers)),
            F.col("attempts"),
        )

    waits = [
        F.when(F.col("attempts") > attempt, F.col(f"_wait_{attempt}")).otherwise(0)
        for attempt in attempt_numbers
    ]
    return (
        ids.join(_pivot_attempts(responses, attempt_numbers), "movie_id", "left")
        .withColumn("max_attempts", F.explode(F.lit(attempt_limits)))
        .withColumn(
            "attempts",
            F.coalesce(
                *(F.when(is_final(attempt), attempt) for attempt in attempt_numbers)
            ),
        )
        .select(
            *ids.columns,
            "max_attempts",
            F.when(
                get_final_value("intact")
                | _is_inconclusive_status(get_final_value("status")),
                "fetched",
            )
            .otherwise("failed")
            .alias("outcome"),
            get_final_value("revenue").alias("revenue"),
            "attempts",
            get_final_value("status").alias("last_status"),
            reduce(add, waits).alias("waited_seconds"),
        )
    )


def _is_inconclusive_status(status: Column) -> Column:
    return (status != HTTPStatus.OK) & (status < HTTPStatus.BAD_REQUEST)


def _pivot_attempts(responses: DataFrame, attempt_numbers: range) -> DataFrame:
    """Pivot responses into one fixed-width row per film, with columns named ``_<field>_<attempt>``."""
    status = F.col("status")
    details = F.col("details")
    body = F.when(
        status == HTTPStatus.OK,
        json.parse_strictly(F.col("body"), "struct<revenue variant>"),
    )
    fields = {
        "status": status,
        "intact": details.isNotNull(),
        "revenue": json.as_integer(details["revenue"]),
        "wait": F.when(
            is_throttled(status), wait_seconds(F.col("retry_after"))
        ).otherwise(0),
    }
    parsed = (
        responses.where(F.col("attempt").isin(*attempt_numbers))
        .withColumn("details", body)
        .withColumns(fields)
    )
    # Deduplicate attempts by keeping the first recorded response (lowest response_id).
    return parsed.groupBy("movie_id").agg(
        *(
            F.expr(
                f"min_by({field}, if(attempt = {attempt}, response_id, NULL)) AS _{field}_{attempt}"
            )
            for attempt in attempt_numbers
            for field in fields
        )
    )
