"""Resolve revenue corrections, which arrive in batches as parallel arrays of film ids and revenues.

For each film and month, the latest ``sent_at`` takes precedence. Ties are broken by highest batch
id, then highest array position. A null revenue is a valid correction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.periods import build_validity_periods

FILM_MONTH_KEY = ["partition_month", "movie_id"]
PRECEDENCE_COLUMNS = ["sent_at", "batch_id", "position"]


def explode_corrections(batches: DataFrame) -> DataFrame:
    """Return one row per array ``position`` with a non-null ``movie_id``, padding missing revenues with nulls."""
    revenues = F.coalesce("revenues", F.array()).alias("revenue")
    zipped = F.arrays_zip(F.col("movie_ids").alias("movie_id"), revenues)
    corrections = batches.select(
        "*", F.posexplode(zipped).alias("position", "pair")
    ).select("*", "pair.*")
    return corrections.where(F.col("movie_id").isNotNull()).select(
        *FILM_MONTH_KEY, *PRECEDENCE_COLUMNS, "revenue"
    )


def latest_correction_agg(as_of: Column | None = None) -> Column:
    """Return an aggregate that selects the latest correction as a struct, optionally as of a given time."""
    correction = F.struct(*PRECEDENCE_COLUMNS, "revenue")
    return F.max(
        correction if as_of is None else F.when(F.col("sent_at") <= as_of, correction)
    )


def get_latest_corrections(batches: DataFrame) -> DataFrame:
    """Return the current ``revenue`` for each corrected ``partition_month`` and ``id``."""
    return resolve_effective_revenue(explode_corrections(batches))


def resolve_effective_revenue(
    corrections: DataFrame, as_of_times: Sequence[Column] | None = None
) -> DataFrame:
    """Resolve corrections to the effective ``revenue`` for each ``partition_month`` and ``id``.

    With ``as_of_times``, return a ``figures`` array column instead. It has one element per time: a struct with
    the nullable ``revenue`` in effect at that time, or null if no correction had been sent yet.
    """
    if as_of_times is None:
        revenue_agg = latest_correction_agg()["revenue"].alias("revenue")
    else:
        revenues = F.array(
            *(
                latest_correction_agg(as_of).dropFields(*PRECEDENCE_COLUMNS)
                for as_of in as_of_times
            )
        )
        revenue_agg = revenues.cast("array<struct<revenue bigint>>").alias("figures")
    return (
        corrections.groupBy(*FILM_MONTH_KEY)
        .agg(revenue_agg)
        .withColumnRenamed("movie_id", "id")
    )


def build_revenue_periods(batches: DataFrame) -> DataFrame:
    """Build numbered revenue validity periods for each month and film.

    Each period ends where the next begins, and the last is open-ended.
    """
    revenues = (
        explode_corrections(batches)
        .groupBy(*FILM_MONTH_KEY, F.col("sent_at").alias("valid_from"))
        .agg(latest_correction_agg()["revenue"].alias("revenue"))
    )
    return build_validity_periods(revenues, FILM_MONTH_KEY, "revenue")
