"""Audits of revenue fetching, corrections and coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue import cleaning, details
from reelworks.catalogue.corrections import get_latest_corrections
from reelworks.catalogue.grains import Catalogue
from reelworks.catalogue.reports import GENRE_YEAR_KEY

MAX_ATTEMPT_LIMIT = 5


def sweep_retry_limits(
    ids: DataFrame, responses: DataFrame, max_limit: int = MAX_ATTEMPT_LIMIT
) -> DataFrame:
    """Compute the request count, total wait time and number of films fetched for each attempt limit."""
    return (
        details.compute_outcomes_by_limit(ids, responses, max_limit)
        .groupBy("max_attempts")
        .agg(
            F.count("*").alias("films"),
            F.sum("attempts").alias("requests"),
            F.sum("waited_seconds").alias("waited_seconds"),
            F.count_if(F.col("outcome") == "fetched").alias("fetched"),
            F.count_if(F.col("revenue") > 0).alias("with_revenue"),
        )
    )


def audit_corrections(batches: DataFrame, films: DataFrame) -> DataFrame:
    """Report each month's correction batch issues and their impact on films, before corrections are applied.

    A batch is *ragged* if its arrays differ in length. A film is *erased* if it would lose its reported
    revenue. ``revenue_change`` counts each stored film once, using its maximum reported revenue.
    """

    def array_size_or_zero(column: str) -> Column:
        return F.coalesce(F.array_size(column), F.lit(0))

    distinct_batches = batches.groupBy("partition_month", "batch_id").agg(
        F.count("*").alias("copies"),
        F.bool_or(
            array_size_or_zero("movie_ids") != array_size_or_zero("revenues")
        ).alias("ragged"),
    )
    batch_stats = distinct_batches.groupBy("partition_month").agg(
        F.count("*").alias("batches"),
        F.sum(F.col("copies") - 1).alias("repeated_batches"),
        F.count_if("ragged").alias("ragged_batches"),
    )
    reported_revenue = F.greatest("revenue", F.lit(0))
    previous_revenue = F.col("before")
    stored_revenues = films.groupBy("partition_month", "id").agg(
        F.max(reported_revenue).alias("before")
    )
    correction_impact = (
        get_latest_corrections(batches)
        .join(stored_revenues, ["partition_month", "id"], "left")
        .groupBy("partition_month")
        .agg(
            F.count("*").alias("films"),
            F.count_if(previous_revenue.isNull()).alias("unmatched_films"),
            F.count_if((previous_revenue > 0) & (reported_revenue == 0)).alias(
                "erased_films"
            ),
            F.sum(reported_revenue - previous_revenue).alias("revenue_change"),
        )
    )
    return batch_stats.join(correction_impact, "partition_month", "left").fillna(0)


def compute_revenue_coverage(catalogue: Catalogue) -> DataFrame:
    """Count films with reported revenue per genre and year, and compare their popularity with the rest.

    The reports include only films with revenue, so a large popularity gap indicates selection bias.
    """
    recent_films = cleaning.filter_released_since(
        catalogue.films.dropna(subset="id"), catalogue.first_year
    )
    films = (
        cleaning.join_genre_names(
            cleaning.explode_genre_ids(recent_films), catalogue.genres
        )
        .groupBy("genre_name", F.year("release_date").alias("release_year"), "id")
        .agg(F.max("revenue").alias("revenue"), F.max("popularity").alias("popularity"))
    )
    has_revenue = (F.col("revenue") > 0).eqNullSafe(True)
    popularity = F.col("popularity")
    return films.groupBy(*GENRE_YEAR_KEY).agg(
        F.count("*").alias("nb_films"),
        F.count_if(has_revenue).alias("reporting_films"),
        F.count_if(F.col("revenue").isNull()).alias("pending_films"),
        F.avg(F.when(has_revenue, popularity)).alias("reporting_popularity"),
        F.avg(F.when(~has_revenue, popularity)).alias("other_popularity"),
    )
