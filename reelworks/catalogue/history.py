"""Track each film across the monthly partitions in which it appears."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.stats import safe_divide


def current_films(films: DataFrame) -> DataFrame:
    """Return each film's latest row, preferring the highest vote count, with its last reported revenue."""
    latest = F.max(
        F.struct("partition_month", "vote_count", "popularity", "title", "release_date")
    )
    last_reported = F.max(
        F.when(F.col("revenue") > 0, F.struct("partition_month", "revenue"))
    )
    return (
        films.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            *(
                latest[name].alias(name)
                for name in ("title", "release_date", "popularity", "vote_count")
            ),
            last_reported["revenue"].alias("revenue"),
            F.min("partition_month").alias("first_month"),
            F.max("partition_month").alias("last_month"),
        )
    )


def compute_popularity_changes(films: DataFrame) -> DataFrame:
    """Compute popularity and vote changes since each film's previous listed month, omitting its first month."""
    monthly = (
        films.where(F.col("id").isNotNull())
        .groupBy("id", "partition_month")
        .agg(
            F.max("popularity").alias("popularity"),
            F.max("vote_count").cast("bigint").alias("votes"),
        )
    )
    # The aggregation above leaves one row per film and calendar month, regardless of duplicates.
    film_window = Window.partitionBy("id").orderBy("partition_month")
    previous_popularity = F.lag("popularity").over(film_window)
    return monthly.select(
        "id",
        "partition_month",
        F.lag("partition_month").over(film_window).alias("previous_month"),
        "popularity",
        previous_popularity.alias("previous_popularity"),
        safe_divide(F.col("popularity"), previous_popularity).alias("popularity_ratio"),
        (F.col("votes") - F.lag("votes").over(film_window)).alias("new_votes"),
    ).where(F.col("previous_month").isNotNull())
