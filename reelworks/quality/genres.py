"""Audits of the genre dimension against the films that reference it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.genres import has_known_genre
from reelworks.operators.joins import Lookup, broadcast_if_small, join_lookup


def find_unknown_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Return genre ids missing from the dimension, with counts of referencing rows and rows dropped as a result."""
    return (
        _explode_genre_ids(films)
        .join(broadcast_if_small(genres), "genre_id", "anti")
        .withColumn("kept", has_known_genre(F.col("genre_ids"), genres))
        .groupBy("genre_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("nb_films"),
            F.count_if(~F.col("kept")).alias("lost_rows"),
            F.min("partition_month").alias("first_month"),
            F.max("partition_month").alias("last_month"),
        )
    )


def assess_refresh_impact(
    films: DataFrame, stored_genres: DataFrame, listed_genres: DataFrame
) -> DataFrame:
    """Return the genre ids that replacing ``stored_genres`` with ``listed_genres`` would add, remove or change.

    Includes counts of affected rows and films. Dimension entries are also counted, because a duplicate
    join key multiplies film rows.
    """

    def aggregate_entries(genres: DataFrame, prefix: str) -> DataFrame:
        names = F.sort_array(F.collect_list("genre_name")).alias(f"{prefix}_names")
        return (
            genres.dropna(subset="genre_id")
            .groupBy("genre_id")
            .agg(F.count("*").alias(f"{prefix}_entries"), names)
        )

    stored_count = F.col("stored_entries")
    listed_count = F.col("listed_entries")
    has_changed = (stored_count != listed_count) | (
        F.col("stored_names") != F.col("listed_names")
    )
    change_type = (
        F.when(stored_count.isNull(), "added")
        .when(listed_count.isNull(), "removed")
        .when(has_changed, "changed")
    )
    comparison = aggregate_entries(stored_genres, "stored").join(
        aggregate_entries(listed_genres, "listed"), "genre_id", "full"
    )
    changes = Lookup.of(
        comparison.withColumn("change", change_type).dropna(subset="change")
    )
    affected_counts = (
        join_lookup(_explode_genre_ids(films), changes, ["genre_id"], "semi")
        .groupBy("genre_id")
        .agg(F.count("*").alias("row_count"), F.count_distinct("id").alias("nb_films"))
    )
    return changes.rows.join(affected_counts, "genre_id", "left").fillna(0)


def _explode_genre_ids(films: DataFrame) -> DataFrame:
    """Explode each film row into one row per distinct, non-null ``genre_id``."""
    return films.withColumn(
        "genre_id", F.explode(F.array_distinct("genre_ids"))
    ).dropna(subset="genre_id")
