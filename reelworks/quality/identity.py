"""Entity resolution for films entered under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.reports import GENRE_YEAR_KEY
from reelworks.operators.components import connected_components
from reelworks.operators.joins import Lookup, join_lookup


def resolve_identity_groups(films: DataFrame) -> DataFrame:
    """Return each id with its ``group_id`` (the smallest id in its group) and ``group_size``.

    Ids match if they share a poster, or both an original title and a release date. Groups are the
    connected components of those matches.
    """
    films_with_id = films.where(F.col("id").isNotNull())
    components = connected_components(_build_match_edges(films_with_id))
    groups = components.groupBy("component").agg(
        F.min("vertex").alias("group_id"), F.count("*").alias("group_size")
    )
    members = join_lookup(
        components, Lookup.of(groups), ["component"]
    ).withColumnRenamed("vertex", "id")
    return (
        films_with_id.select("id")
        .distinct()
        .join(members, "id", "left")
        .select(
            "id",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def deduplicate_films(genre_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per genre, year and identity group, with the maximum popularity and revenue.

    The group id replaces the film id. Rows with a null id cannot be identified and are dropped.
    """
    max_measures = [
        F.max(measure).alias(measure) for measure in ("popularity", "revenue")
    ]
    # Pre-aggregate by id so that heavily duplicated films do not skew the join.
    by_id = genre_rows.groupBy(*GENRE_YEAR_KEY, "id").agg(*max_measures)
    return (
        by_id.join(groups, "id")
        .groupBy(*GENRE_YEAR_KEY, F.col("group_id").alias("id"))
        .agg(*max_measures)
    )


def _build_match_edges(films: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same match key, forming a star graph rather than all pairs."""
    # Each type of match key has its own prefix, and any null component makes the whole key null.
    poster_key = F.concat(F.lit("poster "), F.nullif("poster_path", F.lit("")))
    date_title_key = F.concat(
        F.col("release_date").cast("string"),
        F.lit(" "),
        F.nullif("original_title", F.lit("")),
    )
    match_keys = films.select(
        "id", F.explode(F.array(poster_key, date_title_key)).alias("clue")
    ).dropna()
    id_ranges = match_keys.groupBy("clue").agg(
        F.min("id").alias("hub"), F.max("id").alias("last")
    )
    shared_keys = id_ranges.where(F.col("hub") < F.col("last")).drop("last")
    return join_lookup(match_keys, Lookup.of(shared_keys), ["clue"]).select(
        F.col("id").alias("a"), F.col("hub").alias("b")
    )
