"""Build the genre dimension from service responses and query it."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions import json


def get_latest_genre_list(responses: DataFrame) -> DataFrame | None:
    """Return the genres in the latest valid response, including duplicates, or None if no response is valid.

    Ids that are not 32-bit integers and names that are not strings become null.
    """
    valid_df = _parse_valid_responses(responses)
    latest = (
        valid_df.orderBy(F.desc("fetched_at"), F.desc("response_id"))
        .select("response_id")
        .first()
    )
    if latest is None:
        return None
    entries = valid_df.where(F.col("response_id") == latest.response_id).select(
        F.explode("entries").alias("entry")
    )
    return entries.select(
        json.as_integer(F.try_variant_get("entry", "$.id", "variant"))
        .try_cast("int")
        .alias("genre_id"),
        json.as_text(F.try_variant_get("entry", "$.name", "variant")).alias(
            "genre_name"
        ),
    )


def _parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that can replace the dimension, with their parsed ``entries``.

    A valid response has status 200 and a JSON object body in which every genre has ``id`` and ``name``
    keys, even if their values are null. A missing or null genre list is treated as empty.
    """

    def has_required_keys(entry: Column) -> Column:
        id_field, name_field = (
            F.try_variant_get(entry, path, "variant") for path in ("$.id", "$.name")
        )
        return id_field.isNotNull() & name_field.isNotNull()

    def extract_entries(body: Column) -> Column:
        genre_list = F.when(
            json.is_absent(body["genres"]), F.parse_json(F.lit("[]"))
        ).otherwise(body["genres"])
        return F.when(body.isNotNull(), genre_list.try_cast("array<variant>"))

    body = json.parse_strictly(F.col("body"), json.variant_struct_type(["genres"]))
    return (
        responses.where(F.col("status") == HTTPStatus.OK)
        .select(
            "response_id",
            "fetched_at",
            json.let(body, extract_entries).alias("entries"),
        )
        .where(F.forall("entries", has_required_keys))
    )


def collect_genre_names(genres: DataFrame, limit: int) -> list[str] | None:
    """Collect the distinct names in code-point order, or return None if more than ``limit`` rows have a name."""
    rows = genres.select("genre_name").dropna().take(limit + 1)
    return sorted({row.genre_name for row in rows}) if len(rows) <= limit else None


def has_known_genre(genre_ids: Column, genres: DataFrame) -> Column:
    """Return whether any of ``genre_ids`` exists in the dimension. The result is never null."""
    # The dimension comes from a single service response, so its ids fit in one array value.
    known_ids = genres.agg(F.collect_set("genre_id")).scalar()
    return F.coalesce(F.arrays_overlap(genre_ids, known_ids), F.lit(False))
