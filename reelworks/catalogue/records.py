"""Validate landed JSON and parse it into film rows.

A record is valid if it is an object whose fourteen film fields are each missing, null or of their
column's type and range, and whose release date is '' or a real date. A chunk is valid if it is a
JSON array of valid records. A delivery is valid if all its chunks are.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions import json
from reelworks.functions.dates import iso_date, landing_month
from reelworks.schemas import RECORD_SCHEMA, Schema, to_struct_ddl

RAW_RECORD_SCHEMA: Schema = {**RECORD_SCHEMA, "release_date": "string"}
STRING_FIELDS = [
    name for name, data_type in RAW_RECORD_SCHEMA.items() if data_type == "string"
]
DOUBLE_FIELDS = [
    name for name, data_type in RAW_RECORD_SCHEMA.items() if data_type == "double"
]

# Matches strings that may be non-string JSON values coerced by Spark into a string column.
MAYBE_NON_STRING_PATTERN = (
    r"(?s)\A(?:true|false|-?[0-9.]+(?:[eE][-+]?[0-9]+)?|\"-?Infinity\"|[\[{].*[\]}])\z"
)


def parse_valid_records(content: Column) -> Column:
    """Parse a chunk into records, leaving dates as strings. Return null if the chunk is invalid."""
    return json.let(
        _parse_typed_records(content),
        lambda records: F.when(_get_chunk_error(content, records).isNull(), records),
    )


def get_record_error(record_json: Column) -> Column:
    """Validate the JSON of one array element, returning 'bad_type', 'bad_date', or null if it is valid."""
    array_json = F.concat(F.lit("["), record_json, F.lit("]"))
    return json.let(
        _parse_typed_records(array_json),
        lambda records: _get_chunk_error(array_json, records),
    )


def _parse_typed_records(content: Column) -> Column:
    return json.parse_strictly(content, f"array<{to_struct_ddl(RAW_RECORD_SCHEMA)}>")


def _get_chunk_error(content: Column, records: Column) -> Column:
    """Return a chunk's validation error, or null, given its raw ``content`` and typed ``records``."""

    def is_null_or_out_of_range(record: Column) -> Column:
        return record.isNull() | (
            F.greatest(*(F.abs(record[name]) for name in DOUBLE_FIELDS)) == float("inf")
        )

    def may_have_coerced_value(record: Column) -> Column:
        return reduce(
            or_,
            [record[name].rlike(MAYBE_NON_STRING_PATTERN) for name in STRING_FIELDS],
        )

    def has_non_string_value(record: Column) -> Column:
        values = F.array(*(record[name] for name in STRING_FIELDS))
        return F.exists(
            values, lambda value: ~(json.is_absent(value) | json.is_string(value))
        )

    def has_invalid_date(record: Column) -> Column:
        return (record["release_date"] != "") & iso_date(
            record["release_date"]
        ).isNull()

    # Typed parsing coerces any value in a string field, so reparse the few ambiguous chunks as variants.
    variant_records = json.parse_strictly(
        content, f"array<{json.variant_struct_type(STRING_FIELDS)}>"
    )
    was_coerced = F.when(
        F.exists(records, may_have_coerced_value),
        F.coalesce(F.exists(variant_records, has_non_string_value), F.lit(True)),
    )
    has_bad_type = (
        records.isNull() | F.exists(records, is_null_or_out_of_range) | was_coerced
    )
    return F.when(has_bad_type, "bad_type").when(
        F.exists(records, has_invalid_date), "bad_date"
    )


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Replace ``content`` with ``records`` and ``record_count``, both null for an invalid chunk."""
    parsed = chunks.withColumn("records", parse_valid_records(F.col("content"))).drop(
        "content"
    )
    return parsed.withColumn("record_count", F.array_size("records"))


def delivery_total_aggs() -> list[Column]:
    """Return aggregates counting invalid chunks (``unsound_chunks``) and records in valid ones (``record_count``)."""
    return [
        F.count_if(F.col("record_count").isNull()).alias("unsound_chunks"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
    ]


def explode_film_rows(parsed_chunks: DataFrame) -> DataFrame:
    """Explode parsed chunks into one film row per record, keeping duplicates and leaving revenue null.

    Each row is assigned to the requested month's partition, regardless of its release date.
    """
    return to_film_rows(parsed_chunks.select(F.inline("records"), "partition_month"))


def to_film_rows(records: DataFrame) -> DataFrame:
    """Convert already exploded records to film rows with null revenue."""
    return records.select(*RECORD_SCHEMA, "partition_month").withColumns(
        {
            "release_date": F.col("release_date").try_cast("date"),
            "genre_ids": coalesce_genre_ids(F.col("genre_ids")),
            "revenue": F.lit(None).cast("bigint"),
        }
    )


def coalesce_genre_ids(genre_ids: Column) -> Column:
    """Replace a null ``genre_ids`` array with an empty one."""
    return F.coalesce(genre_ids, F.array().cast(RECORD_SCHEMA["genre_ids"]))


def preview_records(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per JSON array element, valid or not, with a few raw fields and any ``extra_columns``.

    Missing and wrongly typed fields are null.
    """
    parsers = {
        "id": json.as_integer,
        "title": json.as_text,
        "release_date": json.as_text,
        "popularity": json.as_number,
    }
    records = chunks.select(
        *extra_columns,
        F.explode(json.parse_object_array(F.col("content"), parsers)).alias("record"),
    )
    return records.select(
        *extra_columns,
        *(parse(F.col("record")[name]).alias(name) for name, parse in parsers.items()),
    )


def filter_monthly_chunks(chunks: DataFrame) -> DataFrame:
    """Derive ``partition_month`` from the file name, dropping chunks with unrecognized file names."""
    with_month = chunks.withColumn("partition_month", landing_month(F.col("file_name")))
    return with_month.where(F.col("partition_month").isNotNull())


def latest_deliveries(chunks: DataFrame) -> DataFrame:
    """Keep the chunks from the latest delivery for each ``partition_month``.

    Input without ``landed_at`` is a folder's current contents. It has no earlier deliveries and is returned as is.
    """
    if "landed_at" not in chunks.columns:
        return chunks
    latest = chunks.groupBy("partition_month").agg(
        F.max("landed_at").alias("landed_at")
    )
    # The lookup has at most one row per calendar month, so broadcast it to avoid shuffling chunk contents.
    return chunks.join(F.broadcast(latest), ["partition_month", "landed_at"], "semi")
