"""Detect schema drift: the fields and types present in the source data, and which ones a load drops."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.records import filter_monthly_chunks
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.schemas import RECORD_SCHEMA
from reelworks.scratch import materialize

DELIVERY_KEY = ["file_name", "landed_at"]
FIELD_KEY = ["path", "json_type"]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def detect_schema_drift(chunks: DataFrame) -> DataFrame:
    """Profile the fields in every delivery of a monthly file, including invalid deliveries.

    For each field ``path`` and ``json_type``, return the number of ``records`` containing it, their ``share``
    of the delivery, whether a load drops the field (``is_dropped``), and when it was first seen.

    Nested objects are traversed to any depth, but arrays are not. Duplicate JSON keys use the last value.
    """
    batch_counts = _count_fields(
        filter_monthly_chunks(chunks).select(*DELIVERY_KEY, "content")
    )
    counts = materialize(
        batch_counts.groupBy(*DELIVERY_KEY, *FIELD_KEY).agg(
            F.sum("records").alias("records")
        )
    )
    # The empty path represents the record itself.
    depth = F.size("path")
    totals = counts.where(depth == 0).select(
        *DELIVERY_KEY, F.col("records").alias("total")
    )
    first_seen = counts.groupBy(*FIELD_KEY).agg(
        F.min("landed_at").alias("first_seen_at")
    )
    fields = join_lookup(counts.where(depth > 0), Lookup.of(totals), DELIVERY_KEY)
    return join_lookup(fields, Lookup.of(first_seen), FIELD_KEY).select(
        *DELIVERY_KEY,
        *FIELD_KEY,
        "records",
        (F.col("records") / F.col("total")).alias("share"),
        ((depth > 1) | ~F.get("path", 0).isin(*RECORD_SCHEMA)).alias("is_dropped"),
        "first_seen_at",
    )


def _count_fields(chunks: DataFrame) -> DataFrame:
    """Count records by delivery, field path and JSON type within each Arrow batch.

    Spark's built-in JSON functions would need one pass over the data per nesting level.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_fields(content: str) -> Iterator[tuple[tuple[str, ...], type]]:
        try:
            elements = json.loads(
                content, parse_int=float, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return
        stack = (
            [((), element) for element in elements if type(element) is dict]
            if type(elements) is list
            else []
        )
        while stack:
            path, value = stack.pop()
            yield path, type(value)
            if type(value) is dict:
                stack += [((*path, key), child) for key, child in value.items()]

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first_index_by_delivery = Counter(), {}
            for row_index, (*delivery_key, content) in enumerate(zip(*batch.columns)):
                first_index = first_index_by_delivery.setdefault(
                    tuple(delivery_key), row_index
                )
                counts.update(
                    (first_index, *field) for field in iter_fields(content.as_py())
                )
            if counts:
                row_indices, paths, py_types = zip(*counts)
                # JSON strings can contain unpaired surrogates, which cannot be encoded as UTF-8.
                paths = [
                    [key.encode(errors="replace").decode() for key in path]
                    for path in paths
                ]
                field_columns = (
                    pa.array(paths, pa.list_(pa.string())),
                    [JSON_TYPES[py_type] for py_type in py_types],
                    [*counts.values()],
                )
                yield pa.record_batch(
                    [*batch.select(DELIVERY_KEY).take([*row_indices]), *field_columns],
                    [*DELIVERY_KEY, *FIELD_KEY, "records"],
                )

    output_schema = "file_name string, landed_at timestamp_ntz, path array<string>, json_type string, records bigint"
    return chunks.mapInArrow(count_per_batch, output_schema)
