"""Factories for small test inputs. Each builds a row with typical defaults that tests can override."""

import json
from collections.abc import Callable, Iterable
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from reelworks.months import file_name
from reelworks.schemas import TABLE_SCHEMAS
from reelworks.sources.tables import create_dataframe

OCTOBER, NOVEMBER, DECEMBER = (date(2025, month, 1) for month in (10, 11, 12))
NOON = datetime(2026, 1, 1, 12)
GENRES = [
    {"genre_id": genre_id, "genre_name": name}
    for genre_id, name in {
        28: "Action",
        12: "Adventure",
        18: "Drama",
        53: "Thriller",
        10770: "TV Movie",
    }.items()
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

_serial = count(1)


def record(film_id, **overrides) -> dict:
    measures = {"popularity": 10.0, "vote_average": 7.0, "vote_count": 100}
    attributes = {
        "id": film_id,
        "title": f"Film {film_id}",
        "release_date": "2025-03-15",
        "genre_ids": [28],
    }
    return attributes | measures | overrides


def make_film(film_id, **overrides) -> dict:
    return (
        record(
            film_id,
            release_date=date(2025, 3, 15),
            partition_month=DECEMBER,
            revenue=1000,
        )
        | overrides
    )


def page(
    page_number, total_pages, results=(), month=DECEMBER, listing=1, **overrides
) -> dict:
    body = json.dumps(
        {"page": page_number, "results": list(results), "total_pages": total_pages},
        ensure_ascii=False,
    )
    return (
        response(body)
        | {"listing_id": listing, "partition_month": month, "page": page_number}
        | overrides
    )


def make_chunk(content, month=DECEMBER, landed_at=NOON, **overrides) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "chunk_id": next(_serial),
        "file_name": file_name(month),
        "landed_at": landed_at,
        "content": text,
    } | overrides


def make_detail_response(
    film_id, attempt=1, status=200, revenue=500, **overrides
) -> dict:
    return (
        response({"revenue": revenue}, status)
        | {"movie_id": film_id, "attempt": attempt}
        | overrides
    )


def response(body, status=200, fetched_at=NOON) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": next(_serial),
        "fetched_at": fetched_at,
        "status": status,
        "body": text,
    }


def make_correction(
    film_ids, revenues, month=DECEMBER, sent_at=NOON, **overrides
) -> dict:
    array_columns = {"movie_ids": film_ids, "revenues": revenues}
    return (
        {"batch_id": next(_serial), "partition_month": month, "sent_at": sent_at}
        | array_columns
        | overrides
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, rows: Iterable[tuple], **schema: str) -> DataFrame:
    return create_dataframe(spark, list(rows), schema)


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    data_type: str,
    values: list,
) -> list:
    """Apply a column expression to each value and collect the results."""
    input_df = make_df(spark, zip(values), value=data_type)
    return [row[0] for row in input_df.select(expression(input_df.value)).collect()]


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    snapshot_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            snapshot_dir / f"{table_name}.parquet",
        )
    return str(snapshot_dir)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(uri: str) -> set[Path]:
    """Return the current data files under a local URI. Every write generates new file names."""
    return {
        part_file
        for part_file in local_path(uri).rglob("part-*")
        if "_exchanges" not in part_file.parts
    }
