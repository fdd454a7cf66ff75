"""Explicit schema definitions. The library never infers a schema from source data."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Fields of a film record as returned by the API, mapped to their column types.
RECORD_SCHEMA: Schema = {
    "id": "bigint",
    "title": "string",
    "original_title": "string",
    "original_language": "string",
    "overview": "string",
    "release_date": "date",
    "genre_ids": "array<int>",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "int",
    "adult": "boolean",
    "backdrop_path": "string",
    "poster_path": "string",
    "video": "boolean",
}
MOVIE_SCHEMA: Schema = {**RECORD_SCHEMA, "partition_month": "date", "revenue": "bigint"}
MEASURES = ("popularity", "revenue", "vote_average", "vote_count")

# Snapshot tables: the two warehouse tables, then recorded API responses, landed files and saved views.
TABLE_SCHEMAS: Mapping[str, Schema] = {
    "movie": MOVIE_SCHEMA,
    "genres": {"genre_id": "int", "genre_name": "string"},
    "discover_pages": {
        "response_id": "bigint",
        "listing_id": "bigint",
        "partition_month": "date",
        "page": "int",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    "landing_chunks": {
        "chunk_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    "detail_responses": {
        "response_id": "bigint",
        "movie_id": "bigint",
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "retry_after": "string",
        "body": "string",
    },
    "revenue_batches": {
        "batch_id": "bigint",
        "partition_month": "date",
        "sent_at": "timestamp_ntz",
        "movie_ids": "array<bigint>",
        "revenues": "array<bigint>",
    },
    "genre_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    "dashboard_views": {
        "view_id": "bigint",
        "year_from": "int",
        "year_to": "int",
        "genre_names": "array<string>",
        "titles": "array<string>",
    },
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL column list, such as ``id bigint, title string``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Format the schema as a DDL struct type."""
    return f"struct<{to_ddl(schema)}>"
