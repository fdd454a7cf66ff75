"""Row-by-row Python reference implementation of the catalogue's rules, sharing no code with the library or its SQL."""

import json
import re
import statistics
from calendar import monthrange
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

MEASURE_COLUMNS = ["popularity", "revenue", "vote_average", "vote_count"]
TEXT_COLUMNS = [
    "title",
    "original_title",
    "original_language",
    "overview",
    "release_date",
    "backdrop_path",
    "poster_path",
]


def group_by(rows: Iterable, *keys: str | Callable) -> dict[object, list]:
    groups = defaultdict(list)
    get_key = keys[0] if callable(keys[0]) else attrgetter(*keys)
    for row in rows:
        groups[get_key(row)].append(row)
    return groups


def changed(row: Row, **overrides) -> Row:
    return Row(**vars(row) | overrides)


def values(rows: Iterable, column: str) -> list:
    return [value for row in rows if (value := getattr(row, column)) is not None]


def max_value(rows: Iterable, column: str):
    return max(values(rows, column), default=None)


def mean(rows: Iterable, column: str) -> float | None:
    return (
        float(statistics.mean(non_null_values))
        if (non_null_values := values(rows, column))
        else None
    )


def distinct(rows: Iterable, column: str = "id") -> int:
    return len(set(map(repr, values(rows, column))))


def pearson(xs: list, ys: list) -> float | None:
    """Compute the Pearson correlation, shifting each series to start at 0 to preserve precision for nearly equal values."""
    shifted = ([value - series[0] for value in series] for series in (xs, ys))
    return (
        statistics.correlation(*shifted)
        if len(set(xs)) > 1 and len(set(ys)) > 1
        else None
    )


def correlation(rows: list) -> float | None:
    return pearson(values(rows, "popularity"), values(rows, "revenue"))


def nulls_last(*sort_keys) -> list:
    return [(key is None, key) for key in sort_keys]


def nulls_first(*sort_keys) -> list:
    return [(key is not None, key) for key in sort_keys]


def try_parse_json(text: str | None, expected_type: type):
    """Parse JSON, returning None if it is malformed or not of the expected type."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if type(value) is expected_type else None


def try_parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def month_end(month: date) -> date:
    return month.replace(day=monthrange(month.year, month.month)[1])


def format_file_name(month: date) -> str:
    return f"movies_{month}_{month_end(month)}.json"


def parse_file_month(file_name: str) -> date | None:
    start_date = try_parse_date(file_name[7:17])
    return (
        start_date
        if start_date
        and start_date.day == 1
        and file_name == format_file_name(start_date)
        else None
    )


def is_integer(value, bits: int = 64) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def id_of(record) -> int | None:
    return (
        record["id"] if type(record) is dict and is_integer(record.get("id")) else None
    )


FIELD_VALIDATORS = {
    "id": is_integer,
    "vote_count": lambda value: is_integer(value, 32),
    "genre_ids": lambda value: type(value) is list
    and all(genre_id is None or is_integer(genre_id, 32) for genre_id in value),
    **dict.fromkeys(TEXT_COLUMNS, lambda value: type(value) is str),
    **dict.fromkeys(
        ["popularity", "vote_average"], lambda value: type(value) in (int, float)
    ),
    **dict.fromkeys(["adult", "video"], lambda value: type(value) is bool),
}


def fault(record) -> str | None:
    if type(record) is not dict or any(
        record.get(field) is not None and not FIELD_VALIDATORS[field](record[field])
        for field in FIELD_VALIDATORS
    ):
        return "bad_type"
    return (
        "bad_date"
        if record.get("release_date") and not try_parse_date(record["release_date"])
        else None
    )


class ReferenceTables:
    """Lazily load a snapshot's tables as lists of rows and compute derived datasets."""

    def __init__(self, snapshot_dir: str):
        self.folder = snapshot_dir

    def __getattr__(self, table_name: str) -> list[Row]:
        setattr(
            self,
            table_name,
            [
                Row(**row)
                for row in pq.read_table(
                    f"{self.folder}/{table_name}.parquet"
                ).to_pylist()
            ],
        )
        return getattr(self, table_name)

    def by_genre(self, films: Iterable[Row]) -> list[Row]:
        return [
            changed(
                film, genre_name=genre.genre_name, release_year=film.release_date.year
            )
            for film in films
            if film.release_date and film.release_date.year >= 2018
            for genre_id in film.genre_ids or []
            for genre in self.genres
            if genre_id is not None and genre.genre_id == genre_id
        ]

    @cached_property
    def genre_rows(self) -> list[Row]:
        return self.by_genre(
            film
            for film in self.movie
            if film.popularity is not None and (film.revenue or 0) > 0
        )

    @cached_property
    def titles(self) -> list[Row]:
        titles = []
        for (film_id, title, year), rows in group_by(
            self.genre_rows, "id", "title", "release_year"
        ).items():
            genre_names = sorted(set(values(rows, "genre_name")))
            max_measures = {
                column: max_value(rows, column) for column in MEASURE_COLUMNS
            }
            genres = ", ".join(genre_names) if genre_names else None
            titles.append(
                Row(
                    id=film_id,
                    title=title,
                    release_year=year,
                    names=genre_names,
                    genres=genres,
                    **max_measures,
                )
            )
        return titles

    @cached_property
    def genre_titles(self) -> list[Row]:
        return [
            changed(title, genre_name=name)
            for title in self.titles
            for name in title.names
        ]

    @cached_property
    def chunks(self) -> list[Row]:
        return [
            changed(
                chunk,
                month=parse_file_month(chunk.file_name),
                records=try_parse_json(chunk.content, list),
            )
            for chunk in self.landing_chunks
        ]

    @cached_property
    def latest_deliveries(self) -> dict[date, list[Row]]:
        chunks_by_month = group_by(self.chunks, "month")
        return {
            month: group_by(chunks, "landed_at")[max_value(chunks, "landed_at")]
            for month, chunks in chunks_by_month.items()
            if month
        }

    @cached_property
    def pages(self) -> list[Row]:
        bodies = [
            (page, try_parse_json(page.body, dict) if page.status == 200 else None)
            for page in self.discover_pages
        ]
        parsed_pages = [
            (page, body, (body or {}).get("results")) for page, body in bodies
        ]
        return [
            changed(page, body=body, results=results if type(results) is list else [])
            for page, body, results in parsed_pages
        ]

    def fetch(self, film_id: int, max_attempts: int = 3) -> Row:
        """Simulate a client fetching a film's details, with retries, by replaying the recorded responses."""
        responses = {
            response.attempt: response
            for response in self.detail_responses
            if response.movie_id == film_id
        }
        wait_seconds = 0
        for attempt in range(1, max_attempts + 1):
            status = responses[attempt].status if attempt in responses else None
            body = (
                try_parse_json(responses[attempt].body, dict) if status == 200 else None
            )
            is_inconclusive = status not in (None, 200) and status < 400
            if attempt == max_attempts or not (is_inconclusive or status == 429):
                break
            if status == 429:
                retry_after = responses[attempt].retry_after or ""
                wait_seconds += (
                    int(retry_after) if re.fullmatch("[0-9]+", retry_after) else 1
                )
        revenue = body["revenue"] if body and is_integer(body.get("revenue")) else None
        return Row(
            fetched=is_inconclusive or body is not None,
            revenue=revenue,
            attempts=attempt,
            waited=wait_seconds,
        )


def make_registry_decorator(registry: dict) -> Callable:
    """Create a decorator that registers, by query, the function computing its expected rows from ``ReferenceTables``."""
    return lambda query: lambda reference_fn: registry.setdefault(query, reference_fn)
