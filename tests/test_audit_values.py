"""Test audit queries against pure-Python reference implementations and hand-computed rows. Malformed JSON is synthetic."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest

from reelworks.plans.queries import latest_film_snapshot
from reelworks.quality import queries
from tests import plain
from tests.compare import assert_rows_equal
from tests.plain import (
    Row,
    correlation,
    distinct,
    fault,
    max_value,
    group_by,
    id_of,
    mean,
    nulls_first,
    make_registry_decorator,
    values,
)
from tests.rows import NOON, make_detail_response, make_chunk, make_film, page

EXPECTED = {}
register_expected = make_registry_decorator(EXPECTED)


def get_distinct_ids(records) -> set[int]:
    return set(map(id_of, records)) - {None}


def get_pending_ids(films) -> set[int]:
    return set(values((film for film in films if film.revenue is None), "id"))


def has_known_genre(tables, film) -> bool:
    return not set(values(tables.genres, "genre_id")).isdisjoint(film.genre_ids or [])


@register_expected(queries.paging_audit)
def paging(tables):
    def get_total_pages(page):
        return 1 if page.body.get("total_pages") is None else page.body["total_pages"]

    for month, pages in group_by(tables.pages, "partition_month").items():
        valid_pages = [page for page in pages if page.body is not None]
        inconsistent_listings = sum(
            len(set(map(get_total_pages, group))) > 1
            for group in group_by(valid_pages, "listing_id").values()
        )
        records = [record for page in valid_pages for record in page.results]
        film_count = len(get_distinct_ids(records))
        id_count = sum(id_of(record) is not None for record in records)
        page_stats = (
            distinct(pages, "listing_id"),
            len(pages),
            len(pages) - len(valid_pages),
        )
        yield month, *page_stats, inconsistent_listings, len(
            records
        ), film_count, id_count - film_count


@register_expected(queries.landing_inventory)
def inventory(tables):
    for (name, landed_at, month), chunks in group_by(
        tables.chunks, "file_name", "landed_at", "month"
    ).items():
        arrays = values(chunks, "records")
        is_current = all(
            other.landed_at <= landed_at
            for other in tables.chunks
            if other.file_name == name
        )
        previously_landed_months = values(
            (other for other in tables.chunks if other.landed_at < landed_at), "month"
        )
        is_late = month is not None and any(
            other > month for other in previously_landed_months
        )
        yield name, landed_at, month, len(chunks), len(chunks) - len(arrays), sum(
            map(len, arrays)
        ), is_current, is_late


@register_expected(queries.landing_quarantine)
def quarantine(tables):
    for chunk in tables.chunks:
        reasons = (
            [(0, "bad_json")]
            if chunk.records is None
            else enumerate(map(fault, chunk.records), 1)
        )
        yield from (
            (chunk.chunk_id, position, chunk.file_name, reason)
            for position, reason in reasons
            if reason
        )


@register_expected(queries.landing_schema_drift)
def drift(tables):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }

    def walk_fields(record: dict, *parent_path: str):
        for key, value in record.items():
            yield (*parent_path, key), json_types.get(type(value), "number")
            yield from (
                walk_fields(value, *parent_path, key) if type(value) is dict else ()
            )

    first_seen = {}
    deliveries = group_by(
        (chunk for chunk in tables.chunks if chunk.month), "landed_at", "file_name"
    )
    for (landed_at, name), chunks in sorted(deliveries.items()):
        records = [
            record
            for array in values(chunks, "records")
            for record in array
            if type(record) is dict
        ]
        for (path, json_type), count in Counter(
            field for record in records for field in walk_fields(record)
        ).items():
            drift_info = len(path) > 1 or path[
                0
            ] not in plain.FIELD_VALIDATORS, first_seen.setdefault(
                (path, json_type), landed_at
            )
            yield name, landed_at, list(path), json_type, count, count / len(
                records
            ), *drift_info


@register_expected(queries.month_calendar)
def calendar(tables):
    stored = group_by(tables.movie, "partition_month")
    landed = group_by(tables.chunks, "month")
    for month in (
        date(year, month_number, 1)
        for year in range(2015, 2026)
        for month_number in range(1, 13)
    ):
        counts = len(stored[month]), len(stored[month]) - len(
            values(stored[month], "revenue")
        )
        state = "loaded" if stored[month] else "landed" if landed[month] else "missing"
        yield month, plain.month_end(month), plain.format_file_name(month), max_value(
            landed[month], "landed_at"
        ), *counts, state


@register_expected(queries.reload_diff)
def differences(tables):
    def normalize_rows(rows: list[dict]) -> set:
        columns = ["title", "popularity", "vote_average", "vote_count"]
        release_dates = [str(row.get("release_date") or "") for row in rows]
        return {
            (release_date, *map(row.get, columns), *(row.get("genre_ids") or []))
            for release_date, row in zip(release_dates, rows)
        }

    for month, chunks in tables.latest_deliveries.items():
        if all(
            chunk.records is not None and not any(map(fault, chunk.records))
            for chunk in chunks
        ):
            landed = group_by(
                (record for chunk in chunks for record in chunk.records), id_of
            )
            stored = group_by(
                (vars(film) for film in tables.movie if film.partition_month == month),
                id_of,
            )
            for film_id in {*landed, *stored} - {None}:
                old, new = stored[film_id], landed[film_id]
                if normalize_rows(old) != normalize_rows(new):
                    yield month, film_id, (
                        "added" if not old else "changed" if new else "removed"
                    ), len(old), len(new)


@register_expected(queries.monthly_load_counts)
def load_counts(tables):
    for month, films in group_by(tables.movie, "partition_month").items():
        pending_ids = get_pending_ids(films)
        yield month, len(films), len(pending_ids), sum(
            tables.fetch(film_id).fetched for film_id in pending_ids
        )


@register_expected(queries.cleaning_funnel)
def funnel(tables):
    rules = {
        "no_date": lambda film: film.release_date is None,
        "revenue_pending": lambda film: film.revenue is None,
        "no_revenue": lambda film: film.revenue <= 0,
        "no_popularity": lambda film: film.popularity is None,
        "no_genre": lambda film: not film.genre_ids,
        "unknown_genre": lambda film: not has_known_genre(tables, film),
        "too_old": lambda film: film.release_date.year < 2018,
        "kept": lambda film: True,
    }
    for month, films in group_by(tables.movie, "partition_month").items():
        for outcome, group in group_by(
            films, lambda film: next(name for name in rules if rules[name](film))
        ).items():
            yield month, outcome, len(group), distinct(group), len(group) / len(films)


@register_expected(queries.monthly_column_profile)
def profile(tables):
    for month, films in group_by(tables.movie, "partition_month").items():
        for column in vars(films[0]).keys() - {"partition_month"}:
            non_null_values = values(films, column)
            empty_count = non_null_values.count("") + non_null_values.count([])
            yield month, column, len(films), len(films) - len(
                non_null_values
            ), empty_count, distinct(films, column)


@register_expected(queries.repeated_film_conflicts)
def conflicts(tables):
    for film_id, rows in group_by(tables.movie, "id").items():
        if film_id is not None and len(rows) > 1:
            year_count = len(
                {release_date.year for release_date in values(rows, "release_date")}
            )
            distinct_counts = (
                distinct(rows, "title"),
                year_count,
                distinct(rows, "revenue"),
            )
            duplicate_count = len(rows) - len(set(map(repr, rows)))
            yield film_id, len(rows), duplicate_count, distinct(
                rows, "partition_month"
            ), *distinct_counts, max(distinct_counts) > 1


@register_expected(queries.unknown_genre_ids)
def unknown_ids(tables):
    referenced_ids = {
        genre_id
        for genre_ids in values(tables.movie, "genre_ids")
        for genre_id in genre_ids
    }
    for genre_id in referenced_ids - {None, *values(tables.genres, "genre_id")}:
        rows = [film for film in tables.movie if genre_id in (film.genre_ids or [])]
        unmatched_count = sum(not has_known_genre(tables, film) for film in rows)
        months = values(rows, "partition_month")
        yield genre_id, len(rows), distinct(rows), unmatched_count, min(months), max(
            months
        )


@register_expected(queries.popularity_drift)
def popularity_changes(tables):
    for film_id, rows in group_by(
        (film for film in tables.movie if film.id is not None), "id"
    ).items():
        for (previous_month, old_rows), (month, new_rows) in pairwise(
            sorted(group_by(rows, "partition_month").items())
        ):
            previous = max_value(old_rows, "popularity")
            current = max_value(new_rows, "popularity")
            votes = max_value(old_rows, "vote_count"), max_value(new_rows, "vote_count")
            ratio = (
                current / previous
                if current is not None and (previous or 0) > 0
                else None
            )
            yield film_id, month, previous_month, current, previous, ratio, (
                None if None in votes else votes[1] - votes[0]
            )


@register_expected(queries.film_identity_groups)
def identities(tables):
    films = [film for film in tables.movie if film.id is not None]
    films_by_poster = group_by(
        (film for film in films if film.poster_path), "poster_path"
    )
    matchable_films = (
        film for film in films if film.original_title and film.release_date
    )
    component_by_id = {film.id: {film.id} for film in films}
    for matches in [
        *films_by_poster.values(),
        *group_by(matchable_films, "original_title", "release_date").values(),
    ]:
        merged = set().union(*(component_by_id[film.id] for film in matches))
        component_by_id |= dict.fromkeys(merged, merged)
    return [
        (film_id, min(component), len(component))
        for film_id, component in component_by_id.items()
    ]


@register_expected(queries.deduplicated_genre_year_statistics)
def deduplicated(tables):
    canonical_ids = {
        film_id: canonical_id for film_id, canonical_id, _ in identities(tables)
    }
    rows_with_id = (row for row in tables.genre_rows if row.id is not None)
    for key, rows in group_by(rows_with_id, "genre_name", "release_year").items():
        groups = group_by(rows, lambda row: canonical_ids[row.id]).values()
        films = [
            Row(
                popularity=max_value(group, "popularity"),
                revenue=max_value(group, "revenue"),
            )
            for group in groups
        ]
        yield *key, mean(films, "popularity"), mean(films, "revenue"), len(
            films
        ), correlation(films)


@register_expected(queries.delivery_reconciliation)
def reconciliation(tables):
    pages = group_by(tables.pages, "partition_month")
    films = group_by(tables.movie, "partition_month")
    for month in {*pages, *tables.latest_deliveries}:
        listed = get_distinct_ids(sum(values(pages[month], "results"), []))
        stored = set(values(films[month], "id"))
        landed = get_distinct_ids(
            sum(values(tables.latest_deliveries.get(month, []), "records"), [])
        )
        if listed or landed:
            yield month, len(listed), len(landed), len(stored), len(
                listed - landed
            ), len(landed - stored)


@register_expected(queries.genre_refresh_impact)
def refresh_impact(tables):
    latest_genres = tables.genres
    for response in sorted(
        tables.genre_responses, key=lambda row: (row.fetched_at, row.response_id)
    ):
        if (
            response.status == 200
            and (body := plain.try_parse_json(response.body, dict)) is not None
        ):
            if all(
                {"id", "name"} <= entry.keys() for entry in body.get("genres") or []
            ):
                latest_genres = [
                    Row(genre_id=entry["id"], genre_name=entry["name"])
                    for entry in body.get("genres") or []
                ]
    before = group_by(tables.genres, "genre_id")
    after = group_by(latest_genres, "genre_id")
    for genre_id in {*before, *after} - {None}:
        old, new = (
            (len(lookup[genre_id]), sorted(values(lookup[genre_id], "genre_name")))
            for lookup in (before, after)
        )
        if old != new:
            change = "added" if not old[0] else "changed" if new[0] else "removed"
            rows = [film for film in tables.movie if genre_id in (film.genre_ids or [])]
            old, new = (summary if summary[0] else (0, None) for summary in (old, new))
            yield genre_id, *old, *new, change, len(rows), distinct(rows)


@register_expected(queries.retry_policy_sweep)
def retries(tables):
    for limit in range(1, 6):
        results = [
            tables.fetch(film_id, limit) for film_id in get_pending_ids(tables.movie)
        ]
        totals = (
            sum(values(results, name)) for name in ("attempts", "waited", "fetched")
        )
        yield limit, len(results), *totals, sum(
            revenue > 0 for revenue in values(results, "revenue")
        )


@register_expected(queries.correction_audit)
def corrections(tables):
    stored = group_by(tables.movie, "partition_month", "id")
    for month, raw_batches in group_by(
        tables.revenue_batches, "partition_month"
    ).items():
        batches, revenue_by_id = [
            group[0]
            for _, group in sorted(group_by(raw_batches, "sent_at", "batch_id").items())
        ], {}
        for batch in batches:
            revenue_by_id |= zip(
                batch.movie_ids or [],
                (batch.revenues or []) + [None] * len(batch.movie_ids or []),
            )
        revenue_by_id.pop(None, None)
        length_mismatches = sum(
            len(batch.movie_ids or []) != len(batch.revenues or []) for batch in batches
        )
        matched = [
            (max_value(rows, "revenue"), new)
            for film_id, new in revenue_by_id.items()
            if (rows := stored[month, film_id])
        ]
        updates = [(max(old or 0, 0), max(new or 0, 0)) for old, new in matched]
        cleared_count = sum(old > new == 0 for old, new in updates)
        impact = (
            len(revenue_by_id) - len(updates),
            cleared_count,
            sum(new - old for old, new in updates),
        )
        yield month, len(batches), len(raw_batches) - len(
            batches
        ), length_mismatches, len(revenue_by_id), *impact


@register_expected(queries.revenue_coverage)
def coverage(tables):
    rows_with_id = tables.by_genre(film for film in tables.movie if film.id is not None)
    for key, rows in group_by(rows_with_id, "genre_name", "release_year").items():
        groups = group_by(rows, "id").values()
        films = [
            Row(
                popularity=max_value(group, "popularity"),
                revenue=max_value(group, "revenue"),
            )
            for group in groups
        ]
        by_reported = group_by(films, lambda film: (film.revenue or 0) > 0)
        pending_count = sum(film.revenue is None for film in films)
        yield *key, len(films), len(by_reported[True]), pending_count, *(
            mean(by_reported[is_reported], "popularity") for is_reported in (1, 0)
        )


@register_expected(latest_film_snapshot)
def current_films(tables):
    def recency_key(film) -> list:
        return nulls_first(
            film.partition_month,
            film.vote_count,
            film.popularity,
            film.title,
            film.release_date,
        )

    for film_id, rows in group_by(
        (film for film in tables.movie if film.id is not None), "id"
    ).items():
        latest = max(rows, key=recency_key)
        months = values(rows, "partition_month")
        reported = [
            (row.partition_month, row.revenue) for row in rows if (row.revenue or 0) > 0
        ]
        history = max(reported)[1] if reported else None, min(months), max(months)
        yield film_id, latest.title, latest.release_date, latest.popularity, latest.vote_count, *history


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_python_reference(awkward_result, plain_tables, query):
    expected = list(EXPECTED[query](plain_tables))
    assert expected
    assert_rows_equal(awkward_result(query), expected)


def test_schema_drift_handles_nested_escaped_and_duplicate_keys_and_skips_array_elements(
    spark, snapshot_of
):
    later = NOON + timedelta(days=1)
    chunks = [
        make_chunk(
            r'[{"id": "x", "id": 1e999, "a.b": {"id": [{"c": 1}], "": {}}}, {}, 7, [{"d": 1}]]'
        ),
        make_chunk('[{"id": 2}, {"id": null}]', landed_at=later),
        make_chunk('[{"e": NaN}]'),
        make_chunk('[{"f": 1}]', file_name="notes.json"),
    ]
    assert_rows_equal(
        queries.landing_schema_drift(
            spark, snapshot_of(landing_chunks=chunks).folder
        ).drop("file_name"),
        [
            (NOON, ["id"], "number", 1, 0.5, False, NOON),
            (NOON, ["a.b"], "object", 1, 0.5, True, NOON),
            (NOON, ["a.b", "id"], "array", 1, 0.5, True, NOON),
            (NOON, ["a.b", ""], "object", 1, 0.5, True, NOON),
            (later, ["id"], "number", 1, 0.5, False, NOON),
            (later, ["id"], "null", 1, 0.5, False, later),
        ],
    )


def test_json_with_trailing_text_is_malformed_in_chunks_pages_and_details(
    spark, snapshot_of
):
    trailing_text = '],"x":[1'
    folder = snapshot_of(
        movie=[make_film(1, revenue=None)],
        landing_chunks=[make_chunk('[{"id":1}]' + trailing_text)],
        discover_pages=[page(1, 1, body='{"results":[{"id":1}]}' + trailing_text)],
        detail_responses=[
            make_detail_response(1, body='{"revenue":5}' + trailing_text)
        ],
    ).folder
    assert_rows_equal(
        queries.landing_quarantine(spark, folder).select("position", "reason"),
        [(0, "bad_json")],
    )
    assert_rows_equal(
        queries.paging_audit(spark, folder).select("bad_pages", "records"), [(1, 0)]
    )
    assert_rows_equal(
        queries.monthly_load_counts(spark, folder).select("pending", "fetched"),
        [(1, 0)],
    )
