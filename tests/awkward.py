"""Generate a small snapshot of edge cases: ties, nulls, duplicates and malformed data.

All strings, including the corrupted JSON, are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import (
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    make_detail_response,
    make_chunk,
    make_correction,
    make_film,
    page,
    record,
    response,
)

LEAP_MONTH = date(2024, 2, 1)
MONTHS = [LEAP_MONTH, OCTOBER, NOVEMBER, DECEMBER, DECEMBER]
IDS = [None, -7, 5_000_000_000, *[1] * 20, *range(2, 60)]
TITLES = [
    None,
    "",
    "null",
    "NA",
    " Vela ",
    "Vela",
    "VELA",
    "Véla",
    "Véla",
    "ｖ",
    "🎬",
    'a,"b"\\',
    "x\r\ny",
]
GENRE_NAMES = [
    (1, "Opera"),
    (2, "Space Opera"),
    (3, "noir"),
    (4, "Épopée"),
    (4, "Épopée"),
    (5, "Opera"),
    (6, None),
]
GENRE_NAMES += [(7, "Rock'n'\\roll"), (3, "Zest"), (None, "Nameless id")]
# This hour falls in the DST gap in New York, the test session's time zone.
START_TIME = datetime(2025, 3, 9, 2, 0)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "movie": _generate_films(rng),
        "genres": [
            {"genre_id": genre_id, "genre_name": name} for genre_id, name in GENRE_NAMES
        ],
        "discover_pages": _pages(rng),
        "landing_chunks": _generate_chunks(rng),
        "detail_responses": _generate_detail_responses(rng),
        "revenue_batches": _generate_corrections(rng),
        "genre_responses": _generate_genre_responses(),
        "dashboard_views": _generate_views(),
    }


def _random_film_fields(rng: Random) -> dict:
    choice = rng.choice
    return {
        "title": choice(TITLES),
        "original_title": choice(
            [None, "", *(f"Name {number}" for number in range(300))]
        ),
        "original_language": choice([None, "", "en", "EN", "fr"]),
        "overview": choice([None, "", " ", "one two", "Two three"]),
        "genre_ids": choice(
            [
                None,
                *(
                    rng.choices([1, 1, 2, 3, 4, 5, 6, 7, 99, 98, None], k=k)
                    for k in range(6)
                ),
            ]
        ),
        "popularity": choice(
            [
                None,
                -1.0,
                0.0,
                0.125,
                1.0,
                2.0,
                2.0,
                2.0,
                7.999999999999999,
                8.0,
                rng.random() * 90,
            ]
        ),
        "vote_average": choice([None, 0.0, 5.5, 9.0]),
        "vote_count": choice([None, 0, 3, 3, 2_000_000_000]),
        "adult": choice([None, True, False]),
        "poster_path": choice([None, None, "", f"/{rng.randrange(400)}.jpg"]),
    }


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(
        seconds=30 * rng.randrange(100), microseconds=rng.choice([0, 0, 0, 1])
    )
    return START_TIME + offset + timedelta(days=rng.choice([0, 0, 0, 1, 40]))


def _generate_films(rng: Random) -> list[dict]:
    release_dates = [
        None,
        date(1900, 1, 1),
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2020, 2, 29),
        date(2027, 1, 1),
    ]
    release_dates += [
        date(2024, 1, 31),
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 6, 9),
        date(2025, 6, 9),
    ]
    revenues = [
        None,
        None,
        0,
        -1,
        1,
        999,
        1000,
        1000,
        20_000,
        10_000_000,
        3_000_000_000,
        3_000_000_001,
    ]
    rows = [
        make_film(rng.choice(IDS), **_random_film_fields(rng))
        | {
            "release_date": rng.choice(release_dates),
            "partition_month": rng.choice(MONTHS),
        }
        | {"revenue": rng.choice(revenues)}
        for _ in range(500)
    ]
    return rows + rng.choices(rows, k=40)


def _records(rng: Random) -> list[dict]:
    rows = [
        record(
            rng.choice(IDS),
            **_random_film_fields(rng),
            release_date=rng.choice([None, "", "2024-02-29"]),
        )
        | {"extra": {"id": "nested", "title": 5}}
        for _ in range(rng.randrange(9))
    ]
    return [
        {name: value for name, value in row.items() if rng.random() < 0.9}
        for row in rows
    ]


def _pages(rng: Random) -> list[dict]:
    def make_listing(
        month: date, listing_id: int, *page_totals: int | None
    ) -> list[dict]:
        return [
            page(
                page_number,
                total_pages,
                _records(rng),
                month,
                listing_id,
                fetched_at=_random_timestamp(rng),
            )
            for page_number, total_pages in enumerate(page_totals, start=1)
        ]

    def make_listings_with_bad_page(month: int, **overrides) -> list[dict]:
        first, second, third = make_listing(date(2025, month, 1), 1, 3, 3, 3)
        return [
            first,
            second | overrides,
            third,
            *make_listing(date(2025, month, 1), 2, 1),
        ]

    return [
        *make_listing(DECEMBER, 1, 2, 4, 4, 4, 9),
        *make_listing(DECEMBER, 2, 5, 2, 5),
        *make_listing(DECEMBER, 3, None, 2),
        *make_listing(DECEMBER, 4, 0),
        page(2, 2, month=DECEMBER, listing=4, status=500),
        page(1, 1, month=DECEMBER, listing=5, body="{}"),
        page(1, 1, [], NOVEMBER),
        page(
            1,
            1,
            [record("7", title=5, popularity="high"), 3, None, "{}", record(2.5)],
            OCTOBER,
        ),
        *make_listing(date(2016, 1, 1), 1, 1),
        *make_listings_with_bad_page(1, status=None, body=None),
        *make_listings_with_bad_page(2, status=404),
        *make_listings_with_bad_page(3, body='{"results": [{"id": 1}'),
        *make_listings_with_bad_page(4, body="[]"),
        *make_listings_with_bad_page(5, page=7),
        *make_listings_with_bad_page(6, body='{"total_pages": 3} trailing'),
    ]


def _generate_chunks(rng: Random) -> list[dict]:
    def make_delivery(
        month: date, day_offset: int, *extra_contents, **overrides
    ) -> list[dict]:
        contents = [
            json.dumps(_records(rng), indent=rng.choice([None, 2])) for _ in range(3)
        ]
        return [
            make_chunk(
                content, month, START_TIME + timedelta(days=day_offset), **overrides
            )
            for content in [*contents, *extra_contents]
        ]

    invalid_records = [
        record(1, release_date="2025-02-30"),
        record(1, title=5),
        record(2**63),
        4,
        record(1, genre_ids=[1.5]),
    ]
    return [
        *make_delivery(DECEMBER, 1),
        *make_delivery(DECEMBER, 5),
        *make_delivery(NOVEMBER, 2),
        *make_delivery(NOVEMBER, 3, '[{"id": 1}, {"id"'),
        *make_delivery(OCTOBER, 0),
        make_chunk("[]", OCTOBER, START_TIME + timedelta(days=9)),
        *make_delivery(LEAP_MONTH, 7, [record(3), *invalid_records]),
        *make_delivery(LEAP_MONTH, 8),
        *make_delivery(date(2025, 1, 1), 1, "[] []", '{"id": 1}'),
        *make_delivery(DECEMBER, 9, file_name="movies_2025-12-01_2025-12-31.json.tmp"),
        *make_delivery(DECEMBER, 9, file_name="Movies_2025-12-01_2025-12-31.json"),
        *make_delivery(LEAP_MONTH, 9, file_name="movies_2024-02-01_2024-02-28.json"),
        make_chunk("call back later", file_name="notes.txt"),
    ]


def _generate_detail_responses(rng: Random) -> list[dict]:
    bodies = [
        None,
        "[1]",
        '{"revenue": 5',
        "{}",
        '{"revenue": null}',
        '{"revenue": "9"}',
        '{"revenue": 1.5}',
    ]
    bodies += [
        '{"series": {"revenue": 4}}',
        *(json.dumps({"revenue": 10**power}) for power in range(12)),
    ]
    return [
        make_detail_response(
            film_id,
            attempt,
            rng.choice([*[200] * 6, *[429] * 6, 204, 304, 404, 503, None]),
        )
        | {"body": rng.choice(bodies), "fetched_at": _random_timestamp(rng)}
        | {
            "retry_after": rng.choice(
                [None, "", "0", "007", "1.5", "-3", "soon", "4\n", "٣"]
            )
        }
        for film_id in [-7, 5_000_000_000, *range(1, 55)]
        for attempt in range(1, 5)
        if rng.random() < 0.93
    ]


def _generate_corrections(rng: Random) -> list[dict]:
    def sample_or_none(values: list) -> list | None:
        return rng.choice([None, *(rng.choices(values, k=k) for k in range(8))])

    months = [*MONTHS[1:], date(2015, 1, 1)]
    rows = [
        make_correction(
            sample_or_none(IDS),
            sample_or_none([None, 0, 5, 5, 4_000_000_000]),
            rng.choice(months),
        )
        | {"sent_at": START_TIME + timedelta(minutes=rng.randrange(12))}
        for _ in range(70)
    ]
    return rows + rng.choices(rows, k=15)


def _generate_genre_responses() -> list[dict]:
    genres = [
        {"id": genre_id, "name": name}
        for genre_id, name in [*GENRE_NAMES[1:], (99, " New ")]
    ]
    bodies = [
        {},
        {"genres": genres[:2]},
        {"genres": genres},
        {"genres": [{"id": 1}]},
        '{"genres": [',
        None,
        "[]",
    ]
    return [*(response(body) for body in bodies), response({"genres": []}, status=503)]


def _generate_views() -> list[dict]:
    view_filters = [
        (None, None, None, None),
        (2018, 2025, [], []),
        (2025, 2020, [], []),
        (-(2**31), 2**31 - 1, ["Opera", "Opera", None], None),
        (2024, None, ["opera", "noir", "Zest"], ["Vela", "", None]),
        (None, 2024, [None], []),
        (None, None, [], [None]),
    ]
    columns = ("year_from", "year_to", "genre_names", "titles")
    return [
        {"view_id": view_id, **dict(zip(columns, filters))}
        for view_id, filters in enumerate(view_filters)
    ]
