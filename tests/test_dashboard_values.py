"""Test dashboard panels against pure-Python reference implementations and hand-computed rows."""

import pytest

from reelworks.dashboard import queries
from tests.compare import assert_rows_equal
from tests.plain import (
    correlation,
    distinct,
    max_value,
    group_by,
    mean,
    nulls_last,
    make_registry_decorator,
    values,
)
from tests.rows import GENRES, make_film

EXPECTED = {}
register_expected = make_registry_decorator(EXPECTED)


def filter_visible_rows(tables, rows, required_column: str) -> list:
    latest_year = max_value(tables.titles, "release_year")
    return [
        row
        for row in rows
        if getattr(row, required_column) is not None
        and row.release_year > latest_year - 8
    ]


def rank_titles(tables, measure: str) -> enumerate:
    def sort_key(title) -> tuple:
        return -getattr(title, measure), nulls_last(
            title.id, title.title, title.release_year
        )

    return enumerate(
        sorted(filter_visible_rows(tables, tables.titles, "genres"), key=sort_key), 1
    )


def mean_revenue_and_popularity(rows) -> tuple:
    return mean(rows, "revenue"), mean(rows, "popularity")


def keeps(view, row, genre_names) -> bool:
    return (
        (view.year_from is None or view.year_from <= row.release_year)
        and (view.year_to is None or row.release_year <= view.year_to)
        and (
            not view.genre_names
            or any(name in view.genre_names for name in genre_names)
        )
        and (not view.titles or row.title is not None and row.title in view.titles)
    )


@register_expected(queries.filter_options)
def options(tables):
    for filter_type, column in {"genre": "genre_name", "title": "title"}.items():
        yield from (
            (filter_type, option, position)
            for position, option in enumerate(
                sorted(set(values(tables.genre_rows, column))), 1
            )
        )


@register_expected(queries.genre_summary)
def summary(tables):
    genres = group_by(
        filter_visible_rows(tables, tables.genre_rows, "genre_name"), "genre_name"
    )
    rankings = [
        sorted(
            genres,
            key=lambda name: (-mean_revenue_and_popularity(genres[name])[index], name),
        )
        for index in (0, 1)
    ]
    for name, rows in genres.items():
        yield name, *mean_revenue_and_popularity(rows), distinct(rows), *(
            ranking.index(name) + 1 for ranking in rankings
        )


@register_expected(queries.yearly_trend)
def trend(tables):
    for key, rows in group_by(
        filter_visible_rows(tables, tables.genre_rows, "genre_name"),
        "release_year",
        "genre_name",
    ).items():
        yield *key, *mean_revenue_and_popularity(rows), distinct(rows)


@register_expected(queries.genre_correlation)
def correlations(tables):
    genres = group_by(
        filter_visible_rows(tables, tables.genre_rows, "genre_name"), "genre_name"
    )
    coefficients = [
        (name, value)
        for name, rows in genres.items()
        if (value := correlation(rows)) is not None
    ]
    return [
        (*row, rank)
        for rank, row in enumerate(
            sorted(coefficients, key=lambda row: (-round(row[1], 6), row[0])), 1
        )
    ]


@register_expected(queries.top_titles)
def top_tens(tables):
    for measure in ("revenue", "popularity"):
        for rank, row in list(rank_titles(tables, measure))[:10]:
            yield measure, rank, row.title, row.release_year, row.genres, row.popularity, row.revenue, row.vote_average


@register_expected(queries.title_listing)
def listing(tables):
    for rank, row in rank_titles(tables, "revenue"):
        metrics = (
            row.revenue,
            row.popularity,
            row.revenue / row.popularity if row.popularity > 0 else None,
        )
        yield rank, row.title, row.release_year, row.genres, *metrics, row.vote_average, row.vote_count


@register_expected(queries.view_title_slices)
def slices(tables):
    for view in tables.dashboard_views:
        for row in tables.titles:
            if keeps(view, row, row.names):
                yield view.view_id, row.id, row.title, row.release_year, row.genres, row.popularity, row.revenue


@register_expected(queries.view_kpis)
def view_figures(tables):
    for view in tables.dashboard_views:
        if matched := [
            title for title in tables.titles if keeps(view, title, title.names)
        ]:
            yield view.view_id, distinct(matched), *mean_revenue_and_popularity(
                matched
            ), mean(matched, "vote_average"), correlation(matched)


@register_expected(queries.view_genre_panels)
def view_genres(tables):
    for view in tables.dashboard_views:
        matched = [
            row
            for row in tables.genre_rows
            if row.genre_name is not None and keeps(view, row, [row.genre_name])
        ]
        for name, rows in group_by(matched, "genre_name").items():
            yield view.view_id, name, *mean_revenue_and_popularity(rows), distinct(
                rows
            ), correlation(rows)


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_python_reference(awkward_result, plain_tables, query):
    expected = list(EXPECTED[query](plain_tables))
    assert expected
    assert_rows_equal(awkward_result(query), expected)


def test_ranking_distinguishes_close_means_and_breaks_ties_by_name(spark, snapshot_of):
    films = [
        make_film(1, revenue=10**12 + 1, popularity=popularity)
        for popularity in (0.3, 0.2, 0.1)
    ]
    films += [
        make_film(2, revenue=10**12 + 2, popularity=popularity, genre_ids=[18])
        for popularity in (0.1, 0.2, 0.3)
    ]
    films += [
        make_film(3, popularity=1e150, genre_ids=[53]),
        make_film(4, popularity=1e-150, genre_ids=[12]),
    ]
    assert_rows_equal(
        queries.genre_summary(spark, snapshot_of(movie=films, genres=GENRES).folder),
        [
            ("Drama", 1e12 + 2, 0.2, 1, 1, 3),
            ("Action", 1e12 + 1, 0.2, 1, 2, 2),
            ("Adventure", 1000.0, 1e-150, 1, 3, 4),
            ("Thriller", 1000.0, 1e150, 1, 4, 1),
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.titles_of_saved_genres, queries.rows_of_saved_titles]
)
def test_selects_only_rows_referenced_by_saved_views(spark, snapshot_of, query):
    def select_ids(views: list[dict]):
        films = [
            make_film(1),
            make_film(2, genre_ids=[18]),
            make_film(3, genre_ids=[53], title=None),
        ]
        return query(
            spark, snapshot_of(movie=films, genres=GENRES, dashboard_views=views).folder
        ).select("id")

    empty_views = [{"view_id": 1}, {"view_id": 2, "genre_names": [], "titles": [None]}]
    assert_rows_equal(select_ids(empty_views), [])
    assert_rows_equal(
        select_ids(
            [
                *empty_views,
                {"genre_names": ["Drama", "Drama", "?"], "titles": ["Film 2"] * 2},
            ]
        ),
        [(2,)],
    )
