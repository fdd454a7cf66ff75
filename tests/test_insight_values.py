"""Test insight queries against pure-Python reference implementations."""

import math
import statistics
from itertools import combinations

import pytest

from reelworks.insights import queries
from tests.compare import assert_rows_equal
from tests.plain import (
    MEASURE_COLUMNS,
    correlation,
    distinct,
    group_by,
    mean,
    pearson,
    make_registry_decorator,
    values,
)

EXPECTED = {}
register_expected = make_registry_decorator(EXPECTED)


def group_popular_titles_by_genre(tables) -> dict:
    return group_by(
        (title for title in tables.genre_titles if title.popularity > 0), "genre_name"
    )


@register_expected(queries.rank_correlation_by_genre)
def rank_correlations(tables):
    def compute_average_ranks(sample: list) -> list[float]:
        return [
            sum(other < value for other in sample) + (sample.count(value) + 1) / 2
            for value in sample
        ]

    for name, titles in group_by(tables.genre_titles, "genre_name").items():
        yield name, len(titles), pearson(
            compute_average_ranks(values(titles, "popularity")),
            compute_average_ranks(values(titles, "revenue")),
        )


@register_expected(queries.revenue_elasticity_by_genre)
def elasticities(tables):
    for name, titles in group_popular_titles_by_genre(tables).items():
        xs, ys = (
            [*map(math.log, values(titles, measure))]
            for measure in ("popularity", "revenue")
        )
        regression = (
            statistics.linear_regression(xs, ys) if len(set(xs)) > 1 else (None, None)
        )
        pearson_r = pearson(xs, ys)
        yield name, len(titles), *regression, pearson_r and pearson_r**2


@register_expected(queries.measure_correlation_matrix)
def matrix(tables):
    for year, titles in group_by(tables.titles, "release_year").items():
        for left, right in combinations(MEASURE_COLUMNS, 2):
            complete_rows = [
                title
                for title in titles
                if None not in (getattr(title, left), getattr(title, right))
            ]
            yield year, left, right, len(complete_rows), pearson(
                values(complete_rows, left), values(complete_rows, right)
            )


@register_expected(queries.popularity_decile_revenue)
def deciles(tables):
    for name, titles in group_by(tables.genre_titles, "genre_name").items():
        sorted_popularities = sorted(values(titles, "popularity"))
        for decile, group in group_by(
            titles,
            lambda title: 1
            + 10
            * sorted_popularities.index(title.popularity)
            // len(sorted_popularities),
        ).items():
            popularities = values(group, "popularity")
            median = float(statistics.median(values(group, "revenue")))
            yield name, decile, len(group), min(popularities), max(popularities), mean(
                group, "revenue"
            ), median


@register_expected(queries.rolling_genre_correlation)
def rolling(tables):
    for name, rows in group_by(
        (row for row in tables.genre_rows if row.genre_name is not None), "genre_name"
    ).items():
        for month in {row.release_date.replace(day=1) for row in rows}:
            window_rows = [
                row
                for row in rows
                if month.replace(year=month.year - 1)
                < row.release_date.replace(day=1)
                <= month
            ]
            yield name, month, len(window_rows), distinct(window_rows), mean(
                window_rows, "revenue"
            ), correlation(window_rows)


@register_expected(queries.scatter_density)
def density(tables):
    def bucket_key(title) -> tuple:
        popularity_bucket = (
            math.frexp(title.popularity)[1] - 1 if title.popularity > 0 else None
        )
        return title.release_year, popularity_bucket, len(str(title.revenue)) - 1

    for key, group in group_by(tables.titles, bucket_key).items():
        yield *key, len(group), mean(group, "popularity"), mean(group, "revenue")


@register_expected(queries.genre_year_totals)
def totals(tables):
    titles_with_genres = [title for title in tables.titles if title.names]
    grouping_sets = [
        group_by(
            tables.genre_titles,
            lambda title: ("genre_year", title.genre_name, title.release_year),
        ),
        group_by(tables.genre_titles, lambda title: ("genre", title.genre_name, None)),
        group_by(titles_with_genres, lambda title: ("year", None, title.release_year)),
        {("all", None, None): titles_with_genres},
    ]
    for key, rows in (
        group for grouping_set in grouping_sets for group in grouping_set.items()
    ):
        yield *key, len(rows), distinct(rows), sum(values(rows, "revenue")), mean(
            rows, "popularity"
        )


@register_expected(queries.genre_revenue_share)
def shares(tables):
    groups = group_by(tables.genre_titles, "genre_name", "release_year")
    allocated_revenue = {
        key: sum(title.revenue / len(title.names) for title in titles)
        for key, titles in groups.items()
    }
    for (name, year), revenue in allocated_revenue.items():
        year_total = sum(
            amount
            for (_, other_year), amount in allocated_revenue.items()
            if other_year == year
        )
        running_total = sum(
            amount
            for (genre, other_year), amount in allocated_revenue.items()
            if genre == name and other_year <= year
        )
        prior_year_revenue = allocated_revenue.get((name, year - 1))
        yield name, year, revenue, revenue / year_total, prior_year_revenue and revenue / prior_year_revenue, running_total


@register_expected(queries.top_titles_per_genre_year)
def leaders(tables):
    for key, titles in group_by(
        tables.genre_titles, "genre_name", "release_year"
    ).items():
        for row in titles:
            ranks = [
                1
                + sum(
                    value > getattr(row, measure) for value in values(titles, measure)
                )
                for measure in MEASURE_COLUMNS[1::-1]
            ]
            if ranks[0] <= 10:
                yield *key, row.id, row.title, row.revenue, row.popularity, *ranks


@register_expected(queries.genre_combinations)
def genre_sets(tables):
    genre_lists = values(tables.titles, "names")
    for itemset in {
        subset
        for genres in genre_lists
        for size in range(2, len(genres) + 1)
        for subset in combinations(genres, size)
    }:
        matched = [title for title in tables.titles if set(itemset) <= set(title.names)]
        if len(matched) >= max(2, len(tables.titles) / 500):
            yield list(itemset), len(matched), mean(matched, "revenue"), mean(
                matched, "popularity"
            ), correlation(matched)


@register_expected(queries.revenue_concentration)
def concentration(tables):
    for name, titles in group_by(tables.genre_titles, "genre_name").items():
        revenues = sorted(values(titles, "revenue"), reverse=True)
        count, total = len(revenues), sum(revenues)
        gini = sum(high - low for high, low in combinations(revenues, 2)) / (
            count * total
        )
        titles_for_half_revenue = next(
            size for size in range(1, count + 1) if 2 * sum(revenues[:size]) >= total
        )
        yield name, count, total, gini, sum(
            revenues[: math.ceil(count / 10)]
        ) / total, titles_for_half_revenue


@register_expected(queries.revenue_outliers)
def outliers(tables):
    for name, titles in group_popular_titles_by_genre(tables).items():
        ratios = [title.revenue / title.popularity for title in titles]
        median = statistics.median_low(ratios)
        for title, ratio in zip(titles, ratios):
            if not 0.05 <= round(ratio / median, 9) <= 20:
                direction = "high" if ratio > median else "low"
                yield name, title.id, title.title, title.release_year, ratio, median, direction


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_python_reference(awkward_result, plain_tables, query):
    expected = list(EXPECTED[query](plain_tables))
    assert expected
    assert_rows_equal(awkward_result(query), expected)
