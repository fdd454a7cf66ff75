"""Tests that compare approximate aggregates and samples with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelworks.catalogue.grains import Catalogue
from reelworks.insights import queries, sketches
from tests.compare import assert_rows_equal


@pytest.fixture(params=["awkward", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_merged_sketches_count_distinct_films_across_months_and_genres(spark, folder):
    rows = (
        Catalogue.of_snapshot(spark, folder)
        .genre_rows()
        .dropna(subset=["id", "genre_name"])
        .collect()
    )
    ids_by_group: dict[tuple, list] = {}
    for row in rows:
        genre, year = row.genre_name, row.release_year
        for group in [
            ("genre_year", genre, year),
            ("genre", genre, None),
            ("year", None, year),
            ("all", None, None),
        ]:
            ids_by_group.setdefault(group, []).append(row.id)
    actual = {
        row[:3]: row[3:]
        for row in queries.approx_distinct_films(spark, folder).collect()
    }
    assert actual == {
        group: (len(ids), pytest.approx(len(set(ids)), 0.03, 1))
        for group, ids in ids_by_group.items()
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    values_by_group: dict[tuple, list] = {}
    for row in Catalogue.of_snapshot(spark, folder).genre_rows().collect():
        for measure in ("revenue", "popularity"):
            values_by_group.setdefault(
                (row.genre_name, row.release_year, measure), []
            ).append(row[measure])
    actual = queries.approx_measure_quantiles(spark, folder).collect()
    assert {row[:3]: row.row_count for row in actual} == {
        group: len(values) for group, values in values_by_group.items()
    }
    for row in actual:
        group_values = np.array(values_by_group[row[:3]])
        tolerance = 0.002 * row.row_count + 1
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in group_values
            assert (
                (group_values < row[name]).sum() - tolerance
                <= probability * row.row_count
                <= (group_values <= row[name]).sum() + tolerance
            )


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"Hot": 100_000, "": 600, "hot": 600, "Rare": 299}
    repeated_dfs = [
        spark.range(count, numPartitions=3).select(F.lit(title))
        for title, count in counts.items()
    ]
    films_df = spark.range(300_000 - sum(counts.values())).select(
        F.col("id").cast("string").alias("title")
    )
    for df in [*repeated_dfs, spark.range(900_000).select(F.lit(None).cast("string"))]:
        films_df = films_df.union(df)
    actual = dict(sketches.find_frequent_titles(films_df).collect())
    assert actual == {
        title: pytest.approx(counts[title], abs=150) for title in ("Hot", "", "hot")
    }


def test_sample_is_deterministic_and_representative_per_year(spark, folder):
    sample_df = queries.scatter_sample(spark, folder)
    titles_df = (
        Catalogue.of_snapshot(spark, folder).titles().select(sample_df.columns[:-1])
    )
    assert sample_df.drop("weight").exceptAll(titles_df).isEmpty()
    assert_rows_equal(queries.scatter_sample(spark, folder), sample_df)
    sample_by_year = sample_df.toPandas().groupby("release_year")
    for year, population in titles_df.toPandas().groupby("release_year"):
        year_sample = sample_by_year.get_group(year)
        assert (len(year_sample), year_sample.weight.sum()) == (
            min(len(population), 200),
            pytest.approx(len(population)),
        )
        for measure in ("popularity", "revenue"):
            sample_cdf, population_cdf = (
                np.searchsorted(np.sort(df[measure]), population[measure], "right")
                / len(df)
                for df in (year_sample, population)
            )
            assert np.abs(sample_cdf - population_cdf).max() < 0.18
