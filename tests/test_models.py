"""Tests that compare the models with reference implementations and evaluate them on held-out films."""

import math
from collections import Counter
from datetime import date
from random import Random
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from reelworks.catalogue.grains import Catalogue
from reelworks.insights.queries import correlation_influence
from reelworks.models import queries
from reelworks.models.genres import predict_genres
from reelworks.models.intervals import bootstrap_correlation_intervals
from reelworks.models.robust import fit_robust_lines
from reelworks.sources.snapshot import Snapshot
from tests.compare import assert_rows_equal, get_physical_plan, run_sql
from tests.rows import GENRES, make_film, make_table_df, make_df


def group_titles_by_genre(spark, snapshot_dir) -> dict[str, pd.DataFrame]:
    return dict(
        iter(
            Catalogue.of_snapshot(spark, snapshot_dir)
            .genre_titles()
            .toPandas()
            .groupby("genre_name")
        )
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank(na_option="top")[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()


def huber_loss(x, y, slope, intercept) -> float:
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= 1, abs_residuals * abs_residuals / 2, abs_residuals - 0.5
    ).mean()


def min_huber_loss(x, y) -> float:
    weights = np.ones_like(x)
    for _ in range(3000):
        coefficients = np.polyfit(x, y, 1, w=np.sqrt(weights))
        weights = 1 / np.maximum(1, np.abs(y - np.polyval(coefficients, x)))
    return huber_loss(x, y, *coefficients)


def test_correlation_intervals_match_reference_bootstrap(spark, lifelike):
    actual_df = queries.correlation_intervals(spark, lifelike)
    titles_by_genre = group_titles_by_genre(spark, lifelike)
    assert {row.genre_name for row in actual_df.collect()} == set(titles_by_genre) - {
        "TV Movie"
    }
    for row in actual_df.collect():
        points, rng = titles_by_genre[row.genre_name][
            ["popularity", "revenue"]
        ].to_numpy(), np.random.default_rng(1)
        bootstrap_correlations = np.array(
            [np.corrcoef(rng.choice(points, len(points)).T)[0, 1] for _ in range(4000)]
        )
        assert (row.nb_titles, row.correlation) == (
            len(points),
            pytest.approx(np.corrcoef(points.T)[0, 1]),
        )
        assert 0.005 < np.mean(bootstrap_correlations < row.low) < 0.06
        assert 0.94 < np.mean(bootstrap_correlations < row.high) < 0.995
    assert_rows_equal(queries.correlation_intervals(spark, lifelike), actual_df)


def test_correlation_interval_is_independent_of_partition_count(spark, as_if_large):
    def make_titles_df(num_partitions: int):
        measures = (
            "double(id % 97) AS popularity",
            "id % 97 + pmod(hash(id), 200) AS revenue",
        )
        dimensions = (
            "'Action' AS genre_name",
            "id",
            "'' AS title",
            "2025 AS release_year",
        )
        return spark.range(40_000, numPartitions=num_partitions).selectExpr(
            *dimensions, *measures
        )

    (baseline,) = bootstrap_correlation_intervals(make_titles_df(1)).collect()
    multi_partition_df = bootstrap_correlation_intervals(make_titles_df(7))
    assert "FlatMapGroups" not in get_physical_plan(multi_partition_df)
    assert_rows_equal(multi_partition_df, [baseline])
    assert baseline.high - baseline.low == pytest.approx(
        2 * 1.96 * (1 - baseline.correlation**2) / 200, rel=0.2
    )


def test_influence_matches_leave_one_out_reference(spark, lifelike):
    expected = []
    for genre, titles_pdf in group_titles_by_genre(spark, lifelike).items():
        points = titles_pdf[["popularity", "revenue"]].to_numpy()
        if len(points) > 2:
            loo_correlations = np.array(
                [
                    np.corrcoef(np.delete(points, idx, 0).T)[0, 1]
                    for idx in range(len(points))
                ]
            )
            top_indices = np.argsort(
                -np.abs(loo_correlations - np.corrcoef(points.T)[0, 1])
            )[:5]
            expected += [
                (
                    genre,
                    rank + 1,
                    int(titles_pdf.id.iloc[idx]),
                    float(loo_correlations[idx]),
                )
                for rank, idx in enumerate(top_indices)
            ]
    actual_df = correlation_influence(spark, lifelike)
    assert_rows_equal(
        actual_df.select("genre_name", "position", "id", "correlation_without"),
        expected,
    )


def test_influence_excludes_title_whose_removal_leaves_zero_variance(
    spark, snapshot_of
):
    films = [
        make_film(1, popularity=0.1, revenue=1),
        make_film(2, popularity=0.1, revenue=2),
        make_film(3, popularity=0.7, revenue=5),
    ]
    actual_df = correlation_influence(
        spark,
        snapshot_of(movie=[*films, make_film(4, genre_ids=[18])], genres=GENRES).folder,
    )
    assert_rows_equal(
        actual_df.select("id", "correlation_without"), [(1, 1.0), (2, 1.0)]
    )


def test_influence_ranks_revenue_outlier_first(spark, snapshot_of):
    films = [
        make_film(n, popularity=float(n), revenue=1000 * n + n % 3)
        for n in range(1, 51)
    ]
    snapshot_dir = snapshot_of(
        movie=[*films, make_film(None, popularity=2.0, revenue=10**13)], genres=GENRES
    ).folder
    loo_correlation = np.corrcoef(
        [(film["popularity"], film["revenue"]) for film in films], rowvar=False
    )[0, 1]
    top_title_df = correlation_influence(spark, snapshot_dir).where("position = 1")
    assert_rows_equal(
        top_title_df.select("revenue", "correlation_without"),
        [(10**13, float(loo_correlation))],
    )


def test_large_vocabulary_has_no_feature_collisions(spark):
    def make_overview(token_ids) -> str:
        return " ".join(f"w{token_id}" for token_id in token_ids)

    films = [
        make_film(
            1 + n, overview=make_overview(range(n, 100_000, 2)), genre_ids=[(28, 18)[n]]
        )
        for n in (0, 1)
    ]
    films += [
        make_film(10 + n, overview=make_overview([n]), genre_ids=[]) for n in range(200)
    ]
    predictions_df = predict_genres(
        make_table_df(spark, "movie", films), make_table_df(spark, "genres", GENRES)
    )
    assert_rows_equal(
        predictions_df.where("id >= 10"),
        [(10 + n, "unlabelled", (28, 18)[n % 2]) for n in range(200)],
    )


def test_robust_regression_minimizes_huber_loss(spark):
    rng = Random(5)
    generators = {
        "typical": lambda x: 9 + x + rng.gauss() - 6.9 * (rng.random() < 0.1),
        "scattered": lambda x: rng.uniform(1, 40),
        "two bands": lambda x: rng.choice([5, 25]),
        "constant": lambda x: 7,
    }
    rows = [
        (name, 1.5**x, int(math.exp(generate(x))))
        for name, generate in generators.items()
        for x in range(20)
    ]
    rows += [("too few", 1.0 + x % 9, 10 + x) for x in range(40)] + [
        ("typical", 0.0, 5)
    ]
    fits = fit_robust_lines(
        make_df(spark, rows, genre_name="string", popularity="double", revenue="bigint")
    ).collect()
    assert {fit.genre_name: fit.nb_titles for fit in fits} == dict.fromkeys(
        generators, 20
    )
    for fit in fits:
        x, y = np.log(
            [row[1:] for row in rows if row[0] == fit.genre_name and row[1] > 0]
        ).T
        assert fit.mean_loss == pytest.approx(
            huber_loss(x, y, fit.slope, fit.intercept)
        )
        assert fit.mean_loss <= min_huber_loss(x, y) + 1e-10


def test_revenue_effects_match_ridge_regression(spark, awkward):
    titles = (
        Catalogue.of_snapshot(spark, awkward).titles().where("popularity > 0").collect()
    )
    design_matrix = pd.DataFrame(
        {
            ("intercept", ""): 1,
            ("popularity", ""): math.log(title.popularity),
            ("year", str(title.release_year)): 1,
        }
        | {("genre", name): 1 for name in title.genre_names}
        for title in titles
    ).fillna(0)
    penalties = np.diag([term_type != "intercept" for term_type, _ in design_matrix])
    log_revenues = np.log([title.revenue for title in titles])
    factors = np.exp(
        np.linalg.solve(
            design_matrix.T @ design_matrix + penalties, design_matrix.T @ log_revenues
        )
    ).tolist()
    assert_rows_equal(
        queries.revenue_effects(spark, awkward),
        [(*term, factor) for term, factor in zip(design_matrix, factors)],
    )


def test_genre_predictions_beat_majority_class_baseline_on_test_set(spark, learnable):
    label_rows = run_sql(
        learnable, "SELECT DISTINCT id, unnest(genre_ids) AS genre_id FROM movie"
    ).to_pylist()
    labels = {(row["id"], row["genre_id"]) for row in label_rows}
    predictions = queries.infer_missing_genres(spark, learnable).collect()
    train, test = (
        {row.id: row[-1] for row in predictions if row.role == split}
        for split in ("train", "test")
    )
    ((majority_genre, _),) = Counter(
        genre_id for film_id, genre_id in labels if film_id in train
    ).most_common(1)
    baseline_accuracy = np.mean(
        [(film_id, majority_genre) in labels for film_id in test]
    )
    assert (
        np.mean([prediction in labels for prediction in test.items()])
        > baseline_accuracy + 0.15
    )


def test_genre_prediction_uses_untruncated_max_overview_and_ignores_case(spark):
    films = [
        make_film(1, overview="straße chase", genre_ids=[28]),
        make_film(2, overview="tears grief", genre_ids=[18]),
        make_film(3, overview="tears grief", genre_ids=[18]),
        make_film(5, overview="filler " * 10_000 + "STRASSE, CHASE!", genre_ids=[53]),
        make_film(6, overview="chase", genre_ids=[999]),
        make_film(6, overview="tears", genre_ids=[]),
        make_film(7, overview=""),
    ]
    predictions_df = predict_genres(
        make_table_df(spark, "movie", films), make_table_df(spark, "genres", GENRES)
    )
    assert_rows_equal(
        predictions_df.where("role != 'train'"),
        [(5, "test", 28), (6, "unlabelled", 18)],
    )


def test_single_training_genre_is_predicted_for_overview_without_tokens(spark):
    films_df = make_table_df(
        spark,
        "movie",
        [make_film(1, overview="chase"), make_film(2, overview=" ?! ", genre_ids=None)],
    )
    assert_rows_equal(
        predict_genres(films_df, make_table_df(spark, "genres", GENRES)),
        [(1, "train", 28), (2, "unlabelled", 28)],
    )


def test_segments_are_compact_and_assign_titles_to_nearest_centroid(spark, learnable):
    titles_pdf = queries.film_segments(spark, learnable).toPandas()
    log_features = np.log(titles_pdf[["popularity", "revenue"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(titles_pdf.segment).mean()
    squared_distances = np.square(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert np.mean(squared_distances.argmin(axis=1) + 1 == titles_pdf.segment) >= 0.97
    assert squared_distances[titles_pdf.index, titles_pdf.segment - 1].mean() <= 0.6


def test_kmeans_is_fitted_on_all_distinct_points(spark, lifelike):
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as fit_spy:
        titles_df = queries.film_segments(spark, lifelike)
    assert (
        fit_spy.call_args.args[1].count()
        == titles_df.select("popularity", "revenue").distinct().count()
    )


@pytest.mark.parametrize("revenues", [[7], [7, 7, 7], [7, 7, 9000]])
def test_identical_points_are_assigned_to_same_segment(spark, snapshot_of, revenues):
    films = [
        make_film(film_id, revenue=revenue, release_date=date(2025, 1, 1))
        for film_id, revenue in enumerate(revenues)
    ]
    segments_df = queries.film_segments(
        spark, snapshot_of(movie=films, genres=GENRES).folder
    )
    assert_rows_equal(
        segments_df.select("revenue", "segment"),
        [(revenue, 1 + (revenue > 7)) for revenue in revenues],
    )
