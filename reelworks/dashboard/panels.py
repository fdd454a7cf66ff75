"""Dashboard panels. Functions that accept ``group_cols`` compute their metrics per group."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.catalogue.reports import title_key_order, aggregate_with_film_counts
from reelworks.functions.stats import correlation_band, exact_mean, pearson
from reelworks.operators.ordering import add_row_numbers

TOP_TITLE_COUNT = 10
RANKED_MEASURES = ("revenue", "popularity")


def compute_kpis(titles: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the film count, means and correlation over the titles. Empty input returns no rows."""
    measures = {
        "avg_revenue": "revenue",
        "avg_popularity": "popularity",
        "avg_vote": "vote_average",
    }
    means = (F.avg(measure).alias(name) for name, measure in measures.items())
    metrics = aggregate_with_film_counts(titles, group_cols, *means, _correlation())
    return metrics.where(F.col("avg_revenue").isNotNull()).select(
        *group_cols, "nb_films", *measures, "correlation"
    )


def headline(titles: DataFrame) -> DataFrame:
    """Return the KPIs with a ``band`` label for the strength of the popularity-revenue correlation."""
    return compute_kpis(titles).withColumn(
        "band", correlation_band(F.col("correlation"))
    )


def compute_genre_metrics(
    genre_rows: DataFrame, *group_cols: str, mean: Callable[[str], Column] = F.avg
) -> DataFrame:
    """Compute means, film count and correlation per non-null genre. Duplicate rows add weight."""
    keys = [*group_cols, "genre_name"]
    means = [mean(measure).alias(f"avg_{measure}") for measure in RANKED_MEASURES]
    metrics = aggregate_with_film_counts(
        genre_rows.dropna(subset="genre_name"), keys, *means, _correlation()
    )
    return metrics.select(
        *keys, "avg_revenue", "avg_popularity", "nb_films", "correlation"
    )


def build_genre_summary(genre_rows: DataFrame) -> DataFrame:
    """Rank genres by mean revenue and by mean popularity."""
    ranks = {
        f"{measure}_rank": _genre_rank(F.col(f"avg_{measure}"))
        for measure in RANKED_MEASURES
    }
    return (
        compute_genre_metrics(genre_rows, mean=exact_mean)
        .drop("correlation")
        .withColumns(ranks)
    )


def build_yearly_trend(genre_rows: DataFrame) -> DataFrame:
    """Compute each genre's means by year. Missing years are not filled in."""
    return compute_genre_metrics(genre_rows, "release_year").drop("correlation")


def rank_genre_correlations(genre_rows: DataFrame) -> DataFrame:
    """Rank genres by correlation rounded to six decimal places, excluding nulls."""
    correlations = genre_rows.groupBy("genre_name").agg(_correlation()).dropna()
    return correlations.withColumn("position", _genre_rank(F.round("correlation", 6)))


def _correlation() -> Column:
    return pearson("popularity", "revenue").alias("correlation")


def _genre_rank(metric: Column) -> Column:
    """Rank genres by descending ``metric``. The unpartitioned window holds only one row per genre."""
    return F.row_number().over(Window.orderBy(metric.desc(), "genre_name"))


def get_top_titles(
    titles: DataFrame, measure: str, count: int = TOP_TITLE_COUNT
) -> DataFrame:
    """Return the top ``count`` titles by ``measure``, with their rank in ``position``."""
    sort_cols = [F.desc(measure), *title_key_order()]
    position = F.row_number().over(Window.orderBy(*sort_cols)).alias("position")
    top_titles = titles.orderBy(*sort_cols).limit(count)
    return top_titles.select(
        position,
        "title",
        "release_year",
        "genres",
        "popularity",
        "revenue",
        "vote_average",
    )


def build_top_rankings(titles: DataFrame, count: int = TOP_TITLE_COUNT) -> DataFrame:
    """Union the top titles by revenue and by popularity, with the measure name in ``ranking``."""
    rankings = (
        get_top_titles(titles, measure, count).select(
            F.lit(measure).alias("ranking"), "*"
        )
        for measure in RANKED_MEASURES
    )
    return reduce(DataFrame.unionByName, rankings)


def build_title_listing(titles: DataFrame) -> DataFrame:
    """Return all titles, numbered by descending revenue for pagination."""
    return add_row_numbers(
        titles.drop("genre_names"), [], [F.desc("revenue"), *title_key_order()]
    ).select(
        "position",
        "title",
        "release_year",
        "genres",
        "revenue",
        "popularity",
        "revenue_per_popularity_point",
        "vote_average",
        "vote_count",
    )
