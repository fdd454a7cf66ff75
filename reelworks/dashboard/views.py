"""Apply the filters of all saved views in one job.

Each view's year range is exploded to one row per year, so rows are matched to views with an
equi-join on the year rather than a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.dashboard.selection import Dashboard, within_years
from reelworks.operators.joins import Lookup, join_lookup


def apply_views(dashboard: Dashboard, views: DataFrame) -> Dashboard:
    """Return each title and genre row once per matching ``view_id``."""
    years = (
        dashboard.genre_rows.select("release_year")
        .distinct()
        .agg(F.collect_list("release_year"))
    )
    view_years = Lookup.of(
        views.withColumn("years", years.scalar())
        .withColumn("release_year", F.explode("years"))
        .where(
            within_years(F.col("release_year"), F.col("year_from"), F.col("year_to"))
        )
        .select(
            "view_id",
            "release_year",
            F.col("genre_names").alias("_names"),
            F.col("titles").alias("_titles"),
        )
    )

    def join_matching_views(df: DataFrame, genre_matches: Column) -> DataFrame:
        title_matches = F.array_contains("_titles", F.col("title"))
        predicate = (_is_unfiltered("_names") | genre_matches) & (
            _is_unfiltered("_titles") | title_matches
        )
        return (
            join_lookup(df, view_years, ["release_year"])
            .where(predicate)
            .select("view_id", *df.columns)
        )

    return Dashboard(
        join_matching_views(
            dashboard.titles, F.arrays_overlap("_names", "genre_names")
        ),
        join_matching_views(
            dashboard.genre_rows, F.array_contains("_names", F.col("genre_name"))
        ),
    )


def filter_by_selected_genres(titles: DataFrame, views: DataFrame) -> DataFrame:
    """Return titles with a genre selected by any view. Views without a genre filter are ignored."""
    exploded_genres = (
        titles.select("genre_names")
        .distinct()
        .withColumn("genre_name", F.explode("genre_names"))
    )
    matched = join_lookup(
        exploded_genres,
        _build_selection_lookup(views, "genre_names", "genre_name"),
        ["genre_name"],
        "semi",
    )
    matched_lookup = Lookup.of(matched.select("genre_names").distinct())
    return join_lookup(titles, matched_lookup, ["genre_names"], "semi").select(
        *titles.columns
    )


def filter_by_selected_titles(df: DataFrame, views: DataFrame) -> DataFrame:
    """Return rows whose title is selected by any view. Views without a title filter are ignored."""
    return join_lookup(
        df, _build_selection_lookup(views, "titles", "title"), ["title"], "semi"
    ).select(*df.columns)


def _build_selection_lookup(views: DataFrame, filter_col: str, join_key: str) -> Lookup:
    return Lookup.of(views.select(F.explode(filter_col).alias(join_key)).distinct())


def _is_unfiltered(filter_col: str) -> Column:
    return F.col(filter_col).isNull() | (F.size(filter_col) == 0)
