"""Dashboard queries over a snapshot, covering the default view and all saved views."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.catalogue.grains import Catalogue
from reelworks.catalogue.reports import TITLE_KEY, aggregate_titles
from reelworks.dashboard import panels
from reelworks.dashboard.selection import Dashboard, Selection
from reelworks.dashboard.views import (
    apply_views,
    filter_by_selected_genres,
    filter_by_selected_titles,
)
from reelworks.plans.publish import ANALYSIS_TABLE, TITLE_TABLE
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.warehouse import Warehouse


def _load_dashboard(spark: SparkSession, folder: str) -> Dashboard:
    return Dashboard.of_catalogue(Catalogue.of_snapshot(spark, folder))


def _load_default_view(spark: SparkSession, folder: str) -> Dashboard:
    return _load_dashboard(spark, folder).select_default()


def _load_saved_views(spark: SparkSession, folder: str) -> Dashboard:
    return apply_views(
        _load_dashboard(spark, folder), Snapshot(spark, folder).read("dashboard_views")
    )


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year slider's bounds and ``default_from``, the default view's start year."""
    return _load_dashboard(spark, folder).year_bounds()


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre and title filter ``option`` with its ``position`` within its ``kind``."""
    return _load_dashboard(spark, folder).filter_options()


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default view's film count, means, correlation and correlation strength label."""
    return panels.headline(_load_default_view(spark, folder).titles)


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre's mean revenue and popularity, with ranks, for the default view's bar charts."""
    return panels.build_genre_summary(_load_default_view(spark, folder).genre_rows)


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return means and film counts per genre and year for the default view's line charts."""
    return panels.build_yearly_trend(_load_default_view(spark, folder).genre_rows)


def genre_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the default view's genres by descending correlation, excluding null correlations."""
    return panels.rank_genre_correlations(_load_default_view(spark, folder).genre_rows)


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default view's top ten titles by revenue and top ten by popularity."""
    return panels.build_top_rankings(_load_default_view(spark, folder).titles)


def title_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return all titles in the default view, with a consecutive ``position`` for pagination."""
    return panels.build_title_listing(_load_default_view(spark, folder).titles)


def view_title_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles matching each saved view.

    A view filters on years, genre names and titles. Null or empty filters are ignored.
    """
    return _load_saved_views(spark, folder).titles.select(
        "view_id", *TITLE_KEY, "genres", "popularity", "revenue"
    )


def view_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for each saved view that matches at least one title."""
    return panels.compute_kpis(_load_saved_views(spark, folder).titles, "view_id")


def view_genre_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre means and correlations for each saved view."""
    return panels.compute_genre_metrics(
        _load_saved_views(spark, folder).genre_rows, "view_id"
    )


def opening_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles for the default view's scatter plot."""
    return _load_default_view(spark, folder).titles.drop("genre_names")


def titles_of_years(
    spark: SparkSession, folder: str, year_from: int = 2020, year_to: int = 2024
) -> DataFrame:
    """Return the titles released within an inclusive year range."""
    return (
        _load_dashboard(spark, folder)
        .select(Selection(year_from, year_to))
        .titles.drop("genre_names")
    )


def titles_of_saved_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the stored title report to titles with a genre selected by any saved view."""
    catalogue = Catalogue.of_snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    genre_rows = warehouse.replace(ANALYSIS_TABLE, catalogue.genre_rows())
    warehouse.replace(
        TITLE_TABLE, aggregate_titles(genre_rows, catalogue.genres).drop("genre_names")
    )
    titles = Dashboard.of_warehouse(warehouse).titles
    return filter_by_selected_genres(
        titles, Snapshot(spark, folder).read("dashboard_views")
    ).drop("genre_names")


def rows_of_saved_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return genre rows for titles selected by any saved view, including films that share a title."""
    return filter_by_selected_titles(
        _load_dashboard(spark, folder).genre_rows,
        Snapshot(spark, folder).read("dashboard_views"),
    )
