"""Tests that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from reelworks.catalogue import queries as catalogue
from reelworks.catalogue import sql as catalogue_sql
from reelworks.dashboard import queries as dashboard
from reelworks.dashboard import sql as dashboard_sql
from reelworks.insights import queries as insights
from reelworks.insights import sql as insights_sql
from reelworks.plans import queries as plans
from reelworks.plans import sql as plans_sql
from reelworks.quality import queries as quality
from reelworks.quality import sql as quality_sql
from reelworks.streaming import queries as streaming
from reelworks.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

STATEMENTS = {
    plans.monthly_run: plans_sql.GENRE_YEARS_AFTER_RUN,
    plans.monthly_run_resumed: plans_sql.TITLES_AFTER_RUN,
    plans.file_triggered_run: plans_sql.TITLES_AFTER_POLL,
    plans.month_swap_recovery: plans_sql.LOADED_ENRICHED_AND_CORRECTED_FILMS,
    plans.report_as_known_at: plans_sql.GENRE_YEARS_AS_OF,
    plans.backfill_months: plans_sql.BACKFILLED_FILMS,
    plans.extract_months: plans_sql.EXTRACTED_RECORDS,
    plans.refresh_genres: plans_sql.REFRESHED_GENRES,
    plans.load_month: plans_sql.FILMS_AFTER_LOAD,
    plans.reload_landed_months: plans_sql.RELOADED_FILMS,
    plans.load_latest_file: plans_sql.POLLED_ROWS,
    plans.upsert_landed_films: plans_sql.MERGED_FILMS,
    plans.enrich_revenue: plans_sql.ENRICHED_FILMS,
    plans.revenue_fetch_outcomes: plans_sql.FETCH_OUTCOMES,
    plans.apply_revenue_batches: plans_sql.CORRECTED_FILMS,
    plans.revenue_history: plans_sql.REVENUE_PERIODS,
    plans.latest_film_snapshot: plans_sql.CURRENT_FILMS,
    plans.movies_cleaned: plans_sql.CLEANED_ROWS,
    plans.movies_analysis: plans_sql.ANALYSIS_ROWS,
    plans.movie_title_analysis: catalogue_sql.TITLE_REPORT,
    plans.genre_year_statistics: catalogue_sql.GENRE_YEAR_REPORT,
    plans.incremental_report_refresh: plans_sql.CORRECTED_GENRE_YEARS,
    plans.title_report_csv_roundtrip: plans_sql.TITLES_FROM_CSV,
    plans.database_roundtrip: plans_sql.ANALYSIS_ROWS,
    dashboard.year_bounds: dashboard_sql.YEAR_BOUNDS,
    dashboard.filter_options: dashboard_sql.FILTER_OPTIONS,
    dashboard.kpis: dashboard_sql.KPIS,
    dashboard.genre_summary: dashboard_sql.GENRE_SUMMARY,
    dashboard.yearly_trend: dashboard_sql.YEARLY_TREND,
    dashboard.genre_correlation: dashboard_sql.GENRE_CORRELATION,
    dashboard.top_titles: dashboard_sql.TOP_TITLES,
    dashboard.title_listing: dashboard_sql.TITLE_LISTING,
    dashboard.view_title_slices: dashboard_sql.VIEW_TITLE_SLICES,
    dashboard.view_kpis: dashboard_sql.VIEW_KPIS,
    dashboard.view_genre_panels: dashboard_sql.VIEW_GENRE_PANELS,
    quality.paging_audit: quality_sql.PAGING_AUDIT,
    quality.landing_inventory: quality_sql.LANDING_INVENTORY,
    quality.landing_quarantine: quality_sql.LANDING_QUARANTINE,
    quality.month_calendar: quality_sql.MONTH_CALENDAR,
    quality.reload_diff: quality_sql.RELOAD_DIFF,
    quality.monthly_load_counts: quality_sql.MONTHLY_LOAD_COUNTS,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL,
    quality.monthly_column_profile: quality_sql.MONTHLY_COLUMN_PROFILE,
    quality.repeated_film_conflicts: quality_sql.REPEATED_FILM_CONFLICTS,
    quality.unknown_genre_ids: quality_sql.UNKNOWN_GENRE_IDS,
    quality.popularity_drift: quality_sql.POPULARITY_DRIFT,
    quality.film_identity_groups: quality_sql.FILM_IDENTITY_GROUPS,
    quality.deduplicated_genre_year_statistics: quality_sql.DEDUPLICATED_GENRE_YEARS,
    quality.delivery_reconciliation: quality_sql.DELIVERY_RECONCILIATION,
    quality.genre_refresh_impact: quality_sql.GENRE_REFRESH_IMPACT,
    quality.retry_policy_sweep: quality_sql.RETRY_POLICY_SWEEP,
    quality.correction_audit: quality_sql.CORRECTION_AUDIT,
    quality.revenue_coverage: quality_sql.REVENUE_COVERAGE,
    insights.rank_correlation_by_genre: insights_sql.RANK_CORRELATION_BY_GENRE,
    insights.revenue_elasticity_by_genre: insights_sql.REVENUE_ELASTICITY_BY_GENRE,
    insights.measure_correlation_matrix: insights_sql.MEASURE_CORRELATION_MATRIX,
    insights.popularity_decile_revenue: insights_sql.POPULARITY_DECILE_REVENUE,
    insights.rolling_genre_correlation: insights_sql.ROLLING_GENRE_CORRELATION,
    insights.scatter_density: insights_sql.SCATTER_DENSITY,
    insights.genre_year_totals: insights_sql.GENRE_YEAR_TOTALS,
    insights.genre_revenue_share: insights_sql.GENRE_REVENUE_SHARE,
    insights.top_titles_per_genre_year: insights_sql.TOP_TITLES_PER_GENRE_YEAR,
    insights.genre_combinations: insights_sql.GENRE_COMBINATIONS,
    insights.revenue_concentration: insights_sql.REVENUE_CONCENTRATION,
    insights.revenue_outliers: insights_sql.REVENUE_OUTLIERS,
    streaming.file_ingest: streaming_sql.INGESTED_FILMS,
    streaming.extracted_months: plans_sql.EXTRACTED_AND_ENRICHED_FILMS,
    streaming.genre_year_statistics: catalogue_sql.GENRE_YEAR_REPORT,
    streaming.title_report: catalogue_sql.TITLE_REPORT,
    streaming.pending_ids: catalogue_sql.FILMS_TO_FETCH,
    streaming.revenue_updates: streaming_sql.CURRENT_REVENUES,
    streaming.listing_progress: streaming_sql.LISTING_PROGRESS,
    streaming.request_health: streaming_sql.REQUEST_HEALTH,
    streaming.throttle_episodes: streaming_sql.THROTTLE_EPISODES,
    streaming.enrichment_lag: streaming_sql.ENRICHMENT_LAG,
    catalogue.listed_records: catalogue_sql.LISTED_RECORDS,
    catalogue.page_sizes: catalogue_sql.PAGE_SIZES,
    catalogue.landed_names: catalogue_sql.LANDED_NAMES,
    catalogue.checked_deliveries: catalogue_sql.CHECKED_DELIVERIES,
    catalogue.landed_film_rows: catalogue_sql.LANDED_FILM_ROWS,
    catalogue.rows_without_revenue: catalogue_sql.ROWS_WITHOUT_REVENUE,
    catalogue.films_to_fetch: catalogue_sql.FILMS_TO_FETCH,
    catalogue.corrected_figures: catalogue_sql.CORRECTED_FIGURES,
    catalogue.reportable_rows: catalogue_sql.REPORTABLE_ROWS,
    catalogue.recent_rows: catalogue_sql.RECENT_ROWS,
    catalogue.film_genre_ids: catalogue_sql.FILM_GENRE_IDS,
    catalogue.film_genre_names: catalogue_sql.FILM_GENRE_NAMES,
    catalogue.title_genres: catalogue_sql.TITLE_GENRES,
    catalogue.title_measures: catalogue_sql.TITLE_MEASURES,
    catalogue.sorted_titles: catalogue_sql.TITLE_REPORT,
    catalogue.sorted_genre_years: catalogue_sql.GENRE_YEAR_REPORT,
    catalogue.genre_year_means: catalogue_sql.GENRE_YEAR_MEANS,
    catalogue.genre_year_verdicts: catalogue_sql.GENRE_YEAR_VERDICTS,
    dashboard.opening_titles: dashboard_sql.OPENING_TITLES,
    dashboard.titles_of_years: dashboard_sql.TITLES_OF_YEARS,
    dashboard.titles_of_saved_genres: dashboard_sql.TITLES_OF_SAVED_GENRES,
    dashboard.rows_of_saved_titles: dashboard_sql.ROWS_OF_SAVED_TITLES,
}

# These queries use a partitioned sort or a lookup join, so they have a separate code path for large data.
SCALE_DEPENDENT = [
    plans.backfill_months,
    plans.apply_revenue_batches,
    plans.incremental_report_refresh,
    plans.revenue_history,
    plans.report_as_known_at,
    dashboard.filter_options,
    dashboard.title_listing,
    dashboard.view_title_slices,
    quality.genre_refresh_impact,
    quality.repeated_film_conflicts,
    quality.film_identity_groups,
    insights.rank_correlation_by_genre,
    insights.popularity_decile_revenue,
    insights.top_titles_per_genre_year,
    insights.revenue_concentration,
    insights.revenue_outliers,
    streaming.throttle_episodes,
    streaming.enrichment_lag,
]


def name_of(query) -> str:
    return f"{query.__module__.split('.')[1]}.{query.__name__}"


@pytest.mark.parametrize("query", STATEMENTS, ids=name_of)
def test_matches_sql_on_edge_cases(awkward_result, awkward, query):
    assert_matches_sql(awkward_result(query), awkward, STATEMENTS[query])


@pytest.mark.parametrize("query", SCALE_DEPENDENT, ids=name_of)
def test_matches_sql_on_large_data_code_paths(spark, awkward, as_if_large, query):
    assert_matches_sql(query(spark, awkward), awkward, STATEMENTS[query])


@pytest.mark.parametrize(
    "query",
    [plans.monthly_run, plans.movie_title_analysis, dashboard.view_kpis],
    ids=name_of,
)
def test_matches_sql_on_sample_snapshot(spark, data_dir, query):
    snapshot_dir = f"{data_dir}/sf0.01"
    assert_matches_sql(query(spark, snapshot_dir), snapshot_dir, STATEMENTS[query])
