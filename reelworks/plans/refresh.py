"""Apply revenue corrections between full rebuilds and incrementally refresh the genre-year report.

The statistical moments and film IDs of each *cell* (month, genre and year) are stored alongside the report,
so a refresh reads only the corrected month partitions of the film table.
"""

import hashlib
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue import cleaning, summaries
from reelworks.catalogue.grains import Catalogue
from reelworks.catalogue.reports import GENRE_YEAR_KEY
from reelworks.operators.joins import Lookup, join_lookup, join_null_safe
from reelworks.operators.moments import MOMENTS_SCHEMA, moment_aggregates
from reelworks.plans.publish import (
    GENRE_YEAR_TABLE,
    publish_genre_year_report,
    load_catalogue,
)
from reelworks.plans.updates import RevenueUpdates
from reelworks.schemas import Schema
from reelworks.scratch import stage
from reelworks.sources import files
from reelworks.sources.tables import MonthlyTable, filter_months, count_rows_by_month
from reelworks.sources.warehouse import Warehouse

SUMMARY_TABLE = "genre_year_summaries"
CELL_TABLE = "genre_year_cells"
MEMBER_TABLE = "genre_year_members"
CELL_SCHEMA: Schema = {
    "partition_month": "date",
    "genre_name": "string",
    "release_year": "int",
}
REVENUE_COLUMNS = ["old_revenue", "new_revenue"]


def apply_corrections(
    warehouse: Warehouse, batches: DataFrame, as_of: date
) -> list[date]:
    """Apply corrections to the genre-year report and the film table, and return the rewritten months.

    The report's summaries are rebuilt if another writer has changed the tables since the last call,
    or if that call was interrupted. The other derived tables are updated at the next full rebuild.
    """
    updates = RevenueUpdates.of_batches(batches)
    before = load_catalogue(warehouse, as_of)
    if not files.exists(warehouse.spark, _summary_marker_path(warehouse, before)):
        store_refreshable_report(warehouse, before)
    refresh_genre_year_report(warehouse, before, updates)
    months = updates.write_to(warehouse.films)
    files.touch(
        warehouse.spark,
        _summary_marker_path(warehouse, load_catalogue(warehouse, as_of)),
    )
    return months


def store_refreshable_report(warehouse: Warehouse, catalogue: Catalogue) -> None:
    """Write the genre-year report and the state tables needed to refresh it incrementally."""
    rows = catalogue.genre_rows("partition_month")
    member_table = _get_member_table(warehouse)
    stored_summaries = warehouse.replace(SUMMARY_TABLE, summaries.summarise(rows))
    warehouse.replace(GENRE_YEAR_TABLE, summaries.to_report(stored_summaries))
    warehouse.replace(CELL_TABLE, _aggregate_cells(rows))
    member_table.replace_months(_distinct_members(rows), clearing=member_table.months())


def refresh_genre_year_report(
    warehouse: Warehouse, before: Catalogue, updates: RevenueUpdates
) -> DataFrame:
    """Apply revenue updates to the refreshable report built from ``before``, and publish it.

    Only cells with changed rows are reaggregated. Groups with no remaining rows are dropped.
    """
    # Keep rows that have valid revenue either before or after the update.
    candidates = updates.compared(
        filter_months(before.films, updates.counts)
    ).withColumn("revenue", F.greatest(*REVENUE_COLUMNS))
    extra_columns = ["partition_month", *REVENUE_COLUMNS, "is_changed"]
    rows = cleaning.genre_rows(
        candidates, before.genres, before.first_year, *extra_columns
    )
    rows = stage(
        rows.select(*GENRE_YEAR_KEY, "id", "popularity", *extra_columns),
        "corrected-rows",
    )
    changed_keys = Lookup.of(rows.where("is_changed").select(*CELL_SCHEMA).distinct())
    changed_months = list(count_rows_by_month(changed_keys.rows))
    member_table = _get_member_table(warehouse)
    rows = filter_months(rows, changed_months)
    valid_rows = rows.where(F.col("new_revenue") > 0).withColumnRenamed(
        "new_revenue", "revenue"
    )

    unchanged_cells = join_lookup(
        warehouse.read(CELL_TABLE, {**CELL_SCHEMA, **MOMENTS_SCHEMA}),
        changed_keys,
        [*CELL_SCHEMA],
        "anti",
        null_safe=True,
    )
    recomputed_cells = _aggregate_cells(
        join_lookup(valid_rows, changed_keys, [*CELL_SCHEMA], "semi", null_safe=True)
    )
    cells = stage(unchanged_cells.unionByName(recomputed_cells), "cells")
    previous_counts = warehouse.read(SUMMARY_TABLE, summaries.SUMMARY_SCHEMA).select(
        *GENRE_YEAR_KEY, "nb_films"
    )
    count_deltas = _compute_film_count_deltas(
        rows, member_table.read().where(~F.col("partition_month").isin(changed_months))
    )
    merged = summaries.merge(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [cells, previous_counts, count_deltas],
        )
    )

    # Overwrite the summaries first: this deletes their marker, so a later failure forces a rebuild on the next call.
    refreshed = warehouse.replace(SUMMARY_TABLE, merged.where(F.col("n") > 0))
    warehouse.replace(CELL_TABLE, cells)
    member_table.replace_months(_distinct_members(valid_rows), clearing=changed_months)
    return publish_genre_year_report(warehouse, summaries.to_report(refreshed))


def _get_member_table(warehouse: Warehouse) -> MonthlyTable:
    return warehouse.monthly_table(MEMBER_TABLE, {**CELL_SCHEMA, "id": "bigint"})


def _aggregate_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CELL_SCHEMA).agg(*moment_aggregates("popularity", "revenue"))


def _distinct_members(rows: DataFrame) -> DataFrame:
    return (
        rows.select(*CELL_SCHEMA, "id")
        .dropna(subset="id")
        .distinct()
        .hint("rebalance", "partition_month")
    )


def _compute_film_count_deltas(
    rows: DataFrame, unchanged_members: DataFrame
) -> DataFrame:
    """Return the net change in distinct film count per genre and year.

    A film that also belongs to the group in an unchanged month does not affect the count.
    """
    join_keys = [*GENRE_YEAR_KEY, "id"]
    was_counted, is_counted = (
        (F.count_if(F.col(column) > 0) > 0).cast("int") for column in REVENUE_COLUMNS
    )
    deltas = Lookup.of(
        rows.dropna(subset="id")
        .groupBy(*join_keys)
        .agg((is_counted - was_counted).alias("gain"))
        .where("gain != 0")
    )
    retained_members = join_lookup(
        unchanged_members, deltas, join_keys, "semi", null_safe=True
    )
    effective_deltas = join_null_safe(deltas.rows, retained_members, join_keys, "anti")
    return effective_deltas.groupBy(*GENRE_YEAR_KEY).agg(
        F.sum("gain").alias("nb_films")
    )


def _summary_marker_path(warehouse: Warehouse, catalogue: Catalogue) -> str:
    """Return the path of the marker tying the summaries to this catalogue. Overwriting them deletes it."""
    # Every write produces new file names, so the input files identify the table version.
    state = (
        catalogue.first_year,
        sorted(catalogue.films.inputFiles()),
        sorted(catalogue.genres.inputFiles()),
    )
    return f"{warehouse.table(SUMMARY_TABLE).folder}/_of_{hashlib.sha256(repr(state).encode()).hexdigest()}"
