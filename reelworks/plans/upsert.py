"""Upsert landed files into a film table with one row per month and film.

Unlike a reload, an upsert deletes nothing and preserves previously fetched revenue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.plans.load import stage_files
from reelworks.plans.outcome import Outcome
from reelworks.schemas import Schema
from reelworks.sources.tables import (
    MonthlyTable,
    repartition_by_month,
    filter_months,
    count_rows_by_month,
)
from reelworks.sources.warehouse import Warehouse

KEYED_FILM_SCHEMA: Schema = {
    "partition_month": "date",
    "id": "bigint",
    "title": "string",
    "popularity": "double",
    "vote_count": "int",
    "revenue": "bigint",
    "action": "string",
}
# For duplicate keys within the source or target, keep the row that ranks highest by these columns.
RANKING_COLUMNS = ["vote_count", "popularity", "title"]


def get_keyed_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the ``keyed_films`` table; ``action`` records how the month's last merge affected each row."""
    return warehouse.monthly_table("keyed_films", KEYED_FILM_SCHEMA)


def write_keyed_films(warehouse: Warehouse, films: DataFrame) -> None:
    """Deduplicate ``films`` by month and id, and overwrite the matching partitions of the keyed table."""
    get_keyed_table(warehouse).replace_months(
        _deduplicate_by_key(_prepare_merge_input(films, landed=False))
    )


def upsert_landed_files(warehouse: Warehouse, chunks: DataFrame) -> Outcome:
    """Upsert the latest delivery of each monthly file, if valid. Other partitions are not rewritten."""
    staged = stage_files(chunks)
    table = get_keyed_table(warehouse)
    if staged.filled:
        stored = _prepare_merge_input(
            filter_months(table.read(), staged.filled), landed=False
        )
        table.replace_months(
            _deduplicate_by_key(
                stored.unionByName(_prepare_merge_input(staged.rows, landed=True))
            )
        )
    return staged.outcome.logged("merge")


def _prepare_merge_input(df: DataFrame, landed: bool) -> DataFrame:
    films_with_id = df.where(F.col("id").isNotNull())
    return films_with_id.select(
        "partition_month",
        "id",
        *RANKING_COLUMNS,
        "revenue",
        F.lit(landed).alias("landed")
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Merge stored and landed rows into one row per month and id in a single aggregation.

    Landed rows take precedence but have no revenue, so the stored revenue is preserved.
    """
    top_ranked = F.max(F.struct("landed", *RANKING_COLUMNS))
    action = (
        F.when(F.bool_and("landed"), "inserted")
        .when(F.bool_or("landed"), "updated")
        .otherwise("kept")
    )
    deduplicated = df.groupBy("partition_month", "id").agg(
        *(top_ranked[name].alias(name) for name in RANKING_COLUMNS),
        F.max("revenue").alias("revenue"),
        action.alias("action")
    )
    return repartition_by_month(deduplicated, count_rows_by_month(df), F.col("id"))
