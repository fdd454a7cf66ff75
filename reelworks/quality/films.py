"""Audits of the stored film table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.catalogue.genres import has_known_genre
from reelworks.catalogue.grains import Catalogue
from reelworks.operators.joins import Lookup, join_lookup


def load_counts(films: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count rows ``retrieved``, films ``pending`` and those marked ``fetched`` in ``outcomes``, per month."""
    retrieved_counts = films.groupBy("partition_month").agg(
        F.count("*").alias("retrieved")
    )
    fetch_counts = outcomes.groupBy("partition_month").agg(
        F.count("*").alias("pending"),
        F.count_if(F.col("outcome") == "fetched").alias("fetched"),
    )
    return retrieved_counts.join(fetch_counts, "partition_month", "left").fillna(0)


def build_cleaning_funnel(catalogue: Catalogue) -> DataFrame:
    """Count rows by month and ``fate``: the first cleaning rule that drops the row, or 'kept'."""
    genre_ids = F.col("genre_ids")
    cleaning_status = (
        F.when(F.col("release_date").isNull(), "no_date")
        .when(F.col("revenue").isNull(), "revenue_pending")
        .when(F.col("revenue") <= 0, "no_revenue")
        .when(F.col("popularity").isNull(), "no_popularity")
        .when(genre_ids.isNull() | (F.size(genre_ids) == 0), "no_genre")
        .when(~has_known_genre(genre_ids, catalogue.genres), "unknown_genre")
        .when(F.year("release_date") < catalogue.first_year, "too_old")
        .otherwise("kept")
    )
    return (
        catalogue.films.withColumn("fate", cleaning_status)
        .groupBy("partition_month", "fate")
        .agg(F.count("*").alias("row_count"), F.count_distinct("id").alias("nb_films"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("partition_month")),
        )
    )


def profile_columns(films: DataFrame) -> DataFrame:
    """Compute row, null, empty and exact distinct counts per month and column.

    The table is unpivoted in a single scan, with one value column per data type. Each unpivoted row fills
    only the column for its type, so values are compared in their stored type rather than as strings.
    """
    dtypes = {name: dtype for name, dtype in films.dtypes if name != "partition_month"}
    value_columns = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(sorted(set(dtypes.values())))
    }

    def build_stack_row(index: int, name: str) -> str:
        values = (name if dtype == dtypes[name] else "NULL" for dtype in value_columns)
        return ", ".join([str(index), *values])

    def is_empty(dtype: str) -> Column:
        value = F.col(value_columns[dtype])
        return value == "" if dtype == "string" else F.array_size(value) == 0

    stack_expr = f"stack({len(dtypes)}, {', '.join(build_stack_row(index, name) for index, name in enumerate(dtypes))})"
    unpivoted = films.select(
        "partition_month", F.expr(stack_expr).alias("column", *value_columns.values())
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))
    is_not_null = F.expr(
        " OR ".join(f"{name} IS NOT NULL" for name in value_columns.values())
    )
    has_empty_value = F.coalesce(
        *(
            is_empty(dtype)
            for dtype in value_columns
            if dtype.startswith(("string", "array"))
        ),
        F.lit(False),
    )
    return (
        value_counts.groupBy("partition_month", "column")
        .agg(
            F.lit(list(dtypes))[F.col("column")].alias("column_name"),
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_not_null, 0).otherwise(F.col("rows"))).alias("null_count"),
            F.sum(F.when(has_empty_value, F.col("rows")).otherwise(0)).alias(
                "empty_count"
            ),
            F.count_if(is_not_null).alias("distinct_count"),
        )
        .drop("column")
    )


def find_duplicate_films(films: DataFrame) -> DataFrame:
    """Return the films with multiple rows, with counts of exact duplicates and conflicting values."""
    # Most films have one row, so find duplicate ids first to avoid comparing text columns for every film.
    duplicate_ids = films.groupBy("id").count().where(F.col("count") > 1).select("id")
    duplicate_rows = join_lookup(films, Lookup.of(duplicate_ids), ["id"], "semi")
    variant_counts = duplicate_rows.groupBy(*films.columns).agg(
        F.count("*").alias("rows")
    )
    duplicate_stats = variant_counts.groupBy("id").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - 1).alias("exact_copies"),
        F.count_distinct("partition_month").alias("months"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct(F.year("release_date")).alias("release_years"),
        F.count_distinct("revenue").alias("revenues"),
    )
    has_conflict = F.greatest("titles", "release_years", "revenues") > 1
    return duplicate_stats.withColumn("conflicting", has_conflict)
