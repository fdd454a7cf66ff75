"""Audits of recorded listings and landed files."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.catalogue import paging, records
from reelworks.functions import json
from reelworks.functions.dates import generate_month_range, landing_month, landing_name
from reelworks.scratch import materialize

COMPARED_FIELDS = [
    "title",
    "release_date",
    "genre_ids",
    "popularity",
    "vote_average",
    "vote_count",
]


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count invalid pages, listings with inconsistent page counts and duplicate film records per month."""
    parsed_pages = materialize(
        paging.parse_page_contents(pages).select(
            *paging.LISTING, "total_pages", "film_ids"
        )
    )
    listing_stats = parsed_pages.groupBy(*paging.LISTING).agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("total_pages").isNull()).alias("bad_pages"),
        (F.min("total_pages") < F.max("total_pages")).alias("shifts"),
        F.sum(F.size("film_ids")).alias("records"),
    )
    monthly_stats = listing_stats.groupBy("partition_month").agg(
        F.count("*").alias("listings"),
        F.sum("pages").alias("pages"),
        F.sum("bad_pages").alias("bad_pages"),
        F.count_if("shifts").alias("shifting_listings"),
        F.sum("records").alias("records"),
    )
    distinct_count = F.count_distinct("id")
    film_counts = (
        parsed_pages.select("partition_month", F.explode("film_ids").alias("id"))
        .groupBy("partition_month")
        .agg(
            distinct_count.alias("films"),
            (F.count("id") - distinct_count).alias("repeated_records"),
        )
    )
    return monthly_stats.join(film_counts, "partition_month", "left").fillna(0)


def build_delivery_inventory(chunks: DataFrame) -> DataFrame:
    """Return each delivery's month, size and malformed chunk count, and whether it is current or late.

    A delivery is late if a later month landed before it, which would cause polling to skip it.
    """
    record_count = F.array_size(json.parse_object_array(F.col("content"), ["id"]))
    deliveries = materialize(
        chunks.withColumn("size", record_count)
        .groupBy("file_name", "landed_at")
        .agg(
            landing_month(F.col("file_name")).alias("partition_month"),
            F.count("*").alias("chunks"),
            F.count_if(F.col("size").isNull()).alias("broken_chunks"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("records"),
        )
    )
    latest_arrivals = deliveries.groupBy("file_name").agg(
        F.max("landed_at").alias("newest")
    )
    # The unpartitioned window is safe because its input has only one row per calendar month.
    later_months_window = Window.orderBy(F.desc("partition_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    late_cutoffs = (
        deliveries.where(F.col("partition_month").isNotNull())
        .groupBy("partition_month")
        .agg(F.min(F.min("landed_at")).over(later_months_window).alias("overtaken_at"))
    )
    return (
        deliveries.join(latest_arrivals, "file_name")
        .join(late_cutoffs, "partition_month", "left")
        .select(
            *deliveries.columns,
            (F.col("landed_at") == F.col("newest")).alias("is_current"),
            F.coalesce(F.col("overtaken_at") < F.col("landed_at"), F.lit(False)).alias(
                "is_late"
            ),
        )
    )


def find_load_errors(chunks: DataFrame) -> DataFrame:
    """Return every chunk or record that would fail a load, with its ``content`` and a ``reason``.

    Record positions are 1-based; position 0 marks a chunk that is not a complete JSON array.
    """

    def build_error(position: Column, content: Column, reason: Column) -> Column:
        return F.struct(
            position.alias("position"), reason.alias("reason"), content.alias("content")
        )

    def validate_record(element: Column, index: Column) -> Column:
        return build_error(index + 1, element, records.get_record_error(element))

    # Split only the few invalid chunks into elements, then apply the loader's own validation to each.
    content = F.col("content")
    validation_results = F.coalesce(
        F.transform(json.array_elements(content), validate_record),
        F.array(build_error(F.lit(0), content, F.lit("bad_json"))),
    )
    return (
        chunks.select(
            "chunk_id",
            "file_name",
            F.inline(
                F.when(
                    records.parse_valid_records(content).isNull(), validation_results
                )
            ),
        )
        .where(F.col("reason").isNotNull())
        .select("chunk_id", "position", "file_name", "reason", "content")
    )


def get_month_statuses(
    films: DataFrame, chunks: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Classify each calendar month as 'loaded', 'landed' (but not loaded) or 'missing'."""
    month = F.col("partition_month")
    calendar = generate_month_range(
        films.sparkSession, first_month, last_month
    ).withColumns({"month_end": F.last_day(month), "file_name": landing_name(month)})
    latest_arrivals = chunks.groupBy("file_name").agg(
        F.max("landed_at").alias("last_landed_at")
    )
    stored_counts = films.groupBy(month).agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.col("revenue").isNull()).alias("pending_rows"),
    )
    state = (
        F.when(F.col("stored_rows") > 0, "loaded")
        .when(F.col("last_landed_at").isNotNull(), "landed")
        .otherwise("missing")
    )
    return (
        calendar.join(latest_arrivals, "file_name", "left")
        .join(stored_counts, "partition_month", "left")
        .fillna(0)
        .select(
            *calendar.columns,
            "last_landed_at",
            "stored_rows",
            "pending_rows",
            state.alias("state"),
        )
    )


def diff_films(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the films that replacing ``stored`` with ``landed`` would add, remove or change.

    Films are compared by their distinct rows, so a difference in duplicate counts alone is not a change.
    """

    def prepare_diff_input(df: DataFrame, is_landed: bool) -> DataFrame:
        films_with_id = df.where(F.col("id").isNotNull()).select(
            "partition_month", "id", *COMPARED_FIELDS
        )
        return films_with_id.withColumns(
            {
                "genre_ids": records.coalesce_genre_ids(F.col("genre_ids")),
                "is_landed": F.lit(is_landed),
            }
        )

    stored_count = F.col("stored_rows")
    landed_count = F.col("landed_rows")
    variant_counts = (
        prepare_diff_input(stored, False)
        .unionByName(prepare_diff_input(landed, True))
        .groupBy("partition_month", "id", *COMPARED_FIELDS)
        .agg(
            F.count_if(~F.col("is_landed")).alias("stored_rows"),
            F.count_if("is_landed").alias("landed_rows"),
        )
    )
    comparison = variant_counts.groupBy("partition_month", "id").agg(
        F.sum(stored_count).alias("stored_rows"),
        F.sum(landed_count).alias("landed_rows"),
        F.bool_or((stored_count == 0) | (landed_count == 0)).alias("differs"),
    )
    change_type = (
        F.when(stored_count == 0, "added")
        .when(landed_count == 0, "removed")
        .otherwise("changed")
    )
    return comparison.where("differs").select(
        "partition_month", "id", change_type.alias("change"), stored_count, landed_count
    )


def reconcile(pages: DataFrame, chunks: DataFrame, films: DataFrame) -> DataFrame:
    """Count the films in each stage and those lost between stages, per month with listed or landed films.

    A film is *listed* on a valid page, *landed* in the month's latest delivery, and *stored* in the table.
    """
    latest_chunks = records.latest_deliveries(records.filter_monthly_chunks(chunks))
    stages = {
        "listed": paging.parse_page_contents(pages).withColumn(
            "id", F.explode_outer("film_ids")
        ),
        "landed": records.preview_records(latest_chunks, "partition_month"),
        "stored": films,
    }
    tagged_dfs = (
        df.select("partition_month", "id", F.lit(stage).alias("stage"))
        for stage, df in stages.items()
    )
    listed, landed, stored = map(F.col, stages)
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("partition_month", "id")
        .agg(
            *(
                F.bool_or(F.col("id").isNotNull() & (F.col("stage") == stage)).alias(
                    stage
                )
                for stage in stages
            )
        )
        .groupBy("partition_month")
        .agg(
            *(F.count_if(stage).alias(stage) for stage in stages),
            F.count_if(listed & ~landed).alias("listed_not_landed"),
            F.count_if(landed & ~stored).alias("landed_not_stored"),
        )
        .where(listed + landed > 0)
    )
