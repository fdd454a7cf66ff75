"""Point-in-time versions of the genre and year report, used to explain metrics that have since changed."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue import cleaning
from reelworks.catalogue.corrections import (
    explode_corrections,
    resolve_effective_revenue,
)
from reelworks.catalogue.reports import genre_year_report
from reelworks.operators.joins import Lookup, update_from


def build_reports_as_of(
    films: DataFrame,
    genres: DataFrame,
    batches: DataFrame,
    as_of_times: Collection[datetime],
) -> DataFrame:
    """Build the report as of each time (``known_at``), using the months completed and corrections sent by then.

    Times are naive UTC datetimes. ``films`` holds the uncorrected revenue. All times share the same scans.
    """
    time_literals = [
        F.lit(iso_time).cast("timestamp_ntz")
        for iso_time in sorted({time.isoformat() for time in as_of_times})
    ]
    corrected = _get_films_as_of(films, batches, time_literals)
    genre_rows = cleaning.genre_rows(
        corrected,
        genres,
        cleaning.first_year(min(as_of_times, default=datetime.max)),
        "known_at",
    )
    return genre_year_report(genre_rows, "known_at", versions=time_literals)


def _get_films_as_of(
    films: DataFrame, batches: DataFrame, as_of_times: Sequence[Column]
) -> DataFrame:
    """Return each film row once per ``known_at`` time whose report covers it, with the revenue in effect then.

    Corrections are joined before the explode, so additional times do not multiply the rows in the join.
    """
    time_array = F.array(*as_of_times).cast("array<timestamp_ntz>")
    corrections = explode_corrections(batches).where(
        F.col("sent_at") <= F.array_max(time_array)
    )
    films_in_window = films.where(
        F.array_contains(F.array(*map(_is_in_report_window, as_of_times)), True)
    ).withColumn("figures", F.lit(None))
    correction = F.get("figures", "time_index")
    return (
        update_from(
            films_in_window,
            Lookup.of(resolve_effective_revenue(corrections, as_of_times)),
            ["partition_month", "id"],
            "figures",
        )
        .select("*", F.posexplode(time_array).alias("time_index", "known_at"))
        .where(_is_in_report_window(F.col("known_at")))
        .withColumn(
            "revenue",
            F.when(correction.isNull(), F.col("revenue")).otherwise(
                correction["revenue"]
            ),
        )
    )


def _is_in_report_window(time: Column) -> Column:
    """Return whether, at ``time``, the partition month had ended and the release year was in the reporting window."""
    is_recent = F.year("release_date") >= F.year(time) - cleaning.TRAILING_YEARS
    return (F.col("partition_month") < F.trunc(time, "month")) & is_recent
