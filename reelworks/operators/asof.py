"""A forward as-of join that avoids the row explosion of a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.operators.ordering import (
    SLICE_COLUMN,
    preceding_slices_window,
    add_slice_ids,
)


def join_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, event_time_col: str
) -> DataFrame:
    """Add ``event_time_col``: the key's earliest event time at or after the row's ``time_col``, or null.

    A range join would pair every row of a hot key with all of its events. Instead, union both sides,
    sort by descending time, and take a running minimum of the event time.
    """
    timeline = df.withColumn("_tiebreak", F.xxhash64(*df.columns)).unionByName(
        events.select(
            key, event_time_col, F.col(event_time_col).alias(time_col)
        ).distinct(),
        allowMissingColumns=True,
    )
    # Events have a null tiebreaker, so they sort before input rows with the same timestamp.
    order_by = [F.desc(time_col), F.asc_nulls_first("_tiebreak")]
    sorted_df = add_slice_ids(timeline, [key, *order_by])
    preceding_minimums = (
        sorted_df.groupBy(key, SLICE_COLUMN)
        .agg(F.min(event_time_col).alias(event_time_col))
        .select(
            key,
            SLICE_COLUMN,
            F.min(event_time_col)
            .over(preceding_slices_window([key]))
            .alias("_carried"),
        )
    )
    slice_window = (
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumn(event_time_col, F.min(event_time_col).over(slice_window))
        .where(F.col("_tiebreak").isNotNull())
        .join(
            preceding_minimums.where(F.col("_carried").isNotNull()),
            [key, SLICE_COLUMN],
            "left",
        )
        .select(*df.columns, F.least(event_time_col, "_carried").alias(event_time_col))
    )
