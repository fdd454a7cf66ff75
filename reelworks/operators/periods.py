"""Build SCD Type 2 validity periods from timestamped observations, for keys with any number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.operators.ordering import (
    SLICE_COLUMN,
    preceding_slices_window,
    add_slice_ids,
)


def build_validity_periods(
    observations: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive equal values into periods with a 1-based ``version``, ``valid_from`` and ``valid_to``.

    The input must have one row per key and ``valid_from``. Comparisons of ``value_col`` are null-safe.
    Changes are detected within each slice of the sorted observations, and a summary per key and slice
    resolves changes at slice boundaries.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    slice_window = Window.partitionBy(*slice_keys).orderBy("valid_from")
    is_first_row = F.lag("valid_from").over(slice_window).isNull()
    has_changed = ~is_first_row & ~F.col(value_col).eqNullSafe(
        F.lag(value_col).over(slice_window)
    )
    flagged_df = add_slice_ids(observations, [*keys, "valid_from"]).withColumns(
        {"_leads": is_first_row, "_changes": has_changed}
    )
    return (
        flagged_df.join(
            _compute_slice_boundaries(flagged_df, keys, value_col), slice_keys
        )
        .where(F.col("_changes") | (F.col("_leads") & F.col("_opens")))
        .select(
            *keys,
            (F.col("_earlier") + F.row_number().over(slice_window))
            .cast("int")
            .alias("version"),
            value_col,
            "valid_from",
            F.coalesce(F.lead("valid_from").over(slice_window), "_next_start").alias(
                "valid_to"
            ),
        )
    )


def _compute_slice_boundaries(
    flagged_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Per key and slice, return whether its first row starts a period, the prior period count and the next start."""
    slice_stats = flagged_df.groupBy(*keys, SLICE_COLUMN).agg(
        F.min("valid_from").alias("first_at"),
        F.min_by(value_col, "valid_from").alias("first_value"),
        F.max_by(value_col, "valid_from").alias("last_value"),
        F.count_if("_changes").alias("changes"),
        F.min(F.when(F.col("_changes"), F.col("valid_from"))).alias("first_change"),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_period = F.lag(SLICE_COLUMN).over(key_window).isNotNull() & F.col(
        "first_value"
    ).eqNullSafe(F.lag("last_value").over(key_window))
    starts_period = F.col("_opens")
    period_count = F.col("changes") + starts_period.cast("int")
    first_start = F.when(starts_period, F.col("first_at")).otherwise(
        F.col("first_change")
    )
    return slice_stats.withColumn("_opens", ~continues_period).select(
        *keys,
        SLICE_COLUMN,
        starts_period,
        F.coalesce(
            F.sum(period_count).over(preceding_slices_window(keys)), F.lit(0)
        ).alias("_earlier"),
        F.min(first_start).over(following_window).alias("_next_start"),
    )
