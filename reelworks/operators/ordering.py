"""Row numbers, running sums and exact medians over groups of any size.

A window partitioned by genre sends a whole genre to one task. These operators instead sort all rows
with a range shuffle and split them into *slices*, so a large group spans many tasks. Each slice is
processed independently, then combined with offsets from a table with one row per group and slice.

Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelworks.functions.stats import ceil_div, floor_div
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.scratch import materialize

SLICE_COLUMN = "_slice"
# A slice holds at most 2**16 rows.
SLICE_BITS = 16


def add_slice_ids(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order_by`` and add a non-decreasing slice id.

    Range partition boundaries are sampled, so the result is materialized to give every reader the same slices.
    """
    row_id = F.monotonically_increasing_id()
    return materialize(
        rows.orderBy(*order_by).withColumn(
            SLICE_COLUMN, F.shiftright(row_id, SLICE_BITS)
        )
    )


def preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding slices, for a table with one row per group and slice."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_row_numbers(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order_by``, and ``group_size``.

    Rows that tie on all sort keys share a slice, so end ``order_by`` with a tiebreaker.
    """
    slice_keys = [*group_cols, SLICE_COLUMN]
    sorted_df = materialize(
        rows.orderBy(*group_cols, *order_by).withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sorted_df.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(preceding_slices_window(group_cols)), F.lit(0)
    )
    offsets = slice_stats.select(
        *slice_keys,
        (preceding_count + 1 - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*group_cols)).alias("group_size"),
    )
    return join_lookup(sorted_df, Lookup.of(offsets), slice_keys).select(
        *rows.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "group_size",
    )


def is_lower_median() -> Column:
    """Return whether a numbered row is its group's middle row, or the lower of the two in an even-sized group."""
    return F.col("position") == ceil_div(F.col("group_size"), 2)


def is_median_row() -> Column:
    """Return whether a numbered row is its group's middle row, or either of the two in an even-sized group."""
    return is_lower_median() | (
        F.col("position") == floor_div(F.col("group_size"), 2) + 1
    )


def add_running_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each of ``sum_cols``, add ``<column>_before``, the sum over the group's preceding rows, and
    ``<column>_total``, the group total. ``order_by`` must be unique within each group.
    """
    slice_keys = [*group_cols, SLICE_COLUMN]
    sorted_df = add_slice_ids(rows, [*group_cols, *order_by])
    preceding_window = preceding_slices_window(group_cols)
    group_window = Window.partitionBy(*group_cols)
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    slice_totals = sorted_df.groupBy(*slice_keys).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )
    offsets = slice_totals.select(
        *slice_keys,
        *(
            sum_over(column, preceding_window).alias(f"{column}_before")
            for column in sum_cols
        ),
        *(
            sum_over(column, group_window).alias(f"{column}_total")
            for column in sum_cols
        ),
    )
    running_sums = {
        f"{column}_before": F.col(f"{column}_before") + sum_over(column, slice_window)
        for column in sum_cols
    }
    return (
        sorted_df.join(offsets, slice_keys).withColumns(running_sums).drop(SLICE_COLUMN)
    )


def compute_value_ranks(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return each group's distinct values with the row counts ``below``, ``equal`` to and ``above`` each
    value, plus any ``aggregates`` over the equal rows. Ties are aggregated before sorting.
    """
    value_counts = rows.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("equal"), *aggregates
    )
    below = F.col("equal_before")
    above = F.col("equal_total") - below - F.col("equal")
    ranked = add_running_sums(value_counts, group_cols, [value_col], ["equal"])
    return ranked.select(
        *value_counts.columns, below.alias("below"), above.alias("above")
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group sorted by ``order_by``, with their ``position``.

    For a ``count`` of up to 1000, Spark applies the limit in each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("position", position).where(F.col("position") <= count)
