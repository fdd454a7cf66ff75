"""Mergeable summary statistics for two measures, ``x`` and ``y``.

A summary is sufficient to compute both means and the correlation, and partial summaries can be merged.
Sums are centred for numerical stability, so revenues in the billions that differ by a few units
keep their precision (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.stats import correlation_from_sums
from reelworks.schemas import Schema

MOMENTS_SCHEMA: Schema = {
    "n": "bigint",
    **dict.fromkeys(
        ("mean_x", "mean_y", "sxx", "syy", "sxy", "min_x", "max_x", "min_y", "max_y"),
        "double",
    ),
}


def moment_aggregates(x_col: str, y_col: str) -> list[Column]:
    """Return the summary aggregates for two columns, which must be both null or both non-null in each row."""
    x = F.col(x_col).cast("double")
    y = F.col(y_col).cast("double")
    return [
        F.count(x).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    ]


def merge_moments(
    summaries: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partial summaries into one row per key, also computing any ``extra_aggregates``."""
    n = F.col("n")
    key_window = Window.partitionBy(*keys)

    def mean_delta(mean_col: str) -> Column:
        return F.col(mean_col) - F.sum(n * F.col(mean_col)).over(key_window) / F.sum(
            n
        ).over(key_window)

    dx, dy = F.col("_dx"), F.col("_dy")
    return (
        summaries.withColumns(
            {"_dx": mean_delta("mean_x"), "_dy": mean_delta("mean_y")}
        )
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * F.col("mean_x")) / F.sum(n)).alias("mean_x"),
            (F.sum(n * F.col("mean_y")) / F.sum(n)).alias("mean_y"),
            F.sum(F.col("sxx") + n * dx * dx).alias("sxx"),
            F.sum(F.col("syy") + n * dy * dy).alias("syy"),
            F.sum(F.col("sxy") + n * dx * dy).alias("sxy"),
            F.min("min_x").alias("min_x"),
            F.max("max_x").alias("max_x"),
            F.min("min_y").alias("min_y"),
            F.max("max_y").alias("max_y"),
            *extra_aggregates,
        )
    )


def moment_correlation() -> Column:
    """Return the correlation for a summary row, or null unless both measures vary."""
    is_defined = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return F.when(
        is_defined, correlation_from_sums(F.col("sxy"), F.col("sxx"), F.col("syy"))
    )
