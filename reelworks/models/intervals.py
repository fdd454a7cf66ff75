"""Bootstrap confidence intervals for per-genre correlations, computing all resamples in a single pass.

When n titles are sampled with replacement, each title's count is approximately Poisson(1). Each title
therefore gets a Poisson weight per resample, derived from its hash (Chamandy et al., 2012). Tasks compute
partial weighted sums that Spark then merges, so no task has to hold an entire genre.
"""

from collections.abc import Iterator
from itertools import accumulate
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.reports import title_hash
from reelworks.functions.stats import correlation_from_sums
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.operators.moments import moment_correlation, moment_aggregates
from reelworks.scratch import materialize

RESAMPLES = 1000
MIN_DISTINCT_VALUES = 30
TITLES_PER_BLOCK = 128
# Inverse CDF table that maps a random 16-bit integer to a Poisson(1) weight.
POISSON_LOOKUP = np.searchsorted(
    [*accumulate(exp(-1) / factorial(k) for k in range(12))],
    np.arange(0.5, 2**16) / 2**16,
)
SUM_COLUMNS = ["n", "x", "y", "xx", "yy", "xy"]


def bootstrap_correlation_intervals(
    genre_titles: DataFrame, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return the exact correlation and its ``low`` and ``high`` bounds for each genre with enough distinct values."""
    points = materialize(
        genre_titles.select(
            "genre_name", "popularity", "revenue", title_hash(seed).alias("draw")
        )
    )
    distinct_count = F.least(
        F.count_distinct("popularity"), F.count_distinct("revenue")
    )
    eligible_genres = (
        points.groupBy("genre_name")
        .agg(distinct_count.alias("variety"))
        .where(F.col("variety") >= MIN_DISTINCT_VALUES)
    )
    genre_moments = Lookup.of(
        points.groupBy("genre_name")
        .agg(*moment_aggregates("popularity", "revenue"))
        .join(eligible_genres, "genre_name")
    )
    centred = join_lookup(points, genre_moments, ["genre_name"]).selectExpr(
        "genre_name", "draw", "popularity - mean_x AS x", "revenue - mean_y AS y"
    )

    n, x, y, xx, yy, xy = map(F.sum, SUM_COLUMNS)
    resample_corr = correlation_from_sums(
        n * xy - x * y, n * xx - x * x, n * yy - y * y
    ).alias("redrawn")
    resamples = (
        _compute_weighted_sums(centred)
        .groupBy("genre_name", "resample")
        .agg(resample_corr)
        .where(~F.isnan("redrawn"))
    )
    # Round to ten decimals to remove floating-point noise from Spark's nondeterministic summation order.
    quantiles = {"low": (1 - confidence) / 2, "high": (1 + confidence) / 2}
    bounds = [
        F.round(F.percentile("redrawn", quantile), 10).alias(name)
        for name, quantile in quantiles.items()
    ]
    estimates = genre_moments.rows.select(
        "genre_name",
        F.col("n").alias("nb_titles"),
        moment_correlation().alias("correlation"),
    )
    return estimates.join(
        resamples.groupBy("genre_name").agg(*bounds), "genre_name", "left"
    )


def _compute_weighted_sums(centred: DataFrame) -> DataFrame:
    """Compute the partial sums in ``SUM_COLUMNS`` per partition, genre and ``resample``."""
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=(2, RESAMPLES), dtype=np.uint64)
        | 1
    )
    poisson_lookup = POISSON_LOOKUP.astype(np.uint8)

    def compute_weights(hashes: np.ndarray) -> np.ndarray:
        mixed = hashes[:, None] * multipliers[0]
        return poisson_lookup[(mixed ^ mixed >> 32) * multipliers[1] >> 48].astype(
            np.float64
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            encoded_genres = batch["genre_name"].dictionary_encode()
            hashes, x, y = (batch[column].to_numpy() for column in ("draw", "x", "y"))
            terms = np.array([np.ones_like(x), x, y, x * x, y * y, x * y])
            for genre_index, genre in enumerate(encoded_genres.dictionary.to_pylist()):
                row_indices = np.flatnonzero(
                    encoded_genres.indices.to_numpy() == genre_index
                )
                for block in np.split(
                    row_indices,
                    range(TITLES_PER_BLOCK, len(row_indices), TITLES_PER_BLOCK),
                ):
                    sums = np.einsum(
                        "st,tr->sr",
                        terms[:, block],
                        compute_weights(hashes[block].view(np.uint64)),
                    )
                    totals[genre] = totals.get(genre, 0) + sums
        for genre, sums in totals.items():
            keys = {"genre_name": [genre] * RESAMPLES, "resample": np.arange(RESAMPLES)}
            yield pa.record_batch(keys | dict(zip(SUM_COLUMNS, sums)))

    return centred.mapInArrow(
        aggregate_partition,
        f"genre_name string, resample bigint, {' double, '.join(SUM_COLUMNS)} double",
    )
