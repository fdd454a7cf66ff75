"""Cluster titles by popularity and revenue into segments such as hits, sleepers and popular flops.

Runs Spark ML k-means on the distinct points, each weighted by its title count.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.reports import TITLE_KEY, with_log_measures
from reelworks.functions.stats import varies
from reelworks.scratch import materialize, materialize_and_count

NUM_SEGMENTS = 6


def segment_titles(
    titles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each title with positive popularity a ``segment``, numbered from 1 by ascending centroid revenue."""
    output_cols = [*TITLE_KEY, "popularity", "revenue"]
    points = _standardize(with_log_measures(materialize(titles.select(*output_cols))))
    x, y = F.col("x"), F.col("y")
    weighted_points = (
        points.groupBy(x, y)
        .count()
        .withColumn("features", array_to_vector(F.array(x, y)))
    )
    training_df, num_points = materialize_and_count(weighted_points)
    if num_points < 2:
        return points.select(*output_cols, F.lit(1).alias("segment"))
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=0.005, seed=seed
    ).fit(training_df)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
    distances = F.array(
        *((x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centroids)
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances))
    return points.select(*output_cols, nearest_cluster.cast("int").alias("segment"))


def _standardize(points: DataFrame) -> DataFrame:
    """Scale ``x`` and ``y`` to zero mean and unit variance; a constant column becomes 0."""
    stats = points.agg(
        *(
            F.array(F.avg(column), F.when(varies(column), F.stddev_pop(column))).alias(
                column
            )
            for column in "xy"
        )
    ).first()
    return points.withColumns(
        {
            column: (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
            for column, (mean, stddev) in stats.asDict().items()
        }
    )
