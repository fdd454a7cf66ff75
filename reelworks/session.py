"""A SparkSession tuned for the jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelworks.scratch import is_single_process

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One film or month may hold a third of the rows, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job runs hundreds of small plans, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams checkpoint intermediate results in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A monthly table has at most a few hundred partitions, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. ``master`` defaults to the ``spark-submit`` setting."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("reelworks").config(
        map={**DEFAULTS, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_process(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # Spark never coalesces streaming state partitions, and would open 200 state stores on one machine.
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
