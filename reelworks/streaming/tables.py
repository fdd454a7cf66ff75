"""Parquet sink tables for streaming jobs, with one directory per micro-batch.

Writes are idempotent: a batch reads only earlier batches' directories and overwrites only its own, so a
replay after a restart writes the same rows without loss or duplication. A batch also writes only
its changes, whereas overwriting partitions would rewrite the whole table each time.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.joins import Lookup, join_lookup
from reelworks.schemas import Schema, to_ddl
from reelworks.sources import files
from reelworks.sources.tables import empty_dataframe

# Once this many directories cover batch ranges of equal size, they are compacted into one.
FAN_IN = 16
MAX_BATCHES = 10**9
PERIOD_COLUMN = "calendar_month"

Transform = Callable[[DataFrame], DataFrame]


def merge_latest(*keys: str) -> Transform:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(F.max_by(F.struct("*"), "_batch").alias("row"))
            .select("row.*")
        )

    return merge


def merge_sum(*keys: str) -> Transform:
    """Return a merge function that sums the non-key columns for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
        )

    return merge


@dataclass(frozen=True)
class StreamTable:
    """A table that micro-batches append to, or upsert into if ``merge`` is set.

    ``merge`` combines rows from multiple batches into one per key on read and during compaction. Directories
    are named by batch range; those already compacted by an earlier batch may be expired.
    If ``timeline`` names a date column, rows are partitioned by calendar month and sorted by that column.
    A batch then reads only the partitions it needs, however far apart the months are.
    """

    spark: SparkSession
    path: str
    schema: Schema
    merge: Transform | None = None
    timeline: str | None = None

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, compact if due, and return the batch's stored rows. Keyed tables require one row per key."""
        current_range = range(batch_id, batch_id + 1)
        compaction_range = _get_batch_ranges(batch_id + 1)[0]
        self._store(rows, current_range)
        if compaction_range != current_range:
            source_ranges = [
                current_range,
                *(
                    r
                    for r in _get_batch_ranges(batch_id)
                    if r.start in compaction_range
                ),
            ]
            self._store(self._read(source_ranges), compaction_range)
        return self._read([current_range])

    def read(
        self, before: int | None = None, prefilter: Transform = lambda rows: rows
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a given batch. ``prefilter`` is applied before the merge."""
        return self._read(
            _get_batch_ranges(self._finished_batches() if before is None else before),
            prefilter,
        )

    def on_dates(self, dates: Collection[date], before: int) -> DataFrame:
        """Return the rows whose ``timeline`` column is in ``dates``."""
        return self.read(before, lambda rows: rows.where(self._is_on(dates)))

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Semi-join the table with ``keys_df``. The join keys must be immutable and include the ``timeline`` column."""
        keys = Lookup.of(keys_df.distinct())
        date_filter = self._is_on(
            [day for (day,) in keys.rows.select(self.timeline).distinct().collect()]
        )
        return self.read(
            before,
            lambda rows: join_lookup(
                rows.where(date_filter), keys, keys_df.columns, "semi"
            ),
        )

    def _is_on(self, dates: Collection[date]) -> Column:
        return F.col(PERIOD_COLUMN).isin({day.replace(day=1) for day in dates}) & F.col(
            self.timeline
        ).isin(set(dates))

    def _read(
        self, batch_ranges: Sequence[range], prefilter: Transform = lambda rows: rows
    ) -> DataFrame:
        if not batch_ranges:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            to_ddl({**self.schema, "_batch": "bigint", PERIOD_COLUMN: "date"})
        )
        stored_df = reader.option("basePath", self.path).parquet(
            *map(self._folder, batch_ranges)
        )
        filtered_df = prefilter(stored_df).select(*self.schema, "_batch")
        return (
            self.merge(filtered_df)
            if self.merge and len(batch_ranges) > 1
            else filtered_df
        ).select(*self.schema)

    def _store(self, rows: DataFrame, batch_range: range) -> None:
        versioned_df = rows.select(
            *self.schema, F.lit(batch_range[-1]).cast("bigint").alias("_batch")
        )
        if self.timeline:
            with_month_df = versioned_df.withColumn(
                PERIOD_COLUMN, F.trunc(self.timeline, "month")
            )
            writer = with_month_df.sortWithinPartitions(
                PERIOD_COLUMN, self.timeline
            ).write.partitionBy(PERIOD_COLUMN)
        else:
            writer = versioned_df.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(batch_range), mode="overwrite")

    def _finished_batches(self) -> int:
        """Count committed batches, probing the largest ranges first to avoid listing the table's history."""
        batch_count = 0
        range_size = FAN_IN ** ceil(log(MAX_BATCHES, FAN_IN))
        while range_size := range_size // FAN_IN:
            for _ in range(FAN_IN - 1):
                if not files.exists(
                    self.spark,
                    f"{self._folder(range(batch_count, batch_count + range_size))}/_SUCCESS",
                ):
                    break
                batch_count += range_size
        return batch_count

    def _folder(self, batch_range: range) -> str:
        return f"{self.path}/span={batch_range[0]:09}-{batch_range[-1]:09}"


def _get_batch_ranges(batches: int) -> list[range]:
    """Return the O(log n) directory ranges that cover all batch IDs below ``batches``, newest first."""
    batch_ranges, range_size = [], 1
    while batches:
        if batches % (range_size * FAN_IN):
            batch_ranges.append(range(batches - range_size, batches))
            batches -= range_size
        else:
            range_size *= FAN_IN
    return batch_ranges
