"""Update revenue on stored film rows. Parquet has no UPDATE, so the affected month partitions are rewritten."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.corrections import get_latest_corrections
from reelworks.operators import joins
from reelworks.operators.joins import Lookup, update_from
from reelworks.scratch import materialize
from reelworks.sources.tables import (
    MonthlyTable,
    repartition_by_month,
    filter_months,
    count_rows_by_month,
)

KEY_COLUMNS = ["partition_month", "id"]


@dataclass(frozen=True)
class RevenueUpdates:
    """Materialized updates: ``figures`` has one ``revenue`` per month and film, ``counts`` its rows per month."""

    figures: DataFrame
    counts: Mapping[date, int]

    @classmethod
    def of_batches(cls, batches: DataFrame) -> "RevenueUpdates":
        """Build updates from the latest correction per month and film across all batches."""
        corrections = materialize(get_latest_corrections(batches))
        return cls(corrections, count_rows_by_month(corrections))

    def applied_to(self, films: DataFrame) -> DataFrame:
        """Return the film rows with the updates applied. No rows are added or removed."""
        return update_from(
            films, self._lookup(*KEY_COLUMNS, "revenue"), KEY_COLUMNS, "revenue"
        )

    def applied_for_writing(
        self, films: DataFrame, months: Iterable[date]
    ) -> Iterator[DataFrame]:
        """Yield the updated rows for ``months`` in batches to be written sequentially.

        Expects ``films`` to be partitioned by month and preserves that partitioning. A month is shuffled
        only if its own updates are too large to broadcast.
        """
        for batch in self._portions(months):
            updated = batch.applied_to(filter_months(films, batch.counts))
            if not batch._lookup(*KEY_COLUMNS).is_small:
                updated = repartition_by_month(
                    updated, batch.counts, spread=F.hash("id", F.spark_partition_id())
                )
            yield updated

    def compared(self, films: DataFrame) -> DataFrame:
        """Return the film rows with ``old_revenue``, ``new_revenue`` and an ``is_changed`` flag."""
        updated = self.applied_to(films.withColumn("old_revenue", F.col("revenue")))
        is_changed = ~F.col("old_revenue").eqNullSafe(F.col("new_revenue"))
        return updated.withColumnRenamed("revenue", "new_revenue").withColumn(
            "is_changed", is_changed
        )

    def write_to(self, table: MonthlyTable) -> list[date]:
        """Rewrite the film table partitions that have changed rows, and return their months."""
        films, changed_months = table.read(), []
        for batch in self._portions(self.counts):
            changed_months += sorted(
                count_rows_by_month(
                    batch.compared(filter_months(films, batch.counts)).where(
                        "is_changed"
                    )
                )
            )
        if changed_months:
            table.replace_in_portions(self.applied_for_writing(films, changed_months))
        return changed_months

    def _portions(self, months: Iterable[date]) -> list["RevenueUpdates"]:
        """Split the updates into batches of whole months, in month order.

        Each batch targets half the broadcast limit, since the previous broadcast may not be freed yet.
        """
        batches: list[dict[date, int]] = []
        for month in sorted(months):
            count = self.counts.get(month, 0)
            if (
                not batches
                or 2 * (sum(batches[-1].values()) + count) > joins.MAX_BROADCAST_ROWS
            ):
                batches.append({})
            batches[-1][month] = count
        return [
            RevenueUpdates(filter_months(self.figures, batch), batch)
            for batch in batches
        ]

    def _lookup(self, *columns: str) -> Lookup:
        return Lookup.counted(self.figures.select(*columns), sum(self.counts.values()))
