"""Load each month into the film table as its file arrives."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue import records
from reelworks.schemas import Schema, to_struct_ddl
from reelworks.scratch import materialize
from reelworks.sources import files
from reelworks.sources.tables import filter_months
from reelworks.sources.warehouse import Warehouse
from reelworks.streaming.job import StreamJob
from reelworks.streaming.tables import merge_sum

log = logging.getLogger(__name__)

DELIVERY_SCHEMA: Schema = {"partition_month": "date", "landed_at": "timestamp_ntz"}
TOTALS_SCHEMA: Schema = {"unsound_chunks": "bigint", "record_count": "bigint"}
PARSED_SCHEMA: Schema = {
    "records": f"array<{to_struct_ddl(records.RAW_RECORD_SCHEMA)}>",
    "record_count": "int",
}


class FileIngest(StreamJob):
    """Syncs each monthly partition of the film table with the latest valid delivery of its file.

    A delivery's chunks may span batches, so a later chunk can invalidate a loaded delivery. The
    partition then falls back to an earlier delivery, so the records of all deliveries are retained.
    """

    inputs = ("landing_chunks",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.path("streams/file_ingest"))
        self.films = warehouse.films
        self.chunks = self._table(
            "chunks", {**DELIVERY_SCHEMA, **PARSED_SCHEMA}, timeline="partition_month"
        )
        self.deliveries = self._table(
            "deliveries",
            {**DELIVERY_SCHEMA, **TOTALS_SCHEMA},
            merge_sum(*DELIVERY_SCHEMA),
        )

    def prepare(self, chunks_df: DataFrame) -> DataFrame:
        return records.parse_chunks(records.filter_monthly_chunks(chunks_df)).select(
            *DELIVERY_SCHEMA, *PARSED_SCHEMA
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_chunks_df = self.chunks.write(batch_df, batch_id)
        self.deliveries.write(
            new_chunks_df.groupBy(*DELIVERY_SCHEMA).agg(*records.delivery_total_aggs()),
            batch_id,
        )
        changes_df = materialize(self._changes(batch_id))
        months_by_change = {"cleared": [], "replaced": [], "grown": [], "same": []}
        for row in changes_df.collect():
            months_by_change[row.change].append(row.partition_month)
            if row.newly_unsound:
                log.warning("a delivery for %s is not sound", row.partition_month)

        # Appending avoids rewriting a large partition every batch, but only an overwrite is safe to replay.
        append_marker_path = f"{self.folder}/appended/{batch_id}"
        if files.exists(self.spark, append_marker_path):
            months_by_change["replaced"] += months_by_change["grown"]
        elif months_by_change["grown"]:
            files.touch(self.spark, append_marker_path)
            self.films.append(
                _get_current_film_rows(
                    filter_months(new_chunks_df, months_by_change["grown"]), changes_df
                )
            )
        if months_by_change["replaced"]:
            chunks_df = self.chunks.on_dates(months_by_change["replaced"], batch_id + 1)
            self.films.replace_months(_get_current_film_rows(chunks_df, changes_df))
        self.films.clear_months(months_by_change["cleared"])

    def result(self) -> DataFrame:
        return self.films.read()

    def unsound_deliveries(self) -> DataFrame:
        """Return the rejected deliveries with their invalid chunk counts."""
        return self.deliveries.read().where(F.col("unsound_chunks") > 0)

    def _changes(self, batch_id: int) -> DataFrame:
        """Return each month's ``change`` type for this batch and the ``landed_at`` of its latest valid delivery."""

        def summarise_deliveries(before: int, alias: str) -> DataFrame:
            is_valid = F.col("unsound_chunks") == 0
            latest_valid = F.max(
                F.when(is_valid, F.struct("landed_at", "record_count"))
            )
            by_month = self.deliveries.read(before).groupBy("partition_month")
            return by_month.agg(
                latest_valid.alias(alias),
                F.count_if(~is_valid).alias(f"{alias}_unsound"),
            )

        old, new = F.col("old"), F.col("new")
        change_type = (
            F.when(new.eqNullSafe(old), "same")
            .when(new.isNull() | (new["record_count"] == 0), "cleared")
            .when(new["landed_at"] == old["landed_at"], "grown")
            .otherwise("replaced")
        )
        newly_invalid = F.col("new_unsound") > F.coalesce("old_unsound", F.lit(0))
        return (
            summarise_deliveries(batch_id + 1, "new")
            .join(summarise_deliveries(batch_id, "old"), "partition_month", "left")
            .select(
                "partition_month",
                "new.landed_at",
                change_type.alias("change"),
                newly_invalid.alias("newly_unsound"),
            )
        )


def _get_current_film_rows(chunks_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    # Safe to broadcast: changes_df has at most one row per calendar month.
    return records.explode_film_rows(
        chunks_df.join(F.broadcast(changes_df), [*DELIVERY_SCHEMA], "semi")
    )
