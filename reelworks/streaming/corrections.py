"""Maintain each film's current revenue from a stream of correction batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.catalogue.corrections import (
    FILM_MONTH_KEY,
    PRECEDENCE_COLUMNS,
    explode_corrections,
    latest_correction_agg,
)
from reelworks.schemas import Schema
from reelworks.streaming.job import StreamJob
from reelworks.streaming.state import with_first_seen_markers

REVENUE_STATE_SCHEMA: Schema = {
    "partition_month": "date",
    "movie_id": "bigint",
    "revenue": "bigint",
    "sent_at": "timestamp_ntz",
    "batch_id": "bigint",
    "position": "int",
    "batches": "bigint",
}


class CurrentRevenues(StreamJob):
    """Tracks the latest revenue and the number of distinct correction batches per month and film."""

    inputs = ("revenue_batches",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.figures = self._table(
            "revenues",
            REVENUE_STATE_SCHEMA,
            lambda df: _get_latest_corrections(df, F.sum("batches")),
        )

    def prepare(self, corrections_df: DataFrame) -> DataFrame:
        return with_first_seen_markers(
            explode_corrections(corrections_df), [*FILM_MONTH_KEY, "batch_id"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.figures.write(
            _get_latest_corrections(batch_df, F.count_if("is_sighting")), batch_id
        )

    def result(self) -> DataFrame:
        return self.figures.read().drop("position")


def _get_latest_corrections(
    corrections_df: DataFrame, batch_count: Column
) -> DataFrame:
    latest_df = corrections_df.groupBy(*FILM_MONTH_KEY).agg(
        latest_correction_agg().alias("pair"), batch_count.alias("batches")
    )
    return latest_df.select(
        *FILM_MONTH_KEY,
        *(f"pair.{name}" for name in [*PRECEDENCE_COLUMNS, "revenue"]),
        "batches",
    )
