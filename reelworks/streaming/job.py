"""Base class that handles storage, checkpointing and execution for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelworks.schemas import Schema
from reelworks.streaming.state import state_defaults
from reelworks.streaming.tables import Transform, StreamTable


class StreamJob(ABC):
    """A job that persists all its state under ``base_path``; a new instance on the same path resumes it.

    It takes one stream per entry in ``inputs``, each with the schema of the source table of that name.
    """

    inputs: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark, self.folder = spark, base_path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the streaming DataFrame that the job consumes."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        with state_defaults(self.spark):
            return writer.foreachBatch(self.absorb).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: Schema,
        merge: Transform | None = None,
        timeline: str | None = None,
    ) -> StreamTable:
        return StreamTable(self.spark, f"{self.folder}/{name}", schema, merge, timeline)
