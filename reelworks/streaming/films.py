"""Streaming jobs that consume film rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.catalogue import cleaning, details, reports, summaries
from reelworks.catalogue.reports import GENRE_YEAR_KEY, GENRE_YEAR_REPORT_SCHEMA
from reelworks.operators.moments import moment_aggregates
from reelworks.schemas import Schema
from reelworks.sources.tables import FullRefreshTable, empty_dataframe
from reelworks.streaming.job import StreamJob
from reelworks.streaming.state import deduplicate_keys, with_first_seen_markers
from reelworks.streaming.tables import merge_latest

REQUEST_SCHEMA: Schema = {"partition_month": "date", "id": "bigint"}


class TitleReport(StreamJob):
    """Maintains the title report by aggregating in Spark's state store and upserting updated titles."""

    inputs = ("movie",)

    def __init__(
        self, spark: SparkSession, base_path: str, genres: DataFrame, as_of: date
    ) -> None:
        super().__init__(spark, base_path)
        self.genres = genres
        self.since = cleaning.first_year(as_of)
        self.titles = self._table(
            "titles", reports.TITLE_REPORT_SCHEMA, merge_latest(*reports.TITLE_KEY)
        )

    def prepare(self, films_df: DataFrame) -> DataFrame:
        return reports.aggregate_titles(
            cleaning.genre_rows(films_df, self.genres, self.since)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.titles.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.titles.read()


class GenreYearReport(StreamJob):
    """Rebuilds the genre and year report after each batch from mergeable partial aggregates."""

    inputs = ("movie",)

    def __init__(
        self, spark: SparkSession, base_path: str, genres: DataFrame, as_of: date
    ) -> None:
        super().__init__(spark, base_path)
        self.genres = genres
        self.since = cleaning.first_year(as_of)
        self.summaries = self._table(
            "summaries", summaries.SUMMARY_SCHEMA, summaries.merge
        )
        self.report = FullRefreshTable(spark, f"{base_path}/report")

    def prepare(self, films_df: DataFrame) -> DataFrame:
        df = cleaning.genre_rows(films_df, self.genres, self.since)
        return with_first_seen_markers(
            df.select(*GENRE_YEAR_KEY, "id", "popularity", "revenue"),
            [*GENRE_YEAR_KEY, "id"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_film_count = F.count_if(
            F.col("is_sighting") & F.col("id").isNotNull()
        ).alias("nb_films")
        self.summaries.write(
            batch_df.groupBy(*GENRE_YEAR_KEY).agg(
                *moment_aggregates("popularity", "revenue"), new_film_count
            ),
            batch_id,
        )
        self.report.replace(summaries.to_report(self.summaries.read(batch_id + 1)))

    def result(self) -> DataFrame:
        return (
            self.report.read(GENRE_YEAR_REPORT_SCHEMA)
            if self.report.exists()
            else empty_dataframe(self.spark, GENRE_YEAR_REPORT_SCHEMA)
        )


class RevenueQueue(StreamJob):
    """Queues films for revenue fetching, appending each (month, film) pair when it is first seen."""

    inputs = ("movie",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.queue = self._table("queue", REQUEST_SCHEMA)

    def prepare(self, films_df: DataFrame) -> DataFrame:
        return deduplicate_keys(
            details.pending_rows(films_df).where(F.col("id").isNotNull()),
            [*REQUEST_SCHEMA],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.queue.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.queue.read()
