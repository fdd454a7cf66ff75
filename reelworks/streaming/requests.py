"""Streaming jobs that monitor responses from the details service."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.catalogue.details import is_error, is_throttled, wait_seconds
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.operators.ordering import add_running_sums
from reelworks.schemas import Schema
from reelworks.scratch import materialize
from reelworks.streaming.job import StreamJob
from reelworks.streaming.state import with_first_seen_markers
from reelworks.streaming.tables import merge_sum, merge_latest

WINDOW_SCHEMA: Schema = {
    "window_start": "timestamp_ntz",
    **dict.fromkeys(
        ("requests", "succeeded", "throttled", "errors", "timeouts", "nb_films"),
        "bigint",
    ),
}
THROTTLE_STATS_SCHEMA: Schema = {
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "responses": "bigint",
    "wait_seconds": "bigint",
}
FILM_MINUTE_SCHEMA: Schema = {
    "day": "date",
    "minute": "bigint",
    "movie_id": "bigint",
    **THROTTLE_STATS_SCHEMA,
}
EPISODE_SCHEMA: Schema = {
    "minute": "bigint",
    **THROTTLE_STATS_SCHEMA,
    "nb_films": "bigint",
    "absorbed": "boolean",
}


class RequestHealth(StreamJob):
    """Counts successes, throttled requests, errors, timeouts and distinct films per tumbling window."""

    inputs = ("detail_responses",)

    def __init__(
        self, spark: SparkSession, base_path: str, window_duration: str = "10 minutes"
    ) -> None:
        super().__init__(spark, base_path)
        self.window = window_duration
        self.windows = self._table("windows", WINDOW_SCHEMA, merge_sum("window_start"))

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        window_start = F.window("fetched_at", self.window)["start"].alias(
            "window_start"
        )
        return with_first_seen_markers(
            responses_df.select(window_start, "movie_id", "status"),
            ["window_start", "movie_id"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        is_request = ~F.col("is_sighting")
        counts_df = batch_df.groupBy("window_start").agg(
            F.count_if(is_request).alias("requests"),
            F.count_if(status == HTTPStatus.OK).alias("succeeded"),
            F.count_if(is_throttled(status)).alias("throttled"),
            F.count_if(is_error(status)).alias("errors"),
            F.count_if(is_request & status.isNull()).alias("timeouts"),
            F.count_if("is_sighting").alias("nb_films"),
        )
        self.windows.write(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class ThrottleEpisodes(StreamJob):
    """Sessionizes HTTP 429 responses into rate-limiting episodes with a maximum gap of one minute.

    Responses are aggregated by minute and film. Each batch recomputes only the episodes that overlap or
    adjoin its minutes. When late data merges an episode into an earlier one, it is marked as ``absorbed``.
    """

    inputs = ("detail_responses",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.film_minutes = self._table(
            "film_minutes", FILM_MINUTE_SCHEMA, timeline="day"
        )
        self.episodes = self._table(
            "episodes", EPISODE_SCHEMA, merge_latest("started_at")
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        throttled_df = responses_df.where(is_throttled(F.col("status")))
        return throttled_df.select(
            "fetched_at", "movie_id", wait_seconds(F.col("retry_after")).alias("wait")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        stats_df = batch_df.groupBy(
            _epoch_minute("fetched_at").alias("minute"), "movie_id"
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("responses"),
            F.sum("wait").alias("wait_seconds"),
        )
        new_stats_df = self.film_minutes.write(_with_day(stats_df), batch_id)
        self.episodes.write(
            (
                self._revised(new_stats_df, batch_id)
                if batch_id > 0
                else _sessionize_episodes(new_stats_df)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        episodes_df = self.episodes.read().where(~F.col("absorbed"))
        return episodes_df.select(
            "started_at", "ended_at", "responses", "nb_films", "wait_seconds"
        )

    def _revised(self, new_stats_df: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the affected episodes and return the new or changed ones, plus tombstones for merged ones."""
        minute = F.col("minute")
        last_minute = _epoch_minute("ended_at")
        new_minutes_df = new_stats_df.select("minute").distinct()
        # Filtering before the merge is safe: episodes only grow, so a later version never ends earlier.
        may_be_affected = last_minute + 1 >= F.lit(
            new_minutes_df.agg(F.min(minute)).first()[0]
        )
        candidates_df = self.episodes.read(
            batch_id, lambda df: df.where(may_be_affected)
        ).where(~F.col("absorbed"))
        exploded_df = candidates_df.withColumn(
            "near", F.explode(F.sequence(minute - 1, last_minute + 1))
        )
        affected_df = materialize(
            exploded_df.join(new_minutes_df.toDF("near"), "near", "semi")
            .drop("near")
            .distinct()
        )
        lookup_minutes_df = affected_df.select(
            F.explode(F.sequence(minute, last_minute)).alias("minute")
        ).union(new_minutes_df)
        recomputed_df = materialize(
            _sessionize_episodes(
                self.film_minutes.lookup(_with_day(lookup_minutes_df), batch_id + 1)
            )
        )
        tombstones_df = affected_df.join(
            recomputed_df, "started_at", "anti"
        ).withColumn("absorbed", F.lit(True))
        return recomputed_df.join(
            affected_df, ["started_at", "responses"], "anti"
        ).unionByName(tombstones_df)


def _epoch_minute(timestamp_col: str) -> Column:
    """Return whole minutes since the Unix epoch, independent of the session time zone."""
    epoch_days = F.unix_date(F.col(timestamp_col).cast("date")).cast("bigint")
    return (epoch_days * 24 + F.hour(timestamp_col)) * 60 + F.minute(timestamp_col)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("minute") / (24 * 60)).cast("int"))
    )


def _sessionize_episodes(film_minutes_df: DataFrame) -> DataFrame:
    """Group minute buckets into episodes. A bucket belongs to one episode and can only continue the previous minute's."""
    bounds_df = film_minutes_df.groupBy("minute").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    gap_cutoff = (F.col("ended_at") + F.expr("INTERVAL 1 MINUTE")).alias("reach")
    continues_episode = F.coalesce(F.col("started_at") <= F.col("reach"), F.lit(False))
    start_flags_df = bounds_df.join(
        bounds_df.select((F.col("minute") + 1).alias("minute"), gap_cutoff),
        "minute",
        "left",
    ).select("minute", (~continues_episode).cast("int").alias("starts"))
    episode_id = (F.col("starts_before") + F.col("starts")).alias("episode")
    episode_ids_df = add_running_sums(
        start_flags_df, [], ["minute"], ["starts"]
    ).select("minute", episode_id)
    return (
        join_lookup(film_minutes_df, Lookup.of(episode_ids_df), ["minute"])
        .groupBy("episode")
        .agg(
            F.min("minute").alias("minute"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("responses").alias("responses"),
            F.sum("wait_seconds").alias("wait_seconds"),
            F.count_distinct("movie_id").alias("nb_films"),
            F.lit(False).alias("absorbed"),
        )
        .drop("episode")
    )
