"""Tests that streaming results are unaffected by input order, batching, restarts and crashes.

The malformed JSON is synthetic test data.
"""

import json
import os
from datetime import timedelta
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelworks.catalogue import sql as catalogue_sql
from reelworks.months import file_name
from reelworks.plans.extract import extract_months
from reelworks.session import SHUFFLE_PARTITIONS
from reelworks.sources import snapshot
from reelworks.sources.landing import LandingFolder
from reelworks.sources.service import RecordedService
from reelworks.sources.snapshot import AS_OF, Snapshot
from reelworks.streaming import sql, state, tables
from reelworks.streaming.corrections import CurrentRevenues
from reelworks.streaming.films import GenreYearReport, RevenueQueue, TitleReport
from reelworks.streaming.ingest import FileIngest
from reelworks.streaming.job import StreamJob
from reelworks.streaming.landed import LandedMonths
from reelworks.streaming.listings import EnrichmentLag, ListingProgress
from reelworks.streaming.requests import RequestHealth, ThrottleEpisodes
from reelworks.streaming.tables import StreamTable, merge_sum, merge_latest
from tests.compare import assert_rows_equal, run_sql
from tests.rows import (
    DECEMBER,
    NOON,
    NOVEMBER,
    OCTOBER,
    make_detail_response,
    make_arrow_table,
    make_chunk,
    list_data_files,
    page,
    record,
    make_df,
)

STATEMENTS = {
    FileIngest: f"SELECT * EXCLUDE (file_name) FROM ({sql.INGESTED_FILMS})",
    GenreYearReport: catalogue_sql.GENRE_YEAR_REPORT,
    TitleReport: catalogue_sql.TITLE_REPORT,
    RevenueQueue: catalogue_sql.FILMS_TO_FETCH,
    CurrentRevenues: sql.CURRENT_REVENUES,
    ListingProgress: sql.LISTING_PROGRESS,
    RequestHealth: sql.REQUEST_HEALTH,
    ThrottleEpisodes: sql.THROTTLE_EPISODES,
    EnrichmentLag: sql.ENRICHMENT_LAG,
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Reduce shuffle partitions, since opening a state store per partition dominates the cost of a small batch."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, 3)
    yield
    spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends one file per input to a snapshot and runs a job on the available data."""
    file_counter = count()

    def append_and_process(job: StreamJob, *input_batches: list[dict]):
        for table, rows in zip(job.inputs, input_batches):
            table_dir = tmp_path / "source" / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                table_dir / f"{next(file_counter)}.parquet",
            )
        return job.catch_up(
            *map(Snapshot(spark, str(tmp_path / "source")).stream, job.inputs)
        )

    return append_and_process


def inject_crash_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail after writing a batch but before Spark commits it to the checkpoint."""
    original_absorb = job.absorb

    def process_then_fail(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        raise OSError("made-up crash")

    job.absorb = process_then_fail
    return job


def at(**offset):
    return NOON + timedelta(**offset)


@pytest.mark.parametrize("kind", STATEMENTS)
def test_matches_sql_with_out_of_order_batches_restarts_and_crash(
    spark, awkward, warehouse, deliver, monkeypatch, kind
):
    def create_job() -> StreamJob:
        extra_args = (
            (Snapshot(spark, awkward).read("genres"), AS_OF)
            if kind in (GenreYearReport, TitleReport)
            else ()
        )
        return (
            kind(warehouse)
            if kind is FileIngest
            else kind(spark, warehouse.path("job"), *extra_args)
        )

    monkeypatch.setattr(tables, "FAN_IN", 2)
    inputs = [
        pq.read_table(f"{awkward}/{table}.parquet").to_pylist() for table in kind.inputs
    ]
    for rows in inputs:
        Random(3).shuffle(rows)

    deliver(create_job(), *(rows[0::3] for rows in inputs))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            inject_crash_before_commit(create_job()), *(rows[1::3] for rows in inputs)
        )
    deliver(create_job(), *([] for _ in inputs))
    result_df = deliver(create_job(), *(rows[2::3] for rows in inputs))
    expected = run_sql(awkward, STATEMENTS[kind])
    assert_rows_equal(result_df.select(expected.column_names), expected)


@pytest.mark.parametrize("every", [None, "0 seconds"])
def test_single_run_counts_distinct_films_across_consecutive_batches(
    spark, tmp_path, monkeypatch, every
):
    monkeypatch.setattr(snapshot, "BATCH_BYTES_PER_CORE", 1)
    (source_dir := tmp_path / "detail_responses.parquet").mkdir()
    for index in range(4):
        pq.write_table(
            make_arrow_table(
                "detail_responses",
                [make_detail_response(0), make_detail_response(index)],
            ),
            source_dir / f"{index}.parquet",
        )
    job = RequestHealth(spark, str(tmp_path / "job"))
    query = job.start(
        Snapshot(spark, str(tmp_path)).stream("detail_responses"), every=every
    )
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress.batchId >= 3
    assert_rows_equal(job.result().select("requests", "nb_films"), [(8, 4)])


def test_late_response_merges_two_throttle_episodes(spark, warehouse, deliver):
    def make_throttled_responses(*seconds: float) -> list[dict]:
        return [
            make_detail_response(1, status=429, fetched_at=at(seconds=second))
            for second in seconds
        ]

    job = ThrottleEpisodes(spark, warehouse.path("job"))
    next_episode_at = at(seconds=180.000001)
    assert deliver(job, make_throttled_responses(0, 120, 180.000001)).count() == 3
    assert_rows_equal(
        deliver(job, make_throttled_responses(60)),
        [(NOON, at(seconds=120), 3, 1, 3), (next_episode_at, next_episode_at, 1, 1, 1)],
    )


def test_listed_film_is_stored_immediately_and_joined_in_any_arrival_order(
    spark, warehouse, deliver
):
    def run_join(pages, responses):
        return deliver(
            EnrichmentLag(spark, warehouse.path("job")), pages, responses
        ).select("movie_id", "answered_at")

    out_of_window_response = make_detail_response(
        2, fetched_at=at(hours=24, microseconds=1)
    )
    assert_rows_equal(
        run_join(
            [],
            [make_detail_response(1, fetched_at=at(hours=24)), out_of_window_response],
        ),
        [],
    )
    assert_rows_equal(
        run_join([page(1, 1, [record(1), record(2)])], []),
        [(1, at(hours=24)), (2, None)],
    )
    assert_rows_equal(
        run_join(
            [],
            [
                make_detail_response(1),
                make_detail_response(2, fetched_at=at(microseconds=-1)),
            ],
        ),
        [(1, NOON), (2, None)],
    )


def test_month_partition_rolls_back_when_delivery_becomes_invalid(warehouse, deliver):
    def ingest_chunks(*chunks):
        return deliver(FileIngest(warehouse), list(chunks)).select(
            F.month("partition_month"), "id"
        )

    next_day = at(days=1)
    assert_rows_equal(
        ingest_chunks(
            make_chunk([record(2)], landed_at=next_day),
            make_chunk([record(9)], OCTOBER),
        ),
        [(12, 2), (10, 9)],
    )
    october_files = list_data_files(
        f"{warehouse.films.location}/partition_month={OCTOBER}"
    )
    assert_rows_equal(ingest_chunks(make_chunk([record(1)])), [(12, 2), (10, 9)])
    assert_rows_equal(
        ingest_chunks(make_chunk("[{", landed_at=next_day)), [(12, 1), (10, 9)]
    )
    assert_rows_equal(ingest_chunks(make_chunk("[{")), [(10, 9)])
    assert october_files <= list_data_files(warehouse.films.location)
    assert_rows_equal(
        FileIngest(warehouse).unsound_deliveries().select("landed_at"),
        [(NOON,), (next_day,)],
    )


def test_additional_delivery_chunks_are_appended_exactly_once(warehouse, deliver):
    deliver(FileIngest(warehouse), [make_chunk([record(1)])])
    files_before = list_data_files(warehouse.films.location)
    deliver(
        FileIngest(warehouse),
        [make_chunk([record(2)]), make_chunk([record(9)], landed_at=at(days=-1))],
    )
    assert files_before < list_data_files(warehouse.films.location)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            inject_crash_before_commit(FileIngest(warehouse)), [make_chunk([record(3)])]
        )
    assert_rows_equal(
        deliver(FileIngest(warehouse), []).select("id"), [(1,), (2,), (3,)]
    )


def test_landing_files_are_loaded_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for month, mtime in ((DECEMBER, 1_700_000_000), (NOVEMBER, 1_600_000_000)):
        landing_file = landing_dir / file_name(month)
        landing_file.write_text(json.dumps([record(month.month)], indent=2))
        os.utime(landing_file, (mtime, mtime))
        landing = LandingFolder(spark, str(landing_dir))
        films_df = LandedMonths(warehouse, landing, service=None).catch_up(
            landing.arrivals()
        )
    assert_rows_equal(
        films_df.select("partition_month", "id"), [(NOVEMBER, 11), (DECEMBER, 12)]
    )


def test_loads_latest_data_for_month_redelivered_during_downtime(
    warehouse, snapshot_of
):
    def extract_and_create_job(*film_ids: int) -> LandedMonths:
        pages = [page(1, 1, [record(film_id)], listing=film_id) for film_id in film_ids]
        extract_months(
            warehouse, RecordedService(snapshot_of(discover_pages=pages)), [DECEMBER]
        )
        return LandedMonths(warehouse, warehouse.landing, service=None)

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_before_commit(extract_and_create_job(1, 2)).catch_up(
            warehouse.landing.arrivals()
        )
    assert_rows_equal(
        extract_and_create_job(2, 3)
        .catch_up(warehouse.landing.arrivals())
        .select("id"),
        [(2,), (3,)],
    )


@pytest.mark.parametrize(
    "kind", [FileIngest, ListingProgress, ThrottleEpisodes, EnrichmentLag]
)
def test_late_row_does_not_scan_intervening_month_partitions(
    spark, warehouse, deliver, kind
):
    def make_input_batches(*days: int) -> list[list[dict]]:
        event_times = [
            (day, timestamp, timestamp.date().replace(day=1))
            for day in days
            for timestamp in [at(days=day)]
        ]
        rows_by_table = {
            "landing_chunks": [
                make_chunk([record(day)], month, timestamp)
                for day, timestamp, month in event_times
            ],
            "discover_pages": [
                page(1, 1, [record(day)], month, day, fetched_at=timestamp)
                for day, timestamp, month in event_times
            ],
            "detail_responses": [
                make_detail_response(day, 1, status, fetched_at=at(days=day))
                for day in days
                for status in (200, 429)
            ],
        }
        return [rows_by_table[table] for table in kind.inputs]

    job = kind(warehouse) if kind is FileIngest else kind(spark, warehouse.path("job"))
    deliver(job, *make_input_batches(5, 40, 70))
    february_backup = {
        part_file: part_file.read_bytes()
        for part_file in list_data_files(job.folder)
        if part_file.parent.name.endswith("=2026-02-01")
    }
    assert february_backup
    for part_file in february_backup:
        part_file.write_text("made-up damage, which fails any read")
    deliver(job, *make_input_batches(6, 76))
    for part_file, content in february_backup.items():
        part_file.write_bytes(content)
    assert job.result().count() == (3 if kind is FileIngest else 5)


@pytest.mark.parametrize(
    ("merge", "before_four", "in_the_end"),
    [
        (
            None,
            [(0, 0), (1, 1), (0, 2), (1, 3)],
            [(batch_id % 2, batch_id) for batch_id in range(10)],
        ),
        (merge_latest("key"), [(0, 2), (1, 3)], [(0, 8), (1, 9)]),
        (merge_sum("key"), [(0, 2), (1, 4)], [(0, 20), (1, 25)]),
    ],
)
def test_compaction_preserves_rows_and_limits_directory_count(
    spark, tmp_path, monkeypatch, merge, before_four, in_the_end
):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    table = StreamTable(spark, str(tmp_path), {"key": "int", "value": "bigint"}, merge)
    assert_rows_equal(table.read(), [])
    for batch_id in range(10):
        table.write(
            make_df(spark, [(batch_id % 2, batch_id)], **table.schema), batch_id
        )
    assert_rows_equal(table.read(before=4), before_four)
    assert_rows_equal(table.read(), in_the_end)
    assert len({os.path.dirname(path) for path in table.read().inputFiles()}) == 2


def test_read_ignores_partially_written_batch(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path), {"id": "bigint"})
    table.write(spark.range(1), 0)
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "span=000000001-000000001"))
    assert_rows_equal(table.read(), [(0,)])


def test_state_defaults_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with state.state_defaults(spark):
        assert state.ROCKSDB_STATE_CONFIG.items() <= spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf
