"""Tests for job outputs, input rejection and data preservation. All malformed JSON is synthetic."""

import json
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reelworks.catalogue import hindsight, reports
from reelworks.catalogue.grains import Catalogue
from reelworks.months import file_name
from reelworks.operators import joins
from reelworks.plans import (
    drill,
    enrich,
    extract,
    load,
    monthly,
    publish,
    refresh,
    upsert,
)
from reelworks.plans.outcome import Refused
from reelworks.plans.updates import RevenueUpdates
from reelworks.schemas import MOVIE_SCHEMA
from reelworks.sources.landing import LandingFolder
from reelworks.sources.service import RecordedService
from reelworks.sources.tables import MonthlyTable
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, normalize_rows, get_physical_plan
from tests.rows import (
    DECEMBER,
    GENRES,
    NOON,
    NOVEMBER,
    OCTOBER,
    make_detail_response,
    make_chunk,
    make_correction,
    list_data_files,
    make_film,
    make_table_df,
    local_path,
    page,
    record,
    response,
)

AS_OF = date(2026, 1, 1)
LATER = NOON + timedelta(days=1)
DERIVED_TABLES = [
    publish.CLEANED_TABLE,
    publish.ANALYSIS_TABLE,
    publish.TITLE_TABLE,
    publish.GENRE_YEAR_TABLE,
]


@pytest.fixture
def service_of(snapshot_of):
    return lambda **tables: RecordedService(snapshot_of(**tables))


@pytest.fixture
def chunks_of(spark):
    return lambda *chunks: make_table_df(spark, "landing_chunks", list(chunks))


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    """Return a warehouse seeded with film 10 in October, 11 in November and 12 in December."""
    films = [
        make_film(month.month, partition_month=month)
        for month in (OCTOBER, NOVEMBER, DECEMBER)
    ]
    warehouse.films.append(make_table_df(spark, "movie", films))
    warehouse.replace("genres", make_table_df(spark, "genres", GENRES))
    return warehouse


def stored(warehouse: Warehouse, *columns: str):
    return warehouse.films.read().select(F.month("partition_month"), "id", *columns)


def landed(warehouse: Warehouse, month: date) -> list[list]:
    part_files = list_data_files(f"{warehouse.landing.path}/{file_name(month)}")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def test_extract_preserves_all_fields_and_duplicates(warehouse, service_of):
    source_record = record(
        2**40, title="Véla\n🎬", popularity=0.1 + 0.2, unknown={"nested": [1, None]}
    )
    multiline_body = json.dumps(
        {"results": [source_record], "total_pages": 2}, indent=2
    )
    service = service_of(
        discover_pages=[
            page(1, 2, [source_record]),
            page(2, 2, body=multiline_body),
            page(1, 1, month=OCTOBER),
        ]
    )
    for _ in range(2):
        assert extract.extract_months(warehouse, service, [OCTOBER, DECEMBER]).done == [
            OCTOBER,
            DECEMBER,
        ]
    assert landed(warehouse, DECEMBER) == [[source_record], [source_record]]
    assert landed(warehouse, OCTOBER) == [[]]


def test_extract_preserves_raw_json_and_ignores_non_array_results(
    warehouse, service_of
):
    raw_json = r'[{"id":1, "popularity": 0.12345678901234567890123,"x":1e999,"title":"\u00e9 \"]}\\"} , [2]]'
    bodies = [
        f'{{"meta": {{"results": [0]}}, "note": "\\"results\\":[", "results" : {raw_json}, "more": [3]}}',
        f'{{"results": [0], "\\u0072esults":{raw_json}}}',
        *(
            f'{{"results": {non_array}}}'
            for non_array in ('"[oops"', '{"results": [1]}', "null")
        ),
    ]
    pages = [page(1, 1, listing=index, body=body) for index, body in enumerate(bodies)]
    extract.extract_months(warehouse, service_of(discover_pages=pages), [DECEMBER])
    assert_rows_equal(
        warehouse.landing.chunks(),
        [
            (text, file_name(DECEMBER))
            for text in (raw_json, raw_json, "[]", "[]", "[]")
        ],
    )


def test_refresh_genres_does_not_coerce_mismatched_types(warehouse, service_of):
    entries = [
        {"id": genre_id, "name": name}
        for genre_id, name in [(28.7, "a"), (True, 5), ("12", "c"), (2**31, "d")]
    ]
    assert extract.refresh_genres(
        warehouse, service_of(genre_responses=[response({"genres": entries})])
    )
    assert_rows_equal(
        warehouse.read("genres"), [(None, "a"), (None, None), (None, "c"), (None, "d")]
    )


def test_extract_reports_failed_months_and_preserves_existing_files(
    warehouse, service_of
):
    extract.extract_months(
        warehouse, service_of(discover_pages=[page(1, 1, [record(1)])]), [DECEMBER]
    )
    pages = [
        page(1, 1, [record(2)]),
        page(1, 1, listing=2, status=500),
        page(1, 2, month=NOVEMBER),
    ]
    outcome = extract.extract_months(
        warehouse, service_of(discover_pages=pages), [OCTOBER, NOVEMBER, DECEMBER]
    )
    assert outcome.refused == {
        OCTOBER: "the service has no pages",
        NOVEMBER: "a page is absent",
        DECEMBER: "a page failed or is damaged",
    }
    assert (landed(warehouse, DECEMBER), landed(warehouse, NOVEMBER)) == (
        [[record(1)]],
        [],
    )


@pytest.mark.parametrize("body", [{"genres": []}, {"genres": None}, {}])
def test_empty_genre_list_writes_empty_table_with_schema(stocked, service_of, body):
    assert extract.refresh_genres(stocked, service_of(genre_responses=[response(body)]))
    assert stocked.read("genres").dtypes == [
        ("genre_id", "int"),
        ("genre_name", "string"),
    ]
    assert stocked.read("genres").isEmpty()


def test_invalid_genre_responses_leave_dimension_unchanged(stocked, service_of):
    bodies = [
        {"genres": [{"id": 1}]},
        {"genres": [None]},
        {"genres": 3},
        '{"genres": [',
        "[]",
    ]
    responses = [response({"genres": []}, status=500), *map(response, bodies)]
    assert not extract.refresh_genres(stocked, service_of(genre_responses=responses))
    assert stocked.read("genres").count() == len(GENRES)


def test_load_overwrites_partition_with_latest_delivery_and_resets_revenue(
    stocked, chunks_of
):
    sparse_record = {"id": 2, "release_date": "", "genre_ids": None}
    chunks_df = chunks_of(
        make_chunk([record(1)]),
        make_chunk([sparse_record], landed_at=LATER),
        make_chunk([sparse_record], landed_at=LATER),
    )
    october_files = list_data_files(
        f"{stocked.films.location}/partition_month={OCTOBER}"
    )
    for _ in range(2):
        load.load_month(stocked, chunks_df, "2025-12-01")
    assert_rows_equal(stored(stocked), [(10, 10), (11, 11), (12, 2), (12, 2)])
    assert stored(stocked, "release_date", "genre_ids", "revenue").where(
        "id = 2"
    ).first()[2:] == (None, [], None)
    assert october_files <= list_data_files(stocked.films.location)


@pytest.mark.parametrize(
    ("chunks", "reason"),
    [
        ([make_chunk([record(1)], NOVEMBER)], "missing"),
        ([make_chunk([record(1)]), make_chunk('[{"id": 2')], "not sound"),
        ([make_chunk('[{"id":1}]],"x":[1')], "not sound"),
        (
            [
                make_chunk([record(1)]),
                make_chunk([record(2, release_date="2025-02-30")], landed_at=LATER),
            ],
            "not sound",
        ),
    ],
)
def test_load_rejects_missing_or_invalid_file_before_writing(
    stocked, chunks_of, chunks, reason
):
    files_before = list_data_files(stocked.root)
    with pytest.raises(Refused, match=reason):
        load.load_month(stocked, chunks_of(*chunks), DECEMBER)
    assert list_data_files(stocked.root) == files_before


def test_load_treats_empty_landing_folder_as_missing_file(warehouse):
    local_path(warehouse.landing.path).mkdir(parents=True)
    with pytest.raises(Refused, match="missing"):
        load.load_month(warehouse, warehouse.landing.chunks(), DECEMBER)


def test_reload_clears_empty_months_and_skips_rejected_months(stocked, chunks_of):
    outcome = load.load_months(
        stocked,
        chunks_of(
            make_chunk("[", OCTOBER), make_chunk([], NOVEMBER), make_chunk([record(1)])
        ),
    )
    assert (outcome.done, list(outcome.refused)) == ([NOVEMBER, DECEMBER], [OCTOBER])
    assert_rows_equal(stored(stocked), [(10, 10), (12, 1)])


def test_load_supports_pre_gregorian_dates(warehouse, chunks_of):
    load.load_month(
        warehouse,
        chunks_of(make_chunk([record(1, release_date="0001-01-01")])),
        DECEMBER,
    )
    assert_rows_equal(stored(warehouse, "release_date"), [(12, 1, date(1, 1, 1))])


def test_poll_loads_latest_file_by_name_once(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_and_poll(name: str, text: str) -> load.PollResult:
        (landing_dir / name).write_text(text)
        return load.poll_latest_file(
            warehouse, LandingFolder(warehouse.spark, str(landing_dir)).chunks()
        )

    november_file = file_name(NOVEMBER)
    december_file = file_name(DECEMBER)
    assert write_and_poll("notes.txt", "[]").skipped == "no file has landed"
    assert write_and_poll(
        november_file, json.dumps([record(1)], indent=2)
    ) == load.PollResult(november_file, NOVEMBER)
    assert (
        write_and_poll(file_name(OCTOBER), json.dumps([record(2)])).skipped
        == "it is already loaded"
    )
    assert write_and_poll(december_file, "[{").skipped == "its file is not sound"
    assert write_and_poll(december_file, json.dumps([record(3)])) == load.PollResult(
        december_file, DECEMBER
    )
    assert write_and_poll("movies_old.json", "[]").skipped == "its name holds no month"
    assert load.read_cursor(warehouse) == december_file
    assert_rows_equal(stored(warehouse), [(11, 1), (12, 3)])


@dataclass(frozen=True)
class SpyService(RecordedService):
    asked: list[int] = field(default_factory=list)

    def detail_responses(self, ids_df):
        self.asked.extend(row.movie_id for row in ids_df.collect())
        return super().detail_responses(ids_df)


def test_enrichment_requests_each_pending_film_once_and_records_failures(
    spark, warehouse, snapshot_of
):
    pending_films = [make_film(film_id, revenue=None) for film_id in (1, 1, 2, 3, None)]
    other_films = [
        make_film(1),
        make_film(3),
        make_film(4, revenue=0),
        make_film(1, revenue=None, partition_month=NOVEMBER),
    ]
    warehouse.films.append(make_table_df(spark, "movie", pending_films + other_films))
    service = SpyService(
        snapshot_of(
            detail_responses=[
                make_detail_response(1),
                make_detail_response(2, status=404),
                make_detail_response(3, revenue=None),
            ]
        )
    )
    assert enrich.enrich_months(warehouse, service, [DECEMBER]) == [DECEMBER]
    assert sorted(service.asked) == [1, 2, 3]
    null_revenue_rows = [
        (12, 2, None),
        (12, 3, None),
        (12, 3, None),
        (12, None, None),
        (11, 1, None),
    ]
    assert_rows_equal(
        stored(warehouse, "revenue"),
        [(12, 1, 500)] * 3 + [(12, 4, 0), *null_revenue_rows],
    )
    failures_table = warehouse.monthly_table(
        enrich.FAILURES_TABLE, enrich.FAILURE_SCHEMA
    )
    assert_rows_equal(failures_table.read(), [(2, 1, 404, DECEMBER)])

    enrich.enrich_months(
        warehouse,
        RecordedService(
            snapshot_of(
                detail_responses=[make_detail_response(2), make_detail_response(3)]
            )
        ),
        [DECEMBER],
    )
    assert failures_table.read().isEmpty()


def test_enrichment_adds_revenue_column_without_rewrite_when_nothing_is_fetched(
    spark, warehouse, service_of
):
    table = warehouse.monthly_table(
        "movie",
        {name: dtype for name, dtype in MOVIE_SCHEMA.items() if name != "revenue"},
    )
    table.append(make_table_df(spark, "movie", [make_film(1)]))
    files_before = list_data_files(table.location)
    assert (
        enrich.enrich_months(
            warehouse,
            service_of(detail_responses=[make_detail_response(1, status=404)]),
            [DECEMBER],
        )
        == []
    )
    assert list_data_files(table.location) == files_before
    assert_rows_equal(stored(warehouse, "revenue"), [(12, 1, None)])


def test_corrections_rewrite_only_changed_partitions(spark, stocked, any_size):
    batches = [
        make_correction([12], []),
        make_correction([11], [1000], NOVEMBER),
        make_correction([99], [5], OCTOBER),
    ]
    files_before = list_data_files(stocked.films.location)
    assert RevenueUpdates.of_batches(
        make_table_df(spark, "revenue_batches", batches)
    ).write_to(stocked.films) == [DECEMBER]
    assert len(files_before & list_data_files(stocked.films.location)) == 2
    assert_rows_equal(
        stored(stocked, "revenue"), [(10, 10, 1000), (11, 11, 1000), (12, 12, None)]
    )


def test_corrections_shuffle_only_months_exceeding_broadcast_threshold(
    spark, stocked, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    write_spy = Mock(wraps=stocked.films._write)
    monkeypatch.setattr(MonthlyTable, "_write", write_spy)
    batches = [
        make_correction([10], [1], OCTOBER),
        make_correction([11], [None], NOVEMBER),
        make_correction([12, 13, 14], [3]),
    ]
    updates = RevenueUpdates.of_batches(
        make_table_df(spark, "revenue_batches", batches)
    )
    assert updates.write_to(stocked.films) == [OCTOBER, NOVEMBER, DECEMBER]
    assert_rows_equal(
        stored(stocked, "revenue"), [(10, 10, 1), (11, 11, None), (12, 12, 3)]
    )
    assert [
        ") Exchange" in get_physical_plan(call.args[0])
        for call in write_spy.call_args_list
    ] == [False, False, True]


def test_refresh_recomputes_only_affected_groups(spark, warehouse):
    films = [
        make_film(1),
        make_film(2, genre_ids=[12]),
        make_film(3, genre_ids=[18], revenue=None),
        make_film(4, genre_ids=[53]),
    ]
    catalogue = Catalogue(
        make_table_df(spark, "movie", films),
        make_table_df(spark, "genres", GENRES),
        AS_OF,
    )
    refresh.store_refreshable_report(warehouse, catalogue)
    warehouse.replace(
        refresh.CELL_TABLE,
        warehouse.read(refresh.CELL_TABLE).withColumn("mean_y", F.lit(-1.0)),
    )
    updates = RevenueUpdates.of_batches(
        make_table_df(
            spark, "revenue_batches", [make_correction([1, 2, 3, 4], [7, 0, 9, 1000])]
        )
    )
    refreshed_df = refresh.refresh_genre_year_report(warehouse, catalogue, updates)
    assert_rows_equal(
        refreshed_df.select("genre_name", "avg_revenue"),
        [("Action", 7.0), ("Drama", 9.0), ("Thriller", -1.0)],
    )


def make_varied_films(count: int) -> list[dict]:
    return [
        make_film(film_id, popularity=1.0 + film_id % 7, revenue=1000 + film_id**3)
        for film_id in range(count)
    ]


def test_correction_reads_only_affected_film_partition(spark, stocked, any_size):
    films_df = make_table_df(
        spark,
        "movie",
        [
            *make_varied_films(30),
            make_film(1, partition_month=OCTOBER),
            make_film(None),
        ],
    )
    stocked.films.replace_months(films_df, clearing=[NOVEMBER])
    catalogue = publish.load_catalogue(stocked, AS_OF)
    refresh.store_refreshable_report(stocked, catalogue)
    for part_file in list_data_files(
        f"{stocked.films.location}/partition_month={OCTOBER}"
    ):
        part_file.write_text("made-up damage, which fails any read")
    updates = RevenueUpdates.of_batches(
        make_table_df(
            spark, "revenue_batches", [make_correction([1, 2, 3], [None, 0, 90_000])]
        )
    )
    refreshed_df = refresh.refresh_genre_year_report(stocked, catalogue, updates)
    assert updates.write_to(stocked.films) == [DECEMBER]
    assert_rows_equal(
        refreshed_df,
        reports.genre_year_report(
            replace(catalogue, films=updates.applied_to(films_df)).genre_rows()
        ),
    )


def test_as_of_report_uses_only_months_ended_and_corrections_sent_by_cutoff(spark):
    sent_at = datetime(2025, 12, 1)
    epsilon = timedelta(microseconds=1)
    films = [
        make_film(month.month, partition_month=month, release_date=date(2017, 1, 1))
        for month in (OCTOBER, NOVEMBER)
    ]
    batches = [
        make_correction([10], [3000], OCTOBER, sent_at),
        make_correction([10], [None], OCTOBER, sent_at + epsilon),
    ]
    tables = (
        make_table_df(spark, "movie", films),
        make_table_df(spark, "genres", GENRES),
        make_table_df(spark, "revenue_batches", batches),
    )
    actual_df = hindsight.build_reports_as_of(
        *tables, [sent_at - epsilon, sent_at, sent_at, sent_at + epsilon, NOON]
    )
    expected = [
        (sent_at - epsilon, 1000.0, 1),
        (sent_at, 2000.0, 2),
        (sent_at + epsilon, 1000.0, 1),
    ]
    assert_rows_equal(actual_df.select("known_at", "avg_revenue", "nb_films"), expected)


def test_refresh_matches_full_rebuild_after_correcting_extreme_outlier(
    spark, warehouse
):
    genres_df = make_table_df(spark, "genres", GENRES)
    correct_films = make_varied_films(30)
    outlier_catalogue = Catalogue(
        make_table_df(
            spark, "movie", [correct_films[0] | {"revenue": 10**18}, *correct_films[1:]]
        ),
        genres_df,
        AS_OF,
    )
    refresh.store_refreshable_report(warehouse, outlier_catalogue)
    updates = RevenueUpdates.of_batches(
        make_table_df(spark, "revenue_batches", [make_correction([0], [1000])])
    )
    rebuilt_df = reports.genre_year_report(
        replace(
            outlier_catalogue, films=make_table_df(spark, "movie", correct_films)
        ).genre_rows()
    )
    assert_rows_equal(
        refresh.refresh_genre_year_report(warehouse, outlier_catalogue, updates),
        rebuilt_df,
    )


def test_summaries_are_reused_until_invalidated_by_load_or_crash(
    spark, stocked, monkeypatch
):
    def apply_and_verify_correction(film_id: int) -> None:
        refresh.apply_corrections(
            stocked,
            make_table_df(
                spark, "revenue_batches", [make_correction([film_id], [7777])]
            ),
            AS_OF,
        )
        rebuilt_df = reports.genre_year_report(
            publish.load_catalogue(stocked, AS_OF).genre_rows()
        )
        assert_rows_equal(stocked.read(publish.GENRE_YEAR_TABLE), rebuilt_df)

    rebuild_spy = Mock(wraps=refresh.store_refreshable_report)
    monkeypatch.setattr(refresh, "store_refreshable_report", rebuild_spy)
    apply_and_verify_correction(12)
    stocked.films.replace_months(make_table_df(spark, "movie", make_varied_films(30)))
    apply_and_verify_correction(1)
    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="made-up crash"
    ):
        patcher.setattr(
            RevenueUpdates, "write_to", Mock(side_effect=OSError("made-up crash"))
        )
        apply_and_verify_correction(2)
    assert rebuild_spy.call_count == 2
    apply_and_verify_correction(2)
    assert rebuild_spy.call_count == 3


def test_upsert_is_idempotent_and_skips_partitions_without_incoming_records(
    stocked, chunks_of
):
    upsert.write_keyed_films(stocked, stocked.films.read())
    table = upsert.get_keyed_table(stocked)
    files_before = list_data_files(table.location)
    chunks_df = chunks_of(
        make_chunk([record(12, title=None), record(1)]), make_chunk([], NOVEMBER)
    )
    expected = [
        (10, "Film 10", 1000),
        (11, "Film 11", 1000),
        (12, None, 1000),
        (1, "Film 1", None),
    ]
    for _ in range(2):
        upsert.upsert_landed_files(stocked, chunks_df)
        assert_rows_equal(table.read().select("id", "title", "revenue"), expected)
    assert len(files_before & list_data_files(table.location)) == 2


def test_backfill_overwrites_clears_or_preserves_each_partition(stocked, snapshot_of):
    september = date(2025, 9, 1)
    pages = [page(1, 1, [record(1)], month) for month in (september, DECEMBER)]
    pages += [page(1, 1, [record("unfit")], OCTOBER), page(1, 1, [], NOVEMBER)]
    service = SpyService(
        snapshot_of(discover_pages=pages, detail_responses=[make_detail_response(1)])
    )
    for _ in range(2):
        outcome = monthly.backfill(stocked, service, "2025-08-01", DECEMBER)
        assert_rows_equal(
            stored(stocked, "revenue"), [(9, 1, 500), (10, 10, 1000), (12, 1, 500)]
        )
    assert (outcome.done, sorted(outcome.refused)) == (
        [september, NOVEMBER, DECEMBER],
        [date(2025, 8, 1), OCTOBER],
    )
    assert service.asked == [1, 1]


@pytest.fixture
def december(service_of) -> RecordedService:
    return service_of(
        discover_pages=[
            page(1, 1, [record(1, genre_ids=[5, 28]), record(2, title=None), record(3)])
        ],
        genre_responses=[
            response({"genres": [{"id": 28, "name": "Chase"}, {"id": 5, "name": None}]})
        ],
        detail_responses=[
            make_detail_response(1, revenue=5000),
            make_detail_response(2, revenue=1000),
        ],
    )


def assert_december_published(warehouse: Warehouse) -> None:
    def read_export_lines(name: str) -> list[str]:
        part_files = sorted(list_data_files(warehouse.path(f"exports/{name}.csv")))
        return [
            line
            for part_file in part_files
            for line in part_file.read_text().splitlines()[1:]
        ]

    assert_rows_equal(
        stored(warehouse), [(10, 10), (11, 11), (12, 1), (12, 2), (12, 3)]
    )
    assert [warehouse.read(table).count() for table in DERIVED_TABLES] == [5, 5, 4, 2]
    assert read_export_lines(publish.GENRE_YEAR_TABLE) == [
        "Chase,2025,10.0,2000.0,4,",
        ",2025,10.0,5000.0,1,",
    ]
    assert [line.split(",")[0] for line in read_export_lines(publish.TITLE_TABLE)] == [
        "1",
        "10",
        "11",
        "2",
    ]


def test_monthly_run_is_idempotent(stocked, december):
    for _ in range(2):
        assert len(monthly.run_month(stocked, december, DECEMBER, AS_OF)) == 5
        assert_december_published(stocked)


def test_resumed_run_skips_completed_steps(stocked, december):
    for step in ("genres", "extract", "load", "enrich", "reports"):
        assert monthly.run_month(
            stocked, december, DECEMBER, AS_OF, "run", stop_after=step
        ) == [step]
    assert monthly.run_month(stocked, december, DECEMBER, AS_OF, "run") == []
    assert_december_published(stocked)


def test_run_resumes_after_crash_during_partition_swap(spark, stocked, december):
    monthly.run_month(stocked, december, DECEMBER, AS_OF, "run", stop_after="load")
    crashing_warehouse = Warehouse(
        spark, stocked.root, midway=Mock(side_effect=drill.SimulatedCrash)
    )
    with pytest.raises(drill.SimulatedCrash):
        monthly.run_month(crashing_warehouse, december, DECEMBER, AS_OF, "run")
    assert monthly.run_month(
        Warehouse(spark, stocked.root), december, DECEMBER, AS_OF, "run"
    ) == ["enrich", "reports"]
    assert_december_published(stocked)


def test_correction_recovers_from_repeated_crashes_without_data_loss(spark, stocked):
    updates = RevenueUpdates.of_batches(
        make_table_df(spark, "revenue_batches", [make_correction([12], [5])])
    )
    assert (
        drill.run_with_simulated_crashes(
            stocked, lambda warehouse: updates.write_to(warehouse.films), crashes=3
        )
        == 3
    )
    assert_rows_equal(
        stored(stocked, "revenue"), [(10, 10, 1000), (11, 11, 1000), (12, 12, 5)]
    )
    assert (
        drill.run_with_simulated_crashes(
            stocked, lambda warehouse: updates.write_to(warehouse.films)
        )
        == 0
    )


def test_bulk_corrections_commit_atomically_and_retry_without_shuffling_films(
    spark, stocked, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "join_salted", Mock(wraps=joins.join_salted))
    batches = [
        make_correction([month.month], [5], month)
        for month in (OCTOBER, NOVEMBER, DECEMBER)
    ]
    updates = RevenueUpdates.of_batches(
        make_table_df(spark, "revenue_batches", batches)
    )
    with pytest.raises(drill.SimulatedCrash):
        updates.write_to(
            Warehouse(
                spark, stocked.root, midway=Mock(side_effect=drill.SimulatedCrash)
            ).films
        )
    assert_rows_equal(
        stored(stocked, "revenue"), [(10, 10, 5), (11, 11, 5), (12, 12, 5)]
    )
    assert updates.write_to(stocked.films) == []
    joins.join_salted.assert_not_called()


def test_new_file_triggers_pipeline_once_and_invalid_file_writes_nothing(
    stocked, december, chunks_of
):
    def poll(content) -> str | None:
        return monthly.run_for_new_file(
            stocked, december, chunks_of(make_chunk(content)), AS_OF
        ).skipped

    files_before = list_data_files(stocked.root)
    assert (poll("[{"), list_data_files(stocked.root)) == (
        "its file is not sound",
        files_before,
    )
    assert (
        poll([record(1, genre_ids=[5, 28]), record(2, title=None), record(3)]) is None
    )
    assert_december_published(stocked)
    runs_table = stocked.monthly_table(
        monthly.TRIGGERED_RUNS_TABLE, monthly.TRIGGERED_RUN_SCHEMA
    )
    assert_rows_equal(runs_table.read(), [(file_name(DECEMBER), AS_OF, DECEMBER)])
    files_after = list_data_files(stocked.root)
    assert (poll([]), list_data_files(stocked.root)) == (
        "it is already loaded",
        files_after,
    )


def test_failed_step_blocks_downstream_steps(stocked, service_of):
    rows_before = normalize_rows(stocked.films.read())
    with pytest.raises(Refused):
        monthly.run_month(
            stocked,
            service_of(discover_pages=[page(1, 1, status=500)]),
            DECEMBER,
            AS_OF,
        )
    assert normalize_rows(stocked.films.read()) == rows_before
    assert not any(stocked.table(name).exists() for name in DERIVED_TABLES)


def test_run_requires_first_day_of_month(warehouse, december):
    with pytest.raises(ValueError, match="first day"):
        monthly.run_month(warehouse, december, "2025-12-02", AS_OF)
    assert not list_data_files(warehouse.root)


def test_run_fails_fast_without_genres(warehouse, service_of):
    with pytest.raises(Refused, match="genre list"):
        monthly.run_month(
            warehouse, service_of(discover_pages=[page(1, 1)]), DECEMBER, AS_OF
        )
    assert not list_data_files(warehouse.root)
