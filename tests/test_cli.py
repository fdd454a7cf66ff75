"""End-to-end tests for the CLI commands."""

import json
import re
from pathlib import Path

import pytest

from reelworks import cli
from reelworks.dashboard.selection import Dashboard, Selection
from reelworks.months import file_name
from reelworks.sources.jdbc import Database, embedded_database_url
from tests.compare import assert_rows_equal
from tests.rows import (
    DECEMBER,
    GENRES,
    NOVEMBER,
    OCTOBER,
    make_detail_response,
    make_correction,
    make_film,
    page,
    record,
    make_df,
)

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def recorded(snapshot_of) -> str:
    return snapshot_of(
        movie=[make_film(1, partition_month=OCTOBER)],
        genres=GENRES,
        discover_pages=[page(1, 1, [record(2, genre_ids=[18])])],
        detail_responses=[make_detail_response(2, revenue=7000)],
        revenue_batches=[make_correction([1], [55], OCTOBER)],
    ).folder


@pytest.fixture
def run(warehouse, capsys):
    """Return a helper that runs a command on the warehouse, asserts its exit status and returns stdout."""

    def run_command(command: str, status: int = 0) -> str:
        assert cli.main([warehouse.root, *command.split()]) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_snapshot_to_panels_queries_and_database(
    spark, warehouse, recorded, run, monkeypatch
):
    run(f"restore {recorded}")
    run(f"run-month --as-of 2026-01-01 --recorded {recorded}")
    assert all(run(f"show {panel}").startswith("+-") for panel in cli.PANELS)
    assert "4000.0" in run("show headline --year-from 2020")
    listing = run("show listing --genre Drama")
    assert "Film 2" in listing and "Film 1" not in listing

    run("query insights.genre_year_totals --save-as totals")
    assert (
        warehouse.read("results/totals").where("level = 'all'").first().total_revenue
        == 8000
    )

    url = embedded_database_url(spark)
    monkeypatch.setenv(cli.JDBC_URL_ENV_VAR, url)
    run("publish movies_analysis movie_title_analysis")
    filtered = (
        Dashboard.of_database(Database(spark, url))
        .cached()
        .select(Selection(genre_names=["Drama"]))
    )
    assert_rows_equal(filtered.titles.select("id", "genres"), [(2, "Drama")])
    assert_rows_equal(filtered.genre_rows.select("id", "genre_name"), [(2, "Drama")])


def test_import_handles_int_ids_and_missing_revenue_column(
    spark, warehouse, run, monkeypatch
):
    url = embedded_database_url(spark)
    films = [(1, "Véla", OCTOBER), (1, "Véla", OCTOBER), (None, None, DECEMBER)]
    make_df(spark, films, ID="int", TITLE="string", PARTITION_MONTH="date").write.jdbc(
        url, "movie"
    )
    make_df(spark, [(28, "Action")], GENRE_ID="int", GENRE_NAME="string").write.jdbc(
        url, "genres"
    )
    monkeypatch.setenv(cli.JDBC_URL_ENV_VAR, url)
    run("import")
    assert_rows_equal(
        warehouse.films.read()
        .where("revenue IS NULL")
        .select("id", "title", "partition_month"),
        films,
    )
    assert [row.asDict() for row in warehouse.read("genres").collect()] == GENRES[:1]


def test_pipeline_steps_run_individually(warehouse, recorded, run):
    run(f"restore {recorded}")
    run(f"extract 2025-12-01 --recorded {recorded}")
    run("load")
    run(f"enrich --recorded {recorded}")
    run("rebuild --as-of 2026-01-01")
    run(f"correct {recorded}/revenue_batches.parquet --as-of 2026-01-01")
    assert_rows_equal(
        warehouse.read("genre_year_statistics").select("avg_revenue"),
        [(55.0,), (7000.0,)],
    )
    run("rebuild --as-of 2026-01-01")
    assert_rows_equal(
        warehouse.read("movie_title_analysis").select("id", "revenue"),
        [(1, 55), (2, 7000)],
    )


def test_poll_loads_latest_file_and_watch_loads_all_files(warehouse, run, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for month in (NOVEMBER, DECEMBER):
        (inbox / file_name(month)).write_text(json.dumps([record(month.month)]))
    run(f"poll --inbox {inbox} --load-only")
    assert_rows_equal(warehouse.films.read().select("id"), [(12,)])
    run(f"watch --inbox {inbox} --load-only")
    assert_rows_equal(warehouse.films.read().select("id"), [(11,), (12,)])


@pytest.mark.parametrize("command", ["poll", "watch"])
def test_extracted_month_propagates_to_reports(warehouse, recorded, run, command):
    run(f"restore {recorded}")
    run(f"extract 2025-12-01 --recorded {recorded}")
    run(f"{command} --recorded {recorded} --as-of 2026-01-01")
    assert_rows_equal(
        warehouse.read("movie_title_analysis").select("id", "revenue"),
        [(1, 1000), (2, 7000)],
    )


def test_restarted_stream_does_not_double_count(recorded, run):
    run(f"restore {recorded}")
    for name, expected_text in {
        "request-health": "2026-01-01 12:00:00|1 ",
        "genre-year-report": "Action",
    }.items():
        first, second = (
            run(f"stream {name} {recorded} --as-of 2026-01-01") for _ in range(2)
        )
        assert expected_text in first and first == second


def test_failed_command_exits_with_status_one(recorded, run):
    run(f"backfill 2025-11-01 2025-12-01 --recorded {recorded}", status=1)
    run("load 2025-11-01", status=1)
    run(f"refresh-genres --recorded {recorded}", status=1)


def test_live_service_requires_token(run, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.TOKEN_ENV_VAR):
        run("extract 2025-12-01 --service-url https://films.invalid")
