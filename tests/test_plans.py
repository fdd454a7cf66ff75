"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from reelworks.catalogue import details, reports
from reelworks.catalogue.grains import Catalogue
from reelworks.dashboard import panels
from reelworks.operators.ordering import top_n_per_group
from reelworks.plans.enrich import fetch_pending_outcomes
from reelworks.plans.load import stage_files
from reelworks.sources.service import RecordedService
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.tables import filter_months
from tests.compare import get_physical_plan
from tests.rows import DECEMBER, make_chunk, record


@pytest.fixture
def catalogue(spark, awkward) -> Catalogue:
    return Catalogue.of_snapshot(spark, awkward)


def extract_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_genre_year_report_prunes_columns_and_pushes_down_filters(catalogue):
    plan = get_physical_plan(reports.genre_year_report(catalogue.genre_rows()))
    assert (
        "struct<id:bigint,release_date:date,genre_ids:array<int>,popularity:double,revenue:bigint>"
        in plan
    )
    assert "GreaterThanOrEqual(release_date,2018-01-01)" in plan
    assert "GreaterThan(revenue,0)" in plan


def test_genre_rows_avoid_shuffle_without_auto_broadcast(catalogue, as_if_large):
    assert "Exchange" not in extract_operators(
        get_physical_plan(catalogue.genre_rows())
    )


def test_titles_use_partial_aggregation_with_single_shuffle(catalogue):
    operators = [
        name
        for name in extract_operators(get_physical_plan(catalogue.titles()))
        if name == "Exchange" or "Aggregate" in name
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_top_titles_avoid_global_sort(catalogue):
    operators = extract_operators(
        get_physical_plan(panels.get_top_titles(catalogue.titles(), "revenue"))
    )
    assert "TakeOrderedAndProject" in operators
    assert "Sort" not in operators


def test_top_n_per_group_applies_limit_before_shuffle(catalogue):
    operators = extract_operators(
        get_physical_plan(
            top_n_per_group(catalogue.films, ["partition_month"], ["revenue"], 10)
        )
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_enrichment_prunes_partitions_and_columns(spark, warehouse, awkward):
    warehouse.restore(Snapshot(spark, awkward))
    plan = get_physical_plan(
        details.get_pending_ids(filter_months(warehouse.films.read(), [DECEMBER]))
    )
    assert re.search(r"PartitionFilters: \[.*partition_month#\d+ = 2025-12-01", plan)
    assert "struct<id:bigint,revenue:bigint>" in plan


def test_genre_year_report_shuffles_only_keys_and_ids_per_film(catalogue):
    plan = get_physical_plan(reports.genre_year_report(catalogue.genre_rows()))
    shuffles = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", plan)
    assert [
        column_count
        for column_count, columns in shuffles
        if re.search(r"\bid#", columns)
    ] == ["3"]


def test_parses_responses_only_for_pending_films(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    plan = get_physical_plan(
        fetch_pending_outcomes(
            RecordedService(snapshot), filter_months(snapshot.read("movie"), [DECEMBER])
        )
    )
    assert plan.index("Join type: LeftSemi") < plan.index("from_json")


def test_staged_record_scan_prunes_partitions_and_columns(spark, snapshot_of):
    staged = stage_files(
        snapshot_of(landing_chunks=[make_chunk([record(1)])]).read("landing_chunks")
    )
    plan = get_physical_plan(details.get_pending_ids(staged.rows))
    assert re.search(r"PartitionFilters: \[.*partition_month#\d+ = 2025-12-01", plan)
    assert "overview" not in re.search("ReadSchema: .*", plan)[0]
