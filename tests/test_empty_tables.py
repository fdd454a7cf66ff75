"""Test that every query handles empty input tables."""

import pytest

from reelworks.cli import discover_queries
from tests.rows import write_snapshot

EMPTY_INPUT_ROW_COUNTS = {"dashboard.year_bounds": 1, "quality.month_calendar": 132}


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    ("name", "query"), discover_queries().items(), ids=list(discover_queries())
)
def test_query_handles_empty_tables(spark, empty, name, query):
    assert len(query(spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
