"""Tests for the live service with only the network layer stubbed. The URL, token and responses are fake."""

import json
import sys
import re
import time
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext, cloudpickle

from reelworks.operators import ordering
from reelworks.plans import extract, monthly, publish
from reelworks.sources import http, live
from reelworks.sources.http import Client, KeepAliveTransport, Response
from reelworks.sources.live import LiveService
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import DECEMBER, NOVEMBER, record

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_URL = "https://films.invalid/v1/"
TOKEN = "made-up-token"
# December's total_pages grows from 2 to 3 during pagination; November's second page is missing.
RESPONSE_BODIES = {
    "/v1/discover/movie 2025-12-01 2025-12-31 1": {
        "results": [record(1), record(2)],
        "total_pages": 2,
    },
    "/v1/discover/movie 2025-12-01 2025-12-31 2": {
        "results": [record(2)],
        "total_pages": 3,
    },
    "/v1/discover/movie 2025-12-01 2025-12-31 3": {
        "results": [record(3)],
        "total_pages": 3,
    },
    "/v1/discover/movie 2025-11-01 2025-11-30 1": {
        "results": [record(4)],
        "total_pages": 2,
    },
    "/v1/genre/movie/list": {"genres": [{"id": 28, "name": "Action"}]},
    "/v1/movie/1": {"revenue": 100},
    "/v1/movie/2": {"revenue": 400},
}


class StubTransport:
    """Stub transport that serves responses from ``RESPONSE_BODIES`` and logs each request to a file."""

    def __init__(self, log_path: Path, fail_first_attempts: bool = False) -> None:
        self.journal = log_path
        self.lose_first_attempts = fail_first_attempts

    def __call__(self, url, headers, timeout) -> Response:
        if self.lose_first_attempts and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")
        url_parts, start_time = urlsplit(url), time.time()
        request_key = " ".join(
            [url_parts.path, *(value for _, value in parse_qsl(url_parts.query))]
        )
        time.sleep(0.01)
        with self.journal.open("a") as log_file:
            log_file.write(json.dumps([request_key, start_time, time.time()]) + "\n")
        is_valid = headers["Authorization"] == f"Bearer {TOKEN}" and timeout == 10
        return (
            Response(200, body=json.dumps(RESPONSE_BODIES[request_key]))
            if is_valid and request_key in RESPONSE_BODIES
            else Response(404)
        )

    def requests(self) -> list[list]:
        return [json.loads(line) for line in self.journal.read_text().splitlines()]


@pytest.fixture
def stub(tmp_path) -> StubTransport:
    return StubTransport(tmp_path / "journal")


@pytest.mark.parametrize("lose_first_attempts", [False, True])
def test_monthly_run_sends_each_request_once(
    spark, warehouse, tmp_path, lose_first_attempts
):
    stub = StubTransport(tmp_path / "journal", lose_first_attempts)
    service = LiveService(spark, Client(BASE_URL, TOKEN, transport=stub))
    monthly.run_month(warehouse, service, DECEMBER, date(2026, 1, 1))
    assert_rows_equal(
        warehouse.films.read().select("id", "revenue"),
        [(1, 100), (2, 400), (2, 400), (3, None)],
    )
    assert_rows_equal(
        warehouse.read(publish.GENRE_YEAR_TABLE),
        [("Action", 2025, 10.0, 300.0, 2, None)],
    )
    expected = [
        request_key for request_key in RESPONSE_BODIES if "2025-11" not in request_key
    ] + ["/v1/movie/3"]
    assert sorted(request_key for request_key, *_ in stub.requests()) == expected


def test_failed_page_rejects_only_affected_month(spark, warehouse, stub):
    service = LiveService(spark, Client(BASE_URL, TOKEN, transport=stub))
    outcome = extract.extract_months(warehouse, service, [NOVEMBER, DECEMBER])
    assert (outcome.done, list(outcome.refused)) == ([DECEMBER], [NOVEMBER])


def test_concurrency_is_limited_to_worker_count_and_token_is_not_leaked(
    spark, stub, monkeypatch
):
    monkeypatch.setattr(ordering, "SLICE_BITS", 4)
    service = LiveService(spark, Client(BASE_URL, TOKEN, transport=stub), workers=2)
    responses_df = service.detail_responses(spark.range(60).toDF("movie_id"))
    assert responses_df.count() == responses_df.count() == len(stub.requests()) == 60
    intervals = [interval for _, *interval in stub.requests()]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )
    assert TOKEN not in repr(service) + get_physical_plan(responses_df)
    assert len(responses_df.inputFiles()) == 4 * 2


def test_each_request_batch_reads_only_its_partition(spark, stub, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_BITS", 2)
    monkeypatch.setattr(live, "_answered", fetch_spy := Mock(wraps=live._answered))
    LiveService(spark, Client(BASE_URL, TOKEN, transport=stub)).detail_responses(
        spark.range(8).toDF("movie_id")
    )
    plans = [get_physical_plan(call.args[0]) for call in fetch_spy.call_args_list]
    assert [
        re.search(r"PartitionFilters: .*_slice#\d+L = (\d+)", plan)[1] for plan in plans
    ] == ["0", "1"]


def test_empty_input_sends_no_requests(spark, stub):
    service = LiveService(spark, Client(BASE_URL, TOKEN, transport=stub))
    assert service.detail_responses(spark.range(0).toDF("movie_id")).isEmpty()
    assert not stub.journal.exists()


@pytest.mark.parametrize(
    ("replies", "waits"),
    [
        ([Response(200)], []),
        ([Response(404)], []),
        ([Response()], []),
        ([Response(429, "30"), Response(200)], [30]),
        ([Response(429), Response(429, "1.5"), Response(429, "99")], [1, 1]),
        ([Response(204), Response(304), Response(204)], []),
    ],
)
def test_client_backs_off_and_retries_only_on_retryable_responses(replies, waits):
    actual_waits = []
    client = Client(
        BASE_URL,
        TOKEN,
        transport=Mock(side_effect=[*replies, Response(200)]),
        sleep=actual_waits.append,
    )
    assert list(client.replies("/movie/1", max_attempts=3)) == replies
    assert actual_waits == waits


def test_transport_reuses_connection_and_reconnects_after_reset(monkeypatch):
    ok_response = Mock(
        status=200, read=lambda: "é".encode(), getheader=lambda name: None
    )
    mock_connection_cls = Mock()
    mock_connection_cls.return_value.getresponse.side_effect = [
        ok_response,
        ok_response,
        ConnectionResetError,
        ok_response,
        TimeoutError,
    ]
    monkeypatch.setattr(http, "HTTPSConnection", mock_connection_cls)
    transport = KeepAliveTransport()
    responses = [transport(f"{BASE_URL}movie/1?page=2", {}, 10) for _ in range(4)]
    assert responses == [Response(200, body="é")] * 3 + [Response()]
    assert (
        mock_connection_cls.call_args_list
        == [(("films.invalid",), {"timeout": 10})] * 2
    )
    mock_connection_cls.return_value.request.assert_called_with(
        "GET", "/v1/movie/1?page=2", headers={}
    )
