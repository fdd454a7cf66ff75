"""Tests for WARC parsing, URL canonicalization and revisit resolution.

Expected results are computed by hand or in pure Python. All records are synthetic.
"""

import gzip
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from reelworks.llm.revisits import resolve_revisits
from reelworks.llm.urls import canonical_url, host_of
from reelworks.llm.warc import parse_records, read_warc
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tests.rows import evaluate_expression, make_df

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\xff\xfe"


def make_timestamp(minute: int) -> datetime:
    return datetime(2024, 3, 10, tzinfo=UTC) + timedelta(minutes=minute)


def record(
    kind: str, name: str, url: str | None, minute: int | None, block: bytes, *more: str
) -> bytes:
    fields = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        *more,
        f"Content-Length: {len(block)}",
    ]
    fields += [] if url is None else [f"WARC-Target-URI: {url}"]
    fields += (
        []
        if minute is None
        else [f"WARC-Date: {make_timestamp(minute):%Y-%m-%dT%H:%M:%SZ}"]
    )
    return "\r\n".join([*fields, "", ""]).encode() + block + b"\r\n\r\n"


def response(
    name, url, minute, *headers: str, body: bytes | None = None, status=200, more=()
) -> bytes:
    header_block = "\r\n".join([f"HTTP/1.1 {status} OK", *headers, "", ""]).encode()
    return record(
        "response",
        name,
        url,
        minute,
        header_block + (name.encode() if body is None else body),
        *more,
    )


def revisit(name, url, minute, *headers: str, profile="server-not-modified") -> bytes:
    header_block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record(
        "revisit",
        name,
        url,
        minute,
        header_block if headers else b"",
        f"WARC-Profile: {REVISIT_PROFILE_PREFIX}{profile}",
    )


def parse_test_records(spark, records):
    return with_conflicting_columns(
        parse_records(
            with_conflicting_columns(make_df(spark, zip(records), record="binary"))
        )
    )


def test_canonicalizes_urls_and_extracts_hosts(spark):
    expected_urls = {
        "<HTTP://User@Example.COM.:80>": "http://example.com/",
        "https://example.com:443/a/./b/../C#top": "https://example.com/a/C",
        "https://example.com:80/a/b/..": "https://example.com:80/a/",
        "http://example.com/../.hidden//x": "http://example.com/.hidden//x",
        "http://example.com/%7euser/%2f%c3%a9%zz%": "http://example.com/~user/%2F%C3%A9%zz%",
        "http://example.com?b=2&utm_source=x&a=1&&gclid": "http://example.com/?a=1&b=2",
        "http://[::1]:8080/?": "http://[::1]:8080/",
        "no url": None,
        "http:///path": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, canonical_url, "string", list(expected_urls)
    ) == list(expected_urls.values())
    expected_hosts = {
        "https://WWW.Example.com:8/x": "example.com",
        " src7 ": "src7",
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, host_of, "string", list(expected_hosts)) == list(
        expected_hosts.values()
    )


def test_reads_plain_and_gzipped_files_and_rejects_truncated_files(spark, tmp_path):
    records = [
        record("warcinfo", "info", None, 0, b"software: none"),
        response(
            "page",
            "http://é.example/",
            1,
            "X-Long: one\r\n\ttwo ",
            "x-long:three",
            body=BINARY_PAYLOAD,
        ),
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_warc(spark, str(tmp_path))
    columns = [
        "record_id",
        "target_uri",
        F.unix_seconds("date"),
        "status",
        "headers.value",
        "payload",
    ]
    expected = [
        ("info", None, int(make_timestamp(0).timestamp()), None, None, None),
        (
            "page",
            "http://é.example/",
            int(make_timestamp(1).timestamp()),
            200,
            ["one two", "three"],
            BINARY_PAYLOAD,
        ),
    ]
    assert_rows_equal(records_df.select(columns), expected * 2)
    (tmp_path / "c.warc").write_bytes(records[1][:-20])
    with pytest.raises(PythonException, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_resolves_revisit_outcomes_and_merges_headers(spark):
    url = "http://a.example/"
    etag = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    stored_headers = [
        "Content-Type: text/html",
        "Content-Length: 9",
        "Vary: A",
        "Vary: B",
        etag,
        last_modified,
    ]
    records = [
        response("old", url, 10, 'ETag: "1"'),
        *[response("new", url, 20, *stored_headers, body=BINARY_PAYLOAD * 4000)] * 2,
        response("error", url, 21, etag, status=503),
        response("cut", url, 22, etag, more=["WARC-Truncated: length"]),
        response("short", url, 23, etag)[:-6],
        revisit(
            "merged",
            "HTTP://A.example:80#x",
            30,
            'etag: W/"2"',
            "Vary: C",
            "Content-Length: 0",
            "Set-Cookie: a",
        ),
        *[revisit("by date", url, 30, last_modified)] * 2,
        revisit("tag first", url, 30, 'ETag: "1"', last_modified),
        revisit("other date", url, 30, "Last-Modified: Friday"),
        revisit("bare", url, 30),
        revisit("same instant", url, 20, 'ETag: "1"'),
        revisit("early", url, 10, 'ETag: "1"'),
        revisit("no url", None, 30, etag),
        revisit("no date", url, None, etag),
        revisit("by digest", url, 30, etag, profile="identical-payload-digest"),
        response("nowhere", None, 1, etag),
        response("tie b", "http://b.example/", 1, body=b""),
        response("tie a", "http://b.example/", 1),
        revisit("tied", "http://b.example/", 2),
        b"",
        BINARY_PAYLOAD,
        None,
    ]
    resolved = resolve_revisits(parse_test_records(spark, records)).toArrow()
    assert_rows_equal(
        resolved.select(["record_id", "outcome", "original_id", "payload"]),
        [
            *[
                (name, "validated", "new", BINARY_PAYLOAD * 4000)
                for name in ("merged", "by date", "by date")
            ],
            *[(name, "mismatch", "new", None) for name in ("tag first", "other date")],
            *[
                (name, "no_response", None, None)
                for name in ("early", "no url", "no date")
            ],
            ("bare", "unvalidated", "new", BINARY_PAYLOAD * 4000),
            ("same instant", "validated", "old", b"old"),
            ("tied", "unvalidated", "tie b", b""),
        ],
    )
    headers_by_id = {row["record_id"]: row["headers"] for row in resolved.to_pylist()}
    assert headers_by_id["tag first"] is None
    assert [tuple(field.values()) for field in headers_by_id["merged"]] == [
        ("content-type", "text/html"),
        ("content-length", "9"),
        ("last-modified", "Monday"),
        ("etag", 'W/"2"'),
        ("vary", "C"),
    ]


def test_resolves_skewed_url_across_partitions(spark, as_if_large):
    rng = Random(0)
    urls = ["http://hot.example/"] * 8 + ["http://a.example/", "http://z.example/"]
    responses = [
        (rng.choice(urls), rng.randrange(100), f"response {n}") for n in range(15)
    ]
    revisits = [
        (rng.choice(urls), rng.randrange(100), f"revisit {n}") for n in range(200)
    ]
    records = [response(name, url, minute) for url, minute, name in responses]
    records += [revisit(name, url, minute) for url, minute, name in revisits]

    def find_original_id(url: str, minute: int) -> str | None:
        return max(
            (row for row in responses if row[0] == url and row[1] < minute),
            default=[None],
        )[-1]

    resolved_df = resolve_revisits(
        parse_test_records(spark, records), require_validator=True
    )
    expected = [
        (name, find_original_id(url, minute), None) for url, minute, name in revisits
    ]
    assert_rows_equal(
        resolved_df.select("record_id", "original_id", "payload"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_test_records(spark, [])).collect() == []


def test_payload_starts_after_first_blank_line_with_lf_or_crlf(spark):
    def make_record_row(block: bytes) -> tuple[bytes]:
        return (b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b" % (len(block), block),)

    payload = b"\nServer: none\n\n\xff\r\n\r\nend"
    line_endings = [
        (b"\r\n", b"\r\n"),
        (b"\n", b"\n"),
        (b"\r\n", b"\n"),
        (b"\n", b"\r\n"),
    ]
    raw_rows = [
        make_record_row(
            b"HTTP/1.0 200 OK" + eol + b"ETag: x" + eol + blank_line + payload
        )
        for eol, blank_line in line_endings
    ]
    parsed = (
        parse_records(make_df(spark, raw_rows, record="binary"))
        .select("status", "headers", "payload")
        .collect()
    )
    assert parsed == [(200, [("etag", "x")], payload)] * len(line_endings)
