"""Read WARC files (ISO 28500) into a DataFrame with one row per record."""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.tasks import SLICE_BYTES, Batches, resolve_file_system, prepare

HEADER_FIELD_PATTERN = r"(?md)^([^\s:]+):[ \t]*([^\r\n]*)"
CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the WARC files at ``path``, decompressing those with a ``.gz`` extension.

    Tasks stream the files record by record. A truncated or non-WARC file fails the read.
    """

    def read_partition(batches: Batches) -> Batches:
        buffer, size = [], 0
        for record in (
            record
            for batch in batches
            for uri in batch["path"]
            for record in _records(uri.as_py())
        ):
            buffer.append(record)
            if (size := size + len(record)) >= SLICE_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, size = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    prepare(spark)
    return parse_records(
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, "record binary")
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into ``record_id``, ``warc_type``, ``target_uri``, ``date``,
    ``profile`` and ``truncated``, plus the HTTP response's ``status``, ``headers`` and ``payload``.

    Headers are an array of (lowercase ``name``, ``value``) structs. Bare LF line endings are accepted because
    some servers send them. Missing or malformed fields are null.
    """
    record, fields = F.col("record"), F.col("fields")
    df = raw_df.select("record", _extract_header(record).alias("head"))
    df = df.select(
        _parse_header_fields(F.col("head")).alias("fields"),
        _extract_body(record, F.col("head")).alias("rest"),
    )
    length = header(fields, "content-length").try_cast("int")
    block = F.substring("rest", 1, F.coalesce(length, F.lit(0)))
    truncated = header(fields, "warc-truncated").isNotNull() | (
        F.octet_length("rest") < length
    )
    df = df.select(
        "fields",
        block.alias("block"),
        F.coalesce(truncated, F.lit(True)).alias("truncated"),
    )
    df = df.withColumn(
        "head",
        F.when(F.startswith("block", F.lit(b"HTTP/")), _extract_header(F.col("block"))),
    )
    return df.select(
        header(fields, "warc-record-id").alias("record_id"),
        F.lower(header(fields, "warc-type")).alias("warc_type"),
        header(fields, "warc-target-uri").alias("target_uri"),
        header(fields, "warc-date").try_cast("timestamp").alias("date"),
        header(fields, "warc-profile").alias("profile"),
        "truncated",
        F.regexp_extract("head", r"^HTTP/\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        _parse_header_fields(F.col("head")).alias("headers"),
        _extract_body(F.col("block"), F.col("head")).alias("payload"),
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null if there is none."""
    return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def _extract_header(content: Column) -> Column:
    """Return the text before the first blank line. The search is bytewise, so binary bodies are safe."""
    return F.substring_index(
        F.substring_index(content.cast("string"), "\n\r\n", 1), "\n\n", 1
    )


def _extract_body(content: Column, raw_header: Column) -> Column:
    """Return the content after ``raw_header``, skipping its final newline and the blank separator line."""
    blank_line = F.octet_length(raw_header) + 2
    return F.substr(
        content,
        blank_line
        + F.when(F.substring(content, blank_line, 1) == F.lit(b"\r"), 2).otherwise(1),
    )


def _parse_header_fields(raw_header: Column) -> Column:
    def parse_field(line: Column) -> Column:
        name = F.regexp_extract(line, HEADER_FIELD_PATTERN, 1)
        value = F.regexp_extract(line, HEADER_FIELD_PATTERN, 2)
        return F.struct(
            F.lower(name).alias("name"), F.rtrim(value, F.lit(" \t")).alias("value")
        )

    unfolded = F.regexp_replace(raw_header, r"\r?\n[ \t]+", " ")
    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(HEADER_FIELD_PATTERN), 0), parse_field
    )


def _records(uri: str) -> Iterator[bytes]:
    fs, path = resolve_file_system(uri)
    with io.BufferedReader(fs.open_input_stream(path), SLICE_BYTES) as file:
        while line := file.readline(SLICE_BYTES):
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{uri} holds something that is no WARC record")
            raw_header = bytearray(line)
            while line.strip():
                raw_header += (line := file.readline(SLICE_BYTES))
            length_match = CONTENT_LENGTH.search(raw_header)
            if length_match is None or len(
                block := file.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise ValueError(f"{uri} holds a record that is cut short")
            yield bytes(raw_header) + block
