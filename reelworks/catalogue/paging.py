"""Parse paginated catalogue listings.

A listing is read in order from page 1. It is *waiting* at the first missing page, *failed* at the first
invalid page (anything but status 200 with a JSON object), and *complete* after the first page whose
number reaches its own ``total_pages`` value. Pages beyond that point are ignored.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions import json
from reelworks.operators.joins import Lookup, join_lookup

LISTING = ["partition_month", "listing_id"]
NEXT_BRACKET_PATTERN = r'\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'


def _parse_ok_body(schema: str) -> Column:
    return F.when(
        F.col("status") == HTTPStatus.OK, json.parse_strictly(F.col("body"), schema)
    )


def _get_total_pages(body: Column) -> Column:
    total_pages = F.ceil(json.as_number(body["total_pages"]))
    return F.when(body.isNotNull(), F.coalesce(total_pages, F.lit(1)))


def parse_page_headers(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``total_pages``, which defaults to 1 for valid pages and is null for invalid ones."""
    body = _parse_ok_body(json.variant_struct_type(["total_pages"]))
    return pages.withColumn("total_pages", json.let(body, _get_total_pages)).drop(
        "body"
    )


def parse_page_contents(pages: DataFrame) -> DataFrame:
    """Parse the page headers plus ``film_ids``: one nullable id per result, or an empty array for invalid pages."""

    def reparse_results(body: Column) -> Column:
        results = json.parse_object_array(body["results"], ["id"])
        return body.withField("results", results)

    # The fallback parse only runs for invalid pages and for results that are not an array of objects.
    parsed = F.coalesce(
        _parse_ok_body(
            "struct<total_pages variant, results array<struct<id variant>>>"
        ),
        json.let(
            _parse_ok_body("struct<total_pages variant, results string>"),
            reparse_results,
        ),
    )
    body = F.col("body")
    ids = F.transform(body["results"], lambda record: json.as_integer(record["id"]))
    film_ids = F.coalesce(ids, F.array().cast("array<bigint>"))
    return (
        pages.withColumn("body", parsed)
        .withColumns({"total_pages": _get_total_pages(body), "film_ids": film_ids})
        .drop("body")
    )


def extract_raw_results() -> Column:
    """Extract a valid page's results as raw, single-line JSON, or ``[]`` if they are not an array.

    Parsing and reserializing would change number formatting. Instead, split the body after each bracket
    outside a string and use the nesting depth to find the segments that make up the array.
    """
    key_pattern = "".join(
        rf"(?:{letter}|\\u00(?i:{ord(letter):x}))" for letter in "results"
    )

    def advance_scan(state: Column, segment: Column) -> Column:
        position = state["at"] + 1
        depth = state["depth"]
        is_opening = segment.endswith("[") | segment.endswith("{")
        is_start = (depth == 1) & segment.rlike(
            rf'(?:\A|,)\s*"{key_pattern}"\s*:\s*\[\z'
        )
        is_end = (depth == 2) & ~is_opening & (state["last"] < state["first"])
        start = F.when(is_start, position).otherwise(state["first"])
        end = F.when(is_end, position).otherwise(state["last"])
        return _build_scan_state(
            position, depth + F.when(is_opening, 1).otherwise(-1), start, end
        )

    def scan_for_results(segments: Column) -> Column:
        def slice_results(state: Column) -> Column:
            array_text = F.array_join(
                F.slice(segments, state["first"] + 1, state["last"] - state["first"]),
                "",
            )
            return F.when(
                state["last"] > state["first"], F.concat(F.lit("["), array_text)
            ).otherwise("[]")

        return F.aggregate(
            segments, _build_scan_state(*[F.lit(0)] * 4), advance_scan, slice_results
        )

    raw_json = json.let(
        F.regexp_extract_all("body", F.lit(NEXT_BRACKET_PATTERN), 0), scan_for_results
    )
    # In valid JSON, line breaks occur only between tokens, so replacing them is safe.
    return F.replace(
        F.replace(raw_json, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )


def _build_scan_state(*values: Column) -> Column:
    return F.struct(
        *(
            value.alias(name)
            for value, name in zip(values, ("at", "depth", "first", "last"))
        )
    )


def compute_listing_states(headers: DataFrame) -> DataFrame:
    """Compute each listing's ``state`` and the number of ``pages_read`` before pagination stopped.

    Pagination ends at the lowest page that meets a stop condition, so a listing of any length needs
    two aggregations rather than a sorted scan in a single task.
    """
    page = F.col("page").cast("bigint")
    total_pages = F.col("total_pages")
    # A gap can only start at page 1 or right after a recorded page, so each page also emits those two candidates.
    candidates = headers.select(
        "*", F.explode(F.array(page, page + 1, F.lit(1))).alias("step")
    )
    is_recorded = F.col("step") == page
    page_states = (
        candidates.where(F.col("step") >= 1)
        .groupBy(*LISTING, "step")
        .agg(
            (~F.bool_or(is_recorded)).alias("waiting"),
            F.bool_or(is_recorded & total_pages.isNull()).alias("failed"),
            F.bool_or(is_recorded & (page >= total_pages)).alias("complete"),
        )
    )
    states = ("waiting", "failed", "complete")
    stop_pages = page_states.groupBy(*LISTING).agg(
        *(F.min(F.when(F.col(state), F.col("step"))).alias(state) for state in states)
    )
    stop_page = F.least(*states)
    state = F.coalesce(*(F.when(F.col(state) == stop_page, state) for state in states))
    pages_read = (
        F.when(state == "complete", stop_page).otherwise(stop_page - 1).cast("int")
    )
    return stop_pages.select(
        *LISTING, state.alias("state"), pages_read.alias("pages_read")
    )


def filter_accepted_pages(pages: DataFrame, listings: Lookup) -> DataFrame:
    """Keep pages 1 through ``pages_read`` of each listing in ``listings``."""
    is_accepted = F.col("page").between(1, F.col("pages_read"))
    return (
        join_lookup(pages, listings, LISTING).where(is_accepted).select(*pages.columns)
    )
