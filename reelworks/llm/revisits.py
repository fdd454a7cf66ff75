"""Resolve a crawl's "not modified" revisit records to their original responses.

A crawler stores no payload for an HTTP 304. The content comes from the latest prior full response for
the same URL, provided their validators match, and the 304's caching headers replace that response's
(RFC 9111, section 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.urls import canonical_url
from reelworks.llm.warc import header
from reelworks.operators.joins import join_salted
from reelworks.operators.ordering import (
    SLICE_COLUMN,
    preceding_slices_window,
    add_slice_ids,
)
from reelworks.scratch import stage

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 may update. Excludes headers that describe the stored payload or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
VALIDATORS = ["etag", "last_modified"]


def resolve_revisits(
    records: DataFrame,
    require_validator: bool = False,
    permitted_headers: tuple[str, ...] = PERMITTED_HEADERS,
) -> DataFrame:
    """Return one row per not-modified revisit in the parsed WARC ``records``.

    Each row has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``date``, and an ``outcome``:

    - 'validated': the ETags match (weak comparison) or, if either is missing, the Last-Modified values match.
    - 'mismatch': that validator differs, so the crawl missed a change. Older responses are not checked.
    - 'unvalidated': the revisit and the response have no validator in common.
    - 'no_response': there is no strictly earlier, untruncated 200 response, or the URL or date is null.

    ``original_id`` and ``original_date`` identify the response. If the revisit is validated, or unvalidated and
    ``require_validator`` is false, the row also has the response's ``payload`` and the merged ``headers``.

    Ties on response date go to the highest record id. Duplicate responses add no rows, while duplicate revisits
    are each resolved. Payloads may be empty or large. Other columns and record types are ignored. Empty input
    returns an empty result. To handle URL skew, each URL's timeline is split into slices, and payloads are
    joined only at the end, with hot keys salted.
    """
    warc_type = F.col("warc_type")
    headers = F.coalesce("headers", F.array().cast(records.schema["headers"].dataType))
    is_full_response = (
        (warc_type == "response")
        & (F.col("status") == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    is_revisit = (warc_type == "revisit") & F.col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    captures = records.select(
        F.monotonically_increasing_id().alias("row"),
        F.when(is_full_response, True).when(is_revisit, False).alias("is_full"),
        "record_id",
        "target_uri",
        canonical_url(F.col("target_uri")).alias("canonical_url"),
        "date",
        F.nullif(F.regexp_replace(header(headers, "etag"), "^W/", ""), F.lit("")).alias(
            "etag"
        ),
        F.nullif(header(headers, "last-modified"), F.lit("")).alias("last_modified"),
        headers.alias("headers"),
        "payload",
    )
    captures = stage(captures.where(F.col("is_full").isNotNull()), "captures")

    outcome = F.col("outcome")
    is_resolved = (outcome == "validated") | (
        (outcome == "unvalidated") & F.lit(not require_validator)
    )
    matches = _join_latest_prior_responses(captures).withColumn(
        "outcome", _validation_outcome()
    )
    matches = matches.select(
        "row",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.date").alias("original_date"),
        F.when(is_resolved, F.col("original.row")).alias("source"),
    )
    revisit_cols = ["record_id", "target_uri", "canonical_url", "date"]
    revisits = (
        captures.where(~F.col("is_full"))
        .select("row", *revisit_cols, "headers")
        .join(matches, "row", "left")
    )
    # Avoid null-key skew: an unresolved revisit uses its own row id as the join key, which matches no response.
    revisits = stage(
        revisits.withColumn("source", F.coalesce("source", "row")), "revisits"
    )
    responses = (
        captures.where("is_full")
        .select("row", "headers", "payload")
        .toDF("source", "stored", "payload")
    )
    return join_salted(revisits, responses, ["source"], "left").select(
        *revisit_cols,
        F.coalesce(outcome, F.lit("no_response")).alias("outcome"),
        "original_id",
        "original_date",
        _merge_headers(F.col("stored"), F.col("headers"), permitted_headers).alias(
            "headers"
        ),
        "payload",
    )


def _join_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """As-of join revisits to responses, using a running maximum per URL that is carried forward across slices."""
    slice_keys = ["canonical_url", SLICE_COLUMN]
    response = F.col("response")
    timeline = captures.dropna(subset=["canonical_url", "date"]).select(
        "canonical_url", "date", "is_full", "row", "record_id", *VALIDATORS
    )
    # Revisits sort first on equal timestamps, so they only match strictly earlier responses.
    order_cols = ["date", "is_full", "row"]
    response_struct = F.when(
        F.col("is_full"), F.struct("date", "record_id", *VALIDATORS, "row")
    )
    sliced = add_slice_ids(timeline, ["canonical_url", *order_cols]).withColumn(
        "response", response_struct
    )
    carryover = sliced.groupBy(*slice_keys).agg(F.max(response).alias("response"))
    carryover = carryover.select(
        *slice_keys,
        F.max(response)
        .over(preceding_slices_window(["canonical_url"]))
        .alias("carried"),
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn("response", F.max(response).over(running_window))
        .where(~F.col("is_full"))
        .join(carryover.where(F.col("carried").isNotNull()), slice_keys, "left")
        .select("row", *VALIDATORS, F.greatest(response, "carried").alias("original"))
        .where(F.col("original").isNotNull())
    )


def _validation_outcome() -> Column:
    is_match = F.coalesce(
        *(F.col(name) == F.col("original")[name] for name in VALIDATORS)
    )
    return (
        F.when(is_match, "validated")
        .when(~is_match, "mismatch")
        .otherwise("unvalidated")
    )


def _merge_headers(
    stored: Column, updates: Column, permitted: tuple[str, ...]
) -> Column:
    """Upsert the permitted headers from ``updates`` into ``stored``, placing them after the unchanged headers."""

    def is_updated(field: Column) -> Column:
        return F.coalesce(
            field["name"].isin(*permitted)
            & F.array_contains(updates["name"], field["name"]),
            F.lit(False),
        )

    return F.concat(
        F.filter(stored, lambda field: ~is_updated(field)),
        F.filter(updates, is_updated),
    )
