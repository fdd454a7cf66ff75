"""Load landing files into the film table. Each month partition is replaced atomically."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue import records
from reelworks.functions.dates import looks_like_landing_name, parse_month_token
from reelworks.months import file_name, month_key
from reelworks.plans.outcome import Outcome
from reelworks.scratch import stage
from reelworks.sources.tables import filter_months
from reelworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CURSOR_TABLE = "landing_cursor"


@dataclass(frozen=True)
class StagedLoad:
    """A validated load: the film ``rows`` from valid files, and the months whose valid file is ``empty``."""

    rows: DataFrame
    empty: Sequence[date]
    outcome: Outcome

    @property
    def filled(self) -> list[date]:
        """The valid months that have at least one record."""
        return sorted(set(self.outcome.done) - set(self.empty))


@dataclass(frozen=True)
class PollResult:
    """The result of polling the landing folder: the ``month`` loaded, or the reason the load was ``skipped``."""

    file_name: str | None
    month: date | None = None
    skipped: str | None = None


def stage_files(chunks: DataFrame, months: Sequence[date] | None = None) -> StagedLoad:
    """Validate and stage the latest delivery of each monthly file, optionally limited to ``months``."""
    if months is not None:
        chunks = chunks.where(
            F.col("file_name").isin([file_name(month) for month in months])
        )
    return _stage(records.filter_monthly_chunks(chunks), expected=months or [])


def _stage(chunks: DataFrame, expected: Sequence[date]) -> StagedLoad:
    # Parse once and materialize, so the validated data is what gets loaded even if the file is redelivered.
    deliveries = records.latest_deliveries(chunks).select("partition_month", "content")
    # An invalid or empty chunk produces one row with a null position.
    exploded = records.parse_chunks(deliveries).select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )
    is_invalid = F.col("record_count").isNull().alias("is_unsound")
    parsed = stage(
        exploded.select("record.*", "position", is_invalid, "partition_month"),
        "records",
        "partition_month",
    )
    count_exprs = F.count_if("is_unsound").alias("unsound_chunks"), F.count(
        "position"
    ).alias("record_count")
    month_stats = parsed.groupBy("partition_month").agg(*count_exprs).collect()
    valid_counts = {
        row.partition_month: row.record_count
        for row in month_stats
        if not row.unsound_chunks
    }
    rejected = {
        **dict.fromkeys(set(expected) - set(valid_counts), "its file is missing"),
        **{
            row.partition_month: "its file is not sound"
            for row in month_stats
            if row.unsound_chunks
        },
    }
    log.info(
        "%d records in %d sound files", sum(valid_counts.values()), len(valid_counts)
    )
    empty_months = [
        month for month, record_count in valid_counts.items() if not record_count
    ]
    rows = records.to_film_rows(
        filter_months(parsed, valid_counts).where(F.col("position").isNotNull())
    )
    return StagedLoad(rows, empty_months, Outcome(sorted(valid_counts), rejected))


def write_staged(
    warehouse: Warehouse, staged: StagedLoad, batches: Iterable[DataFrame] | None = None
) -> Outcome:
    """Log the rejected months, then overwrite the valid ones. An empty file clears its partition.

    If provided, ``batches`` are written instead of the staged rows.
    """
    outcome = staged.outcome.logged("load")
    if outcome.done:
        warehouse.films.replace_in_portions(
            [staged.rows] if batches is None else batches, clearing=staged.empty
        )
    return outcome


def load_months(
    warehouse: Warehouse, chunks: DataFrame, months: Sequence[date] | None = None
) -> Outcome:
    """Load the given months (all landed months by default), skipping any that are rejected."""
    return write_staged(warehouse, stage_files(chunks, months))


def load_month(warehouse: Warehouse, chunks: DataFrame, month: date | str) -> None:
    """Load one month, or raise ``Refused`` before anything is written."""
    load_months(warehouse, chunks, [month_key(month)]).raise_if_refused()


def poll_latest_file(
    warehouse: Warehouse,
    chunks: DataFrame,
    handler: Callable[[PollResult, StagedLoad], None] | None = None,
) -> PollResult:
    """Load the file whose name sorts last, or pass it to ``handler``, unless its name matches the cursor.

    The cursor advances only on success, so an invalid file or a failed run is retried on the next poll.
    Late-arriving files for older months are never selected; the folder watcher picks those up.
    """
    result = _poll(
        warehouse,
        chunks,
        handler or (lambda _, staged: write_staged(warehouse, staged)),
    )
    log.info("polled %s: %s", result.file_name, result.skipped or "loaded")
    return result


def _poll(
    warehouse: Warehouse,
    chunks: DataFrame,
    handler: Callable[[PollResult, StagedLoad], object],
) -> PollResult:
    name_col = F.col("file_name")
    max_name = F.max(name_col)
    latest_file, month = (
        chunks.where(looks_like_landing_name(name_col))
        .agg(max_name, parse_month_token(max_name))
        .first()
    )
    if latest_file is None:
        return PollResult(None, skipped="no file has landed")
    if latest_file == read_cursor(warehouse):
        return PollResult(latest_file, skipped="it is already loaded")
    if month is None:
        return PollResult(latest_file, skipped="its name holds no month")
    staged = _stage(
        chunks.where(name_col == latest_file).withColumn(
            "partition_month", F.lit(month)
        ),
        [month],
    )
    if staged.outcome.refused:
        return PollResult(
            latest_file, skipped=staged.outcome.logged("load").refused[month]
        )
    handler(PollResult(latest_file, month), staged)
    write_cursor(warehouse, latest_file)
    return PollResult(latest_file, month)


def read_cursor(warehouse: Warehouse) -> str | None:
    """Return the name of the last file loaded by polling, if any."""
    if not warehouse.table(CURSOR_TABLE).exists():
        return None
    cursor = warehouse.read(CURSOR_TABLE, {"file_name": "string"}).first()
    return cursor and cursor.file_name


def write_cursor(warehouse: Warehouse, name: str) -> None:
    """Record ``name`` as the last file loaded by polling."""
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    warehouse.replace(
        CURSOR_TABLE, single_row_df.select(F.lit(name).alias("file_name"))
    )
