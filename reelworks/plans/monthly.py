"""Run the monthly job, manually or on file arrival, and backfill ranges of months."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame

from reelworks.months import month_key, month_range
from reelworks.plans import enrich, extract, load, publish
from reelworks.plans.outcome import Outcome, Refused
from reelworks.schemas import MOVIE_SCHEMA, Schema
from reelworks.sources import files
from reelworks.sources.service import FilmService
from reelworks.sources.tables import create_dataframe
from reelworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIGGERED_RUNS_TABLE = "triggered_runs"
TRIGGERED_RUN_SCHEMA: Schema = {
    "file_name": "string",
    "as_of": "date",
    "partition_month": "date",
}


def run_month(
    warehouse: Warehouse,
    service: FilmService,
    month: date | str,
    as_of: date,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Refresh the genres, extract, load and enrich one month, then rebuild the reports.

    A failed step raises, so later steps do not run. Completed steps are checkpointed in the warehouse:
    rerunning with the same ``run_id`` resumes the job, whether it stopped on a failure or after the
    step named by ``stop_after``. Returns the names of the steps executed by this call.
    """
    month = month_key(month)
    steps = {
        "genres": lambda: refresh_or_keep_genres(warehouse, service),
        "extract": lambda: extract.extract_months(
            warehouse, service, [month]
        ).raise_if_refused(),
        "load": lambda: load.load_month(warehouse, warehouse.landing.chunks(), month),
        "enrich": lambda: enrich.enrich_months(warehouse, service, [month]),
        "reports": lambda: publish.rebuild_reports(
            warehouse, publish.load_catalogue(warehouse, as_of)
        ),
    }
    if stop_after is not None and stop_after not in steps:
        raise ValueError(f"stop_after must be one of {', '.join(steps)}")
    run_id = run_id or uuid.uuid4().hex
    spark = warehouse.spark
    checkpoint_dir = warehouse.path(f"runs/{month}_{as_of}_{run_id}")
    completed_steps = {
        step
        for step in steps
        if files.exists(spark, f"{checkpoint_dir}/{step}.finished")
    }

    executed_steps = []
    for step, run_step in steps.items():
        if step not in completed_steps:
            log.info("month %s, run %s: %s", month, run_id, step)
            run_step()
            files.touch(spark, f"{checkpoint_dir}/{step}.finished")
            executed_steps.append(step)
        if step == stop_after:
            break
    return executed_steps


def run_for_new_file(
    warehouse: Warehouse, service: FilmService, chunks: DataFrame, as_of: date
) -> load.PollResult:
    """Poll once; for a new, valid file, refresh the genres, enrich and load its records, and rebuild the reports.

    Records come from the file; the service is called only for genres and revenue. The run is recorded
    in the ``triggered_runs`` table along with the file that triggered it.
    """

    def process_file(poll_result: load.PollResult, staged: load.StagedLoad) -> None:
        refresh_or_keep_genres(warehouse, service)
        enrich_and_write(warehouse, service, staged)
        publish.rebuild_reports(warehouse, publish.load_catalogue(warehouse, as_of))
        audit_df = create_dataframe(
            warehouse.spark,
            [(poll_result.file_name, as_of, poll_result.month)],
            TRIGGERED_RUN_SCHEMA,
        )
        warehouse.monthly_table(
            TRIGGERED_RUNS_TABLE, TRIGGERED_RUN_SCHEMA
        ).replace_months(audit_df)

    return load.poll_latest_file(warehouse, chunks, process_file)


def refresh_or_keep_genres(warehouse: Warehouse, service: FilmService) -> None:
    """Refresh the genre dimension; raise ``Refused`` if no valid list is fetched and none is stored."""
    if (
        not extract.refresh_genres(warehouse, service)
        and not warehouse.table("genres").exists()
    ):
        raise Refused("no usable genre list, and none is stored")


def enrich_and_write(
    warehouse: Warehouse, service: FilmService, staged: load.StagedLoad
) -> Outcome:
    """Fetch revenue before writing the staged months, so each is written once and is never visible unenriched."""
    updates = enrich.fetch_revenue(warehouse, service, staged.rows, staged.outcome.done)
    warehouse.films.add_column("revenue", MOVIE_SCHEMA["revenue"])
    return load.write_staged(
        warehouse, staged, updates.applied_for_writing(staged.rows, staged.filled)
    )


def backfill(
    warehouse: Warehouse,
    service: FilmService,
    first_month: date | str,
    last_month: date | str,
) -> Outcome:
    """Extract, load and enrich all months from ``first_month`` to ``last_month`` in parallel.

    A month that fails keeps its existing rows.
    """
    extracted = extract.extract_months(
        warehouse, service, month_range(first_month, last_month)
    )
    loaded = enrich_and_write(
        warehouse, service, load.stage_files(warehouse.landing.chunks(), extracted.done)
    )
    return Outcome(loaded.done, {**extracted.refused, **loaded.refused})
