"""Run one job on a warehouse. The exit status is 1 if a month or the genre list was rejected."""

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.dashboard import panels
from reelworks.dashboard.selection import Dashboard, Selection
from reelworks.insights.association import bin_scatter_points
from reelworks.months import previous_month, month_key
from reelworks.plans import enrich, extract, load, migrate, monthly, publish, refresh
from reelworks.plans.outcome import Refused
from reelworks.schemas import TABLE_SCHEMAS, to_ddl
from reelworks.scratch import materialize
from reelworks.session import build_session
from reelworks.sources.http import TIMEOUT_SECONDS, Client
from reelworks.sources.jdbc import Database
from reelworks.sources.landing import LandingFolder
from reelworks.sources.live import WORKERS, LiveService
from reelworks.sources.service import MAX_ATTEMPTS, FilmService, RecordedService
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.tables import count_rows_by_month
from reelworks.sources.warehouse import Warehouse
from reelworks.streaming.corrections import CurrentRevenues
from reelworks.streaming.films import GenreYearReport, RevenueQueue, TitleReport
from reelworks.streaming.ingest import FileIngest
from reelworks.streaming.landed import LandedMonths
from reelworks.streaming.listings import EnrichmentLag, ListingProgress
from reelworks.streaming.requests import RequestHealth, ThrottleEpisodes

log = logging.getLogger(__name__)

# Read secrets from environment variables to keep them out of process listings.
TOKEN_ENV_VAR = "REELWORKS_API_TOKEN"
JDBC_URL_ENV_VAR = "REELWORKS_JDBC_URL"

PANELS: dict[str, Callable[[Dashboard], DataFrame]] = {
    "headline": lambda view: panels.headline(view.titles),
    "scatter": lambda view: bin_scatter_points(view.titles).orderBy(
        "release_year", "popularity_bin", "revenue_bin"
    ),
    "genres": lambda view: panels.build_genre_summary(view.genre_rows).orderBy(
        "revenue_rank"
    ),
    "trend": lambda view: panels.build_yearly_trend(view.genre_rows).orderBy(
        "release_year", "genre_name"
    ),
    "correlations": lambda view: panels.rank_genre_correlations(
        view.genre_rows
    ).orderBy("position"),
    "top": lambda view: panels.build_top_rankings(view.titles).orderBy(
        "ranking", "position"
    ),
    "listing": lambda view: panels.build_title_listing(view.titles).orderBy("position"),
}
INGEST_STREAM = "file-ingest"
REPORT_STREAMS = {"title-report": TitleReport, "genre-year-report": GenreYearReport}
OTHER_STREAMS = {
    "revenue-queue": RevenueQueue,
    "current-revenues": CurrentRevenues,
    "listing-progress": ListingProgress,
    "enrichment-lag": EnrichmentLag,
    "request-health": RequestHealth,
    "throttle-episodes": ThrottleEpisodes,
}
QUERY_PACKAGES = (
    "plans",
    "dashboard",
    "quality",
    "insights",
    "models",
    "streaming",
    "catalogue",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by ``package.function``."""
    modules = {
        package: importlib.import_module(f"reelworks.{package}.queries")
        for package in QUERY_PACKAGES
    }
    return {
        f"{package}.{name}": query
        for package, module in modules.items()
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _restore(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Restore the film table and genre dimension from a snapshot."""
    warehouse.restore(Snapshot(warehouse.spark, args.snapshot))


def _import(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Import the film table and genre dimension from a relational database."""
    months = migrate.import_database(
        warehouse, Database(warehouse.spark, _read_secret(JDBC_URL_ENV_VAR))
    )
    log.info("%d months imported", len(months))


def _run_month(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the monthly job end to end."""
    month = args.month or previous_month(args.as_of)
    monthly.run_month(
        warehouse, _create_service(warehouse, args), month, args.as_of, args.run_id
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Extract, load and enrich a range of months."""
    monthly.backfill(
        warehouse, _create_service(warehouse, args), args.first, args.last
    ).raise_if_refused()


def _extract(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Extract raw records for the given months into the landing folder."""
    extract.extract_months(
        warehouse, _create_service(warehouse, args), args.months
    ).raise_if_refused()


def _refresh_genres(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the genre dimension."""
    if not extract.refresh_genres(warehouse, _create_service(warehouse, args)):
        raise Refused("no usable genre list")


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load landed files for the given months (all months by default)."""
    load.load_months(
        warehouse, _get_landing_folder(warehouse, args).chunks(), args.months or None
    ).raise_if_refused()


def _enrich(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch missing revenue for the given months (all months by default)."""
    months = args.months or sorted(count_rows_by_month(warehouse.films.read()))
    enrich.enrich_months(warehouse, _create_service(warehouse, args), months)


def _poll(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the monthly job once on the latest file."""
    chunks = _get_landing_folder(warehouse, args).chunks()
    if args.load_only:
        load.poll_latest_file(warehouse, chunks)
    else:
        monthly.run_for_new_file(
            warehouse, _create_service(warehouse, args), chunks, args.as_of
        )


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load and enrich each month as its files arrive, and rebuild the reports."""
    landing = _get_landing_folder(warehouse, args)
    service = None if args.load_only else _create_service(warehouse, args)
    if service is not None:
        monthly.refresh_or_keep_genres(warehouse, service)
    LandedMonths(warehouse, landing, service, args.as_of).start(
        landing.arrivals(), every=args.every
    ).awaitTermination()


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run or resume a streaming job on append-only Parquet tables."""
    spark = warehouse.spark
    folder = warehouse.path(f"streams/{args.name}")
    if args.name in REPORT_STREAMS:
        job = REPORT_STREAMS[args.name](
            spark, folder, materialize(warehouse.read("genres")), args.as_of
        )
    elif args.name == INGEST_STREAM:
        job = FileIngest(warehouse)
    else:
        job = OTHER_STREAMS[args.name](spark, folder)
    job.start(
        *map(Snapshot(spark, args.source).stream, job.inputs), every=args.every
    ).awaitTermination()
    job.result().show(args.rows, truncate=False)


def _correct(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply a Parquet table of correction batches to the film table and the genre-year report."""
    batches = warehouse.spark.read.schema(
        to_ddl(TABLE_SCHEMAS["revenue_batches"])
    ).parquet(args.batches)
    log.info(
        "%d months rewritten",
        len(refresh.apply_corrections(warehouse, batches, args.as_of)),
    )


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the derived tables and export both reports."""
    publish.rebuild_reports(warehouse, publish.load_catalogue(warehouse, args.as_of))


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Copy derived tables to a relational database."""
    database = Database(warehouse.spark, _read_secret(JDBC_URL_ENV_VAR))
    for table in args.tables:
        database.publish(table, warehouse.read(table))


def _show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a dashboard panel, using the default period unless years are given."""
    dashboard = Dashboard.of_warehouse(warehouse)
    if args.year_from is None and args.year_to is None:
        dashboard = dashboard.select_default()
    view = dashboard.select(
        Selection(args.year_from, args.year_to, args.genre, args.title)
    )
    PANELS[args.panel](view).show(args.rows, truncate=False)


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a predefined audit, analysis, model or dry run."""
    result = discover_queries()[args.name](
        warehouse.spark, args.snapshot or warehouse.root
    )
    if args.save_as:
        result = warehouse.replace(f"results/{args.save_as}", result)
    result.show(args.rows, truncate=False)


def _create_service(warehouse: Warehouse, args: argparse.Namespace) -> FilmService:
    if args.recorded:
        return RecordedService(Snapshot(warehouse.spark, args.recorded), args.attempts)
    client = Client(args.service_url, _read_secret(TOKEN_ENV_VAR), args.timeout)
    return LiveService(warehouse.spark, client, args.workers, args.attempts)


def _get_landing_folder(
    warehouse: Warehouse, args: argparse.Namespace
) -> LandingFolder:
    return (
        LandingFolder(warehouse.spark, args.inbox) if args.inbox else warehouse.landing
    )


def _read_secret(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"set the environment variable {env_var}")
    return os.environ[env_var]


def _build_service_parser(may_go_without: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url",
        help=f"base URL of the live service; the token is ${TOKEN_ENV_VAR}",
    )
    source_group.add_argument(
        "--recorded",
        help="snapshot folder whose recorded answers stand in for the service",
    )
    if may_go_without:
        source_group.add_argument(
            "--load-only",
            action="store_true",
            help="fetch no revenue and leave the reports",
        )
    parser.add_argument(
        "--workers", type=int, default=WORKERS, help="requests at a time"
    )
    parser.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="seconds per request"
    )
    parser.add_argument(
        "--attempts", type=int, default=MAX_ATTEMPTS, help="tries per request"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    service_opts = _build_service_parser(may_go_without=False)
    optional_service_opts = _build_service_parser(may_go_without=True)
    date_opts, landing_opts, trigger_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    date_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the reports' date",
    )
    landing_opts.add_argument(
        "--inbox",
        help="folder of dropped JSON files to read instead of the landing folder",
    )
    trigger_opts.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when caught up",
    )
    output_opts.add_argument(
        "--rows", type=int, default=40, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="reelworks", description=__doc__)
    parser.add_argument("warehouse", help="the warehouse's folder or URI")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__, parents=parents)
        subparser.set_defaults(job=job)
        return subparser

    add_command("restore", _restore).add_argument("snapshot")
    add_command("import", _import)
    run_month = add_command("run-month", _run_month, service_opts, date_opts)
    run_month.add_argument(
        "month", type=month_key, nargs="?", help="by default the month before --as-of"
    )
    run_month.add_argument(
        "--run-id", help="give the same id again to resume a run that stopped"
    )
    backfill = add_command("backfill", _backfill, service_opts)
    backfill.add_argument("first", type=month_key)
    backfill.add_argument("last", type=month_key)
    add_command("extract", _extract, service_opts).add_argument(
        "months", type=month_key, nargs="+"
    )
    add_command("refresh-genres", _refresh_genres, service_opts)
    add_command("load", _load, landing_opts).add_argument(
        "months", type=month_key, nargs="*"
    )
    add_command("enrich", _enrich, service_opts).add_argument(
        "months", type=month_key, nargs="*"
    )
    add_command("poll", _poll, optional_service_opts, landing_opts, date_opts)
    watch = add_command(
        "watch", _watch, optional_service_opts, landing_opts, trigger_opts
    )
    watch.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the reports' date; by default that of each arrival",
    )
    stream = add_command("stream", _stream, trigger_opts, date_opts, output_opts)
    stream.add_argument(
        "name", choices=[INGEST_STREAM, *REPORT_STREAMS, *OTHER_STREAMS]
    )
    stream.add_argument(
        "source", help="the folder that holds a <table>.parquet folder for each input"
    )
    add_command("correct", _correct, date_opts).add_argument("batches")
    add_command("rebuild", _rebuild, date_opts)
    add_command("publish", _publish).add_argument("tables", nargs="+")
    show = add_command("show", _show, output_opts)
    show.add_argument("panel", choices=PANELS)
    show.add_argument("--year-from", type=int)
    show.add_argument("--year-to", type=int)
    show.add_argument("--genre", action="append", default=[])
    show.add_argument("--title", action="append", default=[])
    query = add_command("query", _query, output_opts)
    queries = discover_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--snapshot", help="folder of tables to read instead of the warehouse"
    )
    query.add_argument(
        "--save-as", help="keep the whole result as this table under results/"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelworks").setLevel(logging.INFO)
    try:
        args.job(Warehouse(build_session(), args.warehouse), args)
    except Refused as error:
        log.error("refused: %s", error)
        return 1
    return 0
