"""Load a movie catalogue and step tracker readings into bronze, silver and gold tables, and report on them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from silverscreen import layout
from silverscreen.operators.documents import DELIVERY_FILE_MARKER
from silverscreen.plans.compaction import compact
from silverscreen.plans.genres.names import build_dimension
from silverscreen.plans.movies.evolution import (
    ingest_with_schema_evolution,
    register_documents_view,
)
from silverscreen.plans.movies.gold import build_gold
from silverscreen.plans.movies.ingest import ingest_lines
from silverscreen.plans.movies.refresh import (
    GROWING_TABLES,
    full_refresh,
    load_new_rows,
    get_row_counts,
)
from silverscreen.plans.movies.rollback import roll_back_feed
from silverscreen.plans.movies.salvage import recover_corrupt_files
from silverscreen.plans.movies.silver import load_silver as load_movie_silver
from silverscreen.plans.movies.silver import mark_repaired
from silverscreen.plans.tracker.erasure import erase_former_users
from silverscreen.plans.tracker.gold import build_daily_steps
from silverscreen.plans.tracker.ingest import ingest_messages
from silverscreen.plans.tracker.repair import reprocess_quarantine
from silverscreen.plans.tracker.silver import load_silver
from silverscreen.registry import all_queries
from silverscreen.session import build_session
from silverscreen.sources.folders import read_folder, write_folder
from silverscreen.sources.inputs import SCHEMAS, stream_input
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.landing import read_lines, stream_landing
from silverscreen.sources.tables import TableSpec
from silverscreen.streaming import tables as stream_tables
from silverscreen.streaming.movies import (
    compact_catalogue,
    stream_ingested_documents,
    register_latest_movies,
    start_bridge_load,
    start_catalogue_upsert,
    start_file_ingest,
    start_silver_load,
)
from silverscreen.streaming.runner import Pace, await_all
from silverscreen.streaming.tracker import (
    start_hourly_steps,
    start_quarantine_rate,
    start_reading_load,
)

_MODULE_MEMBERS = (*vars(layout).values(), *vars(stream_tables).values())
_TABLES = {spec.name: spec for spec in _MODULE_MEMBERS if isinstance(spec, TableSpec)}
_OPTIONS = {
    "--root": {"required": True, "help": "the folder that holds the tables"},
    "--database": {
        "default": "silverscreen",
        "help": "where the tables are registered",
    },
    "--landing": {
        "required": True,
        "help": f"the folder of delivered files; those named *{DELIVERY_FILE_MARKER}* are read",
    },
    "--lines": {
        "required": True,
        "help": "a file or folder with one JSON record per line",
    },
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--users": {
        "required": True,
        "help": "the Parquet table that maps user_id to device_id",
    },
    "--datasource": {
        "required": True,
        "help": "the name of the supplier, stamped on every bronze row",
    },
    "--run-number": {
        "required": True,
        "type": int,
        "help": "marks the rows that this run adds",
    },
    "--mark-repaired": {
        "action": "store_true",
        "help": "give repaired rows a status of their own in bronze",
    },
    "--interval": {
        "help": "keep running and look for more this often, for example '1 minute'"
    },
    "table": {"choices": _TABLES, "metavar": "TABLE", "help": "one of %(choices)s"},
    "statement": {"help": "an SQL statement that uses the tables' plain names"},
}


def refresh_movies(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """Rebuild bronze and all movie, budget, language and genre tables from a landing directory."""
    return full_refresh(lake, args.landing, args.datasource)


def ingest_feed(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Append files from the catalogue update feed to movie bronze."""
    ingest_lines(lake, read_lines(lake.spark, args.lines), args.datasource)


def load_movies(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """Incrementally load movie bronze into the silver tables. Idempotent."""
    load_new_rows(lake, args.run_number)
    if args.mark_repaired:
        mark_repaired(lake)
    return get_row_counts(lake, GROWING_TABLES)


def ingest_wide(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """Append landing files, including unknown fields, to the wide bronze table and report schema changes."""
    return ingest_with_schema_evolution(lake, args.landing, args.datasource)


def load_wide(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Incrementally load the wide bronze table into the wide silver table. Idempotent."""
    load_movie_silver(
        lake,
        replace=False,
        bronze=layout.MOVIE_BRONZE_WIDE,
        silver=layout.MOVIE_SILVER_WIDE,
    )


def salvage_landing(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Recover complete documents from corrupt landing files and append them to movie bronze. Idempotent."""
    recover_corrupt_files(lake, args.landing, args.datasource)


def roll_back(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """Roll back a data source's loads from movie bronze and its downstream tables. Idempotent."""
    return roll_back_feed(lake, args.datasource)


def build_movie_gold(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Rebuild the movie gold table and the genre dimension."""
    bronze_df = lake[layout.MOVIE_BRONZE].read_files()
    build_gold(lake, bronze_df)
    build_dimension(lake, bronze_df)


def watch_landing(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Stream unprocessed landing files into bronze, then into movie silver."""
    stream_config = Pace(args.interval)
    ingest_query = start_file_ingest(
        lake,
        stream_landing(lake.spark, args.landing, DELIVERY_FILE_MARKER),
        args.datasource,
        stream_config,
    )
    if not stream_config.interval:
        ingest_query.awaitTermination()
    await_all(
        [
            ingest_query,
            start_silver_load(lake, stream_ingested_documents(lake), stream_config),
        ]
    )


def watch_feed(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Stream the movie_lines input to upsert each movie's latest document and load the genre bridge table."""
    lines_df = stream_input(lake.spark, args.data, "movie_lines")
    stream_config = Pace(args.interval)
    await_all(
        [
            start_catalogue_upsert(lake, lines_df, stream_config),
            start_bridge_load(lake, lines_df, stream_config),
        ]
    )


def ingest_tracker(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Append tracker message files to tracker bronze."""
    ingest_messages(lake, read_lines(lake.spark, args.lines), args.datasource)


def load_tracker(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """Load new tracker bronze rows and repair quarantined rows whose user has exactly one device. Idempotent."""
    load_silver(lake)
    return (
        reprocess_quarantine(lake, _read_users(lake, args))
        .groupBy("status", "reason")
        .count()
    )


def erase_wearers(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """Delete readings for users missing from the user table, and log stale directories that still contain them."""
    report_df, stale_paths = erase_former_users(lake, _read_users(lake, args))
    for path in stale_paths:
        logging.getLogger(__package__).warning(
            "remove %s to complete the erasure", path
        )
    return report_df


def build_tracker_gold(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Rebuild the daily step statistics."""
    build_daily_steps(
        lake, lake[layout.TRACKER_BRONZE].read_files(), _read_users(lake, args)
    )


def watch_tracker(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Stream the tracker_raw input into silver, hourly step totals and the quarantine rate."""
    messages_df = stream_input(lake.spark, args.data, "tracker_raw")
    stream_config = Pace(args.interval)
    load_query = start_reading_load(
        lake, messages_df, _read_users(lake, args), stream_config
    )
    await_all(
        [
            load_query,
            start_hourly_steps(lake, messages_df, stream_config),
            start_quarantine_rate(lake, messages_df, pace=stream_config),
        ]
    )


def compact_table(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Compact a table into a few large files. Not safe with concurrent writers."""
    if _TABLES[args.table] == stream_tables.MOVIE_CHANGES:
        compact_catalogue(lake)
    else:
        compact(lake[_TABLES[args.table]])


def sql(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """Register all tables and views, and run an SQL statement on them."""
    for spec in _TABLES.values():
        lake.open(spec)
    if lake[layout.MOVIE_BRONZE_WIDE].exists:
        register_documents_view(lake)
    if lake[stream_tables.MOVIE_CHANGES].exists:
        register_latest_movies(lake)
    return lake.sql(args.statement)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="silverscreen", description=__doc__)
    parser.add_argument(
        "--master", help="for example 'local[*]'; leave it out under spark-submit"
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing its top",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(job: Callable, *options: str) -> None:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for option in ("--root", "--database", *options):
            job_parser.add_argument(option, **_OPTIONS[option])

    add_job(refresh_movies, "--landing", "--datasource")
    add_job(ingest_feed, "--lines", "--datasource")
    add_job(load_movies, "--run-number", "--mark-repaired")
    add_job(ingest_wide, "--landing", "--datasource")
    add_job(load_wide)
    add_job(salvage_landing, "--landing", "--datasource")
    add_job(roll_back, "--datasource")
    add_job(build_movie_gold)
    add_job(ingest_tracker, "--lines", "--datasource")
    add_job(load_tracker, "--users")
    add_job(erase_wearers, "--users")
    add_job(build_tracker_gold, "--users")
    add_job(watch_landing, "--landing", "--datasource", "--interval")
    add_job(watch_feed, "--data", "--interval")
    add_job(watch_tracker, "--data", "--users", "--interval")
    add_job(compact_table, "table")
    add_job(sql, "statement")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query. It changes no standing table."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--data", **_OPTIONS["--data"])
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job or a query, and show or write its result."""
    if args.command == "query":
        result = all_queries()[args.name](spark, args.data)
    else:
        result = args.job(Lakehouse(spark, args.root, args.database), args)
    if result is None:
        return
    if args.output:
        write_folder(result, args.output, mode="errorifexists")
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Jobs log their audit counts."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run(build_session(args.master, dict(args.set)), args)


def _read_users(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return read_folder(lake.spark, args.users, SCHEMAS["tracker_users"])
