"""Command-line interface to list and run jobs, download and load delimited files, and watch an inbox."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelhouse import models, plans, streaming
from reelhouse.layout import DATABASE
from reelhouse.operators.constraints import LoadRejected
from reelhouse.plans.landing import fetch_exports
from reelhouse.plans.load_rules import GENRES_LOAD, MOVIES_LOAD
from reelhouse.plans.merges import promote_current_tables
from reelhouse.plans.refresh import refresh_from_files
from reelhouse.plans.reports import REPORTS, expose_warehouse
from reelhouse.session import SMALL_FILE_SETTINGS, build_session, default_settings
from reelhouse.sinks.published import publish_table
from reelhouse.sources.database import Database
from reelhouse.streaming.activity import start_edit_sessions, start_hourly_quality
from reelhouse.streaming.catalogue import start_feed_merge
from reelhouse.streaming.inbox import Inbox
from reelhouse.streaming.ingest import start_export_ingest, start_load

logger = logging.getLogger("reelhouse")

STREAMS = {
    "exports": start_export_ingest,
    "load-movies": partial(start_load, load=MOVIES_LOAD),
    "load-genres": partial(start_load, load=GENRES_LOAD),
    "feed": start_feed_merge,
    "hourly-quality": start_hourly_quality,
    "edit-sessions": start_edit_sessions,
}


class UsageError(Exception):
    """Raised when a job is given an option it does not support."""


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 1 for a rejected load and 2 for a usage error."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except UsageError as error:
        parser.error(str(error))
    except LoadRejected as error:
        logger.error("%s", error)
        return 1
    return 0


def _list(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    time_option_names = ("exported_at", "loaded_at", "cutoffs", "as_of")
    option_names = (
        "output",
        "strict",
        "max_shrink",
        "names",
        "decades",
        "n_buckets",
        "statement",
        *time_option_names,
    )
    options = _validate_job_options(
        job,
        database=_build_database_config(arguments),
        **{name: getattr(arguments, name) for name in option_names},
    )
    result_df = job(_get_or_create_session(arguments), arguments.data, **options)
    if arguments.save:
        result_df = publish_table(result_df, arguments.save)
    result_df.show(arguments.show, truncate=60)


def _fetch(arguments: argparse.Namespace) -> None:
    urls_df = _get_or_create_session(arguments).read.csv(
        arguments.addresses, "file_name string, url string", sep=";", mode="FAILFAST"
    )
    fetch_exports(urls_df, arguments.data, arguments.connections).groupBy(
        "http_status"
    ).count().show()


def _load_files(arguments: argparse.Namespace) -> None:
    options = _validate_job_options(
        refresh_from_files,
        strict=arguments.strict,
        max_shrink=arguments.max_shrink,
        exported_at=arguments.exported_at,
        run_id=arguments.run_id,
        database=_build_database_config(arguments),
    )
    refresh_from_files(
        _get_or_create_session(arguments), arguments.files, arguments.output, **options
    )


def _watch(arguments: argparse.Namespace) -> None:
    start_stream = STREAMS[arguments.stream]
    options = _validate_job_options(
        start_stream, max_lateness=arguments.max_lateness, data_dir=arguments.data
    )
    inbox = Inbox(
        arguments.inbox, arguments.interval, arguments.max_files, arguments.is_table
    )
    spark = _get_or_create_session(arguments)
    with default_settings(spark, SMALL_FILE_SETTINGS):
        start_stream(spark, inbox, arguments.output, **options).awaitTermination()


def _promote(arguments: argparse.Namespace) -> None:
    promote_current_tables(_get_or_create_session(arguments), arguments.warehouse)


def _expose(arguments: argparse.Namespace) -> None:
    expose_warehouse(
        _get_or_create_session(arguments), arguments.warehouse, arguments.database
    )


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _validate_job_options(job: Callable, **options: object) -> dict[str, object]:
    provided_options = {
        name: value
        for name, value in options.items()
        if value is not None and value is not False
    }
    unsupported_options = sorted(
        provided_options.keys() - inspect.signature(job).parameters.keys()
    )
    if unsupported_options:
        raise UsageError(f"this job does not take: {', '.join(unsupported_options)}")
    return provided_options


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _moment(text: str) -> datetime:
    """Parse an ISO date or timestamp. Values without an offset use UTC, not local time, to match the tables."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("must lie from 0 to 1")
    return float(text)


def _build_database_config(arguments: argparse.Namespace) -> Database | None:
    if not arguments.jdbc_url:
        return None
    lines = (
        arguments.jdbc_properties.read_text().splitlines()
        if arguments.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(arguments.jdbc_url, properties, arguments.jdbc_connections)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelhouse", description="Spark jobs for a movie catalogue."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument(
        "--strict",
        action="store_true",
        help="fail a load instead of quarantining records",
    )
    load_options.add_argument(
        "--max-shrink",
        type=_fraction,
        help="fail a load that loses more of its table, such as 0.1",
    )
    load_options.add_argument(
        "--exported-at",
        type=_moment,
        help="time of the export; merges ignore older updates",
    )
    load_options.add_argument(
        "--jdbc-url", help="the database that holds the curated tables"
    )
    load_options.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of name=value lines, such as user and password",
    )
    load_options.add_argument(
        "--jdbc-connections",
        type=int,
        default=Database.max_connections,
        help="connections per table",
    )

    commands.add_parser("list", help="list the jobs").set_defaults(action=_list)

    run = commands.add_parser(
        "run", parents=[load_options], help="run a job and show its result"
    )
    run.set_defaults(action=_run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or a loaded warehouse",
    )
    run.add_argument(
        "--output", help="folder for the tables, files or models that the job writes"
    )
    run.add_argument(
        "--report",
        dest="names",
        action="append",
        choices=REPORTS,
        help="publish only this report",
    )
    run.add_argument(
        "--decade",
        dest="decades",
        action="append",
        help="rewrite only this decade's documents",
    )
    run.add_argument(
        "--cutoff",
        dest="cutoffs",
        action="append",
        type=_moment,
        help="start a new merge at this time",
    )
    run.add_argument(
        "--loaded-at", type=_moment, help="when the load comes in reload_and_catch_up"
    )
    run.add_argument("--as-of", type=_moment, help="the time for movies_as_of")
    run.add_argument(
        "--buckets",
        dest="n_buckets",
        type=int,
        help="the number of buckets for bucket_catalogue",
    )
    run.add_argument("--sql", dest="statement", help="the statement for run_sql")
    run.add_argument(
        "--save", help="publish the returned rows as a table in this folder"
    )
    run.add_argument(
        "--show", type=int, default=30, help="how many of the returned rows to print"
    )

    fetch = commands.add_parser(
        "fetch", help="download export files into the log that catalog_refresh reads"
    )
    fetch.set_defaults(action=_fetch)
    fetch.add_argument(
        "addresses",
        help="text files with one line 'file name;URL' for each export file",
    )
    fetch.add_argument("--data", required=True, help="folder of the input tables")
    fetch.add_argument("--connections", type=int, default=8, help="downloads at a time")

    load = commands.add_parser(
        "load-files",
        parents=[load_options],
        help="load both tables from delimited files",
    )
    load.set_defaults(action=_load_files)
    load.add_argument("files", nargs="+", help="files, folders or globs")
    load.add_argument("--output", required=True, help="the warehouse folder")
    load.add_argument(
        "--run-id", help="a restart under the same id skips what is already published"
    )

    watch = commands.add_parser("watch", help="run a streaming job on an inbox folder")
    watch.set_defaults(action=_watch)
    watch.add_argument("stream", choices=STREAMS)
    watch.add_argument(
        "--inbox", required=True, help="folder into which complete files are moved"
    )
    watch.add_argument(
        "--is-table",
        action="store_true",
        help="read the inbox's subfolders as partitions",
    )
    watch.add_argument("--output", required=True, help="the warehouse folder")
    watch.add_argument(
        "--data", help="folder of the stored tables that the feed starts from"
    )
    watch.add_argument(
        "--interval", help='keep running, with a batch every "1 minute", say'
    )
    watch.add_argument("--max-files", type=int, help="files per batch")
    watch.add_argument("--max-lateness", help='forget updates after "30 days", say')

    promote = commands.add_parser(
        "promote", help="let the reports see what has been merged from the feed"
    )
    promote.set_defaults(action=_promote)
    promote.add_argument("warehouse", help="the output folder of the merges")

    expose = commands.add_parser(
        "expose", help="keep a SQL database pointed at a warehouse's curated tables"
    )
    expose.set_defaults(action=_expose)
    expose.add_argument("warehouse", help="the output folder of the loads")
    expose.add_argument(
        "--database", default=DATABASE, help="the database's name in the metastore"
    )
    return parser
