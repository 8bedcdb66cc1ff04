"""Run the ratings pipeline, query rating rates, maintain the warehouse, or run a single job."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from reelpulse import plans, streaming
from reelpulse.defaults import RETENTION_DAYS
from reelpulse.plans import serving, upkeep
from reelpulse.session import build_session
from reelpulse.sources.folders import (
    read_shape_files,
    stream_response_files,
    stream_response_logs,
)
from reelpulse.sources.kafka import Broker
from reelpulse.sources.tables import read_table, stream_table
from reelpulse.sources.versioned import VersionedTable
from reelpulse.sources.warehouse import warehouse_table
from reelpulse.streaming.loading import Retention
from reelpulse.streaming.runner import drain
from reelpulse.streaming.system import STAGES, Outputs, run_system
from reelpulse.streaming.tagging import ingest_job

_STREAM_READERS = {"files": stream_response_files, "logs": stream_response_logs}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.action(build_session(f"reelpulse {options.command}"), options) or 0


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public job functions that accept ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the tag, count, alert and load stages, resuming from the last checkpoint."""
    outputs = Outputs.at(spark, options.home, Broker.of_session(spark))
    if options.shapes or (options.data and not outputs.boundaries.is_loaded()):
        outputs.boundaries.load(_read_city_shapes(spark, options))
    polls_df = stream_table(spark, options.data, "feed_polls") if options.data else None
    checkpoint_dir = f"{options.home}/progress"
    retention = Retention(options.days, purge=options.purge)
    run_system(
        spark,
        outputs,
        checkpoint_dir,
        polls_df,
        options.stages,
        options.live,
        retention,
    )
    if options.live:
        spark.streams.awaitAnyTermination()


def _boundaries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the stored boundaries for future runs and print cities with invalid boundaries."""
    store = Outputs.at(spark, options.home).boundaries
    store.load(_read_city_shapes(spark, options))
    sys.stdout.writelines(f"{row.city}\n" for row in store.unusable().toLocalIterator())


def _health(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show an hourly report of records published and skipped by the tag stage, newest first."""
    report_df = Outputs.at(spark, options.home).tag_log.report()
    report_df.orderBy(desc("hour_start"), "feed_id", "outcome").show(
        options.rows, truncate=False
    )


def _lookup(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print a city's latest published count as JSON, or exit with status 1 if there is none."""
    document = serving.get_city_document(
        _get_warehouse_table(spark, options), options.city
    )
    if document is None:
        print(f"no count for {options.city!r}", file=sys.stderr)
        return 1
    print(document)
    return 0


def _overview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the latest published count for every city as a JSON document."""
    serving.Overview.of(_get_warehouse_table(spark, options).read()).write_document(
        options.output
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop expired date partitions from the warehouse and print unreferenced directories."""
    warehouse = _get_warehouse_table(spark, options)
    upkeep.expire(warehouse, options.days, options.today)
    sys.stdout.writelines(f"{folder}\n" for folder in warehouse.unused_folders())


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the warehouse to the latest message per key and print unreferenced directories."""
    warehouse = _get_warehouse_table(spark, options)
    upkeep.compact(warehouse)
    sys.stdout.writelines(f"{folder}\n" for folder in warehouse.unused_folders())


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append ratings from newly landed feed responses to the HOME/ratings table."""
    responses_df = _STREAM_READERS[options.layout](spark, options.landing)
    job = ingest_job(responses_df, f"{options.home}/ratings")
    drain(spark, job, f"{options.home}/progress/ingest")


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single job on recorded tables and show the result or write it as Parquet."""
    result_df = options.job(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _read_city_shapes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.shapes:
        return read_shape_files(spark, options.shapes[0], options.shapes[1:])
    return read_table(spark, options.data, "city_shapes")


def _get_warehouse_table(
    spark: SparkSession, options: argparse.Namespace
) -> VersionedTable:
    return warehouse_table(spark, f"{options.home}/warehouse")


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, requires_home: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_help_summary(action), description=_get_help_summary(action)
        )
        subparser.set_defaults(action=action)
        if requires_home:
            subparser.add_argument(
                "home", help="shared folder of the system's outputs and progress"
            )
        return subparser

    run_parser = add_command("run", _run)
    boundaries_group = add_command(
        "boundaries", _boundaries
    ).add_mutually_exclusive_group(required=True)
    for parser_or_group in (run_parser, boundaries_group):
        parser_or_group.add_argument(
            "--data", help="folder with the tables feed_polls and city_shapes"
        )
        parser_or_group.add_argument(
            "--shapes",
            nargs="+",
            metavar=("FOLDER", "CITY"),
            help="load the boundaries from FOLDER/CITY.geojson instead, matching in this order",
        )
    run_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run_parser.add_argument(
        "--live", action="store_true", help="keep running after the backlog"
    )
    run_parser.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="days that the warehouse keeps"
    )
    run_parser.add_argument(
        "--purge", action="store_true", help="delete expired days that this run loaded"
    )
    add_command("health", _health).add_argument("--rows", type=int, default=50)

    add_command("lookup", _lookup).add_argument("city")
    add_command("overview", _overview).add_argument(
        "output", help="new folder for the document"
    )
    expire_parser = add_command("expire", _expire)
    expire_parser.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="days to keep"
    )
    expire_parser.add_argument(
        "--today", type=date.fromisoformat, help="default: the newest stored date"
    )
    add_command("compact", _compact)
    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("landing", help="folder in which responses land")
    ingest_parser.add_argument("--layout", choices=_STREAM_READERS, default="files")

    job_subparsers = add_command("job", _job, requires_home=False).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, function in sorted(discover_jobs().items()):
        job_parser = job_subparsers.add_parser(
            name, help=_get_help_summary(function), description=inspect.getdoc(function)
        )
        job_parser.set_defaults(job=function)
        job_parser.add_argument("data", help="folder with the recorded tables")
        job_parser.add_argument("--output", help="new folder for the result")
    return parser
