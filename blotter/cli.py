"""Command-line interface: ``python -m blotter COMMAND ARGUMENTS``. Exits with a non-zero status on any error."""

from __future__ import annotations

import argparse
import importlib
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter import plans, streaming
from blotter.functions.times import parse_date_arg
from blotter.operators.grid import BOX_COLUMNS
from blotter.plans.geography.postal_regions import (
    REGION_PREFIX_LENGTH,
    write_region_map,
)
from blotter.plans.ingest.export import export_points
from blotter.plans.ingest.incremental import IncrementalTable
from blotter.plans.ingest.legacy import write_legacy_table
from blotter.plans.ingest.partitioning import write_year_partitions
from blotter.plans.ingest.prepare import write_prepared
from blotter.plans.ingest.upsert import upsert_incidents
from blotter.plans.prediction.outcome import (
    report_outcome_prediction,
    score_feed,
    train_and_save,
)
from blotter.plans.reports.categories import CATEGORY_DATES, write_category_counts
from blotter.plans.reports.ranges import DOWNTOWN_BBOX, RANGE_DATES, write_range_report
from blotter.plans.reports.zone_maps import write_zone_counts
from blotter.plans.workflow import Workflow
from blotter.schema import PREPARED_TYPES
from blotter.session import build_session
from blotter.sources.parquet import create_table, parquet_scan, read_prepared
from blotter.sources.shapefile import read_zone_release
from blotter.sources.versions import SnapshotTable
from blotter.streaming.alerts import RangeAlerts
from blotter.streaming.arrests import ArrestFollowups, ArrestScores
from blotter.streaming.bursts import BlockBursts
from blotter.streaming.exports import PrepareIncidents, export_stream
from blotter.streaming.job import feed_stream
from blotter.streaming.records import Deduplicate, LatestVersions
from blotter.streaming.windows import CategoryWindows
from blotter.streaming.zone_counts import ZoneCounts

TableJob = Callable[[SparkSession, str], DataFrame]
Work = Callable[[SparkSession, argparse.Namespace], None]

_PATH_ARG_HELP = {
    "exports": "CSV file or folder, plain or compressed",
    "zones": "zipped zone shapefile, or a folder of them",
    "incidents": "prepared Parquet table",
    "table": "folder of a prepared table that is kept in versions",
    "feed": "Parquet deliveries",
    "requests": "Parquet table of report requests",
    "model": "folder of a saved classifier",
    "landing": "folder in which new files appear",
    "output": "folder to write to",
}

# Maps each streaming job name to its class, landing directory reader and extra input names.
_STREAMING_JOBS = {
    "prepare": (PrepareIncidents, export_stream, ["zones"]),
    "deduplicate": (Deduplicate, feed_stream, []),
    "latest-versions": (LatestVersions, feed_stream, []),
    "zone-counts": (ZoneCounts, feed_stream, ["zones"]),
    "category-windows": (CategoryWindows, feed_stream, []),
    "range-alerts": (RangeAlerts, feed_stream, ["requests"]),
    "block-bursts": (BlockBursts, feed_stream, []),
    "arrest-followups": (ArrestFollowups, feed_stream, []),
    "arrest-scores": (ArrestScores, feed_stream, ["model"]),
}
_STREAM_INPUT_READERS = {
    "zones": read_zone_release,
    "requests": parquet_scan,
    "model": lambda spark, path: path,
}


def discover_table_jobs() -> dict[str, TableJob]:
    """Return all ``run_NAME(spark, data_dir)`` functions in ``plans`` and ``streaming``, keyed by job name."""
    modules = (
        info.name
        for package in (plans, streaming)
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    members = (
        member
        for module in modules
        for member in vars(importlib.import_module(module)).items()
    )
    return dict(
        sorted(
            (name.removeprefix("run_"), job)
            for name, job in members
            if name.startswith("run_")
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments are rejected before Spark starts."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    args.work(build_session(f"blotter {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Parsed arguments expose the command's handler as ``work``."""
    parser = argparse.ArgumentParser(
        prog="blotter", description="Spatio-temporal analytics of incident records."
    )
    commands = _Commands(parser, "command")
    _add_load_commands(commands)
    _add_report_commands(commands)
    _add_model_commands(commands)
    _add_stream_commands(_Commands(commands.add("stream", _stream), "job"))

    workflow_parser = commands.add("all", _all, "exports", "zones", "output")
    workflow_parser.add_argument(
        "--category-dates",
        nargs=2,
        type=date,
        default=CATEGORY_DATES,
        metavar="MM/dd/yyyy",
    )
    workflow_parser.add_argument(
        "--range-dates", nargs=2, type=date, default=RANGE_DATES, metavar="MM/dd/yyyy"
    )
    workflow_parser.add_argument(
        "--range-box", nargs=4, type=float, default=DOWNTOWN_BBOX, metavar=BOX_COLUMNS
    )

    run_parser = commands.add("run", _run)
    run_parser.add_argument(
        "job", choices=discover_table_jobs(), metavar="job", help="one of: %(choices)s"
    )
    run_parser.add_argument(
        "tables", help="folder that holds each input table as NAME.parquet"
    )
    run_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def date(text: str) -> str:
    """Validate that an argument is an ``MM/dd/yyyy`` date and return it unchanged."""
    parse_date_arg(text)
    return text


class _Commands:
    """A parser's subcommands. The selected subcommand is stored under ``dest``."""

    def __init__(self, parser: argparse.ArgumentParser, dest: str):
        self._subparsers = parser.add_subparsers(dest=dest, required=True, metavar=dest)

    def add(
        self, name: str, handler: Work, *path_args: str, about: str | None = None
    ) -> argparse.ArgumentParser:
        """Add a subcommand taking ``path_args``. Its help is the first line of ``about`` or the handler's docstring."""
        summary = (about or handler.__doc__).splitlines()[0]
        subparser = self._subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(work=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return subparser


def _add_load_commands(commands: _Commands) -> None:
    prepare_parser = commands.add("prepare", _prepare, "exports", "zones", "output")
    prepare_parser.add_argument(
        "--escape",
        choices=['"', "\\"],
        default='"',
        help="what stands before a quote inside quotes",
    )
    prepare_parser.add_argument(
        "--joined-names",
        action="store_true",
        help="store CaseNumber for case_number, and so on",
    )
    commands.add("load-new", _load_new, "landing", "zones", "output")
    upsert_parser = commands.add("upsert", _upsert, "table", "feed", "zones")
    upsert_parser.add_argument(
        "--start-from",
        metavar="INCIDENTS",
        help="prepared table to copy if TABLE is still empty",
    )
    by_year_parser = commands.add("by-year", _by_year, "incidents", "output")
    by_year_parser.add_argument(
        "--by-place",
        action="store_true",
        help="also sort by place, for reports on a box",
    )


def _add_report_commands(commands: _Commands) -> None:
    commands.add("zone-counts", _zone_counts, "incidents", "zones", "output")
    region_parser = commands.add(
        "region-map", _region_map, "incidents", "zones", "output"
    )
    region_parser.add_argument(
        "--characters",
        type=int,
        default=REGION_PREFIX_LENGTH,
        help="length of a region's code",
    )
    category_parser = commands.add(
        "category-counts", _category_counts, "incidents", "output"
    )
    range_parser = commands.add("range-report", _range_report, "incidents", "output")
    for subparser in (category_parser, range_parser):
        for name in ("start", "end"):
            subparser.add_argument(name, type=date, help="MM/dd/yyyy")
    for name in BOX_COLUMNS:
        range_parser.add_argument(name, type=float, help="degrees")
    range_parser.add_argument(
        "--many-files",
        action="store_true",
        help="let all tasks write, for very large reports",
    )
    commands.add("export-points", _export_points, "incidents", "output")
    commands.add("export-legacy", _export_legacy, "incidents", "output")


def _add_model_commands(commands: _Commands) -> None:
    commands.add("predict-arrests", _predict_arrests, "incidents")
    commands.add("train", _train, "incidents", "model")
    commands.add("score", _score, "feed", "model", "output")


def _add_stream_commands(commands: _Commands) -> None:
    for name, (job_class, _, input_names) in _STREAMING_JOBS.items():
        job_parser = commands.add(
            name, _stream, "landing", *input_names, "output", about=job_class.__doc__
        )
        job_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '1 minute' or the like",
        )
        job_parser.add_argument(
            "--max-files",
            type=int,
            metavar="N",
            help="work off a backlog in batches of this many files",
        )


def _prepare(spark: SparkSession, given: argparse.Namespace) -> None:
    """Convert raw CSV exports into the typed, zone-tagged Parquet table."""
    options = {"escape": given.escape, "joined_names": given.joined_names}
    write_prepared(
        spark, given.exports, given.zones, given.output, **options
    ).printSchema()


def _load_new(spark: SparkSession, given: argparse.Namespace) -> None:
    """Incrementally load new exports into a prepared table."""
    table = IncrementalTable(given.output, read_zone_release(spark, given.zones))
    print(f"Loaded {table.load_new_exports(given.landing)} new exports")


def _upsert(spark: SparkSession, given: argparse.Namespace) -> None:
    """Upsert new and corrected incidents into the next version of a prepared table."""
    table = SnapshotTable(spark, given.table)
    if given.start_from and not table.exists():
        table.replace(
            read_prepared(spark, given.start_from)
            .select(*PREPARED_TYPES)
            .repartitionByRange("id")
        )
    upsert_incidents(
        table, parquet_scan(spark, given.feed), read_zone_release(spark, given.zones)
    )


def _by_year(spark: SparkSession, given: argparse.Namespace) -> None:
    """Partition incidents by year with a stored timestamp, overwriting only the years in the input."""
    write_year_partitions(
        read_prepared(spark, given.incidents), given.output, given.by_place
    )


def _zone_counts(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export incident counts per zone as a shapefile."""
    print(
        f"Wrote {write_zone_counts(spark, given.incidents, given.zones, given.output)}"
    )


def _region_map(spark: SparkSession, given: argparse.Namespace) -> None:
    """Merge zones into postal regions and export incident counts per region as a shapefile."""
    incidents = read_prepared(spark, given.incidents)
    zones = read_zone_release(spark, given.zones)
    write_region_map(incidents, zones, given.output, given.characters).show()


def _category_counts(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export incident counts per type for a date range as a single CSV file."""
    write_category_counts(spark, given.incidents, given.output, given.start, given.end)


def _range_report(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export the incidents within a bounding box and time range as a single CSV file."""
    bounds = [getattr(given, name) for name in BOX_COLUMNS]
    write_range_report(
        spark,
        given.incidents,
        given.output,
        given.start,
        given.end,
        bounds,
        not given.many_files,
    )


def _export_points(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export all incidents as point shapefiles."""
    print(f"Wrote {export_points(read_prepared(spark, given.incidents), given.output)}")


def _export_legacy(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the prepared table for legacy consumers that expect CaseNumber, ZIPCode and a 32-bit ID."""
    write_legacy_table(spark, given.incidents, given.output).printSchema()


def _predict_arrests(spark: SparkSession, given: argparse.Namespace) -> None:
    """Train the arrest classifier and report its precision and recall on held-out incidents."""
    report_outcome_prediction(spark, given.incidents)


def _train(spark: SparkSession, given: argparse.Namespace) -> None:
    """Train the arrest classifier on all incidents and save it."""
    train_and_save(read_prepared(spark, given.incidents), given.model)


def _score(spark: SparkSession, given: argparse.Namespace) -> None:
    """Score feed records with a saved classifier."""
    score_feed(parquet_scan(spark, given.feed), given.model, given.output)


def _stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a streaming job from its checkpoint, either once on the available data or continuously."""
    job_class, read_stream, input_names = _STREAMING_JOBS[given.job]
    extra_inputs = (
        _STREAM_INPUT_READERS[name](spark, getattr(given, name)) for name in input_names
    )
    job = job_class(
        read_stream(spark, given.landing, given.max_files), given.output, *extra_inputs
    )
    if given.every:
        job.keep_up(given.every)
    else:
        job.catch_up()
        job.result().show()


def _all(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run preparation and its four downstream steps, skipping any that an earlier run completed."""
    report_args = (given.category_dates, given.range_dates, given.range_box)
    Workflow(given.exports, given.zones, given.output, *report_args).run(spark).show()


def _run(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a job with its default arguments on a directory of tables."""
    result = discover_table_jobs()[given.job](spark, given.tables)
    if given.output:
        create_table(result, given.output)
    else:
        result.show()
