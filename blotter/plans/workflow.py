"""Resumable workflow that runs incident preparation and its four downstream jobs."""

from __future__ import annotations

import functools
import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from blotter.operators.filters import BoundingBox, DateRange
from blotter.plans.ingest.prepare import write_prepared
from blotter.plans.prediction.outcome import write_outcome_metrics
from blotter.plans.reports.categories import (
    CATEGORY_DATES,
    read_category_counts,
    write_category_counts,
)
from blotter.plans.reports.ranges import (
    DOWNTOWN_BBOX,
    RANGE_DATES,
    read_range_report,
    write_range_report,
)
from blotter.plans.reports.zone_maps import read_zone_counts, write_zone_counts
from blotter.schema import EXPORT_HEADER
from blotter.sources.files import Folder
from blotter.sources.parquet import load_table, parquet_scan
from blotter.sources.replay import replay_archives, replay_exports
from blotter.workspace import scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workflow:
    """Configuration for a workflow run. Each job writes to a subdirectory of ``output_path`` named after the job."""

    csv_path: str
    zones_path: str
    output_path: str
    category_dates: tuple[str, str] = CATEGORY_DATES
    range_dates: tuple[str, str] = RANGE_DATES
    range_bounds: tuple[float, float, float, float] = DOWNTOWN_BBOX
    header: str | None = None

    def run(self, spark: SparkSession) -> DataFrame:
        """Run the jobs in order, skipping those with a completion marker, and return :meth:`delivered`.

        Any job failure aborts the run. An output directory from a run with different arguments is rejected,
        because its completed outputs would be inconsistent with the remaining ones.
        """
        markers = Folder(spark, f"{self.output_path}/_finished")
        fingerprint = self._fingerprint()
        if any(not name.endswith(fingerprint) for name in markers.names()):
            raise ValueError(
                f"{self.output_path} holds a run with other arguments; choose a new output path"
            )
        for job, run_job in self._jobs(spark).items():
            if markers.has(f"{job}-{fingerprint}"):
                log.info("%s is already finished", job)
                continue
            log.info("running %s", job)
            run_job(self.output_of(job))
            markers.touch(f"{job}-{fingerprint}")
        return self.delivered(spark)

    def output_of(self, job: str) -> str:
        """Return the output directory for a job."""
        return f"{self.output_path}/{job}"

    def delivered(self, spark: SparkSession) -> DataFrame:
        """Read each job's output and return the number of prepared rows it covers and its output row count."""

        def summarize_output(
            job: str,
            reader: Callable[[SparkSession, str], DataFrame],
            incident_count: Column,
        ) -> DataFrame:
            metrics = (
                zeroifnull(incident_count).alias("incident_rows"),
                count("*").alias("output_rows"),
            )
            return reader(spark, self.output_of(job)).select(
                lit(job).alias("job"), *metrics
            )

        summaries = [
            summarize_output("prepare_incidents", parquet_scan, count("*")),
            summarize_output("zone_counts", read_zone_counts, F.sum("total_crimes")),
            summarize_output("category_counts", read_category_counts, F.sum("count")),
            summarize_output("range_report", read_range_report, count("X")),
            summarize_output("outcome_prediction", parquet_scan, F.sum("labelled")),
        ]
        return functools.reduce(DataFrame.union, summaries)

    def _jobs(self, spark: SparkSession) -> dict[str, Callable[[str], object]]:
        """Map job names, in execution order, to callables that take an output directory."""
        prepared_path = self.output_of("prepare_incidents")
        return {
            "prepare_incidents": lambda out: write_prepared(
                spark, self.csv_path, self.zones_path, out, self.header
            ),
            "zone_counts": lambda out: write_zone_counts(
                spark, prepared_path, self.zones_path, out
            ),
            "category_counts": lambda out: write_category_counts(
                spark, prepared_path, out, *self.category_dates
            ),
            "range_report": lambda out: write_range_report(
                spark, prepared_path, out, *self.range_dates, self.range_bounds
            ),
            "outcome_prediction": lambda out: write_outcome_metrics(
                spark, prepared_path, out
            ),
        }

    def _fingerprint(self) -> str:
        """Hash the run arguments. Parsing them here also rejects invalid values before any job starts."""
        validated_args = (
            DateRange.of(*self.category_dates),
            DateRange.of(*self.range_dates),
            BoundingBox.of(*self.range_bounds),
        )
        return hashlib.sha256(
            repr((self.csv_path, self.zones_path, self.header, validated_args)).encode()
        ).hexdigest()[:16]


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on the archived exports and zone release."""
    csv_path = replay_exports(load_table(spark, data_dir, "incident_lines"))
    zones_path = replay_archives(load_table(spark, data_dir, "zone_files"))
    return Workflow(
        csv_path, zones_path, scratch_path(spark, "workflow"), header=EXPORT_HEADER
    ).run(spark)
