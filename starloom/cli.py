"""Run a warehouse job. Exit with status 1 if an hour fails to load, a check fails or a table build is rejected."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.functions.times import as_utc, date_range, utc_now
from starloom.plans import end_to_end, upkeep
from starloom.plans.ingest import load_log, loading, profiling, staging
from starloom.plans.model.build import build_model
from starloom.plans.quality import checks, diagnostics, quarantine
from starloom.plans.serving import refresh
from starloom.session import build_session
from starloom.sources.landing import LandingZone
from starloom.sources.scratch import scratch_scope
from starloom.sources.table import BuildRefusedError
from starloom.sources.warehouse import TABLE_LAYOUTS, Warehouse

logger = logging.getLogger(__name__)


def profile(warehouse: Warehouse, given: Namespace) -> bool:
    """Profile each date's files and store their event types and sample events."""
    profiling.profile_dates(
        warehouse,
        _create_landing_zone(warehouse, given),
        date_range(given.start, given.end),
    )
    return True


def load(warehouse: Warehouse, given: Namespace) -> bool:
    """Stage the hours that are not yet loaded and record them in the load log."""
    return not loading.load_dates(
        warehouse,
        _create_landing_zone(warehouse, given),
        given.start,
        given.end,
        given.now,
    ).failed


def reload(warehouse: Warehouse, given: Namespace) -> bool:
    """Run a full reload of the date range."""
    return not loading.reload_dates(
        warehouse,
        _create_landing_zone(warehouse, given),
        given.start,
        given.end,
        given.now,
    ).failed


def stage(warehouse: Warehouse, given: Namespace) -> bool:
    """Stage the full date range, bypassing the load log, and store the rejected lines."""
    landing = _create_landing_zone(warehouse, given)
    dates = date_range(given.start, given.end)
    staging.stage_dates(warehouse, landing, dates)
    staging.write_rejected_lines(warehouse, landing.read_lines(landing.hours(dates)))
    return True


def forget(warehouse: Warehouse, given: Namespace) -> bool:
    """Clear the date range from the load log so that the next load reprocesses it."""
    load_log.clear_dates(warehouse, given.start, given.end)
    return True


def build(warehouse: Warehouse, given: Namespace) -> bool:
    """Rebuild the star schema from all staged events, using the date range for the date dimension."""
    build_model(
        warehouse,
        warehouse.read("staged_events"),
        given.start,
        given.end,
        given.now,
        given.gate,
    )
    return True


def check(warehouse: Warehouse, given: Namespace) -> bool:
    """Run the data quality checks and log the results."""
    options = {
        "reconcile": checks.by_ids if given.by_id else checks.by_rows,
        "max_lag_hours": given.max_lag_hours,
    }
    return checks.run_checks(
        warehouse, warehouse.read("staged_events"), given.now, **options
    ).passed


def verify(warehouse: Warehouse, given: Namespace) -> bool:
    """Run custom checks from a JSON file against any tables and log the results."""
    custom_checks = [
        checks.CHECK_TYPES[entry.pop("kind")](**entry)
        for entry in json.loads(given.checks.read_text())
    ]
    return checks.run_custom_checks(warehouse, custom_checks, given.now).passed


def release(warehouse: Warehouse, given: Namespace) -> bool:
    """Release hours quarantined only for redelivered events, and backfill them into the model."""
    end_to_end.backfill_quarantined_hours(warehouse, given.now)
    return True


def compact(warehouse: Warehouse, given: Namespace) -> bool:
    """Compact small files in every date-partitioned Parquet table."""
    for table in warehouse.tables(*warehouse.table_names()):
        if table.partition_by and table.file_format == "parquet":
            upkeep.compact(table, given.target_mb << 20)
    return True


def expendable(warehouse: Warehouse, given: Namespace) -> bool:
    """Print the directories that are safe to expire because no retained version or running build needs them."""
    for table in warehouse.tables(*TABLE_LAYOUTS):
        for path in table.unused_paths(given.kept_versions):
            print(path)
    return True


def serve(warehouse: Warehouse, _: Namespace) -> bool:
    """Rebuild and publish the serving tables."""
    refresh.refresh_serving(warehouse, warehouse.read("fact_events"))
    return True


def show(warehouse: Warehouse, _: Namespace) -> bool:
    """Print the first rows of each serving table."""
    for name in refresh.SERVING_TABLES:
        print(name)
        refresh.preview(warehouse, name).show(truncate=False)
    return True


def diagnose(warehouse: Warehouse, _: Namespace) -> bool:
    """Print duplicate actors and overlapping repository versions, the two causes of fact table join fan-out."""
    diagnostics.find_duplicate_actors(warehouse.read("dim_actor")).show(truncate=False)
    diagnostics.find_overlapping_repo_versions(warehouse.read("dim_repo")).orderBy(
        "key_a", "key_b"
    ).show(truncate=False)
    return True


def run(warehouse: Warehouse, given: Namespace) -> bool:
    """Load the date range, rebuild the model, run the quality checks and refresh all serving tables."""
    landing = _create_landing_zone(warehouse, given)
    report = end_to_end.run_warehouse(
        warehouse, landing, given.start, given.end, given.now, given.gate
    )
    return report.quality.passed and not report.load.failed


def update(warehouse: Warehouse, given: Namespace) -> bool:
    """Load the date range, update the model incrementally, run the quality checks and refresh affected serving data."""
    report = end_to_end.update_warehouse(
        warehouse,
        _create_landing_zone(warehouse, given),
        given.start,
        given.end,
        given.now,
    )
    return report.quality.passed and not report.load.failed


_FILE_JOBS = (profile, load, reload, stage, run, update)
_DATE_RANGE_JOBS = (*_FILE_JOBS, forget, build)
_JOBS = (
    *_DATE_RANGE_JOBS,
    check,
    verify,
    release,
    serve,
    show,
    diagnose,
    compact,
    expendable,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the job named on the command line and return the exit status."""
    args = _build_parser().parse_args(arguments)
    try:
        with scratch_scope():
            succeeded = args.job(
                Warehouse(spark or build_session(), args.warehouse), args
            )
    except BuildRefusedError as error:
        logger.error("%s", error)
        return 1
    return 0 if succeeded else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        if job in _FILE_JOBS:
            command.add_argument(
                "--landing", required=True, help="the folder of the hourly files"
            )
        if job in _DATE_RANGE_JOBS:
            command.add_argument(
                "--start", required=True, type=date.fromisoformat, help="the first date"
            )
            command.add_argument(
                "--end",
                required=True,
                type=date.fromisoformat,
                help="the last date, included",
            )
        if job in (build, run):
            command.add_argument(
                "--gate",
                choices=quarantine.GATES,
                help="what quarantines an hour from now on",
            )
        if job is check:
            command.add_argument(
                "--by-id",
                action="store_true",
                help="reconcile event ids, not rows, as after appends",
            )
            command.add_argument(
                "--max-lag-hours",
                type=int,
                default=checks.MAX_LAG_HOURS,
                help="the freshness limit",
            )
        if job is verify:
            command.add_argument(
                "--checks",
                required=True,
                type=Path,
                help="a JSON list of checks, each with its kind",
            )
        if job is compact:
            command.add_argument(
                "--target-mb",
                type=int,
                default=upkeep.TARGET_FILE_BYTES >> 20,
                help="the file size",
            )
        if job is expendable:
            command.add_argument(
                "--kept-versions",
                type=int,
                default=1,
                help="previous versions that stay readable",
            )
        command.add_argument(
            "--now",
            type=_moment,
            default=utc_now(),
            help="the run time, UTC unless it has an offset",
        )
    return parser


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _create_landing_zone(warehouse: Warehouse, given: Namespace) -> LandingZone:
    return LandingZone(warehouse.spark, given.landing)
