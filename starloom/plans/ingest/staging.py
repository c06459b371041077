"""Jobs that write the staging table, partitioned by file date."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.operators.calendar import distinct_dates
from starloom.plans.ingest.parsing import flatten, parse_lines, get_rejected_lines
from starloom.sources.landing import (
    LandingZone,
    file_date,
    file_name_column,
    has_content,
    is_file_in_hours,
)
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingReport:
    """Counts of non-blank lines read and rows staged."""

    raw_rows: int
    staged_rows: int


def stage_dates(
    warehouse: Warehouse, landing: LandingZone, dates: Sequence[date]
) -> StagingReport:
    """Stage all files for the given dates, overwriting only those date partitions."""
    staging = warehouse.table("staged_events")
    read_metrics = Observation()
    lines = landing.read_lines(landing.hours(dates)).observe(
        read_metrics, F.count_if(has_content()).alias("lines")
    )
    write_result = staging.replace_partitions(flatten(parse_lines(lines)), dates)
    report = StagingReport(read_metrics.get["lines"], write_result.row_count)
    logger.info(
        "Staged %d of %d raw rows for %d dates",
        report.staged_rows,
        report.raw_rows,
        len(dates),
    )
    return report


def stage_hours(
    warehouse: Warehouse, lines: DataFrame, hours: Sequence[datetime]
) -> None:
    """Stage the lines for the given hours idempotently, replacing any rows from previous attempts.

    This is normally append-only. A date partition is rewritten only if it already has rows from one of the files.
    """
    if not hours:
        return
    staging = warehouse.table("staged_events")
    new_rows = flatten(parse_lines(lines))
    existing_rows = read_date_partitions(
        staging, {hour.date() for hour in hours}
    ).withColumn("file_name", file_name_column("file_hour"))
    is_stale = all_not_null("file_name") & is_file_in_hours(hours)
    stale_dates = distinct_dates(existing_rows.filter(is_stale), "file_date")
    retained_rows = existing_rows.filter(
        F.col("file_date").isin(stale_dates) & ~is_stale
    ).drop("file_name")
    staging.replace_partitions(new_rows.unionByName(retained_rows), stale_dates)


def read_date_partitions(staging: Table, dates: Iterable[date]) -> DataFrame:
    """Read the given date partitions, pruning all others."""
    return staging.read().filter(F.col("file_date").isin(list(dates)))


def write_rejected_lines(warehouse: Warehouse, lines: DataFrame) -> dict[str, int]:
    """Write the lines that cannot be staged, overwriting the input dates' earlier rejects. Return counts by reason.

    ``lines`` must contain every line for each date it covers.
    """
    dates = distinct_dates(lines, file_date())
    write_result = warehouse.table("rejected_lines").replace_partitions(
        get_rejected_lines(lines).hint("rebalance", "file_date"), dates
    )
    counts = dict(write_result.rows.groupBy("reason").count().collect())
    logger.info("Rejected lines by reason: %s", counts)
    return counts
