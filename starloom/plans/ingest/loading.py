"""Incremental loading of pending hours. An hour is recorded in the load log only after its data is written."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.times import date_range, hour_range
from starloom.plans.ingest.load_log import (
    clear_dates,
    get_unloaded_hours,
    record_load_attempts,
)
from starloom.plans.ingest.parsing import flatten, parse_lines
from starloom.plans.ingest.staging import stage_hours
from starloom.sources.landing import LandingZone
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Long backfills are written and logged in batches of this many hours, so a crash loses at most one batch.
HOURS_PER_STEP = 90 * 24


@dataclass(frozen=True)
class LoadReport:
    """Counts of the requested hours by load outcome."""

    checked: int
    loaded: int
    skipped: int
    failed: int


def load_hours(
    warehouse: Warehouse,
    landing: LandingZone,
    hours: Sequence[datetime],
    run_time: datetime,
    stage: bool = True,
    hours_per_step: int = HOURS_PER_STEP,
) -> LoadReport:
    """Load the given hours, skipping those already logged as loaded without opening their files.

    A missing or unreadable file fails only its own hour, which the next load retries. If ``stage`` is false, the
    files are only verified, counted and logged.
    """
    pending_hours = get_unloaded_hours(warehouse.read("load_log"), hours)
    loaded_count = 0
    stage_batch = partial(stage_hours, warehouse)
    for offset in range(0, len(pending_hours), hours_per_step):
        batch = pending_hours[offset : offset + hours_per_step]
        line_counts = (
            landing.consume_lines(batch, stage_batch)
            if stage
            else landing.count_lines(batch)
        )
        record_load_attempts(warehouse, batch, line_counts, run_time)
        loaded_count += len(line_counts)
    report = LoadReport(
        len(hours),
        loaded_count,
        skipped=len(hours) - len(pending_hours),
        failed=len(pending_hours) - loaded_count,
    )
    logger.info("%s", report)
    return report


def load_dates(
    warehouse: Warehouse,
    landing: LandingZone,
    start: date,
    end: date,
    run_time: datetime,
    stage: bool = True,
) -> LoadReport:
    """Load every hour of ``start`` through ``end`` that is not loaded yet."""
    return load_hours(warehouse, landing, hour_range(start, end), run_time, stage)


def reload_dates(
    warehouse: Warehouse,
    landing: LandingZone,
    start: date,
    end: date,
    run_time: datetime,
) -> LoadReport:
    """Fully reload a date range. The overwrite is atomic: readers see the old rows until it commits."""

    def overwrite_partitions(lines: DataFrame, _: Sequence[datetime]) -> None:
        warehouse.table("staged_events").replace_partitions(
            flatten(parse_lines(lines)), date_range(start, end)
        )

    hours = hour_range(start, end)
    clear_dates(warehouse, start, end)
    line_counts = landing.consume_lines(hours, overwrite_partitions)
    record_load_attempts(warehouse, hours, line_counts, run_time)
    report = LoadReport(
        len(hours), len(line_counts), skipped=0, failed=len(hours) - len(line_counts)
    )
    logger.info("%s", report)
    return report
