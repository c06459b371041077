"""End-to-end pipelines from landed files to serving tables, as a full run or a daily incremental update."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.times import to_date, is_on_dates
from starloom.operators.calendar import distinct_dates
from starloom.plans.ingest.load_log import get_logged_date_range
from starloom.plans.ingest.loading import LoadReport, load_dates
from starloom.plans.model.build import ModelReport, build_model
from starloom.plans.model.update import update_model
from starloom.plans.quality.checks import QualityReport, run_checks
from starloom.plans.quality.quarantine import release_hours
from starloom.plans.serving.partial import refresh_pending_dates
from starloom.plans.serving.refresh import (
    SERVING_TABLES,
    RefreshResult,
    refresh_serving,
)
from starloom.sources.landing import LandingZone
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Per-layer results of a full run."""

    load: LoadReport
    model: ModelReport
    quality: QualityReport
    serving: dict[str, RefreshResult]


@dataclass(frozen=True)
class UpdateReport:
    """Per-layer results of an incremental update, with the event dates refreshed in the serving tables."""

    load: LoadReport
    model: ModelReport
    quality: QualityReport
    refreshed_dates: list[date | None]


def run_warehouse(
    warehouse: Warehouse,
    landing: LandingZone,
    start: date,
    end: date,
    run_time: datetime,
    gate: str | None = None,
) -> RunReport:
    """Load and stage a date range, rebuild the model from all staged events, run checks and refresh serving tables.

    Each layer reads the persisted output of the previous one, so a run can be retried after a failure at any point.
    Failed quality checks are logged and reported but do not block serving: a backfill, for example, is never fresh.
    """
    load_report = load_dates(warehouse, landing, start, end, run_time)
    staged = warehouse.read("staged_events")
    model_report = build_model(
        warehouse, staged, *get_logged_date_range(warehouse), run_time, gate
    )
    quality_report = run_checks(warehouse, staged, run_time, model_report.hours)
    return RunReport(
        load_report,
        model_report,
        quality_report,
        refresh_serving(warehouse, warehouse.read("fact_events")),
    )


def update_warehouse(
    warehouse: Warehouse,
    landing: LandingZone,
    start: date,
    end: date,
    run_time: datetime,
) -> UpdateReport:
    """Incrementally load new dates into the model, run quality checks and refresh the affected serving data.

    The result matches a full run except for surrogate key values. Each step derives its pending work from persisted
    tables, so an interrupted update can be resumed by rerunning it.
    """
    load_report = load_dates(warehouse, landing, start, end, run_time)
    in_load_range = F.col("file_date").between(start, end) & all_not_null("file_hour")
    model_report = update_model(
        warehouse, in_load_range, get_logged_date_range(warehouse), run_time
    )
    quality_report = run_checks(
        warehouse, warehouse.read("staged_events"), run_time, model_report.hours
    )
    refreshed_dates = refresh_pending_dates(warehouse)
    unbuilt_tables = [
        name for name in SERVING_TABLES if not warehouse.table(name).version
    ]
    refresh_serving(warehouse, warehouse.read("fact_events"), unbuilt_tables)
    return UpdateReport(load_report, model_report, quality_report, refreshed_dates)


def backfill_quarantined_hours(warehouse: Warehouse, run_time: datetime) -> ModelReport:
    """Release hours quarantined only for duplicate delivery, backfill the fact table and refresh serving tables."""
    release_hours(warehouse, warehouse.read("staged_events"))
    backfill_dates = distinct_dates(
        warehouse.read("backfilled_events"), to_date("created_at")
    )
    model_report = update_model(
        warehouse,
        is_on_dates("created_at", backfill_dates).eqNullSafe(True),
        [],
        run_time,
    )
    refresh_pending_dates(warehouse)
    return model_report
