"""Queries that compute and refresh the serving tables from a snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.end_to_end import run_warehouse, update_warehouse
from starloom.plans.model.build import build_model
from starloom.plans.serving import summaries
from starloom.plans.serving.refresh import refresh_serving
from starloom.plans.serving.totals import (
    compute_control_totals,
    get_live_serving_measures,
    get_model_measures,
)
from starloom.sources.snapshot import restore_landing_zone, read_table, create_sandbox
from starloom.sources.table import BuildRefusedError

logger = logging.getLogger(__name__)


def weekly_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active repository versions per week."""
    return summaries.weekly_active_repos(
        read_table(spark, data_dir, "prior_fact_events")
    )


def pr_merge_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours between each pull request's first open and first close events."""
    return summaries.pr_merge_latency(read_table(spark, data_dir, "prior_fact_events"))


def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types by descending event count."""
    return summaries.top_event_types(read_table(spark, data_dir, "prior_fact_events"))


def stars_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stars per day."""
    return summaries.stars_per_day(read_table(spark, data_dir, "prior_fact_events"))


def refresh_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four serving tables and return control totals for those that were published."""
    warehouse = create_sandbox(spark, data_dir)
    with _log_and_suppress_refused_build():
        refresh_serving(warehouse, read_table(spark, data_dir, "prior_fact_events"))
    return compute_control_totals(warehouse, get_live_serving_measures(warehouse))


def raw_to_serving(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 8),
    end: date = date(2025, 1, 14),
    run_time: datetime = datetime(2025, 1, 15, 6),
) -> DataFrame:
    """Build a new warehouse from landing files to serving tables and return control totals for every layer."""
    warehouse = create_sandbox(spark, data_dir)
    with _log_and_suppress_refused_build():
        run_warehouse(
            warehouse, restore_landing_zone(spark, data_dir), start, end, run_time
        )
    return compute_control_totals(
        warehouse, get_model_measures() | get_live_serving_measures(warehouse)
    )


def incremental_update(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 8),
    end: date = date(2025, 1, 14),
    run_time: datetime = datetime(2025, 1, 15, 6),
) -> DataFrame:
    """Build the warehouse from the staged week, incrementally load the landing files, and return control totals."""
    warehouse = create_sandbox(spark, data_dir, "quarantine_log", "staged_events")
    previous_week = start - timedelta(weeks=1), start - timedelta(days=1)
    build_model(warehouse, warehouse.read("staged_events"), *previous_week, run_time)
    with _log_and_suppress_refused_build():
        refresh_serving(warehouse, warehouse.read("fact_events"))
    with _log_and_suppress_refused_build():
        update_warehouse(
            warehouse, restore_landing_zone(spark, data_dir), start, end, run_time
        )
    measures = {
        name: get_model_measures()[name]
        for name in ("dim_actor", "dim_repo", "fact_events")
    }
    return compute_control_totals(
        warehouse, measures | get_live_serving_measures(warehouse)
    )


@contextmanager
def _log_and_suppress_refused_build() -> Iterator[None]:
    """Log and suppress ``BuildRefusedError`` so the control totals can show how far the refresh got."""
    try:
        yield
    except BuildRefusedError as error:
        logger.warning("%s", error)
