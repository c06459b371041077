"""Run a full build of the star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from starloom.plans.model import dimensions
from starloom.plans.model.facts import repartition_by_date, fact_events
from starloom.plans.model.keys import build_repo_key_lookup
from starloom.plans.quality.quarantine import (
    QuarantineReport,
    get_active_gate,
    exclude_quarantined_hours,
    run_gate,
    deduplicate_released_hours,
)
from starloom.session import run_in_parallel
from starloom.sources.scratch import scratch_scope
from starloom.sources.table import publish_atomically
from starloom.sources.warehouse import STAR_SCHEMA, Warehouse

logger = logging.getLogger(__name__)

# Up to this many dates, writing one file per task and date is cheaper than an extra shuffle to repartition by date.
MAX_DATES_PER_TASK = 8


@dataclass(frozen=True)
class ModelReport:
    """The outcome of a build: the quarantine gate's counts, the fact rows written and the tables now present."""

    hours: QuarantineReport
    fact_rows: int
    tables: list[str]


@scratch_scope()
def build_model(
    warehouse: Warehouse,
    staged: DataFrame,
    start: date,
    end: date,
    run_time: datetime,
    gate: str | None = None,
) -> ModelReport:
    """Rebuild the dimension and fact tables. The date dimension covers ``start`` through ``end``.

    Dimensions are built from all staged rows. The quarantine log is updated first, and its hours are excluded from
    the fact table. A full build reassigns surrogate keys, so all four tables are published atomically, together with
    the ``gate`` setting that later updates, checks and builds use.
    """
    spark, gate = warehouse.spark, gate or get_active_gate(warehouse)
    dim_date, dim_actor, dim_repo, fact_table = warehouse.tables(*STAR_SCHEMA)
    date_build, actor_build, repo_build, quarantine_report = run_in_parallel(
        spark,
        [
            lambda: dim_date.build(dimensions.dim_date(spark, start, end)),
            lambda: dim_actor.build(dimensions.dim_actor(staged)),
            lambda: dim_repo.build(dimensions.dim_repo(staged)),
            lambda: run_gate(warehouse, staged, run_time, gate),
        ],
    )
    clean_events = exclude_quarantined_hours(
        deduplicate_released_hours(warehouse, staged), warehouse.read("quarantine_log")
    )
    facts = fact_events(
        clean_events,
        actor_build.rows,
        build_repo_key_lookup(repo_build.rows, may_overlap=False),
        date_build.rows,
    )
    fact_build = fact_table.build(
        facts
        if date_build.row_count <= MAX_DATES_PER_TASK
        else repartition_by_date(facts)
    )
    dim_builds = {dim_date: date_build, dim_actor: actor_build, dim_repo: repo_build}
    versions = {table: table.version_with(build) for table, build in dim_builds.items()}
    publish_atomically(
        versions | {fact_table: fact_table.version_with(fact_build, gate=gate)}
    )
    report = ModelReport(
        quarantine_report, fact_build.row_count, warehouse.table_names()
    )
    logger.info("%s", report)
    return report
