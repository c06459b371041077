"""The quarantine gate. Event-time hours that appear corrupt are logged and excluded from the fact table.

Rows with a null timestamp form one null hour, which can be logged but is never excluded. All hourly tables
here are bounded by the calendar (8,760 rows a year) regardless of event volume, so they are safe to broadcast.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import all_not_null, total
from starloom.functions.times import epoch_hours, truncate_to_hour, instant
from starloom.operators.duplicates import deduplicate
from starloom.session import run_in_parallel
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Quarantine reasons. Each gate is named after the reason it logs.
DUPLICATE_EVENT_ID = "duplicate_event_id"
NULL_KEY = "null_key"
GATES = (DUPLICATE_EVENT_ID, NULL_KEY)

# Sentinel join key for the null hour. No timestamp is this many hours after the Unix epoch.
_NULL_HOUR_NUMBER = 1 << 40


@dataclass(frozen=True)
class QuarantineReport:
    """Hour counts by outcome. A failing null hour counts as quarantined, but not towards the total."""

    total: int
    passed: int
    quarantined: int
    newly_logged: int


def event_hour() -> Column:
    """Return ``created_at`` truncated to the hour, aliased as ``partition_hour``."""
    return truncate_to_hour("created_at").alias("partition_hour")


def filter_hours(df: DataFrame, time_col: str, hours: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows whose ``time_col`` falls in a ``partition_hour`` (null-safe)."""

    def hour_key(column: str) -> Column:
        return F.coalesce(epoch_hours(column), F.lit(_NULL_HOUR_NUMBER))

    hour_lookup = F.broadcast(
        hours.select(hour_key("partition_hour").alias("listed_hour")).distinct()
    )
    return df.join(hour_lookup, hour_key(time_col) == F.col("listed_hour"), how)


def exclude_quarantined_hours(
    staged: DataFrame, quarantine_log: DataFrame
) -> DataFrame:
    """Drop staged rows in quarantined hours, leaving those eligible for the fact table."""
    return filter_hours(
        staged,
        "created_at",
        quarantine_log.filter(all_not_null("partition_hour")),
        "left_anti",
    )


def compute_hourly_quality_metrics(staged: DataFrame) -> DataFrame:
    """Compute ``staged_rows``, ``null_key_rows``, ``distinct_ids`` and ``repeated_ids`` for each hour."""
    counts_per_id = staged.groupBy(event_hour(), "event_id").agg(
        F.count("*").alias("copies"),
        F.count_if(~all_not_null("actor_id", "repo_id", "created_at")).alias(
            "null_key_rows"
        ),
    )
    return counts_per_id.groupBy("partition_hour").agg(
        total("copies").alias("staged_rows"),
        total("null_key_rows").alias("null_key_rows"),
        F.count("*").alias("distinct_ids"),
        F.count_if(F.col("copies") > 1).alias("repeated_ids"),
    )


def build_hour_count_aggregates(
    violation_col: str = "repeated_ids",
) -> dict[str, Column]:
    """Build aggregates over :func:`compute_hourly_quality_metrics` that count total, passed and quarantined hours."""
    total_hours = F.count("partition_hour")
    failed_hours = F.count_if(F.col(violation_col) > 0)
    return {
        "total": total_hours,
        "passed": total_hours - failed_hours,
        "quarantined": failed_hours,
    }


def deduplicate_events(staged: DataFrame, per_hour: bool = False) -> DataFrame:
    """Keep the earliest row for each event id, globally or per hour, breaking ties by earliest ``file_date``."""
    priority_cols = ["created_at", "file_date"]
    sort_order = [
        F.asc_nulls_last(name)
        for name in (*priority_cols, *staged.drop("event_id", *priority_cols).columns)
    ]
    return deduplicate(
        staged,
        "event_id",
        sort_order,
        within=[truncate_to_hour("created_at")] if per_hour else [],
    )


def read_released_hours(warehouse: Warehouse) -> DataFrame | None:
    """Return the hours accepted despite duplicates, by a release or by the ``NULL_KEY`` gate, if there are any."""
    backfill_table, deduplicated_hours_table = warehouse.tables(
        "backfilled_events", "deduplicated_hours"
    )
    if not (backfill_table.live_paths() or deduplicated_hours_table.live_paths()):
        return None
    return materialize(
        backfill_table.read()
        .select(event_hour())
        .union(deduplicated_hours_table.read())
        .distinct()
    )


def deduplicate_released_hours(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Deduplicate events within released hours only, producing the input for the default gate and the fact table."""
    released_hours = read_released_hours(warehouse)
    if released_hours is None:
        return staged
    other_rows, released_rows = (
        filter_hours(staged, "created_at", released_hours, how)
        for how in ("left_anti", "left_semi")
    )
    return other_rows.unionByName(deduplicate_events(released_rows, per_hour=True))


def log_quarantined_hours(
    warehouse: Warehouse,
    metrics: DataFrame,
    violation_col: str,
    reason: str,
    run_time: datetime,
) -> int:
    """Log each hour where ``violation_col`` is positive, unless already logged. Returns the number of hours added."""
    log_table = warehouse.table("quarantine_log")
    new_hours = filter_hours(
        metrics.filter(F.col(violation_col) > 0),
        "partition_hour",
        log_table.read(),
        "left_anti",
    )
    log_cols = {
        "reason": F.lit(reason),
        "detail_count": F.col(violation_col),
        "quarantined_at": instant(run_time),
    }
    return log_table.append(
        new_hours.withColumns(log_cols).select(schemas.QUARANTINE_LOG.names)
    ).row_count


@scratch_scope()
def quarantine_duplicates(
    warehouse: Warehouse, staged: DataFrame, run_time: datetime
) -> QuarantineReport:
    """Run the default gate, which quarantines every hour with a duplicate event id. Existing log entries are kept."""
    metrics = compute_hourly_quality_metrics(staged).select(
        "partition_hour", "repeated_ids"
    )
    metrics, totals = materialize_with_metrics(metrics, **build_hour_count_aggregates())
    newly_logged = log_quarantined_hours(
        warehouse, metrics, "repeated_ids", DUPLICATE_EVENT_ID, run_time
    )
    report = QuarantineReport(**totals, newly_logged=newly_logged)
    logger.info("%s", report)
    return report


def get_active_gate(warehouse: Warehouse) -> str:
    """Return the gate used to build the current fact table, or the default gate before the first build."""
    return warehouse.table("fact_events").properties.get("gate", DUPLICATE_EVENT_ID)


@scratch_scope()
def run_gate(
    warehouse: Warehouse, staged: DataFrame, run_time: datetime, gate: str | None = None
) -> QuarantineReport:
    """Determine which hours can be loaded into the fact table, using one of ``GATES`` (the active gate if omitted).

    The more selective ``NULL_KEY`` gate quarantines only hours with a null key. It records other hours with
    duplicates in ``deduplicated_hours``, after which they are treated as released.
    """
    gate = gate or get_active_gate(warehouse)
    if gate not in GATES:
        raise ValueError(f"There is no gate {gate!r}; choose one of {GATES}")
    if gate == DUPLICATE_EVENT_ID:
        return quarantine_duplicates(
            warehouse, deduplicate_released_hours(warehouse, staged), run_time
        )
    metrics, totals = materialize_with_metrics(
        compute_hourly_quality_metrics(staged),
        **build_hour_count_aggregates("null_key_rows"),
    )
    deduplicated_hours_table = warehouse.table("deduplicated_hours")
    redelivered_hours = metrics.filter("repeated_ids > 0 AND null_key_rows = 0").select(
        "partition_hour"
    )
    deduplicated_hours_table.append(
        filter_hours(
            redelivered_hours,
            "partition_hour",
            deduplicated_hours_table.read(),
            "left_anti",
        )
    )
    report = QuarantineReport(
        **totals,
        newly_logged=log_quarantined_hours(
            warehouse, metrics, "null_key_rows", NULL_KEY, run_time
        ),
    )
    logger.info("%s", report)
    return report


def quarantine_null_keys(
    warehouse: Warehouse, staged: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply the ``NULL_KEY`` gate: quarantine only hours with null keys, and deduplicate the others.

    Overwrites ``accepted_events`` and ``quarantined_events``. Returns each hour's decision and retained row count,
    along with the count that the default gate would retain.
    """
    staged = staged.select(schemas.STAGED_EVENTS.names)
    metrics = materialize(compute_hourly_quality_metrics(staged))
    has_null_keys = F.col("null_key_rows") > 0
    has_duplicates = F.col("repeated_ids") > 0
    corrupt_hours = metrics.filter(has_null_keys)
    accepted_rows, quarantined_rows = (
        filter_hours(staged, "created_at", corrupt_hours, how)
        for how in ("left_anti", "left_semi")
    )
    with scratch_scope():
        run_in_parallel(
            warehouse.spark,
            [
                lambda: warehouse.table("accepted_events").replace(
                    deduplicate_events(accepted_rows, per_hour=True)
                ),
                lambda: warehouse.table("quarantined_events").replace(quarantined_rows),
            ],
        )
    log_quarantined_hours(warehouse, metrics, "null_key_rows", NULL_KEY, run_time)
    return metrics.select(
        "partition_hour",
        "staged_rows",
        "null_key_rows",
        "repeated_ids",
        F.when(has_null_keys, "quarantine")
        .when(has_duplicates, "deduplicate")
        .otherwise("pass")
        .alias("decision"),
        F.when(has_null_keys, 0).otherwise(F.col("distinct_ids")).alias("kept_rows"),
        F.when(has_duplicates & all_not_null("partition_hour"), 0)
        .otherwise(F.col("staged_rows"))
        .alias("kept_by_old_rule"),
    )


def release_hours(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Recheck quarantined hours and release those whose only issue is redelivery. Returns each hour's decision.

    Events are written to ``backfilled_events`` before their hour is removed from the log, so an interrupted run
    loses no data and the next run completes the release. Later builds and checks deduplicate the released hours.
    """
    log_table = warehouse.table("quarantine_log")
    backfill_table = warehouse.table("backfilled_events")
    staged = staged.select(schemas.STAGED_EVENTS.names)
    quarantined_hours = (
        log_table.read()
        .filter(all_not_null("partition_hour"))
        .select("partition_hour")
        .distinct()
    )
    quarantined_rows = filter_hours(
        staged, "created_at", quarantined_hours, "left_semi"
    )
    metrics = quarantined_hours.join(
        compute_hourly_quality_metrics(quarantined_rows), "partition_hour", "left"
    )
    decision = (
        F.when(F.col("staged_rows") == 0, "no_data")
        .when(F.col("null_key_rows") > 0, "held")
        .otherwise("released")
    )
    decisions = materialize(
        metrics.fillna(0).select(
            "partition_hour", "staged_rows", "null_key_rows", decision.alias("decision")
        )
    )

    released_hours = decisions.filter(F.col("decision") == "released")
    with scratch_scope():
        events = deduplicate_events(
            filter_hours(staged, "created_at", released_hours, "left_semi"),
            per_hour=True,
        )
        backfilled_keys = backfill_table.read().select(event_hour(), "event_id")
        missing_events = (
            events.select("*", event_hour())
            .join(backfilled_keys, backfilled_keys.columns, "left_anti")
            .drop("partition_hour")
        )
        backfill_table.append(missing_events.hint("rebalance", "file_date"))
    log_table.replace(
        filter_hours(log_table.read(), "partition_hour", released_hours, "left_anti")
    )
    return decisions
