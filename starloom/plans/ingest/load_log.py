"""The load log, which tracks incremental load state with one row per attempted hour."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.times import instant
from starloom.operators.calendar import hours_of_dates
from starloom.session import create_local_dataframe
from starloom.sources.landing import file_name_column, count_lines_per_hour
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"


def is_successful_load() -> Column:
    """Return a predicate matching log rows that record a successful load."""
    return F.col("status").eqNullSafe(SUCCESS)


def get_unloaded_hours(log: DataFrame, hours: Sequence[datetime]) -> list[datetime]:
    """Return the given hours that have not been loaded successfully, in ascending order."""
    if not hours:
        return []
    in_range = F.col("partition_hour").between(instant(min(hours)), instant(max(hours)))
    loaded_rows = (
        log.filter(is_successful_load() & in_range).select("partition_hour").collect()
    )
    return sorted(set(hours) - {row.partition_hour for row in loaded_rows})


def get_logged_date_range(warehouse: Warehouse) -> tuple[date, date]:
    """Return the earliest and latest partition dates in the load log, including failed attempts."""
    min_hour, max_hour = (
        warehouse.read("load_log")
        .agg(F.min("partition_hour"), F.max("partition_hour"))
        .first()
    )
    if min_hour is None:
        raise ValueError(f"Nothing has been loaded into {warehouse.root}")
    return min_hour.date(), max_hour.date()


def upsert_load_attempts(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Upsert load attempts into the log by hour. A failed attempt keeps the previous ``row_count``, if any."""
    previous_counts = log.select(
        "partition_hour", F.col("row_count").alias("earlier_count")
    )
    row_count = F.when(is_successful_load(), F.col("row_count")).otherwise(
        F.coalesce("earlier_count", "row_count")
    )
    updated = (
        attempts.join(previous_counts, "partition_hour", "left")
        .withColumn("row_count", row_count)
        .select(log.columns)
    )
    return log.join(attempts, "partition_hour", "left_anti").unionByName(updated)


def record_load_attempts(
    warehouse: Warehouse,
    hours: Sequence[datetime],
    line_counts: Mapping[datetime, int],
    run_time: datetime,
) -> None:
    """Record the hours present in ``line_counts`` as successful and the rest as failed."""
    rows = [
        (
            hour,
            run_time,
            line_counts.get(hour, 0),
            SUCCESS if hour in line_counts else FAILED,
        )
        for hour in hours
    ]
    log_table = warehouse.table("load_log")
    log_table.replace(
        upsert_load_attempts(
            log_table.read(),
            create_local_dataframe(warehouse.spark, rows, schemas.LOAD_LOG),
        ).coalesce(1)
    )


def clear_dates(warehouse: Warehouse, start: date, end: date) -> int:
    """Delete log entries for ``start`` through ``end`` so the next load reprocesses them. Return the number deleted."""
    log_table = warehouse.table("load_log")
    hour = F.col("partition_hour")
    in_range = (hour >= instant(start)) & (hour < instant(end + timedelta(days=1)))
    cleared_count = log_table.read().filter(in_range).count()
    if cleared_count:
        log_table.replace(log_table.read().filter(~in_range | hour.isNull()))
    logger.info(
        "Cleared %d hours of %s through %s from the load log", cleared_count, start, end
    )
    return cleared_count


def find_pending_hours(
    log: DataFrame, lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the hours in a date range that still need loading, each with its count of non-blank landed lines."""
    hours = hours_of_dates(log.sparkSession, start, end, "partition_hour")
    pending = hours.join(log, "partition_hour", "left").filter(~is_successful_load())
    landed_counts = count_lines_per_hour(lines).withColumnRenamed(
        "row_count", "landed_lines"
    )
    return pending.join(landed_counts, "partition_hour", "left").select(
        "partition_hour",
        F.when(F.col("loaded_at").isNull(), "never_tried")
        .otherwise(FAILED)
        .alias("reason"),
        F.col("loaded_at").alias("last_tried_at"),
        file_name_column("partition_hour").alias("file_name"),
        "landed_lines",
    )


def find_changed_hours(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Return loaded hours whose file's line count has changed. Loads skip them until they are cleared from the log."""
    landed_counts = count_lines_per_hour(lines).withColumnRenamed(
        "row_count", "landed_lines"
    )
    logged_counts = log.filter(is_successful_load()).select(
        "partition_hour", "loaded_at", F.col("row_count").alias("logged_lines")
    )
    return logged_counts.join(landed_counts, "partition_hour").filter(
        F.col("logged_lines") != F.col("landed_lines")
    )
