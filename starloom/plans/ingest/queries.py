"""Entry points that run the ingest jobs and reports against a snapshot."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import all_not_null
from starloom.functions.times import to_date
from starloom.operators.joins import lookup_join
from starloom.plans.ingest import load_log, loading, merging, profiling, staging
from starloom.sources.landing import count_lines_per_hour
from starloom.sources.snapshot import (
    restore_landing_zone,
    read_table,
    read_tables,
    create_sandbox,
)

LOAD_TIME = datetime(2025, 1, 15, 6)


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all landed files and return the stored count and rank of each event type per file date."""
    warehouse = create_sandbox(spark, data_dir)
    landing = restore_landing_zone(spark, data_dir)
    profiling.profile_dates(warehouse, landing, landing.dates())
    return warehouse.read("type_profile")


def line_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-blank lines in each hourly file."""
    return count_lines_per_hour(read_table(spark, data_dir, "raw_lines"))


def load_hours_incremental(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 1, 14),
    run_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Verify the files and count the lines of all pending hours in a date range, then return the load log."""
    warehouse = create_sandbox(spark, data_dir, "load_log")
    loading.load_dates(
        warehouse,
        restore_landing_zone(spark, data_dir),
        start,
        end,
        run_time,
        stage=False,
    )
    return warehouse.read("load_log")


def stage_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and stage all landed files, then return the staging table."""
    warehouse = create_sandbox(spark, data_dir)
    landing = restore_landing_zone(spark, data_dir)
    staging.stage_dates(warehouse, landing, landing.dates())
    return warehouse.read("staged_events").select(schemas.STAGED_EVENTS.names)


def clear_load_log_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Clear a date range from the load log and return the remaining entries."""
    warehouse = create_sandbox(spark, data_dir, "load_log")
    load_log.clear_dates(warehouse, start, end)
    return warehouse.read("load_log")


def reload_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 8),
    end: date = date(2025, 1, 14),
    run_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Force a reload of a date range and return the staging table and load log counts per file date."""
    warehouse = create_sandbox(spark, data_dir, "staged_events", "load_log")
    loading.reload_dates(
        warehouse, restore_landing_zone(spark, data_dir), start, end, run_time
    )
    staged_counts = (
        warehouse.read("staged_events")
        .groupBy("file_date")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count("payload_json").alias("rows_with_payload"),
        )
    )
    successful_loads = warehouse.read("load_log").filter(load_log.is_successful_load())
    logged_counts = successful_loads.groupBy(
        to_date("partition_hour").alias("file_date")
    ).agg(F.count("*").alias("success_hours"), F.sum("row_count").alias("logged_lines"))
    return staged_counts.join(logged_counts, "file_date", "left").fillna(0)


def pending_hours(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 11, 4),
    end: date = date(2025, 1, 14),
) -> DataFrame:
    """Return the hours in a date range that still need loading, with line counts for any landed files."""
    return load_log.find_pending_hours(
        *read_tables(spark, data_dir, "load_log", "raw_lines"), start, end
    )


def files_changed_since_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours that need a reload because their file's line count changed after loading."""
    return load_log.find_changed_hours(
        *read_tables(spark, data_dir, "load_log", "raw_lines")
    )


def sample_event_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw line of each event type, for comparing payload schemas."""
    return profiling.get_first_line_per_type(read_table(spark, data_dir, "raw_lines"))


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lines that staging rejects, each with its rejection reason."""
    warehouse = create_sandbox(spark, data_dir)
    staging.write_rejected_lines(warehouse, read_table(spark, data_dir, "raw_lines"))
    return warehouse.read("rejected_lines").drop("file_date")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event type's payload fields with their JSON types and first/last seen dates."""
    return profiling.profile_payload_fields(
        read_table(spark, data_dir, "staged_events")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and file hour for each hourly file."""
    return profiling.count_late_arrivals(read_table(spark, data_dir, "raw_lines"))


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, distinct count and max string length of each flattened column per file date."""
    staged = read_table(spark, data_dir, "staged_events")
    return profiling.profile_columns(
        staged, "file_date", staged.drop("payload_json", "file_date").columns
    )


def merge_raw_into_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw lines into the staging table by event id and return each staged row with its ``merge_action``."""
    warehouse = create_sandbox(spark, data_dir, "staged_events")
    merge_actions = merging.merge_lines(
        warehouse, read_table(spark, data_dir, "raw_lines")
    )
    output_columns = (
        "event_id",
        "event_type",
        "actor_id",
        "repo_id",
        "created_at",
        "file_date",
    )
    staged = warehouse.read("staged_events").select(
        *output_columns, all_not_null("payload_json").alias("has_payload")
    )
    return lookup_join(staged, merge_actions, "event_id").fillna(
        {"merge_action": "unchanged"}
    )
