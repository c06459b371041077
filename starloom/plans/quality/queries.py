"""Data quality jobs and reports that run against a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import check_status
from starloom.operators.duplicates import uniqueness_stats
from starloom.plans.model.dimensions import dim_date
from starloom.plans.quality import checks, diagnostics, quarantine, reconciliation
from starloom.session import create_local_dataframe
from starloom.sources.snapshot import read_table, read_tables, create_sandbox

GATE_TIME = datetime(2025, 1, 9, 6)

# Key columns checked for uniqueness, and timestamp columns checked for freshness.
UNIQUE_KEYS = (
    ("prior_dim_actor", "actor_key"),
    ("prior_dim_actor", "actor_id"),
    ("prior_dim_repo", "repo_key"),
    ("prior_fact_events", "event_id"),
    ("staged_events", "event_id"),
    ("load_log", "partition_hour"),
)
TIME_COLUMNS = (
    ("load_log", "partition_hour"),
    ("prior_fact_events", "event_timestamp"),
)


def run_quality_checks(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 1, 7),
    run_time: datetime = datetime(2025, 1, 10, 19),
) -> DataFrame:
    """Validate the existing dimensions against the staged events. Returns one row per check.

    The ``quarantine`` row has no status. It reports the total, passed and quarantined hour counts.
    """
    warehouse = create_sandbox(
        spark,
        data_dir,
        "quarantine_log",
        "load_log",
        "prior_dim_actor",
        "prior_dim_repo",
    )
    warehouse.table("dim_date").replace(dim_date(spark, start, end))
    staged = read_table(spark, data_dir, "staged_events")
    hour_counts = checks.run_checks(
        warehouse, staged, run_time, reconcile=checks.by_joined_dimensions
    ).hours
    gate_result = checks.CheckResult(
        "quarantine", hour_counts.total, hour_counts.passed, hour_counts.quarantined
    )
    check_results = warehouse.read("reconciliation_log").drop("run_ts")
    return create_local_dataframe(
        spark, [gate_result], schemas.CHECK_RESULTS
    ).unionByName(check_results)


def check_chosen_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 1, 10, 19)
) -> DataFrame:
    """Run and log custom checks on snapshot tables and on a fact table that was never written."""
    warehouse = create_sandbox(spark, data_dir, "quarantine_log", "load_log")
    table_names = ("orders", "lineitem", "prior_fact_events", "staged_events", "events")
    orders_path, lineitem_path, prior_fact_path, staged_path, events_path = (
        f"{data_dir}/{name}.parquet" for name in table_names
    )
    custom_checks = [
        checks.ReconciliationCheck("orders_to_lineitem", orders_path, lineitem_path),
        checks.ReconciliationCheck(
            "fact_outside_quarantine",
            prior_fact_path,
            prior_fact_path,
            time="event_timestamp",
        ),
        checks.ReconciliationCheck(
            "staging_to_fact", staged_path, "fact_events", time="created_at"
        ),
        checks.UniquenessCheck("uniqueness_events_event_id", events_path, "event_id"),
        checks.FreshnessCheck(
            "freshness_load_log", "load_log", "partition_hour", max_lag_hours=24
        ),
        checks.FreshnessCheck(
            "freshness_fact", prior_fact_path, "event_timestamp", max_lag_hours=240
        ),
    ]
    checks.run_custom_checks(warehouse, custom_checks, run_time)
    return warehouse.read("reconciliation_log").drop("run_ts")


def quarantine_duplicate_hours(
    spark: SparkSession, data_dir: str, run_time: datetime = GATE_TIME
) -> DataFrame:
    """Quarantine hours that contain duplicate event ids. Returns the quarantine log."""
    warehouse = create_sandbox(spark, data_dir, "quarantine_log")
    quarantine.quarantine_duplicates(
        warehouse, read_table(spark, data_dir, "staged_events"), run_time
    )
    return warehouse.read("quarantine_log")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged hours and how many the default gate would pass and quarantine."""
    metrics = quarantine.compute_hourly_quality_metrics(
        read_table(spark, data_dir, "staged_events")
    )
    return metrics.agg(
        *(
            count.alias(name)
            for name, count in quarantine.build_hour_count_aggregates().items()
        )
    )


def quarantine_null_key_hours(
    spark: SparkSession, data_dir: str, run_time: datetime = GATE_TIME
) -> DataFrame:
    """Quarantine only hours with null keys and deduplicate the rest. Returns the decision for each hour."""
    staged = read_table(spark, data_dir, "staged_events")
    return quarantine.quarantine_null_keys(
        create_sandbox(spark, data_dir), staged, run_time
    )


def release_quarantined_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release and backfill quarantined hours that are not corrupt. Returns each hour's decision and resulting state."""
    warehouse = create_sandbox(spark, data_dir, "quarantine_log")
    decisions = quarantine.release_hours(
        warehouse, read_table(spark, data_dir, "staged_events")
    )
    backfill_counts = (
        warehouse.read("backfilled_events").groupBy(quarantine.event_hour()).count()
    )
    decisions = decisions.join(backfill_counts, "partition_hour", "left").fillna(0)
    summary = reconciliation.mark_quarantined(
        decisions, warehouse.read("quarantine_log")
    )
    return summary.withColumnsRenamed(
        {"count": "backfilled_events", "quarantined": "still_logged"}
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged events, keeping one full row per event id."""
    return quarantine.deduplicate_events(read_table(spark, data_dir, "staged_events"))


def reconcile_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly row counts to show where the existing dimensions would cause join fan-out."""
    table_names = (
        "staged_events",
        "quarantine_log",
        "prior_dim_actor",
        "prior_dim_repo",
    )
    return reconciliation.reconcile_hours(*read_tables(spark, data_dir, *table_names))


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the warehouse's surrogate and natural keys for duplicates."""
    results = (
        _with_labels(
            uniqueness_stats(read_table(spark, data_dir, table), key),
            table_name=table,
            key_column=key,
        )
        for table, key in UNIQUE_KEYS
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "status", check_status(F.col("duplicate_keys") == 0)
    )


def check_version_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlaps, gaps, undated versions and current versions per repository."""
    return checks.validate_version_timelines(
        read_table(spark, data_dir, "prior_dim_repo")
    )


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (
        datetime(2025, 1, 10, 19, 59, 59),
        datetime(2025, 1, 10, 20),
    ),
) -> DataFrame:
    """Report how far the load log and the fact table lag behind each timestamp in ``moments``."""
    results = (
        _with_labels(
            checks.freshness(read_table(spark, data_dir, table), time_col, moments),
            table_name=table,
        )
        for table, time_col in TIME_COLUMNS
    )
    return reduce(DataFrame.unionByName, results)


def fact_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with null or orphaned foreign keys per day."""
    return checks.check_referential_integrity(
        *read_tables(
            spark, data_dir, "prior_fact_events", "prior_dim_actor", "prior_dim_repo"
        )
    )


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each check started failing, for how many runs, and when it recovered."""
    return diagnostics.find_failure_streaks(
        read_table(spark, data_dir, "reconciliation_log")
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate event id to distinguish harmless redeliveries from conflicts."""
    return diagnostics.classify_duplicate_events(
        read_table(spark, data_dir, "staged_events")
    )


def diagnose_duplicate_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated actors in the actor dimension."""
    return diagnostics.find_duplicate_actors(
        read_table(spark, data_dir, "prior_dim_actor")
    )


def diagnose_repo_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of overlapping repository versions."""
    return diagnostics.find_overlapping_repo_versions(
        read_table(spark, data_dir, "prior_dim_repo")
    )


def _with_labels(results: DataFrame, **labels: str) -> DataFrame:
    return results.select(
        *(F.lit(label).alias(name) for name, label in labels.items()), "*"
    )
