"""Data quality checks and the suite that runs them after every build."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import FAIL, PASS, all_not_null, total, check_status
from starloom.functions.times import to_date, hours_between, instant
from starloom.operators.duplicates import count_per_key, uniqueness_stats
from starloom.operators.intervals import count_overlaps_and_gaps
from starloom.operators.joins import lookup_join, prune_by_key_range
from starloom.plans.quality.quarantine import (
    QuarantineReport,
    filter_hours,
    exclude_quarantined_hours,
    run_gate,
    deduplicate_released_hours,
)
from starloom.plans.quality.reconciliation import count_joined_rows_per_hour
from starloom.session import run_in_parallel, create_local_dataframe
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import TABLE_LAYOUTS, STAR_SCHEMA, Warehouse

logger = logging.getLogger(__name__)

# A daily load may lag this many hours before it counts as stale.
MAX_LAG_HOURS = 26

TableReader = Callable[[str], DataFrame]
Reconciler = Callable[[TableReader, DataFrame], dict]


class CheckResult(NamedTuple):
    """One row of ``reconciliation_log``, without the run time."""

    check_name: str
    source_count: int | None = None
    target_count: int | None = None
    row_diff: int | None = None
    status: str | None = None


@dataclass(frozen=True)
class ReconciliationCheck:
    """Check that source and target row counts match. If ``time`` is set, exclude source rows in quarantined hours."""

    name: str
    source: str
    target: str
    time: str | None = None

    def __call__(self, read: TableReader, _: datetime) -> dict:
        source_df = read(self.source)
        if self.time:
            source_df = filter_hours(
                source_df,
                self.time,
                read("quarantine_log").filter(all_not_null("partition_hour")),
                "left_anti",
            )
        return _expect_equal_counts(source_df.count(), read(self.target).count())


@dataclass(frozen=True)
class UniquenessCheck:
    """Check that a column has no duplicate values. Repeated nulls count as duplicates."""

    name: str
    table: str
    column: str

    def __call__(self, read: TableReader, _: datetime) -> dict:
        return _expect_zero(
            uniqueness_stats(read(self.table), self.column).first().duplicate_keys
        )


@dataclass(frozen=True)
class FreshnessCheck:
    """Check that a column's latest timestamp is at most ``max_lag_hours`` behind the run time."""

    name: str
    table: str
    column: str
    max_lag_hours: int = MAX_LAG_HOURS

    def __call__(self, read: TableReader, run_time: datetime) -> dict:
        result = freshness(
            read(self.table), self.column, [run_time], self.max_lag_hours
        ).first()
        return {"row_diff": result.lag_hours, "status": result.status}


CHECK_TYPES = {
    "reconciliation": ReconciliationCheck,
    "uniqueness": UniquenessCheck,
    "freshness": FreshnessCheck,
}


@dataclass(frozen=True)
class QualityReport:
    """Results of all checks, plus the quarantine gate's counts if it ran. Quarantine counts never fail a run."""

    hours: QuarantineReport | None
    checks: list[CheckResult]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return all(check.status == PASS for check in self.checks)


def freshness(
    df: DataFrame,
    time: str,
    as_of_times: Sequence[datetime],
    max_lag_hours: int = MAX_LAG_HOURS,
) -> DataFrame:
    """Return the lag in hours from the latest ``time`` to each as-of time. A table with no timestamps fails."""
    latest_df = df.agg(F.max(time).alias("latest_loaded"))
    lag_hours = hours_between("latest_loaded", "as_of")
    return latest_df.withColumn(
        "as_of", F.explode(F.array(*map(instant, as_of_times)))
    ).select(
        "as_of",
        "latest_loaded",
        lag_hours.alias("lag_hours"),
        check_status(lag_hours <= max_lag_hours).alias("status"),
    )


def overlap_count(dim_repo: DataFrame) -> int:
    """Count row pairs that are different versions of the same repository and have overlapping validity intervals."""
    return (
        count_overlaps_and_gaps(_select_validity_intervals(dim_repo), "repo_id")
        .agg(total("overlap_pairs"))
        .first()[0]
    )


def validate_version_timelines(dim_repo: DataFrame) -> DataFrame:
    """Check that each repository's SCD2 history has one current row and no overlaps, gaps or null ``valid_from``."""
    versions_df = dim_repo.distinct()
    counts_df = versions_df.groupBy("repo_id").agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        F.count_if(F.isnull("valid_from")).alias("undated_versions"),
    )
    stats_df = counts_df.join(
        count_overlaps_and_gaps(_select_validity_intervals(versions_df), "repo_id"),
        "repo_id",
        "left",
    )
    violation_count = F.col("undated_versions") + F.col("overlap_pairs") + F.col("gaps")
    status = check_status((F.col("current_versions") == 1) & (violation_count == 0))
    return stats_df.fillna(0, ["overlap_pairs", "gaps"]).withColumn("status", status)


def check_referential_integrity(
    facts: DataFrame, dim_actor: DataFrame, dim_repo: DataFrame
) -> DataFrame:
    """Count fact rows with null or orphaned foreign keys for each day."""
    fk_columns = ["actor_key", "repo_key", "date_key"]
    fact_keys_df = facts.select(
        to_date("event_timestamp").alias("event_date"), *fk_columns
    )
    fact_keys_df = count_per_key(
        fact_keys_df.unpivot("event_date", fk_columns, "role", "key"),
        "event_date",
        "role",
        "key",
    )
    actor_keys_df = dim_actor.unpivot([], "actor_key", "role", "key")
    repo_keys_df = dim_repo.unpivot([], "repo_key", "role", "key")
    fact_keys_df = lookup_join(
        fact_keys_df,
        actor_keys_df.unionByName(repo_keys_df)
        .distinct()
        .withColumn("found", F.lit(True)),
        ["role", "key"],
    )
    conditions = {
        "null": F.isnull("key"),
        "orphan": all_not_null("key") & F.isnull("found"),
    }

    def count_violations(violation_type: str, fk_column: str) -> Column:
        return total(
            F.when(
                (F.col("role") == fk_column) & conditions[violation_type],
                F.col("copies"),
            )
        ).alias(f"{violation_type}_{fk_column}s")

    daily_df = fact_keys_df.groupBy("event_date").agg(
        total(F.when(F.col("role") == "date_key", F.col("copies"))).alias("fact_rows"),
        *(count_violations("null", fk_column) for fk_column in fk_columns),
        count_violations("orphan", "actor_key"),
        count_violations("orphan", "repo_key"),
    )
    return daily_df.withColumn(
        "status",
        check_status(F.col("orphan_actor_keys") + F.col("orphan_repo_keys") == 0),
    )


@scratch_scope()
def run_checks(
    warehouse: Warehouse,
    staged: DataFrame,
    run_time: datetime,
    hours: QuarantineReport | None = None,
    reconcile: Reconciler | None = None,
    max_lag_hours: int = MAX_LAG_HOURS,
) -> QualityReport:
    """Run all checks on the stored star schema and append their results to ``reconciliation_log``.

    The quarantine gate runs first, unless a build has just run it and passes its report as ``hours``. A check
    that fails or raises does not stop the others. Staging is reconciled with the fact table using ``reconcile``,
    which defaults to :func:`by_rows`.
    """
    hours = hours or run_gate(warehouse, staged, run_time)
    staged = deduplicate_released_hours(warehouse, staged)
    read = _make_table_reader(warehouse)
    dimension_keys = {
        "dim_repo": "repo_key",
        "dim_actor": "actor_key",
        "dim_date": "date_key",
    }
    uniqueness_checks = [
        UniquenessCheck(f"uniqueness_{table}_{key}", table, key)
        for table, key in dimension_keys.items()
    ]
    freshness_check = FreshnessCheck(
        "freshness_check", "load_log", "partition_hour", max_lag_hours
    )
    checks = {
        "staging_to_fact": partial(
            reconcile or by_rows,
            read,
            exclude_quarantined_hours(staged, read("quarantine_log")),
        ),
        **{check.name: partial(check, read, run_time) for check in uniqueness_checks},
        "scd2_overlap_check": lambda: _expect_zero(overlap_count(read("dim_repo"))),
        freshness_check.name: partial(freshness_check, read, run_time),
    }
    return _run_and_log(warehouse, checks.items(), run_time, hours)


def run_custom_checks(
    warehouse: Warehouse,
    checks: Sequence[ReconciliationCheck | UniquenessCheck | FreshnessCheck],
    run_time: datetime,
) -> QualityReport:
    """Run user-defined checks and append their results to ``reconciliation_log``. The quarantine log is not modified.

    Tables are referenced by warehouse table name or Parquet path. An unwritten warehouse table is read as empty.
    """
    read = _make_table_reader(warehouse)
    return _run_and_log(
        warehouse,
        [(check.name, partial(check, read, run_time)) for check in checks],
        run_time,
        None,
    )


def by_rows(read: TableReader, clean: DataFrame) -> dict:
    """Compare the clean staging row count with the fact table row count."""
    return _expect_equal_counts(clean.count(), read("fact_events").count())


def by_ids(read: TableReader, clean: DataFrame) -> dict:
    """Check that every distinct clean event ID is in the fact table. Intended for a deduplicated fact table."""
    fact_ids_df = (
        prune_by_key_range(read("fact_events"), clean, "event_id")
        .select("event_id")
        .distinct()
    )
    joined_df = (
        clean.select("event_id")
        .distinct()
        .join(fact_ids_df.withColumn("found", F.lit(True)), "event_id", "left")
    )
    return _expect_equal_counts(*joined_df.agg(F.count("*"), F.count("found")).first())


def by_joined_dimensions(read: TableReader, clean: DataFrame) -> dict:
    """Compare clean staging row counts before and after joining the dimensions, to validate them ahead of a build."""
    hourly_counts_df = count_joined_rows_per_hour(
        clean, read("dim_actor"), read("dim_repo")
    )
    return _expect_equal_counts(
        *hourly_counts_df.agg(total("staged_rows"), total("joined_rows")).first()
    )


def _make_table_reader(warehouse: Warehouse) -> TableReader:
    star_tables = {table.name: table for table in warehouse.tables(*STAR_SCHEMA)}

    def read(name: str) -> DataFrame:
        if name not in TABLE_LAYOUTS:
            return warehouse.spark.read.parquet(name)
        return (star_tables.get(name) or warehouse.table(name)).read()

    return read


def _run_and_log(
    warehouse: Warehouse,
    checks: Iterable[tuple[str, Callable]],
    run_time: datetime,
    hours: QuarantineReport | None,
) -> QualityReport:
    results = run_in_parallel(
        warehouse.spark, (partial(_run_check, *check) for check in checks)
    )
    log_df = create_local_dataframe(
        warehouse.spark,
        [(run_time, *result) for result in results],
        schemas.RECONCILIATION_LOG,
    )
    warehouse.table("reconciliation_log").append(log_df.coalesce(1))
    report = QualityReport(hours, results)
    for result in results:
        logger.info("%s", result)
    logger.info("Quality verdict: %s", PASS if report.passed else FAIL)
    return report


def _select_validity_intervals(dim_repo: DataFrame) -> DataFrame:
    return dim_repo.select("repo_id", "repo_key", "valid_from", "valid_to")


def _run_check(name: str, check: Callable[[], dict]) -> CheckResult:
    try:
        return CheckResult(name, **check())
    except Exception:
        logger.exception("Check %s could not run", name)
        return CheckResult(name, status=FAIL)


def _expect_zero(violation_count: int) -> dict:
    return {
        "row_diff": violation_count,
        "status": PASS if violation_count == 0 else FAIL,
    }


def _expect_equal_counts(source: int, target: int) -> dict:
    return {
        "source_count": source,
        "target_count": target,
        **_expect_zero(source - target),
    }
