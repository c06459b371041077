"""Dimensional modelling jobs and reports that run against a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.calendar import days_spanned
from starloom.operators.duplicates import count_per_key
from starloom.operators.history import mark_current
from starloom.plans.model import dimensions, history, merges, orders, repairs
from starloom.plans.model.build import build_model
from starloom.plans.model.facts import repartition_by_date
from starloom.plans.model.restatement import REPO_KEYED_SERVING_TABLES, restate_history
from starloom.plans.serving.refresh import SERVING_TABLES
from starloom.session import run_in_parallel
from starloom.sources.snapshot import read_table, read_tables, create_sandbox

MONDAYS = tuple(datetime(2024, 11, 11) + timedelta(weeks=week) for week in range(8))


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 1, 7),
    run_time: datetime = datetime(2025, 1, 9, 6),
) -> DataFrame:
    """Build the dimensions, quarantine hours that fail quality checks, then build and return the fact table."""
    warehouse = create_sandbox(spark, data_dir, "quarantine_log")
    build_model(
        warehouse, read_table(spark, data_dir, "staged_events"), start, end, run_time
    )
    return warehouse.read("fact_events")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for every day in the load log's date range."""
    load_log = read_table(spark, data_dir, "load_log")
    return dimensions.add_calendar_attributes(
        days_spanned(load_log, "partition_hour", "full_date")
    )


def dim_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actor dimension from the staged events."""
    return dimensions.dim_actor(read_table(spark, data_dir, "staged_events"))


def dim_repo_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 repository dimension from the staged events."""
    return dimensions.dim_repo(read_table(spark, data_dir, "staged_events"))


def repo_snapshot_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = MONDAYS
) -> DataFrame:
    """Return every repository's name as of each timestamp in ``moments``."""
    return history.get_repo_versions_as_of(
        read_table(spark, data_dir, "prior_dim_repo"), moments
    )


def repo_rename_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository renames and ownership transfers found in the staged events."""
    return history.build_rename_log(read_table(spark, data_dir, "staged_events"))


def merge_dim_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged actors into the existing dimension and return it with each row's ``merge_action``."""
    warehouse = create_sandbox(spark, data_dir, "prior_dim_actor")
    return merges.merge_actors(warehouse, read_table(spark, data_dir, "staged_events"))


def merge_dim_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged names into the repository dimension and return it with each row's ``merge_action``."""
    warehouse = create_sandbox(spark, data_dir, "prior_dim_repo")
    return merges.merge_repos(warehouse, read_table(spark, data_dir, "staged_events"))


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged events missing from the fact table and return the appended rows."""
    warehouse = create_sandbox(
        spark,
        data_dir,
        "prior_fact_events",
        "prior_dim_actor",
        "prior_dim_repo",
        "quarantine_log",
    )
    return merges.append_facts(warehouse, read_table(spark, data_dir, "staged_events"))


def repair_repo_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overlaps, gaps and extra current rows, and return the stored dimension with changed rows flagged."""
    return repairs.repair_versions(create_sandbox(spark, data_dir, "prior_dim_repo"))


def repair_fact_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by join fan-out and return the fact table with each event's original row count."""
    return repairs.repair_fanout(
        create_sandbox(
            spark, data_dir, "prior_fact_events", "prior_dim_actor", "prior_dim_repo"
        )
    )


def restate_history_for_late_events(
    spark: SparkSession, data_dir: str, closed_until: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Restate the existing model and its serving tables for late-arriving events dated before ``closed_until``.

    Returns the restated repository dimension, with each version's ``restate_action`` and the number of facts
    that reference it afterwards in ``fact_rows``.
    """
    warehouse = create_sandbox(spark, data_dir, "prior_dim_repo")
    staged, facts = read_tables(spark, data_dir, "staged_events", "prior_fact_events")
    seed_tables = {
        name: SERVING_TABLES[name].compute(facts) for name in REPO_KEYED_SERVING_TABLES
    }
    seed_tables["fact_events"] = repartition_by_date(facts)
    run_in_parallel(
        spark,
        (
            partial(warehouse.table(name).replace, df)
            for name, df in seed_tables.items()
        ),
    )
    restated = restate_history(warehouse, staged, closed_until).dim_repo
    fact_counts = count_per_key(
        warehouse.read("fact_events"), "repo_key"
    ).withColumnRenamed("copies", "fact_rows")
    return restated.join(fact_counts, "repo_key", "left").fillna({"fact_rows": 0})


def customer_priority_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's order priority."""
    return mark_current(
        orders.build_priority_history(read_table(spark, data_dir, "orders"))
    )


def shipment_priority_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item with its customer's order priority as of the ship date."""
    return orders.get_priority_at_shipment(
        *read_tables(spark, data_dir, "orders", "lineitem")
    )


def order_ship_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from each order to its first shipment."""
    return orders.compute_hours_to_first_shipment(
        *read_tables(spark, data_dir, "orders", "lineitem")
    )
