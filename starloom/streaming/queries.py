"""Queries that replay a snapshot through a streaming job in several deliveries, restarting the job for each."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.plans.model.dimensions import dim_date
from starloom.sources.snapshot import read_table, create_sandbox
from starloom.streaming import ingest, model, quality, serving
from starloom.streaming.replay import replay_events, replay_files

logger = logging.getLogger(__name__)


def stream_stage_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage hourly files as they arrive and return the staging table."""
    warehouse = create_sandbox(spark, data_dir)
    replay_files(
        ingest.stage_files, warehouse, read_table(spark, data_dir, "raw_lines")
    )
    return warehouse.read("staged_events").select(schemas.STAGED_EVENTS.names)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by id, however late the duplicates arrive, and return their identifying columns."""
    warehouse = create_sandbox(spark, data_dir)
    replay_events(
        ingest.drop_redeliveries,
        warehouse,
        read_table(spark, data_dir, "staged_events"),
    )
    logger.info("Dropped %d repeats", ingest.count_dropped_duplicates(warehouse))
    return warehouse.read("unique_events").select(
        "event_id", "event_type", "actor_id", "repo_id", "created_at"
    )


def stream_hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count events and commits by hour and event type, and return the final counts."""
    warehouse = create_sandbox(spark, data_dir)
    events = read_table(spark, data_dir, "staged_events")
    replay_events(
        serving.count_hourly_types,
        warehouse,
        events.select("created_at", "event_type", "push_commit_count"),
    )
    return warehouse.read("hourly_type_counts")


def stream_quarantine_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each hour as soon as it has a duplicate event id, and return the final quarantine log."""
    warehouse = create_sandbox(spark, data_dir)
    events = read_table(spark, data_dir, "staged_events")
    replay_events(
        quality.quarantine_hours, warehouse, events.select("created_at", "event_id")
    )
    return warehouse.read("live_quarantine_log")


def stream_latest_actor_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each actor's latest login under a stable surrogate key and return the final dimension."""
    warehouse = create_sandbox(spark, data_dir)
    events = read_table(spark, data_dir, "staged_events")
    replay_events(
        model.track_actors,
        warehouse,
        events.select("created_at", "actor_id", "actor_login"),
    )
    return warehouse.read("live_actors")


def stream_repo_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain repository name history from out-of-order events and return the final history."""
    warehouse = create_sandbox(spark, data_dir)
    events = read_table(spark, data_dir, "staged_events")
    replay_events(
        model.track_repo_names,
        warehouse,
        events.select("created_at", "repo_id", "repo_name"),
    )
    return warehouse.read("live_repo_versions")


def stream_resolve_fact_keys(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 1, 7),
) -> DataFrame:
    """Resolve surrogate keys against the existing dimensions as of event time, and return the fact table."""
    warehouse = create_sandbox(
        spark, data_dir, "prior_dim_actor", "prior_dim_repo", "quarantine_log"
    )
    warehouse.table("dim_date").replace(dim_date(spark, start, end))
    events = read_table(spark, data_dir, "staged_events").drop(
        "actor_login", "repo_name", "payload_json"
    )
    replay_events(model.resolve_fact_keys, warehouse, events)
    return warehouse.read("fact_events")


def stream_pr_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair pull request open and close events as they arrive, and return the final latencies."""
    warehouse = create_sandbox(spark, data_dir)
    events = read_table(spark, data_dir, "staged_events")
    events = events.select("created_at", "repo_id", "pr_number", "pr_action")
    replay_events(serving.pair_pull_requests, warehouse, events)
    return warehouse.read("live_pr_latency")


def stream_stars_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily star counts, retracting hours that later fail quality checks, and return the final table."""
    warehouse = create_sandbox(spark, data_dir, "quarantine_log")
    events = read_table(spark, data_dir, "staged_events")
    replay_events(
        serving.serve_daily_stars,
        warehouse,
        events.select("created_at", "event_id", "event_type"),
    )
    return warehouse.read("stars_per_day")
