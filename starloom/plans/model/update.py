"""Incrementally update the star schema to match a full rebuild, except for surrogate key values.

New rows may duplicate an event id in a loaded hour, carry an older login, or arrive late in a repository's history.
The affected hours, actors and repositories, and the facts that depend on them, are therefore recomputed from all
their staged rows. Unaffected staged rows are filtered out before any shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import null_safe_isin, all_not_null
from starloom.functions.events import is_bot
from starloom.functions.times import to_date, truncate_to_hour, is_on_dates
from starloom.operators.as_of import as_of_join, build_timelines
from starloom.operators.calendar import distinct_dates
from starloom.operators.duplicates import latest_value_per_key
from starloom.operators.history import mark_current, build_versions_across_nulls
from starloom.operators.joins import materialize_key_set, lookup_join
from starloom.operators.ordered import number_rows
from starloom.plans.model import dimensions
from starloom.plans.model.build import ModelReport
from starloom.plans.model.facts import repartition_by_date, fact_events
from starloom.plans.model.keys import get_max_key, build_repo_key_lookup
from starloom.plans.quality.quarantine import (
    event_hour,
    filter_hours,
    exclude_quarantined_hours,
    read_released_hours,
    run_gate,
    deduplicate_released_hours,
)
from starloom.plans.serving.partial import filter_facts_by_dates, mark_dates_for_refresh
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.table import Build, Table, publish_atomically
from starloom.sources.warehouse import STAR_SCHEMA, Warehouse

logger = logging.getLogger(__name__)


@scratch_scope()
def update_model(
    warehouse: Warehouse, is_new: Column, days: Collection[date], run_time: datetime
) -> ModelReport:
    """Merge staged rows matching ``is_new`` into a model built from all the others, and extend ``dim_date`` to ``days``.

    Surrogate keys are preserved for actors and for repository versions whose name and start are unchanged. All tables
    are published atomically, along with the dates that need a serving refresh. Reprocessing loaded rows is a no-op.
    """
    dim_date, dim_actor, dim_repo, fact_table, unserved_dates = warehouse.tables(
        *STAR_SCHEMA, "unserved_dates"
    )
    staged = warehouse.read("staged_events").withColumn("is_new", is_new)
    affected_hours = materialize(
        staged.filter("is_new").select(event_hour()).distinct()
    )
    affected_dates = distinct_dates(affected_hours, to_date("partition_hour"))
    affected_rows = filter_hours(
        staged.filter(is_on_dates("created_at", affected_dates)),
        "created_at",
        affected_hours,
        "left_semi",
    )
    calendar_dates = [*days, *distinct_dates(dim_date.read(), "full_date")]
    if not calendar_dates:
        raise ValueError(f"{warehouse.root} has no model to update")
    first_day = min(calendar_dates)
    last_day = max(calendar_dates)

    quarantine_report, date_build, actor_build, (repo_build, rekeyed_dates) = (
        run_in_parallel(
            warehouse.spark,
            [
                lambda: run_gate(warehouse, affected_rows, run_time),
                lambda: dim_date.build(
                    dimensions.dim_date(warehouse.spark, first_day, last_day)
                ),
                lambda: dim_actor.build(_update_actors(dim_actor.read(), staged)),
                lambda: _build_repos(dim_repo, staged),
            ],
        )
    )

    def get_partition_key(day: date | None) -> int | None:
        return int(f"{day:%Y%m%d}") if day and first_day <= day <= last_day else None

    quarantine_log = warehouse.read("quarantine_log")
    existing_facts = fact_table.read()
    candidate_rows = deduplicate_released_hours(warehouse, affected_rows)
    hourly_counts = materialize(
        _count_new_and_missing_rows(
            exclude_quarantined_hours(candidate_rows, quarantine_log),
            filter_facts_by_dates(existing_facts, affected_dates),
            affected_hours,
        )
    )
    mismatched_dates = distinct_dates(
        _find_hours_to_rebuild(hourly_counts, read_released_hours(warehouse)),
        to_date("partition_hour"),
    )
    null_key_dates = distinct_dates(
        existing_facts.filter(F.isnull("date_key")), to_date("event_timestamp")
    )
    newly_covered_dates = list(filter(get_partition_key, null_key_dates))
    overwrite_partitions = {
        *map(
            get_partition_key, [*mismatched_dates, *rekeyed_dates, *newly_covered_dates]
        ),
        *([None] if newly_covered_dates else []),
    }
    rebuild_dates = {
        day
        for day in (*affected_dates, *rekeyed_dates, *null_key_dates)
        if get_partition_key(day) in overwrite_partitions
    }

    append_hours = hourly_counts.filter(
        (F.col("missing") > 0)
        & ~null_safe_isin(to_date("partition_hour"), rebuild_dates)
    )
    rows_to_append = filter_hours(
        candidate_rows.filter("is_new"), "created_at", append_hours, "left_semi"
    )
    rows_to_rewrite = deduplicate_released_hours(
        warehouse, staged.filter(is_on_dates("created_at", rebuild_dates))
    )
    events = exclude_quarantined_hours(
        rows_to_rewrite.unionByName(rows_to_append), quarantine_log
    )
    fact_rows = fact_events(
        events,
        actor_build.rows,
        build_repo_key_lookup(repo_build.rows, may_overlap=False),
        date_build.rows,
    )
    fact_build = fact_table.build(repartition_by_date(fact_rows))
    publish_atomically(
        {
            dim_date: dim_date.version_with(date_build),
            dim_actor: dim_actor.version_with(actor_build),
            dim_repo: dim_repo.version_with(repo_build),
            fact_table: fact_table.version_with(
                fact_build, replacing=overwrite_partitions
            ),
            unserved_dates: mark_dates_for_refresh(
                unserved_dates, {*affected_dates, *rekeyed_dates}
            ),
        }
    )
    report = ModelReport(
        quarantine_report, fact_build.row_count, warehouse.table_names()
    )
    logger.info("%s, with %d dates rewritten", report, len(overwrite_partitions))
    return report


def _update_actors(dim_actor: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert actors, checking an actor's older rows only if the latest new login differs from the stored one."""

    def get_latest_logins(df: DataFrame) -> DataFrame:
        return latest_value_per_key(
            df.filter(all_not_null("actor_id")), "actor_id", "created_at", "actor_login"
        ).drop("created_at")

    existing = dim_actor.select(
        "actor_id", "actor_key", F.col("actor_login").alias("stored_login")
    )
    incoming = materialize(
        get_latest_logins(staged.filter("is_new")).join(existing, "actor_id", "left")
    )
    login_conflicts = incoming.filter(
        all_not_null("actor_key")
        & ~F.col("actor_login").eqNullSafe(F.col("stored_login"))
    )
    login_conflicts = materialize_key_set(
        login_conflicts.select("actor_id", "actor_key")
    )
    resolved_actors = get_latest_logins(
        lookup_join(staged, login_conflicts, "actor_id", "left_semi")
    ).join(login_conflicts, "actor_id")
    new_actors = incoming.filter(F.isnull("actor_key")).drop("stored_login")
    new_actors = number_rows(
        new_actors, ["actor_id"], "actor_key", after=get_max_key(dim_actor, "actor_key")
    )
    upserts = resolved_actors.unionByName(new_actors).withColumn(
        "is_bot", is_bot("actor_login")
    )
    return lookup_join(dim_actor, login_conflicts, "actor_id", "left_anti").unionByName(
        upserts
    )


def _build_repos(dim_repo: Table, staged: DataFrame) -> tuple[Build, list[date | None]]:
    """Return the updated repository dimension and the dates of existing events whose ``repo_key`` changes."""
    existing = dim_repo.read()
    repo_events = staged.filter(all_not_null("repo_id")).select(
        "repo_id", "created_at", "repo_name", "is_new"
    )
    affected_repos = materialize_key_set(
        _find_affected_repos(existing, repo_events.filter("is_new"))
    )
    repo_events = materialize(
        lookup_join(repo_events, affected_repos, "repo_id", "left_semi")
    )
    history = mark_current(
        build_versions_across_nulls(repo_events, "repo_id", "created_at", "repo_name")
    )

    natural_key = F.struct("repo_id", "repo_name", "valid_from").alias("identity")
    old_versions = lookup_join(existing, affected_repos, "repo_id", "left_semi")
    history = materialize(
        history.select("*", natural_key).join(
            old_versions.select(natural_key, "repo_key"), "identity", "left"
        )
    )
    sort_cols = ["repo_id", "valid_from", "repo_name"]
    max_key = get_max_key(existing, "repo_key")
    new_versions = number_rows(
        history.filter(F.isnull("repo_key")), sort_cols, "repo_key", after=max_key
    )
    merged_versions = (
        history.filter(all_not_null("repo_key"))
        .unionByName(new_versions)
        .select(schemas.DIM_REPO.names)
    )

    old_events = as_of_join(
        repo_events.filter("NOT is_new"),
        build_repo_key_lookup(old_versions, may_overlap=False),
        "created_at",
    )
    old_events = old_events.withColumnRenamed("repo_key", "old_key")
    old_events = as_of_join(
        old_events,
        build_repo_key_lookup(merged_versions, may_overlap=False),
        "created_at",
    )
    rekeyed_dates = distinct_dates(
        old_events.filter("NOT old_key <=> repo_key"), to_date("created_at")
    )
    return (
        dim_repo.build(
            lookup_join(existing, affected_repos, "repo_id", "left_anti").unionByName(
                merged_versions
            )
        ),
        rekeyed_dates,
    )


def _find_affected_repos(dim_repo: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return repositories with a new event whose ``repo_name`` does not match the version valid at event time.

    A version with a null name or start makes version boundaries ambiguous, so any new event affects its repository.
    """
    ambiguous_repos = (
        dim_repo.filter(~all_not_null("repo_name", "valid_from"))
        .select("repo_id")
        .distinct()
    )
    complete_versions = lookup_join(dim_repo, ambiguous_repos, "repo_id", "left_anti")
    name_history = materialize(
        complete_versions.select(
            "repo_id", "valid_from", "valid_to", F.col("repo_name").alias("recorded")
        )
    )
    joined = as_of_join(
        new_events, build_timelines(name_history, "repo_id"), "created_at"
    )
    return (
        joined.filter(~(F.col("repo_name") == F.col("recorded")).eqNullSafe(True))
        .select("repo_id")
        .distinct()
    )


def _count_new_and_missing_rows(
    clean: DataFrame, facts: DataFrame, hours: DataFrame
) -> DataFrame:
    """Count ``new`` clean rows and rows ``missing`` from the fact table per hour. Equal counts allow an append."""
    expected = clean.select(
        event_hour(),
        F.lit(1).alias("missing"),
        F.col("is_new").cast("int").alias("new"),
    )
    existing = filter_hours(facts, "event_timestamp", hours, "left_semi")
    deltas = expected.union(
        existing.select(truncate_to_hour("event_timestamp"), F.lit(-1), F.lit(0))
    )
    return deltas.groupBy("partition_hour").agg(
        F.sum("missing").alias("missing"), F.sum("new").alias("new")
    )


def _find_hours_to_rebuild(
    hourly_counts: DataFrame, released_hours: DataFrame | None
) -> DataFrame:
    """Return hours an append cannot update. In a released hour, a duplicate may replace a row without changing counts."""
    mismatched = hourly_counts.filter("missing NOT IN (0, new)")
    if released_hours is None:
        return mismatched
    return mismatched.union(
        filter_hours(
            hourly_counts.filter("missing != new"),
            "partition_hour",
            released_hours,
            "left_semi",
        )
    )
