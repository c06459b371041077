"""Incremental loads for the star schema: merge new events while preserving existing surrogate keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import all_not_null
from starloom.functions.events import is_bot
from starloom.functions.times import END_OF_TIME, START_OF_TIME, date_key, instant
from starloom.operators.duplicates import first_per_key, latest_value_per_key
from starloom.operators.history import mark_current, build_versions
from starloom.operators.joins import (
    materialize_key_set,
    lookup_join,
    prune_by_key_range,
)
from starloom.operators.ordered import number_rows
from starloom.plans.model.facts import (
    select_fact_columns,
    repartition_by_date,
    with_surrogate_keys,
)
from starloom.plans.model.keys import (
    build_actor_key_lookup,
    get_max_key,
    build_repo_key_lookup,
)
from starloom.plans.quality.quarantine import exclude_quarantined_hours
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_latest_known_logins(staged: DataFrame) -> DataFrame:
    """Return each actor's latest non-null login, or null if the actor has none."""
    login_timestamp = F.when(all_not_null("actor_login"), F.col("created_at"))
    observations = staged.filter(all_not_null("actor_id")).withColumn(
        "created_at", login_timestamp
    )
    return latest_value_per_key(
        observations, "actor_id", "created_at", "actor_login"
    ).drop("created_at")


def upsert_dim_actor(dim_actor: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the upserted actor dimension, with one row per actor and its ``merge_action``.

    Existing actors keep their highest surrogate key. New actors get the next keys in ascending ID order.
    """
    existing = dim_actor.groupBy("actor_id").agg(
        F.max(F.struct("actor_key", "actor_login")).alias("old")
    )
    login = F.coalesce("actor_login", "old.actor_login")
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(login.eqNullSafe(F.col("old.actor_login")), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(get_latest_known_logins(staged), "actor_id", "full")
    merged = materialize(
        merged.select(
            "old.actor_key",
            "actor_id",
            login.alias("actor_login"),
            action.alias("merge_action"),
        )
    )
    max_key = get_max_key(dim_actor, "actor_key")
    inserted = number_rows(
        merged.filter(F.col("actor_key").isNull()),
        ["actor_id"],
        "actor_key",
        after=max_key,
    )
    return (
        merged.filter(all_not_null("actor_key"))
        .unionByName(inserted)
        .withColumn("is_bot", is_bot("actor_login"))
    )


def upsert_dim_repo(dim_repo: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the SCD Type 2 repository dimension with new names merged in and each version's ``merge_action``.

    New versions are only added after a repository's current version. Events that predate the current version are
    handled by :mod:`starloom.plans.model.restatement`.
    """
    current_version = F.max(F.struct("repo_key", "repo_name", "valid_from")).alias(
        "head"
    )
    current = materialize(
        dim_repo.filter("is_current").groupBy("repo_id").agg(current_version)
    )
    observations = lookup_join(
        staged.filter(all_not_null("repo_id", "created_at", "repo_name")),
        current,
        "repo_id",
    )
    recent = observations.filter(
        F.col("head.valid_from").isNull()
        | (F.col("created_at") > F.col("head.valid_from"))
    )
    history = lookup_join(
        build_versions(recent, "repo_id", "created_at", "repo_name"), current, "repo_id"
    )
    new_versions = history.filter(
        ~F.coalesce("previous_value", "head.repo_name").eqNullSafe(F.col("repo_name"))
    )
    inserted = number_rows(
        new_versions.select("repo_id", "repo_name", "valid_from", "valid_to"),
        ["repo_id", "valid_from", "repo_name"],
        "repo_key",
        after=get_max_key(dim_repo, "repo_key"),
    )

    earliest_starts = inserted.groupBy("repo_id").agg(
        F.min("valid_from").alias("closed_at")
    )
    versions_to_close = earliest_starts.join(current, "repo_id").select(
        "head.repo_key", "closed_at"
    )
    is_closed = all_not_null("closed_at")
    existing = (
        dim_repo.distinct()
        .join(versions_to_close, "repo_key", "left")
        .withColumns(
            {
                "valid_to": F.coalesce("closed_at", "valid_to"),
                "is_current": F.col("is_current") & ~is_closed,
                "merge_action": F.when(is_closed, "closed").otherwise("unchanged"),
            }
        )
    )
    return existing.drop("closed_at").unionByName(
        mark_current(inserted).withColumn("merge_action", F.lit("inserted"))
    )


@scratch_scope()
def merge_actors(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert the staged actors into the stored dimension and return it with each row's ``merge_action``."""
    table = warehouse.table("dim_actor")
    return table.replace(upsert_dim_actor(table.read(), staged)).rows


@scratch_scope()
def merge_repos(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Atomically close and insert repository versions, and return the dimension with each row's ``merge_action``."""
    table = warehouse.table("dim_repo")
    return table.replace(upsert_dim_repo(table.read(), staged)).rows


def find_new_events(
    staged: DataFrame, facts: DataFrame, quarantine_log: DataFrame
) -> DataFrame:
    """Return the earliest record of each event missing from the fact table, excluding quarantined hours.

    A single pass over the IDs finds duplicate or already loaded events, so the remaining rows need no deduplication.
    """
    events = exclude_quarantined_hours(staged, quarantine_log).select(
        schemas.STAGED_EVENTS.names
    )
    events = events.drop("payload_json", "file_date")
    stored_ids = prune_by_key_range(facts, staged, "event_id").select(
        "event_id", F.lit(True).alias("stored")
    )
    ids = stored_ids.union(events.select("event_id", F.lit(False)))
    is_staged_duplicate = (F.count("*") > 1) & ~F.bool_and("stored")
    ids = ids.groupBy("event_id").agg(
        F.bool_or("stored").alias("in_fact"), is_staged_duplicate.alias("doubtful")
    )
    duplicate_ids = materialize_key_set(ids.filter("doubtful").drop("doubtful"))

    duplicates = lookup_join(
        events, duplicate_ids.filter(~F.col("in_fact")), "event_id", "left_semi"
    )
    sort_columns = ["created_at", *events.drop("event_id", "created_at").columns]
    earliest = first_per_key(
        duplicates, ["event_id"], [F.asc_nulls_last(name) for name in sort_columns]
    )
    return lookup_join(events, duplicate_ids, "event_id", "left_anti").unionByName(
        earliest
    )


def _infer_missing_actors(events: DataFrame, dim_actor: DataFrame) -> DataFrame:
    missing = get_latest_known_logins(events).join(
        dim_actor.select("actor_id").distinct(), "actor_id", "left_anti"
    )
    keyed = number_rows(
        missing, ["actor_id"], "actor_key", after=get_max_key(dim_actor, "actor_key")
    )
    return keyed.withColumn("is_bot", is_bot("actor_login"))


def _infer_missing_repos(events: DataFrame, dim_repo: DataFrame) -> DataFrame:
    """Infer one unbounded version per missing repository, using its earliest name. A later merge adds the renames."""
    names = (
        events.filter(all_not_null("repo_id"))
        .groupBy("repo_id", "repo_name")
        .agg(F.min("created_at").alias("seen"))
    )
    earliest_name = F.min(
        F.struct(F.isnull("repo_name"), F.isnull("seen"), "seen", "repo_name")
    )["repo_name"]
    repos = names.groupBy("repo_id").agg(earliest_name.alias("repo_name"))
    missing = repos.join(dim_repo.select("repo_id").distinct(), "repo_id", "left_anti")
    keyed = number_rows(
        missing, ["repo_id"], "repo_key", after=get_max_key(dim_repo, "repo_key")
    )
    scd_columns = {
        "valid_from": instant(START_OF_TIME),
        "valid_to": instant(END_OF_TIME),
        "is_current": F.lit(True),
    }
    return keyed.withColumns(scd_columns)


def _get_unbounded_version_keys(dim_repo: DataFrame) -> DataFrame:
    """Return the ``timeless_key`` of each repository with an unbounded version, which also covers null timestamps."""
    is_unbounded = (F.col("valid_from") == instant(START_OF_TIME)) & (
        F.col("valid_to") == instant(END_OF_TIME)
    )
    return materialize_key_set(
        dim_repo.filter(is_unbounded)
        .groupBy("repo_id")
        .agg(F.max("repo_key").alias("timeless_key"))
    )


@scratch_scope()
def append_facts(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Append the events missing from the fact table and return the appended rows.

    Unknown actors and repositories are first added to their dimensions as inferred members, so no fact row
    references a key that does not exist yet.
    """
    fact_table, dim_actor, dim_repo = warehouse.tables(
        "fact_events", "dim_actor", "dim_repo"
    )
    actors, repos = dim_actor.read(), dim_repo.read()
    events = materialize(
        find_new_events(staged, fact_table.read(), warehouse.read("quarantine_log"))
    )
    new_actors, new_repos, repo_key_lookup = run_in_parallel(
        warehouse.spark,
        [
            lambda: dim_actor.append(_infer_missing_actors(events, actors)),
            lambda: dim_repo.append(_infer_missing_repos(events, repos)),
            lambda: build_repo_key_lookup(repos),
        ],
    )
    keyed = with_surrogate_keys(
        events, build_actor_key_lookup(dim_actor.read()), repo_key_lookup
    )
    keyed = lookup_join(keyed, _get_unbounded_version_keys(dim_repo.read()), "repo_id")
    keyed = keyed.withColumns(
        {
            "repo_key": F.coalesce("repo_key", "timeless_key"),
            "date_key": date_key("created_at"),
        }
    )
    appended = fact_table.append(repartition_by_date(select_fact_columns(keyed)))
    logger.info(
        "Appended %d facts, %d actors and %d repositories",
        *(build.row_count for build in (appended, new_actors, new_repos)),
    )
    return appended.rows
