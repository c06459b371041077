"""Streaming jobs that incrementally update the dimension and fact tables."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.conditions import all_not_null
from starloom.functions.events import is_bot
from starloom.functions.times import to_date
from starloom.operators.duplicates import latest_value_per_key
from starloom.operators.history import mark_current, build_versions
from starloom.operators.joins import lookup_join, materialize_key_set_with_metric
from starloom.operators.ordered import number_rows
from starloom.plans.model.facts import repartition_by_date, fact_events
from starloom.plans.model.keys import (
    build_actor_key_lookup,
    get_max_key,
    build_repo_key_lookup,
)
from starloom.plans.quality.quarantine import exclude_quarantined_hours
from starloom.sources.scratch import materialize, materialize_with_count
from starloom.sources.table import BatchId, Table
from starloom.sources.upserts import MAX_BUILDS, UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import start_stream

_OBSERVATION_COLUMNS = ("repo_id", "created_at", "repo_name")

# Each week's name observations are hash-partitioned by repo_id into this many buckets.
_BUCKETS_PER_WEEK = 8


def track_actors(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each actor's latest login into ``live_actors``. Surrogate keys are stable; stale events are ignored."""

    def write_batch(
        actors: UpsertTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        observation = F.struct("last_seen_at", "actor_login")
        incoming = latest_value_per_key(
            batch_df, "actor_id", "last_seen_at", "actor_login"
        )
        incoming = materialize(incoming.select("actor_id", observation.alias("new")))
        existing = actors.read(matching=incoming.select("actor_id")).select(
            "actor_id", "actor_key", observation.alias("old")
        )
        changes = existing.join(incoming, "actor_id", "right").filter(
            F.isnull("actor_key") | (F.col("new") > F.col("old"))
        )
        changes, new_actor_count = materialize_with_count(
            changes.select("actor_id", "actor_key", "new.*"), F.isnull("actor_key")
        )
        last_key = actors.properties.get("last_key") or get_max_key(
            actors.read(), "actor_key"
        )
        new_actors = number_rows(
            changes.filter(F.isnull("actor_key")),
            ["actor_id"],
            "actor_key",
            after=last_key,
        )
        upserts = changes.filter(all_not_null("actor_key")).unionByName(new_actors)
        actors.upsert(
            upserts.withColumn("is_bot", is_bot("actor_login")),
            batch_id,
            last_key=last_key + new_actor_count,
        )

    logins = events.select(
        "actor_id", "actor_login", F.col("created_at").alias("last_seen_at")
    )
    return start_stream(
        logins.filter(all_not_null("actor_id")),
        warehouse,
        "live_actors",
        write_batch,
        every=every,
    )


def track_repo_names(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain SCD Type 2 repository name history in ``live_repo_versions``, handling out-of-order events.

    A late event can split a version, and the versions alone do not record when the old name resumes. All name
    observations are therefore retained, in a table because a busy repository has too many for one state row. The
    table is partitioned by week and repository hash (the ``shelf`` column), so a very late event scans few partitions.
    """

    def write_batch(
        history: UpsertTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        observations = warehouse.table("repo_sightings")
        if (
            observations.version
            and observations.properties.get("shelves") != _BUCKETS_PER_WEEK
        ):
            raise ValueError(
                f"{warehouse.root} has repo_sightings in another layout; stream into a new warehouse"
            )
        incoming = materialize(
            batch_df.distinct().withColumn("shelf", _compute_bucket_id("created_at"))
        )
        if not observations.has_batch(batch_id):
            observations.append_folding(
                incoming, MAX_BUILDS, batch_id, shelves=_BUCKETS_PER_WEEK
            )
        versions = materialize(
            history.read(matching=incoming.select("repo_id").distinct())
        )
        history.upsert(
            _recompute_versions(versions, observations.read(), incoming), batch_id
        )

    repo_names = events.filter(all_not_null(*_OBSERVATION_COLUMNS)).select(
        *_OBSERVATION_COLUMNS
    )
    return start_stream(
        repo_names, warehouse, "live_repo_versions", write_batch, every=every
    )


def _recompute_versions(
    versions: DataFrame, observations: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Rebuild all versions of changed repositories from existing version starts and only the observations needed.

    New observations never reduce the version count, so the upsert overwrites every existing row and leaves none stale.
    """
    changed_repos, start_buckets = _find_changed_repos(versions, incoming)
    combined = incoming.select(*_OBSERVATION_COLUMNS).union(
        versions.select("repo_id", "valid_from", "repo_name")
    )
    combined = lookup_join(combined, changed_repos, "repo_id", "left_semi")
    if start_buckets:
        recent = observations.filter(_in_week_buckets(start_buckets))
        recent = lookup_join(recent, changed_repos, "repo_id", "inner").filter(
            F.col("created_at") >= F.col("since")
        )
        combined = combined.union(recent.select(*_OBSERVATION_COLUMNS))
    return mark_current(
        build_versions(materialize(combined), *_OBSERVATION_COLUMNS).drop(
            "previous_value"
        )
    )


def _compute_bucket_id(timestamp_col: str) -> Column:
    week = F.floor(F.unix_date(to_date(timestamp_col)) / 7)
    return week * _BUCKETS_PER_WEEK + F.pmod(
        F.hash(F.col("repo_id").cast("long")), F.lit(_BUCKETS_PER_WEEK)
    )


def _in_week_buckets(start_buckets: list[int]) -> Column:
    """Build a partition filter matching the given buckets and the same hash buckets in later weeks."""
    earliest = {
        start % _BUCKETS_PER_WEEK: start
        for start in sorted(start_buckets, reverse=True)
    }.values()
    bucket = F.col("shelf")
    return reduce(
        operator.or_,
        (
            (bucket >= start) & ((bucket - start) % _BUCKETS_PER_WEEK == 0)
            for start in earliest
        ),
    )


def _find_changed_repos(
    versions: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return repositories with a new observation that does not match their current version, and the start buckets.

    ``since`` is a repository's earliest such observation within its existing history; versions up to that time are
    unaffected. The start buckets contain those observations, so their number is bounded by the date range.
    """
    history_bounds = versions.groupBy("repo_id").agg(
        F.min("valid_from").alias("first_seen"),
        F.max(F.struct("valid_from", "repo_name")).alias("current"),
    )
    event_time = F.col("created_at")
    matches_current = (F.col("repo_name") == F.col("current.repo_name")) & (
        event_time >= F.col("current.valid_from")
    )
    changes = lookup_join(incoming, history_bounds, "repo_id").filter(
        ~matches_current.eqNullSafe(True)
    )
    since = F.min(F.when(event_time >= F.col("first_seen"), event_time)).alias("since")
    return materialize_key_set_with_metric(
        changes.groupBy("repo_id").agg(since),
        F.collect_set(_compute_bucket_id("since")),
    )


def resolve_fact_keys(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append one fact row per event outside quarantined hours, even if the dimensions have data quality issues.

    Dimension lookups are built once, when the stream starts. The quarantine log is reread for each micro-batch.
    """
    dim_actor, dim_repo, dim_date = (
        table.read() for table in warehouse.tables("dim_actor", "dim_repo", "dim_date")
    )
    actor_lookup = materialize(build_actor_key_lookup(dim_actor))
    repo_lookup = build_repo_key_lookup(dim_repo)

    def write_batch(fact_table: Table, batch_df: DataFrame, batch_id: BatchId) -> None:
        clean_events = exclude_quarantined_hours(
            batch_df, warehouse.read("quarantine_log")
        )
        fact_table.append(
            repartition_by_date(
                fact_events(clean_events, actor_lookup, repo_lookup, dim_date)
            ),
            batch_id,
        )

    projected_events = events.drop(
        "actor_login", "repo_name", "payload_json", "file_date"
    )
    return start_stream(
        projected_events, warehouse, "fact_events", write_batch, every=every
    )
