"""Restate closed history when a late-arriving event conflicts with a repository's recorded name.

The result matches a full rebuild, except that existing keys are preserved: the version is split at the late
event, the late name applies from then on, and the recorded name resumes at the next fact that references it.
The dimension, fact table and pending refresh dates are published atomically, so an interrupted run can be retried.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import null_safe_isin, all_not_null
from starloom.functions.times import to_date, instant
from starloom.operators.as_of import as_of_join, build_timelines
from starloom.operators.calendar import distinct_dates
from starloom.operators.history import build_versions
from starloom.operators.joins import materialize_key_set, lookup_join
from starloom.operators.ordered import number_rows
from starloom.plans.model.facts import repartition_by_date
from starloom.plans.model.keys import get_max_key, build_repo_key_lookup
from starloom.plans.model.repairs import mended_versions
from starloom.plans.serving.partial import mark_dates_for_refresh, refresh_pending_dates
from starloom.sources.scratch import materialize, materialize_with_count, scratch_scope
from starloom.sources.table import publish_atomically
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Serving tables that need a refresh when a fact's repo_key changes.
REPO_KEYED_SERVING_TABLES = ("weekly_active_repos", "pr_merge_latency")


@dataclass(frozen=True)
class Restatement:
    """The stored dimension with each version's ``restate_action``, plus counts of the affected facts and dates.

    ``unplaced`` holds late observations still not covered by a version with the same name; they need a full rebuild.
    """

    dim_repo: DataFrame
    unplaced: DataFrame
    rekeyed_facts: int
    refreshed_dates: int


def get_late_observations(staged: DataFrame, closed_until: datetime) -> DataFrame:
    """Return the distinct repository name observations from staged events dated before ``closed_until``."""
    late_events = staged.filter(
        all_not_null("repo_id", "repo_name")
        & (F.col("created_at") < instant(closed_until))
    )
    return late_events.select("repo_id", "created_at", "repo_name").distinct()


def split_versions(
    dim_repo: DataFrame, facts: DataFrame, late_observations: DataFrame
) -> DataFrame:
    """Repair the dimension, then split every version that conflicts with a late observation.

    An observation that predates a repository's first version has no version to split and needs a full rebuild.
    """
    action = (
        F.when(F.col("repaired"), "mended")
        .otherwise("unchanged")
        .alias("restate_action")
    )
    history = materialize(
        mended_versions(dim_repo).select(*schemas.DIM_REPO.names, action)
    )
    existing = history.select(
        "repo_key", F.struct(*schemas.DIM_REPO.names).alias("old")
    )
    is_within_version = (F.col("old.valid_from") < F.col("created_at")) & (
        F.col("created_at") < F.col("old.valid_to")
    )
    matched = as_of_join(
        late_observations,
        build_repo_key_lookup(history, may_overlap=False),
        "created_at",
    )
    matched = lookup_join(matched, existing, "repo_key", "inner").filter(
        is_within_version
    )
    conflicts = matched.filter(~F.col("repo_name").eqNullSafe(F.col("old.repo_name")))
    versions_to_split, split_count = materialize_with_count(
        conflicts.select("repo_key", "old").distinct()
    )
    if split_count == 0:
        return history

    key_columns = ["repo_key", "created_at"]
    late_names = lookup_join(
        matched, versions_to_split, "repo_key", "left_semi"
    ).select(*key_columns, "repo_name")
    fact_names = lookup_join(
        facts.withColumnRenamed("event_timestamp", "created_at"),
        versions_to_split,
        "repo_key",
        "inner",
    )
    fact_names = (
        fact_names.filter(is_within_version)
        .select(*key_columns, "old.repo_name")
        .distinct()
        .join(late_names, key_columns, "left_anti")
    )
    initial_names = versions_to_split.select(
        "repo_key", F.col("old.valid_from").alias("created_at"), "old.repo_name"
    )
    segments = build_versions(
        initial_names.unionByName(fact_names).unionByName(late_names),
        *key_columns,
        "repo_name",
    )
    keeps_key = F.col("valid_from") == F.col("old.valid_from")
    segments = materialize(
        lookup_join(segments, versions_to_split, "repo_key").select(
            "repo_key",
            "old.repo_id",
            "repo_name",
            "valid_from",
            F.coalesce("valid_to", "old.valid_to").alias("valid_to"),
            (F.isnull("valid_to") & F.col("old.is_current")).alias("is_current"),
            F.when(keeps_key, "split").otherwise("inserted").alias("restate_action"),
        )
    )
    is_new = F.col("restate_action") == "inserted"
    sort_columns = ["repo_id", "valid_from", "repo_name"]
    inserted = number_rows(
        segments.filter(is_new),
        sort_columns,
        "repo_key",
        after=get_max_key(history, "repo_key"),
    )
    return (
        history.join(versions_to_split, "repo_key", "left_anti")
        .unionByName(segments.filter(~is_new))
        .unionByName(inserted)
    )


def restate_history(
    warehouse: Warehouse, staged: DataFrame, closed_until: datetime
) -> Restatement:
    """Split conflicting versions, re-key facts outside their split or repaired version, and refresh serving tables."""
    dim_repo, fact_table, pending_table = warehouse.tables(
        "dim_repo", "fact_events", "unserved_dates"
    )
    with scratch_scope() as retain:
        late_observations = materialize(get_late_observations(staged, closed_until))
        facts = fact_table.read()
        restated = dim_repo.build(
            split_versions(dim_repo.read(), facts, late_observations)
        )
        versions_to_publish = {dim_repo: dim_repo.version_with(restated)}
        key_mapping = materialize(_build_key_remapping(facts, restated.rows))
        if counts_by_date := dict(
            key_mapping.groupBy("date_key").sum("count").collect()
        ):
            rekeyed = fact_table.build(
                repartition_by_date(
                    _apply_key_remapping(
                        facts.filter(null_safe_isin("date_key", counts_by_date)),
                        key_mapping,
                    )
                )
            )
            versions_to_publish[fact_table] = fact_table.version_with(
                rekeyed, replacing=counts_by_date
            )
            dates = distinct_dates(key_mapping, to_date("event_timestamp"))
            versions_to_publish[pending_table] = mark_dates_for_refresh(
                pending_table, dates, REPO_KEYED_SERVING_TABLES
            )
        publish_atomically(versions_to_publish)
        unmatched = retain(
            _find_unmatched_observations(late_observations, restated.rows)
        )
    report = Restatement(
        restated.rows,
        unmatched,
        sum(counts_by_date.values()),
        len(refresh_pending_dates(warehouse)),
    )
    logger.info(
        "Re-keyed %d facts; %d late sightings could not be placed",
        report.rekeyed_facts,
        unmatched.count(),
    )
    return report


def _build_key_remapping(facts: DataFrame, restated: DataFrame) -> DataFrame:
    """Map ``old_key`` to the covering ``repo_key`` for facts past a changed version's end, with a row ``count``."""
    changed = materialize_key_set(
        restated.filter("restate_action IN ('mended', 'split')").select(
            "repo_key", "repo_id", "valid_to"
        )
    )
    stale = lookup_join(facts, changed, "repo_key", "inner").filter(
        "event_timestamp >= valid_to"
    )
    stale = stale.groupBy(
        F.col("repo_key").alias("old_key"), "repo_id", "date_key", "event_timestamp"
    ).count()
    return as_of_join(
        stale, build_repo_key_lookup(restated, may_overlap=False), "event_timestamp"
    ).filter(all_not_null("repo_key"))


def _apply_key_remapping(facts: DataFrame, key_mapping: DataFrame) -> DataFrame:
    new_keys = key_mapping.selectExpr(
        "old_key AS repo_key", "event_timestamp", "repo_key AS new_key"
    ).distinct()
    joined = lookup_join(facts, new_keys, ["repo_key", "event_timestamp"])
    return joined.withColumn("repo_key", F.coalesce("new_key", "repo_key")).drop(
        "new_key"
    )


def _find_unmatched_observations(
    late_observations: DataFrame, restated: DataFrame
) -> DataFrame:
    timelines = build_timelines(
        restated.selectExpr(
            "repo_id", "valid_from", "valid_to", "repo_name AS recorded"
        ),
        "repo_id",
    )
    return (
        as_of_join(late_observations, timelines, "created_at")
        .filter("NOT repo_name <=> recorded")
        .select(late_observations.columns)
    )
