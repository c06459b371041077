"""Repairs for tables corrupted by a faulty build. Each repair is validated before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.times import END_OF_TIME, instant
from starloom.operators.duplicates import (
    first_per_key,
    find_duplicate_keys,
    split_duplicates,
)
from starloom.operators.joins import materialize_key_set, lookup_join
from starloom.operators.ordered import SplitWindow
from starloom.plans.model.facts import repartition_by_date
from starloom.plans.model.keys import build_actor_key_lookup, with_repo
from starloom.plans.quality.checks import overlap_count
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Warehouse


def mended_versions(dim_repo: DataFrame) -> DataFrame:
    """Close each version at the next version's start and mark the latest as current. ``repaired`` flags changed rows.

    Keys, names and ``valid_from`` are preserved, so facts still reference the same rows. Null start times sort first.
    """
    duplicate_ids, max_versions = find_duplicate_keys(dim_repo, "repo_id")
    single_version, multi_version = (
        lookup_join(dim_repo, duplicate_ids, "repo_id", how)
        for how in ("left_anti", "left_semi")
    )
    descending_window = SplitWindow.by_time(
        "repo_id", "valid_from", "repo_key", nulls_first=True
    ).reversed()
    versions = descending_window.sized_for(max_versions).preceding(
        multi_version.distinct(),
        next_start=("min", F.col("valid_from")),
        later_versions=("sum", F.lit(1)),
    )
    versions = versions.unionByName(
        single_version.withColumn("later_versions", F.lit(0)), allowMissingColumns=True
    )
    valid_to = F.coalesce("next_start", instant(END_OF_TIME))
    is_current = F.col("later_versions") == 0
    is_unchanged = valid_to.eqNullSafe(F.col("valid_to")) & is_current.eqNullSafe(
        F.col("is_current")
    )
    repaired = versions.withColumns(
        {"valid_to": valid_to, "is_current": is_current, "repaired": ~is_unchanged}
    )
    return repaired.select(*schemas.DIM_REPO.names, "repaired")


def collapsed_facts(
    facts: DataFrame, dim_actor: DataFrame, dim_repo: DataFrame
) -> DataFrame:
    """Deduplicate facts by event and remap actors to their surviving keys. ``copies`` holds the original row count.

    Among duplicates, keep the row that references the repository version with the latest ``valid_from``.
    """
    unique, duplicates = split_duplicates(facts, "event_id")
    priority_columns = ["valid_from", "repo_key", "actor_key"]
    tiebreak_columns = facts.drop("event_id", *priority_columns).columns
    sort_order = [
        *map(F.desc_nulls_last, priority_columns),
        *map(F.asc_nulls_last, tiebreak_columns),
    ]
    survivors = first_per_key(
        with_repo(duplicates, dim_repo, "valid_from", how="left"),
        ["event_id"],
        sort_order,
    )
    deduplicated = unique.withColumn("copies", F.lit(1)).unionByName(
        survivors.select(*facts.columns, "copies")
    )

    surviving_keys = build_actor_key_lookup(dim_actor).withColumnRenamed(
        "actor_key", "surviving_key"
    )
    key_mapping = lookup_join(
        dim_actor.select("actor_id", "actor_key").distinct(), surviving_keys, "actor_id"
    )
    key_mapping = materialize_key_set(
        key_mapping.filter(F.col("actor_key") != F.col("surviving_key")).drop(
            "actor_id"
        )
    )
    remapped = lookup_join(deduplicated, key_mapping, "actor_key").withColumn(
        "actor_key", F.coalesce("surviving_key", "actor_key")
    )
    return remapped.select(*facts.columns, "copies")


@scratch_scope()
def repair_versions(warehouse: Warehouse) -> DataFrame:
    """Publish and return the repaired repository dimension. Reject the build if any versions still overlap."""
    table = warehouse.table("dim_repo")
    build = table.build(mended_versions(table.read()))
    if overlaps := overlap_count(build.rows):
        table.refuse(build, f"{overlaps} pairs of versions still overlap")
    return table.publish(build).rows


@scratch_scope()
def repair_fanout(warehouse: Warehouse) -> DataFrame:
    """Publish and return the deduplicated fact table. Reject the build if any event would be lost."""
    table, dim_actor, dim_repo = warehouse.tables(
        "fact_events", "dim_actor", "dim_repo"
    )
    build = table.build(
        repartition_by_date(
            collapsed_facts(table.read(), dim_actor.read(), dim_repo.read())
        )
    )
    if missing_count := lookup_join(
        table.read(), build.rows.select("event_id"), "event_id", "left_anti"
    ).count():
        table.refuse(build, f"the events of {missing_count} rows would be lost")
    return table.publish(build).rows
