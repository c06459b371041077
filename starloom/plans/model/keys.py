"""Map between natural and surrogate keys, tolerating duplicate or overlapping dimension rows.

Every lookup has at most one row per join key, so joins never fan out events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import zero_if_null
from starloom.operators.as_of import Timelines, resolve_overlaps, build_timelines
from starloom.operators.joins import lookup_join


def get_max_key(dimension: DataFrame, key: str) -> int:
    """Return the highest surrogate key, after which new keys are assigned, or 0 for an empty dimension."""
    return dimension.agg(zero_if_null(F.max(key))).first()[0]


def build_actor_key_lookup(dim_actor: DataFrame) -> DataFrame:
    """Map each ``actor_id`` to one ``actor_key``, using the highest key if it has several."""
    return dim_actor.groupBy("actor_id").agg(F.max("actor_key").alias("actor_key"))


def build_repo_key_lookup(dim_repo: DataFrame, may_overlap: bool = True) -> Timelines:
    """Map each ``repo_id`` to its ``repo_key`` over time, using the highest key where versions overlap."""
    timelines = build_timelines(
        dim_repo.select("repo_id", "valid_from", "valid_to", "repo_key"), "repo_id"
    )
    return resolve_overlaps(timelines, F.max) if may_overlap else timelines


def with_actor(
    df: DataFrame, dim_actor: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join on ``actor_key`` to add ``actor_id`` and the requested dimension columns."""
    return lookup_join(
        df,
        dim_actor.select("actor_key", "actor_id", *columns).distinct(),
        "actor_key",
        how,
    )


def with_repo(
    df: DataFrame, dim_repo: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join on ``repo_key`` to add ``repo_id`` and the requested dimension columns."""
    return lookup_join(
        df, dim_repo.select("repo_key", "repo_id", *columns).distinct(), "repo_key", how
    )
