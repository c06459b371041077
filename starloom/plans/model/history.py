"""Point-in-time lookups and change history for repository names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.events import extract_repo_owner, extract_repo_short_name
from starloom.functions.times import instant
from starloom.operators.history import build_versions


def get_repo_versions_as_of(
    dim_repo: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each repository's version as of each timestamp. If versions overlap, use the latest ``valid_from``."""
    snapshot_at = F.col("snapshot_at")
    candidates = dim_repo.distinct().withColumn(
        "snapshot_at", F.explode(F.array(*map(instant, sorted(set(timestamps)))))
    )
    valid_versions = candidates.filter(
        (F.col("valid_from") <= snapshot_at) & (snapshot_at < F.col("valid_to"))
    )
    latest_versions = valid_versions.groupBy(snapshot_at, "repo_id").agg(
        F.max(F.struct("valid_from", "repo_key", "repo_name")).alias("latest"),
        F.count("*").alias("covering_versions"),
    )
    return latest_versions.select(
        snapshot_at,
        "repo_id",
        "latest.repo_key",
        "latest.repo_name",
        "covering_versions",
    )


def build_rename_log(staged: DataFrame) -> DataFrame:
    """Return every repository name change, classified as a ``transfer`` to another owner, a ``rename`` or ``both``."""
    events = staged.filter(all_not_null("repo_id", "created_at", "repo_name"))
    changes = build_versions(events, "repo_id", "created_at", "repo_name").filter(
        all_not_null("previous_value")
    )
    old_name = F.col("previous_value")
    new_name = F.col("repo_name")
    no_owner = F.lit("")
    same_owner = F.coalesce(extract_repo_owner(old_name), no_owner) == F.coalesce(
        extract_repo_owner(new_name), no_owner
    )
    same_name = extract_repo_short_name(old_name) == extract_repo_short_name(new_name)
    change_kind = (
        F.when(same_name & ~same_owner, "transfer")
        .when(same_owner & ~same_name, "rename")
        .otherwise("both")
    )
    return changes.select(
        "repo_id",
        F.col("valid_from").alias("changed_at"),
        new_name.alias("new_name"),
        old_name.alias("old_name"),
        change_kind.alias("change_kind"),
    )
