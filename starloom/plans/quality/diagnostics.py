"""Diagnostic reports for investigating failed checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import FAIL, total
from starloom.functions.times import truncate_to_hour
from starloom.operators.duplicates import count_per_key, split_duplicates
from starloom.operators.intervals import find_overlapping_pairs

LOGIN_SEPARATOR = " | "


def find_duplicate_actors(dim_actor: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most duplicated actors with their logins and the total number of extra rows across all actors."""
    duplicates = count_per_key(dim_actor, "actor_id").filter(F.col("copies") > 1)
    top_duplicates = duplicates.orderBy(F.desc("copies"), "actor_id").limit(limit)
    login_counts = count_per_key(
        dim_actor.join(F.broadcast(top_duplicates), "actor_id", "left_semi"),
        "actor_id",
        "actor_login",
    )
    login = F.col("actor_login")
    repeated_login = F.concat(
        login,
        F.repeat(
            F.concat(F.lit(LOGIN_SEPARATOR), login), (F.col("copies") - 1).cast("int")
        ),
    )
    sorted_logins = F.sort_array(
        F.collect_list(F.struct(login, repeated_login.alias("text")))
    )["text"]
    summary = login_counts.groupBy("actor_id").agg(
        total("copies").alias("row_count"),
        F.when(F.count(login) > 0, F.array_join(sorted_logins, LOGIN_SEPARATOR)).alias(
            "logins_seen"
        ),
    )
    total_extra_rows = duplicates.agg(total(F.col("copies") - 1)).scalar()
    return summary.withColumn("total_extra_rows", total_extra_rows).orderBy(
        F.desc("row_count"), "actor_id"
    )


def find_overlapping_repo_versions(dim_repo: DataFrame) -> DataFrame:
    """Return every pair of overlapping versions per repository. The ``_a`` version has the smaller key."""
    pairs = find_overlapping_pairs(
        dim_repo.select("repo_key", "repo_id", "repo_name", "valid_from", "valid_to"),
        "repo_id",
    )
    columns_by_prefix = {
        "key": "repo_key",
        "name": "repo_name",
        "from": "valid_from",
        "to": "valid_to",
    }

    def flatten_version(version: Column, suffix: str) -> list[Column]:
        return [
            version[column].alias(f"{prefix}_{suffix}")
            for prefix, column in columns_by_prefix.items()
        ]

    return pairs.select(
        "repo_id",
        *flatten_version(F.least("one", "other"), "a"),
        *flatten_version(F.greatest("one", "other"), "b"),
    )


def classify_duplicate_events(staged: DataFrame) -> DataFrame:
    """Classify each duplicate event id as redelivery (identical), restamped (only timestamps differ) or conflict."""
    _, duplicates = split_duplicates(
        staged.select(schemas.STAGED_EVENTS.names).drop("file_date"), "event_id"
    )
    content = F.struct(
        *duplicates.drop("event_id", "created_at", "copies").columns
    ).alias("content")
    variants = duplicates.select("event_id", "copies", "created_at", content).distinct()
    variant_counts = variants.groupBy("event_id", "copies").agg(
        F.count("*").alias("variants"),
        F.count_distinct(F.struct(truncate_to_hour("created_at"))).alias("hours"),
        F.count_distinct("content").alias("contents"),
    )
    classification = F.when(F.col("variants") == 1, "redelivery").when(
        F.col("contents") == 1, "restamped"
    )
    return variant_counts.select(
        "event_id",
        "copies",
        "variants",
        "hours",
        classification.otherwise("conflict").alias("verdict"),
        (F.col("copies") > F.col("hours")).alias("trips_quarantine"),
    )


def find_failure_streaks(check_log: DataFrame) -> DataFrame:
    """Return each check's streaks of consecutive failures, with the largest absolute difference and recovery time.

    Window partitions hold one row per check run, so their size depends on the schedule rather than data volume.
    """
    is_failure = F.col("status") == FAIL
    runs = check_log.groupBy("check_name", "run_ts").agg(
        F.bool_or(is_failure).alias("failed"),
        F.max(F.when(is_failure, F.abs("row_diff"))).alias("diff"),
    )
    run_window = Window.partitionBy("check_name").orderBy("run_ts")
    runs = runs.withColumns(
        {
            "passes_before": F.count_if(~F.col("failed")).over(run_window),
            "next_run": F.lead("run_ts").over(run_window),
        }
    )
    streaks = (
        runs.filter("failed")
        .groupBy("check_name", "passes_before")
        .agg(
            F.min("run_ts").alias("failing_since"),
            F.max("run_ts").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
            F.max_by("next_run", "run_ts").alias("recovered_at"),
            F.max("diff").alias("worst_diff"),
        )
    )
    return streaks.drop("passes_before")
