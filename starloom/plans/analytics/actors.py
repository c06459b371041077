"""Actor activity over time: sessions and weekly cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.times import to_date, truncate_to_week
from starloom.operators.sessions import find_sessions
from starloom.plans.model.keys import with_actor


def sessions(staged_events: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize each actor's events by inactivity gap and count distinct events and repositories per session."""
    distinct_cols = {"event_count": "event_id", "repo_count": "repo_id"}
    return find_sessions(
        staged_events, "actor_id", "created_at", max_gap_minutes, **distinct_cols
    )


def retention_cohorts(
    facts: DataFrame, dim_actor: DataFrame, staged_events: DataFrame
) -> DataFrame:
    """Compute weekly retention across fact and staged events, with actors cohorted by their first active week."""

    def get_active_weeks(events: DataFrame, actor_col: str, time_col: str) -> DataFrame:
        return events.filter(all_not_null(actor_col, time_col)).select(
            actor_col, truncate_to_week(time_col).alias("week")
        )

    fact_weeks = with_actor(
        get_active_weeks(facts, "actor_key", "event_timestamp").distinct(), dim_actor
    ).drop("actor_key")
    actor_weeks = fact_weeks.unionByName(
        get_active_weeks(staged_events, "actor_id", "created_at")
    ).distinct()
    actor_weeks = actor_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("actor_id"))
    )
    week_offset = (F.datediff(to_date("week"), to_date("cohort_week")) / 7).cast("int")
    weekly_counts = actor_weeks.groupBy(
        "cohort_week", week_offset.alias("week_offset")
    ).agg(F.count("*").alias("active_actors"))
    cohorts = weekly_counts.withColumn(
        "cohort_size", F.max("active_actors").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_actors") / F.col("cohort_size")
    )
