"""Event volume analytics: activity cube and hourly anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, total
from starloom.functions.events import type_or_unknown
from starloom.functions.times import truncate_to_hour, truncate_to_week
from starloom.operators.calendar import hours_spanned
from starloom.plans.model.keys import with_actor
from starloom.plans.quality.reconciliation import mark_quarantined
from starloom.sources.scratch import materialize

# An hour is anomalous if it differs by more than ANOMALY_FACTOR from that hour's median over the prior BASELINE_DAYS.
BASELINE_DAYS = 7
ANOMALY_FACTOR = 2


def build_activity_cube(facts: DataFrame, dim_actor: DataFrame) -> DataFrame:
    """Cube row, actor and commit counts by week, event type and actor class. A null dimension marks a subtotal."""
    week = truncate_to_week("event_timestamp").alias("week_start")
    event_type = type_or_unknown("event_type").alias("event_type")
    per_actor = facts.filter(all_not_null("event_timestamp")).groupBy(
        week, event_type, "actor_key"
    )
    per_actor = per_actor.agg(
        F.count("*").alias("fact_rows"), total("push_commit_count").alias("commits")
    )
    actor_class = (
        F.when(F.col("is_bot"), "bot")
        .when(~F.col("is_bot"), "human")
        .otherwise("unknown")
    )
    classified = with_actor(per_actor, dim_actor, "is_bot", how="left").withColumn(
        "actor_class", actor_class
    )
    return classified.cube("week_start", "event_type", "actor_class").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.count_distinct("actor_id").alias("actors"),
        F.sum("commits").alias("commits"),
    )


def count_events_per_hour(facts: DataFrame) -> DataFrame:
    """Count distinct events per ``partition_hour`` as ``event_count``. Hours without events are omitted."""
    by_hour = facts.filter(all_not_null("event_timestamp")).groupBy(
        truncate_to_hour("event_timestamp").alias("partition_hour")
    )
    return by_hour.agg(F.count_distinct("event_id").alias("event_count"))


def detect_volume_anomalies(facts: DataFrame, quarantine_log: DataFrame) -> DataFrame:
    """Compare each hour after the first week with the median volume of the same hour over the previous seven days."""
    hourly_counts = materialize(count_events_per_hour(facts))
    hours = (
        hours_spanned(hourly_counts, "partition_hour")
        .join(hourly_counts, "partition_hour", "left")
        .fillna(0)
    )
    baseline_window = (
        Window.partitionBy(F.hour("partition_hour"))
        .orderBy("partition_hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    hours = hours.withColumn(
        "earlier", F.sort_array(F.collect_list("event_count").over(baseline_window))
    )
    count = F.col("event_count")
    baseline = F.get("earlier", BASELINE_DAYS // 2)
    verdict = (
        F.when(baseline == 0, "no_baseline")
        .when(count * ANOMALY_FACTOR < baseline, "low")
        .when(count > baseline * ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    classified = hours.filter(F.size("earlier") == BASELINE_DAYS)
    classified = classified.select(
        "partition_hour", count, baseline.alias("baseline"), verdict.alias("verdict")
    )
    return mark_quarantined(classified, quarantine_log)
