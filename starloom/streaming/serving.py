"""Streaming jobs that maintain the serving-layer aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.conditions import all_not_null, total
from starloom.functions.events import CLOSED, OPENED, STAR, is_action, is_type
from starloom.functions.times import to_date
from starloom.operators.pairing import first_open_and_close, latency_hours
from starloom.plans.quality.quarantine import event_hour, filter_hours
from starloom.sources.table import BatchId, Table
from starloom.sources.upserts import TOMBSTONE_COLUMN, UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import skip_batch, start_stream


def count_hourly_types(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert event and commit counts by event-time hour and event type into ``hourly_type_counts``."""
    counts = events.groupBy(event_hour(), "event_type").agg(
        F.count("*").alias("event_count"),
        total("push_commit_count").alias("commit_count"),
    )
    return start_stream(
        counts, warehouse, "hourly_type_counts", UpsertTable.upsert, "update", every
    )


def pair_pull_requests(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each pull request's open-to-close latency into ``live_pr_latency``.

    The state store holds two timestamps per pull request, paired or not. A row is deleted if a late-arriving close
    event predates the open event.
    """
    pr_times = first_open_and_close(
        events,
        ["repo_id", "pr_number"],
        "created_at",
        is_action(OPENED),
        is_action(CLOSED),
    )
    paired = pr_times.filter(all_not_null("opened_at", "closed_at")).withColumn(
        "latency_hours", latency_hours()
    )
    changes = paired.withColumn(TOMBSTONE_COLUMN, F.isnull("latency_hours"))
    return start_stream(
        changes, warehouse, "live_pr_latency", UpsertTable.upsert, "update", every
    )


def serve_daily_stars(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish ``stars_per_day`` after each batch, excluding hours that are quarantined or have duplicate event ids.

    Stars are aggregated by hour so that an hour can be retracted. Ids are unique within a valid hour, so each batch's
    counts are additive. The null hour is never excluded: it is a single state row with a running total.
    """

    def write_batch(daily_table: Table, batch_df: DataFrame, batch_id: BatchId) -> None:
        hourly_table = warehouse.table("hourly_star_tallies")
        if hourly_table.has_batch(batch_id):
            skip_batch(batch_df)
        else:
            star_count = F.when(
                all_not_null("partition_hour"), F.sum("stars")
            ).otherwise(F.max("stars"))
            by_hour = (
                hourly_table.read().unionByName(batch_df).groupBy("partition_hour")
            )
            hourly_table.replace(
                by_hour.agg(
                    star_count.alias("stars"),
                    F.bool_or("has_repeats").alias("has_repeats"),
                ),
                batch_id,
            )
        quarantined = warehouse.read("quarantine_log").filter(
            all_not_null("partition_hour")
        )
        valid_hours = hourly_table.read().filter(
            ~F.col("has_repeats") & (F.col("stars") > 0)
        )
        daily_stars = filter_hours(
            valid_hours, "partition_hour", quarantined, "left_anti"
        )
        daily_stars = daily_stars.groupBy(to_date("partition_hour").alias("event_date"))
        daily_table.replace(
            daily_stars.agg(F.sum("stars").alias("star_count")), batch_id
        )

    counts_per_id = events.groupBy(
        event_hour(),
        F.when(all_not_null("created_at"), F.col("event_id")).alias("event_id"),
    ).agg(
        F.count_if(is_type(STAR)).alias("stars"),
        (F.count("created_at") > 1).alias("has_repeats"),
    )
    return start_stream(
        counts_per_id.drop("event_id"),
        warehouse,
        "stars_per_day",
        write_batch,
        "update",
        every,
    )
