"""Streaming data quality check that quarantines hours with duplicate event ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.duplicates import count_per_key
from starloom.plans.quality.quarantine import DUPLICATE_EVENT_ID, event_hour
from starloom.sources.scratch import materialize
from starloom.sources.table import BatchId
from starloom.sources.upserts import UpsertTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import start_stream


def quarantine_hours(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add an hour to ``live_quarantine_log`` as soon as it has a duplicate event id, and keep its counts updated.

    Counts are held in Spark's state store, which rolls back on a batch retry, so retried rows are not duplicates.
    """

    def write_batch(
        quarantine_log: UpsertTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        batch_df = materialize(batch_df)
        duplicates_table = warehouse.table("repeated_ids")
        duplicates_table.upsert(batch_df, batch_id)
        hourly_counts = (
            duplicates_table.read(matching=batch_df.select("partition_hour").distinct())
            .groupBy("partition_hour")
            .agg(
                F.lit(DUPLICATE_EVENT_ID).alias("reason"),
                F.count("*").alias("detail_count"),
                F.sum(F.col("copies") - 1).alias("extra_rows"),
            )
        )
        quarantine_log.upsert(hourly_counts, batch_id)

    duplicates = count_per_key(events, event_hour(), "event_id").filter(
        F.col("copies") > 1
    )
    return start_stream(
        duplicates, warehouse, "live_quarantine_log", write_batch, "update", every
    )
