"""Streaming ingestion: stage files as they land and deduplicate redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.functions.conditions import total
from starloom.operators.duplicates import deduplicate
from starloom.operators.joins import (
    materialize_key_set,
    lookup_join,
    observe_key_ranges,
    prune_by_key_range,
)
from starloom.plans.ingest.parsing import flatten, parse_lines
from starloom.session import create_local_dataframe
from starloom.sources.landing import LandingZone
from starloom.sources.scratch import materialize_with_count
from starloom.sources.table import BatchId, Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import MAX_BYTES_PER_BATCH, start_stream


def stage_files(
    warehouse: Warehouse, landing: LandingZone, every: str | None = None
) -> StreamingQuery:
    """Append each hourly file to ``staged_events`` exactly once, tracked by the checkpoint instead of the load log."""
    events = flatten(parse_lines(landing.watch_lines(MAX_BYTES_PER_BATCH)))
    return start_stream(events, warehouse, "staged_events", Table.append, every=every)


def drop_redeliveries(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first record for each event ID to ``unique_events``, dropping duplicates however late they arrive.

    The target table is the deduplication state: each batch is anti-joined against its IDs, pruned by key range.
    """

    def write_batch(target: Table, batch_df: DataFrame, batch: BatchId) -> None:
        observed_df, id_ranges = observe_key_ranges(batch_df, "event_id")
        incoming_df, rows_read = materialize_with_count(observed_df)
        existing_ids_df = materialize_key_set(
            prune_by_key_range(
                target.read(), incoming_df, "event_id", id_ranges
            ).select("event_id")
        )
        deduplicated_df = deduplicate(
            incoming_df,
            "event_id",
            list(map(F.asc_nulls_last, ("file_date", "created_at"))),
        )
        build = target.build(
            lookup_join(deduplicated_df, existing_ids_df, "event_id", "left_anti")
        )
        counts_table = warehouse.table("dedup_counts")
        if not counts_table.has_batch(batch):
            counts_df = counts_table.read().union(
                create_local_dataframe(
                    warehouse.spark,
                    [(1, rows_read, build.row_count)],
                    counts_table.schema,
                )
            )
            counts_table.replace(
                counts_df.coalesce(1).agg(
                    *(F.sum(name).alias(name) for name in counts_df.columns)
                ),
                batch,
            )
        target.publish(build, replacing=(), batch=batch)

    return start_stream(
        events.select(schemas.STAGED_EVENTS.names),
        warehouse,
        "unique_events",
        write_batch,
        every=every,
    )


def count_dropped_duplicates(warehouse: Warehouse) -> int:
    """Return the number of rows dropped by :func:`drop_redeliveries` across all batches and restarts."""
    return (
        warehouse.read("dedup_counts")
        .agg(total(F.col("rows_read") - F.col("rows_kept")))
        .first()[0]
    )
