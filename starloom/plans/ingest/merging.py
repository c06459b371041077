"""Upsert newly landed events into the staging table by event id."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import total
from starloom.operators.calendar import distinct_dates
from starloom.operators.duplicates import count_per_key, deduplicate
from starloom.operators.joins import (
    materialize_key_set,
    lookup_join,
    observe_key_ranges,
    prune_by_key_range,
)
from starloom.plans.ingest.parsing import flatten, parse_lines
from starloom.plans.ingest.staging import read_date_partitions
from starloom.sources.scratch import materialize
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def merge_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert incoming events, replacing all staged rows with the same id in any date partition.

    Incoming events are deduplicated to the latest by file hour, then line. Only partitions with replaced rows are
    rewritten, in one atomic commit. Return the incoming ids, each with its ``merge_action``.
    """
    staging = warehouse.table("staged_events")
    events, id_ranges = observe_key_ranges(
        flatten(parse_lines(lines), "line_id"), "event_id"
    )
    # Compare hours as strings, with null as "", so the range also covers missing hours.
    hour_str = F.coalesce(F.col("file_hour").cast("string"), F.lit(""))
    hour_bounds = Observation()
    batch = materialize(
        events.observe(
            hour_bounds, F.min(hour_str).alias("first"), F.max(hour_str).alias("last")
        )
    )
    incoming = deduplicate(
        batch, "event_id", [F.desc("file_hour"), F.desc("line_id")]
    ).drop("line_id")
    incoming_ids = materialize_key_set(batch.select("event_id").distinct())
    candidates = prune_by_key_range(staging.read(), batch, "event_id", id_ranges)
    matched = lookup_join(candidates, incoming_ids, "event_id", "left_semi")
    in_delivered_hours = hour_str.between(
        hour_bounds.get["first"], hour_bounds.get["last"]
    ).alias("in_delivered_hours")
    matched = materialize(
        count_per_key(matched, "event_id", "file_date", in_delivered_hours)
    )

    unchanged_ids = _find_unchanged_ids(staging, incoming, matched)
    stale_keys = materialize_key_set(
        lookup_join(matched, unchanged_ids, "event_id", "left_anti").drop(
            "in_delivered_hours"
        )
    )
    stale_dates = distinct_dates(stale_keys, "file_date")
    retained_rows = lookup_join(
        read_date_partitions(staging, stale_dates), stale_keys, "event_id", "left_anti"
    )
    staging.replace_partitions(
        retained_rows.unionByName(
            lookup_join(incoming, unchanged_ids, "event_id", "left_anti")
        ),
        stale_dates,
    )
    logger.info("The merge rewrote %d staged dates", len(stale_dates))

    updated_ids = matched.select(
        "event_id", F.lit("updated").alias("merge_action")
    ).distinct()
    return incoming_ids.join(updated_ids, "event_id", "left").fillna(
        {"merge_action": "inserted"}
    )


def _find_unchanged_ids(
    staging: Table, incoming: DataFrame, matched: DataFrame
) -> DataFrame:
    """Return the ids whose only staged row equals the incoming row, so their write can be skipped.

    Equal rows come from the same hourly file, so rows outside the batch's hour range are not read for comparison.
    """
    candidate_keys = matched.groupBy("event_id").agg(
        F.min("file_date").alias("file_date"),
        ((total("copies") == 1) & F.bool_and("in_delivered_hours")).alias(
            "may_be_equal"
        ),
    )
    candidate_keys = materialize_key_set(
        candidate_keys.filter("may_be_equal").drop("may_be_equal")
    )
    new_rows, existing_rows = (
        lookup_join(df, candidate_keys, candidate_keys.columns, "left_semi").select(
            schemas.STAGING_TABLE.names
        )
        for df in (
            incoming,
            read_date_partitions(staging, distinct_dates(candidate_keys, "file_date")),
        )
    )
    return materialize_key_set(new_rows.intersect(existing_rows).select("event_id"))
