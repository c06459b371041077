"""Build the event fact table from staged events and their dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.times import to_date
from starloom.operators.as_of import Timelines, as_of_join
from starloom.operators.joins import lookup_join


def with_surrogate_keys(
    events: DataFrame, actors: DataFrame, repos: Timelines
) -> DataFrame:
    """Add ``actor_key`` and the ``repo_key`` valid at ``created_at``. Unmatched keys are null."""
    return lookup_join(
        as_of_join(events, repos, "created_at"),
        actors.select("actor_id", "actor_key"),
        "actor_id",
    )


def select_fact_columns(keyed_events: DataFrame) -> DataFrame:
    """Project events to the fact table schema. The input must have all three dimension key columns."""
    return keyed_events.withColumnRenamed("created_at", "event_timestamp").select(
        schemas.FACT_EVENTS.names
    )


def fact_events(
    events: DataFrame, actors: DataFrame, repos: Timelines, dim_date: DataFrame
) -> DataFrame:
    """Build exactly one fact row per event. ``actors`` must have one row per ``actor_id``."""
    # The date dimension is safe to broadcast: it has 365 rows a year regardless of event volume.
    dates = F.broadcast(dim_date.select("full_date", "date_key"))
    return select_fact_columns(
        with_surrogate_keys(events, actors, repos).join(
            dates, to_date("created_at") == F.col("full_date"), "left"
        )
    )


def repartition_by_date(facts: DataFrame) -> DataFrame:
    """Rebalance fact rows by ``date_key`` to write few files per date while splitting large dates across tasks."""
    return facts.hint("rebalance", "date_key")
