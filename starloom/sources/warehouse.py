"""The warehouse: a catalog of named tables stored under one root folder."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.sources.storage import Folder
from starloom.sources.table import Table
from starloom.sources.upserts import UpsertTable
from starloom.sources.versions import VersionPointers


class TableLayout(NamedTuple):
    """A table's storage layout. A table with ``keys`` supports upserts and is hashed into ``buckets`` by the first key."""

    schema: StructType
    partition_by: str | None = None
    file_format: str = "parquet"
    keys: tuple[str, ...] = ()
    buckets: int = 1


TABLE_LAYOUTS = {
    "load_log": TableLayout(schemas.LOAD_LOG),
    "type_profile": TableLayout(schemas.TYPE_PROFILE, "file_date", "json"),
    "type_samples": TableLayout(schemas.TYPE_SAMPLES, "file_date", "json"),
    "rejected_lines": TableLayout(schemas.REJECTED_LINES, "file_date"),
    "staged_events": TableLayout(schemas.STAGING_TABLE, "file_date"),
    "accepted_events": TableLayout(schemas.STAGED_EVENTS, "file_date"),
    "quarantined_events": TableLayout(schemas.STAGED_EVENTS, "file_date"),
    "backfilled_events": TableLayout(schemas.STAGED_EVENTS, "file_date"),
    "quarantine_log": TableLayout(schemas.QUARANTINE_LOG),
    "deduplicated_hours": TableLayout(schemas.DEDUPLICATED_HOURS),
    "reconciliation_log": TableLayout(schemas.RECONCILIATION_LOG),
    "dim_date": TableLayout(schemas.DIM_DATE),
    "dim_actor": TableLayout(schemas.DIM_ACTOR),
    "dim_repo": TableLayout(schemas.DIM_REPO),
    "fact_events": TableLayout(schemas.FACT_EVENTS, "date_key"),
    "unserved_dates": TableLayout(schemas.UNSERVED_DATES),
    "weekly_active_repos": TableLayout(schemas.WEEKLY_ACTIVE_REPOS),
    "pr_merge_latency": TableLayout(schemas.PR_MERGE_LATENCY),
    "top_event_types": TableLayout(schemas.TOP_EVENT_TYPES),
    "stars_per_day": TableLayout(schemas.STARS_PER_DAY),
    "daily_type_counts": TableLayout(schemas.DAILY_TYPE_COUNTS),
    "daily_sketches": TableLayout(schemas.DAILY_SKETCHES),
    # Maintained by streaming jobs.
    "unique_events": TableLayout(schemas.STAGED_EVENTS, "file_date"),
    "dedup_counts": TableLayout(schemas.DEDUP_COUNTS),
    "repeated_ids": TableLayout(
        schemas.REPEATED_IDS, keys=("partition_hour", "event_id")
    ),
    "live_quarantine_log": TableLayout(
        schemas.LIVE_QUARANTINE_LOG, keys=("partition_hour",)
    ),
    "live_actors": TableLayout(schemas.LIVE_ACTORS, keys=("actor_id",), buckets=32),
    "repo_sightings": TableLayout(schemas.REPO_OBSERVATIONS, "shelf"),
    "live_repo_versions": TableLayout(
        schemas.LIVE_REPO_VERSIONS, keys=("repo_id", "version_number"), buckets=32
    ),
    "hourly_type_counts": TableLayout(
        schemas.HOURLY_TYPE_COUNTS, keys=("partition_hour", "event_type")
    ),
    "live_pr_latency": TableLayout(
        schemas.LIVE_PR_LATENCY, keys=("repo_id", "pr_number")
    ),
    "hourly_star_tallies": TableLayout(schemas.HOURLY_STAR_COUNTS),
}

STAR_SCHEMA = ("dim_date", "dim_actor", "dim_repo", "fact_events")

# These tables reference each other, so they share a version pointer and are committed together.
_MODEL_TABLES = {*STAR_SCHEMA, "unserved_dates"}


class Warehouse:
    """The tables under one root folder. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str) -> Table:
        """Open a table at its live version."""
        return self.tables(name)[0]

    def tables(self, *names: str) -> list[Table]:
        """Open several tables. Star schema tables are opened at the same commit, so their keys are consistent."""
        model_pointers = (
            VersionPointers(self.spark, f"{self.root}/star_schema")
            if _MODEL_TABLES.intersection(names)
            else None
        )

        def open_table(name: str) -> Table:
            layout = TABLE_LAYOUTS[name]
            path = f"{self.root}/{name}"
            if layout.keys:
                return UpsertTable(
                    self.spark, path, layout.schema, layout.keys, layout.buckets
                )
            pointers = model_pointers if name in _MODEL_TABLES else None
            return Table(
                self.spark,
                path,
                layout.schema,
                layout.partition_by,
                layout.file_format,
                pointers,
            )

        return list(map(open_table, names))

    def read(self, name: str) -> DataFrame:
        """Read the live version of a table."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List the existing tables in pipeline order, from the raw layer to the serving layer."""
        return [table.name for table in self._existing()]

    def create_views(self) -> list[str]:
        """Register each existing table as a temp view of the same name, pinned to its current version."""
        existing_tables = self._existing()
        for table in existing_tables:
            table.read().createOrReplaceTempView(table.name)
        return [table.name for table in existing_tables]

    def _existing(self) -> list[Table]:
        candidates = _MODEL_TABLES.union(Folder(self.spark, self.root).names("*"))
        return [
            table
            for table in self.tables(
                *(name for name in TABLE_LAYOUTS if name in candidates)
            )
            if table.version
        ]
