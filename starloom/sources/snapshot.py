"""Snapshots: a folder with one ``NAME.parquet`` per exported table.

Reports read a snapshot directly. Jobs that modify tables run in a sandbox, a new warehouse in the shared
scratch space that starts as a copy of the snapshot, so the snapshot itself is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.sources.landing import LandingZone
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.warehouse import Warehouse

SCHEMAS = {
    "raw_lines": schemas.RAW_LINES,
    "staged_events": schemas.STAGED_EVENTS,
    "prior_fact_events": schemas.FACT_EVENTS,
    "prior_dim_actor": schemas.DIM_ACTOR,
    "prior_dim_repo": schemas.DIM_REPO,
    "load_log": schemas.LOAD_LOG,
    "quarantine_log": schemas.QUARANTINE_LOG,
    "reconciliation_log": schemas.RECONCILIATION_LOG,
}

# Marks the model tables that were built before the snapshot's staged events arrived.
_PRIOR_BUILD_PREFIX = "prior_"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table, using its declared schema if it has one."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", SCHEMAS.get(name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named snapshot tables."""
    return [read_table(spark, data_dir, name) for name in names]


def create_sandbox(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Create a scratch warehouse containing copies of only the named tables."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
    for name in names:
        table = warehouse.table(name.removeprefix(_PRIOR_BUILD_PREFIX))
        if name == "staged_events":
            table.replace(
                read_table(spark, data_dir, name).withColumn("file_hour", F.lit(None))
            )
        else:
            table.adopt(f"{data_dir}/{name}.parquet")
    return warehouse


def restore_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Create a scratch landing zone and restore the snapshot's raw lines to their original hourly files."""
    landing = LandingZone(spark, create_scratch_folder(spark, "landing").path)
    landing.write_lines(read_table(spark, data_dir, "raw_lines"))
    return landing
