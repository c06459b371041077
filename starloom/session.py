"""Spark session configuration and session-level helpers."""

from __future__ import annotations

import contextvars
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Streaming state retains every event ID and outgrows executor memory, so it is stored on disk in RocksDB.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These settings do not affect results, but large runs need them to perform well.
SETTINGS = {
    **STATE_STORE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide hot keys from AQE skew handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join, which avoids sorting the events, if every dimension partition is smaller than this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above this many paths Spark launches a listing task per path. A week of hourly files lists faster on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Reuse generated code across pipeline steps and streaming query restarts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_PARALLEL_JOBS = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_cluster_session(spark: SparkSession) -> bool:
    """Return whether the session runs on a cluster rather than in local mode."""
    return not spark.sparkContext.master.startswith("local")


def configure_state_store(spark: SparkSession) -> None:
    """Apply state store defaults to an externally created cluster session, preserving values already set."""
    for key, value in STATE_STORE_SETTINGS.items():
        if is_cluster_session(spark) and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_logging() -> None:
    """Enable INFO-level console logging for applications that do not configure logging themselves."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Convert a few Python rows, such as log entries, into a DataFrame whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``jobs``. All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
