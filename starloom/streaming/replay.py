"""Replay stored data through a streaming job to backfill its table or test the job on a snapshot.

The data is split into several deliveries, out of event-time order. After each delivery, the job resumes from its
checkpoint and processes all available data, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.sources.landing import LandingZone
from starloom.sources.scratch import create_scratch_folder, scratch_scope
from starloom.sources.storage import Folder
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import MAX_BYTES_PER_BATCH

NUM_DELIVERIES = 3


def watch_events(
    spark: SparkSession, path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Return a stream of staged events from the Parquet files under ``path``, including subdirectories."""
    reader = spark.readStream.schema(schemas.STAGED_EVENTS).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.option("maxFileAge", "36500d").parquet(path, recursiveFileLookup=True)


@scratch_scope()
def replay_events(
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
    warehouse: Warehouse,
    events: DataFrame,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all events through a streaming job. Only the columns that the job reads are required."""
    replay_dir = create_scratch_folder(warehouse.spark, "feed")
    delivery = F.pmod(F.monotonically_increasing_id(), F.lit(deliveries))
    events.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        f"{replay_dir.path}/waiting"
    )
    for name in replay_dir.names("waiting/delivery=*"):
        _deliver_file(replay_dir, name)
        job(
            warehouse, watch_events(warehouse.spark, f"{replay_dir.path}/delivered")
        ).awaitTermination()


@scratch_scope()
def replay_files(
    job: Callable[[Warehouse, LandingZone], StreamingQuery],
    warehouse: Warehouse,
    lines: DataFrame,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Rebuild hourly files from archived lines and replay them through a job's landing zone."""
    replay_dir = create_scratch_folder(warehouse.spark, "feed")
    LandingZone(warehouse.spark, f"{replay_dir.path}/waiting").write_lines(lines)
    file_names = replay_dir.names("waiting/*")
    for delivery in range(min(deliveries, len(file_names))):
        for name in file_names[delivery::deliveries]:
            _deliver_file(replay_dir, name)
        job(
            warehouse, LandingZone(warehouse.spark, f"{replay_dir.path}/delivered")
        ).awaitTermination()


def _deliver_file(replay_dir: Folder, name: str) -> None:
    replay_dir.move(name, name.replace("waiting/", "delivered/", 1))
