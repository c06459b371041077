"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.session import configure_state_store
from starloom.sources.scratch import scratch_scope
from starloom.sources.storage import Folder
from starloom.sources.table import BatchId, Table
from starloom.sources.warehouse import Warehouse

# Maximum input file bytes per micro-batch. A larger backlog is split across several batches.
MAX_BYTES_PER_BATCH = 64 << 30


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    write_batch: Callable[[Table, DataFrame, BatchId], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Write a stream to the ``target`` table, at a trigger interval such as "5 minutes" or until it has caught up.

    ``write_batch`` must commit to the target last and pass the batch id to every table it writes. Spark retries a
    batch if it stopped before checkpointing it as complete; the id identifies the tables that already committed it.
    """
    checkpoint_dir = Folder(warehouse.spark, f"{warehouse.root}/_streams/{target}")

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(
            json.loads(checkpoint_dir.read_text("metadata"))["id"], batch_number
        )
        table = warehouse.table(target)
        if table.has_batch(batch_id):
            skip_batch(batch_df)
        else:
            write_batch(table, batch_df, batch_id)

    configure_state_store(stream_df.sparkSession)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.path)
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def skip_batch(batch_df: DataFrame) -> None:
    """Discard an already committed batch. It must still be fully consumed for stateful operators to commit state."""
    batch_df.write.format("noop").mode("append").save()
