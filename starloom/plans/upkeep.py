"""Table maintenance: vacuum unreferenced builds and compact small files."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import functions as F

from starloom.functions.conditions import null_safe_isin
from starloom.session import create_local_dataframe
from starloom.sources.storage import Folder, remove_if_owned
from starloom.sources.table import Table, unsorted_writes
from starloom.sources.warehouse import TABLE_LAYOUTS, Warehouse

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# Rows take less space once compacted, so a partition may need another rewrite to reach the target file size.
_MAX_REWRITES = 3


@dataclass(frozen=True)
class VacuumReport:
    """Unreferenced folders, split into those removed and those left for the storage system to expire."""

    removed: list[str]
    expendable: list[str]


def vacuum(warehouse: Warehouse, kept_versions: int = 1) -> VacuumReport:
    """Clean up data not referenced by a live version, the ``kept_versions`` before it or an in-progress build.

    Only data written by this process is removed. Data written by other runs is reported but never deleted.
    """
    unused_paths = [
        path
        for table in warehouse.tables(*TABLE_LAYOUTS)
        for path in table.unused_paths(kept_versions)
    ]
    was_removed = {
        path: remove_if_owned(warehouse.spark, path) for path in unused_paths
    }
    report = VacuumReport(
        [path for path in unused_paths if was_removed[path]],
        [path for path in unused_paths if not was_removed[path]],
    )
    logger.info(
        "Removed %d folders; %d more may be expired",
        len(report.removed),
        len(report.expendable),
    )
    return report


def get_file_sizes(table: Table) -> dict[str | None, list[int]]:
    """Return the sizes of a partitioned table's live data files, keyed by partition value as a string."""
    return {
        value: [
            size
            for path in paths
            for size in Folder(table.spark, path).sizes("part-*").values()
        ]
        for value, paths in table.live_partitions().items()
    }


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> set[str | None]:
    """Rewrite partitions whose average file size is under half or over twice the target, and return their values.

    Each rewrite is published atomically, and only if every partition's row count is unchanged.
    """
    rewritten_partitions = set()
    for _ in range(_MAX_REWRITES):
        target_file_counts = {
            value: max(1, round(sum(sizes) / target_bytes))
            for value, sizes in get_file_sizes(table).items()
            if not sum(sizes) / (2 * target_bytes)
            <= len(sizes)
            <= math.ceil(2 * sum(sizes) / target_bytes)
        }
        if not target_file_counts:
            break
        _rewrite_partitions(table, target_file_counts)
        rewritten_partitions.update(target_file_counts)
    logger.info("Compacted %d partitions of %s", len(rewritten_partitions), table.name)
    return rewritten_partitions


def _rewrite_partitions(table: Table, file_counts: dict[str | None, int]) -> None:
    """Rewrite each partition into the given number of files, using one task per file without buffering rows."""
    partition_value = F.col(table.partition_by).cast("string")
    source_df = table.read().filter(null_safe_isin(partition_value, file_counts))
    task_ranges = zip(
        file_counts, accumulate(file_counts.values(), initial=0), file_counts.values()
    )
    # Safe to broadcast: one row per partition, bounded by the number of calendar dates.
    task_ranges_df = F.broadcast(
        create_local_dataframe(
            table.spark, task_ranges, "_value string, _first int, _files int"
        )
    )
    joined_df = source_df.withColumn("_row", F.monotonically_increasing_id()).join(
        task_ranges_df, partition_value.eqNullSafe(F.col("_value"))
    )
    task_id = (F.col("_first") + F.pmod(F.xxhash64("_row"), F.col("_files"))).cast(
        "int"
    )
    with unsorted_writes(table.spark):
        build = table.build(
            joined_df.repartitionById(sum(file_counts.values()), task_id).select(
                source_df.columns
            )
        )
    counts_before, counts_after = (
        dict(df.groupBy(partition_value).count().collect())
        for df in (source_df, build.rows)
    )
    if counts_before != counts_after:
        table.refuse(build, "a partition has another number of rows")
    table.publish(build, replacing=file_counts)
