"""Cache event counts per date and type so that ranking types after an update avoids a full fact table scan.

Published files are immutable, so a date's counts remain valid as long as its partition consists of the same folders,
regardless of which job modified the fact table or where a job was interrupted.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import null_safe_isin
from starloom.session import create_local_dataframe
from starloom.sources.table import Table


def compute_daily_type_counts(fact_table: Table, counts_table: Table) -> DataFrame:
    """Count fact rows per ``date_key`` and type, scanning only the dates that are stale in ``counts_table``."""
    if fact_table.is_adopted:
        return _count_by_date_and_type(fact_table.read())
    live_digests = {
        None if value is None else int(value): sha256(
            "\n".join(sorted(paths)).encode()
        ).hexdigest()
        for value, paths in fact_table.live_partitions().items()
    }
    # Safe to collect and broadcast: both have one row per date, bounded by the date dimension.
    cached_digests = dict(
        counts_table.read().select("date_key", "folders_digest").distinct().collect()
    )
    live_digests_df = F.broadcast(
        create_local_dataframe(
            fact_table.spark,
            live_digests.items(),
            "live_key int, folders_digest string",
        )
    )
    if cached_digests != live_digests:
        stale_keys = {
            key
            for key, digest in live_digests.items()
            if cached_digests.get(key) != digest
        }
        new_counts = _count_by_date_and_type(
            fact_table.read().filter(null_safe_isin("date_key", stale_keys))
        )
        new_counts = new_counts.join(
            live_digests_df, F.col("date_key").eqNullSafe(F.col("live_key"))
        ).drop("live_key")
        counts_table.replace(
            counts_table.read()
            .filter(null_safe_isin("date_key", live_digests.keys() - stale_keys))
            .unionByName(new_counts)
        )
    return counts_table.read().drop("folders_digest")


def _count_by_date_and_type(facts: DataFrame) -> DataFrame:
    return facts.groupBy("date_key", "event_type").agg(
        F.count("*").alias("event_count")
    )
