"""Merge-on-read tables for streaming upserts, where a full rewrite after every micro-batch would be too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.operators.duplicates import first_per_key
from starloom.operators.joins import materialize_key_set_with_metric
from starloom.sources.table import BatchId, Table

# A change record with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "withdrawn"

# Number of appends a partition can accumulate before it is compacted.
MAX_BUILDS = 32

_METADATA_COLUMNS = {
    "sequence": schemas.LONG,
    TOMBSTONE_COLUMN: schemas.BOOLEAN,
    "bucket": schemas.INT,
}


class UpsertTable(Table):
    """A table with one row per key. Changes are appended, and reads return the latest record for each key.

    Rows are hash-partitioned on the first key into ``buckets`` folders, so a lookup scans only the buckets it needs.
    A bucket is compacted once it accumulates ``max_builds`` sets of changes, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = 1,
        max_builds: int = MAX_BUILDS,
    ):
        super().__init__(
            spark, path, schemas.struct(*schema, **_METADATA_COLUMNS), "bucket"
        )
        self.keys = list(keys)
        self.buckets = buckets
        self.max_builds = max_builds

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, which must hold leading key columns."""
        changes_df = self._scan()
        if matching is not None:
            matching, bucket_ids = materialize_key_set_with_metric(
                matching, F.collect_set(self._bucket())
            )
            if self._is_bucketed():
                changes_df = changes_df.filter(
                    F.col("bucket").isin(list(bucket_ids or []))
                )
            lookup_df = matching.toDF(*(f"wanted_{name}" for name in matching.columns))
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"wanted_{name}"))
                for name in matching.columns
            ]
            changes_df = changes_df.join(lookup_df, join_conditions, "left_semi")
        return self._current(changes_df).drop(*_METADATA_COLUMNS)

    def upsert(
        self,
        changes_df: DataFrame,
        batch: BatchId | None = None,
        **properties: int | str,
    ) -> None:
        """Atomically insert, update or delete one row per key. A batch that is already committed is skipped.

        If the table was written with a different bucket count, it is rebucketed in a full rewrite.
        """
        if batch and self.has_batch(batch):
            return
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes_df.columns
            else F.lit(False)
        )
        metadata_columns = {
            "sequence": F.lit(self.version + 1),
            TOMBSTONE_COLUMN: is_deleted,
            "bucket": self._bucket(),
        }
        changes_df = changes_df.withColumns(metadata_columns)
        properties = {**properties, "buckets": self.buckets}
        if self._is_bucketed():
            self.append_folding(
                changes_df, self.max_builds, batch, self._current, **properties
            )
        else:
            rebucketed_df = self._current(
                self._scan().unionByName(changes_df)
            ).withColumn("bucket", self._bucket())
            self.publish(
                self.build(rebucketed_df.hint("rebalance", "bucket")),
                batch=batch,
                **properties,
            )

    def _is_bucketed(self) -> bool:
        return not self.version or self.properties.get("buckets") == self.buckets

    def _bucket(self) -> Column:
        key_field = self.schema[self.keys[0]]
        return F.pmod(
            F.hash(F.col(key_field.name).cast(key_field.dataType)), F.lit(self.buckets)
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(changes_df, self.keys, [F.desc("sequence")]).filter(
            ~F.col(TOMBSTONE_COLUMN)
        )
