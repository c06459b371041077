"""Shared scratch storage for jobs whose intermediate results are as large as the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.scratch import create_scratch_folder, scratch_scope

_SPARK_CONF = {
    # Delete shuffle files as soon as a step has written its result, instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let a sort-merge join of two sorted bucketed tables skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A single row can be several megabytes, so limit Arrow batches by byte size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


@contextmanager
def workspace(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope with temporary Spark settings. Only data passed to the yielded function stays on disk."""
    settings = {**_SPARK_CONF, **(settings or {})}
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        with scratch_scope() as keep:
            yield keep
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class BucketedTable:
    """A scratch table bucketed and sorted by a key, so joins and aggregations on that key avoid a shuffle."""

    def __init__(self, df: DataFrame, key: str, partitions: Sequence[str] = ()):
        self._spark = df.sparkSession
        self._key = key
        self._partitions = list(partitions)
        self._folder = create_scratch_folder(self._spark, "table")
        self._name = f"starloom_{self._folder.name.replace('-', '_')}"
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        self._buckets = min(
            int(self._spark.conf.get(conf_key)) for conf_key in conf_keys
        )
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append rows. If ``df`` was shuffled by the key, this writes one file per bucket."""
        writer = (
            df.write.partitionBy(self._partitions)
            .bucketBy(self._buckets, self._key)
            .sortBy(self._key)
        )
        writer.saveAsTable(self._name, "parquet", "append", path=self._folder.path)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.table(self._name)

    def close(self) -> None:
        """Drop the table and delete its files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        self._folder.remove()
