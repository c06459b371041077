"""Parquet tables with atomic commits: write a build to a new folder, then publish it with one small pointer file.

    staged_events/
      data/build=00000002-5f0c.../file_date=2025-01-08/part-....parquet
      versions/00000002.json        lists the live folders
      discarded/build=00000002-9a1e...        marks a build orphaned by an interrupted run

Published files are immutable. Readers therefore get snapshot isolation, a job can read the table that it
overwrites, and a job that fails before committing leaves the table unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple, NoReturn

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.conditions import null_safe_isin
from starloom.session import create_local_dataframe
from starloom.sources.storage import Folder, OwnedFolder
from starloom.sources.versions import VersionPointers, StaleBuildError, Version

# The folder name that Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A task sorts its remaining rows by partition once it has opened this many files.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class BuildRefusedError(RuntimeError):
    """A build failed validation and was discarded. The live table is unchanged."""

    def __init__(self, table_name: str, reason: str):
        super().__init__(f"The new {table_name} was refused: {reason}")
        self.table_name = table_name


class BatchId(NamedTuple):
    """Identifies a micro-batch of a stream."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Build:
    """A staged write to a table. ``rows`` reads the data back, including any columns outside the table schema."""

    folder: OwnedFolder
    base_version: int
    row_count: int
    rows: DataFrame


class Table:
    """A handle to a stored table. It sees the version that was live when it was opened, plus its own writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        pointers: VersionPointers | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self.name = self._folder.path.rpartition("/")[2]
        self._data_path = f"{self._folder.path}/data"
        self._pointers = pointers or VersionPointers(spark, path)
        self._live = self._pointers.live.get(self.name, Version())

    @property
    def version(self) -> int:
        """The number of published changes; 0 if the table does not exist yet."""
        return self._live.number

    @property
    def properties(self) -> Mapping[str, int | str]:
        """Table properties set at publish time. Each persists across versions until it is overwritten."""
        return self._live.properties

    @property
    def is_adopted(self) -> bool:
        """Whether the live version references external files."""
        return self._live.adopted_path is not None

    def live_paths(self) -> list[str]:
        """List the data folders of the live version, excluding adopted external files."""
        paths = []
        for build, partitions in self._live.partitions_by_build.items():
            root = f"{self._data_path}/{build}"
            paths += (
                [f"{root}/{name}" for name in partitions]
                if build in self._live.partly_replaced
                else [root]
            )
        return paths

    def live_partitions(self) -> dict[str | None, list[str]]:
        """Map each partition value, as a string, to its live folders."""
        paths_by_value = defaultdict(list)
        for build, partitions in self._live.partitions_by_build.items():
            for name in partitions:
                value = name.partition("=")[2]
                paths_by_value[None if value == _NULL_PARTITION else value].append(
                    f"{self._data_path}/{build}/{name}"
                )
        return dict(paths_by_value)

    def unused_paths(self, kept_versions: int = 1) -> list[str]:
        """List unreferenced build and partition paths.

        The latest version, the ``kept_versions`` versions before it and any in-progress builds are retained.
        """
        data_folder = Folder(self.spark, self._data_path)
        # List builds before reading the pointers, so that one published in between is not reported as unused.
        builds = data_folder.names("build=*")
        discarded = self._discarded_builds()
        retained = list(islice(self._pointers.history(self.name), kept_versions + 1))
        referenced = defaultdict(set)
        for version in retained:
            for build, partitions in version.partitions_by_build.items():
                referenced[build].update(partitions)
        unused = []
        for build in builds:
            if build in referenced:
                unused += [
                    name
                    for name in data_folder.names(f"{build}/*=*")
                    if name.partition("/")[2] not in referenced[build]
                ]
            elif build in discarded or build < _format_build_prefix(
                retained[0].number + 1 if retained else 1
            ):
                unused.append(build)
        return [f"{self._data_path}/{name}" for name in unused]

    def unpublished_builds(self) -> list[str]:
        """List the builds that are based on the live version and can still be published."""
        started_builds = Folder(self.spark, self._data_path).names(
            f"{_format_build_prefix(self.version + 1)}*"
        )
        return sorted(set(started_builds) - self._discarded_builds())

    def discard_unpublished(self) -> list[str]:
        """Mark builds from interrupted runs as discarded. Only the table's single writer may call this."""
        orphaned_builds = self.unpublished_builds()
        for build in orphaned_builds:
            self._folder.create_text(f"discarded/{build}", "")
        return orphaned_builds

    def has_batch(self, batch: BatchId) -> bool:
        """Check whether a micro-batch has already been committed."""
        return batch.number <= self._live.batches_by_stream.get(batch.stream_id, -1)

    def read(self) -> DataFrame:
        """Read the live version. The result is empty if the table does not exist yet."""
        return self._scan()

    def _scan(self) -> DataFrame:
        dfs = []
        if self._live.adopted_path:
            dfs.append(
                self.spark.read.schema(self.schema).parquet(self._live.adopted_path)
            )
        if paths := self.live_paths():
            dfs.append(
                self.spark.read.load(
                    paths, self.file_format, self.schema, basePath=self._data_path
                )
            )
        if not dfs:
            return create_local_dataframe(self.spark, [], self.schema)
        first_df, *other_dfs = (df.select(self.schema.names) for df in dfs)
        return first_df.unionByName(*other_dfs) if other_dfs else first_df

    def build(self, df: DataFrame) -> Build:
        """Write rows to a new folder that is invisible to readers until it is published."""
        schema_columns = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ]
        df = df.select(
            *schema_columns,
            *(name for name in df.columns if name not in self.schema.names),
        )
        folder = OwnedFolder(
            self.spark, self._data_path, _format_build_prefix(self.version + 1)
        )
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        try:
            observed_df.write.save(
                folder.path, self.file_format, partitionBy=self.partition_by
            )
        except Exception:
            folder.remove()
            raise
        written_df = self.spark.read.load(
            folder.path, self.file_format, df.schema
        ).select(df.columns)
        return Build(folder, self.version, observation.get["rows"], written_df)

    def publish(
        self,
        build: Build,
        replacing: Iterable | None = None,
        batch: BatchId | None = None,
        **properties: int | str,
    ) -> Build:
        """Commit a build atomically.

        It overwrites the whole table or, if ``replacing`` is given, only those partition values.
        The same commit records ``properties`` and the micro-batch ID, which allows a replayed batch to be
        detected.
        """
        publish_atomically(
            {self: self.version_with(build, replacing, batch, **properties)}
        )
        return build

    def version_with(
        self,
        build: Build,
        replacing: Iterable | None = None,
        batch: BatchId | None = None,
        **properties: int | str,
    ) -> Version:
        """Return the version that :meth:`publish` would commit."""
        if build.base_version != self.version or self._folder.names(
            f"discarded/{build.folder.name}"
        ):
            raise StaleBuildError(
                f"{self._folder.path} has moved on since {build.folder.name} was built"
            )
        retained = (
            Version()
            if replacing is None
            else self._without_partitions(list(replacing))
        )
        builds = dict(retained.partitions_by_build)
        if build.row_count:
            builds[build.folder.name] = (
                build.folder.names("*=*") if self.partition_by else []
            )
        batches = {**self._live.batches_by_stream, **dict([batch] if batch else [])}
        properties = self._live.properties | properties
        return replace(
            retained,
            partitions_by_build=builds,
            batches_by_stream=batches,
            properties=properties,
        )

    def refuse(self, build: Build, reason: str) -> NoReturn:
        """Delete a build from this run that failed validation and raise :class:`BuildRefusedError`."""
        build.folder.remove()
        raise BuildRefusedError(self.name, reason)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> Build:
        """Overwrite the whole table."""
        return self.publish(self.build(df), batch=batch)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> Build:
        """Append rows without rewriting existing data."""
        return self.publish(self.build(df), replacing=(), batch=batch)

    def append_folding(
        self,
        df: DataFrame,
        max_builds: int,
        batch: BatchId | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        **properties: int | str,
    ) -> Build:
        """Append rows and, in the same commit, apply ``compact`` to partitions spanning at least ``max_builds`` builds.

        This bounds the number of files and pointer entries per partition, however often a stream appends.
        """
        fragmented_partitions = [
            value
            for value, paths in self.live_partitions().items()
            if len(paths) >= max_builds
        ]
        if fragmented_partitions:
            fragmented_df = self._scan().filter(
                null_safe_isin(
                    F.col(self.partition_by).cast("string"), fragmented_partitions
                )
            )
            df = compact(fragmented_df).unionByName(df)
        return self.publish(
            self.build(df.hint("rebalance", self.partition_by)),
            fragmented_partitions,
            batch,
            **properties,
        )

    def replace_partitions(self, df: DataFrame, partition_values: Iterable) -> Build:
        """Write rows and drop the existing data in the given partitions, even those that receive no new rows."""
        return self.publish(self.build(df), replacing=partition_values)

    def adopt(self, parquet_path: str) -> None:
        """Make the table a shallow clone of existing Parquet files. The source files are never modified."""
        publish_atomically({self: Version(adopted_path=str(parquet_path))})

    def _discarded_builds(self) -> set[str]:
        return {
            name.removeprefix("discarded/")
            for name in self._folder.names("discarded/build=*")
        }

    def _without_partitions(self, partition_values: list) -> Version:
        if partition_values and (self._live.adopted_path or not self.partition_by):
            raise ValueError(
                f"{self._folder.path} is not stored by partition; replace it as a whole"
            )
        dropped_partitions = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partition_values
        }
        builds = {}
        partly_replaced = set(self._live.partly_replaced)
        for build, partitions in self._live.partitions_by_build.items():
            if dropped_partitions.isdisjoint(partitions):
                builds[build] = partitions
            elif remaining := sorted(set(partitions) - dropped_partitions):
                builds[build] = remaining
                partly_replaced.add(build)
        return replace(
            self._live,
            partitions_by_build=builds,
            partly_replaced=sorted(partly_replaced & set(builds)),
        )


def publish_atomically(versions: Mapping[Table, Version]) -> None:
    """Publish new table versions in a single atomic commit. The tables must have been opened together."""
    (pointers,) = {table._pointers for table in versions}
    changes = {
        table: replace(version, number=table.version + 1)
        for table, version in versions.items()
        if not table.version or replace(version, number=table.version) != table._live
    }
    if changes:
        pointers.switch({table.name: version for table, version in changes.items()})
    for table, version in changes.items():
        table._live = version


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Skip the pre-write sort for tasks whose rows all belong to one partition.

    Otherwise Spark sorts the rows by partition first, buffering them uncompressed at many times the output file size.
    """
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_KEY, None)
    spark.conf.set(_MAX_FILE_WRITERS_KEY, "2")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_FILE_WRITERS_KEY)
        else:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_value)


def _format_build_prefix(version: int) -> str:
    return f"build={version:08d}-"
