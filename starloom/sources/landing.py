"""The landing zone: a folder of gzipped JSON-lines files, one per UTC hour of delivery.

Gzip is not splittable, so each file is read and written by a single task. A large hour may therefore land as a
folder with the same name as the file, containing numbered part files:

    2025-01-08-2.json.gz
    2025-01-08-3.json.gz/part-00000.gz
    2025-01-08-3.json.gz/part-00001.gz
"""

from __future__ import annotations

import logging
import math
import posixpath
import re
from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime
from functools import partial
from itertools import accumulate, groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.conditions import zero_if_null
from starloom.functions.times import to_date
from starloom.session import run_in_parallel, create_local_dataframe
from starloom.sources.storage import Folder, OwnedFolder

logger = logging.getLogger(__name__)

# Files are named YYYY-MM-DD-H.json.gz. The hour is not zero-padded, so names do not sort chronologically.
FILE_SUFFIX = ".json.gz"
_HOURLY_FILE_GLOB = (
    "[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9]-{[0-9],1[0-9],2[0-3]}" + FILE_SUFFIX
)
_PART_PREFIX = "part-"
_FILE_OR_PART_GLOB = f"{{{_HOURLY_FILE_GLOB},{_PART_PREFIX}*}}"

# Unicode whitespace characters plus the four ASCII separators.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"

# Target compressed bytes per parsing task: about 128 MB uncompressed.
BYTES_PER_TASK = 16 << 20

# Size of the ID range that monotonically_increasing_id() reserves for each task.
_IDS_PER_TASK = 1 << 33


def file_name_of(hour: datetime) -> str:
    """Return the file name for an hour."""
    return f"{hour.date()}-{hour.hour}{FILE_SUFFIX}"


def file_name_column(hour: Column | str) -> Column:
    """Build the hourly file name from a timestamp column."""
    return F.concat(
        to_date(hour).cast("string"),
        F.lit("-"),
        F.hour(hour).cast("string"),
        F.lit(FILE_SUFFIX),
    )


def is_file_in_hours(hours: Iterable[datetime]) -> Column:
    """Check whether ``file_name`` matches one of the hours. Uses SQL to send a long list to the JVM in one call."""
    return F.expr(
        f"file_name IN ({', '.join(repr(file_name_of(hour)) for hour in hours)})"
    )


def file_hour() -> Column:
    """Parse the hour timestamp from ``file_name``."""
    stem = F.substring_index("file_name", ".", 1)
    return F.concat(F.overlay(stem, F.lit(" "), 11), F.lit(":00")).try_cast(
        schemas.TIME
    )


def file_date() -> Column:
    """Parse the date from ``file_name``."""
    return F.substring("file_name", 1, 10).try_cast("date")


def has_content() -> Column:
    """Check whether ``line_text`` contains a non-whitespace character."""
    return F.col("line_text").startswith("{") | F.col("line_text").rlike(
        f"[^{WHITE_SPACE}]"
    )


def count_lines_per_hour(lines_df: DataFrame) -> DataFrame:
    """Count the non-blank lines in each file, returning ``partition_hour`` and ``row_count``."""
    counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(has_content()).alias("row_count")
    )
    return counts_df.select(file_hour().alias("partition_hour"), "row_count")


class LandingZone:
    """Lists, reads and writes the hourly files in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def hours(self, dates: Collection[date] | None = None) -> list[datetime]:
        """List the hours that have a file, optionally filtered to the given dates."""
        landed_hours = (
            datetime.strptime(name, f"%Y-%m-%d-%H{FILE_SUFFIX}")
            for name in self._folder.names(_HOURLY_FILE_GLOB)
        )
        return sorted(
            hour for hour in landed_hours if dates is None or hour.date() in dates
        )

    def dates(self) -> list[date]:
        """List the dates that have a file."""
        return sorted({hour.date() for hour in self.hours()})

    def read_lines(self, hours: Collection[datetime]) -> DataFrame:
        """Read the given landed hours without opening other files. ``line_id`` increases within each hour.

        An hour with a file large enough to cause a straggler task is repartitioned right after decompression, to
        parallelize the far more expensive parsing. The other hours are not shuffled.
        """
        if not hours:
            return create_local_dataframe(self.spark, [], schemas.RAW_LINES)
        tasks_by_hour = self._tasks_of_oversized(hours)
        if not tasks_by_hour:
            return self._scan(hours)
        task_ranges = zip(
            map(file_name_of, tasks_by_hour),
            accumulate(tasks_by_hour.values(), initial=0),
            tasks_by_hour.values(),
        )
        # Small enough to broadcast: at most one row per calendar hour.
        task_ranges = F.broadcast(
            create_local_dataframe(
                self.spark, task_ranges, "file_name string, first_task int, tasks int"
            )
        )
        partition_id = (F.col("first_task") + F.col("line_id") % F.col("tasks")).cast(
            "int"
        )
        oversized_df = (
            self._scan(tasks_by_hour)
            .join(task_ranges, "file_name")
            .repartitionById(sum(tasks_by_hour.values()), partition_id)
        )
        oversized_df = oversized_df.select(schemas.RAW_LINES.names)
        other_hours = set(hours) - set(tasks_by_hour)
        return (
            oversized_df.union(self._scan(other_hours)) if other_hours else oversized_df
        )

    def count_lines(self, hours: Iterable[datetime]) -> dict[datetime, int]:
        """Count non-blank lines per hour, omitting hours whose file is missing or cannot be fully read."""
        return self._count_readable(sorted(set(hours).intersection(self.hours())))

    def consume_lines(
        self,
        hours: Iterable[datetime],
        consume: Callable[[DataFrame, list[datetime]], object],
    ) -> dict[datetime, int]:
        """Write the readable hours with ``consume`` and count their lines in the same pass, like :meth:`count_lines`.

        Files are validated separately only after a read failure. ``consume`` is then retried without the corrupt files.
        """

        def consume_and_count(readable_hours: list[datetime]) -> dict[datetime, int]:
            # approx_top_k is exact here because its capacity exceeds the number of distinct file names.
            capacity = 2 * len(readable_hours) + 8
            observation = Observation()
            counts_expr = F.call_function(
                "approx_top_k",
                F.when(has_content(), F.col("file_name")),
                F.lit(capacity),
                F.lit(capacity),
            )
            consume(
                self.read_lines(readable_hours).observe(
                    observation, counts_expr.alias("lines")
                ),
                readable_hours,
            )
            counts = dict(observation.get["lines"]) if readable_hours else {}
            return {hour: counts.get(file_name_of(hour), 0) for hour in readable_hours}

        landed_hours = sorted(set(hours).intersection(self.hours()))
        try:
            return consume_and_count(landed_hours)
        except (Py4JJavaError, PySparkException) as error:
            return consume_and_count(
                sorted(
                    self._count_readable(_exclude_unreadable_hour(landed_hours, error))
                )
            )

    def watch_lines(self, max_bytes_per_batch: int) -> DataFrame:
        """Stream lines from files as they land, repartitioning large files across several tasks."""
        reader = self.spark.readStream.schema("value string").option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # Without maxFileAge, Spark would skip a file that lands with a modification time over a week old.
        text = reader.option("maxFileAge", "36500d").text(
            f"{self.path}/{_HOURLY_FILE_GLOB}", pathGlobFilter=_FILE_OR_PART_GLOB
        )
        lines_df = _with_file_name(text).withColumn(
            "size", F.col("_metadata.file_size")
        )
        is_oversized = F.col("size") > BYTES_PER_TASK
        num_tasks = F.ceil(F.col("size") / BYTES_PER_TASK)
        oversized_df = lines_df.filter(is_oversized).repartition(
            "file_name", F.pmod(F.xxhash64("line_text"), num_tasks)
        )
        return lines_df.filter(~is_oversized).union(oversized_df).drop("size")

    def write_lines(self, lines_df: DataFrame) -> None:
        """Restore hourly files from archived lines. Each hour is published atomically and never overwritten.

        Lines are distributed evenly across tasks, so an hour that spans several tasks is written as part files.
        """
        temp_folder = OwnedFolder(self.spark, self.path, "_restoring-")
        sorted_df = lines_df.orderBy("file_name", "line_id").select(
            "file_name", "line_text"
        )
        sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(
            temp_folder.path, compression="gzip"
        )
        for folder, (first_part, *other_parts) in groupby(
            temp_folder.names(f"file_name=*/{_PART_PREFIX}*"), posixpath.dirname
        ):
            self._folder.move(
                f"{temp_folder.name}/{folder if other_parts else first_part}",
                folder.removeprefix("file_name="),
            )
        temp_folder.remove()

    def _scan(self, hours: Collection[datetime]) -> DataFrame:
        path_glob = f"{self.path}/{{{','.join(map(file_name_of, sorted(hours)))}}}"
        text = self.spark.read.schema("value string").text(
            path_glob, pathGlobFilter=_FILE_OR_PART_GLOB
        )
        part_number = zero_if_null(
            F.regexp_extract(
                "_metadata.file_name", rf"^{_PART_PREFIX}(\d+)", 1
            ).try_cast("long")
        )
        line_id = (
            part_number * _IDS_PER_TASK
            + F.monotonically_increasing_id() % _IDS_PER_TASK
        )
        return _with_file_name(text).select(
            line_id.alias("line_id"), "file_name", "line_text"
        )

    def _tasks_of_oversized(self, hours: Collection[datetime]) -> dict[datetime, int]:
        """Return a size-based task count for each hour with a file larger than twice the average bytes per core."""
        sizes_by_name = {file_name_of(hour): [0] for hour in hours}
        for name, size in (
            self._folder.sizes(_HOURLY_FILE_GLOB)
            | self._folder.sizes(f"{_HOURLY_FILE_GLOB}/{_PART_PREFIX}*")
        ).items():
            sizes_by_name.get(name.partition("/")[0], []).append(size)
        threshold = max(
            BYTES_PER_TASK,
            2
            * sum(map(sum, sizes_by_name.values()))
            // self.spark.sparkContext.defaultParallelism,
        )
        sizes_by_hour = {hour: sizes_by_name[file_name_of(hour)] for hour in hours}
        return {
            hour: math.ceil(sum(sizes) / BYTES_PER_TASK)
            for hour, sizes in sizes_by_hour.items()
            if max(sizes) > threshold
        }

    def _count_readable(self, hours: list[datetime]) -> dict[datetime, int]:
        """Count lines per hour in one job. If a file is corrupt, skip it and retry the rest in two parallel halves."""
        if not hours:
            return {}
        try:
            return dict.fromkeys(hours, 0) | dict(
                count_lines_per_hour(self._scan(hours)).collect()
            )
        except (Py4JJavaError, PySparkException) as error:
            remaining_hours = _exclude_unreadable_hour(hours, error)
        first_counts, second_counts = run_in_parallel(
            self.spark,
            (partial(self._count_readable, remaining_hours[i::2]) for i in range(2)),
        )
        return first_counts | second_counts


def _exclude_unreadable_hour(hours: list[datetime], error: Exception) -> list[datetime]:
    """Drop the hour whose file the error reports as unreadable. Re-raise any other error."""
    match = re.search(
        rf"FAILED_READ_FILE.*?/([-\d]+{re.escape(FILE_SUFFIX)})", str(error)
    )
    remaining_hours = [
        hour for hour in hours if not match or file_name_of(hour) != match[1]
    ]
    if len(remaining_hours) == len(hours):
        raise error
    logger.warning("%s cannot be read", match[1])
    return remaining_hours


def _with_file_name(text: DataFrame) -> DataFrame:
    """Add the hourly ``file_name`` to each line. In an hourly folder, keep only part files and use the folder name."""
    name = F.col("_metadata.file_name")
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    valid_df = text.filter(
        name.startswith(_PART_PREFIX) == folder.endswith(FILE_SUFFIX)
    )
    file_name = F.when(name.startswith(_PART_PREFIX), folder).otherwise(name)
    return valid_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )
