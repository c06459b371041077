"""Test split windows and distributed row numbering against their single-task equivalents."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.ordered import SplitWindow, number_rows
from starloom.session import create_local_dataframe
from tests.support import at, as_multiset, nulls_last, rows

SMALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def timeline(spark):
    rng = random.Random(1)
    timestamps = [
        None,
        at(-500_000),
        *(at(0, minute, second) for minute in range(6) for second in (0, 30)),
    ]
    records = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice(timestamps),
            tiebreaker,
            rng.choice([None, *range(-3, 4)]),
        )
        for tiebreaker in range(200)
    ]
    return create_local_dataframe(
        spark, records, "key int, time timestamp_ntz, tie int, value int"
    )


@pytest.fixture(params=["forwards", "backwards", "nulls first", "small keys"])
def windows(request, spark):
    """Return a SplitWindow and the equivalent native Spark window."""
    ascending_window = SplitWindow.by_time("key", "time", "tie")
    split_window, sort_order = {
        "forwards": (ascending_window, F.asc_nulls_last),
        "backwards": (ascending_window.reversed(), F.desc_nulls_first),
        "nulls first": (
            SplitWindow.by_time("key", "time", "tie", nulls_first=True),
            F.asc_nulls_first,
        ),
        "small keys": (ascending_window.sized_for(10), F.asc_nulls_last),
    }[request.param]
    return split_window, Window.partitionBy("key").orderBy(
        sort_order("time"), sort_order("tie")
    )


def test_previous_matches_lag(timeline, windows):
    split_window, native_window = windows
    has_changed = ~F.col("before").eqNullSafe(F.col("value"))
    expected_df = timeline.withColumn("before", F.lag("value").over(native_window))
    assert rows(split_window.previous(timeline, F.col("value"), "before")) == rows(
        expected_df
    )
    assert rows(
        split_window.previous(timeline, F.col("value"), "before", keep=has_changed)
    ) == rows(expected_df.filter(has_changed))


def test_preceding_matches_running_aggregates(timeline, windows):
    split_window, native_window = windows
    frame = native_window.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    actual_df = split_window.preceding(
        timeline, total=("sum", value), least=("min", value), greatest=("max", value)
    )
    expected_df = timeline.select(
        "*",
        F.coalesce(F.sum(value).over(frame), F.lit(0)),
        F.min(value).over(frame),
        F.max(value).over(frame),
    )
    assert rows(actual_df) == rows(expected_df)


def test_single_key_is_distributed_across_tasks(spark, settings):
    settings(SMALL_PARTITIONS)
    skewed_df = create_local_dataframe(
        spark,
        [(1, at(0, minute)) for minute in range(800)],
        "key int, time timestamp_ntz",
    )
    numbered_df = SplitWindow.by_time("key", "time").preceding(
        skewed_df, place=("sum", F.lit(1))
    )
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("place").alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] < 200


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings(SMALL_PARTITIONS)
    ids = [None, *random.Random(2).sample(range(-5000, 5000), 500)]
    numbered_df = number_rows(
        create_local_dataframe(spark, zip(ids), "id bigint"), ["id"], "key", after=10
    )
    assert rows(numbered_df, "key", "id") == as_multiset(
        *enumerate(sorted(ids, key=nulls_last), start=11)
    )


def test_row_numbers_are_correct_after_task_retries(spark, settings):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    settings(SMALL_PARTITIONS)
    flaky_df = spark.range(300, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert rows(number_rows(flaky_df, ["id"], "key"), "key", "id") == as_multiset(
        *enumerate(range(300), start=1)
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(
        create_local_dataframe(spark, [], "id bigint"), ["id"], "key"
    ).isEmpty()
