"""Tests for duplicate key statistics and deduplication."""

from pyspark.sql import functions as F

from starloom.operators.duplicates import (
    first_per_key,
    deduplicate,
    latest_value_per_key,
    uniqueness_stats,
)
from starloom.session import create_local_dataframe
from tests.support import at, as_multiset, get_physical_plan, rows


def test_uniqueness_treats_null_as_a_key(spark):
    keys = create_local_dataframe(spark, zip([1, 1, 1, 2, None, None]), "key int")
    assert rows(
        uniqueness_stats(keys, "key"), "row_count", "duplicate_keys", "extra_rows"
    ) == as_multiset((6, 2, 3))
    assert rows(uniqueness_stats(keys.limit(0), "key")) == as_multiset((0, 0, 0))


def test_latest_value_includes_nulls_and_breaks_ties_by_max_value(spark):
    records = [
        *[(1, at(1), "old"), (1, at(2), None), (1, None, "untimed")],
        *[(2, at(1), "a"), (2, at(1), "b"), (2, at(1), None)],
        *[(3, None, "a"), (3, None, "b")],
    ]
    df = create_local_dataframe(
        spark, records, "key int, time timestamp_ntz, value string"
    )
    assert rows(latest_value_per_key(df, "key", "time", "value")) == as_multiset(
        (1, at(2), None), (2, at(1), "b"), (3, None, "b")
    )


def test_deduplicate_keeps_one_full_row_per_key_globally_or_per_group(spark):
    records = [("a", 2, "x"), ("a", 1, "y"), ("a", 1, "y"), ("b", 9, "x")]
    df = create_local_dataframe(spark, records, "id string, n int, g string")
    assert rows(deduplicate(df, "id", [F.col("n")])) == as_multiset(
        ("a", 1, "y"), ("b", 9, "x")
    )
    per_group = deduplicate(df, "id", [F.col("n")], within=[F.col("g")])
    assert rows(per_group) == as_multiset(("a", 2, "x"), ("a", 1, "y"), ("b", 9, "x"))


def test_first_per_key_partially_deduplicates_before_the_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    assert "Partial" in get_physical_plan(first_per_key(df, ["key"], [F.desc("id")]))
