"""Test skew join handling, broadcast size checks and key range pruning."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.joins import (
    materialize_key_set,
    lookup_join,
    observe_key_ranges,
    prune_by_key_range,
)
from starloom.session import create_local_dataframe
from starloom.sources.scratch import materialize
from tests.support import get_physical_plan, values

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_key_is_split_even_between_aggregations_on_join_key(
    spark, settings, hot_key
):
    settings(NO_AUTOMATIC_BROADCAST)
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    join_key = (
        F.when(F.col("id") % 10 > 0, hot_key).otherwise(F.col("id") % 1000).alias("key")
    )
    events_df = spark.range(100_000, numPartitions=8).select("id", join_key)
    lookup_df = (
        spark.range(2000)
        .groupBy((F.col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("name"))
    )
    totals_df = (
        lookup_join(events_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("id").alias("ids"), F.max("name"))
    )
    assert sum(row.ids for row in totals_df.collect()) == sum(range(100_000))
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1 << 20, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_below_size_limit(
    spark, settings, monkeypatch, limit, strategy
):
    settings(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    unmatched_df = lookup_join(
        spark.range(103), materialize_key_set(spark.range(100)), "id", "left_anti"
    )
    assert values(unmatched_df, "id") == [100, 101, 102]
    assert strategy in get_physical_plan(unmatched_df)


def test_key_range_pruning_retains_all_possible_matches(spark):
    existing_df = create_local_dataframe(
        spark, zip(["1", "10", "2", "3", "4", None]), "id string"
    )
    incoming_df = create_local_dataframe(spark, zip(["10", "3", None]), "id string")
    assert values(prune_by_key_range(existing_df, incoming_df, "id"), "id") == [
        "10",
        "3",
    ]
    assert prune_by_key_range(existing_df, incoming_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_pruning_by_observed_ranges_retains_matches_and_respects_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    keys = [None, "", "7", "7", "é7", "10000", "90000", "1" * 21, "x" * 32, "y" * 40]
    existing_df = create_local_dataframe(
        spark, zip([*keys, "8", "10001", "50000", "x" * 35, "z" * 33]), "id string"
    )
    observed_df, key_ranges = observe_key_ranges(
        create_local_dataframe(spark, zip(keys), "id string"), "id"
    )
    incoming_df = materialize(observed_df)
    pruned_df = prune_by_key_range(existing_df, incoming_df, "id", key_ranges)
    retained_ids = set(values(pruned_df, "id"))
    assert set(keys[1:]) <= retained_ids and retained_ids.isdisjoint(
        [None, "8", "z" * 33]
    )
    assert (
        ("50000" not in retained_ids)
        == ("Broadcast" in get_physical_plan(pruned_df))
        == bool(limit)
    )


def test_existing_ids_of_mixed_length_are_pruned_before_shuffle(spark):
    existing_df = spark.range(100_100).select(F.col("id").cast("string"))
    incoming_df = create_local_dataframe(
        spark, zip(["12345", *map(str, range(99_900, 100_300))]), "id string"
    )
    pruned_df = prune_by_key_range(existing_df, incoming_df, "id")
    assert (
        set(values(existing_df.join(incoming_df, "id"), "id"))
        <= set(values(pruned_df, "id"))
        and pruned_df.count() < 2000
    )
    assert "hashpartitioning" not in get_physical_plan(pruned_df)
