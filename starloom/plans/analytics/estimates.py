"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling raw keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.times import to_date, truncate_to_week
from starloom.plans.serving.summaries import pr_merge_latency
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse

# HyperLogLog with 2**14 registers takes at most 16 KB and has a standard error below 1%.
LOG2_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

# With this many counters, a frequent-items sketch has a count error below 0.05% of the total row count.
TRACKED_KEYS = 6000

# Number of groups used to pre-aggregate the per-task frequent-items sketches before the final merge.
_MERGE_GROUPS = 256


def daily_sketches(facts: DataFrame) -> DataFrame:
    """Compute the exact row count and HLL sketches of the repository and actor keys for each day."""
    by_date = facts.filter(all_not_null("event_timestamp")).groupBy(
        to_date("event_timestamp").alias("event_date")
    )
    return by_date.agg(
        F.count("*").alias("fact_rows"),
        F.hll_sketch_agg("repo_key", LOG2_REGISTERS).alias("repo_sketch"),
        F.hll_sketch_agg("actor_key", LOG2_REGISTERS).alias("actor_sketch"),
    )


@scratch_scope()
def store_daily_sketches(warehouse: Warehouse, facts: DataFrame) -> None:
    """Upsert sketches for the dates in ``facts``, which must contain complete days. Other dates are unchanged."""
    table = warehouse.table("daily_sketches")
    new_sketches = daily_sketches(facts)
    if table.version:
        new_sketches = materialize(new_sketches)
    table.replace(
        new_sketches.unionByName(
            table.read().join(new_sketches, "event_date", "left_anti")
        )
    )


def active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate active repositories and actors per day, week and month using only the daily sketches."""
    week = F.trunc("event_date", "week")
    month = F.trunc("event_date", "month")
    periods = F.create_map(
        F.lit("day"), "event_date", F.lit("week"), week, F.lit("month"), month
    )
    by_period = sketches.select(
        "*", F.explode(periods).alias("grain", "period_start")
    ).groupBy("grain", "period_start")
    return by_period.agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("repo_sketch")).alias("approx_repos"),
        F.hll_sketch_estimate(F.hll_union_agg("actor_sketch")).alias("approx_actors"),
    )


def latency_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate median and tail pull request latency, grouped by the week of ``closed_at``."""
    quantiles = F.percentile_approx(
        "latency_hours",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    by_week = pr_merge_latency(facts).groupBy(
        truncate_to_week("closed_at").alias("week_start")
    )
    return by_week.agg(
        F.count("*").alias("pr_count"),
        *(
            quantiles[index].alias(f"p{percentile}_hours")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def heavy_hitters(staged_events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find actors and repositories whose estimated share of all rows is at least ``min_share``, in a single scan."""
    ids = staged_events.select(
        F.col("actor_id").alias("actor"), F.col("repo_id").alias("repo")
    )
    ids = ids.unpivot([], ids.columns, "entity", "id").withColumn(
        "part", F.spark_partition_id() % _MERGE_GROUPS
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("id"), F.lit(TRACKED_KEYS)
    )
    partial_sketches = ids.groupBy("entity", "part").agg(
        F.count("*").alias("rows"), sketch.alias("sketch")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(TRACKED_KEYS)
    )
    entity_sketches = partial_sketches.groupBy("entity").agg(
        F.sum("rows").alias("rows"), merged_sketch.alias("sketch")
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    candidates = entity_sketches.select("entity", "rows", F.inline(top_k))
    frequent_items = candidates.filter(
        all_not_null("item") & (F.col("count") >= min_share * F.col("rows"))
    )
    return frequent_items.select(
        "entity", F.col("item").alias("entity_id"), F.col("count").alias("approx_rows")
    )
