"""Detect accounts that star the same repositories at the same times, without comparing accounts pairwise.

Stars are bucketed by repository and time window; the ``place`` column identifies a bucket. The accounts shared by two
buckets are counted exactly, regardless of their other stars. All accounts in both buckets are linked, and each
connected component is a candidate group. A group's targets are the repositories that at least half of it starred
within one window, and its members are the accounts that starred at least half of the targets. Pairs and targets count
only where the accounts make up a large share of the buckets' stars, to avoid false positives on trending repositories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, zero_if_null
from starloom.functions.events import STAR, is_type
from starloom.functions.times import to_date, epoch_hours
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

COORDINATED = "coordinated"
INCONCLUSIVE = "inconclusive"

# The bucket key: one repository during one time window.
_REPO_WINDOW_KEYS = ["repo_id", "window"]

# Approximate side length of a tile in the per-account self-join. Tiling spreads an account's bucket pairs across
# tasks to avoid skew.
_PLACES_PER_TILE = 256


@dataclass(frozen=True)
class LockstepRules:
    """Thresholds for detecting lockstep activity and for classifying a group as coordinated."""

    tolerance_hours: int = 12
    min_share_of_window: float = 0.25
    min_accounts: int = 5
    min_repos: int = 3
    min_density: float = 0.6


DEFAULT_RULES = LockstepRules()


def detect_lockstep_groups(
    staged: DataFrame, rules: LockstepRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per group member, with its ``lockstep_stars`` and the group's size, density and ``verdict``.

    Density is the fraction of (member, target) pairs that have a star. Groups too small or too sparse
    to rule out chance are marked inconclusive.
    """
    member_stars = materialize(lockstep_stars(staged, rules))
    members = member_stars.groupBy("group", "actor_id").agg(
        F.count("*").alias("lockstep_stars")
    )
    scored = lookup_join(members, _score_groups(member_stars, rules), "group", "inner")
    return scored.select("group_id", *scored.drop("group", "group_id").columns)


def compute_star_inflation(
    staged: DataFrame, rules: LockstepRules = DEFAULT_RULES
) -> DataFrame:
    """Count star rows per day: in total, from coordinated groups and from inconclusive groups."""
    member_stars = materialize(lockstep_stars(staged, rules))
    verdicts = lookup_join(
        member_stars, _score_groups(member_stars, rules), "group", "inner"
    ).select("actor_id", "repo_id", "verdict")
    stars = lookup_join(staged.filter(is_type(STAR)), verdicts, ["actor_id", "repo_id"])
    return stars.groupBy(to_date("created_at").alias("event_date")).agg(
        F.count("*").alias("star_count"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(f"{verdict}_stars")
            for verdict in (COORDINATED, INCONCLUSIVE)
        ),
    )


def lockstep_stars(staged: DataFrame, rules: LockstepRules) -> DataFrame:
    """Return members' stars on their group's targets: ``group``, ``actor_id``, ``repo_id``, ``starred_at``."""
    stars = materialize(_find_cooccurring_stars(staged, rules))
    target_stars = materialize(
        _filter_target_stars(
            stars, materialize(_find_candidate_groups(stars, rules)), rules
        )
    )
    target_counts = target_stars.groupBy("group").agg(
        F.count_distinct("repo_id").alias("targets")
    )
    members = lookup_join(
        target_stars.groupBy("group", "actor_id").agg(F.count("*").alias("hits")),
        target_counts,
        "group",
    )
    members = members.filter(
        (F.col("hits") > 1) & (2 * F.col("hits") >= F.col("targets"))
    )
    return lookup_join(target_stars, members, ["group", "actor_id"], "left_semi")


def _find_cooccurring_stars(staged: DataFrame, rules: LockstepRules) -> DataFrame:
    """Return one row per star and multi-account bucket, with the bucket's hash (``place``) and size (``crowd``)."""
    stars = staged.filter(
        is_type(STAR) & all_not_null("actor_id", "repo_id", "created_at")
    )
    stars = materialize(
        stars.groupBy("actor_id", "repo_id").agg(
            F.min("created_at").alias("starred_at")
        )
    )
    slot = F.floor(epoch_hours("starred_at") / rules.tolerance_hours)
    # Sliding windows span two slots, so stars within the tolerance always share a window.
    stars = stars.withColumn("window", F.explode(F.array(slot - 1, slot)))
    buckets = (
        stars.groupBy(_REPO_WINDOW_KEYS)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return lookup_join(stars, buckets, _REPO_WINDOW_KEYS, "inner").withColumn(
        "place", F.xxhash64(*_REPO_WINDOW_KEYS)
    )


def _find_significant_pairs(stars: DataFrame, rules: LockstepRules) -> DataFrame:
    """Find bucket pairs (``place``, ``other``) from different repositories whose account overlap is significant in both.

    ``takers`` is the number of shared accounts. Each bucket's most active account is excluded from the self-join, so
    a bot that stars everything does not generate a quadratic number of pairs. This misses at most one shared account
    per pair, the less active of the two excluded accounts, which is added back with a lookup.
    """
    activity = stars.groupBy("actor_id").agg(
        F.struct(F.count("*").alias("places"), "actor_id").alias("load")
    )
    most_active = (
        lookup_join(stars, activity, "actor_id")
        .groupBy("place")
        .agg(F.max("load").alias("busiest"))
    )
    actor_buckets = lookup_join(
        stars.select("actor_id", "place", "repo_id", "crowd"), most_active, "place"
    )
    pairs = _build_visit_pairs(
        materialize(actor_buckets.filter("actor_id != busiest.actor_id"))
    )
    pairs = pairs.filter("one.repo_id != two.repo_id").withColumn(
        "crowd", F.greatest("one.crowd", "two.crowd")
    )
    candidates = pairs.filter(
        _is_significant_overlap(F.least("one.crowd", "two.crowd"), rules)
    )
    candidates = candidates.select(
        "one.place", F.col("two.place").alias("other"), "crowd", "one.busiest.actor_id"
    )
    overlaps = candidates.groupBy("place", "other", "crowd", "actor_id").count()
    other_bucket_actors = stars.select(
        "actor_id", F.col("place").alias("other"), F.lit(1).alias("hidden")
    )
    overlaps = lookup_join(
        overlaps, other_bucket_actors, ["actor_id", "other"]
    ).withColumn("takers", F.col("count") + zero_if_null("hidden"))
    return overlaps.filter(_is_significant_overlap(F.col("takers"), rules)).select(
        "place", "other", "takers"
    )


def _build_visit_pairs(actor_buckets: DataFrame) -> DataFrame:
    """Self-join each account's buckets into pairs, with ``one`` before ``two`` by ``busiest`` and then ``place``."""
    tile_counts = actor_buckets.groupBy("actor_id").agg(
        F.ceil(F.count("*") / _PLACES_PER_TILE).alias("tiles")
    )
    actor_buckets = lookup_join(actor_buckets, tile_counts, "actor_id")
    bucket = F.struct("busiest", "place", "repo_id", "crowd")
    tile_index = F.pmod("place", "tiles")
    all_indices = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = actor_buckets.select(
        "actor_id",
        tile_index.alias("row"),
        all_indices.alias("column"),
        bucket.alias("one"),
    )
    right = actor_buckets.select(
        "actor_id",
        all_indices.alias("row"),
        tile_index.alias("column"),
        bucket.alias("two"),
    )
    # Set the partition count explicitly: tiles are small before the join, so AQE would coalesce them into few tasks.
    join_keys = ["actor_id", "row", "column"]
    num_partitions = int(
        actor_buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .filter("one < two")
        .select("one", "two")
    )


def _find_candidate_groups(stars: DataFrame, rules: LockstepRules) -> DataFrame:
    """Assign a ``group`` to each ``actor_id`` that shares a significant bucket pair, using connected components.

    A pair's shared accounts are linked to the lowest id among them. Pairs with fewer than ``min_accounts`` may be
    coincidental, so their edges are weak and are kept only between accounts that have no strong edge.
    """
    pair_keys = ["place", "other"]
    actor_buckets = stars.select("actor_id", "place")
    first_bucket_actors = lookup_join(
        actor_buckets, _find_significant_pairs(stars, rules), "place", "inner"
    )
    shared_actors = materialize(
        first_bucket_actors.join(
            actor_buckets.toDF("actor_id", "other"), ["actor_id", "other"], "left_semi"
        )
    )
    edges = lookup_join(
        shared_actors,
        shared_actors.groupBy(pair_keys).agg(F.min("actor_id").alias("neighbour")),
        pair_keys,
        "inner",
    )
    edges = materialize(edges.withColumnRenamed("actor_id", "node"))
    is_strong = F.col("takers") >= rules.min_accounts
    strong_edges = edges.filter(is_strong)
    weak_edges = edges.filter(~is_strong)
    for endpoint in ("node", "neighbour"):
        weak_edges = lookup_join(
            weak_edges,
            strong_edges.select(F.col("node").alias(endpoint)).distinct(),
            endpoint,
            "left_anti",
        )
    return connected_components(strong_edges.unionByName(weak_edges)).toDF(
        "actor_id", "group"
    )


def _filter_target_stars(
    stars: DataFrame, groups: DataFrame, rules: LockstepRules
) -> DataFrame:
    """Keep a group's stars in buckets that contain at least half of the group and overlap it significantly."""
    group_stars = lookup_join(stars, groups, "actor_id", "inner")
    overlap_count = F.col("present")
    buckets = group_stars.groupBy("group", *_REPO_WINDOW_KEYS, "crowd").agg(
        F.count("*").alias("present")
    )
    buckets = lookup_join(
        buckets, groups.groupBy("group").agg(F.count("*").alias("accounts")), "group"
    )
    targets = buckets.filter(
        _is_significant_overlap(overlap_count, rules)
        & (2 * overlap_count >= F.col("accounts"))
    )
    target_stars = lookup_join(
        group_stars, targets, ["group", *_REPO_WINDOW_KEYS], "left_semi"
    )
    return target_stars.select("group", "actor_id", "repo_id", "starred_at").distinct()


def _is_significant_overlap(overlap_count: Column, rules: LockstepRules) -> Column:
    return (overlap_count > 1) & (
        overlap_count >= rules.min_share_of_window * F.col("crowd")
    )


def _score_groups(member_stars: DataFrame, rules: LockstepRules) -> DataFrame:
    account_count = F.count_distinct("actor_id")
    repo_count = F.count_distinct("repo_id")
    density = F.count("*") / (account_count * repo_count)
    is_coordinated = (
        (account_count >= rules.min_accounts)
        & (repo_count >= rules.min_repos)
        & (density >= rules.min_density)
    )
    groups = member_stars.groupBy("group").agg(
        F.min("actor_id").alias("group_id"),
        account_count.alias("group_accounts"),
        repo_count.alias("group_repos"),
        density.alias("density"),
        F.min("starred_at").alias("first_star_at"),
        F.max("starred_at").alias("last_star_at"),
        F.when(is_coordinated, COORDINATED).otherwise(INCONCLUSIVE).alias("verdict"),
    )
    return groups.filter(F.col("group_accounts") > 1)
