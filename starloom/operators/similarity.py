"""Exact set similarity join that avoids comparing every pair of sets with a common item.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008). Two sets are matched on their least frequent shared item, and only if both have enough higher-frequency
items to reach the threshold. An item that appears in nearly every set sorts last, so it generates no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.ordered import SplitWindow
from starloom.sources.scratch import materialize

# Each item's candidate sets are salted into tiles of about this size to spread the comparisons across tasks.
_SETS_PER_TILE = 1000

# Number of blocks used to sort the items of a set that have the same frequency.
_BLOCKS_PER_FREQUENCY = 64


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with ``jaccard >= threshold``, along with their ``shared`` item count.

    ``members`` has one row per ``set`` and ``item``. Sets of fewer than ``min_size`` items are ignored.
    """
    set_sizes = (
        members.groupBy("set")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    eligible_members = materialize(lookup_join(members, set_sizes, "set", "inner"))
    frequencies = (
        eligible_members.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    candidates = _find_candidate_pairs(
        lookup_join(eligible_members, frequencies, "item", "inner"), threshold, min_size
    )

    small_items, large_items = (
        eligible_members.select(F.col("set").alias(side), "item")
        for side in ("small", "large")
    )
    overlap = lookup_join(
        lookup_join(small_items, candidates, "small", "inner"),
        large_items,
        ["large", "item"],
        "left_semi",
    )
    pairs = overlap.groupBy("small", "large", "sizes").agg(F.count("*").alias("shared"))
    jaccard = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return pairs.filter(jaccard >= threshold).select(
        F.least("small", "large").alias("set_a"),
        F.greatest("small", "large").alias("set_b"),
        "shared",
        jaccard.alias("jaccard"),
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    block = F.struct(
        "frequency",
        F.pmod(F.xxhash64("item"), F.lit(_BLOCKS_PER_FREQUENCY)).alias("part"),
    )
    frequency_window = SplitWindow(["set"], block, ["item"], descending=True)
    ranked_members = frequency_window.preceding(members, commoner=("sum", F.lit(1)))
    # Sets x and y must share at least t / (1 + t) * (|x| + |y|) items. "reach" is the upper bound on |y| at this item.
    max_match_size = F.ceil((F.col("commoner") + 1) * (1 + 1 / threshold)) - F.col(
        "size"
    )
    is_in_prefix = F.col("reach") >= F.greatest(
        F.lit(min_size), F.floor(F.col("size") * threshold)
    )
    prefixes = materialize(
        ranked_members.select(
            "item", "set", "size", max_match_size.alias("reach")
        ).filter(is_in_prefix)
    )

    tile_counts = prefixes.groupBy("item").agg(
        F.ceil(F.count("*") / _SETS_PER_TILE).alias("tiles")
    )
    prefixes = lookup_join(prefixes, tile_counts, "item")
    set_struct = F.struct("size", "set", "reach")
    smaller_sets = prefixes.filter(F.col("reach") >= F.col("size")).select(
        "item",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        set_struct.alias("x"),
    )
    larger_sets = prefixes.select(
        "item", F.pmod(F.xxhash64("set"), "tiles").alias("tile"), set_struct.alias("y")
    )
    x, y = F.col("x"), F.col("y")
    within_size_bounds = (y["size"] <= x["reach"]) & (x["size"] <= y["reach"])
    pairs = larger_sets.join(smaller_sets, ["item", "tile"]).filter(
        (x < y) & within_size_bounds
    )
    total_size = (x["size"] + y["size"]).alias("sizes")
    return pairs.select(
        x["set"].alias("small"), y["set"].alias("large"), total_size
    ).distinct()
