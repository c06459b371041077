"""Exact set similarity search for edges between groups, without materializing all pairs in large groups.

Prefix filtering finds *outsiders* (sets that may still match another group) and their candidate matches.
Outsiders near the same group are assigned to one *cell*. Each cell is partitioned into tiles of bounded size.
A task compares the two sides of a tile by matrix multiplication and returns at most one edge per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

# Approximate maximum number of sets and shingles on each side of a tile.
TILE_SETS = 512
TILE_SHINGLES = 1 << 19

_COLUMN_BATCH_SIZE = 4096


def has_multiple_groups() -> Column:
    """Return an aggregate, aliased ``mixed``, that is true if the rows span more than one ``group``."""
    return (F.min("group") < F.max("group")).alias("mixed")


def find_cross_group_edges(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return ``node``/``neighbour`` edges connecting groups with a set pair of Jaccard similarity >= ``min_percent``.

    ``docs`` must have ``doc_id``, ``group`` and an array of distinct ``shingles``.
    """
    cell_members = materialize(
        _assign_cells(materialize(_prefix_shingles(docs, min_percent)))
    )
    weight = F.greatest(F.col("size") / TILE_SHINGLES, F.lit(1 / TILE_SETS))
    is_outsider = F.col("outsider")
    grid_sizes = cell_members.groupBy("cell").agg(
        F.ceil(F.sum(F.when(is_outsider, weight))).alias("rows"),
        F.ceil(F.sum(F.when(~is_outsider, weight))).alias("columns"),
    )

    def assign_tile_indices(count_column: str, is_partitioned: Column) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64("doc_id"), F.col(count_column)))
        return F.explode(
            F.when(is_partitioned, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_percent)

    tiled_docs = lookup_join(
        lookup_join(cell_members, grid_sizes, "cell"), docs, "doc_id", "inner"
    )
    tiled_docs = tiled_docs.withColumn(
        "row", assign_tile_indices("rows", is_outsider)
    ).withColumn("column", assign_tile_indices("columns", ~is_outsider))
    return tiled_docs.groupBy("cell", "row", "column").applyInArrow(
        find_edges, "node long, neighbour long"
    )


def _prefix_shingles(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles, with ``room`` as the maximum size of a similar set first overlapping there.

    With shingles ordered rarest first, a pair's overlap is bounded by each set's suffix from their first common
    shingle. Shingles found in only one group sort first and are dropped. Corpus-wide boilerplate sorts last and
    generates no candidates.
    """
    sized_docs = docs.withColumn("size", F.size("shingles").cast("long"))
    shingles = sized_docs.select(
        "doc_id", "group", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), has_multiple_groups()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    shared_shingles = lookup_join(
        shingles, shingle_stats.filter("mixed"), "shingle", "inner"
    )
    shared_shingles = shared_shingles.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = shared_shingles.filter(
        100 * F.col("rest") >= min_percent * F.col("size")
    )
    max_match_size = F.expr(f"({100 + min_percent} * rest) div {min_percent} - size")
    return prefixes.select(
        "shingle", "doc_id", "group", "size", max_match_size.alias("room")
    )


def _assign_cells(prefixes: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``size`` of the sets in each ``cell``, flagged as ``outsider`` or candidate match.

    In any cross-group match, at least one set is outside the largest group containing their first common shingle.
    """
    group_stats = prefixes.groupBy("shingle", "group").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"),
        F.sum("count").alias("holders"),
        F.min("size").alias("least"),
    )
    cell = F.max_by("largest", F.struct("holders", "largest")).over(
        Window.partitionBy("doc_id")
    )
    outsiders = lookup_join(prefixes, shingle_stats, "shingle", "inner").filter(
        "group != largest AND room >= least"
    )
    outsiders = outsiders.withColumn("cell", cell)
    size_bounds = outsiders.groupBy("shingle", "cell").agg(
        F.min("size").alias("least"), F.max("room").alias("most")
    )
    candidates = lookup_join(prefixes, size_bounds, "shingle", "inner").filter(
        "size <= most AND room >= least"
    )
    flagged_sides = (
        side.select(
            "cell", "doc_id", "size", F.lit(side is outsiders).alias("outsider")
        )
        for side in (outsiders, candidates)
    )
    return DataFrame.union(*flagged_sides).distinct()


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Link each group to the smallest group id in its connected component of similar pairs within the tile."""
    sets = tile["shingles"].combine_chunks()
    is_outsider = tile["outsider"].to_numpy()
    groups, group_indices = np.unique(tile["group"].to_numpy(), return_inverse=True)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    thresholds = min_percent * (sizes[is_outsider, None] + sizes[~is_outsider])
    rows, columns = np.nonzero(
        (100 + min_percent) * _count_shared_shingles(sets, group_indices, is_outsider)
        >= thresholds
    )
    edges = np.stack(
        [group_indices[is_outsider][rows], group_indices[~is_outsider][columns]]
    )
    components = np.arange(len(groups))
    while (components[edges[0]] != components[edges[1]]).any():
        np.minimum.at(components, edges.ravel(), components[edges[::-1].ravel()])
        components = components[components]
    is_merged = components != np.arange(len(groups))
    return pa.table(
        {"node": groups[is_merged], "neighbour": groups[components[is_merged]]}
    )


def _count_shared_shingles(
    sets: pa.ListArray, group_indices: np.ndarray, is_outsider: np.ndarray
) -> np.ndarray:
    """Count the shingles that each outsider shares with each candidate from another group."""
    rows = sets.value_parent_indices().to_numpy()
    _, first_indices, columns = np.unique(
        sets.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    is_cross_group = (
        np.bincount(
            columns, group_indices[rows] != group_indices[rows[first_indices]][columns]
        )
        > 0
    )
    rows = rows[is_cross_group[columns]]
    columns = (np.cumsum(is_cross_group) - 1)[columns[is_cross_group[columns]]]
    overlaps = np.zeros((is_outsider.sum(), (~is_outsider).sum()), np.int64)
    for start in range(0, is_cross_group.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(sets), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[is_outsider] @ incidence[~is_outsider].T).astype(
            np.int64
        )
    return overlaps
