"""Graph algorithms as iterative joins. State is checkpointed to limit recomputation after an executor failure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import zero_if_null
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
    scratch_scope,
)

# Number of PageRank iterations between checkpoints.
_ITERATIONS_PER_CHECKPOINT = 4


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``child`` by following its single ``parent`` link repeatedly.

    Both are null for a child in or descended from a cycle. Pointer jumping doubles the distance each iteration, so a
    chain of n edges takes log n iterations. If an iteration resolves no child, only cycles remain.
    """
    initial_state = {
        "root": F.col("parent"),
        "depth": F.lit(1).cast("long"),
        "settled": F.lit(False),
    }
    unresolved, remaining = materialize_with_count(
        edges.select("child", "parent").withColumns(initial_state)
    )
    resolved: list[DataFrame] = []
    prev_remaining = None
    while remaining and remaining != prev_remaining:
        all_nodes = reduce(DataFrame.unionByName, resolved, unresolved)
        ancestors = all_nodes.select(
            F.col("child").alias("root"),
            F.struct("root", "depth", "settled").alias("ahead"),
        )
        updated = lookup_join(unresolved, ancestors, "root").select(
            "child",
            "parent",
            F.coalesce("ahead.root", "root").alias("root"),
            (F.col("depth") + zero_if_null("ahead.depth")).alias("depth"),
            F.coalesce("ahead.settled", F.lit(True)).alias("settled"),
        )
        prev_remaining = remaining
        updated, remaining = materialize_with_count(updated, where=~F.col("settled"))
        resolved.append(updated.filter("settled"))
        unresolved = updated.filter(~F.col("settled"))
    null_if_unresolved = {
        name: F.when(F.col("settled"), F.col(name)) for name in ("root", "depth")
    }
    return (
        reduce(DataFrame.unionByName, resolved, unresolved)
        .withColumns(null_if_unresolved)
        .drop("settled")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a ``neighbour`` with its ``component``, the id of one of the component's nodes.

    Each iteration contracts nodes that choose the same leader within two hops. Leaders are chosen by hash, so the
    graph shrinks by a constant factor per iteration regardless of topology, and a hub contracts in a single one.
    """
    with scratch_scope() as keep:
        edges, edge_count = materialize_with_count(_symmetrise_edges(edges))
        mappings = (
            [edges.select("node", F.col("neighbour").alias("component"))]
            if edge_count == 0
            else []
        )
        while edge_count:
            leaders = materialize(_choose_leaders(edges, seed=len(mappings)))
            mappings.append(leaders)
            contracted = edges.filter(F.col("node") < F.col("neighbour"))
            for endpoint in ("node", "neighbour"):
                contracted = lookup_join(
                    contracted, leaders.withColumnRenamed("node", endpoint), endpoint
                )
                contracted = contracted.drop(endpoint).withColumnRenamed(
                    "component", endpoint
                )
            contracted, edge_count = materialize_with_count(
                _symmetrise_edges(contracted)
            )
            release_materialized(edges)
            edges = contracted
        return keep(reduce(_relabel, reversed(mappings)))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "neighbour")
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(F.inline(F.array(forward, reverse)))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    second_hop = edges.groupBy("neighbour").agg(
        F.min_by("node", hash_node("node")).alias("beyond")
    )
    candidate = F.when(
        hash_node("beyond") < hash_node("neighbour"), F.col("beyond")
    ).otherwise(F.col("neighbour"))
    two_hop_paths = lookup_join(edges, second_hop, "neighbour")
    return two_hop_paths.groupBy("node").agg(
        F.min_by(candidate, hash_node(candidate)).alias("component")
    )


def _relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
    final_labels = later.select(
        F.col("node").alias("component"), F.col("component").alias("final")
    )
    return lookup_join(earlier, final_labels, "component").select(
        "node", F.coalesce("final", "component").alias("component")
    )


def bipartite_page_rank(
    edges: DataFrame,
    ranked_col: str,
    other_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank ``value`` and ``degree`` of each ``ranked_col`` node in an undirected bipartite graph.

    Each side's ranks depend only on the other side's ranks from the previous iteration. Working backwards from
    the requested side therefore requires only one side per iteration, which halves the work.
    """
    with scratch_scope() as keep:
        edges = materialize(edges.select(ranked_col, other_col).distinct())
        degrees = {
            side: edges.groupBy(side).agg(F.count("*").alias("degree"))
            for side in (ranked_col, other_col)
        }
        node_count = max(degrees[ranked_col].union(degrees[other_col]).count(), 1)
        source, target = (
            (other_col, ranked_col) if iterations % 2 else (ranked_col, other_col)
        )
        ranks, checkpoint = (
            degrees[source].withColumn("value", F.lit(1 / node_count)),
            None,
        )
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                ranks = materialize(ranks)
                if checkpoint is not None:
                    release_materialized(checkpoint)
                checkpoint = ranks
            contributions = ranks.select(
                source, (F.col("value") / F.col("degree")).alias("share")
            )
            new_rank = (1 - damping) / node_count + damping * F.sum("share")
            ranks = lookup_join(edges, contributions, source, "inner").groupBy(target)
            ranks = ranks.agg(F.count("*").alias("degree"), new_rank.alias("value"))
            source, target = target, source
        return keep(ranks)
