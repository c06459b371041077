"""Near-duplicate document detection, based on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are represented by their smallest id.
2. The LSH forest generates a few candidate pairs per document. Pairs verified against the full sets form the groups,
   so a large cluster of duplicates is connected with a number of comparisons that is linear in its size.
3. Where a region of the forest still contains several groups, an exact search among its documents finds
   every cross-group edge that the candidate pairs missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import blocks, mix64, segment_sums
from starloom.llm.bridges import find_cross_group_edges, has_multiple_groups
from starloom.llm.documents import join_to_documents, select_texts
from starloom.llm.lsh_forest import (
    find_neighbourhoods,
    region_depth,
    shingle_sets,
    minhash_signatures,
)
from starloom.llm.workspace import workspace
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize, materialize_with_count

CLOSEST_NEIGHBOURS = 2

_SET_DIGEST = ["sum", "mixed_sum"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, and ``kept``, which marks the first document of each group.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two documents share an edge if the Jaccard similarity
    of their shingle sets is at least ``min_percent``. A group is a connected component, identified by its smallest
    ``doc_id``. A text with fewer than ``shingle_words`` words has one shingle. A null or blank text has none and
    forms its own group. Duplicate rows each receive their document's result.

    There are no false positives, barring a collision of 64-bit shingle hashes. An edge is missed only if the pair
    shares no region in any tree, which for a ``min_percent`` of 36 or more affects under one pair in a million.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, shingle_words))
        representatives = (
            sketches.filter("n_shingles > 0")
            .groupBy(_SET_DIGEST)
            .agg(F.min("doc_id").alias("first"))
        )
        sketches = materialize(
            lookup_join(sketches, representatives, _SET_DIGEST).drop(*_SET_DIGEST)
        )
        forest = materialize(
            find_neighbourhoods(
                sketches.filter("doc_id = first"), region_depth(min_percent / 100)
            )
        )
        doc_shingles = materialize(
            _compute_shingle_sets(
                join_to_documents(texts, forest.select("doc_id").distinct(), "semi"),
                shingle_words,
            )
        )

        groups = connected_components(
            _verify_pairs(_proposals(forest), doc_shingles, min_percent)
        )
        unresolved = materialize(
            _find_unresolved_documents(forest, groups).join(doc_shingles, "doc_id")
        )
        groups = _merge_groups(groups, find_cross_group_edges(unresolved, min_percent))

        group_labels = groups.groupBy("component").agg(F.min("node").alias("name"))
        node_labels = lookup_join(groups, group_labels, "component").select(
            F.col("node").alias("first"), "name"
        )
        result = lookup_join(sketches, node_labels, "first").withColumn(
            "component_id", F.coalesce("name", "first", "doc_id")
        )
        return persist_result(
            result.selectExpr(
                "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
            )
        )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's MinHash signature, and two checksums that identify identical shingle sets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, offsets = shingle_sets(block["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "sum": segment_sums(shingles, offsets).view(np.int64),
                    "mixed_sum": segment_sums(mix64(shingles), offsets).view(np.int64),
                    "signature": minhash_signatures(shingles, offsets),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, sum long, mixed_sum long, signature binary",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, offsets = shingle_sets(block["text"], shingle_words)
            doc_shingles = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "shingles": doc_shingles})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _proposals(forest: DataFrame) -> DataFrame:
    """Generate candidate pairs: each document with its longest-prefix neighbours and with the centre of its regions.

    The centre is the document with the largest total region size across all trees. When many variants of one text
    are similar to the original but not to each other, the centre is the original.
    """
    neighbours = forest.select(F.col("doc_id").alias("node"), F.inline("neighbours"))
    depths = neighbours.groupBy("node", "doc_id").agg(F.sum("depth").alias("depth"))
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("depth"), "doc_id")
    )
    nearest_pairs = (
        depths.withColumn("place", rank)
        .filter(F.col("place") <= CLOSEST_NEIGHBOURS)
        .select("node", "doc_id")
    )

    region_sizes = lookup_join(forest, forest.groupBy("region").count(), "region")
    centrality = F.struct(
        F.sum("count").over(Window.partitionBy("doc_id")).alias("crowds"), "doc_id"
    )
    centres = (
        region_sizes.select("region", centrality.alias("centre"))
        .groupBy("region")
        .agg(F.max("centre").alias("centre"))
    )
    centre_pairs = (
        lookup_join(forest, centres, "region")
        .groupBy("doc_id")
        .agg(F.max("centre")["doc_id"])
    )
    return nearest_pairs.union(centre_pairs).toDF("node", "neighbour")


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (``node``, ``neighbour``) pairs whose exact Jaccard similarity is at least ``min_percent``."""
    id_cols = ("node", "neighbour")
    pairs = (
        pairs.select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF(*id_cols)
        .filter("node < neighbour")
        .distinct()
    )
    for id_col in id_cols:
        pairs = lookup_join(
            pairs,
            doc_shingles.select("doc_id", "shingles").toDF(id_col, f"of_{id_col}"),
            id_col,
            "inner",
        )
    intersection_size = F.size(F.array_intersect("of_node", "of_neighbour")).cast(
        "long"
    )
    total_size = F.size("of_node").cast("long") + F.size("of_neighbour")
    return pairs.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select(*id_cols)


def _with_group(df: DataFrame, groups: DataFrame, node_col: str) -> DataFrame:
    """Set each row's ``group`` to the component of its ``node_col``. An isolated node is its own group."""
    labelled = lookup_join(df, groups.withColumnRenamed("node", node_col), node_col)
    return labelled.withColumn("group", F.coalesce("component", node_col)).drop(
        "component"
    )


def _find_unresolved_documents(forest: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``group`` of the documents that share a region with another group."""
    members = _with_group(forest.select("doc_id", "region"), groups, "doc_id")
    mixed_regions = members.groupBy("region").agg(has_multiple_groups()).filter("mixed")
    return (
        lookup_join(members, mixed_regions, "region", "semi")
        .select("doc_id", "group")
        .distinct()
    )


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups connected by the edges in ``links``."""
    links, num_links = materialize_with_count(links)
    if not num_links:
        return groups
    merged = connected_components(links)
    relabelled = _with_group(
        groups.withColumnRenamed("component", "group"), merged, "group"
    )
    return (
        relabelled.select("node", F.col("group").alias("component"))
        .unionByName(merged)
        .distinct()
    )
