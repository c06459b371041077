"""An LSH forest over MinHash signatures of word shingles.

Each tree assigns a document a path of ``MAX_DEPTH`` MinHash labels. Two documents match on a label with a probability
equal to their Jaccard similarity, so similar documents share long prefixes and are adjacent when sorted by path.
All trees are sorted in one range shuffle, which spreads even large runs of identical paths across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN,
    rows_to_binary,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

TREES = 32
MAX_DEPTH = 8

# Acceptable probability that a pair exactly at the similarity threshold shares no region in any tree.
MISS_PROBABILITY = 1e-6

# A node with more documents than this is split at the next depth.
CAPACITY = 8

_PATH_BYTES = 2 * MAX_DEPTH
_MULTIPLIERS = (
    mix64(np.arange(1, TREES * MAX_DEPTH + 1, dtype=np.uint64) * GOLDEN).astype(
        np.uint32
    )
    | 1
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as one flat array, along with the per-text offsets.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(*to_byte_buffer(pc.ascii_lower(texts)))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        shingles = shingles * GOLDEN + words.hashes.take(starts + i, mode="clip") * (
            starts + i < ends
        )
    shingles = mix64(shingles)
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each set's signature: its paths in all trees, using 16 bits of the minimum of each hash function."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    labels = np.zeros((len(offsets) - 1, len(_MULTIPLIERS)), np.uint16)
    labels[non_empty] = np.transpose(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    return rows_to_binary(labels)


def region_depth(similarity: float) -> int:
    """Return the greatest depth that satisfies ``MISS_PROBABILITY`` at this similarity, or 1 if none does."""
    valid_depths = (
        depth
        for depth in range(1, MAX_DEPTH + 1)
        if (1 - similarity**depth) ** TREES <= MISS_PROBABILITY
    )
    return max(valid_depths, default=1)


def find_neighbourhoods(signatures: DataFrame, min_depth: int) -> DataFrame:
    """Sort the paths in each ``signature``, and return a row per ``doc_id`` and tree in which it may have neighbours.

    A ``region`` is a tree's node at ``min_depth``. The depth adapts to the region: a document descends until its
    node holds at most ``CAPACITY`` documents, but stops before it becomes a singleton. Its ``neighbours`` are the
    adjacent documents in that node, each with the ``depth`` of their common prefix.
    """

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _find_batch_neighbours(batch, min_depth)

    paths = F.array(
        *(
            F.substring("signature", tree * _PATH_BYTES + 1, _PATH_BYTES)
            for tree in range(TREES)
        )
    )
    sort_keys = ("tree", "path", "doc_id")
    leaves = signatures.select("doc_id", F.posexplode(paths).alias("tree", "path"))
    schema = (
        "doc_id long, region long, neighbours array<struct<depth: long, doc_id: long>>"
    )
    return (
        leaves.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_neighbours, schema)
    )


def _find_batch_neighbours(batch: pa.RecordBatch, min_depth: int) -> pa.RecordBatch:
    """Find neighbours in a sorted batch. The first and last rows are always returned, as regions may span batches."""
    trees = batch["tree"].to_numpy()
    labels = to_byte_buffer(batch["path"])[0].view(np.uint16).reshape(-1, MAX_DEPTH)
    label_matches = (labels[1:] == labels[:-1]) & (trees[1:] == trees[:-1])[:, None]
    prefix_lengths = np.r_[0, label_matches.cumprod(axis=1).sum(axis=1), 0]

    def get_node_sizes(depth: int) -> np.ndarray:
        node_ids = np.cumsum(prefix_lengths[:-1] < depth)
        return np.bincount(node_ids)[node_ids]

    adjacent_depths = np.c_[prefix_lengths[:-1], prefix_lengths[1:]]
    target_depths = min_depth + sum(
        get_node_sizes(depth) > CAPACITY for depth in range(min_depth, MAX_DEPTH)
    )
    is_neighbour = (
        adjacent_depths
        >= np.maximum(
            np.minimum(target_depths, adjacent_depths.max(axis=1)), min_depth
        )[:, None]
    )
    rows, side = np.nonzero(is_neighbour)
    neighbour_ids = batch["doc_id"].take(rows + 2 * side - 1)
    neighbours = pa.StructArray.from_arrays(
        [adjacent_depths[is_neighbour], neighbour_ids], ["depth", "doc_id"]
    )
    regions = trees.astype(np.uint64)
    for column in labels.T[:min_depth]:
        regions = mix64(regions * GOLDEN + column)
    output_mask = is_neighbour.any(axis=1)
    output_mask[[0, -1]] = True
    columns = {
        "doc_id": batch["doc_id"],
        "region": regions.view(np.int64),
        "neighbours": pa.ListArray.from_arrays(
            lengths_to_offsets(is_neighbour.sum(axis=1)).astype(np.int32), neighbours
        ),
    }
    return pa.record_batch(columns).filter(output_mask)
