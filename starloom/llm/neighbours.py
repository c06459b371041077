"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so clusters of similar vectors are spread evenly across shards. The index is a
table with one row of flat arrays per shard. Every block of queries searches every shard, and the results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from starloom.llm.hnsw import HnswGraph

# Node n represents the identical vectors whose ids are ids[id_bounds[n]:id_bounds[n + 1]].
INDEX_SCHEMA = (
    "shard long, dimension int, degree int, ids array<long>, id_bounds array<long>, "
    "vectors array<double>, links array<int>"
)

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, degree: int = 24, beam_width: int = 80
) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` in shards of about ``shard_rows`` rows. Persist the result to reuse it.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, or has a null or non-finite
    component. Identical vectors in a shard share a node, and duplicate rows are indexed once.
    """

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        ids, matrix = _to_numpy(table)
        unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        node_members = np.unique(np.c_[np.argsort(permutation)[inverse], ids], axis=0)
        arrays = {
            "ids": node_members[:, 1],
            "id_bounds": lengths_to_offsets(np.bincount(node_members[:, 0])),
            "vectors": unique_vectors[permutation].ravel(),
            "links": HnswGraph.build(
                unique_vectors[permutation], degree, max(beam_width, degree)
            ).links,
        }
        metadata = {
            "shard": table["shard"][:1],
            "dimension": table["dimension"][:1],
            "degree": np.int32([degree]),
        }
        return pa.table(
            metadata
            | {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )

    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).repartition(_num_partitions(num_shards), "shard", "dimension")
    return sharded.groupBy("shard", "dimension").applyInArrow(build_shard, INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query's ``embedding``.

    Returns ``query_id`` (the query's own id), ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller ``vec_id``. Results exclude the
    query's own id and vectors of a different dimension. A query returns fewer than ``k`` rows if there are too few
    candidates, and none if it would not be valid for indexing. Duplicate queries count once. A larger
    ``beam_width`` improves recall.
    """

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, block, k, max(beam_width, k + 1))
            if len(shard) and len(block)
            else _RESULT_SCHEMA.empty_table()
        )

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    keys = ["shard", "block", "dimension"]
    num_partitions = _num_partitions(num_shards * num_blocks)
    graphs = index.withColumn("block", _explode_partition_ids(num_blocks))
    query_blocks = (
        _filter_valid_vectors(queries)
        .withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
    )
    graphs, query_blocks = (
        df.repartition(num_partitions, *keys).groupBy(keys)
        for df in (graphs, query_blocks)
    )
    candidates = graphs.cogroup(query_blocks).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).withColumn(
        "dimension", F.size("embedding")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _num_partitions(num_groups: int) -> int:
    """Return an explicit partition count. Graphs are small but CPU-heavy, so AQE should not coalesce them by size."""
    return min(4 * num_groups, 1 << 17)


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return each query's top ``k`` matches in one shard, rescored against the original vectors."""
    array_cols = ("ids", "id_bounds", "vectors", "links")
    ids, id_bounds, vectors, links = (
        shard[name][0].values.to_numpy() for name in array_cols
    )
    query_ids, queries = _to_numpy(block)
    vectors = vectors.reshape(-1, queries.shape[1])
    graph = HnswGraph(vectors, shard["degree"][0].as_py(), links)
    results = []
    unique_indices = np.unique(query_ids, return_index=True)[1]
    for batch in np.array_split(
        unique_indices, math.ceil(len(unique_indices) / _QUERY_BATCH_SIZE)
    ):
        nodes = graph.search(queries[batch], beam_width)
        scores = (vectors[nodes] * queries[batch, None, :]).sum(axis=2).ravel()
        id_counts = np.where(
            nodes >= 0, np.minimum(np.diff(id_bounds)[nodes], k + 1), 0
        ).ravel()
        hit_query_ids = np.repeat(
            np.repeat(query_ids[batch], nodes.shape[1]), id_counts
        )
        hit_vec_ids = ids[concat_ranges(id_bounds[nodes.ravel()], id_counts)]
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((hit_vec_ids, -scores, hit_query_ids))
        order = order[hit_vec_ids[order] != hit_query_ids[order]]
        order = order[
            concat_ranges(
                0, np.diff(find_run_starts(hit_query_ids[order]), append=len(order))
            )
            < k
        ]
        results.append(
            pa.table(
                [hit_query_ids[order], hit_vec_ids[order], scores[order]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)
