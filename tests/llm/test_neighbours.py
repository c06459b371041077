import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.hnsw import HnswGraph
from starloom.llm.neighbours import build_index, search_index
from starloom.session import create_local_dataframe
from starloom.sources.scratch import materialize


def make_embeddings(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(["shard", "block", "dimension", "score", "rank"], F.lit("other"))
    )


def neighbours(results):
    by_query = defaultdict(list)
    for row in sorted(results.collect()):
        by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(by_query[row.query_id])
    return by_query


def test_links_are_stored_in_a_flat_array_with_decreasing_layer_sizes():
    graph = HnswGraph.build(
        np.random.default_rng(0).normal(size=(600, 8)), degree=4, beam=16
    )
    assert [layer.shape for layer in graph.layers] == [
        (600, 8),
        (150, 4),
        (37, 4),
        (9, 4),
        (2, 4),
    ]
    assert graph.links.size == sum(layer.size for layer in graph.layers)
    for layer in graph.layers:
        for node, slots in enumerate(layer):
            adjacent = slots[slots >= 0].tolist()
            assert (
                0 < len(adjacent) == len(set(adjacent))
                and node not in adjacent
                and max(adjacent) < len(layer)
            )


def test_recall_across_shards_with_unequal_norms_and_a_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[1] + rng.normal(0, 0.02, (2000, 32))
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    index = materialize(build_index(embeddings, shard_rows=2000))
    actual = neighbours(
        search_index(index, embeddings.filter("vec_id % 20 = 0"), block_rows=200)
    )
    assert index.count() == 3 and sorted(actual) == list(range(0, 6000, 20))
    hits = 0
    for query_id, matches in actual.items():
        scores = np.where(
            np.arange(6000) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        assert [score for _, score in matches] == pytest.approx(
            [scores[vec_id] for vec_id, _ in matches], rel=1e-12
        )
        hits += len({vec_id for vec_id, _ in matches} & set(np.argsort(-scores)[:20]))
    assert hits >= 0.95 * 20 * len(actual)


def test_ties_between_duplicates_are_broken_by_smallest_id(spark):
    other_vectors = (np.random.default_rng(2).normal(size=(300, 4)) / 10).tolist()
    embeddings = make_embeddings(
        spark, enumerate([[1.0, 2.0, 0.0, 0.0]] * 500 + other_vectors)
    )
    actual = neighbours(
        search_index(
            build_index(embeddings), embeddings.filter("vec_id IN (2, 400)"), k=4
        )
    )
    assert actual == {
        2: [(0, 5.0), (1, 5.0), (3, 5.0), (4, 5.0)],
        400: [(0, 5.0), (1, 5.0), (2, 5.0), (3, 5.0)],
    }


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [2.0**100, 2.0**100]),
        (12, [-1.0, 0.5]),
        (None, [5.0, 5.0]),
    ]
    embeddings = make_embeddings(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows]
    )
    assert neighbours(search_index(build_index(embeddings), embeddings)) == {
        10: [(11, 2.0**100), (12, -1.0)],
        11: [(10, 2.0**100), (12, -(2.0**99))],
        12: [(10, -1.0), (11, -(2.0**99))],
    }


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    assert (
        search_index(build_index(empty_df), single_row_df).count()
        == search_index(build_index(single_row_df), empty_df).count()
        == 0
    )
