"""Test graph algorithms and the similarity join against reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from starloom.operators import similarity
from starloom.operators.graphs import (
    bipartite_page_rank,
    connected_components,
    find_roots,
)
from starloom.session import create_local_dataframe
from tests.support import as_multiset, find_connected_components, rows


def test_find_roots_handles_long_chains_hubs_and_cycles(spark):
    chain = dict(pairwise(range(40)))
    hub = dict.fromkeys(range(100, 130), 20)
    parents = (
        chain
        | hub
        | {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 300: 301, 301: 300}
    )

    def traverse_to_root(child):
        node, depth = child, 0
        while node in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return (child, None, None) if node in parents else (child, node, depth)

    actual_df = find_roots(
        create_local_dataframe(spark, parents.items(), "child bigint, parent bigint")
    )
    assert rows(actual_df, "child", "root", "depth") == as_multiset(
        *map(traverse_to_root, parents)
    )


def test_connected_components_handles_paths_hubs_and_random_edges(spark):
    rng = random.Random(6)
    random_edges = [tuple(rng.sample(range(1000, 1150), 2)) for _ in range(80)]
    edges = [
        *pairwise(range(100)),
        *((500, spoke) for spoke in range(501, 600)),
        *random_edges,
        *random_edges[:9],
    ]
    actual = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "node bigint, neighbour bigint")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(edges)


@pytest.mark.parametrize("iterations", [1, 6])
def test_page_rank_matches_synchronous_power_iteration(spark, iterations):
    rng = random.Random(7)
    stars = [(rng.randrange(12), rng.choice([0, 0, *range(6)])) for _ in range(40)]
    neighbours = defaultdict(set)
    for actor, repo in stars:
        neighbours["actor", actor].add(("repo", repo))
        neighbours["repo", repo].add(("actor", actor))
    ranks = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        contribs = {
            node: ranks[node] / len(adjacent) for node, adjacent in neighbours.items()
        }
        ranks = {
            node: 0.15 / len(ranks) + 0.85 * sum(map(contribs.get, adjacent))
            for node, adjacent in neighbours.items()
        }

    actual_df = bipartite_page_rank(
        create_local_dataframe(spark, stars, "actor int, repo int"),
        "repo",
        "actor",
        iterations,
    )
    expected = {
        node_id: rank
        for (node_type, node_id), rank in ranks.items()
        if node_type == "repo"
    }
    assert {row.repo: row.value for row in actual_df.collect()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.2, 5), (0.5, 1)])
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, monkeypatch, threshold, min_size
):
    monkeypatch.setattr(similarity, "_SETS_PER_TILE", 3)
    rng = random.Random(8)
    sets = {
        set_id: {0, *rng.sample(range(40), rng.choice([0, 1, 4, 5, 8, 25]))}
        for set_id in range(60)
    }
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if min(len(left), len(right)) >= min_size
        and len(left & right) / len(left | right) >= threshold
    ]
    members_df = create_local_dataframe(
        spark,
        [(set_id, item) for set_id in sets for item in sets[set_id]],
        "set int, item int",
    )
    assert rows(
        similarity.find_similar_sets(members_df, threshold, min_size)
    ) == as_multiset(*expected)


def test_item_shared_by_all_sets_does_not_generate_all_pairs(spark):
    members_df = spark.range(250_000).selectExpr(
        "id div 5 AS set", "if(id % 5 = 0, -1, id) AS item"
    )
    assert similarity.find_similar_sets(members_df, threshold=0.2, min_size=5).isEmpty()
