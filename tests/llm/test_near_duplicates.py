import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import bridges, lsh_forest, near_duplicates
from starloom.llm.arrays import to_byte_buffer
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    lowered_words,
    make_empty_documents,
    random_text,
    with_duplicate_row,
    random_words,
)
from tests.support import find_connected_components


def brute_force_near_duplicates(texts, shingle_size, min_percent):
    shingle_sets = []
    for words in map(lowered_words, texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left
        and 100 * (overlap := len(left & right))
        >= min_percent * (len(left) + len(right) - overlap)
    ]
    group_ids = {
        member: min(group)
        for group in find_connected_components(edges)
        for member in group
    }
    return {
        i: (i, len(shingles), group_ids.get(i, i), group_ids.get(i, i) == i)
        for i, shingles in enumerate(shingle_sets)
    }


def make_corpus():
    """Build texts with near-threshold edits, a similarity chain, a shared passage, exact duplicates and boundary pairs."""
    rng = random.Random(0)

    def apply_random_edits(original, num_edits):
        words = list(original)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
        return " ".join(words)

    chain_words = random_words(3, 400)
    unique_words = [f"u{i}" for i in range(300)]
    texts = [
        *(
            apply_random_edits(random_words(1, 150), rng.randint(0, 6))
            for _ in range(150)
        ),
        *(
            apply_random_edits(random_words(2, 120), rng.randint(1, 4))
            for _ in range(60)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{random_text(4, 60)} {random_text(100 + seed, rng.randint(1, 40))}"
            for seed in range(100)
        ),
        *[random_text(5, 30)] * 20,
        *[
            random_text(5, 30).upper().replace(" ", "\t\n"),
            "two words",
            "Two  Words",
            "words two",
            "É",
            "é",
        ],
        *(" ".join(unique_words[:count]) for count in (102, 87)),
        *(" ".join(unique_words[150:][:count]) for count in (102, 86)),
        *[
            random_text(6, 30_000),
            random_text(6, 29_000),
            random_text(6, 3000) + random_text(7, 20_000),
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_matches_brute_force_across_batch_boundaries(spark, settings):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    texts = make_corpus()
    result = near_duplicate_groups(
        with_duplicate_row(make_documents(spark, texts), 5),
        shingle_words=3,
        min_percent=85,
    )
    assert (
        by_id(result) == brute_force_near_duplicates(texts, 3, 85)
        and result.count() == len(texts) + 1
    )


def test_finds_edges_missed_by_candidate_generation(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_proposals",
        lambda _: create_local_dataframe(spark, [], "node long, neighbour long"),
    )
    monkeypatch.setattr(bridges, "TILE_SETS", 20)
    texts = make_corpus()
    assert by_id(
        near_duplicate_groups(make_documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5, 80)


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(start, start + 90))
        for pair in range(50)
        for start in (0, 10)
    ]
    signatures = lsh_forest.minhash_signatures(
        *lsh_forest.shingle_sets(pa.array(texts), 1)
    )
    labels = (
        to_byte_buffer(signatures)[0]
        .view(np.uint16)
        .reshape(50, 2, -1, lsh_forest.MAX_DEPTH)
    )
    collision_rates = (labels[:, 0] == labels[:, 1]).cumprod(axis=2).mean(axis=(0, 1))
    assert collision_rates == pytest.approx(
        0.8 ** np.arange(1, lsh_forest.MAX_DEPTH + 1), abs=0.04
    )


def test_prefix_depth_adapts_to_local_density(spark):
    sparse = [[1, 1, 1, 1], [1, 1, 1, 2], [1, 1, 2, 0]]
    dense = [[2, 1, branch, leaf] for branch in range(5) for leaf in range(2)]
    signatures = [
        np.uint16(path + [0] * 4).tobytes() * lsh_forest.TREES
        for path in sparse + dense
    ]
    neighbourhoods = lsh_forest.find_neighbourhoods(
        create_local_dataframe(
            spark, enumerate(signatures), "doc_id long, signature binary"
        ),
        2,
    )
    pairs = {
        (row.doc_id, neighbour.doc_id)
        for row in neighbourhoods.collect()
        for neighbour in row.neighbours
    }
    assert {neighbour_id for doc_id, neighbour_id in pairs if doc_id == 1} == {0, 2}
    assert {neighbour_id for doc_id, neighbour_id in pairs if doc_id == 6} == {5}


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_empty_documents(spark)).count() == 0
