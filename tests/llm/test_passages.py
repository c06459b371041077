import random
from collections import Counter
from contextlib import closing

import numpy as np
import pytest

from starloom.llm.passages import remove_repeated_passages
from starloom.llm.suffix_index import SuffixIndex
from starloom.llm.workspace import workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_empty_documents,
    random_text,
    with_duplicate_row,
)
from tests.support import get_physical_plan


def brute_force_dedup_passages(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        encoded[start : start + length]
        for encoded in encoded_texts
        for start in range(len(encoded) - length + 1)
    )
    for encoded in encoded_texts:
        duplicate_mask = np.zeros(len(encoded), bool)
        for start in range(len(encoded) - length + 1):
            duplicate_mask[start : start + length] |= (
                counts[encoded[start : start + length]] > 1
            )
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield len(encoded), boundaries[::2], boundaries[1::2], np.frombuffer(
            encoded, np.uint8
        )[~duplicate_mask].tobytes()


def make_corpus(length):
    """Build texts from substrings of a few sources, with lengths above and below the passage length threshold."""
    rng = random.Random(length)
    sources = [
        random_text(1, 600),
        random_text(2, 200, syllables=("é", "ß", "漢", "\x00")),
        "".join(rng.choices("ab", k=2000)),
    ]

    def sample_substring():
        source = rng.choice(sources)
        size = rng.choice([5, length // 2, length - 1, length, length + 1, 2 * length])
        start = rng.randrange(len(source) - size)
        return source[start : start + size]

    boundary_text = random_text(3, 200)
    split_text = random_text(4, 200)[:length]
    return [
        random_text(5, 100),
        *EDGE_CASE_TEXTS,
        *(
            "".join(sample_substring() for _ in range(rng.randint(1, 4)))
            for _ in range(30)
        ),
        f"<{boundary_text[:length]}>{boundary_text[-length + 1 :]}",
        f"[{boundary_text[:length]}]{boundary_text[-length + 1 :]}",
        *[split_text, split_text[: length // 2], split_text[length // 2 :]],
        *["y" * length, "z" * (length + 1), "start " + "ha " * 100_000 + "end"],
        random_text(6, 100) + random_text(7, 40_000) + random_text(6, 100),
    ]


@pytest.mark.parametrize(
    ("length", "batches", "max_group"), [(200, 4, 2000), (200, 1, 2), (41, 3, 4)]
)
def test_matches_brute_force(spark, length, batches, max_group):
    texts = make_corpus(length)
    result = remove_repeated_passages(
        with_duplicate_row(make_documents(spark, texts), 0), length, batches, max_group
    )
    expected = list(brute_force_dedup_passages([*texts, texts[0]], length))[:-1]
    assert {doc_id: row[1:] for doc_id, row in by_id(result).items()} == dict(
        enumerate(expected)
    )
    assert not spark.catalog.listTables(pattern="starloom_*")


def test_levels_compact_in_powers_of_two_and_join_without_a_shuffle(spark):
    docs = make_documents(
        spark, [random_text(seed % 5, 80) for seed in range(6)], partitions=1
    )
    with workspace(spark), closing(SuffixIndex(200)) as index:
        level_sizes, matched_ids = [], []
        for doc_id in range(6):
            matched_ids.append(
                {
                    row.doc_id
                    for row in index.add(docs.filter(f"doc_id = {doc_id}")).collect()
                }
            )
            level_sizes.append([level.batches for level in index.levels])
        assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
        assert matched_ids == [set()] * 5 + [{0, 5}]
        oldest_level, _, newest_level = (level.table.read() for level in index.levels)
        plan = get_physical_plan(
            oldest_level.join(newest_level.hint("merge"), "prefix", "semi")
        )
        assert (
            "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
        )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_empty_documents(spark), batches=3).count() == 0
