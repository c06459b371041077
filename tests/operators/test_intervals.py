"""Test sweep-line overlap and gap detection against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, groupby
from typing import NamedTuple

import pytest

from starloom.operators import ordered
from starloom.operators.intervals import find_overlapping_pairs, count_overlaps_and_gaps
from starloom.session import create_local_dataframe
from tests.support import at, as_multiset, rows


class Version(NamedTuple):
    """A record version with its validity interval in whole minutes."""

    key: int
    id: int
    start: int | None
    end: int


def make_versions_df(spark, versions):
    records = [
        (*row[:2], None if row.start is None else at(0, row.start), at(0, row.end))
        for row in versions
    ]
    return create_local_dataframe(
        spark,
        records,
        "key int, id int, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )


@pytest.fixture(params=["whole keys", "split keys"])
def versions(request, monkeypatch):
    if request.param == "split keys":
        monkeypatch.setattr(ordered, "MAX_UNSPLIT_ROWS", 0)
    rng = random.Random(5)
    keys = [*[0] * 90, *rng.choices(range(1, 12), k=60)]
    intervals = [
        (key, rng.randrange(50), rng.choice([-4, 0, 1, 3, 10, 40])) for key in keys
    ]
    unique_versions = [
        Version(key, index, start, start + length)
        for index, (key, start, length) in enumerate(intervals)
    ]
    return [
        *unique_versions,
        *rng.choices(unique_versions, k=20),
        Version(0, 999, None, 50),
    ]


def find_all_overlaps(versions):
    sorted_versions = sorted(
        version for version in versions if version.start is not None
    )
    return [
        (left.key, left.id, right.id)
        for left, right in combinations(sorted_versions, 2)
        if left.key == right.key
        and left.id != right.id
        and left.start < right.end
        and right.start < left.end
    ]


def brute_force_gap_count(versions, key):
    key_versions = [
        version
        for version in versions
        if version.key == key and version.start is not None
    ]
    covered = [
        any(version.start <= minute < version.end for version in key_versions)
        for minute in range(100)
    ]
    return max(sum(is_covered for is_covered, _ in groupby(covered)) - 1, 0)


def test_overlapping_pairs_match_brute_force(spark, versions):
    actual = find_overlapping_pairs(make_versions_df(spark, versions), "key").collect()
    assert Counter(
        (row.key, *sorted([row.one.id, row.other.id])) for row in actual
    ) == as_multiset(*find_all_overlaps(versions))


def test_overlap_and_gap_counts_match_brute_force(spark, versions):
    overlap_counts = Counter(key for key, _, _ in find_all_overlaps(versions))
    actual = {
        key: tuple(counts)
        for key, *counts in count_overlaps_and_gaps(
            make_versions_df(spark, versions), "key"
        ).collect()
    }
    for key in {version.key for version in versions}:
        assert actual.get(key, (0, 0)) == (
            overlap_counts[key],
            brute_force_gap_count(versions, key),
        )


def test_adjacent_intervals_have_no_overlap_or_gap_and_nested_intervals_overlap(spark):
    adjacent = [Version(1, 1, 0, 5), Version(1, 2, 5, 9)]
    nested = [Version(2, 3, 0, 9), Version(2, 4, 2, 7), Version(2, 5, 4, 4)]
    assert rows(
        count_overlaps_and_gaps(make_versions_df(spark, adjacent + nested), "key")
    ) == as_multiset((1, 0, 0), (2, 3, 0))


def test_counts_overlaps_without_materializing_pairs(spark):
    num_versions = 60_000
    overlapping = [
        Version(1, index, index, num_versions) for index in range(num_versions)
    ]
    assert rows(
        count_overlaps_and_gaps(make_versions_df(spark, overlapping), "key")
    ) == as_multiset((1, num_versions * (num_versions - 1) // 2, 0))
