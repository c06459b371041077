"""Test SCD Type 2 history against a sequential scan of each key's observations."""

import random
from itertools import groupby, pairwise

import pytest

from starloom.functions.times import END_OF_TIME
from starloom.operators import ordered
from starloom.operators.history import (
    mark_current,
    build_versions,
    build_versions_across_nulls,
)
from starloom.session import create_local_dataframe
from tests.support import at, as_multiset, nulls_last, rows

OBSERVATION_SCHEMA = "key int, time timestamp_ntz, value string"
VERSION_COLUMNS = ("key", "value", "valid_from", "valid_to")


@pytest.fixture(params=["whole keys", "split keys"])
def sightings(request, monkeypatch):
    if request.param == "split keys":
        monkeypatch.setattr(ordered, "MAX_UNSPLIT_ROWS", 0)
    rng = random.Random(3)
    timestamps = [
        None,
        *(at(0, minute, second) for minute in range(20) for second in (0, 1)),
    ]
    keys, values = [1, 1, 2, 3, None], [*"AAAB", None]
    random_rows = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice(values))
        for _ in range(200)
    ]
    return [*random_rows, (4, at(2), "A"), (4, at(1), "A"), (5, None, None)]


def build_timelines(observations):
    sorted_rows = sorted(
        {row for row in observations if row[0] is not None},
        key=lambda row: list(map(nulls_last, row)),
    )
    return [
        (key, [row[1:] for row in group])
        for key, group in groupby(sorted_rows, lambda row: row[0])
    ]


def closed(key, starts):
    return [
        (key, value, start, end)
        for (start, value), (end, _) in pairwise([*starts, (None, None)])
    ]


def test_builds_one_version_per_run_of_equal_values(spark, sightings):
    expected = []
    for key, timeline in build_timelines(sightings):
        starts = [
            next(run)
            for _, run in groupby(timeline, lambda observation: observation[1])
        ]
        previous_values = [None, *(value for _, value in starts)]
        expected += [
            (*version, index, previous_values[index])
            for index, version in enumerate(closed(key, starts))
        ]
    actual_df = build_versions(
        create_local_dataframe(spark, sightings, OBSERVATION_SCHEMA),
        "key",
        "time",
        "value",
    )
    assert rows(
        actual_df, *VERSION_COLUMNS, "version_number", "previous_value"
    ) == as_multiset(*expected)


def test_null_values_do_not_end_a_run(spark, sightings):
    expected = []
    for key, timeline in build_timelines(sightings):
        starts, run_values = [], set()
        for (_, previous_value), (time, value) in pairwise([(None, None), *timeline]):
            if None not in (previous_value, value) and previous_value != value:
                run_values = set()
            if value not in run_values:
                run_values.add(value)
                starts.append((time, value))
        expected += closed(key, starts)
    actual_df = build_versions_across_nulls(
        create_local_dataframe(spark, sightings, OBSERVATION_SCHEMA),
        "key",
        "time",
        "value",
    )
    assert rows(actual_df, *VERSION_COLUMNS) == as_multiset(*expected)


def test_reverted_value_creates_new_version_and_timestamp_tie_creates_zero_length_version(
    spark,
):
    observations_df = create_local_dataframe(
        spark,
        [(1, at(0), "A"), (1, at(1), "B"), (1, at(2), "A"), (1, at(2), "C")],
        OBSERVATION_SCHEMA,
    )
    history_df = mark_current(
        build_versions_across_nulls(observations_df, "key", "time", "value")
    )
    assert rows(history_df, *VERSION_COLUMNS, "is_current") == as_multiset(
        (1, "A", at(0), at(1), False),
        (1, "B", at(1), at(2), False),
        (1, "A", at(2), at(2), False),
        (1, "C", at(2), END_OF_TIME, True),
    )
