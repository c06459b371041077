"""Test both as-of join strategies against a brute-force comparison of every row with every version."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators import as_of
from starloom.operators.as_of import as_of_join, resolve_overlaps, build_timelines
from starloom.session import create_local_dataframe
from tests.support import at, as_multiset, rows

VERSION_SCHEMA = (
    "key int, valid_from timestamp_ntz, valid_to timestamp_ntz, value bigint"
)
ROW_SCHEMA = "key int, time timestamp_ntz"


@pytest.fixture(autouse=True, params=[1000, 2], ids=["by range", "by merge"])
def method(request, monkeypatch):
    monkeypatch.setattr(as_of, "MAX_SCANNED_VERSIONS", request.param)


def test_join_uses_half_open_intervals_and_returns_each_row_once(spark):
    versions = [
        (1, at(1), at(2), 10),
        (1, at(2), at(2), 11),
        (1, at(2), at(3), 12),
        (1, at(4), None, 13),
        (1, None, at(9), 14),
        (2, at(1), None, 20),
        (None, at(0), None, 30),
    ]
    expected = [
        (1, at(0), None),
        (1, at(1), 10),
        (1, at(2), 12),
        (1, at(2), 12),
        (1, at(3), None),
        (1, at(99), 13),
        (1, None, None),
        (2, at(1), 20),
        (3, at(1), None),
        (None, at(1), None),
    ]
    left_df = create_local_dataframe(spark, [row[:2] for row in expected], ROW_SCHEMA)
    assert rows(
        as_of_join(
            left_df,
            build_timelines(
                create_local_dataframe(spark, versions, VERSION_SCHEMA), "key"
            ),
            "time",
        )
    ) == as_multiset(*expected)


@pytest.mark.parametrize(("aggregate", "combine"), [(F.max, max), (F.sum, sum)])
def test_aggregates_overlapping_versions(spark, aggregate, combine):
    rng = random.Random(4)
    intervals = [
        (key, rng.randrange(60), rng.choice([-3, 0, 1, 2, 7, 30]))
        for key in [*[1] * 40, *[2] * 9, 3, 3]
    ]
    versions = [
        (key, at(0, start), at(0, start + length), value)
        for value, (key, start, length) in enumerate(intervals)
    ]
    versions += versions[:5]
    left_rows = [
        (key, at(0, minute, second))
        for key in (1, 2, 3)
        for minute in range(-1, 92)
        for second in (0, 30)
    ]

    def get_expected_row(key, time):
        active_values = [
            value
            for version_key, start, end, value in versions
            if version_key == key and start <= time < end
        ]
        return key, time, combine(active_values) if active_values else None

    timelines = resolve_overlaps(
        build_timelines(create_local_dataframe(spark, versions, VERSION_SCHEMA), "key"),
        aggregate,
    )
    assert rows(
        as_of_join(
            create_local_dataframe(spark, left_rows, ROW_SCHEMA), timelines, "time"
        )
    ) == as_multiset(*(get_expected_row(*row) for row in left_rows))
