"""Test boundary cases for sessionization and open/close event pairing."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import sessions
from starloom.operators.pairing import compute_latencies
from starloom.session import create_local_dataframe
from tests.support import at, as_multiset, rows


@pytest.mark.parametrize("busy_above", [1000, 2])
def test_new_session_starts_only_when_gap_exceeds_timeout(
    spark, monkeypatch, busy_above
):
    monkeypatch.setattr(sessions, "MAX_UNSPLIT_ROWS", busy_above)
    just_after_timeout = at(24, 50, 0.000001)
    page_views = [
        *[
            (1, at(23, 20), "a"),
            (1, at(23, 50), "b"),
            (1, at(23, 50), None),
            (1, at(24, 20), "a"),
        ],
        *[
            (1, just_after_timeout, "a"),
            (2, at(23, 55), None),
            (1, None, "c"),
            (None, at(0), "c"),
        ],
    ]
    events_df = create_local_dataframe(
        spark, page_views, "key int, time timestamp_ntz, page string"
    )
    assert rows(
        sessions.find_sessions(events_df, "key", "time", 30, pages="page")
    ) == as_multiset(
        (1, at(23, 20), at(24, 20), 2),
        (1, just_after_timeout, just_after_timeout, 1),
        (2, at(23, 55), at(23, 55), 0),
    )


def test_pairs_first_open_event_with_first_close_event(spark):
    records = [
        *[
            (1, at(0, 59), True),
            (1, at(1, 1), False),
            (1, at(5), True),
            (1, at(9), False),
            (1, None, False),
        ],
        *[(2, at(3), True), (2, at(3), False)],
        *[(3, at(1), False), (3, at(2), True), (3, at(4), False)],
        *[(4, at(1), True), (None, at(1), True), (None, at(2), False)],
    ]
    events_df = create_local_dataframe(
        spark, records, "key int, time timestamp_ntz, opens boolean"
    )
    latencies_df = compute_latencies(
        events_df, ["key"], "time", F.col("opens"), ~F.col("opens")
    )
    assert rows(latencies_df) == as_multiset(
        (1, at(0, 59), at(1, 1), 1), (2, at(3), at(3), 0)
    )
