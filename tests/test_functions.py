"""Edge-case tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.conditions import null_safe_isin, check_status
from starloom.functions.events import (
    is_bot,
    extract_repo_owner,
    extract_repo_short_name,
)
from starloom.functions.times import (
    date_key,
    date_range,
    truncate_to_hour,
    hours_between,
    hour_range,
    instant,
    parse_utc,
    truncate_to_week,
)
from starloom.session import create_local_dataframe
from tests.support import at, january_date


@pytest.fixture
def assert_maps(spark):
    """Provide a function that checks an expression on the ``value`` column against an input-to-output mapping."""

    def check(expression, dtype, expected):
        input_df = create_local_dataframe(spark, zip(expected), f"value {dtype}")
        assert dict(input_df.select("value", expression).collect()) == expected

    return check


def test_parse_utc_converts_iso_timestamps_and_returns_null_otherwise(assert_maps):
    valid_cases = {
        "2025-01-01T05:00:00Z": at(5),
        "2025-01-01T05:00:00.25Z": at(5, 0, 0.25),
        "2025-01-01T05:00:00+05:30": at(0, -30),
        "2025-01-01T05:00:00.5-0800": at(13, 0, 0.5),
        "2025-01-01T05:00+01": at(4),
        "2025-01-01T05:00:00": at(5),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "2025",
        "05:00:00",
        "now",
        "2025-02-30T00:00:00Z",
        "2025-01-01T25:00:00Z",
    ]
    assert_maps(
        parse_utc("value"), "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_truncate_to_hour_handles_pre_epoch_and_dst_timestamps(assert_maps):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
    ]
    assert_maps(
        truncate_to_hour("value"),
        "timestamp_ntz",
        {ts: ts.replace(minute=0, second=0) for ts in timestamps},
    )


def test_hours_between_counts_boundaries(assert_maps):
    expected = {at(0, 59, 59): 0, at(1, 1): 1, at(0, -1): -1, at(48): 48, None: None}
    assert_maps(hours_between(instant(at(0, 59)), "value"), "timestamp_ntz", expected)


def test_weeks_start_on_monday_and_date_keys_use_yyyymmdd(assert_maps):
    assert_maps(
        truncate_to_week("value"),
        "timestamp_ntz",
        {at(119, 59): at(-48), at(120): at(120), None: None},
    )
    assert_maps(
        date_key("value"),
        "timestamp_ntz",
        {at(-1): 20241231, at(0): 20250101, None: None},
    )


def test_ranges_include_end_date_and_reject_end_before_start():
    assert hour_range(january_date(1), january_date(7)) == [
        at(hour) for hour in range(168)
    ]
    with pytest.raises(ValueError, match="before it starts"):
        date_range(january_date(2), january_date(1))


def test_is_bot_requires_exact_suffix(assert_maps):
    expected = {
        "ci[bot]": True,
        "ci[BOT]": False,
        "ci[bot] ": False,
        "t": False,
        None: None,
    }
    assert_maps(is_bot("value"), "string", expected)


def test_repo_names_split_at_first_slash(assert_maps):
    assert_maps(
        extract_repo_owner("value"),
        "string",
        {"a/b/c": "a", "/b": "", "b": None, None: None},
    )
    assert_maps(
        extract_repo_short_name("value"),
        "string",
        {"a/b/c": "b/c", "/b": "b", "b": "b", None: None},
    )


def test_conditions_are_never_null(assert_maps):
    assert_maps(null_safe_isin("value", [1]), "int", {1: True, 2: False, None: False})
    assert_maps(
        null_safe_isin("value", [1, None]), "int", {1: True, 2: False, None: True}
    )
    assert_maps(null_safe_isin("value", []), "int", {1: False, None: False})
    assert_maps(
        check_status(F.col("value")),
        "boolean",
        {True: "PASS", False: "FAIL", None: "FAIL"},
    )
