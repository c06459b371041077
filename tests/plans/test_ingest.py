"""Test that loading, staging, merging and profiling are restartable and idempotent. Corrupt files are synthetic."""

import json
from pathlib import Path
from unittest import mock

from starloom import schemas
from starloom.plans.ingest.load_log import clear_dates, record_load_attempts
from starloom.plans.ingest.loading import (
    LoadReport,
    load_dates,
    load_hours,
    reload_dates,
)
from starloom.plans.ingest.merging import merge_lines
from starloom.plans.ingest.profiling import profile_dates
from starloom.plans.ingest.staging import (
    StagingReport,
    stage_dates,
    write_rejected_lines,
)
from starloom.session import create_local_dataframe
from tests.support import (
    at,
    as_multiset,
    crash_before_publishing,
    january_date,
    write_landing_file,
    get_physical_plan,
    plans_written,
    rows,
    count_column_scans,
    values,
)

SINGLE_DAY_RANGE = (january_date(1), january_date(1))


def read_staged_ids(warehouse):
    return values(warehouse.read("staged_events"), "event_id")


def list_partition_files(warehouse, file_date):
    return {
        path
        for path in warehouse.read("staged_events").inputFiles()
        if f"file_date={file_date}" in path
    }


def test_load_retries_failed_hours_and_skips_loaded_hours(warehouse, landing):
    loaded_file = write_landing_file(landing, "2025-01-01-0", {"id": "a"}, "broken", "")
    write_landing_file(landing, "2025-01-01-1").write_bytes(b"not gzip")
    assert load_dates(warehouse, landing, *SINGLE_DAY_RANGE, at(30)) == LoadReport(
        24, loaded=1, skipped=0, failed=23
    )

    loaded_file.write_bytes(b"would fail if it were opened")
    write_landing_file(landing, "2025-01-01-1", {"id": "b"})
    assert load_dates(warehouse, landing, *SINGLE_DAY_RANGE, at(31)) == LoadReport(
        24, loaded=1, skipped=1, failed=22
    )
    assert read_staged_ids(warehouse) == ["a", "b"]
    assert rows(warehouse.read("load_log")) == as_multiset(
        (at(0), at(30), 2, "success"),
        (at(1), at(31), 1, "success"),
        *((at(hour), at(31), 0, "failed") for hour in range(2, 24)),
    )


def test_valid_files_are_scanned_once_and_corrupt_file_rescans_are_bounded(
    warehouse, landing
):
    for hour in range(48):
        write_landing_file(
            landing,
            f"{at(hour).date()}-{hour % 24}",
            *[{"id": str(hour)}] * hour,
            "broken",
            " ",
        )
    write_landing_file(landing, "2025-01-02-7").write_bytes(b"not gzip")
    for day, expected_loaded, expected_scans in [
        (january_date(1), 24, 1),
        (january_date(2), 23, 3),
    ]:
        with mock.patch.object(landing, "_scan", wraps=landing._scan) as scan_spy:
            assert (
                load_dates(warehouse, landing, day, day, at(50)).loaded,
                scan_spy.call_count,
            ) == (expected_loaded, expected_scans)
    logged_counts = rows(
        warehouse.read("load_log").filter("status = 'success'"),
        "partition_hour",
        "row_count",
    )
    assert logged_counts == as_multiset(
        *((at(hour), hour + 1) for hour in range(48) if hour != 31)
    )


def test_failed_attempt_preserves_previous_row_count(warehouse):
    record_load_attempts(warehouse, [at(0)], {at(0): 9}, at(5))
    record_load_attempts(warehouse, [at(0)], {}, at(6))
    assert rows(warehouse.read("load_log")) == as_multiset((at(0), at(6), 9, "failed"))


def test_retry_after_crash_before_log_commit_does_not_duplicate_events(
    warehouse, landing
):
    for hour, event_id in enumerate("abc"):
        write_landing_file(landing, f"2025-01-01-{hour}", {"id": event_id})
    load_hours(warehouse, landing, [at(0)], at(30))
    with crash_before_publishing("load_log"):
        load_hours(warehouse, landing, landing.hours(), at(30), hours_per_step=1)
    assert read_staged_ids(warehouse) == ["a", "b"]
    assert load_hours(warehouse, landing, landing.hours(), at(31)).loaded == 2
    assert read_staged_ids(warehouse) == ["a", "b", "c"]


def test_clear_dates_includes_entire_end_date_and_is_idempotent(warehouse):
    record_load_attempts(warehouse, [at(-1), at(0), at(47), at(48)], {}, at(50))
    assert [
        clear_dates(warehouse, january_date(1), january_date(2)) for _ in range(2)
    ] == [2, 0]
    assert values(warehouse.read("load_log"), "partition_hour") == [at(-1), at(48)]


def test_staging_and_reloading_overwrite_only_target_partition(warehouse, landing):
    first_file = write_landing_file(
        landing, "2025-01-01-0", {"id": "a"}, {"id": "a"}, {}, ""
    )
    write_landing_file(landing, "2025-01-02-0", {"id": "z"})
    assert stage_dates(warehouse, landing, landing.dates()) == StagingReport(
        raw_rows=4, staged_rows=3
    )
    unaffected_files = list_partition_files(warehouse, january_date(2))

    write_landing_file(landing, "2025-01-01-0", {"id": "b"})
    stage_dates(warehouse, landing, [january_date(1)])
    assert read_staged_ids(warehouse) == ["b", "z"]
    first_file.unlink()
    assert reload_dates(warehouse, landing, *SINGLE_DAY_RANGE, at(50)).failed == 24
    assert (
        read_staged_ids(warehouse),
        list_partition_files(warehouse, january_date(2)),
    ) == (["z"], unaffected_files)


def test_merge_moves_updated_events_across_partitions_and_rerun_is_noop(
    warehouse, landing
):
    write_landing_file(landing, "2025-01-01-0", {"id": "a"}, {"id": "a"}, {"id": "b"})
    write_landing_file(landing, "2025-01-02-0", {"id": "c"})
    stage_dates(warehouse, landing, landing.dates())
    unaffected_files = list_partition_files(warehouse, january_date(2))
    write_landing_file(
        landing, "2025-01-03-2", {"id": "a", "type": "first"}, {"id": "d"}
    )
    write_landing_file(
        landing,
        "2025-01-03-10",
        {"id": "a", "type": "second"},
        {"id": "a", "type": "last"},
    )
    lines_df = landing.read_lines(landing.hours([january_date(3)]))

    assert rows(merge_lines(warehouse, lines_df)) == as_multiset(
        ("a", "updated"), ("d", "inserted")
    )
    assert rows(
        warehouse.read("staged_events"), "event_id", "event_type", "file_date"
    ) == as_multiset(
        ("a", "last", january_date(3)),
        ("b", None, january_date(1)),
        ("c", None, january_date(2)),
        ("d", None, january_date(3)),
    )
    version = warehouse.table("staged_events").version
    merge_lines(warehouse, lines_df)
    assert (
        warehouse.table("staged_events").version,
        list_partition_files(warehouse, january_date(2)),
    ) == (version, unaffected_files)


def test_merge_of_new_files_scans_payloads_only_in_final_write(warehouse, landing):
    write_landing_file(landing, "2025-01-01-0", {"id": "a"}, {"id": "b"})
    stage_dates(warehouse, landing, landing.dates())
    write_landing_file(landing, "2025-01-01-1", {"id": "a"}, {"id": "c"}, {"id": "c"})
    with plans_written() as plans:
        actions_df = merge_lines(warehouse, landing.read_lines([at(1)]))
    assert [
        plan for plan in plans if count_column_scans("payload_json", [plan])
    ] == plans[-1:]
    assert count_column_scans(
        "key_block", plans
    ) == 0 and "Window" not in get_physical_plan(actions_df)
    assert rows(actions_df) == as_multiset(("a", "updated"), ("c", "inserted"))
    staged_rows = rows(warehouse.read("staged_events"), "event_id", "file_hour")
    assert staged_rows == as_multiset(("a", at(1)), ("b", at(0)), ("c", at(1)))


def test_merge_is_idempotent_for_edge_cases_and_noop_for_empty_input(spark, warehouse):
    # Synthetic edge cases: a file name with an invalid hour, a duplicated empty ID, and lines without an ID.
    edge_cases = [
        (1, "2025-01-01-x.json.gz", '{"id": "a"}'),
        (2, "2025-01-02-3.json.gz", '{"id": ""}'),
        (3, "2025-01-02-3.json.gz", '{"id": ""}'),
        (4, "2025-01-02-3.json.gz", '{"id": null}'),
        (5, "2025-01-02-3.json.gz", None),
    ]
    lines_df = create_local_dataframe(spark, edge_cases, schemas.RAW_LINES)
    assert rows(merge_lines(warehouse, lines_df)) == as_multiset(
        ("a", "inserted"), ("", "inserted")
    )
    assert rows(merge_lines(warehouse, lines_df)) == as_multiset(
        ("a", "updated"), ("", "updated")
    )
    assert merge_lines(warehouse, lines_df.limit(0)).isEmpty()
    staging_table = warehouse.table("staged_events")
    assert (
        staging_table.version,
        rows(staging_table.read(), "event_id", "file_hour"),
    ) == (1, as_multiset(("a", None), ("", at(27))))


def test_rejected_lines_are_counted_and_not_duplicated_on_rerun(warehouse, landing):
    write_landing_file(landing, "2025-01-01-0", {"id": "a"}, {}, "broken", "broken")
    for _ in range(2):
        assert write_rejected_lines(warehouse, landing.read_lines([at(0)])) == {
            "malformed": 2,
            "missing_id": 1,
        }
    assert warehouse.read("rejected_lines").count() == 3


def test_profile_is_written_as_json_sorted_by_count_descending(warehouse, landing):
    first_push = {"type": "PushEvent", "id": "early"}
    write_landing_file(
        landing,
        "2025-01-01-10",
        {"type": "PushEvent", "id": "late"},
        *[{"type": "WatchEvent"}] * 3,
    )
    write_landing_file(landing, "2025-01-01-2", {}, first_push)
    counts = {"WatchEvent": 3, "PushEvent": 2, "UNKNOWN": 1}
    assert profile_dates(warehouse, landing, [january_date(1), january_date(2)]) == {
        january_date(1): counts,
        january_date(2): {},
    }
    (report_path,) = Path(warehouse.root).glob(
        "type_profile/data/*/file_date=2025-01-01/*.json"
    )
    assert [
        json.loads(line)["event_type"] for line in report_path.read_text().splitlines()
    ] == list(counts)
    assert values(warehouse.read("type_samples"), "line_text") == [
        json.dumps(first_push)
    ]
