"""Tests for listing, reading and restoring hourly landing files."""

import gzip
from pathlib import Path

import pytest

from starloom import schemas
from starloom.session import create_local_dataframe
from starloom.sources import landing as landing_module
from tests.support import at, january_date, write_landing_file, get_physical_plan


def collect_ordered_texts(lines):
    return [row.line_text for row in lines.orderBy("file_name", "line_id").collect()]


def test_lists_hours_chronologically_and_ignores_invalid_file_names(landing):
    for name in (
        "2025-01-01-10",
        "2025-01-01-2",
        "2025-01-02-0",
        "2025-01-01-24",
        "notes",
    ):
        write_landing_file(landing, name, "{}")
    assert landing.hours() == [at(2), at(10), at(24)]
    assert landing.hours([january_date(2)]) == [at(24)]


def test_count_lines_skips_blank_lines_and_missing_or_corrupt_files(landing):
    write_landing_file(landing, "2025-01-01-0", "{}", "", " \t", "\u2003", "not json")
    write_landing_file(landing, "2025-01-01-1")
    # Simulate a truncated download.
    truncated_file = write_landing_file(landing, "2025-01-01-2", *map(str, range(500)))
    truncated_file.write_bytes(truncated_file.read_bytes()[:200])
    assert landing.count_lines([at(0), at(1), at(2), at(3)]) == {at(0): 2, at(1): 0}


@pytest.mark.parametrize("wanted", [2, 40])
def test_opens_only_requested_files(landing, wanted):
    hours = [at(hour) for hour in range(wanted)]
    for hour in hours:
        write_landing_file(landing, f"{hour.date()}-{hour.hour}", "{}")
    write_landing_file(landing, "2025-01-09-0").write_bytes(
        b"would fail if it were opened"
    )
    write_landing_file(landing, "old/2025-01-01-0", "{}", "{}")
    assert landing.read_lines(hours).count() == wanted
    assert landing.count_lines(hours) == dict.fromkeys(hours, 1)


def test_reads_hour_split_across_part_files(landing):
    hour_dir = Path(landing.path) / "2025-01-01-3.json.gz"
    hour_dir.mkdir()
    for name, text in {
        "part-00000.gz": "a\n",
        "part-00001.gz": "bbbbbbbbbb\ncccccccccc\n",
    }.items():
        (hour_dir / name).write_bytes(gzip.compress(text.encode()))
    write_landing_file(landing, "2025-01-01-4", "d")
    write_landing_file(landing, "2025-01-01-3.json.gz/2025-01-01-4", "no part")
    assert landing.count_lines(landing.hours()) == {at(3): 3, at(4): 1}
    assert collect_ordered_texts(landing.read_lines(landing.hours())) == [
        "a",
        "b" * 10,
        "c" * 10,
        "d",
    ]


def test_restore_preserves_line_order_and_splits_large_hour_into_part_files(
    spark, landing, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hours = [1, *[2] * 400, 3, 3]
    lines = [
        (line_id, f"2025-01-01-{hour}.json.gz", f" é {line_id}")
        for line_id, hour in enumerate(hours)
    ]
    landing.write_lines(
        create_local_dataframe(spark, reversed(lines), schemas.RAW_LINES)
    )
    assert collect_ordered_texts(landing.read_lines(landing.hours())) == [
        text for _, _, text in lines
    ]
    assert (
        gzip.decompress(
            (Path(landing.path) / "2025-01-01-1.json.gz").read_bytes()
        ).decode()
        == " é 0\n"
    )
    assert len(list(Path(landing.path).glob("2025-01-01-2.json.gz/part-*"))) > 4


def test_restore_never_overwrites_existing_file(spark, landing):
    write_landing_file(landing, "2025-01-01-0", "landed")
    with pytest.raises(FileExistsError):
        landing.write_lines(
            create_local_dataframe(
                spark, [(1, "2025-01-01-0.json.gz", "archived")], schemas.RAW_LINES
            )
        )
    assert collect_ordered_texts(landing.read_lines([at(0)])) == ["landed"]


def test_repartitions_oversized_file(landing, monkeypatch):
    lines = list(map(str, range(2000)))
    write_landing_file(landing, "2025-01-01-0", *lines)
    assert "Exchange" not in get_physical_plan(landing.read_lines([at(0)]))
    monkeypatch.setattr(landing_module, "BYTES_PER_TASK", 1000)
    monkeypatch.setattr(type(landing.spark.sparkContext), "defaultParallelism", 8)
    repartitioned = landing.read_lines([at(0)])
    assert (
        "Exchange" in get_physical_plan(repartitioned)
        and collect_ordered_texts(repartitioned) == lines
    )


def test_oversized_hours_get_dedicated_partitions_and_small_hours_are_not_repartitioned(
    landing, monkeypatch
):
    large_files = [
        write_landing_file(landing, f"2025-01-0{day}-0", *map(str, range(2000)))
        for day in (1, 2)
    ]
    write_landing_file(landing, "2025-01-03-0", "small")
    monkeypatch.setattr(
        landing_module, "BYTES_PER_TASK", large_files[0].stat().st_size // 3 + 1
    )
    monkeypatch.setattr(type(landing.spark.sparkContext), "defaultParallelism", 64)
    task_assignments = (
        landing.read_lines(landing.hours())
        .selectExpr("file_name", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        len(task_assignments) == 4001
        and len(set(task_assignments))
        == len({row.task for row in task_assignments})
        == 7
    )
