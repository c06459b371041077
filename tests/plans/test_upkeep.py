"""Tests that vacuum and compaction preserve all rows needed by readers and in-progress builds."""

import time
from pathlib import Path

import pytest

from starloom import schemas
from starloom.plans import upkeep
from starloom.sources.table import Table
from starloom.sources.versions import StaleBuildError
from tests.support import at, facts, rows, values


def days(spark, id_prefix, *day_numbers):
    return facts(
        spark,
        [
            {"event_id": f"{id_prefix}{day}", "event_timestamp": at(24 * day - 1)}
            for day in day_numbers
        ],
    )


def test_vacuum_preserves_retained_versions_running_builds_and_files_from_other_runs(
    spark, warehouse
):
    table = warehouse.table("fact_events")
    oldest_build = table.replace(days(spark, "a", 1))
    previous_build = table.replace(days(spark, "b", 1, 2))
    previous_version_df = table.read()
    table.replace_partitions(days(spark, "c", 2), [20250102])
    abandoned_build = table.build(days(spark, "d", 1))
    warehouse.table("fact_events").discard_unpublished()
    running_build = table.build(days(spark, "e", 1))
    other_run_dir = Path(
        warehouse.root, "fact_events/data/build=00000001-of-another-run"
    )
    other_run_dir.mkdir()

    report = upkeep.vacuum(warehouse, kept_versions=1)
    assert report == upkeep.VacuumReport(
        [oldest_build.folder.path, abandoned_build.folder.path], [str(other_run_dir)]
    )
    assert values(previous_version_df, "event_id") == ["b1", "b2"]
    assert upkeep.vacuum(warehouse, kept_versions=0).removed == [
        f"{previous_build.folder.path}/date_key=20250102"
    ]
    assert (
        upkeep.vacuum(warehouse, kept_versions=0).removed == []
        and other_run_dir.exists()
    )
    assert values(warehouse.read("fact_events"), "event_id") == ["b1", "c2"]
    with pytest.raises(StaleBuildError):
        table.publish(abandoned_build)
    table.publish(running_build)
    assert values(warehouse.read("fact_events"), "event_id") == ["e1"]


def test_compaction_merges_small_files_splits_large_files_and_is_idempotent(
    spark, tmp_path
):
    def make_notes(day, num_rows, num_files):
        return spark.range(num_rows, numPartitions=num_files).selectExpr(
            f"{day} AS day", "sha(string(id)) AS text"
        )

    table = Table(
        spark,
        tmp_path / "notes",
        schemas.struct(day=schemas.INT, text=schemas.TEXT),
        "day",
    )
    table.replace(
        make_notes(1, 50, 5)
        .union(make_notes(2, 50, 1))
        .union(make_notes(3, 4000, 1))
        .union(make_notes("NULL", 9, 3))
    )
    rows_before = rows(table.read())
    already_compact_paths = table.live_partitions()["2"]
    assert upkeep.compact(table, target_bytes=40_000) == {"1", "3", None}
    assert {day: len(sizes) for day, sizes in upkeep.get_file_sizes(table).items()} == {
        "1": 1,
        "2": 1,
        "3": 4,
        None: 1,
    }
    assert (
        rows(table.read()) == rows_before
        and table.live_partitions()["2"] == already_compact_paths
    )
    assert upkeep.compact(table, target_bytes=40_000) == set() and table.version == 2


def test_compaction_writes_without_buffering_all_rows(spark, tmp_path, monkeypatch):
    def yield_then_wait_for_output_file(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(tmp_path.glob("notes/data/build=00000002-*/**/part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds all its rows before it writes any")
            time.sleep(0.05)

    table = Table(
        spark,
        tmp_path / "notes",
        schemas.struct(day=schemas.INT, text=schemas.TEXT),
        "day",
    )
    table.replace(
        spark.range(30_000, numPartitions=3).selectExpr(
            "1 AS day", "sha(string(id)) AS text"
        )
    )
    original_build = table.build
    rows_before = rows(table.read())
    conf_before = spark.conf.getAll
    monkeypatch.setattr(
        table,
        "build",
        lambda df: original_build(
            df.mapInArrow(yield_then_wait_for_output_file, df.schema)
        ),
    )
    assert upkeep.compact(table) == {"1"}
    assert (
        rows(table.read()) == rows_before
        and len(upkeep.get_file_sizes(table)["1"]) == 1
    )
    assert spark.conf.getAll == conf_before
