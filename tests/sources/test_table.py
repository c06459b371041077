"""Tests for atomic table writes and snapshot isolation for readers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.session import create_local_dataframe
from starloom.sources.table import BatchId, BuildRefusedError, StaleBuildError, Table
from starloom.sources.upserts import TOMBSTONE_COLUMN, UpsertTable
from tests.support import as_multiset, corrupt_data_files, facts, rows

SCHEMA = schemas.struct(day=schemas.INT, text=schemas.TEXT)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens a new handle to the same partitioned table, as a separate job would."""
    return lambda: Table(spark, tmp_path / "notes", SCHEMA, "day")


@pytest.fixture
def notes(spark):
    return lambda *records: create_local_dataframe(spark, records, SCHEMA)


def test_missing_table_reads_as_empty(opened):
    assert (opened().version, opened().read().schema, rows(opened().read())) == (
        0,
        SCHEMA,
        as_multiset(),
    )


def test_build_is_invisible_until_published_and_readers_keep_their_version(
    opened, notes
):
    table = opened()
    table.replace(notes((1, "old")))
    build = table.build(table.read().withColumn("text", F.upper("text")))
    previous_version_df = opened().read()
    table.publish(build)
    assert (rows(previous_version_df), rows(opened().read())) == (
        as_multiset((1, "old")),
        as_multiset((1, "OLD")),
    )


def test_replace_partitions_does_not_rewrite_other_partitions(opened, notes):
    opened().replace(
        notes((1, "kept"), (2, "replaced"), (3, "emptied"), (None, "emptied"))
    )
    unaffected_files = {
        path for path in opened().read().inputFiles() if "day=1" in path
    }
    opened().replace_partitions(notes((2, "new")), [2, 3, None])
    opened().append(notes((2, "added")))
    assert rows(opened().read()) == as_multiset((1, "kept"), (2, "new"), (2, "added"))
    assert unaffected_files < set(opened().read().inputFiles())


def test_stale_build_cannot_overwrite_concurrent_write(opened, notes):
    stale_writer = opened()
    build = stale_writer.build(notes((1, "slow")))
    opened().replace(notes((1, "fast")))
    with pytest.raises(StaleBuildError):
        stale_writer.publish(build)
    assert (rows(opened().read()), opened().unused_paths()) == (
        as_multiset((1, "fast")),
        [build.folder.path],
    )


def test_rejected_build_is_deleted(opened, notes):
    table = opened()
    build = table.build(notes((1, "wrong")))
    with pytest.raises(BuildRefusedError, match="notes"):
        table.refuse(build, "it is wrong")
    assert not Path(build.folder.path).exists()


def test_external_files_are_readable_and_never_modified(spark, opened, notes, tmp_path):
    external_path = str(tmp_path / "export")
    notes((1, "exported")).write.parquet(external_path)
    opened().adopt(external_path)
    opened().append(notes((2, "added")))
    assert rows(opened().read()) == as_multiset((1, "exported"), (2, "added"))
    opened().replace(notes())
    assert (rows(opened().read()), rows(spark.read.parquet(external_path))) == (
        as_multiset(),
        as_multiset((1, "exported")),
    )


def test_upsert_updates_deletes_compacts_and_ignores_replayed_batch(
    spark, notes, tmp_path
):
    table = UpsertTable(spark, tmp_path / "keyed", SCHEMA, ["day"], max_builds=2)
    table.upsert(notes((1, "a"), (2, "a"), (None, "a")), BatchId("stream", 0))
    table.upsert(notes((1, "b"), (None, "b")), BatchId("stream", 1))
    table.upsert(notes((1, "repeated")), BatchId("stream", 1))
    table.upsert(
        notes((2, "a")).withColumn(TOMBSTONE_COLUMN, F.lit(True)), BatchId("stream", 2)
    )
    assert (rows(table.read()), len(table.live_paths())) == (
        as_multiset((1, "b"), (None, "b")),
        1,
    )
    assert rows(table.read(matching=notes((None, "")).select("day"))) == as_multiset(
        (None, "b")
    )


def test_lookup_and_compaction_access_only_affected_buckets(spark, notes, tmp_path):
    table = UpsertTable(
        spark, tmp_path / "keyed", SCHEMA, ["day"], buckets=4, max_builds=2
    )
    table.upsert(notes(*((day, "a") for day in range(1, 21))), last_key=20)
    table.upsert(notes((1, "b")))
    unaffected_paths = [
        paths[0] for paths in table.live_partitions().values() if len(paths) == 1
    ]
    corrupt_data_files(unaffected_paths)
    table.upsert(notes((1, "c")))
    assert rows(table.read(matching=notes((1, "")).select("day"))) == as_multiset(
        (1, "c")
    )
    assert (
        len(unaffected_paths) == 3
        and set(unaffected_paths) < set(table.live_paths())
        and len(table.live_paths()) == 4
    )
    assert table.properties["last_key"] == 20


def test_table_is_rebucketed_when_bucket_count_changes(spark, notes, tmp_path):
    UpsertTable(spark, tmp_path / "keyed", SCHEMA, ["day"]).upsert(
        notes(*((day, "a") for day in range(1, 21)))
    )
    table = UpsertTable(spark, tmp_path / "keyed", SCHEMA, ["day"], buckets=4)
    lookup_keys = notes((1, ""), (2, "")).select("day")
    assert rows(table.read(matching=lookup_keys)) == as_multiset((1, "a"), (2, "a"))
    table.upsert(notes((1, "b")))
    assert rows(table.read(matching=lookup_keys)) == as_multiset((1, "b"), (2, "a"))
    assert (table.read().count(), len(table.live_partitions())) == (20, 4)


def test_warehouse_registers_tables_as_sql_views(spark, warehouse):
    warehouse.table("fact_events").replace(facts(spark, [{}, {}]))
    assert warehouse.create_views() == ["fact_events"]
    assert rows(spark.sql("SELECT count(*) FROM fact_events")) == as_multiset((2,))
