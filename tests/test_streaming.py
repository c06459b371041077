"""Tests for exactly-once stream processing with restarts, replayed batches and arbitrarily late events."""

from itertools import count

import pytest

from starloom import schemas
from starloom.plans.model.sql import ACTORS
from starloom.session import create_local_dataframe
from starloom.sources import landing as landing_module
from starloom.sources.snapshot import read_table
from starloom.streaming import ingest, model, quality, queries, serving
from starloom.streaming.replay import watch_events
from tests.support import (
    at,
    as_multiset,
    crash_before_publishing,
    corrupt_data_files,
    january_date,
    write_landing_file,
    plans_written,
    make_repo_versions,
    rows,
    run_sql,
    count_column_scans,
    make_staged_events,
    values,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Provide a function that writes any given events and runs a job from its checkpoint until it has caught up."""
    delivery_ids = count()

    def run(job, *events, **defaults):
        if events:
            make_staged_events(spark, events, **defaults).coalesce(1).write.parquet(
                f"{tmp_path}/feed/{next(delivery_ids)}"
            )
        query = job(warehouse, watch_events(spark, f"{tmp_path}/feed"))
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def lose_last_commit(tmp_path):
    """Provide a function that deletes the last checkpoint commit so that Spark replays the batch.

    This simulates a crash after a batch is written but before it is committed.
    """

    def delete_last_commit():
        last_commit = max(tmp_path.glob("warehouse/_streams/*/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    return delete_last_commit


def test_each_landing_file_is_staged_exactly_once(warehouse, landing, lose_last_commit):
    write_landing_file(landing, "2025-01-01-5", {"id": "a"}, {"id": "a"}, {})
    ingest.stage_files(warehouse, landing).awaitTermination()
    lose_last_commit()
    write_landing_file(landing, "2025-01-01-2", {"id": "b"})
    for _ in range(2):
        ingest.stage_files(warehouse, landing).awaitTermination()
    assert values(warehouse.read("staged_events"), "event_id") == ["a", "a", "b"]


def test_staging_repartitions_large_file_and_ignores_subdirectories(
    warehouse, landing, monkeypatch, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(landing_module, "BYTES_PER_TASK", 1000)
    write_landing_file(
        landing, "2025-01-01-0", *({"id": event_id} for event_id in range(2000))
    )
    write_landing_file(landing, "2025-01-02-0", {"id": "small"})
    write_landing_file(landing, "old/2025-01-02-0", {"id": "elsewhere"})
    ingest.stage_files(warehouse, landing).awaitTermination()
    staged_df = warehouse.read("staged_events")
    assert staged_df.count() == 2001 and 3 <= len(staged_df.inputFiles()) <= 6


def test_late_duplicates_are_dropped_and_counted(
    spark, warehouse, feed, lose_last_commit, settings, tmp_path
):
    settings({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    duplicates_df = make_staged_events(
        spark, [{"event_id": "a", "created_at": at(9000)}] * 300
    )
    duplicates_df.repartition(3).write.parquet(f"{tmp_path}/feed/flood")
    ingest.drop_redeliveries(
        warehouse, watch_events(spark, f"{tmp_path}/feed", 1)
    ).awaitTermination()
    assert rows(warehouse.read("dedup_counts")) == as_multiset((3, 300, 1))
    lose_last_commit()
    with crash_before_publishing("unique_events"):
        feed(
            ingest.drop_redeliveries,
            {"event_id": "a"},
            {"event_id": "b", "created_at": at(-9000)},
        )
    feed(ingest.drop_redeliveries)
    assert ingest.count_dropped_duplicates(warehouse) == 300
    assert rows(
        warehouse.read("unique_events"), "event_id", "created_at"
    ) == as_multiset(("a", at(9000)), ("b", at(-9000)))


def test_dedup_does_not_rescan_batch_for_id_ranges(feed):
    with plans_written() as first_plans:
        feed(ingest.drop_redeliveries, {"event_id": "a"})
    with plans_written() as second_plans:
        feed(ingest.drop_redeliveries, {"event_id": "a"}, {"event_id": "b"})
    # Selecting new events scans the batch three times and two key sets twice each. Once IDs have been stored,
    # comparing against them adds one scan of the stored IDs and one of the batch.
    assert (
        count_column_scans("event_id", first_plans),
        count_column_scans("event_id", second_plans),
        count_column_scans("key_block", second_plans),
    ) == (7, 9, 0)


def test_dedup_compares_ids_as_strings_and_handles_empty_batch(
    spark, warehouse, feed, tmp_path
):
    ids = ["", " 7", "07", "7", "7" * 17, "7" * 40, "é"]
    events = [{"event_id": event_id} for event_id in [*ids, *ids, None]]
    feed(ingest.drop_redeliveries, *events, event_type="first")
    make_staged_events(spark, []).write.parquet(f"{tmp_path}/feed/empty")
    feed(ingest.drop_redeliveries)
    feed(ingest.drop_redeliveries, *events, event_type="again")
    deduplicated_rows = rows(warehouse.read("unique_events"), "event_id", "event_type")
    assert deduplicated_rows == as_multiset(
        *((event_id, "first") for event_id in [*ids, None]), (None, "again")
    )
    assert rows(warehouse.read("dedup_counts")) == as_multiset((3, 30, 9))


def test_deduplicated_snapshot_has_one_input_row_per_id(spark, odd_snapshot):
    events_df = read_table(spark, odd_snapshot, "staged_events")
    deduplicated_df = queries.stream_dedup_events(spark, odd_snapshot)
    assert values(deduplicated_df, "event_id") == sorted(
        set(values(events_df, "event_id"))
    )
    assert rows(deduplicated_df) <= rows(events_df, *deduplicated_df.columns)


def test_replayed_batch_is_not_quarantined_as_duplicate(
    warehouse, feed, lose_last_commit
):
    event = {"event_id": "a", "created_at": at(1, 30)}
    feed(quality.quarantine_hours, event)
    lose_last_commit()
    feed(quality.quarantine_hours)
    assert warehouse.read("live_quarantine_log").isEmpty()
    with crash_before_publishing("live_quarantine_log"):
        feed(quality.quarantine_hours, event, event)
    feed(quality.quarantine_hours)
    assert rows(warehouse.read("live_quarantine_log")) == as_multiset(
        (at(1), "duplicate_event_id", 1, 2)
    )


def test_actor_upsert_keeps_surrogate_keys_and_latest_login(warehouse, feed):
    def make_actor_event(actor_id, login, hour):
        return {"actor_id": actor_id, "actor_login": login, "created_at": at(hour)}

    feed(
        model.track_actors, make_actor_event(5, "kit", 5), make_actor_event(6, "ci", 5)
    )
    feed(
        model.track_actors,
        make_actor_event(5, "older", 4),
        make_actor_event(6, "ci[bot]", 6),
        {"actor_id": 1},
    )
    assert rows(warehouse.read("live_actors")) == as_multiset(
        (5, 1, "kit", False, at(5)),
        (6, 2, "ci[bot]", True, at(6)),
        (1, 3, None, None, None),
    )


def test_streamed_actors_match_batch_dimension(spark, odd_snapshot):
    actors_df = queries.stream_latest_actor_login(spark, odd_snapshot)
    expected_rows = run_sql(odd_snapshot, ACTORS).fetchall()
    assert rows(actors_df, "actor_id", "actor_login", "is_bot") == as_multiset(
        *(row[1:] for row in expected_rows)
    )
    assert values(actors_df, "actor_key") == list(range(1, len(expected_rows) + 1))


def test_late_rename_splits_scd2_version_after_crash_recovery(warehouse, feed):
    def make_repo_events(repo_name, *hours):
        return [
            {"repo_id": 1, "repo_name": repo_name, "created_at": at(hour)}
            for hour in hours
        ]

    feed(model.track_repo_names, *make_repo_events("a/x", 1, 5, 9))
    with crash_before_publishing("live_repo_versions"):
        feed(
            model.track_repo_names,
            *make_repo_events("b/x", 3),
            *make_repo_events("a/x", 0),
        )
    feed(model.track_repo_names, *make_repo_events("a/x", 20))
    assert rows(
        warehouse.read("live_repo_versions"),
        "version_number",
        "repo_name",
        "valid_from",
        "is_current",
    ) == as_multiset(
        (0, "a/x", at(0), False), (1, "b/x", at(3), False), (2, "a/x", at(5), True)
    )


def test_very_late_rename_prunes_unrelated_historical_partitions(warehouse, feed):
    def make_repo_events(repo_id, repo_name, *hours):
        return [
            {"repo_id": repo_id, "repo_name": repo_name, "created_at": at(hour)}
            for hour in hours
        ]

    feed(
        model.track_repo_names,
        *make_repo_events(1, "a/x", 1, 500, 1000),
        *make_repo_events(2, "b/x", 1, 500, 1000),
    )
    observations_table = warehouse.table("repo_sightings")
    unrelated_partitions = [
        row.shelf
        for row in observations_table.read().collect()
        if row.repo_id == 2 and row.created_at < at(1000)
    ]
    corrupt_data_files(
        path
        for partition in unrelated_partitions
        for path in observations_table.live_partitions()[str(partition)]
    )
    feed(
        model.track_repo_names,
        *make_repo_events(1, "a/y", 2),
        *make_repo_events(2, "b/y", 999),
    )
    assert values(warehouse.read("live_repo_versions"), "valid_from") == list(
        map(at, (1, 1, 2, 500, 999, 1000))
    )


def test_invalid_dimensions_and_replayed_batches_do_not_duplicate_facts(
    spark, warehouse, feed, lose_last_commit
):
    warehouse.table("dim_actor").replace(
        create_local_dataframe(
            spark, [(1, 5, "a", False), (2, 5, "b", False)], schemas.DIM_ACTOR
        )
    )
    warehouse.table("dim_repo").replace(
        make_repo_versions(
            spark, (3, 9, "a/x", at(0), None), (4, 9, "a/y", at(1), at(2))
        )
    )
    feed(model.resolve_fact_keys, {"created_at": at(1)}, actor_id=5, repo_id=9)
    lose_last_commit()
    feed(model.resolve_fact_keys, {"created_at": at(2)}, actor_id=5, repo_id=9)
    fact_rows = rows(
        warehouse.read("fact_events"), "event_timestamp", "actor_key", "repo_key"
    )
    assert fact_rows == as_multiset((at(1), 2, 4), (at(2), 2, 3))


def test_pr_latency_is_inserted_updated_and_deleted(warehouse, feed):
    for action, hour, expected in [
        ("closed", 9, []),
        ("opened", 5, [4]),
        ("opened", 3, [6]),
        ("closed", 1, []),
    ]:
        feed(
            serving.pair_pull_requests,
            {"pr_action": action, "created_at": at(hour)},
            repo_id=1,
            pr_number=1,
        )
        assert values(warehouse.read("live_pr_latency"), "latency_hours") == expected


def test_star_counts_are_retracted_when_hour_is_quarantined(warehouse, feed):
    null_timestamp_event = {"event_id": "c"}
    star_events = [
        {"event_id": "a", "created_at": at(1)},
        {"event_id": "b", "created_at": at(25)},
        null_timestamp_event,
    ]
    feed(serving.serve_daily_stars, *star_events, event_type="WatchEvent")
    assert rows(warehouse.read("stars_per_day")) == as_multiset(
        (january_date(1), 1), (january_date(2), 1), (None, 1)
    )
    with crash_before_publishing("stars_per_day"):
        duplicate_event = {
            "event_id": "a",
            "created_at": at(1, 5),
            "event_type": "PushEvent",
        }
        feed(
            serving.serve_daily_stars,
            duplicate_event,
            null_timestamp_event,
            event_type="WatchEvent",
        )
    feed(serving.serve_daily_stars)
    assert rows(warehouse.read("stars_per_day")) == as_multiset(
        (january_date(2), 1), (None, 2)
    )
