"""Tests that restating history for late-arriving events matches a full rebuild while preserving surrogate keys."""

import random

import pytest

from starloom.plans.model.build import build_model
from starloom.plans.model.dimensions import dim_repo
from starloom.plans.model.queries import restate_history_for_late_events
from starloom.plans.model.restatement import restate_history
from starloom.plans.quality.checks import overlap_count
from starloom.plans.serving.refresh import SERVING_TABLES, refresh_serving
from starloom.sources.snapshot import read_tables
from tests.support import (
    at,
    as_multiset,
    crash_before_publishing,
    facts,
    january_date,
    make_repo_versions,
    rows,
    make_staged_events,
    values,
)

HISTORY_COLUMNS = ("repo_id", "repo_name", "valid_from", "valid_to", "is_current")


@pytest.mark.parametrize(
    "stops", [[], ["fact_events", "pr_merge_latency"]], ids=["at once", "stopped twice"]
)
def test_restatement_matches_full_rebuild(spark, warehouse, stops):
    rng = random.Random(9)
    on_time_events = [
        {
            "repo_id": hour % 3,
            "repo_name": "a/first" if hour < 200 else "a/second",
            "created_at": at(hour),
            "event_type": "WatchEvent",
            "pr_action": rng.choice(["opened", "closed"]),
            "pr_number": hour // 50,
        }
        for hour in range(0, 400, 2)
    ]
    late_events = [
        {"repo_id": 0, "repo_name": "b/late", "created_at": at(133)},
        {"repo_id": 0, "repo_name": "b/later", "created_at": at(135)},
        {"repo_id": 1, "repo_name": "b/late", "created_at": at(321)},
        {"repo_id": 2, "repo_name": "a/first", "created_at": at(11)},
        {"repo_id": None, "repo_name": "b/late", "created_at": at(11)},
    ]
    build_model(
        warehouse,
        make_staged_events(spark, on_time_events),
        january_date(1),
        january_date(14),
        at(500),
    )
    refresh_serving(warehouse, warehouse.read("fact_events"))
    old_versions = rows(warehouse.read("dim_repo"), "repo_key", *HISTORY_COLUMNS[:3])
    unaffected_files = {
        path
        for path in warehouse.read("fact_events").inputFiles()
        if "date_key=20250105" in path
    }

    for table_name in stops:
        with crash_before_publishing(table_name):
            restate_history(warehouse, make_staged_events(spark, late_events), at(400))
    out_of_range_events = [
        {"repo_id": 1, "repo_name": "c/beyond", "created_at": at(hour)}
        for hour in (-5, 400)
    ]
    report = restate_history(
        warehouse, make_staged_events(spark, late_events + out_of_range_events), at(400)
    )
    assert rows(report.unplaced) == as_multiset((1, at(-5), "c/beyond"))

    versions = warehouse.read("dim_repo")
    fact = warehouse.read("fact_events")
    assert rows(versions, *HISTORY_COLUMNS) == rows(
        dim_repo(make_staged_events(spark, on_time_events + late_events)),
        *HISTORY_COLUMNS
    )
    assert old_versions < rows(versions, "repo_key", *HISTORY_COLUMNS[:3])
    in_range_facts = fact.join(versions, "repo_key").filter(
        "valid_from <= event_timestamp AND event_timestamp < valid_to"
    )
    assert in_range_facts.count() == fact.count() == len(on_time_events)
    assert unaffected_files < set(fact.inputFiles())
    for name, serving_table in SERVING_TABLES.items():
        assert rows(warehouse.read(name)) == rows(serving_table.compute(fact)), name


def test_restating_faulty_model_removes_overlaps_and_preserves_keys_and_facts(
    spark, odd_snapshot
):
    before, fact = read_tables(
        spark, odd_snapshot, "prior_dim_repo", "prior_fact_events"
    )
    after = restate_history_for_late_events(spark, odd_snapshot)
    assert {"split", "inserted", "mended"} <= set(values(after, "restate_action"))
    assert values(after.filter("restate_action <> 'inserted'"), "repo_key") == values(
        before.distinct(), "repo_key"
    )
    assert (
        sum(values(after, "fact_rows"))
        == fact.join(before, "repo_key", "left_semi").count()
    )
    assert overlap_count(after) == 0


def test_overlap_repair_rekeys_facts_to_version_valid_at_event_time(spark, warehouse):
    warehouse.table("dim_repo").replace(
        make_repo_versions(
            spark, (1, 9, "a/w", at(0), None), (2, 9, "a/x", at(5), None)
        )
    )
    existing_facts = facts(
        spark, [{"event_timestamp": at(hour)} for hour in (1, 6)], repo_key=1
    )
    warehouse.table("fact_events").replace(existing_facts)
    assert (
        restate_history(warehouse, make_staged_events(spark, []), at(9)).rekeyed_facts
        == 1
    )
    assert rows(
        warehouse.read("fact_events"), "event_timestamp", "repo_key"
    ) == as_multiset((at(1), 1), (at(6), 2))
