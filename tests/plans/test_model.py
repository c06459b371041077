"""Tests for building, incrementally loading and repairing the stored star schema."""

from datetime import date

import pytest

from starloom import schemas
from starloom.functions.times import END_OF_TIME
from starloom.plans.model import merges, repairs
from starloom.plans.model.build import build_model
from starloom.plans.model.dimensions import dim_date
from starloom.plans.quality.quarantine import QuarantineReport
from starloom.session import create_local_dataframe
from starloom.sources.table import BuildRefusedError
from tests.support import (
    at,
    as_multiset,
    crash_before_publishing,
    facts,
    january_date,
    make_repo_versions,
    rows,
    make_staged_events,
)

MODEL_TABLES = ["dim_date", "dim_actor", "dim_repo", "fact_events"]
KEY_COLUMNS = ("event_id", "actor_key", "repo_key", "date_key")


def collect_tables(warehouse):
    return {name: rows(warehouse.read(name)) for name in warehouse.table_names()}


@pytest.fixture
def faulty_model(spark, warehouse):
    """Return a model with join fan-out: two rows for actor 5 and two current versions of repo 9 duplicate event "old"."""
    actors = [(1, 5, "kit", False), (4, 5, "kit2", False)]
    warehouse.table("dim_actor").replace(
        create_local_dataframe(spark, actors, schemas.DIM_ACTOR)
    )
    warehouse.table("dim_repo").replace(
        make_repo_versions(
            spark, (1, 9, "a/w", at(-9), None), (3, 9, "a/x", at(-5), None)
        )
    )
    fanout_keys = [{"actor_key": 1, "repo_key": 3}, {"actor_key": 4, "repo_key": 1}]
    warehouse.table("fact_events").replace(
        facts(spark, [{"event_id": "old", **keys} for keys in fanout_keys])
    )
    return warehouse


def test_dim_date_uses_iso_weeks_and_calendar_years(spark):
    assert rows(dim_date(spark, date(2024, 12, 29), date(2024, 12, 30))) == as_multiset(
        (20241229, date(2024, 12, 29), "Sunday", 7, 52, "December", 12, 2024, True),
        (20241230, date(2024, 12, 30), "Monday", 1, 1, "December", 12, 2024, False),
    )


def test_build_resolves_keys_by_event_time_skips_quarantined_hours_and_is_idempotent(
    spark, warehouse
):
    events = [
        {"event_id": "before", "created_at": at(1), "repo_name": "a/x"},
        {"event_id": "boundary", "created_at": at(2), "repo_name": "a/y"},
        {
            "event_id": "beyond",
            "created_at": at(24),
            "repo_name": "a/y",
            "actor_id": None,
        },
        *[{"event_id": "twice", "created_at": at(3), "repo_name": "a/y", "actor_id": 1}]
        * 2,
        *[{"event_id": "untimed", "repo_name": "a/y"}] * 2,
    ]
    events = make_staged_events(spark, events, actor_id=5, repo_id=9)
    report = build_model(warehouse, events, january_date(1), january_date(1), at(50))
    assert (report.hours, report.tables) == (
        QuarantineReport(4, 2, 2, newly_logged=2),
        ["quarantine_log", *MODEL_TABLES],
    )
    assert rows(warehouse.read("fact_events"), *KEY_COLUMNS) == as_multiset(
        ("before", 2, 1, 20250101),
        ("boundary", 2, 2, 20250101),
        ("beyond", None, 2, None),
        *[("untimed", 2, None, None)] * 2,
    )
    after_first_run = collect_tables(warehouse)
    assert (
        build_model(
            warehouse, events, january_date(1), january_date(1), at(51)
        ).hours.newly_logged
        == 0
    )
    assert collect_tables(warehouse) == after_first_run


@pytest.mark.parametrize("last", MODEL_TABLES[1:])
def test_interrupted_rebuild_keeps_facts_and_dimensions_consistent(
    spark, faulty_model, last
):
    before = collect_tables(faulty_model)
    key_shifting_events = make_staged_events(
        spark,
        [{"actor_id": 1, "repo_id": 1, "repo_name": "a/first", "created_at": at(1)}],
    )
    with crash_before_publishing(last):
        build_model(
            faulty_model, key_shifting_events, january_date(1), january_date(1), at(50)
        )
    assert collect_tables(faulty_model) == before | {"quarantine_log": as_multiset()}


def test_merges_preserve_surrogate_keys_and_are_idempotent(spark, faulty_model):
    events = [
        {
            "actor_id": 5,
            "actor_login": "kit[bot]",
            "repo_id": 9,
            "repo_name": "b/x",
            "created_at": at(1),
        },
        {"actor_id": 2, "repo_id": 8, "repo_name": "c/z", "created_at": at(2)},
    ]
    for _ in range(2):
        merges.merge_actors(faulty_model, make_staged_events(spark, events))
        merges.merge_repos(faulty_model, make_staged_events(spark, events))
        assert rows(faulty_model.read("dim_actor")) == as_multiset(
            (4, 5, "kit[bot]", True), (5, 2, None, None)
        )
        assert rows(
            faulty_model.read("dim_repo"), "repo_key", "repo_name", "valid_to"
        ) == as_multiset(
            (1, "a/w", END_OF_TIME),
            (3, "a/x", at(1)),
            (4, "c/z", END_OF_TIME),
            (5, "b/x", END_OF_TIME),
        )


def test_append_interrupted_after_dimensions_resumes_idempotently(spark, faulty_model):
    events = [
        {"event_id": "old", "actor_id": 70},
        {"event_id": "new", "actor_id": 5, "repo_id": 9, "created_at": at(1)},
        {"event_id": "new", "actor_id": 71, "created_at": at(30)},
        {"event_id": "stranger", "actor_id": 6, "repo_id": 8, "created_at": at(2)},
        {"event_id": "untimed stranger", "repo_id": 8},
    ]
    with crash_before_publishing("fact_events"):
        merges.append_facts(faulty_model, make_staged_events(spark, events))
    appended = merges.append_facts(faulty_model, make_staged_events(spark, events))
    assert rows(appended, *KEY_COLUMNS) == as_multiset(
        ("new", 4, 3, 20250101),
        ("stranger", 5, 4, 20250101),
        ("untimed stranger", None, 4, None),
    )
    after_retry = collect_tables(faulty_model)
    assert [
        after_retry[name].total() for name in ("dim_actor", "dim_repo", "fact_events")
    ] == [3, 3, 5]
    assert merges.append_facts(
        faulty_model, make_staged_events(spark, events)
    ).isEmpty()
    assert collect_tables(faulty_model) == after_retry


def test_repairs_fix_overlaps_idempotently_and_remove_fanout(faulty_model):
    repaired_versions = repairs.repair_versions(faulty_model)
    assert rows(repaired_versions, "repo_key", "valid_to", "repaired") == as_multiset(
        (1, at(-5), True), (3, END_OF_TIME, False)
    )
    assert repairs.repair_versions(faulty_model).filter("repaired").isEmpty()
    repairs.repair_fanout(faulty_model)
    assert rows(faulty_model.read("fact_events"), *KEY_COLUMNS) == as_multiset(
        ("old", 4, 3, None)
    )


@pytest.mark.parametrize(
    ("repair", "step", "botched"),
    [
        (repairs.repair_versions, "mended_versions", lambda dim_repo: dim_repo),
        (repairs.repair_fanout, "collapsed_facts", lambda fact, *_: fact.limit(0)),
    ],
)
def test_repair_that_fails_validation_leaves_tables_unchanged(
    faulty_model, monkeypatch, repair, step, botched
):
    monkeypatch.setattr(repairs, step, botched)
    before = collect_tables(faulty_model)
    with pytest.raises(BuildRefusedError):
        repair(faulty_model)
    assert collect_tables(faulty_model) == before
