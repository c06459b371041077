"""Tests that daily incremental updates match a full run, apart from surrogate key values."""

from starloom import Warehouse
from starloom.plans.end_to_end import (
    backfill_quarantined_hours,
    run_warehouse,
    update_warehouse,
)
from starloom.plans.quality.checks import run_checks
from starloom.plans.quality.quarantine import NULL_KEY
from starloom.plans.serving.refresh import SERVING_TABLES
from tests.support import (
    at,
    as_multiset,
    crash_before_publishing,
    january_date,
    write_landing_file,
    rows,
    values,
)


def make_star_event(event_id, hour, actor=1, login="new", repo=1, name="a/x"):
    actor_and_repo = {
        "actor": {"id": actor, "login": login},
        "repo": {"id": repo, "name": name},
    }
    return {
        "id": event_id,
        "type": "WatchEvent",
        "created_at": None if hour is None else at(hour).isoformat(),
        **actor_and_repo,
    }


def step(action, hour, number=1):
    payload = {"action": action, "pull_request": {"number": number}}
    return make_star_event(action * number, hour) | {
        "type": "PullRequestEvent",
        "payload": payload,
    }


def collect_by_natural_keys(warehouse):
    actors, repos, facts = map(warehouse.read, ("dim_actor", "dim_repo", "fact_events"))
    tables = {
        name: warehouse.read(name)
        for name in ("dim_date", "quarantine_log", *SERVING_TABLES)
    }
    tables |= {
        "actors": actors,
        "repos": repos,
        "facts": facts.join(actors, "actor_key", "left"),
    }
    for name in ("facts", "pr_merge_latency"):
        tables[name] = tables[name].join(repos, "repo_key", "left")
    return {name: rows(df.drop("actor_key", "repo_key")) for name, df in tables.items()}


def test_incremental_updates_match_full_run(spark, warehouse, landing, tmp_path):
    day1_events = [
        step("opened", 2),
        step("closed", 9),
        make_star_event("again", 5),
        make_star_event("beside", 5),
        make_star_event("untimed", None),
    ]
    day1_events += [
        make_star_event("ahead", 60, repo=2),
        make_star_event("far ahead", 900, repo=2),
        make_star_event("nameless", 3, repo=3, name=None),
    ]
    day1_events += [step("opened", 10, number=2), step("closed", 12, number=2)]
    day2_events = [
        make_star_event("again", 5),
        make_star_event("today", 30, actor=2),
        make_star_event("early", 1, login="old", repo=2, name="b/old"),
    ]
    day2_events += [
        make_star_event("named", 31, actor=2, login="ci[bot]", repo=3),
        make_star_event("untimed too", None, actor=None, repo=4),
    ]
    day3_events = [
        make_star_event("late name", 4, actor=3, name="a/y"),
        make_star_event("today", 50, actor=2, login=None, repo=2, name="b/new"),
    ]
    for day, events in enumerate([day1_events, day2_events, day3_events], 1):
        write_landing_file(landing, f"2025-01-0{day}-0", *events)

    run_warehouse(warehouse, landing, january_date(1), january_date(1), at(80))
    initial_actor_keys = rows(warehouse.read("dim_actor"), "actor_id", "actor_key")
    with crash_before_publishing("stars_per_day"):
        update_warehouse(warehouse, landing, january_date(2), january_date(2), at(80))
    assert update_warehouse(
        warehouse, landing, january_date(3), january_date(3), at(80)
    ).quality.passed

    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    run_warehouse(rebuilt, landing, january_date(1), january_date(3), at(80))
    assert collect_by_natural_keys(warehouse) == collect_by_natural_keys(rebuilt)
    assert values(warehouse.read("quarantine_log"), "partition_hour") == [at(5)]
    assert initial_actor_keys < rows(
        warehouse.read("dim_actor"), "actor_id", "actor_key"
    )


def test_released_hour_is_backfilled_into_fact_table_and_survives_rebuild(
    warehouse, landing
):
    write_landing_file(
        landing,
        "2025-01-01-0",
        step("opened", 2),
        step("closed", 9),
        make_star_event("a", 1),
        *[make_star_event("b", 5)] * 2,
        make_star_event("c", 5),
    )
    run_warehouse(warehouse, landing, january_date(1), january_date(1), at(30))
    backfill_quarantined_hours(warehouse, at(31))
    assert rows(warehouse.read("stars_per_day")) == as_multiset((january_date(1), 3))
    assert run_warehouse(
        warehouse, landing, january_date(1), january_date(1), at(32)
    ).quality.passed
    assert values(warehouse.read("fact_events"), "event_id") == [
        "a",
        "b",
        "c",
        "closed",
        "opened",
    ]
    assert warehouse.read("quarantine_log").isEmpty()


def test_updates_and_checks_reuse_null_key_rule_from_last_build(warehouse, landing):
    day1_events = [
        step("opened", 2),
        step("closed", 9),
        make_star_event("a", 1),
        make_star_event("a", 1),
        make_star_event("b", 5.5),
    ]
    write_landing_file(
        landing,
        "2025-01-01-0",
        *day1_events,
        make_star_event("keyless", 7, actor=None),
        make_star_event("beside", 7),
    )
    write_landing_file(landing, "2025-01-02-0", make_star_event("b", 5))
    report = run_warehouse(
        warehouse, landing, january_date(1), january_date(1), at(30), NULL_KEY
    )
    assert report.quality.passed and report.model.hours.quarantined == 1
    assert update_warehouse(
        warehouse, landing, january_date(2), january_date(2), at(50)
    ).quality.passed
    assert run_checks(warehouse, warehouse.read("staged_events"), at(51)).passed
    fact_rows = rows(warehouse.read("fact_events"), "event_id", "event_timestamp")
    assert fact_rows == as_multiset(
        ("a", at(1)), ("b", at(5)), ("opened", at(2)), ("closed", at(9))
    )
    assert rows(
        warehouse.read("quarantine_log"), "partition_hour", "reason"
    ) == as_multiset((at(7), NULL_KEY))
