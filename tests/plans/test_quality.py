"""Tests for the quarantine rules, the data quality checks and the tables they write."""

from starloom import schemas
from starloom.plans.ingest.load_log import record_load_attempts
from starloom.plans.model.build import build_model
from starloom.plans.quality import checks, quarantine
from tests.support import (
    at,
    as_multiset,
    crash_before_publishing,
    facts,
    january_date,
    rows,
    make_staged_events,
    table,
    values,
)


def make_mixed_quality_events(spark):
    """Return events where hour 0 is valid, hour 1 has duplicates, and hour 2 has duplicates and a null key."""
    events = [
        {"event_id": "a", "created_at": at(0)},
        *[{"event_id": "a", "created_at": at(1)}] * 3,
        *[{"event_id": "b", "created_at": at(2), "repo_id": None}] * 2,
    ]
    return make_staged_events(spark, events, actor_id=1, repo_id=1)


def get_check_statuses(report):
    return {check.check_name: check.status for check in report.checks}


def test_quarantined_hour_is_logged_once_and_stays_logged(spark, warehouse):
    events = make_mixed_quality_events(spark).union(
        make_staged_events(spark, [{"event_id": "untimed"}] * 2)
    )
    assert quarantine.quarantine_duplicates(warehouse, events, at(10)).newly_logged == 3
    assert quarantine.quarantine_duplicates(warehouse, events, at(11)).newly_logged == 0
    assert (
        quarantine.quarantine_duplicates(
            warehouse, events.distinct(), at(12)
        ).quarantined
        == 0
    )
    expected_log = [
        (hour, "duplicate_event_id", 1, at(10)) for hour in (at(1), at(2), None)
    ]
    assert rows(warehouse.read("quarantine_log")) == as_multiset(*expected_log)


def test_null_key_rule_quarantines_only_hours_with_null_keys(spark, warehouse):
    for run_time in (at(10), at(11)):
        quarantine.quarantine_null_keys(
            warehouse, make_mixed_quality_events(spark), run_time
        )
    assert values(warehouse.read("accepted_events"), "created_at") == [at(0), at(1)]
    assert values(warehouse.read("quarantined_events"), "event_id") == ["b", "b"]
    assert rows(warehouse.read("quarantine_log")) == as_multiset(
        (at(2), "null_key", 2, at(10))
    )


def test_release_interrupted_after_backfill_resumes_idempotently(spark, warehouse):
    events = make_mixed_quality_events(spark).union(
        make_staged_events(spark, [{"event_id": "untimed"}] * 2)
    )
    quarantine.quarantine_duplicates(warehouse, events, at(10))
    with crash_before_publishing("quarantine_log"):
        quarantine.release_hours(warehouse, events)
    decisions = quarantine.release_hours(warehouse, events)
    assert rows(decisions, "partition_hour", "decision") == as_multiset(
        (at(1), "released"), (at(2), "held")
    )
    assert rows(
        warehouse.read("backfilled_events"), "event_id", "created_at"
    ) == as_multiset(("a", at(1)))
    assert values(warehouse.read("quarantine_log"), "partition_hour") == [at(2), None]


def test_checks_pass_despite_quarantined_hours_and_fail_on_extra_fact_row(
    spark, warehouse
):
    events = make_mixed_quality_events(spark)
    record_load_attempts(warehouse, [at(2)], {at(2): 6}, at(3))
    build_model(warehouse, events, january_date(1), january_date(1), at(3))
    baseline = checks.run_checks(warehouse, events, at(3))
    assert baseline.passed and baseline.hours.quarantined == 2

    warehouse.table("fact_events").append(facts(spark, [{}]))
    assert get_check_statuses(
        checks.run_checks(warehouse, events, at(4))
    ) == get_check_statuses(baseline) | {"staging_to_fact": "FAIL"}
    log = warehouse.read("reconciliation_log")
    assert values(log, "run_ts") == [at(3)] * 6 + [at(4)] * 6
    assert rows(log.filter("status = 'FAIL'")) == as_multiset(
        (at(4), "staging_to_fact", 1, 2, -1, "FAIL")
    )


def test_reconciliation_by_id_ignores_duplicates_and_older_facts_but_detects_missing_event(
    spark, warehouse
):
    events = make_staged_events(
        spark,
        [
            {"event_id": event_id, "created_at": at(hour)}
            for hour, event_id in enumerate("aacd")
        ],
    )
    warehouse.table("fact_events").replace(
        facts(spark, [{"event_id": event_id} for event_id in "abd"])
    )
    report = checks.run_checks(warehouse, events, at(9), reconcile=checks.by_ids)
    assert report.checks[0] == ("staging_to_fact", 3, 2, 1, "FAIL")


def test_missing_fact_table_counts_as_empty_and_max_lag_is_configurable(
    spark, warehouse
):
    record_load_attempts(warehouse, [at(2)], {at(2): 6}, at(3))
    report = checks.run_checks(
        warehouse, make_mixed_quality_events(spark), at(52), max_lag_hours=50
    )
    assert (
        report.checks[0] == ("staging_to_fact", 1, 0, 1, "FAIL") and not report.passed
    )
    assert get_check_statuses(report)["freshness_check"] == "PASS"


def test_custom_checks_continue_after_missing_table_and_skip_quarantine(
    spark, warehouse, tmp_path
):
    make_mixed_quality_events(spark).write.parquet(events_path := f"{tmp_path}/events")
    custom_checks = [
        checks.UniquenessCheck("lost", f"{tmp_path}/lost", "id"),
        checks.FreshnessCheck("recent", events_path, "created_at"),
    ]
    assert get_check_statuses(
        checks.run_custom_checks(warehouse, custom_checks, at(28))
    ) == {"lost": "FAIL", "recent": "PASS"}
    assert warehouse.table_names() == ["reconciliation_log"]


def test_check_that_raises_fails_without_stopping_other_checks(
    spark, warehouse, monkeypatch
):
    def raise_read_error(_):
        raise OSError("unreadable on purpose")

    monkeypatch.setattr(checks, "overlap_count", raise_read_error)
    statuses = get_check_statuses(
        checks.run_checks(warehouse, make_staged_events(spark, []), at(0))
    )
    assert [name for name, status in statuses.items() if status == "FAIL"] == [
        "scd2_overlap_check",
        "freshness_check",
    ]
    assert warehouse.read("reconciliation_log").count() == 6


def test_freshness_allows_26_hour_lag_and_fails_on_empty_log(spark):
    log = table(spark, schemas.LOAD_LOG, [{"partition_hour": at(0)}])
    lags = checks.freshness(log, "partition_hour", [at(26, 59), at(27)])
    assert rows(lags, "lag_hours", "status") == as_multiset((26, "PASS"), (27, "FAIL"))
    assert rows(
        checks.freshness(log.limit(0), "partition_hour", [at(0)]), "lag_hours", "status"
    ) == as_multiset((None, "FAIL"))
