"""End-to-end CLI tests, from landing files to printed serving tables."""

import pytest

from starloom.cli import main
from starloom.plans.serving.refresh import SERVING_TABLES
from tests.support import (
    at,
    as_multiset,
    crash_before_publishing,
    facts,
    january_date,
    write_landing_file,
    rows,
    values,
)


@pytest.fixture
def command(spark, warehouse, landing):
    """Provide a function that runs a CLI job, optionally for one day in January, and returns its exit code."""

    def run(job, day=None, with_landing=True):
        args = [
            job,
            "--warehouse",
            warehouse.root,
            "--now",
            "2025-01-02T12:00:00+01:00",
        ]
        if day:
            args += ["--start", str(january_date(day)), "--end", str(january_date(day))]
            args += ["--landing", landing.path] if with_landing else []
        return main(args, spark)

    return run


def write_landing_day(landing, day, repo_name):
    """Write 24 hourly files, each with a star event, a pull request event and an empty record.

    Pull request 1 is opened in every hour before noon and closed in every hour from noon on.
    """
    for hour in range(24):
        timestamp = at(24 * (day - 1) + hour).isoformat()
        base_event = {
            "actor": {"id": day},
            "repo": {"id": 1, "name": repo_name},
            "created_at": timestamp,
        }
        payload = {
            "action": "opened" if hour < 12 else "closed",
            "pull_request": {"number": 1},
        }
        star_event = {"id": f"s{timestamp}", "type": "WatchEvent", **base_event}
        pr_event = {
            "id": f"p{timestamp}",
            "type": "PullRequestEvent",
            "payload": payload,
            **base_event,
        }
        write_landing_file(
            landing, f"{january_date(day)}-{hour}", star_event, pr_event, {}
        )


def test_pipeline_layers_run_as_separate_jobs(command, warehouse, landing, capsys):
    write_landing_day(landing, 1, "a/x")
    assert [command("check"), command("serve")] == [1, 1]
    assert [command(job, 1) for job in ("profile", "stage", "load", "reload")] == [
        0,
        0,
        0,
        0,
    ]
    assert [
        command("build", 1, with_landing=False),
        *map(command, ("check", "serve", "diagnose", "show")),
    ] == [0] * 5
    assert "|2025-01-01|24 " in capsys.readouterr().out
    assert warehouse.read("rejected_lines").count() == 24
    assert (
        command("forget", 1, with_landing=False) == 0
        and warehouse.read("load_log").isEmpty()
    )
    assert command("load", 2) == 1


def test_interrupted_update_resumes_without_rewriting_existing_facts(
    command, warehouse, landing
):
    write_landing_day(landing, 1, "a/x")
    write_landing_day(landing, 2, "b/x")
    assert command("run", 1) == 0
    original_files = set(warehouse.read("fact_events").inputFiles())
    with crash_before_publishing("stars_per_day"):
        command("update", 2)
    assert [command("update", 2), command("check")] == [0, 0]

    fact_df = warehouse.read("fact_events")
    assert original_files < set(fact_df.inputFiles())
    assert values(warehouse.read("dim_date"), "date_key") == [20250101, 20250102]
    assert rows(
        warehouse.read("pr_merge_latency"), "repo_key", "latency_hours"
    ) == as_multiset((1, 12), (2, 12))
    for name, serving_table in SERVING_TABLES.items():
        assert rows(warehouse.read(name)) == rows(serving_table.compute(fact_df)), name


def test_custom_checks_compaction_and_listing_of_expired_directories(
    spark, warehouse, tmp_path, capsys
):
    def run(job, *options):
        return main([job, "--warehouse", warehouse.root, *options], spark)

    small_builds = [
        warehouse.table("fact_events").append(facts(spark, [{"event_id": event_id}]))
        for event_id in "ab"
    ]
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        '[{"kind": "uniqueness", "name": "ids", "table": "fact_events", "column": "event_id"}]'
    )
    assert [
        run("compact"),
        run("verify", "--checks", str(checks_path)),
        run("expendable"),
    ] == [0, 0, 0]
    assert capsys.readouterr().out == ""
    assert run("expendable", "--kept-versions", "0") == 0
    assert capsys.readouterr().out.split() == [
        build.folder.path for build in small_builds
    ]
