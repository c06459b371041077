"""Tests that serving tables stay complete and readable through rejected builds, crashes and partial refreshes."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.functions.conditions import null_safe_isin
from starloom.functions.times import to_date
from starloom.plans.serving import summaries
from starloom.plans.serving.partial import filter_facts_by_dates, refresh_dates
from starloom.plans.serving.refresh import SERVING_TABLES, refresh_serving
from starloom.sources.snapshot import read_table
from starloom.sources.table import BuildRefusedError
from tests.support import (
    crash_before_publishing,
    corrupt_data_files,
    get_physical_plan,
    rows,
)


@pytest.fixture
def fact(spark, odd_snapshot):
    return read_table(spark, odd_snapshot, "prior_fact_events")


def live(warehouse):
    return {name: rows(warehouse.read(name)) for name in SERVING_TABLES}


def compute_serving_rows(fact):
    return {
        name: rows(serving_table.compute(fact))
        for name, serving_table in SERVING_TABLES.items()
    }


def test_refresh_reports_row_counts_and_ordered_previews(warehouse, fact):
    report = refresh_serving(warehouse, fact)
    assert live(warehouse) == compute_serving_rows(fact)
    days = sorted(day for day, _ in live(warehouse)["stars_per_day"] if day)
    assert [row.event_date for row in report["stars_per_day"].preview] == days[:10]
    assert report["stars_per_day"].row_count == len(days) + 1


def test_empty_build_is_rejected_and_aborts_refresh(warehouse, fact):
    refresh_serving(warehouse, fact)
    non_pr_facts = fact.filter(F.isnull("pr_action"))
    with pytest.raises(BuildRefusedError, match="pr_merge_latency"):
        refresh_serving(warehouse, non_pr_facts)
    assert live(warehouse) == compute_serving_rows(fact) | {
        "weekly_active_repos": rows(summaries.weekly_active_repos(non_pr_facts))
    }
    assert [
        len(warehouse.table(name).unused_paths(kept_versions=0))
        for name in SERVING_TABLES
    ] == [1, 0, 0, 0]


def test_crash_before_publish_keeps_old_table_and_rerun_completes(
    warehouse, fact, caplog
):
    duplicated_facts = fact.union(fact)
    refresh_serving(warehouse, fact)
    with crash_before_publishing("stars_per_day"):
        refresh_serving(warehouse, duplicated_facts)
    assert rows(warehouse.read("stars_per_day")) == rows(summaries.stars_per_day(fact))
    (unpublished_build,) = warehouse.table("stars_per_day").unpublished_builds()
    refresh_serving(warehouse, duplicated_facts)
    assert live(warehouse) == compute_serving_rows(duplicated_facts)
    assert (
        f"{warehouse.root}/stars_per_day/data/{unpublished_build}"
        in warehouse.table("stars_per_day").unused_paths()
    )
    assert (
        unpublished_build in caplog.text
        and Path(warehouse.root, "stars_per_day/discarded", unpublished_build).exists()
    )


def test_partial_refresh_never_empties_table(warehouse, fact):
    refresh_serving(warehouse, fact, ["top_event_types"])
    with pytest.raises(BuildRefusedError, match="top_event_types"):
        refresh_dates(warehouse, [None])
    assert not warehouse.read("top_event_types").isEmpty()


def test_refreshing_changed_dates_matches_full_refresh(warehouse, fact):
    dates = [
        date(2024, 11, 21),
        date(2024, 11, 22),
        date(2024, 12, 1),
        date(2024, 12, 31),
        None,
    ]
    is_changed_date = null_safe_isin(to_date("event_timestamp"), dates)
    refresh_serving(warehouse, fact)
    rekeyed_facts = fact.filter(is_changed_date).withColumn(
        "repo_key", F.col("repo_key") + 1
    )
    warehouse.table("fact_events").replace(
        fact.filter(~is_changed_date).union(rekeyed_facts).union(rekeyed_facts)
    )
    stored_facts = warehouse.read("fact_events")
    stale = live(warehouse)
    expected = compute_serving_rows(stored_facts)
    assert all(stale[name] != expected[name] for name in SERVING_TABLES)
    refresh_dates(warehouse, dates)
    assert live(warehouse) == expected
    assert re.search(
        r"PartitionFilters: .*date_key.*20241121",
        get_physical_plan(filter_facts_by_dates(stored_facts, dates)),
    )


def test_top_event_types_refresh_reads_only_changed_partitions(warehouse, fact):
    fact_table = warehouse.table("fact_events")
    table_names = ["top_event_types"]
    fact_table.replace(fact)
    refresh_serving(warehouse, fact, table_names)
    refresh_dates(warehouse, [None], table_names)
    corrupt_data_files(fact_table.live_partitions()["20241201"])
    added_facts = fact.filter("date_key = 20241121 OR date_key IS NULL")
    fact_table.replace_partitions(added_facts, [20241122])
    refresh_dates(
        warehouse, [date(2024, 11, 21), date(2024, 11, 22), None], table_names
    )
    expected = summaries.top_event_types(
        fact.filter("NOT date_key <=> 20241122").union(added_facts)
    )
    assert (
        rows(warehouse.read("top_event_types"))
        == rows(expected)
        != rows(summaries.top_event_types(fact))
    )


def test_summaries_push_down_filters_prune_columns_and_avoid_self_join(fact):
    stars_plan = get_physical_plan(summaries.stars_per_day(fact))
    latency_plan = get_physical_plan(summaries.pr_merge_latency(fact))
    assert "EqualTo(event_type,WatchEvent)" in stars_plan
    assert (
        "ReadSchema: struct<event_type:string,event_timestamp:timestamp_ntz>"
        in stars_plan
    )
    assert latency_plan.count("ReadSchema") == 1 and "Join" not in latency_plan
