"""Test approximate queries against their error bounds and connected components against a brute-force search."""

import math
from collections import Counter, defaultdict

import pytest

from starloom.plans.analytics import queries, sql
from starloom.plans.analytics.estimates import store_daily_sketches
from starloom.sources.snapshot import read_table
from tests.support import (
    at,
    as_multiset,
    find_connected_components,
    facts,
    january_date,
    rows,
    run_sql,
)


@pytest.fixture(params=["large_snapshot", "odd_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def test_active_counts_are_within_five_percent(spark, snapshot):
    estimates = sorted(queries.approx_active_counts(spark, snapshot).collect())
    for estimate, exact in zip(
        estimates, run_sql(snapshot, sql.EXACT_ACTIVE_COUNTS).fetchall(), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_daily_sketches_overwrite_only_input_dates(spark, warehouse):
    for hours in ([0, 24], [24, 25, 48]):
        store_daily_sketches(
            warehouse, facts(spark, [{"event_timestamp": at(hour)} for hour in hours])
        )
    stored_rows = rows(warehouse.read("daily_sketches"), "event_date", "fact_rows")
    assert stored_rows == as_multiset(
        (january_date(1), 1), (january_date(2), 2), (january_date(3), 1)
    )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, snapshot):
    estimates = sorted(queries.approx_latency_quantiles(spark, snapshot).collect())
    exact = run_sql(snapshot, sql.LATENCIES_PER_WEEK).fetchall()
    for estimate, (week, latencies) in zip(estimates, exact, strict=True):
        assert estimate[:2] == (week, len(latencies))
        for quantile, hours in zip((0.5, 0.9, 0.99), estimate[2:], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(latencies))
            max_rank = math.ceil((quantile + 0.005) * len(latencies))
            assert hours in latencies[max(min_rank - 1, 0) : max_rank]


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, snapshot):
    events = (
        read_table(spark, snapshot, "staged_events")
        .select("actor_id", "repo_id")
        .collect()
    )
    exact_counts = Counter(
        key
        for ids in events
        for key in zip(("actor", "repo"), ids, strict=True)
        if key[1] is not None
    )
    estimates = {
        (entity, entity_id): count
        for entity, entity_id, count in queries.approx_heavy_keys(
            spark, snapshot
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(events)
    } <= set(estimates)
    assert all(exact_counts[key] >= 0.004 * len(events) for key in estimates)
    assert estimates == pytest.approx(
        {key: exact_counts[key] for key in estimates}, abs=0.001 * len(events)
    )


def test_contributor_components_match_push_graph_traversal(spark, snapshot):
    pushes = run_sql(snapshot, sql.HUMAN_PUSH_LINKS).fetchall()
    edges = [(("actor", actor), ("repo", repo)) for actor, repo in pushes]
    expected = []
    for component in find_connected_components(edges):
        ids_by_type = defaultdict(list)
        for node_type, node_id in component:
            ids_by_type[node_type].append(node_id)
        component_summary = (
            min(ids_by_type["repo"]),
            len(ids_by_type["repo"]),
            len(ids_by_type["actor"]),
        )
        expected += [(repo, *component_summary) for repo in ids_by_type["repo"]]
    assert rows(queries.contributor_components(spark, snapshot)) == as_multiset(
        *expected
    )
