"""Incrementally refresh the serving tables after the fact rows for some dates have changed.

Unaffected rows are carried over, so shuffle size scales with the change rather than the full history.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.functions.conditions import null_safe_isin, all_not_null
from starloom.functions.times import to_date
from starloom.operators.joins import materialize_key_set, lookup_join
from starloom.plans.serving.refresh import SERVING_TABLES
from starloom.plans.serving.summaries import rank_event_types
from starloom.plans.serving.type_counts import compute_daily_type_counts
from starloom.session import run_in_parallel, create_local_dataframe
from starloom.sources.scratch import scratch_scope
from starloom.sources.table import Table
from starloom.sources.versions import Version
from starloom.sources.warehouse import Warehouse

# Event dates. None represents events with a null timestamp.
Dates = Collection[date | None]


class _RefreshScope(NamedTuple):
    """The ``facts`` needed to recompute affected serving rows, and the ``untouched`` rows to carry over."""

    facts: DataFrame
    untouched: DataFrame


@scratch_scope()
def refresh_dates(
    warehouse: Warehouse, dates: Dates, names: Iterable[str] = tuple(SERVING_TABLES)
) -> None:
    """Recompute the serving rows that depend on facts from the given dates. Unpublished tables are skipped.

    Raises ``BuildRefusedError`` if a table would lose all its rows, which suggests a corrupt fact table.
    """
    fact_table = warehouse.table("fact_events")

    def compute_refreshed_rows(table: Table) -> DataFrame:
        if table.name == "top_event_types":
            return rank_event_types(
                compute_daily_type_counts(
                    fact_table, warehouse.table("daily_type_counts")
                )
            )
        scope = _SCOPE_RESOLVERS[table.name](fact_table.read(), table.read(), dates)
        return scope.untouched.unionByName(
            SERVING_TABLES[table.name].compute(scope.facts)
        )

    def refresh_table(name: str) -> None:
        table = warehouse.table(name)
        if dates and table.version:
            build = table.build(compute_refreshed_rows(table))
            if build.row_count == 0 and table.live_paths():
                table.refuse(build, "it came out empty")
            table.publish(build)

    run_in_parallel(warehouse.spark, (partial(refresh_table, name) for name in names))


def mark_dates_for_refresh(
    pending_table: Table, dates: Dates, names: Iterable[str] = tuple(SERVING_TABLES)
) -> Version:
    """Return the next version of ``unserved_dates``, to publish atomically with the fact changes for these dates."""
    pending_df = create_local_dataframe(
        pending_table.spark, product(names, dates), pending_table.schema
    ).coalesce(1)
    return pending_table.version_with(pending_table.build(pending_df), replacing=())


def refresh_pending_dates(warehouse: Warehouse) -> list[date | None]:
    """Refresh the tables and dates recorded in ``unserved_dates``, clear it, and return the dates."""
    pending_table = warehouse.table("unserved_dates")
    pending_rows = pending_table.read().distinct().collect()
    dates = sorted(
        {row.event_date for row in pending_rows}, key=lambda day: day or date.max
    )
    if pending_rows:
        refresh_dates(warehouse, dates, {row.table_name for row in pending_rows})
        pending_table.replace(pending_table.read().limit(0))
    return dates


def filter_facts_by_dates(facts: DataFrame, dates: Dates) -> DataFrame:
    """Filter facts to the given dates, scanning only their partitions and the null (out-of-calendar) partition."""
    date_keys = [int(f"{day:%Y%m%d}") for day in dates if day]
    return facts.filter(
        null_safe_isin("date_key", [*date_keys, None])
        & null_safe_isin(to_date("event_timestamp"), dates)
    )


def _get_daily_scope(
    facts: DataFrame, served: DataFrame, dates: Dates
) -> _RefreshScope:
    return _RefreshScope(
        filter_facts_by_dates(facts, dates),
        served.filter(~null_safe_isin("event_date", dates)),
    )


def _get_weekly_scope(
    facts: DataFrame, served: DataFrame, dates: Dates
) -> _RefreshScope:
    week_dates = {
        day and day + timedelta(weekday - day.weekday())
        for day in dates
        for weekday in range(7)
    }
    return _RefreshScope(
        filter_facts_by_dates(facts, week_dates),
        served.filter(~null_safe_isin(to_date("week_start"), week_dates)),
    )


def _get_pull_request_scope(
    facts: DataFrame, served: DataFrame, dates: Dates
) -> _RefreshScope:
    """Scope the refresh to pull requests with an event, or a published open or close time, on the given dates."""
    join_keys = ["repo_key", "pr_number"]
    pr_events = filter_facts_by_dates(facts, dates).filter(all_not_null(*join_keys))
    published_prs = served.filter(
        null_safe_isin(to_date("opened_at"), dates)
        | null_safe_isin(to_date("closed_at"), dates)
    )
    affected_keys = materialize_key_set(
        pr_events.select(join_keys).union(published_prs.select(join_keys)).distinct()
    )
    return _RefreshScope(
        lookup_join(facts, affected_keys, join_keys, "left_semi"),
        lookup_join(served, affected_keys, join_keys, "left_anti"),
    )


_SCOPE_RESOLVERS = {
    "weekly_active_repos": _get_weekly_scope,
    "pr_merge_latency": _get_pull_request_scope,
    "stars_per_day": _get_daily_scope,
}
