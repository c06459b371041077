"""Write-audit-publish refresh of the serving tables: stage a build, reject it if empty, publish it atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.plans.serving import summaries
from starloom.session import run_in_parallel
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 10


class ServingTable(NamedTuple):
    """Serving table definition: its transformation, preview sort order and measure column."""

    compute: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    measure: str


SERVING_TABLES = {
    "weekly_active_repos": ServingTable(
        summaries.weekly_active_repos, ["week_start"], "active_repo_count"
    ),
    "pr_merge_latency": ServingTable(
        summaries.pr_merge_latency, ["repo_key", "pr_number"], "latency_hours"
    ),
    "top_event_types": ServingTable(
        summaries.top_event_types, ["type_rank"], "event_count"
    ),
    "stars_per_day": ServingTable(
        summaries.stars_per_day, ["event_date"], "star_count"
    ),
}


class RefreshResult(NamedTuple):
    """Row count and preview rows of a published table."""

    row_count: int
    preview: list[Row]


def refresh_serving(
    warehouse: Warehouse, facts: DataFrame, names: Sequence[str] = tuple(SERVING_TABLES)
) -> dict[str, RefreshResult]:
    """Rebuild serving tables in parallel and publish them sequentially.

    An empty result suggests a corrupt fact table. It raises ``BuildRefusedError``, leaving that table and all
    subsequent ones unchanged. Unpublished builds from an interrupted run are marked as discarded: they can no
    longer be published and are listed in the table's ``unused_paths``.
    """
    spark = warehouse.spark
    tables = [warehouse.table(name) for name in names]
    for table in tables:
        for discarded_build in table.discard_unpublished():
            logger.warning(
                "Discarded %s/%s, which a stopped run left behind",
                table.name,
                discarded_build,
            )
    build_jobs = (
        partial(table.build, SERVING_TABLES[table.name].compute(facts))
        for table in tables
    )
    builds = run_in_parallel(spark, build_jobs)
    for index, (table, build) in enumerate(zip(tables, builds, strict=True)):
        if build.row_count == 0:
            for pending_build in builds[index + 1 :]:
                pending_build.folder.remove()
            table.refuse(build, "it came out empty")
        table.publish(build)
    previews = run_in_parallel(
        spark, (preview(warehouse, name).collect for name in names)
    )
    results = {
        name: RefreshResult(build.row_count, rows)
        for name, build, rows in zip(names, builds, previews, strict=True)
    }
    for name, result in results.items():
        logger.info("%s is live with %d rows, beginning with %s", name, *result)
    return results


def preview(warehouse: Warehouse, name: str, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of a live serving table, sorting on read because files do not preserve row order."""
    return (
        warehouse.read(name)
        .orderBy(*map(F.asc_nulls_last, SERVING_TABLES[name].order))
        .limit(num_rows)
    )
