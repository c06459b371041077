"""Test that each deterministic query matches its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.plans.analytics import queries as analytics
from starloom.plans.analytics import sql as analytics_sql
from starloom.plans.ingest import queries as ingest
from starloom.plans.ingest import sql as ingest_sql
from starloom.plans.model import queries as model
from starloom.plans.model import sql as model_sql
from starloom.plans.quality import queries as quality
from starloom.plans.quality import sql as quality_sql
from starloom.plans.serving import queries as serving
from starloom.plans.serving import sql as serving_sql
from starloom.streaming import queries as streaming
from starloom.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingest.profile_raw_files: ingest_sql.TYPE_PROFILE,
    ingest.line_counts_per_hour: ingest_sql.LINE_COUNTS_PER_HOUR,
    ingest.load_hours_incremental: ingest_sql.LOAD_LOG_AFTER_LOAD,
    ingest.stage_raw_events: ingest_sql.STAGED_RAW_EVENTS,
    ingest.clear_load_log_range: ingest_sql.LOAD_LOG_AFTER_CLEARING,
    ingest.reload_date_range: ingest_sql.DATES_AFTER_RELOAD,
    ingest.pending_hours: ingest_sql.PENDING_HOURS,
    ingest.files_changed_since_load: ingest_sql.CHANGED_HOURS,
    ingest.sample_event_per_type: ingest_sql.FIRST_LINE_PER_TYPE,
    ingest.raw_line_rejects: ingest_sql.REJECTED_LINES,
    ingest.payload_schema_drift: ingest_sql.PAYLOAD_FIELDS,
    ingest.late_arrival_report: ingest_sql.LATE_ARRIVALS,
    ingest.staged_column_profile: ingest_sql.STAGED_COLUMN_PROFILE,
    ingest.merge_raw_into_staged: ingest_sql.STAGING_AFTER_MERGE,
    model.build_star_schema: model_sql.FACT_EVENTS,
    model.dim_date: model_sql.CALENDAR,
    model.dim_actor: model_sql.ACTORS,
    model.dim_repo_scd2: model_sql.REPO_VERSIONS,
    model.repo_snapshot_as_of: model_sql.REPO_SNAPSHOTS,
    model.repo_rename_log: model_sql.RENAMES,
    model.merge_dim_actor: model_sql.MERGED_ACTORS,
    model.merge_dim_repo: model_sql.MERGED_REPOS,
    model.append_new_facts: model_sql.APPENDED_FACTS,
    model.repair_repo_versions: model_sql.REPAIRED_VERSIONS,
    model.repair_fact_fanout: model_sql.COLLAPSED_FACTS,
    model.customer_priority_history: model_sql.PRIORITY_HISTORY,
    model.shipment_priority_as_of: model_sql.PRIORITY_AT_SHIPMENT,
    model.order_ship_latency: model_sql.HOURS_TO_FIRST_SHIPMENT,
    quality.run_quality_checks: quality_sql.CHECK_RESULTS,
    quality.check_chosen_tables: quality_sql.CUSTOM_CHECK_RESULTS,
    quality.quarantine_duplicate_hours: quality_sql.QUARANTINE_LOG_AFTER_GATE,
    quality.quarantine_summary: quality_sql.QUARANTINE_SUMMARY,
    quality.quarantine_null_key_hours: quality_sql.NULL_KEY_DECISIONS,
    quality.release_quarantined_hours: quality_sql.RELEASE_DECISIONS,
    quality.dedup_events: quality_sql.DEDUPLICATED_EVENTS,
    quality.reconcile_hourly: quality_sql.HOURLY_RECONCILIATION,
    quality.check_key_uniqueness: quality_sql.KEY_UNIQUENESS,
    quality.check_version_timelines: quality_sql.VERSION_TIMELINES,
    quality.check_freshness: quality_sql.FRESHNESS,
    quality.fact_key_integrity: quality_sql.REFERENTIAL_INTEGRITY,
    quality.check_failure_streaks: quality_sql.FAILURE_STREAKS,
    quality.redelivery_audit: quality_sql.REDELIVERIES,
    quality.diagnose_duplicate_actors: quality_sql.DUPLICATE_ACTORS,
    quality.diagnose_repo_overlaps: quality_sql.REPO_OVERLAPS,
    serving.weekly_active_repos: serving_sql.ACTIVE_VERSIONS_PER_WEEK,
    serving.pr_merge_latency: serving_sql.OPEN_TO_CLOSE_HOURS,
    serving.top_event_types: serving_sql.RANKED_EVENT_TYPES,
    serving.stars_per_day: serving_sql.DAILY_STARS,
    serving.refresh_serving_tables: serving_sql.LIVE_SERVING_TOTALS,
    serving.raw_to_serving: serving_sql.WAREHOUSE_TOTALS,
    serving.incremental_update: serving_sql.TOTALS_AFTER_UPDATE,
    analytics.pr_outcomes_across_renames: analytics_sql.PULL_REQUEST_OUTCOMES,
    analytics.open_pr_backlog: analytics_sql.OPEN_BACKLOG,
    analytics.rolling_active_repos: analytics_sql.ROLLING_ACTIVE_REPOS,
    analytics.weekly_top_starred_repos: analytics_sql.WEEKLY_TOP_STARRED,
    analytics.owner_push_volume: analytics_sql.OWNER_PUSHES,
    analytics.push_commits: analytics_sql.PUSHED_COMMITS,
    analytics.actor_sessions: analytics_sql.ACTOR_SESSIONS,
    analytics.actor_retention_cohorts: analytics_sql.RETENTION_COHORTS,
    analytics.activity_cube: analytics_sql.ACTIVITY_CUBE,
    analytics.hourly_volume_anomalies: analytics_sql.VOLUME_ANOMALIES,
    analytics.fork_lineage: analytics_sql.FORK_LINEAGE,
    analytics.repo_influence_rank: analytics_sql.REPO_INFLUENCE,
    analytics.similar_repos_by_stars: analytics_sql.SIMILAR_REPOS,
    streaming.stream_stage_raw_events: ingest_sql.STAGED_RAW_EVENTS,
    streaming.stream_hourly_type_counts: streaming_sql.HOURLY_TYPE_COUNTS,
    streaming.stream_quarantine_hours: streaming_sql.HOURS_WITH_DUPLICATES,
    streaming.stream_repo_versions: streaming_sql.NAME_HISTORY,
    streaming.stream_resolve_fact_keys: streaming_sql.FACTS_BY_STORED_KEYS,
    streaming.stream_pr_latency: streaming_sql.LATENCY_BY_REPO_ID,
    streaming.stream_stars_per_day: streaming_sql.CLEAN_DAILY_STARS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases in a thread pool, because a single small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])

    def submit_comparison(query, snapshot):
        return pool.submit(compare, query, request.getfixturevalue(snapshot))

    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["snapshot"]): submit_comparison(**case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample_snapshot", "odd_snapshot"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query, snapshot):
    comparisons[query, snapshot].result()
