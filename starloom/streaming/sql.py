"""Reference DuckDB SQL for each stream's expected final table, computed as a batch over all events."""

from starloom.plans.model.sql import (
    DATE_KEY,
    NAME_OBSERVATIONS,
    STORED_ACTOR_KEY,
    STORED_REPO_KEY,
)
from starloom.plans.quality.sql import CLEAN_EVENTS, HOURLY_QUALITY_METRICS

HOURLY_TYPE_COUNTS = """
    SELECT date_trunc('hour', created_at) AS partition_hour, event_type, count(*) AS event_count,
           CAST(coalesce(sum(push_commit_count), 0) AS BIGINT) AS commit_count
    FROM staged_events GROUP BY ALL
"""

HOURS_WITH_DUPLICATES = f"""
    SELECT partition_hour, 'duplicate_event_id' AS reason, repeated_ids AS detail_count,
           staged_rows - distinct_ids AS extra_rows
    FROM ({HOURLY_QUALITY_METRICS}) WHERE repeated_ids > 0
"""

NAME_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM ({NAME_OBSERVATIONS})
        QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at, repo_name)
    )
    SELECT repo_id, rank() OVER timeline - 1 AS version_number, repo_name, created_at AS valid_from,
           lead(created_at, 1, TIMESTAMP '9999-12-31') OVER timeline AS valid_to,
           lead(false, 1, true) OVER timeline AS is_current
    FROM starts WINDOW timeline AS (PARTITION BY repo_id ORDER BY created_at, repo_name)
"""

FACTS_BY_STORED_KEYS = f"""
    SELECT event_id, event_type, created_at AS event_timestamp,
           {STORED_ACTOR_KEY} AS actor_key, {STORED_REPO_KEY} AS repo_key,
           CASE WHEN {DATE_KEY} BETWEEN 20250101 AND 20250107 THEN {DATE_KEY} END AS date_key,
           push_commit_count, pr_action, pr_number
    FROM staged_events AS events ANTI JOIN quarantine_log ON partition_hour = date_trunc('hour', created_at)
"""

LATENCY_BY_REPO_ID = """
    SELECT repo_id, pr_number, min(created_at) FILTER (pr_action = 'opened') AS opened_at,
           min(created_at) FILTER (pr_action = 'closed') AS closed_at,
           date_diff('hour', opened_at, closed_at) AS latency_hours
    FROM staged_events WHERE repo_id IS NOT NULL AND pr_number IS NOT NULL
    GROUP BY repo_id, pr_number HAVING opened_at <= closed_at
"""

CLEAN_DAILY_STARS = f"""
    SELECT CAST(created_at AS DATE) AS event_date, count(*) AS star_count
    FROM ({CLEAN_EVENTS}) WHERE event_type = 'WatchEvent' GROUP BY ALL
"""
