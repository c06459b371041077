"""DuckDB SQL equivalents of the serving queries, run against snapshot tables."""

from starloom.plans.ingest.sql import LINE_COUNTS_PER_HOUR, STAGED_RAW_EVENTS
from starloom.plans.model.sql import ACTORS, KEYED_EVENTS, REPO_VERSIONS
from starloom.plans.quality.sql import HOURLY_QUALITY_METRICS

ACTIVE_VERSIONS_PER_WEEK = """
    SELECT week_start, count(*) AS active_repo_count
    FROM (SELECT DISTINCT CAST(date_trunc('week', event_timestamp) AS TIMESTAMP) AS week_start, repo_key
          FROM prior_fact_events)
    WHERE repo_key IS NOT NULL GROUP BY ALL
"""

OPEN_TO_CLOSE_HOURS = """
    SELECT repo_key, pr_number,
           min(event_timestamp) FILTER (pr_action = 'opened') AS opened_at,
           min(event_timestamp) FILTER (pr_action = 'closed') AS closed_at,
           date_diff('hour', opened_at, closed_at) AS latency_hours
    FROM prior_fact_events WHERE repo_key IS NOT NULL AND pr_number IS NOT NULL
    GROUP BY repo_key, pr_number HAVING opened_at <= closed_at
"""

RANKED_EVENT_TYPES = """
    SELECT event_type, count(*) AS event_count,
           CAST(rank() OVER (ORDER BY event_count DESC, event_type) AS INT) AS type_rank
    FROM prior_fact_events GROUP BY event_type
"""

DAILY_STARS = """
    SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS star_count
    FROM prior_fact_events WHERE event_type = 'WatchEvent' GROUP BY ALL
"""

SERVING_TOTALS = f"""
    SELECT 1 AS position, 'weekly_active_repos' AS table_name, count(*) AS row_count,
           sum(active_repo_count) AS measure_total FROM ({ACTIVE_VERSIONS_PER_WEEK})
    UNION ALL SELECT 2, 'pr_merge_latency', count(*), sum(latency_hours) FROM ({OPEN_TO_CLOSE_HOURS})
    UNION ALL SELECT 3, 'top_event_types', count(*), sum(event_count) FROM ({RANKED_EVENT_TYPES})
    UNION ALL SELECT 4, 'stars_per_day', count(*), sum(star_count) FROM ({DAILY_STARS})
"""

LIVE_SERVING_TOTALS = f"""
    SELECT table_name, row_count, CAST(measure_total AS BIGINT) AS measure_total FROM ({SERVING_TOTALS})
    QUALIFY min(row_count) OVER (ORDER BY position) > 0
"""

# The first three CTEs shadow the snapshot tables so that each layer's query can be chained to the next.
WAREHOUSE_TOTALS = f"""
    WITH staged_events AS (
        SELECT * FROM ({STAGED_RAW_EVENTS}) WHERE file_date BETWEEN '2025-01-08' AND '2025-01-14'
    ), quarantine_log AS (
        SELECT * FROM ({HOURLY_QUALITY_METRICS}) WHERE repeated_ids > 0
    ), prior_fact_events AS (
        {KEYED_EVENTS}
    ), totals(table_name, row_count, measure) AS (
        SELECT 'load_log', 168, sum(row_count) FROM ({LINE_COUNTS_PER_HOUR})
            WHERE CAST(partition_hour AS DATE) BETWEEN '2025-01-08' AND '2025-01-14'
        UNION ALL SELECT 'staged_events', count(*), count(DISTINCT event_id) FROM staged_events
        UNION ALL SELECT 'quarantine_log', count(*), sum(repeated_ids) FROM quarantine_log
        UNION ALL SELECT 'dim_date', 7, 2
        UNION ALL SELECT 'dim_actor', count(*), count(*) FILTER (is_bot) FROM ({ACTORS})
        UNION ALL SELECT 'dim_repo', count(*), count(DISTINCT repo_id) FROM ({REPO_VERSIONS})
        UNION ALL SELECT 'fact_events', count(*),
                         count(actor_key + repo_key) FILTER (date_key BETWEEN 20250108 AND 20250114)
            FROM prior_fact_events
        UNION ALL SELECT * FROM ({LIVE_SERVING_TOTALS})
    )
    SELECT table_name, row_count, CAST(coalesce(measure, 0) AS BIGINT) AS measure_total FROM totals
"""

# An incremental update must produce the same result as a full rebuild.
TOTALS_AFTER_UPDATE = f"""
    WITH everything AS MATERIALIZED (
        FROM staged_events
        UNION ALL BY NAME FROM ({STAGED_RAW_EVENTS}) WHERE file_date BETWEEN '2025-01-08' AND '2025-01-14'
    )
    FROM (
        WITH staged_events AS (FROM everything), prior_fact_events AS MATERIALIZED ({KEYED_EVENTS})
        SELECT 'dim_actor' AS table_name, count(*) AS row_count, count(*) FILTER (is_bot) AS measure_total
            FROM ({ACTORS})
        UNION ALL SELECT 'dim_repo', count(*), count(DISTINCT repo_id) FROM ({REPO_VERSIONS})
        UNION ALL SELECT 'fact_events', count(*),
                         count(actor_key + repo_key) FILTER (date_key BETWEEN 20250101 AND 20250114)
            FROM prior_fact_events
        UNION ALL FROM ({LIVE_SERVING_TOTALS})
    )
"""
