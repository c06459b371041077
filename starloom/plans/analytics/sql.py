"""DuckDB reference queries for the analytics reports, run against snapshot tables. They favour clarity over speed."""

from starloom.plans.serving.sql import OPEN_TO_CLOSE_HOURS

FACTS_BY_REPO = """
    SELECT *, CAST(event_timestamp AS DATE) AS day, CAST(date_trunc('week', event_timestamp) AS TIMESTAMP) AS week_start
    FROM prior_fact_events JOIN (SELECT DISTINCT repo_key, repo_id FROM prior_dim_repo) USING (repo_key)
    WHERE event_timestamp IS NOT NULL
"""

STAR_LINKS = """
    SELECT DISTINCT actor_id, repo_id FROM staged_events
    WHERE event_type = 'WatchEvent' AND actor_id IS NOT NULL AND repo_id IS NOT NULL
"""

PULL_REQUEST_OUTCOMES = """
    WITH openings AS (
        SELECT repo_id, pr_number, min(created_at) AS opened_at FROM staged_events
        WHERE pr_action = 'opened' AND repo_id IS NOT NULL AND pr_number IS NOT NULL AND created_at IS NOT NULL
        GROUP BY ALL
    ), closings AS (
        SELECT repo_id, pr_number, min(created_at) AS closed_at,
               min(created_at) FILTER (CAST(payload_json -> '$.pull_request.merged' AS VARCHAR) = 'true') AS merged_at
        FROM staged_events JOIN openings USING (repo_id, pr_number)
        WHERE pr_action = 'closed' AND created_at >= opened_at GROUP BY ALL
    )
    SELECT *, CASE WHEN merged_at IS NOT NULL THEN 'merged' WHEN closed_at IS NOT NULL THEN 'closed' ELSE 'open' END
                  AS outcome,
           date_diff('hour', opened_at, merged_at) AS merge_latency_hours
    FROM openings LEFT JOIN closings USING (repo_id, pr_number)
"""

OPEN_BACKLOG = f"""
    WITH actions AS (
        SELECT * FROM ({FACTS_BY_REPO}) WHERE pr_number IS NOT NULL AND pr_action IN ('opened', 'reopened', 'closed')
    ), days AS (
        SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM actions
    ), states AS (
        SELECT event_date, repo_id, pr_number,
               first(pr_action <> 'closed' ORDER BY event_timestamp DESC, pr_action) AS is_open
        FROM days JOIN actions ON day <= event_date GROUP BY ALL
    )
    SELECT event_date, count(*) FILTER (is_open) AS open_prs,
           count(DISTINCT repo_id) FILTER (is_open) AS repos_with_open_prs
    FROM states GROUP BY ALL
"""

ROLLING_ACTIVE_REPOS = f"""
    WITH facts AS ({FACTS_BY_REPO}),
    days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM facts)
    SELECT event_date, count(DISTINCT repo_id) FILTER (day = event_date) AS active_1d,
           count(DISTINCT repo_id) FILTER (day > event_date - 7) AS active_7d, count(DISTINCT repo_id) AS active_28d
    FROM days LEFT JOIN facts ON day BETWEEN event_date - 27 AND event_date GROUP BY ALL
"""

WEEKLY_TOP_STARRED = f"""
    WITH weekly AS (
        SELECT week_start, repo_id, count(DISTINCT event_id) AS stars
        FROM ({FACTS_BY_REPO}) WHERE event_type = 'WatchEvent' GROUP BY ALL
    )
    SELECT this.week_start,
           CAST(rank() OVER (PARTITION BY this.week_start ORDER BY this.stars DESC, this.repo_id) AS INT) AS star_rank,
           this.repo_id, repo_name, this.stars AS star_count, coalesce(before.stars, 0) AS previous_week_stars
    FROM weekly AS this
    JOIN (SELECT DISTINCT ON (repo_id) * FROM prior_dim_repo ORDER BY valid_from DESC, repo_key DESC) USING (repo_id)
    LEFT JOIN weekly AS before ON before.repo_id = this.repo_id AND before.week_start = this.week_start - INTERVAL 7 DAY
    QUALIFY star_rank <= 10
"""

OWNER_PUSHES = """
    SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start,
           CASE WHEN contains(repo_name, '/') THEN split_part(repo_name, '/', 1) END AS owner_name,
           count(*) AS pushes, CAST(coalesce(sum(push_commit_count), 0) AS BIGINT) AS commits,
           count(*) - count(push_commit_count) AS pushes_without_count, count(DISTINCT repo_id) AS repos
    FROM prior_fact_events LEFT JOIN (SELECT DISTINCT * FROM prior_dim_repo) USING (repo_key)
    WHERE event_type = 'PushEvent' AND event_timestamp IS NOT NULL GROUP BY ALL
"""

PUSHED_COMMITS = """
    SELECT repo_id, entry ->> '$.sha' AS sha, min(created_at) AS first_pushed_at, count(DISTINCT event_id) AS pushes,
           min(entry ->> '$.author.name') AS author_name, min(entry ->> '$.message') AS message
    FROM (
        SELECT *, unnest(json_extract(payload_json, '$.commits[*]')) AS entry
        FROM staged_events WHERE event_type = 'PushEvent' AND repo_id IS NOT NULL
    )
    WHERE sha IS NOT NULL GROUP BY ALL
"""

ACTOR_SESSIONS = """
    WITH starts AS (
        SELECT actor_id, created_at AS session_start
        FROM (SELECT DISTINCT actor_id, created_at FROM staged_events WHERE created_at IS NOT NULL)
        QUALIFY created_at - INTERVAL 30 MINUTE
                > lag(created_at, 1, '-infinity') OVER (PARTITION BY actor_id ORDER BY created_at)
    )
    SELECT starts.*, max(created_at) AS session_end, count(DISTINCT event_id) AS event_count,
           count(DISTINCT repo_id) AS repo_count
    FROM (SELECT * FROM staged_events WHERE created_at IS NOT NULL) AS events
    ASOF JOIN starts ON starts.actor_id = events.actor_id AND session_start <= created_at
    GROUP BY ALL
"""

RETENTION_COHORTS = """
    WITH weeks AS (
        SELECT DISTINCT actor_id, CAST(date_trunc('week', created_at) AS TIMESTAMP) AS week
        FROM (
            SELECT actor_id, created_at FROM staged_events
            UNION ALL SELECT actor_id, event_timestamp FROM prior_fact_events JOIN prior_dim_actor USING (actor_key)
        )
        WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
    ), cohorts AS (
        SELECT actor_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM weeks GROUP BY actor_id
    )
    SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS week_offset,
           count(*) AS active_actors, cohort_size, count(*) / cohort_size AS retention
    FROM weeks JOIN cohorts USING (actor_id) GROUP BY cohort_week, week_offset, cohort_size
"""

ACTIVITY_CUBE = """
    SELECT week_start, kind AS event_type, actor_class, count(*) AS fact_rows, count(DISTINCT actor_id) AS actors,
           CAST(coalesce(sum(push_commit_count), 0) AS BIGINT) AS commits
    FROM (
        SELECT *, CAST(date_trunc('week', event_timestamp) AS TIMESTAMP) AS week_start,
               coalesce(event_type, 'UNKNOWN') AS kind,
               CASE is_bot WHEN true THEN 'bot' WHEN false THEN 'human' ELSE 'unknown' END AS actor_class
        FROM prior_fact_events LEFT JOIN (SELECT DISTINCT * FROM prior_dim_actor) USING (actor_key)
        WHERE event_timestamp IS NOT NULL
    )
    GROUP BY CUBE (week_start, kind, actor_class) HAVING count(*) > 0
"""

VOLUME_ANOMALIES = """
    WITH volumes AS (
        SELECT date_trunc('hour', event_timestamp) AS hour, count(DISTINCT event_id) AS events
        FROM prior_fact_events GROUP BY ALL
    ), hours AS (
        SELECT unnest(generate_series(min(hour) + INTERVAL 7 DAY, max(hour), INTERVAL 1 HOUR)) AS partition_hour
        FROM volumes
    )
    SELECT partition_hour, coalesce(max(events) FILTER (days_back = 0), 0) AS event_count,
           CAST(median(coalesce(events, 0)) FILTER (days_back > 0) AS BIGINT) AS baseline,
           CASE WHEN baseline = 0 THEN 'no_baseline' WHEN event_count < baseline / 2 THEN 'low'
                WHEN event_count > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict,
           coalesce(partition_hour IN (SELECT partition_hour FROM quarantine_log), false) AS quarantined
    FROM (SELECT *, unnest(range(8)) AS days_back FROM hours)
    LEFT JOIN volumes ON hour = partition_hour - to_days(CAST(days_back AS INT))
    GROUP BY partition_hour
"""

FORK_LINEAGE = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT ON (fork_id) TRY_CAST(payload_json ->> '$.forkee.id' AS BIGINT) AS fork_id, repo_id AS parent_id
        FROM staged_events WHERE event_type = 'ForkEvent' AND fork_id <> parent_id ORDER BY created_at, parent_id
    ), descent AS (
        SELECT fork_id, parent_id AS root_id, 1 AS depth FROM links WHERE parent_id NOT IN (SELECT fork_id FROM links)
        UNION ALL
        SELECT links.fork_id, root_id, depth + 1 FROM links JOIN descent ON descent.fork_id = links.parent_id
    )
    SELECT *, root_id IS NULL AS in_cycle FROM links LEFT JOIN descent USING (fork_id)
"""

REPO_INFLUENCE = f"""
    WITH RECURSIVE edges AS (
        SELECT *, count(*) OVER (PARTITION BY source) AS degree, count(DISTINCT source) OVER () AS nodes
        FROM (
            SELECT [0, actor_id] AS source, [1, repo_id] AS target FROM ({STAR_LINKS})
            UNION ALL SELECT [1, repo_id], [0, actor_id] FROM ({STAR_LINKS})
        )
    ), ranks AS (
        SELECT DISTINCT 0 AS iteration, source, 1 / nodes AS influence, degree AS stargazers FROM edges
        UNION ALL
        SELECT iteration + 1, target, 0.15 / nodes + 0.85 * sum(influence / degree), count(*)
        FROM ranks JOIN edges USING (source) WHERE iteration < 20 GROUP BY iteration, target, nodes
    )
    SELECT source[2] AS repo_id, influence, stargazers FROM ranks WHERE iteration = 20 AND source[1] = 1
"""

SIMILAR_REPOS = f"""
    WITH stars AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS size FROM ({STAR_LINKS}) QUALIFY size >= 5)
    SELECT one.repo_id AS repo_a, other.repo_id AS repo_b, count(*) AS shared_stargazers,
           count(*) / (min(one.size + other.size) - count(*)) AS jaccard
    FROM stars AS one JOIN stars AS other USING (actor_id)
    WHERE repo_a < repo_b GROUP BY repo_a, repo_b HAVING jaccard >= 0.2
"""

HUMAN_PUSH_LINKS = """
    SELECT DISTINCT actor_id, repo_id FROM staged_events
    ANTI JOIN (SELECT actor_id FROM staged_events WHERE ends_with(actor_login, '[bot]')) USING (actor_id)
    WHERE event_type = 'PushEvent' AND actor_id IS NOT NULL AND repo_id IS NOT NULL
"""

# Exact values used to validate the sketch estimates.
EXACT_ACTIVE_COUNTS = """
    SELECT grain, CAST(date_trunc(grain, event_timestamp) AS DATE) AS period_start, count(*) AS fact_rows,
           count(DISTINCT repo_key) AS repos, count(DISTINCT actor_key) AS actors
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM prior_fact_events)
    WHERE event_timestamp IS NOT NULL GROUP BY ALL ORDER BY ALL
"""

LATENCIES_PER_WEEK = f"""
    SELECT CAST(date_trunc('week', closed_at) AS TIMESTAMP) AS week_start,
           list(latency_hours ORDER BY latency_hours) AS latencies
    FROM ({OPEN_TO_CLOSE_HOURS}) GROUP BY ALL ORDER BY ALL
"""
