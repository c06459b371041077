"""DuckDB reference queries over snapshot tables for the model outputs that do not depend on training."""

BOT_LABELS = """
    SELECT actor_id, coalesce(bool_or(ends_with(actor_login, '[bot]')), false) AS is_bot, actor_id % 5 = 0 AS held_out
    FROM staged_events WHERE actor_id IS NOT NULL
    GROUP BY actor_id HAVING count(DISTINCT event_id) >= 5
"""

MERGE_LABELS = """
    SELECT repo_id, pr_number,
           bool_or((payload_json ->> '$.pull_request.merged') IS NOT DISTINCT FROM 'true')
               FILTER (pr_action = 'closed') AS merged,
           repo_id % 5 = 0 AS held_out
    FROM staged_events WHERE repo_id IS NOT NULL AND pr_number IS NOT NULL
    GROUP BY repo_id, pr_number HAVING count(created_at) FILTER (pr_action = 'opened') > 0
"""

ACTIVITY_SHARES = """
    SELECT actor_id,
           count(*) FILTER (event_type = 'PushEvent') / count(*) AS push_share,
           count(*) FILTER (event_type = 'WatchEvent') / count(*) AS star_share,
           count(*) FILTER (event_type = 'PullRequestEvent') / count(*) AS pr_share,
           count(*) FILTER (event_type = 'IssueCommentEvent') / count(*) AS comment_share,
           1 - push_share - star_share - pr_share - comment_share AS other_share
    FROM staged_events WHERE actor_id IS NOT NULL
    GROUP BY actor_id HAVING count(*) >= 5
"""

HOURLY_VOLUMES = """
    SELECT date_trunc('hour', event_timestamp) AS partition_hour, count(DISTINCT event_id) AS actual_events
    FROM prior_fact_events GROUP BY ALL
"""

VOLUMES_OF_FORECAST_WEEK = f"""
    SELECT * FROM range(TIMESTAMP '2024-12-25', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR) AS hours(partition_hour)
    LEFT JOIN ({HOURLY_VOLUMES}) USING (partition_hour)
"""

MEAN_PAST_VOLUME = f"""
    SELECT avg(actual_events) FROM ({HOURLY_VOLUMES})
    WHERE partition_hour >= '2024-11-04' AND partition_hour < '2024-12-25'
"""

STAGED_STARS_PER_DAY = """
    SELECT CAST(created_at AS DATE) AS event_date, count(*) AS star_count
    FROM staged_events WHERE event_type = 'WatchEvent' GROUP BY ALL
"""
