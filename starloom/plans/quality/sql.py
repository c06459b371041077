"""DuckDB SQL equivalents of the data quality queries, run against snapshot tables."""

HOURLY_QUALITY_METRICS = """
    SELECT partition_hour, count(*) AS staged_rows,
           count(*) FILTER (actor_id IS NULL OR repo_id IS NULL OR created_at IS NULL) AS null_key_rows,
           count(DISTINCT event_id) AS distinct_ids,
           count(DISTINCT event_id) FILTER (copies > 1) AS repeated_ids
    FROM (
        SELECT *, count(*) OVER (PARTITION BY partition_hour, event_id) AS copies
        FROM (SELECT *, date_trunc('hour', created_at) AS partition_hour FROM staged_events)
    )
    GROUP BY ALL
"""

CLEAN_EVENTS = f"""
    SELECT * FROM staged_events
    ANTI JOIN (
        SELECT partition_hour FROM quarantine_log
        UNION SELECT partition_hour FROM ({HOURLY_QUALITY_METRICS}) WHERE repeated_ids > 0
    ) ON partition_hour = date_trunc('hour', created_at)
"""

QUARANTINE_SUMMARY = f"""
    SELECT total, total - quarantined AS passed, quarantined
    FROM (
        SELECT count(partition_hour) AS total, count(*) FILTER (repeated_ids > 0) AS quarantined FROM ({HOURLY_QUALITY_METRICS})
    )
"""

QUARANTINE_LOG_AFTER_GATE = f"""
    SELECT * FROM quarantine_log
    UNION ALL
    SELECT partition_hour, 'duplicate_event_id', repeated_ids, TIMESTAMP '2025-01-09 06:00:00'
    FROM ({HOURLY_QUALITY_METRICS}) AS health
    ANTI JOIN quarantine_log AS logged ON logged.partition_hour IS NOT DISTINCT FROM health.partition_hour
    WHERE repeated_ids > 0
"""

NULL_KEY_DECISIONS = f"""
    SELECT partition_hour, staged_rows, null_key_rows, repeated_ids,
           CASE WHEN null_key_rows > 0 THEN 'quarantine' WHEN repeated_ids > 0 THEN 'deduplicate' ELSE 'pass' END
               AS decision,
           CASE WHEN null_key_rows > 0 THEN 0 ELSE distinct_ids END AS kept_rows,
           CASE WHEN repeated_ids > 0 AND partition_hour IS NOT NULL THEN 0 ELSE staged_rows END AS kept_by_old_rule
    FROM ({HOURLY_QUALITY_METRICS})
"""

RELEASE_DECISIONS = f"""
    SELECT partition_hour, coalesce(health.staged_rows, 0) AS staged_rows,
           coalesce(health.null_key_rows, 0) AS null_key_rows,
           CASE WHEN health.staged_rows IS NULL THEN 'no_data'
                WHEN health.null_key_rows > 0 THEN 'held' ELSE 'released' END AS decision,
           CASE WHEN decision = 'released' THEN distinct_ids ELSE 0 END AS backfilled_events,
           decision <> 'released' AS still_logged
    FROM (SELECT DISTINCT partition_hour FROM quarantine_log WHERE partition_hour IS NOT NULL)
    LEFT JOIN ({HOURLY_QUALITY_METRICS}) AS health USING (partition_hour)
"""

DEDUPLICATED_EVENTS = """
    SELECT * FROM staged_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY created_at, file_date, event_type, actor_login, actor_id, repo_name, repo_id,
                 push_commit_count, pr_action, pr_number, payload_json
    ) = 1
"""

REPO_OVERLAPS = """
    SELECT repo_id,
           one.repo_key AS key_a, one.repo_name AS name_a, one.valid_from AS from_a, one.valid_to AS to_a,
           other.repo_key AS key_b, other.repo_name AS name_b, other.valid_from AS from_b, other.valid_to AS to_b
    FROM prior_dim_repo AS one JOIN prior_dim_repo AS other USING (repo_id)
    WHERE key_a < key_b AND from_a < to_b AND from_b < to_a
"""

DIMENSION_JOINS = """
    LEFT JOIN prior_dim_actor USING (actor_id)
    LEFT JOIN prior_dim_repo AS version
        ON version.repo_id = events.repo_id AND valid_from <= created_at AND created_at < valid_to
"""

CHECK_RESULTS = f"""
    WITH clean AS ({CLEAN_EVENTS}),
    reconciled AS (
        SELECT (SELECT count(*) FROM clean) AS source, count(*) AS target FROM clean AS events {DIMENSION_JOINS}
    ),
    results(check_name, source_count, target_count, row_diff) AS (
        SELECT 'quarantine', total, passed, quarantined FROM ({QUARANTINE_SUMMARY})
        UNION ALL SELECT 'staging_to_fact', source, target, source - target FROM reconciled
        UNION ALL SELECT 'uniqueness_dim_repo_repo_key', NULL, NULL, count(*)
            FROM (SELECT 1 FROM prior_dim_repo GROUP BY repo_key HAVING count(*) > 1)
        UNION ALL SELECT 'uniqueness_dim_actor_actor_key', NULL, NULL, count(*)
            FROM (SELECT 1 FROM prior_dim_actor GROUP BY actor_key HAVING count(*) > 1)
        UNION ALL SELECT 'uniqueness_dim_date_date_key', NULL, NULL, 0
        UNION ALL SELECT 'scd2_overlap_check', NULL, NULL, count(*) FROM ({REPO_OVERLAPS})
        UNION ALL SELECT 'freshness_check', NULL, NULL,
            date_diff('hour', max(partition_hour), TIMESTAMP '2025-01-10 19:00:00') FROM load_log
    )
    SELECT *, CASE WHEN check_name = 'quarantine' THEN NULL
                   WHEN row_diff = 0 OR (check_name = 'freshness_check' AND row_diff <= 26) THEN 'PASS'
                   ELSE 'FAIL' END AS status
    FROM results
"""

HOURLY_RECONCILIATION = f"""
    WITH joined AS (
        SELECT date_trunc('hour', created_at) AS hour, count(*) AS joined_rows
        FROM staged_events AS events {DIMENSION_JOINS} GROUP BY ALL
    ), hours AS (
        SELECT partition_hour, staged_rows, joined_rows,
               coalesce(partition_hour IN (SELECT partition_hour FROM quarantine_log), false) AS quarantined
        FROM ({HOURLY_QUALITY_METRICS}) JOIN joined ON hour IS NOT DISTINCT FROM partition_hour
    )
    SELECT partition_hour, quarantined, staged_rows,
           CASE WHEN quarantined THEN 0 ELSE staged_rows END AS source_count,
           CASE WHEN quarantined THEN 0 ELSE joined_rows END AS target_count,
           source_count - target_count AS row_diff,
           CASE WHEN row_diff = 0 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM hours
"""

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
           count(*) FILTER (copies > 1) AS duplicate_keys, row_count - count(*) AS extra_rows,
           CASE WHEN duplicate_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM (SELECT count(*) AS copies FROM {table} GROUP BY {key})
    """
    for table, key in (
        ("prior_dim_actor", "actor_key"),
        ("prior_dim_actor", "actor_id"),
        ("prior_dim_repo", "repo_key"),
        ("prior_fact_events", "event_id"),
        ("staged_events", "event_id"),
        ("load_log", "partition_hour"),
    )
)

VERSION_TIMELINES = f"""
    WITH counts AS (
        SELECT repo_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
               count(*) - count(valid_from) AS undated_versions
        FROM (SELECT DISTINCT * FROM prior_dim_repo) GROUP BY ALL
    ), overlapping AS (
        SELECT repo_id, count(DISTINCT (key_a, key_b)) AS pairs FROM ({REPO_OVERLAPS}) GROUP BY ALL
    ), covering AS (
        SELECT * FROM prior_dim_repo WHERE valid_from < valid_to
    ), islands AS (
        SELECT repo_id, count(DISTINCT valid_from) AS islands
        FROM covering AS one
        ANTI JOIN covering AS earlier ON earlier.repo_id = one.repo_id
            AND earlier.valid_from < one.valid_from AND one.valid_from <= earlier.valid_to
        GROUP BY ALL
    )
    SELECT counts.*, coalesce(pairs, 0) AS overlap_pairs, coalesce(islands - 1, 0) AS gaps,
           CASE WHEN current_versions = 1 AND undated_versions + overlap_pairs + gaps = 0 THEN 'PASS' ELSE 'FAIL' END
               AS status
    FROM counts LEFT JOIN overlapping USING (repo_id) LEFT JOIN islands USING (repo_id)
"""

FRESHNESS = """
    SELECT table_name, as_of, latest_loaded, date_diff('hour', latest_loaded, as_of) AS lag_hours,
           CASE WHEN lag_hours <= 26 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM (
        SELECT *, unnest([TIMESTAMP '2025-01-10 19:59:59', TIMESTAMP '2025-01-10 20:00:00']) AS as_of
        FROM (
            SELECT 'load_log' AS table_name, max(partition_hour) AS latest_loaded FROM load_log
            UNION ALL SELECT 'prior_fact_events', max(event_timestamp) FROM prior_fact_events
        )
    )
"""

REFERENTIAL_INTEGRITY = """
    SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS fact_rows,
           count(*) - count(actor_key) AS null_actor_keys,
           count(*) - count(repo_key) AS null_repo_keys,
           count(*) - count(date_key) AS null_date_keys,
           count(actor_key) - count(actor_id) AS orphan_actor_keys,
           count(repo_key) - count(repo_id) AS orphan_repo_keys,
           CASE WHEN orphan_actor_keys + orphan_repo_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM prior_fact_events
    LEFT JOIN (SELECT DISTINCT actor_key, actor_id FROM prior_dim_actor) USING (actor_key)
    LEFT JOIN (SELECT DISTINCT repo_key, repo_id FROM prior_dim_repo) USING (repo_key)
    GROUP BY event_date
"""

FAILURE_STREAKS = """
    WITH runs AS (
        SELECT check_name, run_ts, bool_or(status = 'FAIL') AS failed,
               max(abs(row_diff)) FILTER (status = 'FAIL') AS diff
        FROM reconciliation_log GROUP BY ALL
    ), failures AS (
        SELECT *, (SELECT min(run_ts) FROM runs AS later
                   WHERE later.check_name = runs.check_name AND later.run_ts > runs.run_ts AND NOT later.failed)
                  AS recovered_at
        FROM runs WHERE failed
    )
    SELECT check_name, min(run_ts) AS failing_since, max(run_ts) AS last_failed_at, count(*) AS failed_runs,
           recovered_at, max(diff) AS worst_diff
    FROM failures GROUP BY ALL
"""

REDELIVERIES = """
    WITH copies AS (
        SELECT event_id, created_at, date_trunc('hour', created_at) AS hour,
               count(*) OVER (PARTITION BY event_id, date_trunc('hour', created_at)) AS in_hour,
               (event_type, actor_login, actor_id, repo_name, repo_id, push_commit_count, pr_action, pr_number,
                payload_json) AS content
        FROM staged_events
    )
    SELECT event_id, count(*) AS copies, count(DISTINCT (content, created_at)) AS variants,
           count(DISTINCT [hour]) AS hours,
           CASE WHEN variants = 1 THEN 'redelivery'
                WHEN count(DISTINCT content) = 1 THEN 'restamped' ELSE 'conflict' END AS verdict,
           max(in_hour) > 1 AS trips_quarantine
    FROM copies GROUP BY event_id HAVING count(*) > 1
"""

DUPLICATE_ACTORS = """
    SELECT actor_id, count(*) AS row_count, string_agg(actor_login, ' | ' ORDER BY actor_login) AS logins_seen,
           (SELECT count(*) - count(DISTINCT actor_id) FROM prior_dim_actor) AS total_extra_rows
    FROM prior_dim_actor GROUP BY actor_id HAVING row_count > 1
    ORDER BY row_count DESC, actor_id LIMIT 10
"""

CUSTOM_CHECK_RESULTS = """
    WITH counts(check_name, source_count, target_count) AS (
        SELECT 'orders_to_lineitem', count(*), (SELECT count(*) FROM lineitem) FROM orders
        UNION ALL SELECT 'fact_outside_quarantine', count(*), (SELECT count(*) FROM prior_fact_events)
            FROM prior_fact_events ANTI JOIN quarantine_log ON partition_hour = date_trunc('hour', event_timestamp)
        UNION ALL SELECT 'staging_to_fact', count(*), 0
            FROM staged_events ANTI JOIN quarantine_log ON partition_hour = date_trunc('hour', created_at)
    ), lags(check_name, latest, most) AS (
        SELECT 'freshness_load_log', max(partition_hour), 24 FROM load_log
        UNION ALL SELECT 'freshness_fact', max(event_timestamp), 240 FROM prior_fact_events
    ), results AS (
        SELECT *, source_count - target_count AS row_diff, row_diff = 0 AS passed FROM counts
        UNION ALL SELECT 'uniqueness_events_event_id', NULL, NULL, count(*), count(*) = 0
            FROM (SELECT event_id FROM events GROUP BY ALL HAVING count(*) > 1)
        UNION ALL SELECT check_name, NULL, NULL,
                         date_diff('hour', latest, TIMESTAMP '2025-01-10 19:00:00') AS lag, lag <= most FROM lags
    )
    SELECT * EXCLUDE (passed), if(passed, 'PASS', 'FAIL') AS status FROM results
"""
