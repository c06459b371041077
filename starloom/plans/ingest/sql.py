"""DuckDB SQL equivalents of the ingest queries, run against a snapshot's tables."""

PARSED_LINES = r"""
    SELECT *, doc ->> '$.id' AS event_id
    FROM (
        SELECT line_id, file_name, line_text,
               CAST(file_name[1:10] AS DATE) AS file_date,
               file_date + to_hours(CAST(regexp_extract(file_name, '(\d+)\.json', 1) AS INT)) AS file_hour,
               regexp_matches(line_text, '[^\s\x0b\x1c-\x1f\x85\p{Z}]') AS has_content,
               CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                    THEN CAST(line_text AS JSON) END AS doc
        FROM raw_lines
    )
"""

FLATTENED_LINES = rf"""
    SELECT event_id,
           doc ->> '$.type' AS event_type,
           left(doc ->> '$.actor.login', 255) AS actor_login,
           TRY_CAST(doc ->> '$.actor.id' AS BIGINT) AS actor_id,
           left(doc ->> '$.repo.name', 255) AS repo_name,
           TRY_CAST(doc ->> '$.repo.id' AS BIGINT) AS repo_id,
           timezone('UTC', TRY_CAST(doc ->> '$.created_at' AS TIMESTAMPTZ)) AS created_at,
           CASE WHEN event_type = 'PushEvent' AND json_type(doc, '$.payload.commits') = 'ARRAY'
                THEN CAST(json_array_length(doc, '$.payload.commits') AS INT) END AS push_commit_count,
           CASE WHEN event_type = 'PullRequestEvent' THEN doc ->> '$.payload.action' END AS pr_action,
           CASE WHEN event_type = 'PullRequestEvent'
                THEN TRY_CAST(doc ->> '$.payload.pull_request.number' AS BIGINT) END AS pr_number,
           nullif(CAST(doc -> '$.payload' AS VARCHAR), 'null') AS payload_json,
           file_date, file_hour, line_id
    FROM ({PARSED_LINES})
    WHERE event_id IS NOT NULL
"""

STAGED_RAW_EVENTS = f"SELECT * EXCLUDE (file_hour, line_id) FROM ({FLATTENED_LINES})"

LINE_COUNTS_PER_HOUR = f"""
    SELECT file_hour AS partition_hour, count(*) FILTER (has_content) AS row_count
    FROM ({PARSED_LINES}) GROUP BY ALL
"""

TYPE_PROFILE = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY file_date ORDER BY event_count DESC, event_type) AS INT) AS type_rank
    FROM (
        SELECT file_date, coalesce(doc ->> '$.type', 'UNKNOWN') AS event_type, count(*) AS event_count
        FROM ({PARSED_LINES}) WHERE doc IS NOT NULL GROUP BY ALL
    )
"""

LOAD_LOG_AFTER_LOAD = f"""
    WITH tried AS (
        SELECT partition_hour,
               TIMESTAMP '2025-01-15 06:00:00' AS loaded_at,
               coalesce(landed.row_count, load_log.row_count, 0) AS row_count,
               CASE WHEN landed.row_count IS NULL THEN 'failed' ELSE 'success' END AS status
        FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-15', INTERVAL 1 HOUR) AS hours(partition_hour)
        LEFT JOIN load_log USING (partition_hour)
        LEFT JOIN ({LINE_COUNTS_PER_HOUR}) AS landed USING (partition_hour)
        WHERE load_log.status IS DISTINCT FROM 'success'
    )
    SELECT * FROM tried
    UNION ALL SELECT * FROM load_log ANTI JOIN tried USING (partition_hour)
"""

LOAD_LOG_AFTER_CLEARING = (
    "SELECT * FROM load_log WHERE CAST(partition_hour AS DATE) <> DATE '2025-01-01'"
)

DATES_AFTER_RELOAD = f"""
    WITH stored AS (
        SELECT * FROM staged_events WHERE file_date NOT BETWEEN '2025-01-08' AND '2025-01-14'
        UNION ALL SELECT * FROM ({STAGED_RAW_EVENTS}) WHERE file_date BETWEEN '2025-01-08' AND '2025-01-14'
    ), loaded AS (
        SELECT CAST(partition_hour AS DATE) AS day, row_count FROM load_log
        WHERE status = 'success' AND day NOT BETWEEN '2025-01-08' AND '2025-01-14'
        UNION ALL SELECT CAST(partition_hour AS DATE) AS day, row_count FROM ({LINE_COUNTS_PER_HOUR})
        WHERE day BETWEEN '2025-01-08' AND '2025-01-14'
    )
    SELECT file_date, count(*) AS staged_rows, count(DISTINCT event_id) AS distinct_events,
           count(payload_json) AS rows_with_payload,
           (SELECT count(*) FROM loaded WHERE day = file_date) AS success_hours,
           (SELECT CAST(coalesce(sum(row_count), 0) AS BIGINT) FROM loaded WHERE day = file_date) AS logged_lines
    FROM stored GROUP BY file_date
"""

PENDING_HOURS = f"""
    SELECT partition_hour,
           CASE WHEN status IS NULL THEN 'never_tried' ELSE 'failed' END AS reason,
           loaded_at AS last_tried_at,
           strftime(partition_hour, '%Y-%m-%d-%-H.json.gz') AS file_name,
           landed.row_count AS landed_lines
    FROM range(TIMESTAMP '2024-11-04', TIMESTAMP '2025-01-15', INTERVAL 1 HOUR) AS hours(partition_hour)
    LEFT JOIN load_log USING (partition_hour)
    LEFT JOIN ({LINE_COUNTS_PER_HOUR}) AS landed USING (partition_hour)
    WHERE status IS DISTINCT FROM 'success'
"""

CHANGED_HOURS = f"""
    SELECT partition_hour, loaded_at, load_log.row_count AS logged_lines, landed.row_count AS landed_lines
    FROM load_log JOIN ({LINE_COUNTS_PER_HOUR}) AS landed USING (partition_hour)
    WHERE status = 'success' AND logged_lines <> landed_lines
"""

FIRST_LINE_PER_TYPE = f"""
    SELECT coalesce(doc ->> '$.type', 'UNKNOWN') AS event_type, file_name, line_id, line_text
    FROM ({PARSED_LINES}) WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_type ORDER BY file_hour, line_id) = 1
"""

REJECTED_LINES = f"""
    SELECT line_id, file_name, CASE WHEN doc IS NULL THEN 'malformed' ELSE 'missing_id' END AS reason, line_text
    FROM ({PARSED_LINES}) WHERE has_content AND event_id IS NULL
"""

PAYLOAD_FIELDS = """
    WITH payloads AS (
        SELECT event_type, file_date, payload_json, count(*) OVER (PARTITION BY event_type) AS of_type
        FROM staged_events WHERE payload_json IS NOT NULL
    )
    SELECT event_type, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_kind,
           count(*) AS row_count, count(*) / min(of_type) AS share,
           min(file_date) AS first_date, max(file_date) AS last_date
    FROM payloads, json_each(payload_json) AS member
    GROUP BY ALL
"""

LATE_ARRIVALS = f"""
    SELECT partition_hour,
           count(*) FILTER (delay = 0) AS on_time_events,
           count(*) FILTER (delay > 0) AS late_events,
           count(*) FILTER (delay < 0) AS future_events,
           count(event_id) - count(delay) AS untimed_events,
           max(delay) FILTER (delay > 0) AS max_late_hours
    FROM ({LINE_COUNTS_PER_HOUR})
    LEFT JOIN (SELECT *, date_diff('hour', date_trunc('hour', created_at), file_hour) AS delay FROM ({FLATTENED_LINES}))
        ON file_hour = partition_hour
    GROUP BY ALL
"""

STAGED_COLUMN_PROFILE = """
    SELECT file_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(DISTINCT value) AS distinct_count,
           CASE WHEN column_name IN ('event_id', 'event_type', 'actor_login', 'repo_name', 'pr_action')
                THEN CAST(max(length(value)) AS INT) END AS max_length
    FROM (SELECT file_date, CAST(COLUMNS(* EXCLUDE (payload_json, file_date)) AS VARCHAR) FROM staged_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_date))))
    GROUP BY file_date, column_name
"""

STAGING_AFTER_MERGE = f"""
    WITH incoming AS (
        SELECT * EXCLUDE (file_hour, line_id) FROM ({FLATTENED_LINES})
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_hour DESC, line_id DESC) = 1
    )
    SELECT event_id, event_type, actor_id, repo_id, created_at, file_date,
           payload_json IS NOT NULL AS has_payload, merge_action
    FROM (
        SELECT *, 'unchanged' AS merge_action FROM staged_events ANTI JOIN incoming USING (event_id)
        UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN staged_events USING (event_id)
        UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN staged_events USING (event_id)
    )
"""
