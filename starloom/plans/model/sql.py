"""DuckDB SQL equivalents of the modelling queries, run on snapshot tables. DuckDB sorts nulls last in ASC and DESC."""

from starloom.plans.quality.sql import CLEAN_EVENTS

CALENDAR = """
    SELECT CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INT) AS date_key,
           CAST(day AS DATE) AS full_date,
           dayname(day) AS day_of_week, CAST(isodow(day) AS INT) AS day_of_week_num,
           CAST(week(day) AS INT) AS week_number,
           monthname(day) AS month_name, CAST(month(day) AS INT) AS month_number,
           CAST(year(day) AS INT) AS year, day_of_week_num >= 6 AS is_weekend
    FROM (
        SELECT unnest(generate_series(date_trunc('day', min(partition_hour)), max(partition_hour), INTERVAL 1 DAY))
        FROM load_log
    ) AS days(day)
"""

ACTORS = """
    SELECT rank() OVER (ORDER BY actor_id) AS actor_key, actor_id,
           first(actor_login ORDER BY created_at DESC, actor_login DESC) AS actor_login,
           first(ends_with(actor_login, '[bot]') ORDER BY created_at DESC, actor_login DESC) AS is_bot
    FROM staged_events GROUP BY actor_id HAVING actor_id IS NOT NULL
"""

REPO_VERSIONS = """
    WITH sightings AS (
        SELECT repo_id, created_at, repo_name, rank() OVER (ORDER BY repo_id, created_at, repo_name) AS place
        FROM staged_events WHERE repo_id IS NOT NULL GROUP BY repo_id, created_at, repo_name
    ), breaks AS (
        SELECT this.repo_id, this.place
        FROM sightings AS this JOIN sightings AS before ON before.place = this.place - 1
        WHERE before.repo_id = this.repo_id AND before.repo_name <> this.repo_name
    ), starts AS (
        SELECT rank() OVER (ORDER BY min(sightings.place)) AS repo_key, sightings.repo_id, repo_name,
               min(created_at) AS valid_from
        FROM sightings ASOF LEFT JOIN breaks ON breaks.repo_id = sightings.repo_id AND breaks.place <= sightings.place
        GROUP BY sightings.repo_id, breaks.place, repo_name
    )
    SELECT this.*, coalesce(next.valid_from, TIMESTAMP '9999-12-31') AS valid_to, next.valid_from IS NULL AS is_current
    FROM starts AS this LEFT JOIN starts AS next ON next.repo_id = this.repo_id AND next.repo_key = this.repo_key + 1
"""

DATE_KEY = (
    "CAST(year(created_at) * 10000 + month(created_at) * 100 + day(created_at) AS INT)"
)

KEYED_EVENTS = f"""
    SELECT event_id, event_type, created_at AS event_timestamp,
           (SELECT actor_key FROM ({ACTORS}) AS actor WHERE actor.actor_id = events.actor_id) AS actor_key,
           (SELECT repo_key FROM ({REPO_VERSIONS}) AS version
            WHERE version.repo_id = events.repo_id AND valid_from <= events.created_at AND events.created_at < valid_to)
               AS repo_key,
           {DATE_KEY} AS date_key, push_commit_count, pr_action, pr_number
    FROM ({CLEAN_EVENTS}) AS events
"""

FACT_EVENTS = f"""
    SELECT * REPLACE (CASE WHEN date_key BETWEEN 20250101 AND 20250107 THEN date_key END AS date_key)
    FROM ({KEYED_EVENTS})
"""

REPO_SNAPSHOTS = """
    SELECT snapshot_at, repo_id,
           first(repo_key ORDER BY valid_from DESC, repo_key DESC) AS repo_key,
           first(repo_name ORDER BY valid_from DESC, repo_key DESC) AS repo_name,
           count(DISTINCT repo_key) AS covering_versions
    FROM generate_series(TIMESTAMP '2024-11-11', TIMESTAMP '2024-12-30', INTERVAL 7 DAY) AS mondays(snapshot_at)
    JOIN prior_dim_repo ON valid_from <= snapshot_at AND snapshot_at < valid_to
    GROUP BY ALL
"""

NAME_OBSERVATIONS = """
    SELECT DISTINCT repo_id, created_at, repo_name FROM staged_events
    WHERE repo_id IS NOT NULL AND created_at IS NOT NULL AND repo_name IS NOT NULL
"""

RENAMES = f"""
    SELECT *,
           CASE (regexp_extract(old_name, '^([^/]*)/', 1) <> regexp_extract(new_name, '^([^/]*)/', 1),
                 regexp_replace(old_name, '^[^/]*/', '') <> regexp_replace(new_name, '^[^/]*/', ''))
               WHEN (true, false) THEN 'transfer' WHEN (false, true) THEN 'rename' ELSE 'both' END AS change_kind
    FROM (
        SELECT repo_id, created_at AS changed_at, repo_name AS new_name,
               lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at, repo_name) AS old_name
        FROM ({NAME_OBSERVATIONS})
    )
    WHERE old_name <> new_name
"""

MERGED_ACTORS = """
    WITH old AS (
        SELECT DISTINCT ON (actor_id) actor_id, actor_key AS old_key, actor_login AS old_login
        FROM prior_dim_actor ORDER BY actor_key DESC
    ), seen AS (
        SELECT actor_id,
               first(actor_login ORDER BY created_at DESC, actor_login DESC) FILTER (actor_login IS NOT NULL) AS login
        FROM staged_events WHERE actor_id IS NOT NULL GROUP BY ALL
    )
    SELECT coalesce(old_key, coalesce(max(old_key) OVER (), 0) + rank() OVER (PARTITION BY old_key ORDER BY actor_id))
               AS actor_key,
           actor_id, coalesce(login, old_login) AS actor_login, ends_with(actor_login, '[bot]') AS is_bot,
           CASE WHEN old_key IS NULL THEN 'inserted'
                WHEN actor_login IS DISTINCT FROM old_login THEN 'updated' ELSE 'unchanged' END AS merge_action
    FROM old FULL JOIN seen USING (actor_id)
"""

MERGED_REPOS = f"""
    WITH heads AS (
        SELECT DISTINCT ON (repo_id) repo_id, repo_key AS head_key, repo_name AS head_name, valid_from AS head_from
        FROM prior_dim_repo WHERE is_current ORDER BY repo_key DESC
    ), starts AS (
        SELECT * FROM ({NAME_OBSERVATIONS}) LEFT JOIN heads USING (repo_id)
        WHERE head_from IS NULL OR created_at > head_from
        QUALIFY repo_name IS DISTINCT FROM
                lag(repo_name, 1, head_name) OVER (PARTITION BY repo_id ORDER BY created_at, repo_name)
    )
    SELECT repo_key, repo_id, repo_name, valid_from, coalesce(ended, valid_to) AS valid_to,
           is_current AND ended IS NULL AS is_current,
           CASE WHEN ended IS NULL THEN 'unchanged' ELSE 'closed' END AS merge_action
    FROM (SELECT DISTINCT * FROM prior_dim_repo)
    LEFT JOIN (SELECT head_key, min(created_at) AS ended FROM starts GROUP BY ALL) ON head_key = repo_key
    UNION ALL
    SELECT (SELECT coalesce(max(repo_key), 0) FROM prior_dim_repo)
               + rank() OVER (ORDER BY repo_id, created_at, repo_name),
           repo_id, repo_name, created_at, lead(created_at, 1, TIMESTAMP '9999-12-31') OVER timeline,
           lead(false, 1, true) OVER timeline, 'inserted'
    FROM starts WINDOW timeline AS (PARTITION BY repo_id ORDER BY created_at, repo_name)
"""

STORED_ACTOR_KEY = "(SELECT max(actor_key) FROM prior_dim_actor AS actor WHERE actor.actor_id = events.actor_id)"

STORED_REPO_KEY = """(
    SELECT max(repo_key) FROM prior_dim_repo AS version
    WHERE version.repo_id = events.repo_id AND valid_from <= created_at AND created_at < valid_to
)"""

APPENDED_FACTS = f"""
    WITH events AS (
        SELECT DISTINCT ON (event_id) * FROM staged_events
        ANTI JOIN prior_fact_events USING (event_id)
        ANTI JOIN quarantine_log ON partition_hour = date_trunc('hour', created_at)
        ORDER BY created_at, event_type, actor_login, actor_id, repo_name, repo_id,
                 push_commit_count, pr_action, pr_number
    ), new_actors AS (
        SELECT actor_id,
               (SELECT coalesce(max(actor_key), 0) FROM prior_dim_actor) + rank() OVER (ORDER BY actor_id) AS key
        FROM events ANTI JOIN prior_dim_actor USING (actor_id) GROUP BY actor_id
    ), new_repos AS (
        SELECT repo_id, (SELECT coalesce(max(repo_key), 0) FROM prior_dim_repo) + rank() OVER (ORDER BY repo_id) AS key
        FROM events ANTI JOIN prior_dim_repo USING (repo_id) GROUP BY repo_id
    )
    SELECT event_id, event_type, created_at AS event_timestamp,
           coalesce({STORED_ACTOR_KEY}, new_actors.key) AS actor_key,
           coalesce({STORED_REPO_KEY}, new_repos.key) AS repo_key,
           {DATE_KEY} AS date_key, push_commit_count, pr_action, pr_number
    FROM events LEFT JOIN new_actors USING (actor_id) LEFT JOIN new_repos USING (repo_id)
"""

REPAIRED_VERSIONS = """
    SELECT repo_key, repo_id, repo_name, valid_from, ends AS valid_to, is_last AS is_current,
           ends <> valid_to OR is_last <> is_current AS repaired
    FROM (
        SELECT *, coalesce(min(valid_from) OVER later, TIMESTAMP '9999-12-31') AS ends,
               count(*) OVER later = 0 AS is_last
        FROM (SELECT DISTINCT * FROM prior_dim_repo)
        WINDOW later AS (
            PARTITION BY repo_id ORDER BY valid_from NULLS FIRST, repo_key
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        )
    )
"""

COLLAPSED_FACTS = """
    SELECT facts.* REPLACE (coalesce(survivor, actor_key) AS actor_key), count(*) OVER (PARTITION BY event_id) AS copies
    FROM prior_fact_events AS facts
    LEFT JOIN (SELECT DISTINCT repo_key, valid_from FROM prior_dim_repo) USING (repo_key)
    LEFT JOIN (
        SELECT DISTINCT actor_key, max(actor_key) OVER (PARTITION BY actor_id) AS survivor FROM prior_dim_actor
    ) USING (actor_key)
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY valid_from DESC, repo_key DESC, facts.actor_key DESC,
                 event_type, event_timestamp, date_key, push_commit_count, pr_action, pr_number
    ) = 1
"""

PRIORITY_HISTORY = """
    WITH starts AS (
        SELECT o_custkey, o_orderpriority, o_orderdate AS valid_from
        FROM (SELECT DISTINCT o_custkey, o_orderdate, o_orderpriority FROM orders)
        WHERE COLUMNS(*) IS NOT NULL
        QUALIFY o_orderpriority IS DISTINCT FROM
                lag(o_orderpriority) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderpriority)
    )
    SELECT *, lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER timeline AS valid_to,
           lead(false, 1, true) OVER timeline AS is_current
    FROM starts WINDOW timeline AS (PARTITION BY o_custkey ORDER BY valid_from, o_orderpriority)
"""

PRIORITY_AT_SHIPMENT = f"""
    SELECT l_orderkey, l_linenumber, l_shipdate, orders.o_custkey,
           version.o_orderpriority AS priority_at_shipment, valid_from
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN (
        SELECT *, CASE WHEN is_current THEN 'infinity' ELSE valid_to END AS ends FROM ({PRIORITY_HISTORY})
    ) AS version ON version.o_custkey = orders.o_custkey AND valid_from <= l_shipdate AND l_shipdate < ends
"""

HOURS_TO_FIRST_SHIPMENT = """
    SELECT o_orderkey, o_orderdate AS ordered_at, min(l_shipdate) AS first_shipped_at,
           date_diff('hour', ordered_at, first_shipped_at) AS latency_hours
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY o_orderkey, o_orderdate HAVING first_shipped_at >= ordered_at
"""
