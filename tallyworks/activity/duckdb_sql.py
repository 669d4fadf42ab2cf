"""DuckDB reference queries for the event archive reports, run against the same input table."""

from tallyworks.functions.duckdb_sql import json_lines, number_field, text_field

EVENTS_CTE = f"""
WITH RECURSIVE event AS (
    SELECT line_id, doc, {text_field("doc", "id")} AS event_id, {text_field("doc", "type")} AS event_type,
        {text_field("doc", "actor.login")} AS login, {text_field("doc", "repo.name")} AS repo_name,
        {text_field("doc", "created_at")} AS created_at
    FROM {json_lines("activity_lines")}
)
"""

OVERVIEW = f"""{EVENTS_CTE}
SELECT count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT login FROM event)) AS distinct_logins,
    (SELECT count(*) FROM (SELECT DISTINCT event_type FROM event)) AS distinct_types,
    count(*) FILTER (event_type = 'CreateEvent') AS create_events
FROM event
"""

ACTORS = f"""{EVENTS_CTE}
SELECT DISTINCT {number_field("doc", "actor.id", "BIGINT")} AS actor_id, login,
    {text_field("doc", "actor.gravatar_id")} AS gravatar_id, {text_field("doc", "actor.url")} AS url,
    {text_field("doc", "actor.avatar_url")} AS avatar_url
FROM event WHERE json_type(doc, '$.actor') = 'OBJECT'
"""

LOGIN_COUNTS = (
    f"{EVENTS_CTE} SELECT login, count(*) AS entry_count FROM event GROUP BY login"
)

EXAMPLE_PER_TYPE = f"""{EVENTS_CTE}
SELECT event_type, event_id, login, repo_name, created_at FROM event
QUALIFY row_number() OVER (PARTITION BY event_type ORDER BY line_id) = 1
"""

COMMIT_ROWS = f"""{EVENTS_CTE}
SELECT line_id, commit_no::INTEGER AS commit_no, repo_name, {text_field("one", "sha")} AS sha,
    {text_field("one", "author.name")} AS author_name, {text_field("one", "message")} AS message
FROM (
    SELECT line_id, repo_name, unnest(commits) AS one, generate_subscripts(commits, 1) AS commit_no
    FROM (SELECT *, json_extract(doc, '$.payload.commits[*]') AS commits FROM event)
    WHERE event_type = 'PushEvent'
)
QUALIFY bool_and(json_type(one) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY line_id)
"""

DAILY_TABLE = rf"""{EVENTS_CTE}
SELECT event_id, moment::DATE AS event_date, moment AS created_at, event_type, login, repo_name
FROM (SELECT *, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM event) e
WHERE event_id IS NOT NULL AND moment IS NOT NULL
    AND regexp_full_match(e.created_at, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1
"""

REPO_SUMMARY = f"""{EVENTS_CTE}
SELECT repo_name, count(*) AS entries, count(*) FILTER (event_type = 'PushEvent') AS pushes,
    count(DISTINCT login) AS logins,
    first(login ORDER BY own DESC, login) FILTER (login IS NOT NULL) AS top_login
FROM (SELECT *, count(*) OVER (PARTITION BY repo_name, login) AS own FROM event)
WHERE repo_name IS NOT NULL GROUP BY repo_name
"""

CONTRIBUTION_RANK = f"""{EVENTS_CTE},
link AS (SELECT DISTINCT login, repo_name FROM event WHERE login IS NOT NULL AND repo_name IS NOT NULL),
arc AS MATERIALIZED (
    SELECT 'login' AS kind, login AS name, 'repo' AS to_kind, repo_name AS to_name FROM link
    UNION ALL SELECT 'repo', repo_name, 'login', login FROM link
),
node AS MATERIALIZED (SELECT kind, name, count(*) AS links, count(*) OVER () AS n FROM arc GROUP BY kind, name),
walk AS (
    SELECT 0 AS step, kind, name, 1::DOUBLE / n AS score FROM node
    UNION ALL
    SELECT step + 1, to_kind, to_name, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score / links)
    FROM walk JOIN node USING (kind, name) JOIN arc USING (kind, name)
    WHERE step < 10 GROUP BY step, to_kind, to_name, n
)
SELECT kind, name, score FROM walk WHERE step = 10
"""
