"""DuckDB SQL for the daily job queries."""

from dripmeter.queries.shared_sql import (
    ACTIVITY,
    COMPLETION,
    FILES,
    LISTED,
    SNAPSHOTS,
    STATE,
    build_listing_ctes,
    build_ranking_sql,
)

_COUNTABLE = """userId IS NOT NULL AND campaign IS NOT NULL AND t IS NOT NULL
                AND action <> 'DELIVERY_FAILED'"""

_RUN_LISTINGS = f"""
run_listings AS (
    SELECT run_date AS file_date, o->>'id' AS id,
           {{'name': o->>'$.details.name', 'schedule': o->>'$.details.schedule[*]'}} AS details,
           CASE WHEN json_type(o, '$.steps') = 'ARRAY'
                THEN json_extract(o, '$.steps[*]') END AS steps
    FROM runs JOIN file_objects
      ON file_name LIKE '%campaign%' || strftime(run_date, '%Y%m%d') || '%.json'),
{build_listing_ctes("run_listings")}"""

_RUN_ACTIVITY = f"""{FILES},
runs AS (SELECT DISTINCT landed_at::DATE AS run_date FROM files),
run_events AS (
    SELECT DISTINCT run_date, userId, campaign, action, eventTimestamp, t
    FROM runs JOIN file_events
      ON file_name LIKE '%engagement%' || strftime(run_date, '%Y%m%d') || '%.json'
    WHERE {_COUNTABLE}),
activity AS (
    SELECT run_date AS file_date, userId, campaign, max(t)::DATE AS last_event_date,
           count(*) FILTER (action = 'MESSAGE_OPENED') AS open_count
    FROM run_events GROUP BY ALL)"""

MEANS_BY_RUN = f"""
states AS (
    SELECT run_date, userId, campaign,
           sum(open_count) AS open_count, max(last_event_date) AS last_event_date
    FROM runs JOIN activity ON file_date <= run_date
    GROUP BY ALL),
means AS (
    SELECT run_date AS report_date, campaign_id, campaign_name,
           count(*) AS users, avg({COMPLETION}) AS mean
    FROM states JOIN listed ON campaign = campaign_id AND last_event_date = snapshot_date
    WHERE snapshot_date <= run_date
    GROUP BY ALL)"""

DAILY_CAMPAIGN_JOB = f"""
WITH {_RUN_ACTIVITY}, {_RUN_LISTINGS}, {MEANS_BY_RUN}
SELECT report_date, campaign_name, {build_ranking_sql("PARTITION BY report_date")} FROM means"""

CAMPAIGN_OVERVIEW_REPORT = f"""
WITH {FILES},
runs AS (SELECT DISTINCT landed_at::DATE AS run_date FROM campaign_files), {_RUN_LISTINGS}
SELECT snapshot_date AS report_date, * EXCLUDE (snapshot_date) FROM listed"""

DAILY_RUN_REPLAY = f"""
WITH {_RUN_ACTIVITY}
SELECT userId, campaign, sum(open_count)::BIGINT AS open_count,
       max(last_event_date) AS last_event_date
FROM activity GROUP BY ALL"""

DAILY_RUN_WITHOUT_RESENDS = f"""
WITH {_RUN_ACTIVITY}
SELECT userId, campaign,
       count(DISTINCT eventTimestamp) FILTER (action = 'MESSAGE_OPENED') AS open_count,
       max(t)::DATE AS last_event_date
FROM run_events GROUP BY ALL"""

CAMPAIGN_ENGAGEMENT_REPORT = f"""
WITH {STATE}, {SNAPSHOTS},
means AS (
    SELECT campaign_id, campaign_name, avg({COMPLETION}) AS mean
    FROM state JOIN snapshots ON campaign = campaign_id AND last_event_date = snapshot_date
    GROUP BY ALL)
SELECT campaign_name, {build_ranking_sql()} FROM means"""

DAILY_RUN_RESTART = f"""
WITH {STATE}, {SNAPSHOTS}
SELECT campaign, count(userId) AS users, coalesce(sum(open_count), 0)::BIGINT AS opens,
       count(snapshot_date) AS snapshot_rows, max(last_event_date) AS last_event_date
FROM (FROM state UNION ALL BY NAME SELECT campaign_id AS campaign, snapshot_date FROM snapshots)
GROUP BY campaign"""

LATE_FILE_RESTATEMENT = f"""
WITH {FILES},
counting AS (
    SELECT file_name, name_date AS as_of_date, landed_at::DATE <= name_date AS punctual FROM files
    WHERE feed = 'engagement' AND file_name LIKE '%engagement%.json'
      AND name_date IS NOT NULL AND objects IS NOT NULL),
ev AS (
    SELECT name_date, userId, campaign, action, eventTimestamp, bool_or(punctual) AS punctual
    FROM dated_events JOIN counting USING (file_name)
    WHERE {_COUNTABLE}
    GROUP BY ALL)
SELECT as_of_date, campaign,
       count(DISTINCT userId) FILTER (punctual) AS users_before,
       count(*) FILTER (punctual AND action = 'MESSAGE_OPENED') AS opens_before,
       count(DISTINCT userId) AS users,
       count(*) FILTER (action = 'MESSAGE_OPENED') AS opens
FROM (SELECT DISTINCT as_of_date FROM counting) JOIN ev ON name_date <= as_of_date
GROUP BY ALL"""

ENGAGEMENT_REPORT_BACKFILL = f"""
WITH {ACTIVITY}, {LISTED},
runs AS (SELECT file_date AS run_date FROM engagement_events
         UNION SELECT file_date FROM campaign_lists), {MEANS_BY_RUN}
SELECT * EXCLUDE (mean), {build_ranking_sql("PARTITION BY report_date")} FROM means"""
