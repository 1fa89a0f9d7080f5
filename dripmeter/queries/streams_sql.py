"""DuckDB SQL queries for the final output tables of the streaming jobs."""

from dripmeter.queries.shared_sql import (
    COMPLETION,
    FILES,
    FIRST_COMPLETIONS,
    LISTED,
    TIMELY_EVENTS,
    WITH_CARRIED_STATE,
    build_ranking_sql,
)

_TIMELY_ACTIVITY = f"""{TIMELY_EVENTS},
activity AS (
    SELECT userId, campaign, count(*) FILTER (action = 'MESSAGE_OPENED') AS open_count,
           max(d) AS last_event_date
    FROM ev WHERE action <> 'DELIVERY_FAILED' GROUP BY ALL)"""

STREAM_LANDING_FOLDER = f"""
WITH {FILES}
SELECT name_date AS file_date, count(DISTINCT file_name) AS files, count(*) AS records,
       count(*) FILTER (action = 'MESSAGE_OPENED') AS opens
FROM dated_events GROUP BY ALL"""

STREAM_EVENT_INTAKE = f"""
WITH {TIMELY_EVENTS}
SELECT userId, campaign, action, eventTimestamp, t AS event_time
FROM ev WHERE action <> 'DELIVERY_FAILED'"""

STREAM_USER_STATE = f"WITH {_TIMELY_ACTIVITY}, {WITH_CARRIED_STATE} SELECT * FROM state"

STREAM_ENGAGEMENT_REPORT = f"""
WITH {_TIMELY_ACTIVITY}, {LISTED},
means AS (
    SELECT campaign_id, campaign_name, count(*) AS users, avg({COMPLETION}) AS mean
    FROM activity JOIN listed ON campaign = campaign_id AND last_event_date = snapshot_date
    GROUP BY ALL)
SELECT campaign_id, campaign_name, users, {build_ranking_sql()} FROM means"""

STREAM_CAMPAIGN_CATALOG = f"""
WITH {LISTED}
SELECT * EXCLUDE (snapshot_date),
       min(snapshot_date) OVER w AS first_listed, max(snapshot_date) OVER w AS last_listed
FROM listed WINDOW w AS (PARTITION BY campaign_id) QUALIFY snapshot_date = last_listed"""

STREAM_HOURLY_COUNTS = f"""
WITH {TIMELY_EVENTS}
SELECT campaign, date_trunc('hour', t) AS hour_start,
       count(*) FILTER (action = 'MESSAGE_DELIVERED') AS delivered,
       count(*) FILTER (action = 'MESSAGE_OPENED') AS opened,
       count(*) FILTER (action = 'DELIVERY_FAILED') AS failed
FROM (FROM reached UNION ALL FROM failures) GROUP BY ALL"""

STREAM_UNOPENED_DELIVERIES = f"""
WITH {TIMELY_EVENTS}
SELECT userId, campaign, t AS delivered_at, t + INTERVAL 1 DAY AS due_at
FROM deliveries m
WHERE d < (SELECT max(file_date) FROM engagement_events)
  AND NOT EXISTS (FROM opens o WHERE o.userId = m.userId AND o.campaign = m.campaign
                                 AND o.t BETWEEN m.t AND m.t + INTERVAL 1 DAY)"""

STREAM_COMPLETION_ALERTS = (
    f"WITH {TIMELY_EVENTS}, {LISTED}, {FIRST_COMPLETIONS} SELECT * FROM finishes"
)

STREAM_OPEN_SESSIONS = f"""
WITH {TIMELY_EVENTS},
gaps AS (
    SELECT *, date_diff('second', lag(t) OVER (PARTITION BY userId ORDER BY t), t) AS gap
    FROM opens),
sessions AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY userId ORDER BY t) AS n FROM gaps)
SELECT userId, min(t) AS session_start, max(t) AS session_end, count(*) AS opens,
       count(DISTINCT campaign) AS campaigns
FROM sessions GROUP BY userId, n"""
