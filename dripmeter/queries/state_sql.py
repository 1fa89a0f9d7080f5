"""DuckDB SQL queries for user state and its intermediate transformations."""

from dripmeter.queries.shared_sql import (
    ACTIVITY,
    SNAPSHOTS,
    STATE,
    UNIQUE_EVENTS,
    VALID_EVENTS,
)

CLEAN_DAILY_EVENTS = """
SELECT DISTINCT file_date, userId, campaign, action, eventTimestamp
FROM engagement_events WHERE action <> 'DELIVERY_FAILED'"""

DEDUPE_ACROSS_DAYS = """
SELECT userId, campaign, action, eventTimestamp, min(file_date) AS first_file_date
FROM engagement_events GROUP BY ALL"""

DAILY_USER_ACTIVITY = f"WITH {ACTIVITY} SELECT * FROM activity"

USER_STATE_MERGE = f"WITH {STATE} SELECT * FROM state"

USER_STATE_BACKFILL = f"""
WITH {UNIQUE_EVENTS}
SELECT userId, campaign, count(*) FILTER (action = 'MESSAGE_OPENED') AS open_count,
       max(d) AS last_event_date
FROM ev WHERE action <> 'DELIVERY_FAILED' GROUP BY ALL"""

USER_STATE_VERSIONS = f"""
WITH {ACTIVITY},
totals AS (
    SELECT userId, campaign, file_date AS valid_from,
           (sum(open_count) OVER w)::BIGINT AS open_count,
           max(last_event_date) OVER w AS last_event_date
    FROM activity WINDOW w AS (PARTITION BY userId, campaign ORDER BY file_date)),
changes AS (
    SELECT userId, campaign, open_count, last_event_date, min(valid_from) AS valid_from
    FROM totals GROUP BY ALL)
SELECT userId, campaign, valid_from,
       lead(valid_from) OVER (PARTITION BY userId, campaign ORDER BY valid_from) AS valid_to,
       open_count, last_event_date
FROM changes"""

DOUBLE_COUNT_AUDIT = f"""
WITH {VALID_EVENTS},
arrivals AS (
    SELECT *, row_number() OVER (
        PARTITION BY userId, campaign, eventTimestamp ORDER BY file_date) AS n
    FROM (SELECT DISTINCT * FROM usable WHERE action = 'MESSAGE_OPENED'))
SELECT userId, campaign, count(*) AS daily_open_count,
       count(DISTINCT eventTimestamp) AS true_open_count,
       min(file_date) FILTER (n > 1) AS first_wrong_date
FROM arrivals GROUP BY ALL HAVING daily_open_count <> true_open_count"""

RETIRED_STATE_ARCHIVE = f"""
WITH {STATE}, {SNAPSHOTS},
totals AS (
    SELECT campaign, count(*) AS users, sum(open_count)::BIGINT AS opens,
           (SELECT max(snapshot_date) FROM snapshots WHERE campaign_id = campaign) AS last_listed
    FROM state GROUP BY campaign)
SELECT campaign,
       CASE WHEN (SELECT max(file_date) FROM campaign_lists) - last_listed > 30
            THEN 'archive' ELSE 'active' END AS store,
       last_listed, users, opens
FROM totals"""
