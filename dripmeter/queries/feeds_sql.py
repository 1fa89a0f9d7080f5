"""DuckDB SQL for the feed ingestion and data quality queries."""

from dripmeter.queries.shared_sql import FILES, LISTED, UNIQUE_EVENTS, VALID_EVENTS

LANDING_FILE_INVENTORY = f"""
WITH {FILES}
SELECT feed, file_name, name_date,
       name_date IS NOT NULL AND file_name LIKE '%campaign%' || digits || '%.json'
           AS matches_campaign,
       name_date IS NOT NULL AND file_name LIKE '%engagement%' || digits || '%.json'
           AS matches_engagement,
       CASE WHEN first_line = '' THEN 'blank' WHEN objects IS NOT NULL THEN 'array'
            WHEN is_lines THEN 'lines' ELSE 'broken' END AS layout,
       len(objects) AS records, strlen(body) AS size_bytes,
       nullif(first_value(file_name) OVER (PARTITION BY feed, body ORDER BY landed_at, file_name),
              file_name) AS copy_of
FROM files"""

ENGAGEMENT_FILE_INGEST = rf"""
WITH {FILES}
SELECT file_name, name_date AS file_date, userId, campaign, eventTimestamp, action,
       t + to_microseconds(
           rpad(regexp_extract(eventTimestamp, '^.{{19}}\.(\d+)', 1), 6, '0')::INT) AS event_time
FROM dated_events"""

JSON_LINES_RECOVERY = rf"""
WITH {FILES},
lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_number
    FROM (SELECT file_name, string_split(body, chr(10)) AS parts
          FROM files WHERE feed = 'engagement' AND is_lines)),
parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line END AS o
    FROM lines WHERE NOT regexp_full_match(line, '[ \t\r]*'))
SELECT file_name, line_number, o IS NULL AS is_corrupt, o->>'userId' AS userId,
       o->>'campaign' AS campaign, o->>'eventTimestamp' AS eventTimestamp, o->>'action' AS action
FROM parsed"""

FEED_SCHEMA_DRIFT = f"""
WITH {FILES},
declared(feed, field_name, declared_type) AS (VALUES
    ('campaign', 'id', 'string'), ('campaign', 'details', 'object'), ('campaign', 'steps', 'array'),
    ('engagement', 'userId', 'string'), ('engagement', 'campaign', 'string'),
    ('engagement', 'eventTimestamp', 'string'), ('engagement', 'action', 'string')),
given AS (
    SELECT feed, file_name, landed_at, object_id, unnest(json_keys(o)) AS field_name,
           generate_subscripts(json_keys(o), 1) AS place, unnest(json_type(o, '$.*')) AS kind
    FROM (SELECT *, row_number() OVER () AS object_id FROM file_objects)),
fields AS (
    SELECT feed, file_name, landed_at, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM given QUALIFY place = max(place) OVER (PARTITION BY object_id, field_name)
    UNION ALL
    SELECT feed, file_name, landed_at, field_name, 'missing'
    FROM file_objects JOIN declared USING (feed) WHERE NOT list_contains(json_keys(o), field_name))
SELECT feed, landed_at::DATE AS landed_date, field_name, json_type,
       count(*) AS records, count(DISTINCT file_name) AS files,
       json_type IS NOT DISTINCT FROM declared_type AS as_declared
FROM fields LEFT JOIN declared USING (feed, field_name)
GROUP BY ALL"""

EVENT_QUALITY_SPLIT = f"""
WITH {VALID_EVENTS},
judged AS (
    SELECT file_date, CASE
        WHEN userId IS NULL THEN 'null_user'
        WHEN campaign IS NULL THEN 'null_campaign'
        WHEN action IS NULL THEN 'null_action'
        WHEN t IS NULL THEN 'bad_timestamp'
        WHEN action = 'DELIVERY_FAILED' THEN 'failed_delivery'
        WHEN row_number() OVER (
                 PARTITION BY userId, campaign, action, eventTimestamp, file_date) > 1
            THEN 'duplicate'
        WHEN action IN ('MESSAGE_DELIVERED', 'MESSAGE_OPENED') THEN 'accepted'
        ELSE 'accepted_unknown_action' END AS verdict
    FROM timed)
SELECT file_date, verdict, count(*) AS row_count FROM judged GROUP BY ALL"""

CAMPAIGN_QUALITY_SPLIT = f"""
WITH {LISTED},
problems AS (
    SELECT snapshot_date AS file_date, campaign_id, unnest([
        CASE WHEN campaign_id IS NULL THEN 'null_id' END,
        CASE WHEN 1 < (SELECT count(*) FROM flat o WHERE o.campaign_id = f.campaign_id
                       AND o.snapshot_date = f.snapshot_date) THEN 'repeated_id' END,
        CASE WHEN coalesce(campaign_name, '') = '' THEN 'no_name' END,
        CASE WHEN coalesce(number_of_steps, 0) = 0 THEN 'no_steps' END,
        CASE WHEN len(list_filter(steps, lambda s: s.templateId IS NULL)) > 0
             THEN 'null_template' END,
        CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_schedule' END,
        CASE WHEN end_date < start_date THEN 'reversed_schedule' END,
        CASE WHEN number_of_steps < (SELECT max(number_of_steps) FROM flat o
                                     WHERE o.campaign_id = f.campaign_id
                                       AND o.snapshot_date < f.snapshot_date)
             THEN 'steps_lost' END]) AS problem
    FROM flat f)
SELECT *, count(*) AS listings FROM problems WHERE problem IS NOT NULL GROUP BY ALL"""

INPUT_DAY_CHECK = """
WITH calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT file_date FROM engagement_events UNION SELECT file_date FROM campaign_lists)),
counts AS (
    SELECT d AS file_date,
           (SELECT count(*) FROM engagement_events e WHERE e.file_date = d) AS event_rows,
           (SELECT count(DISTINCT id) FROM campaign_lists l WHERE l.file_date = d) AS campaigns
    FROM calendar)
SELECT *,
       CASE WHEN event_rows > 0 AND campaigns > 0 THEN 'complete'
            WHEN event_rows = 0 AND campaigns = 0 THEN 'nothing'
            WHEN event_rows = 0 THEN 'no_events' ELSE 'no_campaigns' END AS status,
       campaigns > 256 AS over_limit,
       event_rows / nullif(avg(event_rows) OVER (
           ORDER BY file_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS volume_ratio
FROM counts"""

STORED_TABLE_AUDIT = """
WITH states AS (
    SELECT userId IS NULL OR campaign IS NULL AS state_null_key,
           NOT state_null_key AND count(*) OVER (PARTITION BY userId, campaign) > 1
               AS state_repeated_key,
           last_event_date IS NULL OR last_event_date <= DATE '1900-01-01' AS state_undated,
           campaign IS NOT NULL AND NOT EXISTS (FROM carried_snapshots WHERE campaign_id = campaign)
               AS state_unknown_campaign
    FROM carried_user_state),
snapshots AS (
    SELECT campaign_id IS NULL AS snapshot_null_id,
           campaign_id IS NOT NULL AND count(*) OVER w > 1 AS snapshot_repeated_key,
           campaign_id IS NOT NULL
               AND count(DISTINCT (campaign_name, number_of_steps, start_date, end_date)) OVER w > 1
               AS snapshot_conflict,
           coalesce(number_of_steps, 0) < 1 AS snapshot_no_steps
    FROM carried_snapshots WINDOW w AS (PARTITION BY campaign_id, snapshot_date))
SELECT check_name, bad_rows, table_rows FROM (
    UNPIVOT (SELECT count(*) AS table_rows, count(nullif(COLUMNS(*), false)) FROM states)
    ON * EXCLUDE (table_rows) INTO NAME check_name VALUE bad_rows)
UNION ALL
SELECT check_name, bad_rows, table_rows FROM (
    UNPIVOT (SELECT count(*) AS table_rows, count(nullif(COLUMNS(*), false)) FROM snapshots)
    ON * EXCLUDE (table_rows) INTO NAME check_name VALUE bad_rows)"""

EVENT_ARRIVAL_PROFILE = f"""
WITH {VALID_EVENTS},
copies AS (
    SELECT (file_date - d)::INT AS lag_days, row_number() OVER w AS n, rank() OVER w AS day_rank
    FROM usable
    WINDOW w AS (PARTITION BY userId, campaign, action, eventTimestamp ORDER BY file_date)),
lags AS (
    SELECT lag_days, count(*) FILTER (n = 1) AS first_arrivals,
           count(*) FILTER (n > 1 AND day_rank = 1) AS same_day_copies,
           count(*) FILTER (day_rank > 1) AS later_copies
    FROM copies GROUP BY ALL)
SELECT *, sum(first_arrivals) OVER (ORDER BY lag_days) / sum(first_arrivals) OVER ()
          AS arrived_share
FROM lags"""

OFF_SCHEDULE_EVENTS = f"""
WITH {UNIQUE_EVENTS}, {LISTED},
schedules AS (
    FROM flat WHERE start_date IS NOT NULL AND end_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id ORDER BY snapshot_date DESC, start_date DESC, end_date DESC) = 1),
judged AS (
    SELECT ev.*, CASE
        WHEN campaign NOT IN (SELECT campaign_id FROM listed) THEN 'unknown_campaign'
        WHEN start_date IS NULL THEN 'no_schedule'
        WHEN d < start_date THEN 'before_start'
        WHEN d > end_date THEN 'after_end' END AS verdict
    FROM ev LEFT JOIN schedules ON campaign = campaign_id)
SELECT campaign, verdict, action, count(*) AS event_count, count(DISTINCT userId) AS users,
       min(d) AS first_date, max(d) AS last_date
FROM judged WHERE verdict IS NOT NULL GROUP BY ALL"""
