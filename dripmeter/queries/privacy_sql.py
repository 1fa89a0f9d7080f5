"""DuckDB SQL for the export, erasure, redaction and retention queries."""

from dripmeter.queries.daily_runs_sql import MEANS_BY_RUN
from dripmeter.queries.shared_sql import ACTIVITY, FILES, LISTED, build_ranking_sql

USER_DATA_EXPORT = """
SELECT userId, source, record_date, campaign, eventTimestamp, action, open_count, is_held_out
FROM (SELECT 'erasure_requests' AS source, requested_on AS record_date, * FROM erasure_requests
      UNION ALL BY NAME
      SELECT 'engagement_events' AS source, file_date AS record_date, * FROM engagement_events
      UNION ALL BY NAME
      SELECT 'carried_user_state' AS source, last_event_date AS record_date, *
      FROM carried_user_state
      UNION ALL BY NAME
      SELECT 'holdout_assignments' AS source, assigned_on AS record_date, *
      FROM holdout_assignments)
WHERE userId IN (SELECT userId FROM erasure_requests)"""

USER_ERASURE = f"""
WITH activity AS (
    FROM (WITH {ACTIVITY} FROM activity) ANTI JOIN erasure_requests USING (userId)), {LISTED},
runs AS (SELECT file_date AS run_date FROM engagement_events
         UNION SELECT file_date FROM campaign_lists), {MEANS_BY_RUN}
SELECT * EXCLUDE (mean), {build_ranking_sql("PARTITION BY report_date")} FROM means"""

_IS_ERASED = " OR ".join(
    f"""(json_type(o, '$.{field_name}') = 'VARCHAR'
         AND (o->>'{field_name}') IN (SELECT userId FROM erasure_requests))"""
    for field_name in ("userId", "user_id")
)

LANDING_FILE_REDACTION = rf"""
WITH {FILES},
laid_out AS (
    SELECT *, CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
                   WHEN objects IS NOT NULL THEN 'array'
                   WHEN is_lines THEN 'lines' ELSE 'broken' END AS layout
    FROM files WHERE feed = 'engagement'),
lines AS (
    SELECT file_name, regexp_replace(unnest(string_split(body, chr(10))), '^[ \t\r]*', '') AS line
    FROM laid_out WHERE layout = 'lines'),
items AS (
    SELECT file_name, unnest(objects) AS o FROM laid_out
    UNION ALL
    SELECT file_name, CASE WHEN line LIKE '{{%' THEN try_cast(line AS JSON) END
    FROM lines WHERE line <> ''),
judged AS (SELECT *, coalesce({_IS_ERASED}, false) AS is_erased FROM items)
SELECT file_name, layout, count(o) FILTER (is_erased) AS removed_records,
       count(o) FILTER (NOT is_erased) AS kept_records,
       layout = 'broken' OR count(is_erased) > count(o) AS needs_review
FROM laid_out LEFT JOIN judged USING (file_name)
GROUP BY file_name, layout"""

EVENT_LOG_EXPIRY = f"""
WITH {ACTIVITY},
entries AS (
    SELECT *, coalesce((SELECT max(file_date) FROM engagement_events) - file_date > 30, true) AS old
    FROM (FROM carried_user_state UNION ALL BY NAME FROM activity)
    WHERE userId IS NOT NULL AND campaign IS NOT NULL)
SELECT userId, campaign, (sum(open_count) FILTER (old))::BIGINT AS baseline_open_count,
       max(greatest(last_event_date, DATE '1900-01-01')) FILTER (old) AS baseline_last_event_date,
       sum(open_count)::BIGINT AS open_count,
       max(greatest(last_event_date, DATE '1900-01-01')) AS last_event_date
FROM entries GROUP BY userId, campaign"""
