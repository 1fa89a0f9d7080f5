"""DuckDB SQL for the campaign history queries."""

from dripmeter.queries.shared_sql import LISTED, SNAPSHOTS

CAMPAIGN_SNAPSHOT_APPEND = f"WITH {SNAPSHOTS} SELECT * FROM snapshots"

CAMPAIGN_CHANGE_HISTORY = f"""
WITH {SNAPSHOTS},
changes AS (
    SELECT *, (campaign_name, number_of_steps, start_date, end_date) AS content FROM snapshots
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY campaign_id ORDER BY snapshot_date))
SELECT campaign_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY campaign_id ORDER BY snapshot_date) AS valid_to,
       campaign_name, number_of_steps, start_date, end_date
FROM changes"""

CAMPAIGN_LIST_DIFF = f"""
WITH {LISTED},
dates AS (
    SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous
    FROM (SELECT DISTINCT file_date FROM campaign_lists) QUALIFY previous IS NOT NULL),
compared AS (
    SELECT file_date, campaign_id, unnest(CASE
               WHEN a.snapshot_date IS NULL THEN ['listed']
               WHEN b.snapshot_date IS NULL THEN ['delisted']
               ELSE [CASE WHEN a.campaign_name IS DISTINCT FROM b.campaign_name THEN 'renamed' END,
                     CASE WHEN a.start_date IS DISTINCT FROM b.start_date
                            OR a.end_date IS DISTINCT FROM b.end_date THEN 'rescheduled' END,
                     CASE WHEN b.number_of_steps > a.number_of_steps THEN 'steps_added'
                          WHEN b.number_of_steps < a.number_of_steps THEN 'steps_removed' END]
               END) AS change_type,
           a.number_of_steps AS old_steps, b.number_of_steps AS new_steps
    FROM (FROM dates JOIN listed ON snapshot_date = previous) a
    FULL JOIN (FROM dates JOIN listed ON snapshot_date = file_date) b
         USING (file_date, campaign_id))
SELECT * FROM compared WHERE change_type IS NOT NULL"""

CAMPAIGN_STEP_CATALOG = """
WITH steps AS (
    SELECT id AS campaign_id, generate_subscripts(steps, 1)::INT AS step_number,
           unnest(steps).templateId AS template_id, file_date
    FROM campaign_lists WHERE id IS NOT NULL),
spans AS (
    SELECT campaign_id, step_number, template_id, min(file_date) AS first_listed,
           max(file_date) AS last_listed, count(DISTINCT file_date) AS days_listed
    FROM steps GROUP BY ALL)
SELECT *,
       first_listed > (SELECT min(file_date) FROM campaign_lists WHERE id = campaign_id)
           AS added_later,
       nullif((SELECT count(DISTINCT campaign_id) FROM steps o WHERE o.template_id = s.template_id),
              0) AS template_campaigns
FROM spans s"""
