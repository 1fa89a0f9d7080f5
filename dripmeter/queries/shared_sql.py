"""Common table expressions (CTEs) shared by the DuckDB SQL queries.

The queries favor obvious correctness over performance and require a view for each input table.
"""

# timed: all raw rows with parsed timestamp t (null if unparseable). usable: valid rows only.
VALID_EVENTS = r"""
timed AS (
    SELECT *, CASE WHEN regexp_matches(eventTimestamp, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                    AND eventTimestamp NOT LIKE '0000%'
                   THEN try_strptime(left(eventTimestamp, 19), '%Y-%m-%dT%H:%M:%S') END AS t
    FROM engagement_events),
usable AS (
    SELECT *, t::DATE AS d FROM timed
    WHERE userId IS NOT NULL AND campaign IS NOT NULL AND action IS NOT NULL AND t IS NOT NULL)"""

_BY_ACTION = """
opens AS (SELECT * FROM ev WHERE action = 'MESSAGE_OPENED'),
failures AS (SELECT * FROM ev WHERE action = 'DELIVERY_FAILED'),
reached AS (SELECT * FROM ev WHERE action IN ('MESSAGE_DELIVERED', 'MESSAGE_OPENED')),
deliveries AS (SELECT DISTINCT userId, campaign, t, d FROM ev WHERE action = 'MESSAGE_DELIVERED')"""

# ev: deduplicated events.
UNIQUE_EVENTS = f"""{VALID_EVENTS},
ev AS (SELECT DISTINCT * EXCLUDE (file_date) FROM usable),{_BY_ACTION}"""

# ev: deduplicated events that arrived at least once within the lateness threshold.
TIMELY_EVENTS = f"""{VALID_EVENTS},
ev AS (SELECT DISTINCT * EXCLUDE (file_date) FROM usable WHERE file_date - d BETWEEN 0 AND 7),
{_BY_ACTION}"""

# messages: one row per delivery, with its sequence number and first open timestamp.
MESSAGES = f"""{UNIQUE_EVENTS},
numbered AS (
    SELECT *, row_number() OVER w AS k, lead(t) OVER w AS next_t FROM deliveries
    WINDOW w AS (PARTITION BY userId, campaign ORDER BY t)),
messages AS (
    SELECT m.userId, m.campaign, m.t, m.k, min(o.t) AS opened_at
    FROM numbered m LEFT JOIN opens o ON o.userId = m.userId AND o.campaign = m.campaign
         AND o.t >= m.t AND o.t < coalesce(m.next_t, 'infinity')
    GROUP BY ALL)"""

ACTIVITY = f"""{VALID_EVENTS},
activity AS (
    SELECT file_date, userId, campaign,
           count(*) FILTER (action = 'MESSAGE_OPENED') AS open_count, max(d) AS last_event_date
    FROM (SELECT DISTINCT * FROM usable WHERE action <> 'DELIVERY_FAILED')
    GROUP BY ALL)"""

# Requires the activity CTE.
WITH_CARRIED_STATE = """
state AS (
    SELECT userId, campaign, sum(open_count)::BIGINT AS open_count,
           greatest(max(last_event_date), DATE '1900-01-01') AS last_event_date
    FROM (FROM carried_user_state UNION ALL BY NAME FROM activity)
    WHERE userId IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL)"""

STATE = f"{ACTIVITY},{WITH_CARRIED_STATE}"

_SCHEDULE = ", ".join(
    rf"""CASE WHEN regexp_full_match(details.schedule[{index}], '\d{{4}}-\d\d-\d\d')
               AND details.schedule[{index}] NOT LIKE '0000%'
              THEN try_cast(details.schedule[{index}] AS DATE) END AS {alias}"""
    for index, alias in ((1, "start_date"), (2, "end_date"))
)

_DEDUPLICATE_LISTINGS = """
    WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, snapshot_date ORDER BY
        number_of_steps DESC NULLS LAST, campaign_name DESC NULLS LAST,
        start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1"""


def build_listing_ctes(table: str) -> str:
    """Build CTEs ``flat`` (all listings in ``table``) and ``listed`` (one per campaign and date)."""
    return f"""
flat AS (
    SELECT id AS campaign_id, details.name AS campaign_name, len(steps)::INT AS number_of_steps,
           {_SCHEDULE}, file_date AS snapshot_date, steps
    FROM {table}),
listed AS (SELECT * EXCLUDE (steps) FROM flat {_DEDUPLICATE_LISTINGS})"""


LISTED = build_listing_ctes("campaign_lists")

SNAPSHOTS = f"""{LISTED},
snapshots AS (FROM (FROM carried_snapshots UNION ALL BY NAME FROM listed) {_DEDUPLICATE_LISTINGS})"""

COMPLETION = "CASE WHEN number_of_steps > 0 THEN open_count / number_of_steps END"


def build_ranking_sql(partition_clause: str = "") -> str:
    """Build the SQL expressions for the report's rounded average and rank from column ``mean``."""
    return f"""
       round(mean::DECIMAL(30, 9), 2)::DOUBLE AS average_percent_completion,
       dense_rank() OVER ({partition_clause} ORDER BY mean::DECIMAL(30, 9) DESC NULLS LAST)::INT AS rank"""


# Requires the opens and listed CTEs.
FIRST_COMPLETIONS = """
counted AS (
    SELECT DISTINCT userId, campaign, t, d,
           count(*) OVER (PARTITION BY userId, campaign ORDER BY t) AS open_count
    FROM opens),
finishes AS (
    SELECT userId, campaign, t AS completed_at, open_count, number_of_steps
    FROM counted ASOF JOIN (FROM listed WHERE number_of_steps > 0)
         ON campaign = campaign_id AND d >= snapshot_date
    WHERE open_count >= number_of_steps
    QUALIFY row_number() OVER (PARTITION BY userId, campaign ORDER BY t) = 1)"""

# files: files from both feeds; objects is null unless the body is a valid JSON array of objects.
FILES = r"""
arrays AS (
    SELECT *, regexp_extract(file_name, '\d{8}') AS digits,
           try_strptime(nullif(digits, ''), '%Y%m%d')::DATE AS name_date,
           regexp_extract(body, '^[ \t\r\n]*([^\n]*)', 1) AS first_line,
           CASE WHEN json_valid(body) AND first_line LIKE '[%'
                THEN json_extract(body, '$[*]') END AS items
    FROM (SELECT 'campaign' AS feed, * FROM campaign_files
          UNION ALL SELECT 'engagement', * FROM engagement_files)),
files AS (
    SELECT *, first_line LIKE '{%' AND json_valid(first_line) AS is_lines,
           CASE WHEN len(list_filter(items, lambda x: json_type(x) = 'OBJECT')) = len(items)
                THEN items END AS objects
    FROM arrays),
file_objects AS (SELECT feed, file_name, landed_at, name_date, unnest(objects) AS o FROM files),
file_events AS (
    SELECT feed, file_name, name_date, o->>'userId' AS userId, o->>'campaign' AS campaign,
           o->>'eventTimestamp' AS eventTimestamp, o->>'action' AS action,
           CASE WHEN regexp_matches(eventTimestamp, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                 AND eventTimestamp NOT LIKE '0000%'
                THEN try_strptime(left(eventTimestamp, 19), '%Y-%m-%dT%H:%M:%S') END AS t
    FROM file_objects),
dated_events AS (
    FROM file_events
    WHERE feed = 'engagement' AND file_name LIKE '%engagement%.json' AND name_date IS NOT NULL)"""
