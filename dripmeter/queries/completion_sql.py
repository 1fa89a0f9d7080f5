"""DuckDB SQL for the campaign completion and user progress queries."""

from dripmeter.queries.shared_sql import (
    ACTIVITY,
    COMPLETION,
    FIRST_COMPLETIONS,
    LISTED,
    MESSAGES,
    SNAPSHOTS,
    STATE,
    UNIQUE_EVENTS,
    build_ranking_sql,
)

_MATCHED = f"""{STATE}, {SNAPSHOTS},
matched AS (
    SELECT userId, campaign_id, campaign_name, open_count, number_of_steps,
           {COMPLETION} AS percent_completion
    FROM state JOIN snapshots ON campaign = campaign_id AND last_event_date = snapshot_date)"""

_MATCHED_AS_OF = f"""{STATE}, {SNAPSHOTS},
matched AS (
    SELECT state.*, campaign_id IS NOT NULL AS has_snapshot, campaign_name, number_of_steps,
           {COMPLETION} AS percent_completion
    FROM state ASOF LEFT JOIN snapshots
         ON campaign = campaign_id AND last_event_date >= snapshot_date)"""

_RUNNING = """
running AS (
    SELECT DISTINCT campaign_id, snapshot_date FROM flat
    WHERE snapshot_date = (SELECT max(file_date) FROM campaign_lists)
      AND snapshot_date BETWEEN start_date AND end_date)"""

USER_CAMPAIGN_COMPLETION = f"WITH {_MATCHED} SELECT * FROM matched"

USER_COMPLETION_AS_OF = f"WITH {_MATCHED_AS_OF} SELECT * FROM matched"

ENGAGEMENT_REPORT_AS_OF = f"""
WITH {_MATCHED_AS_OF},
means AS (
    SELECT campaign, count(*) AS users, avg(percent_completion) AS mean
    FROM matched WHERE has_snapshot GROUP BY ALL),
latest AS (
    FROM snapshots QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY campaign_id))
SELECT campaign_id, campaign_name, users, {build_ranking_sql()}
FROM means JOIN latest ON campaign = campaign_id"""

UNMATCHED_USER_STATES = f"""
WITH {STATE}, {SNAPSHOTS},
known AS (SELECT campaign_id, list(snapshot_date) AS dates FROM snapshots GROUP BY ALL)
SELECT state.*,
       CASE WHEN dates IS NULL THEN 'unknown_campaign'
            WHEN last_event_date < list_min(dates) THEN 'before_first'
            WHEN last_event_date > list_max(dates) THEN 'after_last' ELSE 'gap' END AS reason
FROM state LEFT JOIN known ON campaign = campaign_id
WHERE dates IS NULL OR NOT list_contains(dates, last_event_date)"""

LIVE_CAMPAIGN_REPORT = f"""
WITH {ACTIVITY}, {LISTED},
state AS (
    SELECT userId, campaign, sum(open_count) AS open_count, max(last_event_date) AS last_event_date
    FROM activity GROUP BY ALL),
means AS (
    SELECT campaign_id, count(*) AS users, avg({COMPLETION}) AS mean
    FROM state JOIN listed ON campaign = campaign_id AND last_event_date = snapshot_date
    GROUP BY ALL), {_RUNNING}
SELECT campaign_id, campaign_name, coalesce(users, 0) AS users, {build_ranking_sql()}
FROM running JOIN listed USING (campaign_id, snapshot_date) LEFT JOIN means USING (campaign_id)"""

RETROACTIVE_PENALTY = f"""
WITH {_MATCHED},
today AS (
    SELECT campaign_id, arg_max(number_of_steps, snapshot_date) AS steps_now
    FROM snapshots WHERE number_of_steps > 0 GROUP BY ALL)
SELECT campaign_id, count(*) AS users, avg(percent_completion) AS average_then,
       avg(open_count / steps_now) AS average_now,
       count(*) FILTER (open_count >= number_of_steps AND open_count < steps_now) AS penalised_users
FROM matched JOIN today USING (campaign_id) WHERE number_of_steps > 0 GROUP BY ALL"""

COMPLETION_DISTRIBUTION = f"""
WITH {_MATCHED}
SELECT campaign_id, count(*) AS users,
       count(*) FILTER (open_count <= 0) AS not_started,
       count(*) FILTER (open_count > 0 AND open_count < number_of_steps) AS under_way,
       count(*) FILTER (open_count = number_of_steps) AS finished,
       count(*) FILTER (open_count > number_of_steps) AS over_finished,
       quantile_cont(percent_completion, 0.5) AS median_completion,
       quantile_cont(percent_completion, 0.9) AS p90_completion
FROM matched WHERE number_of_steps > 0 GROUP BY ALL"""

COMPLETION_WITHOUT_REOPENS = f"""
WITH {MESSAGES}, {LISTED},
pairs AS (
    SELECT userId, campaign, count(*) FILTER (action = 'MESSAGE_OPENED') AS raw, max(d) AS last_day
    FROM ev WHERE action <> 'DELIVERY_FAILED' GROUP BY ALL),
seen AS (SELECT userId, campaign, count(opened_at) AS opened FROM messages GROUP BY ALL)
SELECT campaign_id, count(*) AS users, avg(raw / number_of_steps) AS raw_completion,
       avg(coalesce(opened, 0) / number_of_steps) AS message_completion
FROM pairs LEFT JOIN seen USING (userId, campaign)
ASOF JOIN (FROM listed WHERE number_of_steps > 0)
     ON campaign = campaign_id AND last_day >= snapshot_date
GROUP BY ALL"""

STEP_ADDITION_RESPONSE = f"""
WITH {UNIQUE_EVENTS}, {LISTED},
additions AS (
    SELECT campaign_id, snapshot_date AS added_on,
           lag(number_of_steps) OVER (PARTITION BY campaign_id ORDER BY snapshot_date) AS old_steps,
           number_of_steps AS new_steps
    FROM listed WHERE number_of_steps > 0 QUALIFY new_steps > old_steps),
responses AS (
    SELECT additions.*, userId,
           count(*) FILTER (action = 'MESSAGE_OPENED' AND d < added_on) >= old_steps AS finished,
           bool_or(action = 'MESSAGE_DELIVERED' AND d - added_on BETWEEN 0 AND 6) AS was_reached,
           bool_or(action = 'MESSAGE_OPENED' AND d - added_on BETWEEN 0 AND 6) AS came_back
    FROM additions LEFT JOIN ev ON campaign = campaign_id
    GROUP BY campaign_id, added_on, old_steps, new_steps, userId)
SELECT campaign_id, added_on, old_steps, new_steps,
       count(*) FILTER (finished) AS finished_users,
       count(*) FILTER (finished AND was_reached) AS reached_users,
       count(*) FILTER (finished AND came_back) AS returned_users
FROM responses GROUP BY ALL"""

CAMPAIGN_STEP_FUNNEL = f"""
WITH {UNIQUE_EVENTS},
audience AS (
    SELECT userId, campaign AS campaign_id, count(*) FILTER (action = 'MESSAGE_OPENED') AS n
    FROM ev WHERE action <> 'DELIVERY_FAILED' GROUP BY ALL),
numbers AS (
    SELECT id AS campaign_id, unnest(generate_series(1, max(len(steps))))::INT AS step_number
    FROM campaign_lists GROUP BY id)
SELECT campaign_id, step_number, count(*) FILTER (n >= step_number) AS users,
       users / count(*) AS audience_share,
       users / nullif(count(*) FILTER (n >= step_number - 1), 0) AS kept_share
FROM numbers JOIN audience USING (campaign_id) GROUP BY campaign_id, step_number"""

TIME_TO_COMPLETE = f"""
WITH {UNIQUE_EVENTS}, {LISTED}, {FIRST_COMPLETIONS},
starts AS (
    SELECT userId, campaign, min(t) AS started_at
    FROM ev WHERE action <> 'DELIVERY_FAILED' GROUP BY ALL)
SELECT campaign, count(*) AS starters, count(completed_at) AS finishers,
       quantile_cont(epoch(completed_at) - epoch(started_at), 0.5) AS median_seconds,
       quantile_cont(epoch(completed_at) - epoch(started_at), 0.9) AS p90_seconds
FROM starts LEFT JOIN finishes USING (userId, campaign) GROUP BY ALL"""

COMPLETION_CURVE = f"""
WITH {UNIQUE_EVENTS}, {LISTED}, {FIRST_COMPLETIONS},
starts AS (
    SELECT userId, campaign, min(t) AS started_at,
           (SELECT max(file_date) FROM engagement_events) + INTERVAL 86399 SECOND AS ended_at
    FROM ev ANTI JOIN carried_user_state USING (userId, campaign)
    WHERE action <> 'DELIVERY_FAILED' GROUP BY userId, campaign),
journeys AS (
    SELECT campaign, coalesce(completed_at <= ended_at, false) AS finished,
           date_diff('second', started_at, least(completed_at, ended_at)) // 86400 AS last_day
    FROM starts LEFT JOIN finishes USING (userId, campaign) WHERE started_at <= ended_at),
days AS (
    SELECT campaign, day, count(*) FILTER (last_day >= day) AS observed,
           count(*) FILTER (finished AND last_day = day) AS finishers
    FROM journeys JOIN (SELECT DISTINCT campaign, last_day AS day FROM journeys WHERE finished)
         USING (campaign)
    GROUP BY ALL)
SELECT *, 1 - product(1 - finishers / observed) OVER w AS finished_share
FROM days WINDOW w AS (PARTITION BY campaign ORDER BY day)"""

STALLED_USERS = f"""
WITH {STATE}, {SNAPSHOTS}, {_RUNNING},
unfinished AS (
    SELECT state.* FROM state ASOF LEFT JOIN (FROM snapshots WHERE number_of_steps > 0)
         ON campaign = campaign_id AND last_event_date >= snapshot_date
    WHERE coalesce(open_count < number_of_steps, true))
SELECT userId, campaign, open_count, number_of_steps - open_count AS steps_left,
       last_event_date, end_date
FROM running JOIN listed USING (campaign_id, snapshot_date)
     JOIN unfinished ON campaign = campaign_id
WHERE open_count > 0 AND steps_left > 0 AND snapshot_date - last_event_date >= 7"""

RANK_CONFIDENCE = f"""
WITH {_MATCHED},
means AS (
    SELECT campaign_id, campaign_name, count(percent_completion) AS users,
           avg(percent_completion)::DECIMAL(30, 9)::DOUBLE AS mean_completion,
           var_pop(percent_completion) * users AS squares
    FROM matched GROUP BY campaign_id, campaign_name),
pooled AS (
    SELECT coalesce(sum(squares) / nullif(sum(users - 1), 0), 0) FROM means WHERE users > 0),
margins AS (
    SELECT *, 1.96 * sqrt((squares + 2 * (FROM pooled)) / (users + 1) / users) AS margin
    FROM means),
intervals AS (
    SELECT campaign_id, campaign_name, users, mean_completion,
           mean_completion - least(margin, mean_completion) AS low,
           mean_completion + margin AS high,
           dense_rank() OVER (ORDER BY mean_completion DESC NULLS LAST)::INT AS rank
    FROM margins)
SELECT *,
       (SELECT 1 + count(DISTINCT rank) FROM intervals
        WHERE low > coalesce(own.high, -1))::INT AS best_place,
       (SELECT count(DISTINCT rank) FROM intervals
        WHERE coalesce(high, -1) >= coalesce(own.low, -1))::INT AS worst_place
FROM intervals own"""

COMPLETION_CHANGE_CAUSES = f"""
WITH {_MATCHED},
cutoff AS (
    SELECT max(file_date) - 7 FROM (FROM engagement_events UNION ALL BY NAME FROM campaign_lists)),
old_state AS (
    SELECT userId, campaign, sum(open_count) AS old_opens,
           greatest(max(last_event_date), DATE '1900-01-01') AS last_event_date
    FROM (FROM carried_user_state UNION ALL BY NAME FROM activity WHERE file_date <= (FROM cutoff))
    WHERE userId IS NOT NULL GROUP BY ALL),
old_matched AS (
    SELECT userId, campaign_id, old_opens, number_of_steps AS old_steps,
           old_opens / number_of_steps AS earlier
    FROM old_state JOIN snapshots ON campaign = campaign_id AND last_event_date = snapshot_date
    WHERE snapshot_date <= (FROM cutoff) AND number_of_steps > 0),
pairs AS (
    SELECT *, percent_completion AS later, avg(earlier) OVER (PARTITION BY campaign_id) AS base
    FROM old_matched FULL JOIN (FROM matched WHERE number_of_steps > 0) USING (userId, campaign_id))
SELECT campaign_id, count(earlier) AS users_before, count(later) AS users,
       avg(earlier) AS mean_before, avg(later) AS mean_completion,
       coalesce(sum(later - base) FILTER (earlier IS NULL), 0) / users AS from_new_users,
       coalesce(sum(base - earlier) FILTER (later IS NULL), 0) / users AS from_lost_users,
       coalesce(sum((open_count - old_opens) / number_of_steps), 0) / users AS from_opens,
       coalesce(sum(old_opens * (1 / number_of_steps - 1 / old_steps)), 0) / users AS from_steps
FROM pairs GROUP BY campaign_id HAVING users_before > 0 AND users > 0"""
