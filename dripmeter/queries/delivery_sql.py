"""DuckDB SQL for the delivery, open and failure metrics."""

from dripmeter.queries.shared_sql import MESSAGES, UNIQUE_EVENTS

CAMPAIGN_DELIVERY_ROLLUP = f"""
WITH {UNIQUE_EVENTS}
SELECT ['campaign_day', 'campaign', 'day', 'all'][grouping(campaign, d) + 1] AS grain,
       campaign, d AS event_date,
       count(*) FILTER (action = 'MESSAGE_DELIVERED') AS delivered,
       count(*) FILTER (action = 'MESSAGE_OPENED') AS opened,
       count(*) FILTER (action = 'DELIVERY_FAILED') AS failed,
       count(DISTINCT userId) FILTER (action <> 'DELIVERY_FAILED') AS reached_users,
       opened / nullif(delivered, 0) AS open_rate,
       failed / nullif(delivered + failed, 0) AS failure_rate
FROM (FROM reached UNION ALL FROM failures)
GROUP BY CUBE (campaign, d) HAVING count(*) > 0"""

OPEN_ATTRIBUTION = f"""
WITH {MESSAGES}
SELECT o.userId, o.campaign, eventTimestamp, m.t AS delivered_at, k AS delivery_number,
       date_diff('second', m.t, o.t) AS delay_seconds,
       CASE WHEN k IS NOT NULL THEN row_number() OVER (
           PARTITION BY o.userId, o.campaign, k ORDER BY eventTimestamp) = 1 END AS is_first_open
FROM opens o ASOF LEFT JOIN numbered m
     ON o.userId = m.userId AND o.campaign = m.campaign AND o.t >= m.t"""

TEMPLATE_PERFORMANCE = f"""
WITH {MESSAGES},
templates AS (
    FROM (SELECT id AS campaign, generate_subscripts(steps, 1) AS k,
                 unnest(steps).templateId AS template_id, file_date FROM campaign_lists)
    WHERE template_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign, k ORDER BY file_date DESC, template_id DESC) = 1)
SELECT template_id, count(DISTINCT campaign) AS campaigns, count(*) AS deliveries,
       count(opened_at) AS opened_deliveries, count(opened_at) / count(*) AS open_rate
FROM messages ANTI JOIN carried_user_state USING (userId, campaign)
JOIN templates USING (campaign, k)
GROUP BY ALL"""

SEND_TIME_OPEN_RATES = f"""
WITH {MESSAGES}
SELECT isodow(t)::INT AS iso_weekday, hour(t)::INT AS hour_of_day, count(*) AS deliveries,
       count(opened_at) AS opened_deliveries, count(opened_at) / count(*) AS open_rate,
       median(epoch(opened_at) - epoch(t)) AS median_delay_seconds
FROM messages GROUP BY ALL"""

MESSAGE_FATIGUE = f"""
WITH {MESSAGES},
loads AS (
    SELECT *, count(*) OVER (PARTITION BY userId ORDER BY epoch(t)
                             RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS n
    FROM messages)
SELECT least(n, 20)::INT AS prior_deliveries, count(*) AS deliveries,
       count(opened_at) AS opened_deliveries, count(DISTINCT userId) AS users,
       count(opened_at) / count(*) AS open_rate
FROM loads GROUP BY ALL"""

FREQUENCY_CAP_IMPACT = f"""
WITH RECURSIVE {MESSAGES},
successors AS MATERIALIZED (
    SELECT DISTINCT a.userId, a.t, b.t AS next_t
    FROM deliveries a ASOF JOIN deliveries b
         ON a.userId = b.userId AND a.t + INTERVAL 1 DAY <= b.t),
allowed AS (
    SELECT userId, min(t) AS t FROM deliveries GROUP BY ALL
    UNION ALL
    SELECT userId, next_t FROM allowed JOIN successors USING (userId, t)),
judged AS (
    SELECT m.*, a.t IS NULL OR campaign > min(campaign) OVER (PARTITION BY m.userId, m.t) AS held
    FROM messages m LEFT JOIN allowed a ON a.userId = m.userId AND a.t = m.t)
SELECT campaign, count(*) AS deliveries, count(*) FILTER (held) AS held_back,
       count(opened_at) FILTER (held) AS opened_held_back
FROM judged GROUP BY ALL"""

FAILED_DELIVERY_RECOVERY = f"""
WITH {UNIQUE_EVENTS},
waits AS (
    SELECT *,
           (SELECT min(date_diff('second', f.t, m.t)) FROM deliveries m
            WHERE m.userId = f.userId AND m.campaign = f.campaign
              AND date_diff('second', f.t, m.t) BETWEEN 1 AND 86400) AS wait,
           EXISTS (FROM reached r WHERE r.userId = f.userId AND r.campaign = f.campaign) AS ever
    FROM failures f)
SELECT campaign, count(*) AS failures, count(wait) AS recovered,
       count(wait) / count(*) AS recovery_rate, avg(wait) AS mean_wait_seconds,
       count(DISTINCT userId) FILTER (NOT ever) AS never_reached_users
FROM waits GROUP BY ALL"""

FAILURE_SPIKE_ALERTS = f"""
WITH {UNIQUE_EVENTS},
daily AS (
    SELECT campaign, d, count(*) AS attempts, count(*) FILTER (action = 'DELIVERY_FAILED') AS failed
    FROM ev WHERE action IN ('MESSAGE_DELIVERED', 'DELIVERY_FAILED') GROUP BY ALL)
SELECT a.campaign, a.d AS event_date, a.attempts, a.failed, a.failed / a.attempts AS failure_rate,
       sum(b.failed) / sum(b.attempts) AS baseline_rate
FROM daily a JOIN daily b ON a.campaign = b.campaign AND a.d - b.d BETWEEN 1 AND 7
GROUP BY a.campaign, a.d, a.attempts, a.failed
HAVING a.failed >= 3 AND a.failed * sum(b.attempts) > 3 * sum(b.failed) * a.attempts"""

UNREACHABLE_USERS = f"""
WITH {UNIQUE_EVENTS},
latest AS (SELECT userId, max(t) AS last_reached_at FROM reached GROUP BY ALL)
SELECT userId, count(*) AS failures, count(DISTINCT campaign) AS campaigns,
       min(t) AS first_failed_at, max(t) AS last_failed_at, last_reached_at
FROM failures LEFT JOIN latest USING (userId)
WHERE last_reached_at IS NULL OR t > last_reached_at
GROUP BY ALL HAVING count(*) >= 3"""
