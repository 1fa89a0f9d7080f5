"""DuckDB SQL for the model evaluation datasets and the baselines the models must outperform."""

from dripmeter.queries.shared_sql import MESSAGES, UNIQUE_EVENTS

_TODAY = "(SELECT max(file_date) FROM engagement_events)"

HELD_OUT_DELIVERIES = f"""
WITH {UNIQUE_EVENTS}
SELECT userId, campaign, t AS delivered_at,
       EXISTS (FROM opens o WHERE o.userId = m.userId AND o.campaign = m.campaign
                              AND o.t BETWEEN m.t AND m.t + INTERVAL 1 DAY) AS opened
FROM deliveries m WHERE {_TODAY} - d BETWEEN 1 AND 7"""

HELD_OUT_COMPLETIONS = f"""
WITH {UNIQUE_EVENTS},
lengths AS (
    SELECT id AS campaign, max(len(steps)) AS steps
    FROM campaign_lists WHERE {_TODAY} - file_date > 13 GROUP BY ALL)
SELECT userId, campaign, count(*) FILTER (action = 'MESSAGE_OPENED' AND age > 13) AS opens_before,
       count(*) FILTER (action = 'MESSAGE_OPENED' AND age >= 0) >= steps AS completed
FROM (SELECT *, {_TODAY} - d AS age FROM ev) JOIN lengths USING (campaign)
GROUP BY userId, campaign, steps
HAVING opens_before < steps AND bool_or(action = 'MESSAGE_DELIVERED' AND age BETWEEN 14 AND 20)"""

HELD_OUT_LAPSES = f"""
WITH {UNIQUE_EVENTS}
SELECT userId, count(*) FILTER (age BETWEEN 14 AND 41) AS recent_opens,
       NOT bool_or(age BETWEEN 0 AND 13) AS lapsed
FROM (SELECT *, {_TODAY} - d AS age FROM opens) GROUP BY userId HAVING recent_opens > 0"""

HELD_OUT_OPENS = f"""
WITH {UNIQUE_EVENTS},
days AS (
    SELECT campaign, {_TODAY} - unnest(range(7))::INT AS d
    FROM (SELECT DISTINCT campaign FROM opens WHERE {_TODAY} - d BETWEEN 7 AND 13))
SELECT campaign, d AS forecast_date, count(userId) AS actual_opens
FROM days LEFT JOIN opens USING (campaign, d) GROUP BY ALL"""

FOUR_WEEK_MEAN_OPENS = f"""
WITH {UNIQUE_EVENTS}
SELECT campaign, count(*) / 28 AS mean_opens
FROM opens WHERE {_TODAY} - d BETWEEN 7 AND 34 GROUP BY ALL"""

USER_FEATURES = f"""
WITH {UNIQUE_EVENTS},
counts AS (
    SELECT userId, count(*) FILTER (action = 'MESSAGE_DELIVERED') AS n,
           count(*) FILTER (action = 'MESSAGE_OPENED') AS opened,
           max(d) FILTER (action = 'MESSAGE_OPENED') AS last_open
    FROM ev GROUP BY ALL)
SELECT userId, ln(n) AS log_deliveries, least(opened / n, 1) AS open_rate,
       least(greatest(coalesce({_TODAY} - last_open, 28), 0), 28) AS idle_days
FROM counts WHERE n > 0"""

RECOMMENDATION_CANDIDATES = f"""
WITH {UNIQUE_EVENTS},
running AS (
    SELECT campaign, count(DISTINCT userId) AS openers
    FROM opens WHERE {_TODAY} - d BETWEEN 14 AND 20 GROUP BY ALL),
offers AS (
    SELECT userId, unnest((SELECT list(running) FROM running), recursive := true)
    FROM (SELECT DISTINCT userId FROM opens WHERE {_TODAY} - d > 13))
SELECT userId, campaign,
       row_number() OVER (PARTITION BY userId ORDER BY openers DESC, campaign) AS by_popularity,
       EXISTS (FROM opens o WHERE o.userId = offers.userId AND o.campaign = offers.campaign
                              AND {_TODAY} - d BETWEEN 0 AND 13) AS opened_later
FROM offers ANTI JOIN (FROM ev WHERE {_TODAY} - d > 13) USING (userId, campaign)"""

HELD_OUT_SEND_HOURS = f"""
WITH {MESSAGES}
SELECT userId, hour(t) AS hour, coalesce(opened_at <= t + INTERVAL 2 HOUR, false) AS soon
FROM messages WHERE t >= (SELECT max(file_date) - 13 FROM engagement_events)"""
