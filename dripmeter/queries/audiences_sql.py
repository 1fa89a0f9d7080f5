"""DuckDB SQL for the user and audience queries."""

from dripmeter.queries.shared_sql import UNIQUE_EVENTS

USER_ENGAGEMENT_PROFILE = f"""
WITH {UNIQUE_EVENTS},
favourites AS (
    SELECT userId, campaign AS top_campaign FROM opens GROUP BY userId, campaign
    QUALIFY row_number() OVER (PARTITION BY userId ORDER BY count(*) DESC, campaign) = 1)
SELECT userId, count(DISTINCT campaign) FILTER (action <> 'DELIVERY_FAILED') AS campaigns,
       count(*) FILTER (action = 'MESSAGE_DELIVERED') AS delivered,
       count(*) FILTER (action = 'MESSAGE_OPENED') AS opened,
       count(*) FILTER (action = 'DELIVERY_FAILED') AS failed,
       opened / nullif(delivered, 0) AS open_rate,
       ((SELECT max(file_date) FROM engagement_events)
        - max(d) FILTER (action = 'MESSAGE_OPENED'))::INT AS days_since_open,
       top_campaign
FROM ev LEFT JOIN favourites USING (userId) GROUP BY userId, top_campaign"""

COHORT_RETENTION = f"""
WITH {UNIQUE_EVENTS},
members AS (
    SELECT userId, campaign, date_trunc('week', min(d))::DATE AS cohort_week
    FROM deliveries GROUP BY ALL),
sizes AS (SELECT campaign, cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL),
visits AS (
    SELECT campaign, cohort_week, ((d - cohort_week) // 7)::INT AS weeks_since, userId
    FROM members JOIN opens USING (userId, campaign) WHERE d >= cohort_week
    UNION SELECT campaign, cohort_week, 0, NULL FROM sizes)
SELECT campaign, cohort_week, weeks_since, cohort_users, count(userId) AS open_users,
       count(userId) / cohort_users AS retention
FROM visits JOIN sizes USING (campaign, cohort_week)
GROUP BY campaign, cohort_week, weeks_since, cohort_users"""

ROLLING_ACTIVE_USERS = f"""
WITH {UNIQUE_EVENTS},
calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE
           AS report_date
    FROM engagement_events)
SELECT campaign, report_date,
       count(DISTINCT userId) FILTER (d = report_date) AS users_1d,
       count(DISTINCT userId) FILTER (d > report_date - 7) AS users_7d,
       count(DISTINCT userId) AS users_28d
FROM calendar JOIN opens ON d BETWEEN report_date - 27 AND report_date GROUP BY ALL"""

TOP_USERS_PER_CAMPAIGN = f"""
WITH {UNIQUE_EVENTS}
SELECT campaign,
       row_number() OVER (PARTITION BY campaign ORDER BY count(*) DESC, userId)::INT AS place,
       userId, count(*) AS open_count,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign) AS open_share
FROM opens GROUP BY campaign, userId QUALIFY place <= 10"""

CAMPAIGN_TRANSITIONS = f"""
WITH {UNIQUE_EVENTS},
stops AS (
    SELECT userId, campaign, min(t) AS t,
           row_number() OVER (PARTITION BY userId ORDER BY min(t), campaign) AS n
    FROM opens GROUP BY userId, campaign)
SELECT a.campaign AS from_campaign, b.campaign AS to_campaign, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY a.campaign) AS share,
       avg(date_diff('second', a.t, b.t)) AS mean_gap_seconds
FROM stops a JOIN stops b ON a.userId = b.userId AND b.n = a.n + 1
GROUP BY a.campaign, b.campaign"""

AUDIENCE_OVERLAP = f"""
WITH {UNIQUE_EVENTS},
members AS (
    SELECT userId, campaign, bool_or(action = 'MESSAGE_OPENED') AS opened,
           count(*) OVER (PARTITION BY campaign) AS users
    FROM reached GROUP BY userId, campaign)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) FILTER (a.opened AND b.opened) AS shared_openers,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a JOIN members b ON a.userId = b.userId AND a.campaign < b.campaign
GROUP BY a.campaign, b.campaign, a.users, b.users"""

# Inputs to the iterative queries, used to compute their solutions directly.
OPENER_LINKS = f"WITH {UNIQUE_EVENTS} SELECT userId, campaign FROM opens"

PAIR_OPEN_RATES = f"""
WITH {UNIQUE_EVENTS}
SELECT userId, campaign, count(*) FILTER (action = 'MESSAGE_DELIVERED') AS n,
       least(count(*) FILTER (action = 'MESSAGE_OPENED') / n, 1) AS y
FROM ev GROUP BY userId, campaign HAVING n > 0"""
