"""DuckDB SQL for the holdout experiment queries."""

from dripmeter.queries.shared_sql import UNIQUE_EVENTS

_PARTICIPANTS = f"""{UNIQUE_EVENTS},
drawn AS (
    SELECT userId, campaign, min(assigned_on) AS since,
           bool_and(NOT is_held_out) AS treated, bool_and(is_held_out) AS held_out
    FROM holdout_assignments WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)"""

HOLDOUT_LIFT = f"""
WITH {_PARTICIPANTS},
outcomes AS (
    SELECT *, (SELECT count(*) FROM opens o
               WHERE o.userId = p.userId AND o.campaign <> p.campaign AND d >= since) AS n
    FROM drawn p WHERE treated OR held_out)
SELECT campaign, count(*) FILTER (treated) AS treated_users,
       count(*) FILTER (held_out) AS held_out_users,
       avg(n) FILTER (treated) AS treated_mean, avg(n) FILTER (held_out) AS held_out_mean,
       treated_mean - held_out_mean AS lift,
       sqrt(var_samp(n) FILTER (treated) / treated_users
            + var_samp(n) FILTER (held_out) / held_out_users) AS standard_error
FROM outcomes GROUP BY campaign"""

HOLDOUT_VALIDITY_CHECK = f"""
WITH {_PARTICIPANTS},
checked AS (
    SELECT *, EXISTS (FROM opens o WHERE o.userId = p.userId AND d < since)::INT AS had_opened,
           EXISTS (FROM reached r
                   WHERE r.userId = p.userId AND r.campaign = p.campaign AND d >= since) AS got
    FROM drawn p)
SELECT campaign, count(*) FILTER (treated) AS treated_users,
       count(*) FILTER (held_out) AS held_out_users,
       count(*) FILTER (NOT treated AND NOT held_out) AS conflicting_users,
       count(*) FILTER (held_out AND got) AS leaked_users,
       count(*) FILTER (treated AND NOT got) AS unreached_users,
       avg(had_opened) FILTER (treated) AS treated_prior_share,
       avg(had_opened) FILTER (held_out) AS held_out_prior_share
FROM checked GROUP BY campaign"""
