"""DuckDB SQL for the exact reference values of the approximate queries."""

from dripmeter.queries.shared_sql import UNIQUE_EVENTS

EXACT_REACH = f"""
WITH {UNIQUE_EVENTS}
SELECT campaign, week, count(DISTINCT userId)
FROM (SELECT *, date_trunc('week', d)::DATE AS week FROM reached)
GROUP BY CUBE (campaign, week)"""

AUDIENCE_MEMBERS = f"WITH {UNIQUE_EVENTS} SELECT campaign, userId FROM reached"

ROWS_PER_USER = (
    "SELECT userId, count(*) FROM engagement_events WHERE userId NOTNULL GROUP BY ALL"
)
