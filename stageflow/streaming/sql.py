"""DuckDB reference queries that the tests use to check each stream's final output after all input is processed."""

from stageflow.plans.sql import (
    LISTED_WORKBOOKS,
    LOST_STATUSES_SQL,
    RESOLVED_FILE_VERSIONS,
)
from stageflow.reports.sql import FILE_OUTCOMES, SHEET_WITH_CLEAN_KEYS

ATTEMPTS = f"SELECT DISTINCT name, updated, filename, status FROM ({LISTED_WORKBOOKS})"

LIVE_FILE_TRACKER = RESOLVED_FILE_VERSIONS

HOURLY_UPLOADS = f"""
SELECT date_trunc('hour', updated) AS hour_start, count(*) AS uploads, {FILE_OUTCOMES},
    failed_files / nullif(success_files + failed_files, 0) AS failure_rate
FROM ({ATTEMPTS}) GROUP BY hour_start
"""

REUPLOAD_BURSTS = f"""
WITH paused AS (
    SELECT *, updated >= lag(updated) OVER (PARTITION BY filename ORDER BY updated) + INTERVAL 30 MINUTE AS after_pause
    FROM ({ATTEMPTS})
)
SELECT filename, min(updated) AS first_at, max(updated) AS last_at, count(*) AS attempts,
    count(*) FILTER (status = 'Failed') AS failed_attempts, bool_or(status = 'Success') AS succeeded
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY filename ORDER BY updated) AS burst FROM paused)
GROUP BY filename, burst
"""

CLIENT_PROGRESS = f"""
SELECT client, count(*) AS tickets, count(*) FILTER (ticket_status = 'Completed') AS completed,
    count(*) FILTER (ticket_status IN {LOST_STATUSES_SQL}) AS lost, tickets - completed - lost AS still_open
FROM (
    SELECT nullif(client, '') AS client, ticket_status FROM ({SHEET_WITH_CLEAN_KEYS})
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, source_file DESC, sheet_row DESC) = 1
)
GROUP BY client
"""

UPLOAD_CONFIRMATIONS = f"""
SELECT ticket_id, vendor_name, exported_at AS completed_at,
    count(name) AS confirmations, max(updated) AS last_confirmed_at
FROM (
    SELECT * FROM ({SHEET_WITH_CLEAN_KEYS}) WHERE ticket_status = 'Completed'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at, source_file, sheet_row) = 1
)
LEFT JOIN ({ATTEMPTS}) ON status = 'Success' AND filename = vendor_name
    AND updated BETWEEN exported_at - INTERVAL 14 DAY AND exported_at + INTERVAL 2 DAY
GROUP BY ALL
"""
