"""What the audits compute, stated plainly in DuckDB SQL. The tests compare the audits with it."""

from stageflow.plans.sql import (
    EXTRACT_FILE_METADATA,
    HAS_BAD_COUNT,
    IN_CALENDAR,
    LISTED_WORKBOOKS,
    HAS_PROGRESS_CHANGED,
    OVERRIDDEN_STATUS,
    ROUTED_BATCH,
    STAGE_ROWS,
    STATUS_LIST,
    STORED_TICKETS,
    UPSERT_FILE_TRACKER,
    bad_count,
    watermark_sql,
    parse_date_sql,
    strip_sql,
)
from stageflow.reports.sql import SHEET_WITH_CLEAN_KEYS, TICKET_VERSIONS
from stageflow.schemas import (
    COUNT_COLUMNS,
    MILESTONE_COLUMNS,
    TICKET_COLUMNS,
    TICKET_DETAIL_COLUMNS,
)


def _build_key_check_sql(rule: str, table: str, *columns: str) -> str:
    return f"""
    SELECT '{rule}' AS rule, coalesce(sum(copies), 0)::BIGINT AS checked_rows,
        coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_rows,
        count(*) FILTER (NOT has_null AND copies > 1) AS repeated_keys,
        coalesce(sum(copies - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
        null_rows = 0 AND repeated_keys = 0 AS passed
    FROM (
        SELECT count(*) AS copies, {" OR ".join(f"{column} IS NULL" for column in columns)} AS has_null
        FROM {table} GROUP BY {", ".join(columns)}
    )"""


CHECK_KEYS = " UNION ALL ".join(
    [
        _build_key_check_sql(
            "sheet_ticket", "ticket_sheet", "exported_at", "ticket_id"
        ),
        _build_key_check_sql("listed_object", "bucket_objects", "listed_at", "name"),
        _build_key_check_sql("roster_associate", "team_roster", "associate_name"),
        _build_key_check_sql("stored_ticket", f"({STORED_TICKETS})", "ticket_id"),
        _build_key_check_sql("file_id", "file_tracker", "file_id"),
        _build_key_check_sql("fact_id", "fact_catalog_activity", "fact_id"),
        _build_key_check_sql(
            "fact_stage", "fact_catalog_activity", "ticket_id", "stage_order"
        ),
        _build_key_check_sql("client_name", "dim_clients", "client_name"),
        _build_key_check_sql(
            "associate_name", "dim_catalog_associates", "associate_name"
        ),
        _build_key_check_sql("team_name", "dim_teams", "team_name"),
    ]
)

CHECK_FOREIGN_KEYS = f"""
WITH facts AS (SELECT * FROM fact_catalog_activity)
SELECT rule, orphan_value, count(*) AS row_count FROM (
    SELECT 'fact_client' AS rule, client_id::VARCHAR AS orphan_value FROM facts ANTI JOIN dim_clients USING (client_id)
    UNION ALL SELECT 'fact_associate', associate_id::VARCHAR FROM facts
        ANTI JOIN dim_catalog_associates USING (associate_id)
    UNION ALL SELECT 'fact_stage', stage_order::VARCHAR FROM facts WHERE stage_order NOT BETWEEN 1 AND 4
    UNION ALL SELECT 'fact_status', ticstatus_id::VARCHAR FROM facts WHERE ticstatus_id NOT BETWEEN 1 AND 10
    UNION ALL SELECT 'fact_closed_date', closed_date::VARCHAR FROM facts WHERE closed_date NOT {IN_CALENDAR}
    UNION ALL SELECT 'roster_associate', associate_name FROM team_roster
        ANTI JOIN dim_catalog_associates USING (associate_name)
    UNION ALL SELECT 'roster_team', team_name FROM team_roster ANTI JOIN dim_teams USING (team_name)
)
WHERE orphan_value IS NOT NULL GROUP BY ALL
"""

SHEET_COLUMN_PROFILE = f"""
SELECT exported_at, column_name, count(*) AS row_count, count(*) - count(cell) AS missing,
    count(DISTINCT cell) AS distinct_values, count(*) FILTER (cell <> {strip_sql("cell")}) AS padded,
    max(length(cell))::INT AS max_length,
    count(cell) FILTER (
        column_name IN {MILESTONE_COLUMNS} AND {parse_date_sql("cell")} IS NULL
        OR column_name IN {COUNT_COLUMNS} AND {bad_count("cell")}
    ) AS invalid
FROM (
    SELECT exported_at, unnest({list(TICKET_COLUMNS)}) AS column_name,
        nullif(unnest([{", ".join(TICKET_COLUMNS)}]), '') AS cell
    FROM ticket_sheet
)
GROUP BY exported_at, column_name
"""

_EDITED_COLUMNS = ", ".join(
    f"if(ifnull(a.{name}, '') <> ifnull(b.{name}, ''), '{name}', NULL)"
    for name in TICKET_DETAIL_COLUMNS
)

SHEET_EXPORT_DIFF = f"""
WITH versions AS ({TICKET_VERSIONS}), steps AS (
    SELECT exported_at AS later, lag(exported_at) OVER (ORDER BY exported_at) AS earlier
    FROM (SELECT DISTINCT exported_at FROM ticket_sheet) QUALIFY earlier IS NOT NULL
)
SELECT later AS exported_at, ticket_id, change_type, if(change_type = 'changed', edited, NULL) AS changed_columns
FROM (
    SELECT later, ticket_id, concat_ws(',', {_EDITED_COLUMNS}) AS edited,
        CASE WHEN a.earlier IS NULL THEN 'added' WHEN b.earlier IS NULL THEN 'removed' ELSE 'changed' END AS change_type
    FROM (SELECT * FROM versions JOIN steps ON exported_at = earlier) a
    FULL JOIN (SELECT * FROM versions JOIN steps ON exported_at = later) b USING (later, ticket_id)
)
WHERE change_type <> 'changed' OR edited <> ''
"""

LOAD_COUNTS = f"""
WITH batch AS ({ROUTED_BATCH}), extracted AS ({EXTRACT_FILE_METADATA}),
sheet AS (SELECT {HAS_BAD_COUNT} AS bad, nullif({strip_sql("ticket_id")}, '') AS id FROM ticket_sheet),
effects AS (
    SELECT b.table_name, CASE WHEN s.ticket_id IS NULL THEN 'inserted' WHEN {HAS_PROGRESS_CHANGED} THEN 'updated'
        ELSE 'unchanged' END AS action
    FROM batch b LEFT JOIN ({STORED_TICKETS}) s ON s.table_name = b.table_name AND s.ticket_id = b.ticket_id
    UNION ALL
    SELECT 'file_tracker', CASE WHEN was.file_id IS NULL THEN 'inserted' WHEN was IS DISTINCT FROM now THEN 'updated'
        ELSE 'unchanged' END
    FROM ({UPSERT_FILE_TRACKER}) now LEFT JOIN file_tracker was ON was.file_id = now.file_id
    WHERE now.file_id IN (SELECT file_id FROM extracted)
)
SELECT table_name, action, count(effects.action) AS row_count
FROM (
    SELECT *, unnest(['inserted', 'updated', 'unchanged']) AS action
    FROM (SELECT unnest(['work_completed', 'work_in_progress', 'file_tracker']) AS table_name)
) LEFT JOIN effects USING (table_name, action) GROUP BY ALL
UNION ALL SELECT 'work_in_progress', 'deleted', count(*) FROM work_in_progress
    WHERE ticket_id IN (SELECT ticket_id FROM batch WHERE ticket_status = 'Completed')
UNION ALL SELECT 'ticket_sheet', 'read', count(*) FROM sheet
UNION ALL SELECT 'ticket_sheet', 'quarantined', count(*) FROM sheet WHERE bad
UNION ALL SELECT 'ticket_sheet', 'blank_key', count(*) FROM sheet WHERE NOT bad AND id IS NULL
UNION ALL SELECT 'ticket_sheet', 'superseded', count(id) - count(DISTINCT id) FROM sheet WHERE NOT bad
UNION ALL SELECT 'ticket_sheet', 'submitted', count(*) FROM batch
UNION ALL SELECT 'bucket_objects', 'read', count(*) FROM bucket_objects
UNION ALL SELECT 'bucket_objects', 'submitted', count(*) FROM extracted
"""

IGNORED_EDITS = f"""
SELECT * FROM (
    SELECT table_name, ticket_id, unnest({list(TICKET_DETAIL_COLUMNS)}) AS column_name,
        unnest([{", ".join(f"s.{name}::VARCHAR" for name in TICKET_DETAIL_COLUMNS)}]) AS stored_value,
        unnest([{", ".join(f"b.{name}::VARCHAR" for name in TICKET_DETAIL_COLUMNS)}]) AS sheet_value
    FROM ({ROUTED_BATCH}) b JOIN ({STORED_TICKETS}) s USING (table_name, ticket_id) WHERE NOT {HAS_PROGRESS_CHANGED}
)
WHERE stored_value IS DISTINCT FROM sheet_value
"""

OBJECTS_MISSED_BY_WATERMARK = f"""
WITH listed AS ({LISTED_WORKBOOKS})
SELECT * FROM (
    SELECT name, updated, first_listed_at,
        greatest({watermark_sql("file_tracker")}, (SELECT max(updated) FROM listed WHERE listed_at < first_listed_at))
            AS mark_in_force,
        file_id, status
    FROM (SELECT name, updated, file_id, status, min(listed_at) AS first_listed_at FROM listed GROUP BY ALL)
)
WHERE updated <= mark_in_force AND file_id NOT IN (SELECT file_id FROM file_tracker)
"""

REOPENED_TICKETS = """
SELECT p.ticket_id, p.client, p.ticket_status, c.insert_date AS completed_at, p.insert_date AS changed_at,
    (changed_at::DATE - completed_at::DATE)::INT AS days_between,
    ticstatus_id AS fact_status_id, coalesce(ticstatus_id = 5, false) AS shown_completed
FROM work_in_progress p JOIN work_completed c ON c.ticket_id = p.ticket_id
LEFT JOIN fact_catalog_activity f ON f.ticket_id = p.ticket_id AND stage_order = 1
"""

_DRIFTED_COLUMNS = ", ".join(
    f"if(e.{name} IS DISTINCT FROM f.{name}, '{name}', NULL)"
    for name in (
        "vendor_name client_id associate_id stage_status ticstatus_id start_date closed_date "
        "no_of_products no_of_categories duration_hrs"
    ).split()
)

FACT_DRIFT_AUDIT = f"""
WITH expected AS (
    SELECT * REPLACE ({OVERRIDDEN_STATUS} AS ticstatus_id) FROM ({STAGE_ROWS})
    WHERE source_table = 'work_in_progress' OR ticket_id NOT IN (SELECT ticket_id FROM work_in_progress)
)
SELECT ticket_id, stage_order, finding, if(finding = 'differs', drifted, NULL) AS differing_columns
FROM (
    SELECT ticket_id, stage_order, concat_ws(',', {_DRIFTED_COLUMNS}) AS drifted,
        CASE WHEN fact_id IS NULL THEN 'missing' WHEN source_table IS NULL THEN 'surplus' ELSE 'differs' END AS finding
    FROM expected e FULL JOIN fact_catalog_activity f USING (ticket_id, stage_order)
)
WHERE finding <> 'differs' OR drifted <> ''
"""

UNMATCHED_LOOKUPS = f"""
WITH tickets AS ({STORED_TICKETS}), known AS (
    SELECT 'client' AS lookup, client_name AS value FROM dim_clients
    UNION ALL SELECT 'status', ticket_status FROM ({STATUS_LIST})
    UNION ALL SELECT 'associate', associate_name FROM dim_catalog_associates
), used AS (
    SELECT 'client' AS lookup, client AS value FROM tickets
    UNION ALL SELECT 'status', ticket_status FROM tickets
    UNION ALL SELECT 'associate', if(trim(person, ' ') <> '', trim(person, ' '), 'Unassigned')
        FROM (SELECT unnest([catalogue_associate, assignee_c, assignee_qc, assignee_u]) AS person FROM tickets)
)
SELECT *, (
    SELECT k.value FROM known k
    WHERE k.lookup = u.lookup AND lower({strip_sql("k.value")}) = lower({strip_sql("u.value")})
    ORDER BY length(k.value), k.value LIMIT 1
) AS suggestion
FROM (
    SELECT lookup, value, count(*) AS occurrences FROM used ANTI JOIN known USING (lookup, value)
    WHERE value IS NOT NULL GROUP BY ALL
) u
"""

MILESTONE_ORDER_VIOLATIONS = f"""
SELECT table_name, ticket_id, column_name, milestone_date, lag(column_name) OVER ticket AS previous_column,
    lag(milestone_date) OVER ticket AS previous_date, (previous_date - milestone_date)::INT AS days_early
FROM (
    SELECT table_name, ticket_id, unnest(range({len(MILESTONE_COLUMNS)})) AS position,
        unnest({list(MILESTONE_COLUMNS)}) AS column_name, unnest([{", ".join(MILESTONE_COLUMNS)}]) AS milestone_date
    FROM ({STORED_TICKETS})
)
WHERE milestone_date IS NOT NULL
WINDOW ticket AS (PARTITION BY table_name, ticket_id ORDER BY position)
QUALIFY days_early > 0
"""

_INVALID_COUNT_MESSAGES = ", ".join(
    f"if({bad_count(name)}, '{name} is not a count: ' || {name}, NULL)"
    for name in COUNT_COLUMNS
)
_IS_LATEST_TICKET_ROW = "row_number() OVER (PARTITION BY ticket_id ORDER BY (exported_at, source_file, sheet_row) DESC) = 1"

TICKETS_HELD_BY_QUARANTINE = f"""
SELECT held.*, batch.exported_at AS loaded_from, batch.ticket_status AS loaded_status
FROM (
    SELECT ticket_id, exported_at, source_file, sheet_row,
        coalesce(nullif(ticket_status, ''), 'In-progress') AS status, concat_ws('; ', {_INVALID_COUNT_MESSAGES}) AS reason
    FROM ({SHEET_WITH_CLEAN_KEYS}) QUALIFY {_IS_LATEST_TICKET_ROW} AND ({HAS_BAD_COUNT})
) held LEFT JOIN ({ROUTED_BATCH}) batch USING (ticket_id)
"""

BACKFILLED_DURATIONS = f"""
WITH typed AS (SELECT * FROM ({SHEET_WITH_CLEAN_KEYS}) WHERE NOT ({HAS_BAD_COUNT}) QUALIFY {_IS_LATEST_TICKET_ROW})
SELECT stage_order, {parse_date_sql("start_cell")} IS NULL AS start_backfilled,
    {parse_date_sql("close_cell")} IS NULL AS close_backfilled,
    count(*) AS tasks, count(*) FILTER (days = 0) AS zero_hour_tasks,
    (list_sort(list(days))[(tasks + 1) // 2] * 24)::DECIMAL(8, 2) AS median_hrs
FROM (
    SELECT unnest([1, 2, 3, 4]) AS stage_order,
        unnest([t.start_dt_s, t.start_dt_c, t.start_dt_qc, t.start_dt_u]) AS start_cell,
        unnest([t.closed_dt_s, t.closed_dt_c, t.closed_date_qc, t.uploaded_date_u]) AS close_cell,
        unnest([
            b.closed_dt_s - b.start_dt_s, b.closed_dt_c - b.start_dt_c,
            b.closed_date_qc - b.start_dt_qc, b.uploaded_date_u - b.start_dt_u
        ]) AS days
    FROM typed t JOIN ({ROUTED_BATCH}) b USING (ticket_id)
)
WHERE abs(days * 24) < 1000000 GROUP BY ALL
"""

FILE_COMPLETED_TICKETS = """
SELECT ticket_id, client, reported.vendor_name, ticket_status, count(*) AS success_files,
    max(modified_date) AS last_success_date, bool_and(modified_date < lead_generation_dt) AS predates_lead
FROM work_in_progress JOIN (
    SELECT DISTINCT ticket_id, vendor_name FROM fact_catalog_activity WHERE stage_order = 1 AND ticstatus_id = 5
) reported USING (ticket_id)
JOIN file_tracker ON filename = reported.vendor_name AND status = 'Success'
WHERE ticket_status IS DISTINCT FROM 'Completed' GROUP BY ALL
"""
