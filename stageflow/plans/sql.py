"""DuckDB reference queries for the load jobs. The tests compare each job's output against them.

Newly generated surrogate keys have unspecified values, so the queries return null for them or omit them.
"""

from stageflow.schemas import (
    COUNT_COLUMNS,
    MILESTONE_COLUMNS,
    STATUS_COLUMNS,
    TICKET_COLUMNS,
    TICKET_DETAIL_COLUMNS,
)
from stageflow.workflow import STAGES

RUN_TIME = "TIMESTAMP '2025-07-01 00:00:00'"
IN_CALENDAR = "BETWEEN DATE '2022-05-01' AND DATE '2030-12-31'"
LOST_STATUSES_SQL = (
    "('Rejected', 'Repeated', 'Website Not Found', 'Products details not found')"
)
WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_date_sql(cell: str) -> str:
    """Return SQL that parses a sheet cell as a date."""
    return f"""CASE
        WHEN regexp_full_match({cell}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN try_strptime({cell}, '%d-%b-%y')
        WHEN regexp_full_match({cell}, '[0-9]{{4}}(-[0-9]{{2}}){{2}}T[0-9]{{2}}(:[0-9]{{2}}){{2}}')
            THEN try_strptime({cell}, '%Y-%m-%dT%H:%M:%S')
    END::DATE"""


def bad_count(cell: str) -> str:
    """Return a SQL predicate that is true when a non-empty sheet cell is not a valid count."""
    return (
        f"NOT regexp_full_match(coalesce({cell}, ''), '(-?[0-9]{{1,9}}([.][0-9]+)?)?')"
    )


def watermark_sql(source: str) -> str:
    """Return a scalar subquery that selects a source's watermark."""
    return f"(SELECT last_loaded_at FROM etl_metadata WHERE table_name = '{source}')"


def _clean_column_sql(column: str) -> str:
    if column in MILESTONE_COLUMNS:
        coalesce_columns = (
            [column]
            if column == "ticket_assigned_dt"
            else MILESTONE_COLUMNS[MILESTONE_COLUMNS.index(column) :]
        )
        return f"coalesce({', '.join(f'dated.{name}' for name in coalesce_columns)})"
    if column in COUNT_COLUMNS:
        return f"coalesce(trunc(nullif({column}, '')::DOUBLE), 0)::INT"
    return (
        f"coalesce(nullif({column}, ''), 'In-progress')"
        if column in STATUS_COLUMNS
        else f"nullif({column}, '')"
    )


HAS_BAD_COUNT = " OR ".join(map(bad_count, COUNT_COLUMNS))

CLEANED_ROWS = f"""
SELECT source_file, sheet_row, exported_at, {", ".join(f"{_clean_column_sql(name)} AS {name}" for name in TICKET_COLUMNS)}
FROM (
    SELECT * REPLACE ({", ".join(f"{parse_date_sql(name)} AS {name}" for name in MILESTONE_COLUMNS)})
    FROM ticket_sheet WHERE NOT ({HAS_BAD_COUNT})
) dated
"""

CLEAN_TICKET_SHEET = f"""
SELECT source_file, sheet_row, lead_generation_dt, client, ticket_id, ticket_status, ticket_assigned_dt,
    status_s, assigned_dt_s, start_dt_s, closed_dt_s, no_of_products_s, no_of_categories_s, remarks_s,
    status_c, assigned_dt_c, start_dt_c, closed_dt_c, no_of_products_c, no_of_categories_c,
    status_qc, assigned_dt_qc, start_dt_qc, closed_date_qc,
    status_u, assigned_dt_u, start_dt_u, uploaded_date_u, no_of_products_u, no_of_categories_u
FROM ({CLEANED_ROWS})
"""

ROUTED_BATCH = f"""
SELECT *, if(ticket_status = 'Completed', 'work_completed', 'work_in_progress') AS table_name
FROM (SELECT * REPLACE ({strip_sql("ticket_id")} AS ticket_id) FROM ({CLEANED_ROWS}))
WHERE ticket_id <> ''
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, source_file DESC, sheet_row DESC) = 1
"""

STORED_TICKETS = """
SELECT 'work_completed' AS table_name, * FROM work_completed
UNION ALL SELECT 'work_in_progress', * FROM work_in_progress
"""

_STAGE_CHANGE_CONDITIONS = [
    f"s.{stage.status} IS DISTINCT FROM b.{stage.status} AND s.{stage.closed} IS DISTINCT FROM b.{stage.closed}"
    for stage in STAGES
]
HAS_PROGRESS_CHANGED = f"(s.ticket_status IS DISTINCT FROM b.ticket_status OR {' OR '.join(_STAGE_CHANGE_CONDITIONS)})"

SUMMARY_SELECT_LIST = """client, ticket_id, vendor_name, ticket_status, ticket_comments, catalogue_associate,
    status_s, assignee_s, start_dt_s, closed_dt_s, no_of_products_s, no_of_categories_s,
    status_c, assignee_c, start_dt_c, closed_dt_c, no_of_products_c, no_of_categories_c,
    status_qc, assignee_qc, start_dt_qc, closed_date_qc,
    status_u, assignee_u, start_dt_u, uploaded_date_u, no_of_products_u, no_of_categories_u, insert_date"""

SYNCED_TICKET_TABLES = f"""
WITH batch AS ({ROUTED_BATCH}), stored AS ({STORED_TICKETS}),
written AS (
    SELECT b.* EXCLUDE (source_file, sheet_row, exported_at), {RUN_TIME} AS insert_date
    FROM batch b LEFT JOIN stored s ON s.table_name = b.table_name AND s.ticket_id = b.ticket_id
    WHERE s.ticket_id IS NULL OR {HAS_PROGRESS_CHANGED}
)
SELECT * FROM stored ANTI JOIN written USING (table_name, ticket_id)
WHERE table_name = 'work_completed' OR ticket_id NOT IN (SELECT ticket_id FROM batch WHERE ticket_status = 'Completed')
UNION ALL BY NAME SELECT * FROM written
"""

SYNC_TICKETS = f"SELECT table_name, {SUMMARY_SELECT_LIST} FROM ({SYNCED_TICKET_TABLES})"

EXPORT_ROUTE_CSVS = f"""
SELECT table_name AS route, lead_generation_dt, client, ticket_id, vendor_name, category, address_details, zip_code,
    website, e_mail_address, contact_number, gst_details, documents, comments_bd, remarks_bd, raw_qc_remarks,
    ticket_status, ticket_comments, ticket_assigned_dt, catalogue_associate, closed_dt_s, no_of_products_s, remarks_s,
    remarks_c, status_u, assignee_u, uploaded_date_u, no_of_products_u, no_of_categories_u, remarks_qc_u
FROM ({ROUTED_BATCH})
"""

_SUPPLIED_COLUMNS = (
    "ticket_status",
    "status_u",
    "uploaded_date_u",
    "no_of_products_u",
    "insert_date",
)

UPSERT_PARTIAL_COLUMNS = f"""
WITH batch AS (
    (SELECT * FROM work_in_progress LIMIT 0) UNION ALL BY NAME
    SELECT ticket_id, ticket_status, status_u, uploaded_date_u, no_of_products_u, {RUN_TIME} AS insert_date
    FROM ({ROUTED_BATCH}) WHERE table_name = 'work_in_progress'
)
SELECT action, {SUMMARY_SELECT_LIST} FROM (
    SELECT CASE WHEN b.ticket_id IS NULL THEN 'absent' WHEN s.ticket_id IS NULL THEN 'inserted'
                WHEN {HAS_PROGRESS_CHANGED} THEN 'updated' ELSE 'unchanged' END AS action,
        coalesce(s.ticket_id, b.ticket_id) AS ticket_id,
        {", ".join(f"if(action IN ('inserted', 'updated'), b.{name}, s.{name}) AS {name}" for name in _SUPPLIED_COLUMNS)},
        {", ".join(f"s.{name}" for name in TICKET_DETAIL_COLUMNS if name not in _SUPPLIED_COLUMNS)}
    FROM work_in_progress s FULL JOIN batch b ON s.ticket_id = b.ticket_id
)
"""


def _parse_person_sql(expr: str) -> str:
    return strip_sql(
        rf"regexp_replace({expr}, '{WHITESPACE_PATTERN}*\([^)\n]*\)', '', 'g')"
    )


LISTED_WORKBOOKS = f"""
SELECT name, time_created, updated,
    pieces[1] || '_' || strftime(updated, '%Y-%m-%d %H:%M:%S') AS file_id,
    pieces[1] AS filename,
    if(len(pieces) IN (2, 3), {_parse_person_sql("pieces[2]")}, 'Backend') AS qc_done_by,
    if(len(pieces) = 3, {_parse_person_sql("pieces[3]")}, 'Backend') AS uploaded_by,
    time_created::DATE AS create_date,
    updated::DATE AS modified_date,
    if(len(segments) > 1, split_part(segments[-2], '_', 1), 'Unknown') AS status,
    listed_at
FROM (
    SELECT *, string_split(name, '/') AS segments, string_split(replace(segments[-1], '.xlsx', ''), '$#$') AS pieces
    FROM bucket_objects WHERE suffix(name, '.xlsx')
)
"""

EXTRACT_FILE_METADATA = f"""
SELECT DISTINCT * EXCLUDE (listed_at) FROM ({LISTED_WORKBOOKS}) WHERE updated > {watermark_sql("file_tracker")}
"""

UPSERT_FILE_TRACKER = f"""
WITH applied AS (
    SELECT *, row_number() OVER turns AS turn, lag(status) OVER turns AS status_before,
        first_value(insert_date) OVER turns AS first_inserted
    FROM (SELECT * FROM file_tracker UNION ALL BY NAME ({EXTRACT_FILE_METADATA}))
    WINDOW turns AS (PARTITION BY file_id ORDER BY name NULLS FIRST, updated, time_created)
)
SELECT file_id, filename, qc_done_by, uploaded_by, create_date, modified_date, status,
    coalesce(first_inserted, {RUN_TIME}) AS insert_date
FROM applied WHERE turn = 1 OR status IS DISTINCT FROM status_before
QUALIFY turn = max(turn) OVER (PARTITION BY file_id)
"""

RESOLVED_FILE_VERSIONS = f"""
SELECT file_id, filename, qc_done_by, uploaded_by, create_date, modified_date, status
FROM (
    SELECT *, row_number() OVER turns AS turn FROM (SELECT DISTINCT * EXCLUDE (listed_at) FROM ({LISTED_WORKBOOKS}))
    WINDOW turns AS (PARTITION BY file_id ORDER BY name, updated, time_created)
    QUALIFY status IS DISTINCT FROM lag(status) OVER turns
)
QUALIFY turn = max(turn) OVER (PARTITION BY file_id)
"""

RECOVER_MISSED_OBJECTS = f"""
WITH passed AS (SELECT * FROM bucket_objects WHERE updated <= {watermark_sql("file_tracker")})
SELECT *, {RUN_TIME} AS insert_date
FROM (WITH bucket_objects AS (SELECT * FROM passed) {RESOLVED_FILE_VERSIONS}) ANTI JOIN file_tracker USING (file_id)
"""

SEEN_ASSOCIATES = f"""
SELECT DISTINCT ifnull(person, 'Unassigned') AS name
FROM (
    SELECT unnest([catalogue_associate, assignee_s, assignee_c, assignee_qc, assignee_u]) AS person
    FROM ({STORED_TICKETS})
)
WHERE regexp_matches(name, '[A-Za-z]')
"""

FIRST_TEAM_LINES = """
SELECT * FROM team_roster WHERE team_name IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY team_name)
"""

FIRST_ROSTER_LINES = """
SELECT associate_name, team_name FROM team_roster QUALIFY line_no = min(line_no) OVER (PARTITION BY associate_name)
"""

DIMENSION_MEMBERS = f"""
WITH stored AS (
    SELECT 'team' AS dimension, team_name AS name, team_lead, team_id AS stored_id FROM dim_teams
    UNION ALL SELECT 'client', client_name, NULL, client_id FROM dim_clients
    UNION ALL SELECT 'associate', associate_name, NULL, associate_id FROM dim_catalog_associates
), seen AS (
    SELECT 'team' AS dimension, team_name AS name, team_lead FROM ({FIRST_TEAM_LINES})
    UNION SELECT 'client', client, NULL FROM ({STORED_TICKETS})
    UNION SELECT 'associate', name, NULL FROM ({SEEN_ASSOCIATES})
)
SELECT * FROM stored
UNION ALL
SELECT *, NULL FROM seen
ANTI JOIN stored ON seen.dimension = stored.dimension AND seen.name IS NOT DISTINCT FROM stored.name
"""

ASSIGN_TEAMS = f"""
SELECT r.line_no, r.associate_name, r.team_name,
    CASE WHEN NOT EXISTS (FROM dim_catalog_associates a WHERE a.associate_name = r.associate_name)
            THEN 'unknown_associate'
         WHEN EXISTS (FROM team_roster e WHERE e.associate_name = r.associate_name AND e.line_no < r.line_no)
            THEN 'ignored'
         WHEN r.team_name IS NULL THEN 'no_team' ELSE 'assigned' END AS outcome,
    r.team_name IS NOT NULL AND t.team_id IS NULL AS new_team,
    if(new_team, f.team_lead, t.team_lead) AS team_lead
FROM team_roster r
LEFT JOIN dim_teams t ON t.team_name = r.team_name
LEFT JOIN ({FIRST_TEAM_LINES}) f ON f.team_name = r.team_name
"""

STAGE_LIST = """
SELECT * FROM (VALUES
    (1, 'S', 'Scrapped', 'green'), (2, 'C', 'Cleaned', 'black'),
    (3, 'QC', 'Quality-Check', 'blue'), (4, 'U', 'Upload', 'purple')
) stages (stage_order, stage, stage_name, stage_color)
"""

STATUS_LIST = """
SELECT *, ticket_status_id IN (3, 4, 5, 7, 10) AS is_final FROM (VALUES
    (1, 'In-progress'), (2, 'On Hold'), (3, 'Rejected'), (4, 'Repeated'), (5, 'Completed'), (6, 'To Do'),
    (7, 'Website Not Found'), (8, 'To Do (Services)'), (9, 'To Do (Mapping)'), (10, 'Products details not found')
) statuses (ticket_status_id, ticket_status)
"""

NAMED_STAGE_ROWS = rf"""
SELECT table_name AS source_table, insert_date, ticket_id, vendor_name, client AS client_name,
    if(trim(person, ' ') <> '', trim(person, ' '), 'Unassigned') AS associate_name,
    stage_order,
    array_to_string(
        list_transform(regexp_extract_all(lower(typed), '[\pL\pN]+|[^\pL\pN]+'), lambda run: upper(run[1]) || run[2:]),
        ''
    ) AS stage_status,
    ticket_status_id AS ticstatus_id, start_date, if(closed {IN_CALENDAR}, closed, NULL) AS closed_date,
    no_of_products, no_of_categories, TRY_CAST((closed - start_date) * 24 AS DECIMAL(8, 2)) AS duration_hrs
FROM (
    SELECT *,
        [catalogue_associate, assignee_c, assignee_qc, assignee_u][stage_order] AS person,
        [status_s, status_c, status_qc, status_u][stage_order] AS typed,
        [start_dt_s, start_dt_c, start_dt_qc, start_dt_u][stage_order] AS start_date,
        [closed_dt_s, closed_dt_c, closed_date_qc, uploaded_date_u][stage_order] AS closed,
        [no_of_products_s, no_of_products_c, no_of_products_u, no_of_products_u][stage_order] AS no_of_products,
        [no_of_categories_s, no_of_categories_c, no_of_categories_u, no_of_categories_u][stage_order]
            AS no_of_categories
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_order FROM ({STORED_TICKETS}))
) LEFT JOIN ({STATUS_LIST}) USING (ticket_status)
"""

STAGE_VALUES = """stage_order, stage_status, ticstatus_id, start_date, closed_date,
    no_of_products, no_of_categories, duration_hrs"""

STAGE_ROWS = f"""
SELECT source_table, ticket_id, vendor_name, client_id, associate_id, {STAGE_VALUES}, insert_date
FROM ({NAMED_STAGE_ROWS})
LEFT JOIN dim_clients USING (client_name) LEFT JOIN dim_catalog_associates USING (associate_name)
"""

STAGE_DELTA_ROWS = f"""
SELECT * EXCLUDE (insert_date) FROM ({STAGE_ROWS})
WHERE insert_date > (SELECT last_loaded_at FROM etl_metadata WHERE table_name = source_table)
"""

OVERRIDDEN_STATUS = """if(
    ticstatus_id IS NOT NULL AND vendor_name IN (SELECT filename FROM file_tracker WHERE status = 'Success'),
    5, ticstatus_id
)"""

UPDATED_FACTS = f"""
SELECT * REPLACE ({OVERRIDDEN_STATUS} AS ticstatus_id) FROM (
    SELECT first_value(fact_id) OVER loads AS stored_fact_id, ticket_id,
        first_value(vendor_name) OVER loads AS vendor_name, client_id, associate_id, {STAGE_VALUES}, last_updated_at
    FROM (
        SELECT * FROM fact_catalog_activity
        UNION ALL BY NAME SELECT *, {RUN_TIME} AS last_updated_at FROM ({STAGE_DELTA_ROWS})
    )
    WINDOW loads AS (PARTITION BY ticket_id, stage_order ORDER BY source_table NULLS FIRST)
    QUALIFY lead(ticket_id) OVER loads IS NULL
)
"""

REBUILT_FACTS = f"""
SELECT * REPLACE ({OVERRIDDEN_STATUS} AS ticstatus_id) FROM (
    SELECT ticket_id, first_value(vendor_name) OVER loads AS vendor_name, client_name,
        known.name AS associate_name, {STAGE_VALUES}
    FROM ({NAMED_STAGE_ROWS}) stages LEFT JOIN ({SEEN_ASSOCIATES}) known ON known.name = stages.associate_name
    WINDOW loads AS (PARTITION BY ticket_id, stage_order ORDER BY source_table)
    QUALIFY lead(ticket_id) OVER loads IS NULL
)
"""

RECONCILE_WITH_FILES = f"""
SELECT fact_id, ticket_id, stage_order, stage_status, old_status_id, new_status_id AS ticstatus_id,
    old_status_id IS DISTINCT FROM new_status_id AS changed, last_updated_at
FROM (SELECT *, ticstatus_id AS old_status_id, {OVERRIDDEN_STATUS} AS new_status_id FROM fact_catalog_activity)
"""

CALENDAR_DAYS = """
SELECT date_id, day(date_id)::INT AS day, month(date_id)::INT AS month, year(date_id)::INT AS year,
    strftime(date_id, '%Y-%m') AS month_year, 'Q' || quarter(date_id) AS quarter,
    weekofyear(date_id)::INT AS week, dayname(date_id) AS day_of_week
FROM (SELECT DATE '2022-05-01' + range::INT AS date_id FROM range(3167))
"""

KPI_TABLE = f"""
SELECT fact_id, ticket_id, clients.client_id, client_name, people.associate_id, people.associate_name,
    team_id, teams.team_name, team_lead, stage, stage_name, stage_order, stage_status,
    ticket_status_id, ticket_status, is_final,
    date_id AS closed_date_id, day, month, year, month_year, quarter, week, day_of_week,
    no_of_products, no_of_categories, duration_hrs, start_date, closed_date AS closed_date_actual, last_updated_at
FROM fact_catalog_activity
LEFT JOIN ({STAGE_LIST}) USING (stage_order)
LEFT JOIN ({STATUS_LIST}) ON ticket_status_id = ticstatus_id
LEFT JOIN ({CALENDAR_DAYS}) ON date_id = closed_date
LEFT JOIN dim_clients clients USING (client_id)
LEFT JOIN dim_catalog_associates people USING (associate_id)
LEFT JOIN ({FIRST_ROSTER_LINES}) USING (associate_name)
LEFT JOIN dim_teams teams USING (team_name)
"""

CLIENT_REPORT_MANIFEST = f"""
SELECT client_id, client_name, count(*) AS row_count, count(DISTINCT ticket_id) AS tickets,
    min(closed_date_actual) AS first_closed, max(closed_date_actual) AS last_closed
FROM ({KPI_TABLE}) GROUP BY ALL
"""

SEED_LOOKUPS = f"""
SELECT 'stage' AS lookup, stage_order AS id, stage AS code, stage_name AS name, stage_color AS color,
    NULL::BOOLEAN AS is_final,
    (SELECT count(*) FROM fact_catalog_activity f WHERE f.stage_order = s.stage_order) AS facts
FROM ({STAGE_LIST}) s
UNION ALL
SELECT 'ticket_status', ticket_status_id, NULL, ticket_status, NULL, is_final,
    (SELECT count(*) FROM fact_catalog_activity WHERE ticstatus_id = ticket_status_id)
FROM ({STATUS_LIST})
"""

DATE_DIMENSION = f"""
SELECT *, (SELECT count(*) FROM fact_catalog_activity WHERE closed_date = date_id) AS closed_facts
FROM ({CALENDAR_DAYS})
"""

INIT_WAREHOUSE = """
SELECT 'work_completed' AS table_name, false AS created, 64 AS column_count, count(*) AS row_count FROM work_completed
UNION ALL SELECT 'work_in_progress', false, 64, count(*) FROM work_in_progress
UNION ALL SELECT 'file_tracker', false, 8, count(*) FROM file_tracker
UNION ALL SELECT 'fact_catalog_activity', false, 14, count(*) FROM fact_catalog_activity
UNION ALL SELECT 'dim_clients', false, 2, count(*) FROM dim_clients
UNION ALL SELECT 'dim_catalog_associates', false, 2, count(*) FROM dim_catalog_associates
UNION ALL SELECT 'dim_teams', false, 3, count(*) FROM dim_teams
UNION ALL SELECT 'etl_metadata', false, 2, 3 + count(*) FROM etl_metadata
    WHERE table_name NOT IN ('work_completed', 'work_in_progress', 'file_tracker')
UNION ALL VALUES
    ('dim_stages', true, 4, 4), ('dim_ticket_status', true, 3, 10),
    ('dim_dates', true, 8, 3167), ('associate_team_map', true, 2, 0)
"""

ADVANCE_WATERMARKS = f"""
SELECT marks.table_name, last_loaded_at AS old_mark,
    count(changed_at) AS pending_rows, max(changed_at) AS newest_pending,
    if(marks.table_name IN ('work_completed', 'work_in_progress'), {RUN_TIME}, coalesce(newest_pending, old_mark))
        AS new_mark
FROM etl_metadata marks LEFT JOIN (
    SELECT table_name, insert_date AS changed_at FROM ({STORED_TICKETS})
    UNION ALL SELECT 'file_tracker', updated FROM ({EXTRACT_FILE_METADATA})
) waiting ON waiting.table_name = marks.table_name AND changed_at > last_loaded_at
GROUP BY marks.table_name, last_loaded_at
"""

MIGRATION_OUTCOMES = f"""
WITH members AS (
    SELECT *, name IS NULL OR row_id = min(row_id) OVER (PARTITION BY table_name, name) AS admitted FROM (
        SELECT 'dim_clients' AS table_name, client_id AS row_id, client_name AS name FROM dim_clients
        UNION ALL SELECT 'dim_catalog_associates', associate_id, associate_name FROM dim_catalog_associates
        UNION ALL SELECT 'dim_teams', team_id, team_name FROM dim_teams
    )
), clients AS (FROM members WHERE admitted AND table_name = 'dim_clients'),
people AS (FROM members WHERE admitted AND table_name = 'dim_catalog_associates'),
referrers AS (
    SELECT 'team_roster' AS table_name, line_no AS row_id, [associate_name] AS natural_key, concat_ws(',',
        if(associate_name IS NULL, 'null_key', NULL),
        if(associate_name IS NOT NULL AND associate_name NOT IN (SELECT name FROM people), 'associate', NULL),
        if(team_name IS NOT NULL AND team_name NOT IN (SELECT team_name FROM dim_teams), 'team', NULL)) AS faults
    FROM team_roster
    UNION ALL SELECT 'fact_catalog_activity', fact_id, [ticket_id, stage_order::TEXT], concat_ws(',',
        if(client_id IS NOT NULL AND client_id NOT IN (SELECT row_id FROM clients), 'client', NULL),
        if(associate_id IS NOT NULL AND associate_id NOT IN (SELECT row_id FROM people), 'associate', NULL),
        if(stage_order NOT BETWEEN 1 AND 4, 'stage', NULL),
        if(ticstatus_id NOT BETWEEN 1 AND 10, 'status', NULL),
        if(closed_date NOT {IN_CALENDAR}, 'closed_date', NULL))
    FROM fact_catalog_activity
)
SELECT table_name, row_id, if(admitted, NULL, 'duplicate') AS violations, admitted FROM members
UNION ALL SELECT table_name, row_id,
    CASE WHEN faults <> '' THEN faults
         WHEN row_id > min(row_id) OVER (PARTITION BY table_name, natural_key, faults) THEN 'duplicate'
    END AS violations, violations IS NULL
FROM referrers
"""

FACTS_AFTER_TRANSFERS = f"""
SELECT fact_id, ticket_id, stage_order, client_name, people.associate_name, first_line.team_name AS previous_team,
    last_line.team_name, team_lead
FROM fact_catalog_activity
LEFT JOIN dim_clients USING (client_id)
LEFT JOIN dim_catalog_associates people USING (associate_id)
LEFT JOIN ({FIRST_ROSTER_LINES}) first_line USING (associate_name)
LEFT JOIN (
    SELECT associate_name, arg_max(team_name, line_no) AS team_name FROM team_roster GROUP BY associate_name
) last_line USING (associate_name)
LEFT JOIN (
    SELECT team_name, team_lead FROM (FROM dim_teams UNION ALL BY NAME FROM ({FIRST_TEAM_LINES}))
    QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY team_id NULLS LAST) = 1
) teams ON teams.team_name = last_line.team_name
"""
