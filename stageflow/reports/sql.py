"""What the reports compute, stated plainly in DuckDB SQL. The tests compare the reports with it."""

from stageflow.plans.sql import (
    FIRST_ROSTER_LINES,
    IN_CALENDAR,
    KPI_TABLE,
    LOST_STATUSES_SQL,
    strip_sql,
)

DONE = "stage_status = 'Completed'"
UPLOAD = f"{DONE} AND stage_order = 4"
PRODUCTS_UPLOADED = (
    f"coalesce(sum(no_of_products) FILTER ({UPLOAD}), 0)::BIGINT AS products_uploaded"
)
TASK_TOTALS = f"""count(*) AS tasks, count(*) FILTER ({DONE}) AS done_tasks,
    count(*) FILTER ({UPLOAD}) AS uploads, {PRODUCTS_UPLOADED}"""
FILE_OUTCOMES = """count(*) FILTER (status = 'Success') AS success_files,
    count(*) FILTER (status = 'Failed') AS failed_files"""

CLIENT_FACTS = "fact_catalog_activity LEFT JOIN dim_clients USING (client_id)"

CURRENT_TICKETS = """
SELECT * FROM work_in_progress UNION ALL SELECT * FROM work_completed ANTI JOIN work_in_progress USING (ticket_id)
"""

SHEET_WITH_CLEAN_KEYS = f"""
SELECT * FROM (SELECT * REPLACE ({strip_sql("ticket_id")} AS ticket_id) FROM ticket_sheet) WHERE ticket_id <> ''
"""

TICKET_VERSIONS = f"""
SELECT *, coalesce(nullif(ticket_status, ''), 'In-progress') AS status FROM ({SHEET_WITH_CLEAN_KEYS})
QUALIFY row_number() OVER (PARTITION BY ticket_id, exported_at ORDER BY source_file DESC, sheet_row DESC) = 1
"""

CLIENT_KPIS = f"""
SELECT client_name, count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT ticket_id) FILTER (ticstatus_id = 5) AS completed_tickets,
    count(DISTINCT ticket_id) FILTER (ticstatus_id IN (1, 2, 6, 8, 9)) AS open_tickets,
    count(*) AS tasks, count(*) FILTER ({DONE}) AS done_tasks, done_tasks / tasks AS progress,
    count(*) FILTER ({UPLOAD}) AS uploads, {PRODUCTS_UPLOADED}
FROM {CLIENT_FACTS} GROUP BY client_name
"""

ASSOCIATE_KPIS = f"""
SELECT associate_name, tasks, done_tasks, done_tasks / tasks AS completion_rate, products,
    done_tasks / nullif(sum(done_tasks) OVER (), 0) AS contribution, avg_duration_hrs,
    (dense_rank() OVER (ORDER BY done_tasks DESC))::INT AS done_rank
FROM (
    SELECT associate_name, {TASK_TOTALS}, avg(duration_hrs)::DOUBLE AS avg_duration_hrs,
        coalesce(sum(no_of_products) FILTER ({DONE}), 0)::BIGINT AS products
    FROM fact_catalog_activity LEFT JOIN dim_catalog_associates USING (associate_id) GROUP BY associate_name
)
"""

TEAM_KPIS = f"""
SELECT team_name, team_lead, count(DISTINCT associate_name) AS associates, {TASK_TOTALS},
    coalesce(sum(duration_hrs) FILTER (duration_hrs > 0), 0)::DECIMAL(18, 2) AS total_hrs,
    coalesce(sum(no_of_products) FILTER (duration_hrs > 0), 0) / nullif(total_hrs, 0)::DOUBLE AS products_per_hr
FROM ({KPI_TABLE}) GROUP BY team_name, team_lead
"""

FILTER_KPIS = f"""
WITH tasks AS (
    SELECT *, client_name IN ('Pelandu Mart', 'Welevra Bazaar', 'Købrin Café, Inc.') AS key_client,
        associate_name IN ('Celadis Eskaken', 'Oskedon Kavidan', 'Zoëlin Márvek') AS key_associate,
        team_name IN ('Team Alder', 'Team Birch') AS key_team
    FROM ({KPI_TABLE})
), passing AS (
    SELECT 'none' AS setting, * FROM tasks
    UNION ALL SELECT 'clients', * FROM tasks WHERE key_client
    UNION ALL SELECT 'associates', * FROM tasks WHERE key_associate
    UNION ALL SELECT 'teams', * FROM tasks WHERE key_team
    UNION ALL SELECT 'all', * FROM tasks WHERE key_client AND key_associate AND key_team
)
SELECT setting, dashboard, name, count(DISTINCT ticket_id) AS tickets, {TASK_TOTALS}
FROM (
    SELECT *, unnest(['client', 'associate', 'team']) AS dashboard,
        unnest([client_name, associate_name, team_name]) AS name
    FROM passing
)
GROUP BY setting, dashboard, name
"""

KPI_FILTER_CUBE = f"""
SELECT grouping(client_name) = 0 AS by_client, grouping(associate_name) = 0 AS by_associate,
    grouping(team_name) = 0 AS by_team, client_name, associate_name, team_name,
    count(DISTINCT ticket_id) AS tickets, {TASK_TOTALS}
FROM ({KPI_TABLE}) GROUP BY CUBE (client_name, associate_name, team_name) HAVING count(*) > 0
"""

CLIENT_FILE_UPLOADS = f"""
SELECT client_name, count(DISTINCT vendor_name) AS vendors,
    count(DISTINCT vendor_name) FILTER (status = 'Success') AS confirmed_vendors,
    count(file_id) AS files, {FILE_OUTCOMES}, max(modified_date) AS last_file_date
FROM (SELECT DISTINCT client_name, vendor_name FROM {CLIENT_FACTS}) LEFT JOIN file_tracker ON filename = vendor_name
GROUP BY client_name
"""

TEAM_FILE_MANAGEMENT = f"""
SELECT *, failed_files / nullif(success_files + failed_files, 0) AS failure_rate,
    sum(failed_files) OVER team / nullif(sum(success_files + failed_files) OVER team, 0) AS team_failure_rate
FROM (
    SELECT team_name, person, role, count(*) AS files, count(DISTINCT filename) AS vendors, {FILE_OUTCOMES}
    FROM (
        SELECT *, unnest(['checker', 'uploader']) AS role, unnest([qc_done_by, uploaded_by]) AS person FROM file_tracker
    )
    LEFT JOIN ({FIRST_ROSTER_LINES}) ON associate_name = person
    GROUP BY team_name, person, role
)
WINDOW team AS (PARTITION BY team_name, role)
"""

VENDOR_FILE_COVERAGE = f"""
SELECT *, CASE
    WHEN tickets = 0 THEN 'no_ticket'
    WHEN completed_tickets > 0 AND success_files = 0 THEN 'completed_without_success'
    WHEN success_files > 0 AND completed_tickets = 0 THEN 'success_without_completion'
    WHEN success_files > 0 AND latest_status IS DISTINCT FROM 'Success' THEN 'success_overtaken'
    ELSE 'ok' END AS finding
FROM (
    SELECT vendor_name, count(ticket_id) AS tickets, count(*) FILTER (ticket_status = 'Completed') AS completed_tickets,
        count(file_id) AS files, count(*) FILTER (status = 'Success') AS success_files,
        first(status ORDER BY file_id DESC NULLS LAST) AS latest_status
    FROM (({CURRENT_TICKETS}) UNION ALL BY NAME SELECT filename AS vendor_name, file_id, status FROM file_tracker)
    WHERE vendor_name IS NOT NULL GROUP BY vendor_name
)
"""

UPLOAD_CONFIRMATION_LAG = """
SELECT ticket_id, vendor_name, uploaded_date_u, file_id, uploaded_by, modified_date,
    (modified_date - uploaded_date_u)::INT AS lag_days
FROM work_completed
LEFT JOIN file_tracker ON status = 'Success' AND filename = vendor_name AND modified_date >= uploaded_date_u
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY modified_date, file_id) = 1
"""

MONTHLY_TOP_ASSOCIATES = f"""
SELECT month_year, stage_order,
    (row_number() OVER (
        PARTITION BY month_year, stage_order ORDER BY done_tasks DESC, products DESC, associate_name
    ))::INT AS place,
    associate_name, done_tasks, products
FROM (
    SELECT strftime(closed_date, '%Y-%m') AS month_year, stage_order, associate_name,
        count(*) AS done_tasks, coalesce(sum(no_of_products), 0)::BIGINT AS products
    FROM fact_catalog_activity JOIN dim_catalog_associates USING (associate_id)
    WHERE {DONE} AND closed_date IS NOT NULL AND associate_name <> 'Unassigned' GROUP BY ALL
)
QUALIFY place <= 3
"""

CLIENT_MONTHLY_TREND = f"""
WITH uploads AS (
    SELECT *, date_trunc('month', closed_date) AS month FROM {CLIENT_FACTS} WHERE {UPLOAD} AND closed_date {IN_CALENDAR}
), months AS (
    SELECT client_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM uploads GROUP BY client_name
)
SELECT *, (sum(products) OVER history)::BIGINT AS products_to_date,
    products - lag(products) OVER history AS products_change,
    avg(uploads) OVER (PARTITION BY client_name ORDER BY month_year ROWS 2 PRECEDING) AS avg_uploads_3m
FROM (
    SELECT m.client_name, strftime(m.month, '%Y-%m') AS month_year,
        count(fact_id) AS uploads, coalesce(sum(no_of_products), 0)::BIGINT AS products
    FROM months m LEFT JOIN uploads u ON u.month = m.month AND u.client_name IS NOT DISTINCT FROM m.client_name
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY client_name ORDER BY month_year)
"""

CALENDAR_ROLLUP = f"""
SELECT level, period, stage_order, count(*) AS done_tasks,
    count(DISTINCT client_id) AS clients, count(DISTINCT associate_id) AS associates,
    coalesce(sum(no_of_products), 0)::BIGINT AS products, coalesce(sum(no_of_categories), 0)::BIGINT AS categories
FROM (
    SELECT *, unnest(['all', 'year', 'quarter', 'month', 'week', 'weekday']) AS level,
        unnest([
            'all', strftime(closed_date, '%Y'), year(closed_date) || '-Q' || quarter(closed_date),
            strftime(closed_date, '%Y-%m'), strftime(closed_date, '%G-W%V'), dayname(closed_date)
        ]) AS period
    FROM fact_catalog_activity WHERE {DONE} AND closed_date {IN_CALENDAR}
)
GROUP BY level, period, stage_order
"""

DAILY_STAGE_BACKLOG = """
WITH spans AS (
    SELECT stage_order, start_date, closed_date, count(*) AS tasks FROM fact_catalog_activity
    WHERE start_date IS NOT NULL AND if(closed_date IS NULL, duration_hrs IS NULL, closed_date >= start_date)
    GROUP BY ALL
)
SELECT date_id, stage_order,
    coalesce(sum(tasks) FILTER (start_date = date_id), 0)::BIGINT AS started,
    coalesce(sum(tasks) FILTER (closed_date = date_id), 0)::BIGINT AS closed,
    coalesce(sum(tasks) FILTER (start_date <= date_id AND coalesce(closed_date > date_id, true)), 0)::BIGINT AS backlog
FROM (
    SELECT generate_series::DATE AS date_id, unnest([1, 2, 3, 4]) AS stage_order
    FROM generate_series(DATE '2022-05-01', DATE '2025-06-30', INTERVAL 1 DAY)
) LEFT JOIN spans USING (stage_order)
GROUP BY date_id, stage_order
"""

STAGE_BOTTLENECKS = f"""
SELECT *, row_number() OVER (PARTITION BY client_name ORDER BY median_hrs DESC, p90_hrs DESC, stage_order) = 1
    AS is_bottleneck
FROM (
    SELECT client_name, stage_order, count(*) AS tasks,
        list_sort(list(duration_hrs))[(tasks + 1) // 2] AS median_hrs,
        list_sort(list(duration_hrs))[(9 * tasks + 9) // 10] AS p90_hrs
    FROM {CLIENT_FACTS} WHERE {DONE} AND duration_hrs >= 0 GROUP BY client_name, stage_order
)
"""

TICKET_LEAD_TIMES = """
SELECT category, year(uploaded_date_u) || '-Q' || quarter(uploaded_date_u) AS upload_quarter, count(*) AS tickets,
    avg(days) AS avg_days,
    quantile_cont(days::DOUBLE, 0.5) AS median_days, quantile_cont(days::DOUBLE, 0.9) AS p90_days,
    max(days)::INT AS max_days, avg((days <= 30)::INT) AS within_30_days
FROM (SELECT *, uploaded_date_u - lead_generation_dt AS days FROM work_completed) WHERE days >= 0 GROUP BY ALL
"""

OPEN_TICKET_AGING = f"""
SELECT client, ticket_status,
    CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
         WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
    count(*) AS tickets, (max(age) FILTER (age >= 0))::INT AS max_age_days,
    first(ticket_id ORDER BY age DESC, ticket_id) FILTER (age >= 0) AS oldest_ticket_id
FROM (SELECT *, DATE '2025-06-02' - coalesce(ticket_assigned_dt, lead_generation_dt) AS age FROM work_in_progress)
WHERE ticket_status IS NULL OR ticket_status <> 'Completed' AND ticket_status NOT IN {LOST_STATUSES_SQL}
GROUP BY ALL
"""

TEAM_MEMBERS = f"""
SELECT * FROM dim_catalog_associates JOIN ({FIRST_ROSTER_LINES}) USING (associate_name) WHERE team_name IS NOT NULL
"""

STAGE_HANDOFFS = f"""
WITH tasks AS (SELECT * FROM fact_catalog_activity LEFT JOIN ({TEAM_MEMBERS}) USING (associate_id))
SELECT from_stage, from_team, to_team, count(*) AS handoffs, count(*) FILTER (kept) AS same_person,
    count(*) FILTER (wait < 0) AS early_starts, avg(wait) FILTER (wait >= 0) AS avg_wait_days,
    (max(wait) FILTER (wait >= 0))::INT AS max_wait_days
FROM (
    SELECT a.stage_order AS from_stage, a.team_name AS from_team, b.team_name AS to_team,
        a.associate_id = b.associate_id AS kept, b.start_date - a.closed_date AS wait
    FROM tasks a JOIN tasks b ON b.ticket_id = a.ticket_id AND b.stage_order = a.stage_order + 1
)
WHERE wait IS NOT NULL GROUP BY ALL
"""

STAGE_FUNNEL = f"""
SELECT strftime(lead_generation_dt, '%Y-%m') AS lead_month, source, count(*) AS tickets,
    count(*) FILTER (s) AS scraped, count(*) FILTER (s AND c) AS cleaned,
    count(*) FILTER (s AND c AND qc) AS checked, count(*) FILTER (s AND c AND qc AND u) AS uploaded,
    count(*) FILTER (ticket_status = 'Completed') AS completed, count(*) FILTER (ticket_status IN {LOST_STATUSES_SQL}) AS lost,
    completed / tickets AS conversion
FROM (
    SELECT *, {", ".join(f"lower(trim(status_{code}, ' ')) = 'completed' AS {code}" for code in ("s", "c", "qc", "u"))}
    FROM ({CURRENT_TICKETS})
)
GROUP BY lead_month, source
"""

COMPLETION_CURVE = f"""
SELECT source, week, count(*) AS leads,
    count(*) FILTER (ticket_status = 'Completed' AND uploaded_date_u - lead_generation_dt BETWEEN 0 AND 7 * week)
        AS completed,
    completed / leads AS completed_share
FROM (SELECT *, unnest(generate_series(1, 26))::INT AS week FROM ({CURRENT_TICKETS}))
WHERE lead_generation_dt + 7 * week <= DATE '2025-06-02' GROUP BY source, week
"""

PRODUCT_YIELD = """
SELECT category, prod_type_s, count(*) AS tickets, sum(no_of_products_s)::BIGINT AS scraped,
    sum(no_of_products_c)::BIGINT AS cleaned, sum(no_of_products_u)::BIGINT AS uploaded,
    cleaned / scraped AS clean_yield, uploaded / scraped AS upload_yield,
    coalesce(sum(TRY_CAST(reupload_master_products_count AS BIGINT)) FILTER (readable), 0)::BIGINT AS reuploaded,
    count(*) FILTER (NOT readable) AS unreadable_reuploads
FROM (SELECT *, regexp_full_match(reupload_master_products_count, ' *[0-9]{1,9} *') AS readable FROM work_completed)
WHERE no_of_products_s > 0 AND no_of_products_c > 0 AND no_of_products_u > 0
GROUP BY category, prod_type_s
"""

TICKET_STATUS_HISTORY = f"""
WITH flagged AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY ticket_id ORDER BY exported_at) AS starts_spell
    FROM ({TICKET_VERSIONS})
), spells AS (
    SELECT ticket_id, spell_no, status, min(exported_at) AS valid_from, count(*) AS exports
    FROM (
        SELECT *, (sum(starts_spell::INT) OVER (PARTITION BY ticket_id ORDER BY exported_at))::INT AS spell_no
        FROM flagged
    )
    GROUP BY ALL
)
SELECT ticket_id, spell_no, status AS ticket_status, lag(status) OVER history AS previous_status,
    valid_from, lead(valid_from) OVER history AS valid_to, exports
FROM spells WINDOW history AS (PARTITION BY ticket_id ORDER BY spell_no)
"""

ASSOCIATE_PEAK_LOAD = """
WITH tasks AS (
    SELECT * FROM fact_catalog_activity JOIN dim_catalog_associates USING (associate_id) WHERE closed_date >= start_date
), days AS (
    SELECT associate_id, day, count(*) AS held,
        day - (row_number() OVER (PARTITION BY associate_id ORDER BY day))::INT AS streak
    FROM (SELECT associate_id, unnest(generate_series(start_date, closed_date, INTERVAL 1 DAY))::DATE AS day FROM tasks)
    GROUP BY associate_id, day
)
SELECT * FROM (SELECT associate_id, associate_name, count(*) AS tasks FROM tasks GROUP BY ALL)
JOIN (
    SELECT associate_id, max(held) AS peak_tasks, first(day ORDER BY held DESC, day) AS peak_day,
        count(*) AS busy_days, max(streak_days) AS longest_streak
    FROM (SELECT *, count(*) OVER (PARTITION BY associate_id, streak) AS streak_days FROM days) GROUP BY associate_id
) USING (associate_id)
"""

OPEN_TASKS = """
SELECT * FROM fact_catalog_activity WHERE ticstatus_id IN (1, 2, 6, 8, 9) AND stage_status IS DISTINCT FROM 'Completed'
"""

TEAM_WORKLOAD_BALANCE = f"""
SELECT *, avg(open_tasks) OVER team AS team_avg, open_tasks / nullif(sum(open_tasks) OVER team, 0) AS team_share,
    greatest(open_tasks - ceil(avg(open_tasks) OVER team), 0)::BIGINT AS surplus
FROM (
    SELECT team_name, associate_id, associate_name, count(fact_id) AS open_tasks, min(start_date) AS oldest_start
    FROM ({TEAM_MEMBERS}) LEFT JOIN ({OPEN_TASKS}) USING (associate_id) GROUP BY ALL
)
WINDOW team AS (PARTITION BY team_name)
"""
