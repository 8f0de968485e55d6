"""Synchronize the in-progress and completed ticket tables with the ticket sheet."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import timestamp_literal
from stageflow.operators.cleaning import accepted_rows, cast_and_fill
from stageflow.operators.constraints import conform_to_schema
from stageflow.operators.dedupe import keep_last
from stageflow.operators.merge import ACTION, filter_changed_rows
from stageflow.operators.successive import number_versions, compute_sequential_changes
from stageflow.operators.tickets import (
    clean_ticket_keys,
    route_by_status,
    build_ticket_batch,
    plan_ticket_upserts,
)
from stageflow.operators.unions import union_with_source_label
from stageflow.plans.intake import (
    quarantine,
    record_intake,
    ingest_sheet,
    ingest_workbooks,
)
from stageflow.plans.marks import queue_for_reload, read_all_watermarks
from stageflow.schemas import (
    ABSENT_COLUMNS,
    PERSON_COLUMNS,
    SHEET,
    SHEET_ORDER,
    TICKET_COLUMNS,
    TICKET_SCHEMA,
    TICKET_TABLES,
    WORK_COMPLETED,
    WORK_IN_PROGRESS,
    WORKBOOKS,
)
from stageflow.sources.csv_files import read_csv
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table
from stageflow.sources.workbooks import read_workbook_folder
from stageflow.workflow import DEFAULT_RUN_TIME, STAGES

ROUTE_EXPORTS = {name: f"{name}_csv" for name in TICKET_TABLES}

# Ticket columns included in job output: ownership and the progress of each stage.
_SUMMARY_COLUMN_SET = {
    "client",
    "ticket_id",
    "vendor_name",
    "ticket_status",
    "ticket_comments",
    *PERSON_COLUMNS,
}.union(
    *[
        (stage.status, stage.start, stage.closed, stage.products, stage.categories)
        for stage in STAGES
    ]
)
SUMMARY_COLUMNS = tuple(name for name in TICKET_COLUMNS if name in _SUMMARY_COLUMN_SET)

# Columns reported after a workbook merge, including ones that field offices often omit.
MERGE_REPORT_COLUMNS = (
    "client",
    "vendor_name",
    "gst_details",
    "remarks_bd",
    "ticket_status",
    "catalogue_associate",
    "status_s",
    "start_dt_s",
    "closed_dt_s",
    "no_of_products_s",
    "status_c",
    "assignee_c",
    "start_dt_c",
    "closed_dt_c",
    "no_of_products_c",
    "status_qc",
    "assignee_qc",
    "start_dt_qc",
    "closed_date_qc",
    "status_u",
    "assignee_u",
    "start_dt_u",
    "uploaded_date_u",
    "no_of_products_u",
    "no_of_categories_u",
    "insert_date",
)

# Columns reported by the upload desk.
UPLOAD_PROGRESS_COLUMNS = (
    "ticket_id",
    "ticket_status",
    "status_u",
    "uploaded_date_u",
    "no_of_products_u",
)

# Columns returned after a CSV round trip: the free text most prone to corruption, plus a sample of each data type.
READ_BACK_COLUMNS = (
    "lead_generation_dt",
    "client",
    "ticket_id",
    "vendor_name",
    "category",
    "address_details",
    "zip_code",
    "website",
    "e_mail_address",
    "contact_number",
    "gst_details",
    "documents",
    "comments_bd",
    "remarks_bd",
    "raw_qc_remarks",
    "ticket_status",
    "ticket_comments",
    "ticket_assigned_dt",
    "catalogue_associate",
    "closed_dt_s",
    "no_of_products_s",
    "remarks_s",
    "remarks_c",
    "status_u",
    "assignee_u",
    "uploaded_date_u",
    "no_of_products_u",
    "no_of_categories_u",
    "remarks_qc_u",
)


def export_routes(warehouse: Warehouse, batch: DataFrame) -> None:
    """Overwrite each route's CSV export with its rows from the batch, even if there are none."""
    routes = route_by_status(
        conform_to_schema(batch.drop(ABSENT_COLUMNS), TICKET_SCHEMA)
    )
    warehouse.together(
        *[
            partial(warehouse.export, ROUTE_EXPORTS[name], df)
            for name, df in routes.items()
        ]
    )


def store_tickets(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    deletes: DataFrame | None = None,
) -> None:
    """Upsert changed tickets. Rows at or before the table's watermark are queued for reload into the fact table."""
    with warehouse.transaction():
        upserted = warehouse.upsert(table, changes, ["ticket_id"], deletes)
        if watermark := read_all_watermarks(warehouse).get(table):
            queue_for_reload(
                warehouse,
                table,
                upserted.filter(F.col("insert_date") <= timestamp_literal(watermark)),
            )


def load_tickets(warehouse: Warehouse, sheet: DataFrame, run_time: datetime) -> None:
    """Atomically upsert a raw sheet into both ticket tables as one batch and export its routes.

    Tickets completed in the batch are deleted from the in-progress table. Rows are never deleted from the
    completed table, so a reopened ticket appears in both.
    """
    batch = materialize(build_ticket_batch(sheet))
    routes = route_by_status(batch)

    def merge_table(table: str) -> None:
        changes = filter_changed_rows(
            plan_ticket_upserts(warehouse.read(table), routes[table], run_time)
        )
        store_tickets(
            warehouse,
            table,
            changes,
            routes[WORK_COMPLETED] if table == WORK_IN_PROGRESS else None,
        )

    warehouse.together(
        *[partial(merge_table, name) for name in TICKET_TABLES],
        partial(export_routes, warehouse, batch),
    )


def merge_in_turn(warehouse: Warehouse, versions: DataFrame) -> dict[str, DataFrame]:
    """Merge cleaned rows into both ticket tables in sheet order, as if each row were a separate batch.

    Each row must have an ``insert_date``. Returns each table's changed rows from ``compute_sequential_changes``.
    """
    numbered_versions = materialize(number_versions(versions), warehouse.spark)
    changes_by_table = {}

    def merge_table(table: str) -> None:
        existing = warehouse.read(table)
        changes_by_table[table], deletes = compute_sequential_changes(
            table, existing, numbered_versions
        )
        store_tickets(
            warehouse, table, changes_by_table[table].select(*existing.columns), deletes
        )

    warehouse.together(*[partial(merge_table, name) for name in TICKET_TABLES])
    return changes_by_table


def build_ticket_summary(warehouse: Warehouse) -> DataFrame:
    """Return the ``SUMMARY_COLUMNS`` of every stored ticket, with its table name and last-modified time."""
    tables = {
        name: warehouse.read(name).select(*SUMMARY_COLUMNS, "insert_date")
        for name in TICKET_TABLES
    }
    return union_with_source_label(tables, "table_name")


def sync_tickets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the whole sheet as one batch and return a summary of both ticket tables."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir, *TICKET_TABLES)
    sheet, quarantined = ingest_sheet(read_table(spark, data_dir, SHEET))
    warehouse.together(
        partial(load_tickets, warehouse, sheet, run_time),
        partial(quarantine, warehouse, quarantined),
    )
    return build_ticket_summary(warehouse)


def merge_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Merge workbooks into the ticket tables in the order they were saved, and return a report of both tables.

    Workbooks are read from ``workbook_dir`` if given, otherwise from the table in ``data_dir``. Each updates only
    the columns it contains. ``source_file`` is the workbook that last wrote a row, and ``kept_values`` counts the
    existing non-null values that write preserved because their columns were missing from the file.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *TICKET_TABLES, enforce_keys=True
    )
    workbooks = (
        read_workbook_folder(spark, workbook_dir)
        if workbook_dir
        else read_table(spark, data_dir, WORKBOOKS)
    )
    intake = ingest_workbooks(workbooks)
    latest_per_file = keep_last(
        clean_ticket_keys(accepted_rows(intake.sheet)),
        ["ticket_id", "source_file"],
        ["sheet_row"],
    )
    versions = materialize(cast_and_fill(latest_per_file))
    with warehouse.transaction():
        changes_by_table = merge_in_turn(
            warehouse, versions.withColumn("insert_date", timestamp_literal(run_time))
        )
        latest_rows = keep_last(versions, ["ticket_id"], SHEET_ORDER).drop(*SHEET_ORDER)
        warehouse.together(
            partial(record_intake, warehouse, intake),
            partial(export_routes, warehouse, latest_rows),
        )

    def read_with_lineage(table: str) -> DataFrame:
        lineage = changes_by_table[table].select(
            "ticket_id", "source_file", ABSENT_COLUMNS
        )
        return warehouse.read(table).join(lineage, "ticket_id", "left")

    non_null_columns = F.array(
        *[F.when(F.col(name).isNotNull(), name) for name in TICKET_COLUMNS]
    )
    preserved_count = F.array_size(
        F.array_intersect(ABSENT_COLUMNS, non_null_columns)
    ).alias("kept_values")
    tickets = union_with_source_label(
        {name: read_with_lineage(name) for name in TICKET_TABLES}, "table_name"
    )
    return tickets.select(
        "table_name", "ticket_id", "source_file", preserved_count, *MERGE_REPORT_COLUMNS
    )


def export_route_csvs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the latest row of each ticket to one CSV per route, and return the rows read back from the files."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    export_routes(
        warehouse, materialize(build_ticket_batch(read_table(spark, data_dir, SHEET)))
    )
    exports = {
        name: read_csv(spark, *warehouse.paths(ROUTE_EXPORTS[name]), TICKET_SCHEMA)
        for name in TICKET_TABLES
    }
    return union_with_source_label(exports, "route").select("route", *READ_BACK_COLUMNS)


def upsert_partial_columns(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    columns: Sequence[str] = UPLOAD_PROGRESS_COLUMNS,
) -> DataFrame:
    """Upsert a subset of sheet columns into the in-progress table and return each ticket with its merge action."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir, WORK_IN_PROGRESS)
    batch = route_by_status(build_ticket_batch(read_table(spark, data_dir, SHEET)))[
        WORK_IN_PROGRESS
    ]
    existing = warehouse.read(WORK_IN_PROGRESS)
    planned_upserts = materialize(
        plan_ticket_upserts(existing, materialize(batch.select(*columns)), run_time)
    )
    store_tickets(warehouse, WORK_IN_PROGRESS, filter_changed_rows(planned_upserts))
    merged = warehouse.read(WORK_IN_PROGRESS)
    with_actions = merged.join(
        planned_upserts.select("ticket_id", ACTION), "ticket_id", "left"
    ).fillna("absent", [ACTION])
    return with_actions.select(ACTION, *SUMMARY_COLUMNS, "insert_date")
