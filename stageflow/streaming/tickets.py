"""Streaming jobs for sheet exports and workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.measures import sum_columns
from stageflow.functions.statuses import is_completed, is_lost, route
from stageflow.functions.text import empty_to_null
from stageflow.operators.cleaning import accepted_rows, clean_rows, cast_and_fill
from stageflow.operators.merge import filter_superseding_rows, filter_by_batch_keys
from stageflow.operators.tickets import clean_ticket_keys, get_ticket_versions
from stageflow.plans.intake import quarantine, ingest_sheet, ingest_workbooks
from stageflow.plans.tickets import SUMMARY_COLUMNS, merge_in_turn, build_ticket_summary
from stageflow.schemas import SHEET, SHEET_ORDER, TICKET_TABLES, WORKBOOKS
from stageflow.sources.warehouse import Warehouse, open_target_warehouse
from stageflow.streaming.runner import process_available_batches, read_stream

LATEST_WORKBOOK_ROWS = "newest_workbook_rows"
TICKET_STATES = "ticket_standings"
CLIENT_PROGRESS = "client_progress"


def _sync_exports(warehouse: Warehouse, sheet: DataFrame) -> None:
    versions = cast_and_fill(get_ticket_versions(accepted_rows(sheet))).withColumn(
        "insert_date", F.col("exported_at")
    )
    rejected = ingest_sheet(sheet).set_aside
    warehouse.together(
        partial(merge_in_turn, warehouse, versions),
        partial(quarantine, warehouse, rejected),
    )


def stream_ticket_sync(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update both ticket tables from complete exports arriving in chronological order.

    Each export is a separate load that uses its export time as the run time, even if several share a micro-batch.
    """
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir, *TICKET_TABLES)
    process_available_batches(
        read_stream(spark, data_dir, SHEET), warehouse, "ticket_sync", _sync_exports
    )
    return build_ticket_summary(warehouse)


def _upsert_latest_rows(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Upsert and return the latest row per ticket, ignoring late-arriving rows older than the stored one."""
    latest = filter_superseding_rows(
        warehouse.read_or_empty(table, rows),
        rows,
        "ticket_id",
        list(map(F.desc, SHEET_ORDER)),
    )
    return warehouse.upsert(table, latest, ["ticket_id"])


def _ingest_workbook_batch(warehouse: Warehouse, workbooks: DataFrame) -> None:
    sheet, rejected = ingest_workbooks(workbooks)
    quarantine(warehouse, rejected)
    _upsert_latest_rows(
        warehouse, LATEST_WORKBOOK_ROWS, clean_ticket_keys(clean_rows(sheet))
    )


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and clean incoming workbooks, store the latest row per ticket, and return it with its route."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    process_available_batches(
        read_stream(spark, data_dir, WORKBOOKS, files_per_batch),
        warehouse,
        LATEST_WORKBOOK_ROWS,
        _ingest_workbook_batch,
    )
    output_columns = [
        name
        for name in SUMMARY_COLUMNS
        if name not in ("ticket_comments", "assignee_s")
    ]
    destination = route(F.col("ticket_status")).alias("route")
    return warehouse.read(LATEST_WORKBOOK_ROWS).select(
        destination, "source_file", "sheet_row", "exported_at", *output_columns
    )


def _signed_counts(ticket_states: DataFrame, sign: int) -> DataFrame:
    completed = is_completed(F.col("ticket_status"))
    lost = is_lost(F.col("ticket_status"))
    conditions = {
        "tickets": F.lit(True),
        "completed": completed,
        "lost": lost,
        "still_open": ~completed & ~lost,
    }
    return ticket_states.select(
        "client",
        *[
            (sign * condition.cast("bigint")).alias(name)
            for name, condition in conditions.items()
        ]
    )


def _update_progress_counts(warehouse: Warehouse, rows: DataFrame) -> None:
    """Add the new ticket states to the stored counts and subtract the states they supersede."""
    previous = warehouse.read_or_empty(TICKET_STATES, rows)
    latest = _upsert_latest_rows(warehouse, TICKET_STATES, rows)
    deltas = _signed_counts(latest, 1).union(
        _signed_counts(filter_by_batch_keys(previous, latest, "ticket_id"), -1)
    )
    combined = warehouse.read_or_empty(CLIENT_PROGRESS, deltas).unionByName(deltas)
    warehouse.write(
        CLIENT_PROGRESS,
        combined.groupBy("client")
        .agg(*sum_columns(*deltas.columns[1:]))
        .filter("tickets > 0"),
    )


def stream_client_progress(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ticket counts per client, adjusting them when a ticket's status or client changes."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    rows = clean_ticket_keys(
        read_stream(spark, data_dir, SHEET, files_per_batch)
    ).select(
        "ticket_id",
        *SHEET_ORDER,
        empty_to_null(F.col("client")).alias("client"),
        "ticket_status"
    )
    process_available_batches(rows, warehouse, CLIENT_PROGRESS, _update_progress_counts)
    return warehouse.read(CLIENT_PROGRESS)
