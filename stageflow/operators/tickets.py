"""Deduplication, routing and change detection rules for tickets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.dates import timestamp_literal
from stageflow.functions.rows import RowAccessor, any_of, differs
from stageflow.functions.statuses import is_completed, status_or_default
from stageflow.functions.text import strip_white_space
from stageflow.operators.cleaning import accepted_rows, cast_and_fill
from stageflow.operators.constraints import require_columns
from stageflow.operators.dedupe import keep_last
from stageflow.operators.merge import (
    UpdateCondition,
    plan_upserts,
    filter_by_batch_keys,
)
from stageflow.schemas import (
    ABSENT_COLUMNS,
    REQUIRED_COLUMNS,
    SHEET_ORDER,
    TICKET_COLUMNS,
    WORK_COMPLETED,
    WORK_IN_PROGRESS,
)
from stageflow.workflow import STAGES

# The columns compared by ``is_real_change``.
PROGRESS_COLUMNS = (
    "ticket_status",
    *[column for stage in STAGES for column in (stage.status, stage.closed)],
)


def clean_ticket_keys(sheet: DataFrame) -> DataFrame:
    """Strip whitespace from ticket ids and drop rows with a null or empty id."""
    return sheet.withColumn("ticket_id", strip_white_space(F.col("ticket_id"))).filter(
        F.col("ticket_id") != ""
    )


def get_latest_valid_rows(sheet: DataFrame) -> DataFrame:
    """Return each ticket's last valid row in sheet order, with values still as strings."""
    return keep_last(
        clean_ticket_keys(accepted_rows(sheet)), ["ticket_id"], SHEET_ORDER
    )


def build_ticket_batch(sheet: DataFrame) -> DataFrame:
    """Build a load batch from a raw sheet: one cleaned row per ticket, preserving ``absent`` if present."""
    return cast_and_fill(get_latest_valid_rows(sheet).drop(*SHEET_ORDER))


def get_ticket_versions(sheet: DataFrame) -> DataFrame:
    """Deduplicate to the last row per ticket and export, so a ticket has at most one row for each export."""
    return keep_last(
        clean_ticket_keys(sheet),
        ["ticket_id", "exported_at"],
        ["source_file", "sheet_row"],
    )


def get_status_versions(sheet: DataFrame) -> DataFrame:
    """Return each ticket's status in each export of a raw sheet."""
    status = status_or_default(F.col("ticket_status")).alias("ticket_status")
    return get_ticket_versions(sheet).select("ticket_id", "exported_at", status)


def route_by_status(tickets: DataFrame) -> dict[str, DataFrame]:
    """Split tickets by status into one DataFrame per target table."""
    completed = is_completed(F.col("ticket_status"))
    return {
        WORK_COMPLETED: tickets.filter(completed),
        WORK_IN_PROGRESS: tickets.filter(~completed),
    }


def is_real_change(old: RowAccessor, new: RowAccessor) -> Column:
    """Check whether the ticket status changed, or any stage changed both its status and its closing date."""
    stage_changed = any_of(
        differs(old, new, stage.status) & differs(old, new, stage.closed)
        for stage in STAGES
    )
    return differs(old, new, "ticket_status") | stage_changed


def plan_ticket_upserts(
    target: DataFrame,
    batch: DataFrame,
    run_time: datetime,
    update_condition: UpdateCondition = is_real_change,
) -> DataFrame:
    """Plan upserts into a ticket table from a batch that may contain only a subset of the ticket columns.

    Inserted and updated rows get the run time as ``insert_date``, so the next fact load picks them up.
    """
    require_columns(batch, (*TICKET_COLUMNS, ABSENT_COLUMNS), REQUIRED_COLUMNS)
    source = batch.withColumn("insert_date", timestamp_literal(run_time))
    return plan_upserts(
        filter_by_batch_keys(target, batch, "ticket_id"),
        source,
        ["ticket_id"],
        update_condition,
    )


def get_current_tickets(completed: DataFrame, in_progress: DataFrame) -> DataFrame:
    """Return one row per stored ticket, preferring the in-progress row for reopened tickets."""
    return in_progress.unionByName(
        completed.join(in_progress.select("ticket_id"), "ticket_id", "left_anti")
    )
