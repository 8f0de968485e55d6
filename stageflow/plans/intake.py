"""Ticket sheet ingestion from decoded rows or raw workbooks. Invalid rows and files are quarantined."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.cleaning import FILLED_COLUMNS, clean_rows, rejected_rows
from stageflow.schemas import SHEET, SHEET_ORDER, TICKET_COLUMNS, WORKBOOKS
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table
from stageflow.sources.workbooks import (
    decode_workbooks,
    summarize_file_validation,
    get_rejected_files,
    extract_sheet_cells,
    extract_sheet_rows,
)

SNAPSHOT = "cleaned_sheet_csv"
QUARANTINED_ROWS = "quarantined_rows"
QUARANTINED_FILES = "quarantined_files"
QUARANTINE_KEYS = {
    QUARANTINED_ROWS: SHEET_ORDER,
    QUARANTINED_FILES: ("source_file", "modified_at"),
}


class IngestionResult(NamedTuple):
    """A raw ticket sheet and the rejected rows or files, keyed by quarantine table."""

    sheet: DataFrame
    set_aside: dict[str, DataFrame]


def ingest_sheet(sheet: DataFrame) -> IngestionResult:
    """Ingest decoded sheet rows."""
    return IngestionResult(sheet, {QUARANTINED_ROWS: rejected_rows(sheet)})


def ingest_workbooks(workbooks: DataFrame) -> IngestionResult:
    """Decode workbooks and ingest the rows of those that match the ticket schema."""
    blocks = decode_workbooks(workbooks)
    sheet, rejected = ingest_sheet(extract_sheet_rows(blocks))
    return IngestionResult(
        sheet, rejected | {QUARANTINED_FILES: get_rejected_files(blocks)}
    )


def quarantine(warehouse: Warehouse, set_aside: dict[str, DataFrame]) -> None:
    """Upsert rejected rows or files into their quarantine tables. Repeated rejections do not create duplicates."""
    upserts = [
        partial(warehouse.upsert, name, rejected, QUARANTINE_KEYS[name])
        for name, rejected in set_aside.items()
    ]
    warehouse.together(*upserts)


def record_intake(warehouse: Warehouse, intake: IngestionResult) -> DataFrame:
    """Quarantine rejected input, overwrite the CSV snapshot of the cleaned rows, and return those rows."""
    cleaned = clean_rows(intake.sheet)
    warehouse.together(
        partial(quarantine, warehouse, intake.set_aside),
        partial(warehouse.export, SNAPSHOT, cleaned),
    )
    return cleaned


def _get_filled_columns_with(*extra_columns: str) -> list[str]:
    return [
        name for name in TICKET_COLUMNS if name in (*FILLED_COLUMNS, *extra_columns)
    ]


def clean_ticket_sheet(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast sheet rows and fill missing values, snapshot all columns, and return the filled columns."""
    intake = ingest_sheet(read_table(spark, data_dir, SHEET))
    cleaned = record_intake(
        open_target_warehouse(spark, data_dir, warehouse_dir), intake
    )
    return cleaned.select(
        "source_file",
        "sheet_row",
        *_get_filled_columns_with("client", "ticket_id", "remarks_s")
    )


def import_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine raw workbooks into one cleaned sheet, snapshot all columns, and return the filled columns."""
    intake = ingest_workbooks(read_table(spark, data_dir, WORKBOOKS))
    cleaned = record_intake(
        open_target_warehouse(spark, data_dir, warehouse_dir), intake
    )
    return cleaned.select(
        "source_file",
        "sheet_row",
        "exported_at",
        *_get_filled_columns_with("ticket_id", "vendor_name")
    )


def read_workbook_sheet(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the cells of each workbook's ticket sheet, and quarantine files whose sheet cannot be read."""
    blocks = decode_workbooks(read_table(spark, data_dir, WORKBOOKS))
    unreadable_files = get_rejected_files(blocks.filter(F.col("fault").isNotNull()))
    quarantine(
        open_target_warehouse(spark, data_dir, warehouse_dir),
        {QUARANTINED_FILES: unreadable_files},
    )
    return extract_sheet_cells(blocks)


def validate_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the validation result for each workbook, and quarantine the invalid ones."""
    blocks = decode_workbooks(read_table(spark, data_dir, WORKBOOKS), keep_cells=False)
    quarantine(
        open_target_warehouse(spark, data_dir, warehouse_dir),
        {QUARANTINED_FILES: get_rejected_files(blocks)},
    )
    return summarize_file_validation(blocks)
