"""Cast raw ticket sheets to typed rows and fill missing values. None of these transformations shuffle.

Every rule skips columns that are missing from the sheet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.cells import is_bad_count, parse_count, parse_date
from stageflow.functions.rows import any_of
from stageflow.functions.text import empty_to_null
from stageflow.schemas import (
    ABSENT_COLUMNS,
    COUNT_COLUMNS,
    MILESTONE_COLUMNS,
    STATUS_COLUMNS,
    TEXT,
    TICKET_TYPES,
)
from stageflow.workflow import DEFAULT_STATUS

# The assignment date cannot be inferred from a later milestone, so it is never backfilled.
BACKFILL_EXCLUDED_COLUMN = "ticket_assigned_dt"
FILLED_COLUMNS = (*MILESTONE_COLUMNS, *STATUS_COLUMNS, *COUNT_COLUMNS)


def _existing_columns(sheet: DataFrame, names) -> list[str]:
    columns = set(sheet.columns)
    return [name for name in names if name in columns]


def normalize_nulls(sheet: DataFrame) -> DataFrame:
    """Replace empty strings in the text columns with null."""
    text_columns = _existing_columns(
        sheet, [name for name, dtype in TICKET_TYPES.items() if dtype == TEXT]
    )
    return sheet.withColumns(
        {name: empty_to_null(F.col(name)) for name in text_columns}
    )


def parse_dates(sheet: DataFrame) -> DataFrame:
    """Parse the milestone columns as dates; unparseable values become null."""
    return sheet.withColumns(
        {
            name: parse_date(F.col(name))
            for name in _existing_columns(sheet, MILESTONE_COLUMNS)
        }
    )


def backfill_milestones(sheet: DataFrame) -> DataFrame:
    """Backfill each missing milestone from the next non-null one in its row, since it was reached by then."""
    milestones = _existing_columns(sheet, MILESTONE_COLUMNS)
    filled = {
        name: F.coalesce(*milestones[i:])
        for i, name in enumerate(milestones)
        if name != BACKFILL_EXCLUDED_COLUMN
    }
    return sheet.withColumns(filled)


def fill_statuses(sheet: DataFrame) -> DataFrame:
    """Default missing ticket and stage statuses to in progress."""
    return sheet.fillna(DEFAULT_STATUS, _existing_columns(sheet, STATUS_COLUMNS))


def fill_counts(sheet: DataFrame) -> DataFrame:
    """Parse the count columns as integers, defaulting missing values to 0."""
    return sheet.withColumns(
        {
            name: parse_count(F.col(name))
            for name in _existing_columns(sheet, COUNT_COLUMNS)
        }
    )


def keep_absent_columns_null(sheet: DataFrame) -> DataFrame:
    """When source schemas differ, reset filled columns to null for rows whose source file lacks them."""
    if ABSENT_COLUMNS not in sheet.columns:
        return sheet
    masked_columns = {
        name: F.when(~F.array_contains(ABSENT_COLUMNS, name), F.col(name))
        for name in FILLED_COLUMNS
    }
    return sheet.withColumns(masked_columns)


def has_invalid_count(sheet: DataFrame) -> Column:
    """Return a predicate for rows that must be rejected because a count is not numeric."""
    return any_of(
        is_bad_count(F.col(name)) for name in _existing_columns(sheet, COUNT_COLUMNS)
    )


def accepted_rows(sheet: DataFrame) -> DataFrame:
    """Filter out the ``rejected_rows``, leaving values as raw strings."""
    return sheet.filter(~has_invalid_count(sheet))


def cast_and_fill(valid_df: DataFrame) -> DataFrame:
    """Apply all cleaning rules. They work row by row, so rows that will be discarded can be dropped first."""
    return (
        valid_df.transform(normalize_nulls)
        .transform(parse_dates)
        .transform(backfill_milestones)
        .transform(fill_statuses)
        .transform(fill_counts)
        .transform(keep_absent_columns_null)
    )


def clean_rows(sheet: DataFrame) -> DataFrame:
    """Return the accepted rows with types cast and missing values filled."""
    return cast_and_fill(accepted_rows(sheet)).drop(ABSENT_COLUMNS)


def rejection_reason(sheet: DataFrame) -> Column:
    """Build an error message listing a row's invalid count columns and their values."""
    errors = [
        F.when(
            is_bad_count(F.col(name)), F.concat(F.lit(f"{name} is not a count: "), name)
        )
        for name in _existing_columns(sheet, COUNT_COLUMNS)
    ]
    return F.concat_ws("; ", *errors)


def rejected_rows(sheet: DataFrame) -> DataFrame:
    """Return the source location and rejection ``reason`` of each row with an invalid count."""
    reason = rejection_reason(sheet).alias("reason")
    return sheet.filter(has_invalid_count(sheet)).select(
        "source_file", "sheet_row", "exported_at", "ticket_id", reason
    )
