"""Parse dates and counts from sheet cell text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: a text date such as 5-Jan-24, a native date cell, and a count.
TEXT_DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"
NATIVE_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
COUNT_PATTERN = r"\A-?[0-9]{1,9}([.][0-9]+)?\z"

# Two-digit years at or above this value are interpreted as 19xx.
CENTURY_PIVOT = "69"


def parse_date(cell: Column) -> Column:
    """Parse a cell as a date. Return null for whitespace padding, invalid dates and unsupported formats."""
    century_shift = F.when(F.substring(cell, -2, 2) >= CENTURY_PIVOT, -1200).otherwise(
        0
    )
    text_date = F.add_months(F.try_to_date(cell, "d-MMM-yy"), century_shift)
    native_date = F.substring(cell, 1, 10).try_cast("date")
    return F.when(cell.rlike(TEXT_DATE_PATTERN), text_date).when(
        cell.rlike(NATIVE_DATE_PATTERN), native_date
    )


def is_bad_count(cell: Column) -> Column:
    """Check whether a cell contains an invalid count. Null and empty cells return false, never null."""
    return cell.isNotNull() & (cell != "") & ~cell.rlike(COUNT_PATTERN)


def parse_count(cell: Column) -> Column:
    """Parse an already validated count, truncating toward zero. Missing values default to 0."""
    return F.coalesce(F.substring_index(cell, ".", 1).try_cast("int"), F.lit(0))
