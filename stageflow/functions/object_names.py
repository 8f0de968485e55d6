"""Parse metadata from the object path of an uploaded workbook.

A typical path is ``catalog/<Status>_<batch>/<vendor>$#$<checker>$#$<uploader>.xlsx``.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.text import strip_white_space

# The bucket's naming convention, and defaults for missing path components.
EXTENSION = ".xlsx"
SEPARATOR = "$#$"
DEFAULT_PERSON = "Backend"
DEFAULT_FILE_STATUS = "Unknown"

BRACKETED_NOTE_PATTERN = r"(?U)\s*\([^)\n]*\)"


def is_workbook(path: Column) -> Column:
    """Check whether the path has the workbook extension (case-sensitive)."""
    return path.endswith(EXTENSION)


def _stem(path: Column) -> Column:
    return F.replace(F.substring_index(path, "/", -1), F.lit(EXTENSION), F.lit(""))


def file_vendor(path: Column) -> Column:
    """Extract the vendor from the file name, without normalizing it."""
    return F.substring_index(_stem(path), SEPARATOR, 1)


def normalize_person_name(name: Column) -> Column:
    """Strip parenthesized notes and surrounding whitespace from a name: ``Ann (2)`` becomes ``Ann``."""
    return strip_white_space(F.regexp_replace(name, BRACKETED_NOTE_PATTERN, ""))


def parse_checker_and_uploader(path: Column) -> dict[str, Column]:
    """Parse the checker and uploader. File names with over three parts are ambiguous, so both get the default."""
    parts = F.split(_stem(path), re.escape(SEPARATOR))
    valid_parts = F.when(F.size(parts) <= 3, parts)
    return {
        role: F.coalesce(
            normalize_person_name(F.get(valid_parts, position)), F.lit(DEFAULT_PERSON)
        )
        for position, role in enumerate(("qc_done_by", "uploaded_by"), start=1)
    }


def folder_status(path: Column) -> Column:
    """Extract the upload status: the parent folder's name up to the first underscore."""
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(path.contains("/"), F.substring_index(parent, "_", 1)).otherwise(
        DEFAULT_FILE_STATUS
    )


def file_version_id(path: Column, updated: Column) -> Column:
    """Build a file version ID from the vendor and the update timestamp, truncated to seconds."""
    return F.concat(
        file_vendor(path), F.lit("_"), F.substring_index(updated.cast("string"), ".", 1)
    )
