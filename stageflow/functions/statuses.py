"""Business rules for ticket and task statuses and names. A task is one stage of one ticket (a fact table row)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.text import empty_to_null
from stageflow.schemas import WORK_COMPLETED, WORK_IN_PROGRESS
from stageflow.workflow import (
    COMPLETED,
    DEFAULT_STATUS,
    FILE_FAILED,
    FILE_SUCCESS,
    LOST_STATUSES,
    OPEN_STATUS_IDS,
    UNASSIGNED,
    UPLOAD_STAGE,
)


def decode(code: Column, mapping: Mapping) -> Column:
    """Look up a code in a small static mapping without a join, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), code
    )


def status_or_default(status: Column) -> Column:
    """Replace a null or empty status with the default."""
    return F.when(status != "", status).otherwise(DEFAULT_STATUS)


def is_completed(status: Column) -> Column:
    """Check whether a status is exactly ``Completed``. Never returns null."""
    return status.eqNullSafe(COMPLETED)


def is_lost(status: Column) -> Column:
    """Check whether a ticket was closed without being completed. Never returns null."""
    return status.isNotNull() & status.isin(*LOST_STATUSES)


def route(status: Column) -> Column:
    """Return the target ticket table. Every non-completed status, including rejected, routes to in-progress."""
    return F.when(is_completed(status), WORK_COMPLETED).otherwise(WORK_IN_PROGRESS)


def associate_key(person: Column) -> Column:
    """Return an associate's lookup key: the name trimmed of spaces, or ``Unassigned`` if that is null or empty."""
    return F.coalesce(empty_to_null(F.trim(person)), F.lit(UNASSIGNED))


def is_done_task() -> Column:
    """Check whether the task's own stage is completed."""
    return is_completed(F.col("stage_status"))


def is_upload_task() -> Column:
    """Check whether the task is a completed upload."""
    return is_done_task() & (F.col("stage_order") == UPLOAD_STAGE.order)


def is_open_task() -> Column:
    """Check whether the task is incomplete and its ticket is still open."""
    return F.col("ticstatus_id").isin(*OPEN_STATUS_IDS) & ~is_done_task()


def is_successful_file() -> Column:
    """Check whether the file upload succeeded."""
    return F.col("status") == FILE_SUCCESS


def is_failed_file() -> Column:
    """Check whether the file upload failed."""
    return F.col("status") == FILE_FAILED
