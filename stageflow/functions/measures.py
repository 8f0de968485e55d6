"""Shared aggregate expressions that keep metric definitions consistent across dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.statuses import (
    is_done_task,
    is_failed_file,
    is_successful_file,
    is_upload_task,
)

TASK_MEASURES = ("tasks", "done_tasks", "uploads", "products_uploaded")
FILE_MEASURES = ("files", "success_files", "failed_files")


def sum_or_zero(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``, returning 0 instead of null if there are no values."""
    value = F.col(column) if where is None else F.when(where, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up finer-grained aggregates."""
    return [sum_or_zero(column).alias(column) for column in columns]


def task_measures() -> list[Column]:
    """Return the aggregate expressions for ``TASK_MEASURES``.

    Products are summed over uploads only, to avoid double counting them across the stages of a ticket.
    """
    return [
        F.count("*").alias("tasks"),
        F.count_if(is_done_task()).alias("done_tasks"),
        F.count_if(is_upload_task()).alias("uploads"),
        sum_or_zero("no_of_products", where=is_upload_task()).alias(
            "products_uploaded"
        ),
    ]


def file_measures() -> list[Column]:
    """Return the aggregate expressions for ``FILE_MEASURES``."""
    return [
        F.count("*").alias("files"),
        F.count_if(is_successful_file()).alias("success_files"),
        F.count_if(is_failed_file()).alias("failed_files"),
    ]


def failure_rate() -> Column:
    """Return failed files as a fraction of successful plus failed files, or null if there are none."""
    return F.try_divide("failed_files", F.col("success_files") + F.col("failed_files"))
