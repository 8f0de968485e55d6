"""Build file tracker rows from a bucket listing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import timestamp_literal
from stageflow.functions.object_names import (
    parse_checker_and_uploader,
    file_vendor,
    file_version_id,
    folder_status,
    is_workbook,
)
from stageflow.functions.rows import RowAccessor, any_of, differs
from stageflow.operators.joins import lookup_join
from stageflow.operators.merge import plan_upserts, filter_by_batch_keys
from stageflow.sources.storage import materialize

# Columns that identify an object and define the order in which a file version's objects are applied.
OBJECT_ORDER = ("name", "updated", "time_created")
FILE_COLUMNS = (
    "file_id",
    "filename",
    "qc_done_by",
    "uploaded_by",
    "create_date",
    "modified_date",
    "status",
)


def filter_workbook_objects(
    listing: DataFrame, since: datetime | None = None, prefix: str = ""
) -> DataFrame:
    """Return the workbooks under a path prefix that were updated strictly after ``since``, including duplicates."""
    workbooks = listing.filter(
        F.col("name").startswith(prefix) & is_workbook(F.col("name"))
    )
    return (
        workbooks
        if since is None
        else workbooks.filter(F.col("updated") > timestamp_literal(since))
    )


def parse_file_names(objects: DataFrame) -> DataFrame:
    """Add the tracker's ``FILE_COLUMNS``, derived from each object's path and timestamps."""
    path = F.col("name")
    return objects.withColumns(
        {
            "file_id": file_version_id(path, F.col("updated")),
            "filename": file_vendor(path),
            **parse_checker_and_uploader(path),
            "create_date": F.col("time_created").cast("date"),
            "modified_date": F.col("updated").cast("date"),
            "status": folder_status(path),
        }
    )


def resolve_file_versions(objects: DataFrame) -> DataFrame:
    """Deduplicate objects to one tracker row per file version id.

    Objects are applied in ``OBJECT_ORDER``, each only if it changes the status, so the result is the first
    object after the last one with a different status. Both are found by aggregation, so no task has to scan
    a version's objects sequentially. ``contested`` flags versions whose objects had more than one status.
    """
    path = F.col("name")
    keyed = objects.select(
        file_version_id(path, F.col("updated")).alias("file_id"),
        folder_status(path).alias("status"),
        F.struct(*OBJECT_ORDER).alias("object"),
    ).distinct()
    last_superseded = (
        keyed.groupBy("file_id", "status")
        .agg(F.max("object").alias("overruled"))
        .withColumn(
            "recency",
            F.row_number().over(
                Window.partitionBy("file_id").orderBy(F.desc("overruled"))
            ),
        )
        .filter(F.col("recency") == 2)
        .select("file_id", "overruled")
    )
    return (
        lookup_join(keyed, last_superseded, "file_id", spread_by="object")
        .filter(F.col("overruled").isNull() | (F.col("object") > F.col("overruled")))
        .groupBy("file_id")
        .agg(
            F.min("object").alias("object"),
            (F.count("overruled") > 0).alias("contested"),
        )
        .select("object.*", "contested")
        .transform(parse_file_names)
        .select(*FILE_COLUMNS, "contested")
    )


def _should_update_file(old: RowAccessor, new: RowAccessor) -> Column:
    """Update a differing row on a status change. A contested version counts even if it ends on the stored status."""
    status_changed = new("contested") | differs(old, new, "status")
    return status_changed & any_of(
        differs(old, new, column) for column in FILE_COLUMNS[1:]
    )


def plan_file_upserts(
    tracker: DataFrame, objects: DataFrame, run_time: datetime
) -> DataFrame:
    """Plan tracker upserts for the objects' file versions. An existing version keeps its ``insert_date``."""
    versions = materialize(resolve_file_versions(objects)).withColumn(
        "insert_date", timestamp_literal(run_time)
    )
    existing = filter_by_batch_keys(tracker, versions, "file_id")
    return plan_upserts(
        existing,
        versions,
        ["file_id"],
        _should_update_file,
        insert_only=["insert_date"],
    )
