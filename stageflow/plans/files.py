"""Jobs that sync the file tracker with the upload bucket."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import timestamp_literal
from stageflow.operators.files import (
    plan_file_upserts,
    parse_file_names,
    resolve_file_versions,
    filter_workbook_objects,
)
from stageflow.operators.merge import filter_changed_rows
from stageflow.plans.marks import read_watermarks, write_watermarks
from stageflow.schemas import WATERMARKS, OBJECTS, TRACKER
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table
from stageflow.workflow import DEFAULT_RUN_TIME

PENDING_FILE_WATERMARK = "tracked_through"


def get_new_objects(
    warehouse: Warehouse, listing: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return the listed workbooks updated after the file watermark, including duplicates."""
    watermark = read_watermarks(warehouse, TRACKER)[TRACKER]
    return filter_workbook_objects(listing, watermark, prefix).select(
        "name", "time_created", "updated"
    )


def track_files(warehouse: Warehouse, objects: DataFrame, run_time: datetime) -> None:
    """Upsert new objects into the tracker and record their latest update time as the pending watermark."""
    (latest_update,) = objects.agg(F.max("updated")).first()
    if latest_update is not None:
        changes = filter_changed_rows(
            plan_file_upserts(warehouse.read(TRACKER), objects, run_time)
        )
        with warehouse.transaction():
            warehouse.upsert(TRACKER, changes, ["file_id"])
            warehouse.record(PENDING_FILE_WATERMARK, latest_update.isoformat())


def advance_file_watermark(warehouse: Warehouse) -> None:
    """Commit the pending file watermark. Recomputing it from a new listing could skip untracked files."""
    if pending_watermark := warehouse.progress(PENDING_FILE_WATERMARK):
        with warehouse.transaction():
            write_watermarks(
                warehouse, {TRACKER: datetime.fromisoformat(pending_watermark)}
            )
            warehouse.record(PENDING_FILE_WATERMARK, None)


def extract_file_metadata(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Return workbooks uploaded under ``prefix`` since the file watermark, with metadata parsed from their paths."""
    warehouse = Warehouse(spark, data_dir)
    return parse_file_names(
        get_new_objects(warehouse, warehouse.read(OBJECTS), prefix).distinct()
    )


def upsert_file_tracker(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Track newly uploaded files, then advance the file watermark and return the full tracker."""
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, TRACKER, WATERMARKS
    )
    track_files(
        warehouse,
        get_new_objects(warehouse, read_table(spark, data_dir, OBJECTS)),
        run_time,
    )
    advance_file_watermark(warehouse)
    return warehouse.read(TRACKER)


def recover_missed_objects(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill and return the listed file versions at or before the watermark that are missing from the tracker.

    Run this after the nightly load to pick up late-arriving objects. The watermark and already tracked
    versions are unchanged.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, TRACKER, WATERMARKS
    )
    tracker = warehouse.read(TRACKER)
    watermark = read_watermarks(warehouse, TRACKER)[TRACKER]
    older_objects = filter_workbook_objects(
        read_table(spark, data_dir, OBJECTS)
    ).filter(F.col("updated") <= timestamp_literal(watermark))
    untracked = (
        resolve_file_versions(older_objects)
        .drop("contested")
        .join(tracker, "file_id", "left_anti")
    )
    recovered = materialize(
        untracked.withColumn("insert_date", timestamp_literal(run_time))
    )
    warehouse.append(TRACKER, recovered)
    return recovered
