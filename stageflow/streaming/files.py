"""Streaming jobs over the bucket listing. Results are independent of arrival order and micro-batch boundaries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import timestamp_literal
from stageflow.functions.measures import failure_rate, file_measures, sum_columns
from stageflow.functions.object_names import file_vendor, file_version_id, folder_status
from stageflow.functions.statuses import is_failed_file, is_successful_file
from stageflow.operators.files import (
    OBJECT_ORDER,
    resolve_file_versions,
    filter_workbook_objects,
)
from stageflow.operators.joins import lookup_join
from stageflow.schemas import OBJECTS
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse
from stageflow.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    read_stream,
)

SEEN_OBJECTS = "seen_objects"
LIVE_TRACKER = "live_file_tracker"
HOURLY_UPLOADS = "hourly_uploads"
BURSTS = "upload_bursts"

BURST_GAP_MINUTES = 30


def get_upload_attempts(listing: DataFrame) -> DataFrame:
    """Deduplicate the listing to one row per workbook version, with its vendor and status."""
    versions = deduplicate_stream(
        filter_workbook_objects(listing).select("name", "updated")
    )
    path = F.col("name")
    return versions.select(
        "updated",
        file_vendor(path).alias("filename"),
        folder_status(path).alias("status"),
    )


def _update_file_tracker(warehouse: Warehouse, batch: DataFrame) -> None:
    """Recompute only the file versions affected by the batch, using all objects seen for those versions."""
    incoming = materialize(batch, warehouse.spark)
    affected_ids = incoming.select("file_id").distinct()
    seen = warehouse.read_or_empty(SEEN_OBJECTS, incoming)
    if warehouse.has(SEEN_OBJECTS) and (
        min_updated := incoming.agg(F.min("updated")).first()[0]
    ):
        # All objects of a version fall within the same second, so the scan can skip files older than the batch.
        seen = seen.filter(
            F.col("updated") >= timestamp_literal(min_updated.replace(microsecond=0))
        )
    existing = lookup_join(seen, affected_ids, "file_id", spread_by="name", how="inner")
    warehouse.upsert(
        LIVE_TRACKER,
        resolve_file_versions(incoming.unionByName(existing)).drop("contested"),
        ["file_id"],
    )
    warehouse.append(SEEN_OBJECTS, incoming)


def stream_file_tracker(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the file tracker without a high-water mark, so late-arriving objects are never dropped."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    objects = filter_workbook_objects(
        read_stream(spark, data_dir, OBJECTS, files_per_batch)
    ).select(*OBJECT_ORDER)
    new_objects = deduplicate_stream(objects).withColumn(
        "file_id", file_version_id(F.col("name"), F.col("updated"))
    )
    process_available_batches(
        new_objects, warehouse, LIVE_TRACKER, _update_file_tracker
    )
    return warehouse.read(LIVE_TRACKER)


def _update_hourly_counts(warehouse: Warehouse, attempts: DataFrame) -> None:
    """Add new upload attempts to the existing hourly counts."""
    per_hour = attempts.groupBy(F.window("updated", "1 hour")).agg(*file_measures())
    new_counts = per_hour.selectExpr(
        "window.start AS hour_start",
        "files AS uploads",
        "success_files",
        "failed_files",
    )
    hourly_totals = (
        warehouse.read_or_empty(HOURLY_UPLOADS, new_counts)
        .select(*new_counts.columns)
        .union(new_counts)
        .groupBy("hour_start")
        .agg(*sum_columns("uploads", "success_files", "failed_files"))
    )
    warehouse.write(
        HOURLY_UPLOADS, hourly_totals.withColumn("failure_rate", failure_rate())
    )


def stream_hourly_uploads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain upload and failure counts per UTC hour. There is no watermark, so late uploads update their hour."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    attempts = get_upload_attempts(
        read_stream(spark, data_dir, OBJECTS, files_per_batch)
    )
    process_available_batches(
        attempts, warehouse, HOURLY_UPLOADS, _update_hourly_counts
    )
    return warehouse.read(HOURLY_UPLOADS)


def _burst_aggregations() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *sum_columns("attempts", "failed_attempts"),
        F.bool_or("succeeded").alias("succeeded"),
    ]


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each vendor's bursts that overlap or are less than ``BURST_GAP_MINUTES`` apart.

    Bursts that start in the same tumbling window of that length always merge, so they are pre-aggregated before the
    shuffle. Each vendor's partition then has at most one row per tumbling window, regardless of its attempt count.
    """
    vendor_window = Window.partitionBy("filename").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy("filename", F.window("first_at", f"{BURST_GAP_MINUTES} minutes"))
        .agg(*_burst_aggregations())
        .withColumn(
            "after_pause",
            F.col("first_at")
            >= prev_max_end + F.lit(timedelta(minutes=BURST_GAP_MINUTES)),
        )
        .withColumn("burst_no", F.count_if("after_pause").over(vendor_window))
        .groupBy("filename", "burst_no")
        .agg(*_burst_aggregations())
        .drop("burst_no")
    )


def _extend_bursts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge new attempts, as single-attempt bursts, with existing bursts within the gap. Needs no attempt history."""
    attempts = materialize(batch, warehouse.spark)
    new_bursts = attempts.select(
        "filename",
        F.col("updated").alias("first_at"),
        F.col("updated").alias("last_at"),
        F.lit(1).cast("bigint").alias("attempts"),
        is_failed_file().cast("bigint").alias("failed_attempts"),
        is_successful_file().alias("succeeded"),
    )
    gap = F.lit(timedelta(minutes=BURST_GAP_MINUTES))
    keys = ["filename", "first_at"]
    time_ranges = attempts.groupBy("filename").agg(
        (F.min("updated") - gap).alias("reach_from"),
        (F.max("updated") + gap).alias("reach_to"),
    )
    existing = lookup_join(
        warehouse.read_or_empty(BURSTS, new_bursts),
        time_ranges,
        "filename",
        spread_by="first_at",
        how="inner",
    )
    affected = materialize(
        existing.filter("last_at >= reach_from AND first_at <= reach_to").select(
            *new_bursts.columns
        )
    )
    warehouse.upsert(
        BURSTS, merge_bursts(affected.unionByName(new_bursts)), keys, removed=affected
    )


def stream_reupload_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each vendor's upload attempts into bursts to measure how many attempts an upload took.

    A late-arriving attempt may merge two existing bursts into one.
    """
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    process_available_batches(
        get_upload_attempts(read_stream(spark, data_dir, OBJECTS, files_per_batch)),
        warehouse,
        BURSTS,
        _extend_bursts,
    )
    return warehouse.read(BURSTS)
