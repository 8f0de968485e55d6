"""Join the sheet and listing streams to find which completed tickets have a recent successful upload."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.rows import stack
from stageflow.functions.statuses import is_completed, is_successful_file
from stageflow.operators.joins import lookup_join
from stageflow.operators.merge import filter_superseding_rows, replace_by_key
from stageflow.operators.running import add_running_totals
from stageflow.operators.tickets import clean_ticket_keys
from stageflow.schemas import OBJECTS, SHEET, SHEET_ORDER
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse
from stageflow.streaming.files import get_upload_attempts
from stageflow.streaming.runner import process_available_batches, read_stream

SUCCESSFUL_UPLOADS = "successful_uploads"
CONFIRMATIONS = "upload_confirmations"

# An upload confirms a completion if it falls within this window around the completion time (inclusive).
LOOK_BACK = timedelta(days=14)
LOOK_AHEAD = timedelta(days=2)

# Event types, in tie-break order for equal timestamps. OPENS and CLOSES also act as signs on the running count.
OPENS, UPLOAD, CLOSES = -1, 0, 1


def count_confirmations(completions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add to each completion the count and latest time of its vendor's uploads in the window around ``exported_at``.

    ``uploads`` holds the number of ``files`` per vendor and timestamp. Uploads and window boundaries are merged
    into one timeline per vendor. A window's count is the running total at its end minus that at its start, which
    avoids a range join between completions and uploads.
    """
    window_keys = ["vendor_name", "exported_at"]
    offsets = {OPENS: -LOOK_BACK, CLOSES: LOOK_AHEAD}
    bounds = stack(
        {"at": F.col("exported_at") + F.lit(offset), "event": event}
        for event, offset in offsets.items()
    )
    boundary_events = (
        completions.select(*window_keys).dropna().distinct().select("*", bounds)
    )
    upload_events = uploads.withColumns(
        {"at": F.col("updated"), "event": F.lit(UPLOAD)}
    )
    events = materialize(
        boundary_events.unionByName(upload_events, allowMissingColumns=True)
    )
    day = F.col("at").cast("date")
    timeline = add_running_totals(
        events,
        ["vendor_name"],
        day,
        ["at", "event"],
        sums=["files"],
        maxima=["updated"],
    )
    file_count = F.sum(F.col("event") * F.col("files_so_far"))
    counts = (
        timeline.filter(F.col("event") != UPLOAD)
        .groupBy(*window_keys)
        .agg(
            file_count.alias("confirmations"),
            F.when(file_count > 0, F.max("updated_so_far")).alias("last_confirmed_at"),
        )
    )
    return lookup_join(completions, counts, window_keys, spread_by="ticket_id").fillna(
        0, ["confirmations"]
    )


def _update_confirmations(warehouse: Warehouse, batch: DataFrame) -> None:
    """Recompute counts only for new first completions and existing ones whose window may contain a new upload."""
    incoming = materialize(batch, warehouse.spark)
    is_upload = F.col("ticket_id").isNull()
    new_uploads = (
        incoming.filter(is_upload)
        .groupBy("vendor_name", "updated")
        .agg(F.count("*").alias("files"))
    )
    warehouse.append(SUCCESSFUL_UPLOADS, new_uploads)

    default_metrics = {
        "confirmations": F.lit(0).cast("bigint"),
        "last_confirmed_at": F.lit(None).cast("timestamp_ntz"),
    }
    completions = (
        incoming.filter(~is_upload).drop("updated").withColumns(default_metrics)
    )
    existing = warehouse.read_or_empty(CONFIRMATIONS, completions)
    time_ranges = new_uploads.groupBy("vendor_name").agg(
        (F.min("updated") - F.lit(LOOK_AHEAD)).alias("reach_from"),
        (F.max("updated") + F.lit(LOOK_BACK)).alias("reach_to"),
    )
    affected = lookup_join(
        existing, time_ranges, "vendor_name", spread_by="ticket_id", how="inner"
    )
    affected = affected.filter("exported_at BETWEEN reach_from AND reach_to").select(
        *existing.columns
    )
    to_recompute = materialize(
        replace_by_key(
            affected,
            filter_superseding_rows(existing, completions, "ticket_id", SHEET_ORDER),
            ["ticket_id"],
        )
    )

    vendors = to_recompute.select("vendor_name").distinct()
    uploads = lookup_join(
        warehouse.read(SUCCESSFUL_UPLOADS),
        vendors,
        "vendor_name",
        spread_by="updated",
        how="inner",
    )
    warehouse.upsert(
        CONFIRMATIONS,
        count_confirmations(to_recompute.drop(*default_metrics), uploads),
        ["ticket_id"],
    )


def stream_upload_confirmations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each ticket's first completion with a count of its vendor's successful uploads around that time.

    Either side may arrive first. Both streams feed one query, so they share a single checkpoint.
    """
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    sheet, listing = (
        read_stream(spark, data_dir, name, files_per_batch) for name in (SHEET, OBJECTS)
    )
    completed_tickets = clean_ticket_keys(sheet).filter(
        is_completed(F.col("ticket_status"))
    )
    completions = completed_tickets.select("ticket_id", "vendor_name", *SHEET_ORDER)
    uploads = (
        get_upload_attempts(listing)
        .filter(is_successful_file())
        .selectExpr("filename AS vendor_name", "updated")
    )
    events = completions.unionByName(uploads, allowMissingColumns=True)
    process_available_batches(events, warehouse, CONFIRMATIONS, _update_confirmations)
    return warehouse.read(CONFIRMATIONS).selectExpr(
        "ticket_id",
        "vendor_name",
        "exported_at AS completed_at",
        "confirmations",
        "last_confirmed_at",
    )
