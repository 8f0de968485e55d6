"""Per-source watermarks for incremental loads. Rows at or before a watermark are considered loaded."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import to_naive_utc, timestamp_literal
from stageflow.operators.facts import filter_changed_tickets
from stageflow.operators.files import OBJECT_ORDER, filter_workbook_objects
from stageflow.operators.unions import union_with_source_label
from stageflow.schemas import WATERMARKS, OBJECTS, SCHEMAS, TICKET_TABLES, TRACKER
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table
from stageflow.workflow import DEFAULT_RUN_TIME

WATERMARKED_SOURCES = (*TICKET_TABLES, TRACKER)

# One queue per ticket table, holding the ids to include in the next fact load regardless of the watermark.
RELOAD_QUEUES = {name: f"{name}_to_reload" for name in TICKET_TABLES}


class MissingWatermarkError(LookupError):
    """Raised when a source has no watermark, since loading it would silently treat all its history as new."""


def read_all_watermarks(warehouse: Warehouse) -> dict[str, datetime]:
    """Read the control table as a mapping of source to watermark."""
    return dict(warehouse.read_or_empty(WATERMARKS).collect())


def read_watermarks(warehouse: Warehouse, *sources: str) -> dict[str, datetime]:
    """Return the given sources' watermarks as constants, which allows predicate pushdown."""
    watermarks = read_all_watermarks(warehouse)
    if missing := [source for source in sources if watermarks.get(source) is None]:
        raise MissingWatermarkError(
            f"{WATERMARKS} has no mark for {', '.join(missing)}"
        )
    return {source: watermarks[source] for source in sources}


def write_watermarks(warehouse: Warehouse, watermarks: Mapping[str, datetime]) -> None:
    """Save the given watermarks, leaving the others unchanged. Call only after the data they cover is written."""
    existing = read_all_watermarks(warehouse)
    updated = existing | {
        source: to_naive_utc(watermark) for source, watermark in watermarks.items()
    }
    if updated != existing:
        warehouse.write(
            WATERMARKS,
            create_literal_table(
                warehouse.spark, SCHEMAS[WATERMARKS], updated.items()
            ).coalesce(1),
        )


def queue_for_reload(warehouse: Warehouse, table: str, tickets: DataFrame) -> None:
    """Queue tickets from ``table`` for the next fact load, regardless of its watermark."""
    if not tickets.isEmpty():
        warehouse.append(RELOAD_QUEUES[table], tickets.select("ticket_id"))


def summarize_pending_rows(warehouse: Warehouse, listing: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of the rows newer than each source's watermark."""
    watermarks = dict.fromkeys(WATERMARKED_SOURCES, datetime.max) | read_all_watermarks(
        warehouse
    )
    pending = {
        name: filter_changed_tickets(warehouse.read(name), watermarks[name]).select(
            F.col("insert_date").alias("at")
        )
        for name in TICKET_TABLES
    }
    objects = (
        filter_workbook_objects(listing, watermarks[TRACKER])
        .select(*OBJECT_ORDER)
        .distinct()
    )
    pending[TRACKER] = objects.select(F.col("updated").alias("at"))
    backlog = (
        union_with_source_label(pending, "table_name")
        .groupBy("table_name")
        .agg(F.count("*").alias("pending_rows"), F.max("at").alias("newest_pending"))
    )
    old_watermarks = warehouse.read(WATERMARKS).withColumnRenamed(
        "last_loaded_at", "old_mark"
    )
    return old_watermarks.join(backlog, "table_name", "left").fillna(
        0, ["pending_rows"]
    )


def advance_marks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Advance the watermarks as a completed run would, and return each source's backlog.

    Ticket watermarks are set to the run time. The file watermark is set to the latest update seen, because
    wall-clock time could skip a file that is still uploading. No data is loaded here, so on a live
    warehouse this deliberately skips the pending rows.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, WATERMARKS, *TICKET_TABLES
    )
    pending = materialize(
        summarize_pending_rows(warehouse, read_table(spark, data_dir, OBJECTS))
    )
    ticket_watermark = F.when(
        F.col("table_name").isin(*TICKET_TABLES), timestamp_literal(run_time)
    )
    new_watermark = F.coalesce(ticket_watermark, "newest_pending", "old_mark").alias(
        "last_loaded_at"
    )
    updated = warehouse.write(WATERMARKS, pending.select("table_name", new_watermark))
    return pending.join(
        updated.withColumnRenamed("last_loaded_at", "new_mark"), "table_name"
    )
