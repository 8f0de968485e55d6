"""Dry-run audits of what a load would change or silently skip. No tables are modified."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import timestamp_literal
from stageflow.functions.rows import differs, row_accessor
from stageflow.functions.statuses import route, status_or_default
from stageflow.functions.text import strip_white_space
from stageflow.operators.cleaning import has_invalid_count, rejection_reason
from stageflow.operators.files import (
    plan_file_upserts,
    parse_file_names,
    filter_workbook_objects,
)
from stageflow.operators.joins import lookup_join
from stageflow.operators.merge import (
    ACTION,
    INSERTED,
    UNCHANGED,
    UPDATED,
    filter_by_batch_keys,
)
from stageflow.operators.tickets import (
    PROGRESS_COLUMNS,
    clean_ticket_keys,
    is_real_change,
    route_by_status,
    build_ticket_batch,
    plan_ticket_upserts,
)
from stageflow.operators.unions import union_with_source_label
from stageflow.plans.files import get_new_objects
from stageflow.plans.marks import read_watermarks
from stageflow.schemas import (
    OBJECTS,
    SHEET,
    SHEET_ORDER,
    TICKET_DETAIL_COLUMNS,
    TICKET_TABLES,
    TRACKER,
    WORK_COMPLETED,
    WORK_IN_PROGRESS,
)
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, read_table
from stageflow.workflow import DEFAULT_RUN_TIME


def _count_by_condition(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return the number of matching rows for each named condition, including zero counts."""
    counts = rows.agg(
        *[
            F.count_if(condition).alias(action)
            for action, condition in conditions.items()
        ]
    )
    return counts.unpivot([], list(conditions), "action", "row_count")


def load_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reconcile row counts for a ticket and file load by planning its merges without applying them."""
    source = Warehouse(spark, data_dir)
    sheet = source.read(SHEET)
    listing = source.read(OBJECTS)
    batch = materialize(
        build_ticket_batch(sheet).select("ticket_id", *PROGRESS_COLUMNS)
    )
    new_objects = get_new_objects(source, listing)
    match_all = F.lit(True)

    is_valid = ~F.col("bad") & (F.col("key") != "")
    sheet_counts = (
        sheet.select(
            has_invalid_count(sheet).alias("bad"),
            strip_white_space(F.col("ticket_id")).alias("key"),
        )
        .agg(
            F.count("*").alias("read"),
            F.count_if("bad").alias("quarantined"),
            F.count_if(is_valid).alias("keyed"),
        )
        .withColumn("submitted", batch.agg(F.count("*")).scalar())
        .withColumn("blank_key", F.col("read") - F.col("quarantined") - F.col("keyed"))
        .withColumn("superseded", F.col("keyed") - F.col("submitted"))
        .drop("keyed")
    )
    batches_by_table = route_by_status(batch)
    upsert_plans = {
        name: plan_ticket_upserts(source.read(name), rows, run_time)
        for name, rows in batches_by_table.items()
    }
    upsert_plans[TRACKER] = plan_file_upserts(
        source.read(TRACKER), new_objects, run_time
    )
    action_conditions = {
        action: F.col(ACTION) == action for action in (INSERTED, UPDATED, UNCHANGED)
    }
    counts = {
        name: _count_by_condition(rows, **action_conditions)
        for name, rows in upsert_plans.items()
    }
    deleted_df = source.read(WORK_IN_PROGRESS).join(
        batches_by_table[WORK_COMPLETED], "ticket_id", "left_semi"
    )
    counts[WORK_IN_PROGRESS] = counts[WORK_IN_PROGRESS].union(
        _count_by_condition(deleted_df, deleted=match_all)
    )
    counts[SHEET] = sheet_counts.unpivot([], None, "action", "row_count")
    counts[OBJECTS] = _count_by_condition(listing, read=match_all).union(
        _count_by_condition(new_objects.distinct(), submitted=match_all)
    )
    return union_with_source_label(counts, "table_name")


def ignored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet edits that are not applied to the warehouse because the ticket's progress is unchanged."""
    source = Warehouse(spark, data_dir)
    batch = materialize(build_ticket_batch(source.read(SHEET))).withColumn(
        "table_name", route(F.col("ticket_status"))
    )
    tickets = union_with_source_label(
        {name: source.read(name) for name in TICKET_TABLES}, "table_name"
    )
    stored_row = row_accessor("stored")
    sheet_row = row_accessor("sheet")

    def build_column_diff(column: str) -> Column:
        diff = F.struct(
            F.lit(column).alias("column_name"),
            stored_row(column).cast("string").alias("stored_value"),
            sheet_row(column).cast("string").alias("sheet_value"),
        )
        return F.when(differs(stored_row, sheet_row, column), diff)

    return (
        filter_by_batch_keys(tickets, batch, "ticket_id")
        .alias("stored")
        .join(batch.alias("sheet"), ["table_name", "ticket_id"])
        .filter(~is_real_change(stored_row, sheet_row))
        .select(
            "table_name",
            "ticket_id",
            F.inline(
                F.array_compact(F.array(*map(build_column_diff, TICKET_DETAIL_COLUMNS)))
            ),
        )
    )


def tickets_held_by_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose latest sheet row is quarantined, so a load uses an older row or skips the ticket.

    Only these quarantined rows need correcting; all others have been superseded by a later row.
    """
    sheet = read_table(spark, data_dir, SHEET)
    status = status_or_default(F.col("ticket_status")).alias("status")
    row = F.struct(*SHEET_ORDER, status, rejection_reason(sheet).alias("reason"))
    return (
        clean_ticket_keys(sheet)
        .select("ticket_id", row.alias("row"))
        .groupBy("ticket_id")
        .agg(
            F.max("row").alias("last"),
            F.max(F.when(F.col("row.reason") == "", F.col("row"))).alias("loaded"),
        )
        .filter(F.col("last.reason") != "")
        .selectExpr(
            "ticket_id",
            "last.*",
            "loaded.exported_at AS loaded_from",
            "loaded.status AS loaded_status",
        )
    )


def objects_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving workbooks that incremental loads permanently skip.

    Their update time was already at or before the watermark when they were first listed.
    """
    source = Warehouse(spark, data_dir)
    stored_watermark = timestamp_literal(read_watermarks(source, TRACKER)[TRACKER])
    workbooks = filter_workbook_objects(source.read(OBJECTS)).withColumnRenamed(
        "listed_at", "first_listed_at"
    )
    prior_listings_window = Window.orderBy("first_listed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        workbooks.groupBy("first_listed_at")
        .agg(F.max("updated").alias("newest"))
        .withColumn(
            "mark_in_force",
            F.greatest(F.max("newest").over(prior_listings_window), stored_watermark),
        )
    )
    versions = workbooks.groupBy("name", "updated").agg(
        F.min("first_listed_at").alias("first_listed_at"),
        F.min("time_created").alias("time_created"),
    )
    late_versions = (
        lookup_join(
            versions,
            watermarks,
            "first_listed_at",
            spread_by="name",
            keys_from=workbooks,
        )
        .filter(F.col("updated") <= F.col("mark_in_force"))
        .transform(parse_file_names)
    )
    tracked_files = source.read(TRACKER).select("file_id", F.lit(True).alias("tracked"))
    return (
        lookup_join(
            late_versions,
            tracked_files,
            "file_id",
            spread_by="name",
            keys_from=parse_file_names(workbooks),
        )
        .filter(F.col("tracked").isNull())
        .select(
            "name", "updated", "first_listed_at", "mark_in_force", "file_id", "status"
        )
    )
