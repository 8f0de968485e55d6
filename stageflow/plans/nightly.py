"""End-to-end pipeline: load tickets, files, dimensions, facts and the KPI table from a sheet and a bucket listing."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import to_naive_utc, timestamp_literal
from stageflow.operators.files import filter_workbook_objects
from stageflow.operators.tickets import clean_ticket_keys
from stageflow.plans.dimensions import load_dimensions
from stageflow.plans.facts import advance_ticket_watermarks, load_facts
from stageflow.plans.files import advance_file_watermark, get_new_objects, track_files
from stageflow.plans.intake import (
    IngestionResult,
    record_intake,
    ingest_sheet,
    ingest_workbooks,
)
from stageflow.plans.kpi import refresh_kpi
from stageflow.plans.setup import ALL_TABLES, ensure_tables_exist
from stageflow.plans.tickets import load_tickets
from stageflow.schemas import KPI, OBJECTS, ROSTER, SHEET, TICKET_TABLES, WORKBOOKS
from stageflow.sources.listing import list_objects
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_tables
from stageflow.sources.workbooks import read_workbook_folder
from stageflow.workflow import DEFAULT_RUN_TIME

log = logging.getLogger(__name__)

UNFINISHED_RUN = "unfinished_run"
REPLAY_WATERMARK = "replayed_through"

# Isolating active tickets rewrites the ticket tables once, which only pays off with at least this many exports.
MIN_EXPORTS_TO_ISOLATE = 3


class RunInputs(NamedTuple):
    """Input data for a single pipeline run."""

    intake: IngestionResult
    listing: DataFrame
    roster: DataFrame


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    bucket: str | None = None,
    prefix: str = "",
) -> RunInputs:
    """Read the sheet rows, bucket listing and roster from the tables in ``data_dir``.

    If ``workbook_dir`` is given, its ``.xlsx`` files are read instead of the sheet table. If ``bucket`` is given,
    its objects under ``prefix`` are listed instead of using the stored listing.
    """
    source = Warehouse(spark, data_dir)
    if workbook_dir:
        ingestion_result = ingest_workbooks(read_workbook_folder(spark, workbook_dir))
    else:
        ingestion_result = ingest_sheet(source.read(SHEET))
    listing_df = (
        list_objects(spark, bucket, prefix)
        if bucket
        else filter_workbook_objects(source.read(OBJECTS), prefix=prefix)
    )
    return RunInputs(ingestion_result, listing_df, source.read(ROSTER))


def load_sources(warehouse: Warehouse, inputs: RunInputs, run_time: datetime) -> None:
    """Load the sheet into the ticket tables and the listing into the file tracker concurrently."""
    warehouse.together(
        partial(load_tickets, warehouse, inputs.intake.sheet, run_time),
        partial(
            track_files, warehouse, get_new_objects(warehouse, inputs.listing), run_time
        ),
        partial(record_intake, warehouse, inputs.intake),
    )


def run_nightly(
    warehouse: Warehouse,
    inputs: RunInputs,
    run_time: datetime,
    after_step: Callable[[str], None] | None = None,
    deliver: Callable[[Warehouse], object] = refresh_kpi,
) -> None:
    """Run the pipeline once, creating any missing tables. A failing step aborts the run and its error propagates.

    Each step is committed atomically with its progress checkpoint, and each watermark advances in a later step
    than its data. Restarting an unfinished run with the same run time resumes after the last committed step, and
    input that arrived in the meantime is deferred to the next run. The final step calls ``deliver`` to publish
    the KPI table.
    """
    steps = {
        "setup": lambda: ensure_tables_exist(warehouse),
        "sources": lambda: load_sources(warehouse, inputs, run_time),
        "file_mark": lambda: advance_file_watermark(warehouse),
        "dimensions": lambda: load_dimensions(warehouse, inputs.roster),
        "facts": lambda: load_facts(warehouse, run_time),
        "ticket_marks": lambda: advance_ticket_watermarks(warehouse, run_time),
        "kpi": lambda: deliver(warehouse),
    }
    run_id = to_naive_utc(run_time).isoformat()
    completed_steps = warehouse.progress(UNFINISHED_RUN, {}).get(run_id, [])
    for name, step in steps.items():
        if name in completed_steps:
            continue
        completed_steps = [*completed_steps, name]
        with warehouse.transaction():
            step()
            warehouse.record(UNFINISHED_RUN, {run_id: completed_steps})
        log.info("run %s: published %s", run_id, name)
        if after_step:
            after_step(name)
    warehouse.record(UNFINISHED_RUN, {})


def isolate_active_tickets(warehouse: Warehouse, pending_df: DataFrame) -> None:
    """Move the tickets in pending exports to separate data files, so runs avoid rewriting all other tickets."""
    if pending_df.select("exported_at").distinct().count() >= MIN_EXPORTS_TO_ISOLATE:
        active_keys_df = materialize(
            clean_ticket_keys(pending_df.select("ticket_id")).distinct()
        )
        warehouse.together(
            *[
                partial(warehouse.set_apart, name, active_keys_df)
                for name in TICKET_TABLES
            ]
        )


def replay(
    warehouse: Warehouse,
    sheet_df: DataFrame,
    listing_df: DataFrame,
    roster_df: DataFrame,
) -> None:
    """Run the pipeline once per export or listing timestamp, oldest first, resuming after the last completed run."""
    run_times_df = materialize(
        sheet_df.select(F.col("exported_at").alias("at"))
        .union(listing_df.select("listed_at"))
        .distinct()
    )
    run_time = datetime.fromisoformat(
        warehouse.progress(REPLAY_WATERMARK, datetime.min.isoformat())
    )
    isolate_active_tickets(
        warehouse, sheet_df.filter(F.col("exported_at") > timestamp_literal(run_time))
    )
    while (
        run_time := run_times_df.filter(F.col("at") > timestamp_literal(run_time))
        .agg(F.min("at"))
        .first()[0]
    ):
        sheet_batch_df = sheet_df.filter(
            F.col("exported_at") == timestamp_literal(run_time)
        )
        listing_batch_df = listing_df.filter(
            F.col("listed_at") == timestamp_literal(run_time)
        )
        run_nightly(
            warehouse,
            RunInputs(ingest_sheet(sheet_batch_df), listing_batch_df, roster_df),
            run_time,
        )
        warehouse.record(REPLAY_WATERMARK, run_time.isoformat())
    if not warehouse.has(KPI):
        warehouse.write(ROSTER, roster_df)
        refresh_kpi(warehouse)


def run_etl(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    workbook_dir: str | None = None,
    bucket: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Run the nightly job on all input as a single batch, and return the refreshed KPI table.

    Input is read from the tables in ``data_dir``, unless a workbook directory or a bucket to list is given.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *ALL_TABLES, enforce_keys=True
    )
    run_nightly(
        warehouse, read_inputs(spark, data_dir, workbook_dir, bucket, prefix), run_time
    )
    return warehouse.read(KPI)


def replay_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missed runs sequentially, and return the final KPI table.

    Each run depends on the state left by earlier ones, so the result may differ from a single-batch load.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *ALL_TABLES, enforce_keys=True
    )
    replay(warehouse, *read_tables(spark, data_dir, SHEET, OBJECTS, ROSTER))
    return warehouse.read(KPI)


def first_load_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Create a warehouse, run its initial load from raw workbooks, and return its KPI table."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir, enforce_keys=True)
    workbooks_df, listing_df, roster_df = read_tables(
        spark, data_dir, WORKBOOKS, OBJECTS, ROSTER
    )
    run_nightly(
        warehouse,
        RunInputs(ingest_workbooks(workbooks_df), listing_df, roster_df),
        run_time,
    )
    return warehouse.read(KPI)
