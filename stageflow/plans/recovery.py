"""Failure recovery check: demonstrate on real input that an interrupted run neither loses nor duplicates data."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.unions import union_with_source_label
from stageflow.plans.nightly import read_inputs, run_nightly
from stageflow.plans.setup import ALL_TABLES
from stageflow.schemas import FACTS, TICKET_TABLES, WORK_COMPLETED, WORK_IN_PROGRESS
from stageflow.sources.warehouse import Warehouse, open_target_warehouse
from stageflow.workflow import DEFAULT_RUN_TIME, UPLOAD_STAGE

log = logging.getLogger(__name__)

# After these steps the file tracker and the facts, respectively, are committed but their watermarks have not advanced.
FAILURE_INJECTION_STEPS = ("sources", "facts")


class RunInterruptedError(RuntimeError):
    """Raised when a run is deliberately interrupted before it finishes."""


def stop_after(last_step: str, step: str) -> None:
    """Interrupt the run once ``last_step`` is committed."""
    if step == last_step:
        raise RunInterruptedError(f"the run stopped after the step {step}")


def audit_ticket_locations(warehouse: Warehouse) -> DataFrame:
    """Return one row per ticket in the warehouse, with the tables that contain it and a summary of its facts."""
    tickets_df = union_with_source_label(
        {name: warehouse.read(name).select("ticket_id") for name in TICKET_TABLES},
        "table_name",
    )
    return (
        tickets_df.unionByName(warehouse.read(FACTS), allowMissingColumns=True)
        .groupBy("ticket_id")
        .agg(
            F.bool_or(F.col("table_name").eqNullSafe(WORK_COMPLETED)).alias(
                "in_completed"
            ),
            F.bool_or(F.col("table_name").eqNullSafe(WORK_IN_PROGRESS)).alias(
                "in_progress"
            ),
            F.count("fact_id").alias("facts"),
            F.max("ticstatus_id").alias("ticstatus_id"),
            F.max("last_updated_at").alias("last_updated_at"),
            F.max(
                F.when(
                    F.col("stage_order") == UPLOAD_STAGE.order, F.col("no_of_products")
                )
            ).alias("upload_products"),
        )
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Interrupt the nightly run at each injection step, resume from persisted state, and return the ticket audit."""
    root = open_target_warehouse(spark, data_dir, warehouse_dir, *ALL_TABLES).root
    reopen_warehouse = partial(Warehouse, spark, root, enforce_keys=True)
    for step in FAILURE_INJECTION_STEPS:
        try:
            run_nightly(
                reopen_warehouse(),
                read_inputs(spark, data_dir),
                run_time,
                after_step=partial(stop_after, step),
            )
        except RunInterruptedError as error:
            log.warning("%s; restarting it", error)
    warehouse = reopen_warehouse()
    run_nightly(warehouse, read_inputs(spark, data_dir), run_time)
    return audit_ticket_locations(warehouse)
