"""Change data feed for the KPI table, so downstream copies can be updated without a full reload."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.rows import differing_columns, row_accessor
from stageflow.plans.kpi import refresh_kpi
from stageflow.plans.nightly import read_inputs, run_nightly
from stageflow.plans.setup import ALL_TABLES
from stageflow.schemas import FACTS, KPI, KPI_CHANGES, ROSTER
from stageflow.sources.warehouse import Warehouse, open_target_warehouse
from stageflow.workflow import DEFAULT_RUN_TIME

OUTPUT_COLUMNS = (
    "ticket_id",
    "stage_order",
    "stored_fact_id",
    "change",
    "changed_columns",
    "old_ticket_status",
    "old_team_name",
    "client_name",
    "associate_name",
    "team_name",
    "stage_status",
    "ticket_status",
    "no_of_products",
    "duration_hrs",
    "closed_date_actual",
    "last_updated_at",
)


def compute_kpi_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return inserted and updated rows, each with its ``change`` type and previous status and team.

    Facts are never deleted, so upserting these rows by ``fact_id`` turns the old table into the new one.
    """
    is_update = F.col("old.fact_id").isNotNull()
    changed_columns = differing_columns(
        row_accessor("old"), row_accessor("new"), new.columns
    )
    joined = new.alias("new").join(
        old.alias("old"), F.col("new.fact_id") == F.col("old.fact_id"), "left"
    )
    return joined.filter(changed_columns != "").select(
        F.when(is_update, "update").otherwise("insert").alias("change"),
        "new.*",
        F.when(is_update, changed_columns).alias("changed_columns"),
        F.col("old.ticket_status").alias("old_ticket_status"),
        F.col("old.team_name").alias("old_team_name"),
    )


def refresh_kpi_with_changes(warehouse: Warehouse) -> None:
    """Overwrite the KPI table and its change feed in a single transaction."""
    with warehouse.transaction():
        old = warehouse.read_or_empty(KPI)
        warehouse.write(KPI_CHANGES, compute_kpi_changes(old, refresh_kpi(warehouse)))


def kpi_change_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the nightly load, then publish and return only the inserted and updated KPI rows.

    All columns are compared, so changes are detected even when ``last_updated_at`` is unchanged. If the
    warehouse has facts but no KPI table yet, one is built first as the baseline.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *ALL_TABLES, ROSTER, enforce_keys=True
    )
    if warehouse.has(FACTS) and not warehouse.has(KPI):
        refresh_kpi(warehouse)
    run_nightly(
        warehouse,
        read_inputs(spark, data_dir),
        run_time,
        deliver=refresh_kpi_with_changes,
    )
    existing_fact_id = F.when(F.col("change") == "update", F.col("fact_id"))
    return (
        warehouse.read(KPI_CHANGES)
        .withColumn("stored_fact_id", existing_fact_id)
        .select(*OUTPUT_COLUMNS)
    )
