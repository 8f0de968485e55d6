"""Maintenance jobs for data that regular loads do not update: the lookup tables and the team map."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.rows import any_of
from stageflow.operators.dimensions import last_assignments
from stageflow.operators.joins import lookup_join
from stageflow.operators.merge import filter_by_batch_keys
from stageflow.plans.dimensions import load_dimensions, register_teams
from stageflow.plans.facts import advance_ticket_watermarks, load_facts, stored_fact_id
from stageflow.plans.kpi import refresh_kpi
from stageflow.plans.marks import queue_for_reload
from stageflow.plans.setup import (
    ALL_TABLES,
    add_absent_rows,
    build_date_dimension,
    ensure_tables_exist,
)
from stageflow.schemas import (
    ASSOCIATES,
    CALENDAR,
    KPI,
    ROSTER,
    SCHEMAS,
    STATUS_LOOKUP,
    TEAM_MAP,
    TEAMS,
    TICKET_TABLES,
)
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import open_target_warehouse, read_table
from stageflow.workflow import DEFAULT_RUN_TIME, STAGES, TicketStatus

ESCALATED = TicketStatus(11, "Escalated", False)

LOOKUP_COLUMNS = (
    "client_name",
    "associate_name",
    "team_name",
    "stage_status",
    "ticket_status_id",
    "ticket_status",
    "is_final",
    "closed_date_id",
    "day",
    "month",
    "year",
    "month_year",
    "quarter",
    "week",
    "day_of_week",
    "no_of_products",
    "duration_hrs",
    "start_date",
    "closed_date_actual",
    "last_updated_at",
)


def extend_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    statuses: Sequence[TicketStatus] = (ESCALATED,),
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2022, 4, 30),
) -> DataFrame:
    """Add ticket statuses and calendar dates, reload the affected tickets, and return the refreshed KPI table.

    A ticket is ``affected`` if any of its rows has an added status or closes a stage on an added date. All its
    rows are reloaded, along with any tickets newer than their table's watermark.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *ALL_TABLES, enforce_keys=True
    )
    ensure_tables_exist(warehouse)
    has_new_status = F.col("ticket_status").isin([status.name for status in statuses])
    has_new_date = any_of(
        F.col(stage.closed).between(first_day, last_day) for stage in STAGES
    )
    tickets = DataFrame.unionByName(*map(warehouse.read, TICKET_TABLES))
    existing_fact_id = stored_fact_id(warehouse)
    affected_ids = materialize(
        tickets.filter(has_new_status | has_new_date).select("ticket_id").distinct()
    )

    with warehouse.transaction():
        add_absent_rows(
            warehouse,
            STATUS_LOOKUP,
            create_literal_table(spark, SCHEMAS[STATUS_LOOKUP], statuses),
        )
        add_absent_rows(
            warehouse, CALENDAR, build_date_dimension(spark, first_day, last_day)
        )
        for name in TICKET_TABLES:
            queue_for_reload(warehouse, name, affected_ids)
        load_dimensions(warehouse, read_table(spark, data_dir, ROSTER))
        load_facts(warehouse, run_time)
        advance_ticket_watermarks(warehouse, run_time)
    kpi = refresh_kpi(warehouse).join(
        affected_ids.withColumn("affected", F.lit(True)), "ticket_id", "left"
    )
    result = kpi.select(
        "ticket_id", "stage_order", existing_fact_id, "affected", *LOOKUP_COLUMNS
    )
    return result.fillna(False, ["affected"])


def move_associates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    transfers: DataFrame | None = None,
) -> DataFrame:
    """Reassign associates in the stored team map, and return every fact with its previous and current team.

    ``transfers`` has one row per ``associate_name`` with the new ``team_name``, and defaults to each associate's
    last roster row. Unknown associates and teams are skipped. An empty roster and the full roster are then
    loaded, so the result also demonstrates that later loads do not revert a transfer.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *ALL_TABLES, enforce_keys=True
    )
    roster = read_table(spark, data_dir, ROSTER)
    with warehouse.transaction():
        register_teams(warehouse, roster)
        previous_teams = warehouse.read(TEAM_MAP).withColumnRenamed(
            "team_name", "previous_team"
        )
        updates = (
            last_assignments(roster)
            if transfers is None
            else transfers.select(*SCHEMAS[TEAM_MAP].names)
        )
        updates = filter_by_batch_keys(
            updates, warehouse.read(ASSOCIATES), "associate_name"
        )
        warehouse.upsert(
            TEAM_MAP,
            filter_by_batch_keys(updates, warehouse.read(TEAMS), "team_name"),
            ["associate_name"],
        )
        for later_roster in (roster.limit(0), roster):
            register_teams(warehouse, later_roster)
        refresh_kpi(warehouse)
    return lookup_join(
        warehouse.read(KPI), previous_teams, "associate_name", spread_by="fact_id"
    ).select(
        "fact_id",
        "ticket_id",
        "stage_order",
        "client_name",
        "associate_name",
        "previous_team",
        "team_name",
        "team_lead",
    )
