"""Append-only loads for the client, associate and team dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.dimensions import (
    distinct_associates,
    distinct_clients,
    first_assignments,
    build_new_members,
    roster_outcomes,
    roster_teams,
    team_members,
)
from stageflow.operators.merge import null_safe_anti_join
from stageflow.operators.unions import union_with_source_label
from stageflow.schemas import (
    ASSOCIATES,
    CLIENTS,
    FACTS,
    NATURAL_KEYS,
    PRIMARY_KEYS,
    ROSTER,
    TEAM_MAP,
    TEAMS,
    TICKET_TABLES,
)
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table


def get_team_map(warehouse: Warehouse) -> DataFrame:
    """Return the stored team map if it exists, otherwise each associate's first roster assignment."""
    return (
        warehouse.read(TEAM_MAP)
        if warehouse.has(TEAM_MAP)
        else first_assignments(warehouse.read(ROSTER))
    )


def get_team_members(warehouse: Warehouse) -> DataFrame:
    """Return the known associates assigned to a team, with the team name."""
    return team_members(warehouse.read(ASSOCIATES), get_team_map(warehouse))


def _append_new_members(
    warehouse: Warehouse, table: str, seen: DataFrame, *referrers: DataFrame
) -> None:
    existing = warehouse.read_or_empty(table)
    warehouse.append(
        table,
        build_new_members(
            existing, seen, *NATURAL_KEYS[table], PRIMARY_KEYS[table], *referrers
        ),
    )


def load_client_and_associate_dimensions(warehouse: Warehouse) -> None:
    """Append new clients and associates found in the ticket tables."""
    tickets = DataFrame.unionByName(*map(warehouse.read, TICKET_TABLES))
    facts = warehouse.read_or_empty(FACTS)
    warehouse.together(
        partial(
            _append_new_members, warehouse, CLIENTS, distinct_clients(tickets), facts
        ),
        partial(
            _append_new_members,
            warehouse,
            ASSOCIATES,
            distinct_associates(tickets),
            facts,
        ),
    )


def register_teams(warehouse: Warehouse, roster: DataFrame) -> None:
    """Append new roster teams and map known, unmapped associates. Existing teams and mappings are unchanged."""
    assigned = team_members(
        warehouse.read(ASSOCIATES).select("associate_name").distinct(),
        first_assignments(roster),
    )
    unmapped = null_safe_anti_join(
        assigned, warehouse.read_or_empty(TEAM_MAP), ["associate_name"]
    )
    warehouse.together(
        partial(_append_new_members, warehouse, TEAMS, roster_teams(roster)),
        partial(warehouse.append, TEAM_MAP, unmapped),
        partial(warehouse.write, ROSTER, roster),
    )


def load_dimensions(warehouse: Warehouse, roster: DataFrame) -> None:
    """Load the three dimensions and the team map in a single transaction."""
    with warehouse.transaction():
        load_client_and_associate_dimensions(warehouse)
        register_teams(warehouse, roster)


def sync_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the dimensions and return all members. ``stored_id`` is null for new members."""
    dimensions = {"associate": ASSOCIATES, "client": CLIENTS, "team": TEAMS}
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *TICKET_TABLES, *dimensions.values(), TEAM_MAP
    )
    before_load = {
        dimension: warehouse.read(table) for dimension, table in dimensions.items()
    }
    load_dimensions(warehouse, read_table(spark, data_dir, ROSTER))

    def get_members(dimension: str) -> DataFrame:
        team_lead = (
            F.col("team_lead") if dimension == "team" else F.lit(None).cast("string")
        )
        current_members = warehouse.read(dimensions[dimension]).select(
            F.col(f"{dimension}_name").alias("name"),
            team_lead.alias("team_lead"),
            F.col(f"{dimension}_id").alias("member_id"),
        )
        existing_ids = before_load[dimension].select(
            F.col(f"{dimension}_id").alias("stored_id")
        )
        return current_members.join(
            existing_ids, F.col("member_id") == F.col("stored_id"), "left"
        )

    return union_with_source_label(
        {dimension: get_members(dimension) for dimension in dimensions}, "dimension"
    )


def assign_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the roster's teams and assignments, and return the outcome of each roster row."""
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, ASSOCIATES, TEAMS, TEAM_MAP
    )
    roster = read_table(spark, data_dir, ROSTER)
    outcomes = roster_outcomes(
        roster, warehouse.read(ASSOCIATES), warehouse.read(TEAMS)
    )
    register_teams(warehouse, roster)
    return outcomes
