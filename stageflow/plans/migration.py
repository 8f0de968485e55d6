"""Migrate existing tables to a warehouse that enforces key constraints, quarantining rows that violate them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.joins import lookup_join
from stageflow.operators.unions import union_with_source_label
from stageflow.plans.setup import LOOKUP_TABLES, get_lookup_table
from stageflow.schemas import (
    ASSOCIATES,
    CALENDAR,
    CLIENTS,
    FACTS,
    WATERMARKS,
    NATURAL_KEYS,
    ROSTER,
    SCHEMAS,
    STAGE_LOOKUP,
    STATUS_LOOKUP,
    TEAM_MAP,
    TEAMS,
    TICKET_TABLES,
    TRACKER,
)
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, open_target_warehouse

# Tables to validate, parents first. Each maps a violation label to (column, parent table, parent column).
FOREIGN_KEYS = {
    CLIENTS: {},
    ASSOCIATES: {},
    TEAMS: {},
    ROSTER: {
        "associate": ("associate_name", ASSOCIATES, "associate_name"),
        "team": ("team_name", TEAMS, "team_name"),
    },
    FACTS: {
        "client": ("client_id", CLIENTS, "client_id"),
        "associate": ("associate_id", ASSOCIATES, "associate_id"),
        "stage": ("stage_order", STAGE_LOOKUP, "stage_order"),
        "status": ("ticstatus_id", STATUS_LOOKUP, "ticket_status_id"),
        "closed_date": ("closed_date", CALENDAR, "date_id"),
    },
}
UNIQUE_KEYS = NATURAL_KEYS | {ROSTER: ("associate_name",)}
REJECT_TABLES = {name: f"refused_{name}" for name in FOREIGN_KEYS}


def with_violations(
    name: str, rows: DataFrame, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a comma-separated ``violations`` column, null for valid rows. Null foreign keys are allowed.

    Among otherwise valid rows that share a natural key, all but the one with the lowest ID are flagged as duplicates.
    """
    checked_df = rows
    id_column = rows.columns[0]
    key_columns = list(UNIQUE_KEYS[name])
    checks = (
        [F.when(F.col("associate_name").isNull(), "null_key")] if name == ROSTER else []
    )
    for violation, (column, parent, parent_column) in FOREIGN_KEYS[name].items():
        parent_keys_df = (
            parent_tables[parent]
            .selectExpr(f"{parent_column} AS {column}", f"true AS has_{violation}")
            .distinct()
        )
        checked_df = lookup_join(
            checked_df, parent_keys_df, column, spread_by=id_column, keys_from=rows
        )
        checks.append(
            F.when(
                F.col(column).isNotNull() & F.col(f"has_{violation}").isNull(),
                violation,
            )
        )
    key_violations = F.nullif(F.concat_ws(",", *checks), F.lit("")).alias("violations")
    checked_df = materialize(checked_df.select(*rows.columns, key_violations))

    valid_by_key = checked_df.filter("violations IS NULL").groupBy(*key_columns)
    duplicate_keys_df = valid_by_key.agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    violations = F.coalesce(
        "violations", F.when(F.col(id_column) > F.col("first_id"), "duplicate")
    ).alias("violations")
    return lookup_join(
        checked_df, materialize(duplicate_keys_df), key_columns, spread_by=id_column
    ).select(*rows.columns, violations)


def _validate_and_write(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    parent_tables = {
        parent: warehouse.read(parent) for _, parent, _ in FOREIGN_KEYS[name].values()
    }
    checked_df = with_violations(name, rows, parent_tables)
    is_valid = F.col("violations").isNull()
    warehouse.write_all(
        {
            name: checked_df.filter(is_valid).drop("violations"),
            REJECT_TABLES[name]: checked_df.filter(~is_valid),
        }
    )


def migrate_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the tables into a new warehouse that enforces keys, and return the outcome for each validated row.

    Accepted rows keep their IDs, and the accepted roster rows populate the team map. Rejected rows are stored in
    full with their violations. All tables are committed atomically, and later writes must keep natural keys unique.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir, enforce_keys=True)
    passthrough_tables = {
        name: source.read(name) for name in (*TICKET_TABLES, TRACKER, WATERMARKS)
    }
    passthrough_tables |= {
        name: get_lookup_table(source, name) for name in LOOKUP_TABLES
    }
    loaders = {
        name: partial(_validate_and_write, warehouse, name, source.read(name))
        for name in FOREIGN_KEYS
    }
    with warehouse.transaction():
        warehouse.together(
            partial(warehouse.write_all, passthrough_tables),
            loaders[CLIENTS],
            loaders[ASSOCIATES],
            loaders[TEAMS],
        )
        warehouse.together(loaders[ROSTER], loaders[FACTS])
        warehouse.write(
            TEAM_MAP, warehouse.read(ROSTER).select(*SCHEMAS[TEAM_MAP].names)
        )

    def get_validation_results(name: str) -> DataFrame:
        row_id_expr = f"{SCHEMAS[name].names[0]} AS row_id"
        accepted_df = warehouse.read(name).selectExpr(
            row_id_expr, "CAST(NULL AS string) AS violations", "true AS admitted"
        )
        return accepted_df.union(
            warehouse.read(REJECT_TABLES[name]).selectExpr(
                row_id_expr, "violations", "false"
            )
        )

    return union_with_source_label(
        {name: get_validation_results(name) for name in FOREIGN_KEYS}, "table_name"
    )
