"""Create a warehouse and seed its static tables. Every step is safe to rerun on existing data."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import calendar_attributes
from stageflow.functions.rows import stack
from stageflow.operators.dimensions import MEMBER_SALT_BUCKETS
from stageflow.operators.facts import Dimensions
from stageflow.operators.merge import null_safe_anti_join
from stageflow.operators.surrogate_keys import assign_surrogate_keys
from stageflow.operators.unions import union_with_source_label
from stageflow.plans.marks import WATERMARKED_SOURCES
from stageflow.schemas import (
    ASSOCIATES,
    CALENDAR,
    CLIENTS,
    FACTS,
    WATERMARKS,
    NATURAL_KEYS,
    PRIMARY_KEYS,
    ROSTER,
    SCHEMAS,
    STAGE_LOOKUP,
    STATUS_LOOKUP,
    TEAM_MAP,
    TEAMS,
    TICKET_TABLES,
    TRACKER,
)
from stageflow.sources.database import Database
from stageflow.sources.literals import create_literal_table
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_table
from stageflow.workflow import (
    CALENDAR_END,
    CALENDAR_START,
    INITIAL_WATERMARK,
    STAGES,
    TICKET_STATUSES,
)

# Tables that hold data loaded by earlier runs. The others are built from constants and the roster.
LOADED_TABLES = (*TICKET_TABLES, TRACKER, FACTS, CLIENTS, ASSOCIATES, TEAMS, WATERMARKS)
LOOKUP_TABLES = (STAGE_LOOKUP, STATUS_LOOKUP, CALENDAR)
ALL_TABLES = (*LOADED_TABLES, TEAM_MAP, *LOOKUP_TABLES)


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return one row per day in the inclusive date range, with its calendar attributes."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_id")
    )
    return dates_df.withColumns(calendar_attributes(F.col("date_id")))


def seed_rows(spark: SparkSession, name: str) -> DataFrame:
    """Return the seed rows for a table in a new warehouse."""
    if name == CALENDAR:
        return build_date_dimension(spark)
    rows_by_table = {
        STAGE_LOOKUP: [
            (stage.code, stage.name, stage.order, stage.color) for stage in STAGES
        ],
        STATUS_LOOKUP: TICKET_STATUSES,
        WATERMARKS: [(source, INITIAL_WATERMARK) for source in WATERMARKED_SOURCES],
    }
    return create_literal_table(
        spark, SCHEMAS[name], rows_by_table.get(name, ())
    ).coalesce(1)


def get_lookup_table(source: Warehouse, name: str) -> DataFrame:
    """Return the stored lookup table as is, or its seed rows if the table does not exist."""
    return source.read(name) if source.has(name) else seed_rows(source.spark, name)


def get_dimensions(source: Warehouse) -> Dimensions:
    """Return the client, associate, status and date dimensions that the facts reference."""
    statuses_df = get_lookup_table(source, STATUS_LOOKUP)
    calendar_df = get_lookup_table(source, CALENDAR)
    return Dimensions(
        source.read(CLIENTS), source.read(ASSOCIATES), statuses_df, calendar_df
    )


def add_absent_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Insert rows whose keys are not yet in the table, creating it if needed. Keys in ``rows`` must be unique."""
    if warehouse.has(name):
        for key_columns in {(PRIMARY_KEYS[name],), NATURAL_KEYS.get(name)} - {None}:
            rows = null_safe_anti_join(rows, warehouse.read(name), key_columns)
    warehouse.append(name, rows)


def initialize(
    warehouse: Warehouse, table_names: Sequence[str] = ALL_TABLES
) -> set[str]:
    """Create missing tables, insert missing seed rows, and return the names of the tables created."""
    created_tables = {name for name in table_names if not warehouse.has(name)}
    get_seed_rows = partial(seed_rows, warehouse.spark)
    warehouse.together(
        *[
            partial(add_absent_rows, warehouse, name, get_seed_rows(name))
            for name in table_names
        ]
    )
    return created_tables


def ensure_tables_exist(warehouse: Warehouse) -> None:
    """Create any missing tables before a load. Only tables with seed rows are written; the rest are declared."""
    with warehouse.transaction():
        initialize(
            warehouse,
            [name for name in (WATERMARKS, *LOOKUP_TABLES) if not warehouse.has(name)],
        )
        warehouse.declare(*ALL_TABLES)


def copy_from_database(warehouse: Warehouse, database: Database) -> None:
    """Import a warehouse from a relational database, preserving its IDs and watermarks.

    The initial roster is derived from the imported team map, so that reports work immediately.
    """
    partition_columns = dict.fromkeys(WATERMARKED_SOURCES, "insert_date") | {
        FACTS: "fact_id"
    }
    table_names = (*LOADED_TABLES, TEAM_MAP)
    tables = {
        name: database.read_table(warehouse.spark, name, partition_columns.get(name))
        for name in table_names
    }
    with warehouse.transaction():
        warehouse.write_all(tables)
        roster_df = warehouse.read(TEAM_MAP).join(
            warehouse.read(TEAMS).drop("team_id"), "team_name", "left"
        )
        warehouse.write(
            ROSTER,
            assign_surrogate_keys(
                roster_df, "line_no", ["associate_name"], F.lit(0), MEMBER_SALT_BUCKETS
            ),
        )
        initialize(warehouse)


def init_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the tables in ``data_dir`` into a warehouse, initialize it, and return a summary of each stored table.

    Initialization runs twice, so the summary also shows that it is idempotent.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    tables_to_copy = [
        name for name in ALL_TABLES if source.has(name) and not warehouse.has(name)
    ]
    warehouse.write_all({name: source.read(name) for name in tables_to_copy})
    created_tables = initialize(warehouse) | initialize(warehouse)

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        return df.agg(
            F.lit(name in created_tables).alias("created"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_with_source_label(
        {name: summarize_table(name) for name in ALL_TABLES}, "table_name"
    )


def seed_lookups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the stage and ticket-status lookups, and return each entry with the number of facts referencing it."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    initialize(warehouse, (STAGE_LOOKUP, STATUS_LOOKUP))
    stages_df = warehouse.read(STAGE_LOOKUP).selectExpr(
        "'stage' AS lookup",
        "stage_order AS id",
        "stage AS code",
        "stage_name AS name",
        "stage_color AS color",
    )
    statuses_df = warehouse.read(STATUS_LOOKUP).selectExpr(
        "'ticket_status' AS lookup",
        "ticket_status_id AS id",
        "ticket_status AS name",
        "is_final",
    )
    foreign_keys = {"stage": "stage_order", "ticket_status": "ticstatus_id"}
    unpivoted_keys = stack(
        {"lookup": lookup, "id": F.col(column)}
        for lookup, column in foreign_keys.items()
    )
    fact_counts_df = (
        read_table(spark, data_dir, FACTS)
        .select(unpivoted_keys)
        .groupBy("lookup", "id")
        .agg(F.count("*").alias("facts"))
    )
    lookups_df = stages_df.unionByName(statuses_df, allowMissingColumns=True)
    return lookups_df.join(fact_counts_df, ["lookup", "id"], "left").fillna(
        0, ["facts"]
    )


def date_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the date dimension, and return it with the number of facts closed on each day."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir)
    initialize(warehouse, (CALENDAR,))
    facts_df = read_table(spark, data_dir, FACTS)
    closed_counts_df = facts_df.groupBy(F.col("closed_date").alias("date_id")).agg(
        F.count("*").alias("closed_facts")
    )
    return (
        warehouse.read(CALENDAR)
        .join(closed_counts_df, "date_id", "left")
        .fillna(0, ["closed_facts"])
    )
