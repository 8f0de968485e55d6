"""Unique and foreign key constraints, validated after loading because file storage does not enforce them."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.measures import sum_or_zero
from stageflow.functions.rows import any_of, stack
from stageflow.operators.unions import union_with_source_label
from stageflow.plans.setup import get_lookup_table
from stageflow.schemas import (
    ASSOCIATES,
    CALENDAR,
    CLIENTS,
    FACTS,
    OBJECTS,
    ROSTER,
    SHEET,
    STAGE_LOOKUP,
    STATUS_LOOKUP,
    TEAMS,
    TICKET_TABLES,
    TRACKER,
)
from stageflow.session import clone_session
from stageflow.sources.literals import create_literal_table
from stageflow.sources.warehouse import Warehouse, open_target_warehouse

KEY_VIOLATIONS = "key_violations"

# A key compresses to a few bytes in a file or shuffle, but takes about 100 bytes during aggregation. With
# Spark's default partition sizes, each task would hold about a gigabyte of keys.
KEYS_PER_TASK = 500_000
KEY_COUNT_SPARK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
}

# Rule name -> (tables, key columns). The key must be non-null and unique across the listed tables.
UNIQUE_KEYS = {
    "sheet_ticket": ([SHEET], ["exported_at", "ticket_id"]),
    "listed_object": ([OBJECTS], ["listed_at", "name"]),
    "roster_associate": ([ROSTER], ["associate_name"]),
    "stored_ticket": (TICKET_TABLES, ["ticket_id"]),
    "file_id": ([TRACKER], ["file_id"]),
    "fact_id": ([FACTS], ["fact_id"]),
    "fact_stage": ([FACTS], ["ticket_id", "stage_order"]),
    "client_name": ([CLIENTS], ["client_name"]),
    "associate_name": ([ASSOCIATES], ["associate_name"]),
    "team_name": ([TEAMS], ["team_name"]),
}

# Child table -> rule name -> (foreign key column, parent table, parent column).
FOREIGN_KEYS = {
    FACTS: {
        "fact_client": ("client_id", CLIENTS, "client_id"),
        "fact_associate": ("associate_id", ASSOCIATES, "associate_id"),
        "fact_stage": ("stage_order", STAGE_LOOKUP, "stage_order"),
        "fact_status": ("ticstatus_id", STATUS_LOOKUP, "ticket_status_id"),
        "fact_closed_date": ("closed_date", CALENDAR, "date_id"),
    },
    ROSTER: {
        "roster_associate": ("associate_name", ASSOCIATES, "associate_name"),
        "roster_team": ("team_name", TEAMS, "team_name"),
    },
}
STATIC_TABLES = (STAGE_LOOKUP, STATUS_LOOKUP, CALENDAR)


def find_key_violations(keys_df: DataFrame) -> DataFrame:
    """Return each ``key`` that contains a null or is duplicated, as an array of strings, with its ``row_count``."""
    has_null = any_of(F.isnull(column) for column in keys_df.columns)
    key = F.array(*[F.col(column).cast("string") for column in keys_df.columns])
    return (
        keys_df.groupBy(*keys_df.columns)
        .agg(F.count("*").alias("row_count"))
        .filter(has_null | (F.col("row_count") > 1))
        .select(key.alias("key"), has_null.alias("has_null"), "row_count")
    )


def check_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate unique keys, write the violations and return a summary per rule.

    Values are compared exactly as stored. The partition count scales with the row count to bound memory per task.
    """
    count_session = clone_session(spark, KEY_COUNT_SPARK_CONF)
    source = Warehouse(count_session, data_dir)
    target = open_target_warehouse(spark, data_dir, warehouse_dir)
    keys_by_rule = {
        rule: reduce(
            DataFrame.union, [source.read(name).select(*columns) for name in tables]
        )
        for rule, (tables, columns) in UNIQUE_KEYS.items()
    }
    counts_df = union_with_source_label(
        {
            rule: df.agg(F.count("*").alias("checked_rows"))
            for rule, df in keys_by_rule.items()
        },
        "rule",
    )
    row_counts = dict(counts_df.collect())
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(max(row_counts.values()) / KEYS_PER_TASK),
    )
    count_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    count_session.conf.unset(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    violations = union_with_source_label(
        {rule: find_key_violations(df) for rule, df in keys_by_rule.items()}, "rule"
    )
    has_null = F.col("has_null")
    violation_counts = (
        target.write(KEY_VIOLATIONS, violations)
        .groupBy("rule")
        .agg(
            sum_or_zero("row_count", where=has_null).alias("null_rows"),
            F.count_if(~has_null).alias("repeated_keys"),
            (sum_or_zero("row_count", where=~has_null) - F.count_if(~has_null)).alias(
                "surplus_rows"
            ),
        )
    )
    checked_counts = create_literal_table(spark, counts_df.schema, row_counts.items())
    passed = (F.col("null_rows") == 0) & (F.col("repeated_keys") == 0)
    return (
        checked_counts.join(violation_counts, "rule", "left")
        .fillna(0)
        .withColumn("passed", passed)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign key values with their row counts. Nulls are allowed.

    Each child table is scanned once and aggregated to its distinct values before the anti join.
    """
    source = Warehouse(spark, data_dir)

    def read_foreign_keys(table: str) -> DataFrame:
        rules = FOREIGN_KEYS[table].items()
        values = stack(
            {"rule": rule, "orphan_value": F.col(column).cast("string")}
            for rule, (column, _, _) in rules
        )
        return source.read(table).select(values)

    def read_parent_keys(table: str, column: str) -> DataFrame:
        parent = (
            get_lookup_table(source, table)
            if table in STATIC_TABLES
            else source.read(table)
        )
        return parent.select(F.col(column).cast("string").alias("orphan_value"))

    parent_keys = {
        rule: read_parent_keys(table, column)
        for rules in FOREIGN_KEYS.values()
        for rule, (_, table, column) in rules.items()
    }
    return (
        union_with_source_label(
            {table: read_foreign_keys(table) for table in FOREIGN_KEYS}, "table_name"
        )
        .filter(F.col("orphan_value").isNotNull())
        .groupBy("rule", "orphan_value")
        .agg(F.count("*").alias("row_count"))
        .join(
            union_with_source_label(parent_keys, "rule"),
            ["rule", "orphan_value"],
            "left_anti",
        )
    )
