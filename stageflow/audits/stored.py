"""Consistency checks within and across the stored ticket and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.rows import differing_columns, row_accessor, stack
from stageflow.functions.statuses import associate_key, is_completed, is_successful_file
from stageflow.functions.text import normalize_text
from stageflow.operators.facts import FACT_KEY, FACT_VALUE_COLUMNS, build_stage_rows
from stageflow.operators.joins import lookup_join
from stageflow.operators.tickets import get_current_tickets
from stageflow.operators.unions import union_with_source_label
from stageflow.plans.setup import get_dimensions
from stageflow.schemas import (
    FACTS,
    MILESTONE_COLUMNS,
    TICKET_TABLES,
    TRACKER,
    WORK_IN_PROGRESS,
)
from stageflow.sources.warehouse import Warehouse, read_tables
from stageflow.workflow import COMPLETED_ID, FIRST_STAGE, STAGES


def reopened_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets present in both ticket tables, flagging those still reported as completed."""
    completed, in_progress, facts = read_tables(spark, data_dir, *TICKET_TABLES, FACTS)
    fact_statuses = (
        facts.filter(F.col("stage_order") == FIRST_STAGE.order)
        .groupBy("ticket_id")
        .agg(F.max("ticstatus_id").alias("fact_status_id"))
    )
    return (
        in_progress.join(
            completed.selectExpr("ticket_id", "insert_date AS completed_at"),
            "ticket_id",
        )
        .join(fact_statuses, "ticket_id", "left")
        .select(
            "ticket_id",
            "client",
            "ticket_status",
            "completed_at",
            F.col("insert_date").alias("changed_at"),
            F.datediff("insert_date", "completed_at").alias("days_between"),
            "fact_status_id",
            F.col("fact_status_id").eqNullSafe(COMPLETED_ID).alias("shown_completed"),
        )
    )


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile facts with the current ticket tables and file tracker, returning missing, surplus or changed rows."""
    source = Warehouse(spark, data_dir)
    tickets = get_current_tickets(*map(source.read, TICKET_TABLES))
    expected_facts = build_stage_rows(
        tickets, get_dimensions(source), tracker=source.read(TRACKER)
    )
    differences = differing_columns(
        row_accessor("expected"), row_accessor("stored"), FACT_VALUE_COLUMNS
    )
    unmatched_finding = F.when(F.col("fact_id").isNull(), "missing").when(
        F.col("is_expected").isNull(), "surplus"
    )
    return (
        expected_facts.withColumn("is_expected", F.lit(True))
        .alias("expected")
        .join(source.read(FACTS).alias("stored"), list(FACT_KEY), "full_outer")
        .filter(unmatched_finding.isNotNull() | (differences != ""))
        .select(
            *FACT_KEY,
            unmatched_finding.otherwise("differs").alias("finding"),
            F.when(unmatched_finding.isNull(), differences).alias("differing_columns"),
        )
    )


def file_completed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets reported as completed only because their vendor has a successful file.

    Files are matched on the vendor name that the facts were first loaded with, so the output uses that name.
    ``predates_lead`` flags suspect matches, where the vendor's latest successful file is older than the ticket.
    """
    in_progress, facts, tracker = read_tables(
        spark, data_dir, WORK_IN_PROGRESS, FACTS, TRACKER
    )
    vendor_successes = (
        tracker.filter(is_successful_file())
        .groupBy(F.col("filename").alias("vendor_name"))
        .agg(
            F.count("*").alias("success_files"),
            F.max("modified_date").alias("last_success_date"),
        )
    )
    completed_facts = facts.filter(
        (F.col("stage_order") == FIRST_STAGE.order)
        & (F.col("ticstatus_id") == COMPLETED_ID)
    )
    incomplete_tickets = in_progress.filter(~is_completed(F.col("ticket_status"))).drop(
        "vendor_name"
    )
    status_mismatches = incomplete_tickets.join(
        completed_facts.select("ticket_id", "vendor_name").distinct(), "ticket_id"
    )
    return lookup_join(
        status_mismatches,
        vendor_successes,
        "vendor_name",
        spread_by="ticket_id",
        how="inner",
        keys_from=completed_facts,
    ).select(
        "ticket_id",
        "client",
        "vendor_name",
        "ticket_status",
        "success_files",
        "last_success_date",
        (F.col("last_success_date") < F.col("lead_generation_dt")).alias(
            "predates_lead"
        ),
    )


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client, associate and status values with no dimension match, along with suggested corrections."""
    source = Warehouse(spark, data_dir)
    completed, in_progress = map(source.read, TICKET_TABLES)
    clients, associates, statuses, _ = get_dimensions(source)
    lookup_keys = [
        {"lookup": "client", "value": F.col("client")},
        {"lookup": "status", "value": F.col("ticket_status")},
        *[
            {"lookup": "associate", "value": associate_key(F.col(stage.person))}
            for stage in STAGES
        ],
    ]
    values_by_lookup = {
        "client": clients.selectExpr("client_name AS value"),
        "status": statuses.selectExpr("ticket_status AS value"),
        "associate": associates.selectExpr("associate_name AS value"),
    }
    dimension_values = union_with_source_label(values_by_lookup, "lookup")
    normalized_value = normalize_text(F.col("value"))
    suggestions = dimension_values.groupBy(
        "lookup", normalized_value.alias("spelling")
    ).agg(F.min_by("value", F.struct(F.length("value"), "value")).alias("suggestion"))
    return (
        completed.unionByName(in_progress)
        .select(stack(lookup_keys))
        .filter(F.col("value").isNotNull())
        .groupBy("lookup", "value")
        .agg(F.count("*").alias("occurrences"))
        .join(dimension_values, ["lookup", "value"], "left_anti")
        .withColumn("spelling", normalized_value)
        .join(suggestions, ["lookup", "spelling"], "left")
        .drop("spelling")
    )


def milestone_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestones dated before the preceding non-null milestone, since these distort durations.

    Ordering is checked within each row, so only tickets with out-of-order dates are exploded.
    """
    source = Warehouse(spark, data_dir)
    milestone_dates = F.array_compact(F.array(*MILESTONE_COLUMNS))
    milestones = [
        F.when(
            F.col(name).isNotNull(),
            F.struct(F.lit(name).alias("name"), F.col(name).alias("day")),
        )
        for name in MILESTONE_COLUMNS
    ]
    return (
        union_with_source_label(
            {name: source.read(name) for name in TICKET_TABLES}, "table_name"
        )
        .filter(milestone_dates != F.sort_array(milestone_dates))
        .select(
            "table_name",
            "ticket_id",
            F.array_compact(F.array(*milestones)).alias("dated"),
        )
        .select("*", F.posexplode("dated").alias("position", "this"))
        .withColumn("previous", F.get("dated", F.col("position") - 1))
        .filter(F.col("this.day") < F.col("previous.day"))
        .selectExpr(
            "table_name",
            "ticket_id",
            "this.name AS column_name",
            "this.day AS milestone_date",
            "previous.name AS previous_column",
            "previous.day AS previous_date",
            "datediff(previous.day, this.day) AS days_early",
        )
    )
