"""File upload reports by client, team and vendor. Files match vendors where ``filename`` equals ``vendor_name``.

Files and tickets are each pre-aggregated to one row per vendor before joining, which avoids a
many-to-many fan-out for large vendors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.measures import (
    FILE_MEASURES,
    failure_rate,
    file_measures,
    sum_columns,
)
from stageflow.functions.rows import stack
from stageflow.functions.statuses import is_completed, is_successful_file
from stageflow.operators.dimensions import first_assignments, with_client_name
from stageflow.operators.joins import asof_join_forward, lookup_join
from stageflow.operators.merge import insert_if_absent
from stageflow.operators.tickets import get_current_tickets
from stageflow.plans.dimensions import get_team_map
from stageflow.schemas import (
    CLIENTS,
    FACTS,
    ROSTER,
    TICKET_TABLES,
    TRACKER,
    WORK_COMPLETED,
)
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, read_tables
from stageflow.workflow import FILE_SUCCESS

ROLES = {"checker": "qc_done_by", "uploader": "uploaded_by"}


def client_file_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vendor file metrics per client. A file counts once for every client that shares its vendor."""
    facts, clients, tracker = read_tables(spark, data_dir, FACTS, CLIENTS, TRACKER)
    vendor_files = tracker.groupBy(F.col("filename").alias("vendor_name")).agg(
        *file_measures(), F.max("modified_date").alias("last_file_date")
    )
    return (
        with_client_name(facts, clients)
        .select("client_name", "vendor_name")
        .distinct()
        .join(vendor_files, "vendor_name", "left")
        .groupBy("client_name")
        .agg(
            F.count("vendor_name").alias("vendors"),
            F.count_if(F.col("success_files") > 0).alias("confirmed_vendors"),
            *sum_columns(*FILE_MEASURES),
            F.max("last_file_date").alias("last_file_date"),
        )
    )


def team_file_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files each person checked and uploaded, with individual and team failure rates."""
    warehouse = Warehouse(spark, data_dir)
    # The team map only covers people named on tickets. Fall back to the roster for those named only on files.
    team_map = insert_if_absent(
        get_team_map(warehouse),
        first_assignments(warehouse.read(ROSTER)),
        ["associate_name"],
    )
    role_rows = stack(
        {"person": F.col(column), "role": role} for role, column in ROLES.items()
    )
    person_metrics = materialize(
        warehouse.read(TRACKER)
        .select("filename", "status", role_rows)
        .groupBy("person", "role")
        .agg(F.count_distinct("filename").alias("vendors"), *file_measures())
        .join(team_map.withColumnRenamed("associate_name", "person"), "person", "left")
        .withColumn("team_role", F.struct("team_name", "role"))
    )
    team_metrics = person_metrics.groupBy("team_role").agg(*sum_columns(*FILE_MEASURES))
    team_failure_rates = team_metrics.select(
        "team_role", failure_rate().alias("team_failure_rate")
    )
    return lookup_join(
        person_metrics, team_failure_rates, "team_role", spread_by="person"
    ).select(
        "team_name",
        "person",
        "role",
        "files",
        "vendors",
        "success_files",
        "failed_files",
        failure_rate().alias("failure_rate"),
        "team_failure_rate",
    )


def vendor_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tickets and files per vendor, flagging missing tickets, status mismatches and superseded successes."""
    completed, in_progress, tracker = read_tables(
        spark, data_dir, *TICKET_TABLES, TRACKER
    )
    vendor_tickets = (
        get_current_tickets(completed, in_progress)
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_completed(F.col("ticket_status"))).alias("completed_tickets"),
        )
    )
    vendor_files = tracker.groupBy(F.col("filename").alias("vendor_name")).agg(
        *file_measures(), F.max_by("status", "file_id").alias("latest_status")
    )
    has_completion = F.col("completed_tickets") > 0
    has_success = F.col("success_files") > 0
    finding = (
        F.when(F.col("tickets") == 0, "no_ticket")
        .when(has_completion & ~has_success, "completed_without_success")
        .when(has_success & ~has_completion, "success_without_completion")
        .when(
            has_success & ~F.col("latest_status").eqNullSafe(FILE_SUCCESS),
            "success_overtaken",
        )
        .otherwise("ok")
    )
    return (
        vendor_tickets.join(
            vendor_files.drop("failed_files"), "vendor_name", "full_outer"
        )
        .filter(F.col("vendor_name").isNotNull())
        .fillna(0)
        .withColumn("finding", finding)
    )


def upload_confirmation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each completed ticket to its vendor's first successful file on or after the upload date, if any."""
    completed, tracker = read_tables(spark, data_dir, WORK_COMPLETED, TRACKER)
    uploads = completed.selectExpr("ticket_id", "vendor_name", "uploaded_date_u AS day")
    successful_files = tracker.filter(is_successful_file()).selectExpr(
        "filename AS vendor_name", "modified_date AS day", "file_id", "uploaded_by"
    )
    return asof_join_forward(
        uploads, successful_files, "vendor_name", "day", spread_by="ticket_id"
    ).selectExpr(
        "ticket_id",
        "vendor_name",
        "day AS uploaded_date_u",
        "match.file_id",
        "match.uploaded_by",
        "match.day AS modified_date",
        "datediff(match.day, `day`) AS lag_days",
    )
