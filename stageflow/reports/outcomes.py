"""Outcome reports for leads, tickets and scraped products."""

from datetime import date
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import month_label
from stageflow.functions.measures import sum_or_zero
from stageflow.functions.statuses import is_completed, is_lost
from stageflow.operators.tickets import get_current_tickets, get_status_versions
from stageflow.schemas import SHEET, TICKET_TABLES, WORK_COMPLETED
from stageflow.sources.warehouse import open_target_warehouse, read_table, read_tables
from stageflow.workflow import COMPLETED, REPORT_DATE, STAGES

FUNNEL_STEPS = ("scraped", "cleaned", "checked", "uploaded")
STATUS_HISTORY = "ticket_status_history"


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead funnel and outcomes by month and source. Each step requires all earlier stages to be complete."""
    step_conditions = accumulate(
        (F.lower(F.trim(stage.status)) == COMPLETED.lower() for stage in STAGES), and_
    )
    return (
        get_current_tickets(*read_tables(spark, data_dir, *TICKET_TABLES))
        .groupBy(month_label(F.col("lead_generation_dt")).alias("lead_month"), "source")
        .agg(
            F.count("*").alias("tickets"),
            *[
                F.count_if(condition).alias(step)
                for step, condition in zip(FUNNEL_STEPS, step_conditions, strict=True)
            ],
            F.count_if(is_completed(F.col("ticket_status"))).alias("completed"),
            F.count_if(is_lost(F.col("ticket_status"))).alias("lost"),
        )
        .withColumn("conversion", F.col("completed") / F.col("tickets"))
    )


def completion_curve(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE, weeks: int = 26
) -> DataFrame:
    """Compute the share of leads completed within N weeks per source, for N from 1 to ``weeks``.

    Using only completed tickets would understate lead times, since slow tickets are still open (right-censored).
    The denominator for week N is therefore all leads that are at least N weeks old.
    """
    lead_time_weeks = F.greatest(
        F.ceil(F.datediff("uploaded_date_u", "lead_generation_dt") / 7), F.lit(1)
    )
    is_uploaded = is_completed(F.col("ticket_status")) & (
        F.col("uploaded_date_u") >= F.col("lead_generation_dt")
    )
    age_weeks = F.floor(F.datediff(F.lit(report_date), "lead_generation_dt") / 7).cast(
        "int"
    )
    cohorts = (
        get_current_tickets(*read_tables(spark, data_dir, *TICKET_TABLES))
        .filter(age_weeks >= 1)
        .groupBy(
            "source",
            F.least(age_weeks, F.lit(weeks)).alias("age"),
            F.when(is_uploaded, lead_time_weeks).alias("took"),
        )
        .count()
    )
    return (
        cohorts.withColumn("week", F.explode(F.sequence(F.lit(1), "age")))
        .groupBy("source", "week")
        .agg(
            sum_or_zero("count").alias("leads"),
            sum_or_zero("count", where=F.col("took") <= F.col("week")).alias(
                "completed"
            ),
        )
        .withColumn("completed_share", F.col("completed") / F.col("leads"))
    )


def product_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaning yield, upload yield and re-upload count of scraped products per category and material."""
    count_columns = {
        "scraped": "no_of_products_s",
        "cleaned": "no_of_products_c",
        "uploaded": "no_of_products_u",
    }
    reupload_text = F.trim("reupload_master_products_count")
    is_valid_count = reupload_text.rlike(r"\A[0-9]{1,9}\z")
    sums = {name: F.sum(column) for name, column in count_columns.items()}
    return (
        read_table(spark, data_dir, WORK_COMPLETED)
        .filter(" AND ".join(f"{column} > 0" for column in count_columns.values()))
        .withColumn(
            "reuploads", F.when(is_valid_count, reupload_text.try_cast("bigint"))
        )
        .groupBy("category", "prod_type_s")
        .agg(
            F.count("*").alias("tickets"),
            *[total.alias(name) for name, total in sums.items()],
            (sums["cleaned"] / sums["scraped"]).alias("clean_yield"),
            (sums["uploaded"] / sums["scraped"]).alias("upload_yield"),
            sum_or_zero("reuploads").alias("reuploaded"),
            (F.count(reupload_text) - F.count("reuploads")).alias(
                "unreadable_reuploads"
            ),
        )
    )


def ticket_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the status history that the ticket tables do not retain: one row per status interval (SCD Type 2).

    An interval ends when an export shows a different status, not when the ticket is missing from an export. Each
    interval is derived from its first row, so all window functions share a single shuffle on ``ticket_id``.
    """
    ticket_window = Window.partitionBy("ticket_id")
    ordered_window = ticket_window.orderBy("exported_at")
    status_changes = (
        get_status_versions(read_table(spark, data_dir, SHEET))
        .withColumns(
            {
                "previous_status": F.lag("ticket_status").over(ordered_window),
                "position": F.row_number().over(ordered_window),
                "past_the_end": F.count("*").over(ticket_window) + 1,
            }
        )
        .filter(~F.col("ticket_status").eqNullSafe(F.col("previous_status")))
    )
    status_intervals = status_changes.select(
        "ticket_id",
        F.row_number().over(ordered_window).alias("spell_no"),
        "ticket_status",
        "previous_status",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead("position").over(ordered_window), "past_the_end")
            - F.col("position")
        ).alias("exports"),
    )
    return open_target_warehouse(spark, data_dir, warehouse_dir).write(
        STATUS_HISTORY, status_intervals
    )
