"""Turnaround reports: stage durations, lead times, ticket aging and handoff delays."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import quarter_label
from stageflow.functions.measures import sum_or_zero, sum_columns
from stageflow.functions.rows import stack
from stageflow.functions.statuses import is_completed, is_done_task, is_lost
from stageflow.operators.dimensions import with_client_name
from stageflow.operators.joins import lookup_join
from stageflow.operators.quantiles import (
    MEDIAN,
    P90,
    build_histogram,
    interpolated_quantile,
    nearest_rank_quantile,
)
from stageflow.plans.dimensions import get_team_members
from stageflow.schemas import CLIENTS, FACTS, WORK_COMPLETED, WORK_IN_PROGRESS
from stageflow.sources.warehouse import Warehouse, read_table, read_tables
from stageflow.workflow import REPORT_DATE

HANDOFF_KEYS = ("ticket_id", "from_stage")


def stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and p90 hours per client and stage, and flag each client's slowest stage."""
    facts, clients = read_tables(spark, data_dir, FACTS, CLIENTS)
    done_tasks = with_client_name(
        facts.filter(is_done_task() & (F.col("duration_hrs") >= 0)), clients
    )
    rank_window = Window.partitionBy("client_name").orderBy(
        F.desc("median_hrs"), F.desc("p90_hrs"), "stage_order"
    )
    return (
        build_histogram(done_tasks, ["client_name", "stage_order"], "duration_hrs")
        .groupBy("client_name", "stage_order")
        .agg(
            F.sum("frequency").alias("tasks"),
            nearest_rank_quantile(MEDIAN).alias("median_hrs"),
            nearest_rank_quantile(P90).alias("p90_hrs"),
        )
        .withColumn("is_bottleneck", F.row_number().over(rank_window) == 1)
    )


def ticket_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from lead generation to upload for completed tickets, by vendor category and upload quarter."""
    lead_times = read_table(spark, data_dir, WORK_COMPLETED).select(
        "category",
        quarter_label(F.col("uploaded_date_u")).alias("upload_quarter"),
        F.datediff("uploaded_date_u", "lead_generation_dt").alias("days"),
    )
    days = F.col("value")
    ticket_count = F.sum("frequency")
    return (
        build_histogram(
            lead_times.filter(F.col("days") >= 0),
            ["category", "upload_quarter"],
            "days",
        )
        .groupBy("category", "upload_quarter")
        .agg(
            ticket_count.alias("tickets"),
            (F.sum(days * F.col("frequency")) / ticket_count).alias("avg_days"),
            interpolated_quantile(MEDIAN).alias("median_days"),
            interpolated_quantile(P90).alias("p90_days"),
            F.max(days).alias("max_days"),
            (sum_or_zero("frequency", where=days <= 30) / ticket_count).alias(
                "within_30_days"
            ),
        )
    )


def open_ticket_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count open tickets by client, status and age band (days since assignment), with the oldest in each group."""
    status, age = F.col("ticket_status"), F.col("age")
    age_band = (
        F.when(age > 90, "91+")
        .when(age > 30, "31-90")
        .when(age > 7, "8-30")
        .when(age >= 0, "0-7")
        .otherwise("unknown")
    )
    oldest_ticket = F.min(
        F.when(age >= 0, F.struct((-age).alias("minus_age"), "ticket_id"))
    )
    return (
        read_table(spark, data_dir, WORK_IN_PROGRESS)
        .filter(~is_completed(status) & ~is_lost(status))
        .withColumn(
            "age",
            F.datediff(
                F.lit(report_date),
                F.coalesce("ticket_assigned_dt", "lead_generation_dt"),
            ),
        )
        .groupBy("client", "ticket_status", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("tickets"),
            (-oldest_ticket["minus_age"]).alias("max_age_days"),
            oldest_ticket["ticket_id"].alias("oldest_ticket_id"),
        )
    )


def _get_handoff_events(facts: DataFrame) -> DataFrame:
    """Count stage closes and next-stage starts per ticket, source stage, associate and epoch day."""
    stage = F.col("stage_order")
    event_rows = [
        {
            "from_stage": stage,
            "day": F.unix_date("closed_date"),
            "closes": 1,
            "starts": 0,
        },
        {
            "from_stage": stage - 1,
            "day": F.unix_date("start_date"),
            "closes": 0,
            "starts": 1,
        },
    ]
    return (
        facts.select("ticket_id", "associate_id", stack(event_rows))
        .dropna(subset=["day"])
        .groupBy(*HANDOFF_KEYS, "associate_id", "day")
        .agg(*sum_columns("closes", "starts"))
    )


def _aggregate_closings_by_receiving_team(events: DataFrame) -> DataFrame:
    """Return one row per close event and team that starts the next stage, with aggregates of that team's starts."""
    day = F.col("day")
    starts = F.col("starts")
    team = F.col("team_name")
    associate_window = Window.partitionBy(*HANDOFF_KEYS, "associate_id")
    own_starts = F.when(
        F.col("associate_id").isNotNull(), F.sum(starts).over(associate_window)
    )
    receivers = F.collect_set(F.when(starts > 0, F.struct(team.alias("to_team")))).over(
        Window.partitionBy(*HANDOFF_KEYS)
    )

    is_receiver = team.eqNullSafe(F.col("to_team"))
    team_starts = F.when(is_receiver, starts).otherwise(0)
    lookahead_window = Window.partitionBy(*HANDOFF_KEYS, "to_team").orderBy(day.desc())
    unbounded_window = lookahead_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_metrics = {
        "all_starts": F.sum(team_starts).over(unbounded_window),
        "own_starts": F.when(is_receiver, F.col("own_starts")),
        "later_starts": F.sum(team_starts).over(lookahead_window),
        "wait_days": F.sum(team_starts * day).over(lookahead_window)
        - F.sum(team_starts).over(lookahead_window) * day,
        "longest_wait": F.max(F.when(team_starts > 0, day)).over(lookahead_window)
        - day,
    }
    return (
        events.withColumns({"own_starts": own_starts, "receivers": receivers})
        .select("*", F.inline("receivers"))
        .withColumns(start_metrics)
        .filter(F.col("closes") > 0)
    )


def stage_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket wait times between the close of one stage and the start of the next, per pair of teams.

    Uses running sums over start events. Joining closes to starts would cause a many-to-many fan-out for
    tickets with erroneously duplicated stages.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.read(FACTS)
    teams = get_team_members(warehouse).select("associate_id", "team_name")
    events = lookup_join(
        _get_handoff_events(facts),
        teams,
        "associate_id",
        spread_by="ticket_id",
        keys_from=facts,
    )

    def weighted_sum(column: str) -> Column:
        return F.zeroifnull(F.sum(F.col("closes") * F.col(column)))

    return (
        _aggregate_closings_by_receiving_team(events)
        .groupBy("from_stage", F.col("team_name").alias("from_team"), "to_team")
        .agg(
            weighted_sum("all_starts").alias("handoffs"),
            weighted_sum("own_starts").alias("same_person"),
            (weighted_sum("all_starts") - weighted_sum("later_starts")).alias(
                "early_starts"
            ),
            F.try_divide(weighted_sum("wait_days"), weighted_sum("later_starts")).alias(
                "avg_wait_days"
            ),
            F.max("longest_wait").alias("max_wait_days"),
        )
    )
