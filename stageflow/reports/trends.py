"""Trend reports for completed tasks and backlog."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import (
    day_name,
    explode_date_range,
    in_calendar,
    month_label,
    quarter_label,
    week_label,
)
from stageflow.functions.measures import sum_or_zero, sum_columns
from stageflow.functions.rows import stack
from stageflow.functions.statuses import is_done_task, is_upload_task
from stageflow.schemas import ASSOCIATES, CLIENTS, FACTS
from stageflow.sources.warehouse import read_table, read_tables
from stageflow.workflow import CALENDAR_START, STAGES, UNASSIGNED


def monthly_top_associates(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top associates by completed tasks per month and stage, breaking ties by product count, then name."""
    facts, associates = read_tables(spark, data_dir, FACTS, ASSOCIATES)
    rank_window = Window.partitionBy("month_year", "stage_order").orderBy(
        F.desc("done_tasks"), F.desc("products"), "associate_name"
    )
    return (
        facts.filter(is_done_task() & F.col("closed_date").isNotNull())
        .groupBy(
            F.trunc("closed_date", "month").alias("month"),
            "stage_order",
            "associate_id",
        )
        .agg(
            F.count("*").alias("done_tasks"),
            sum_or_zero("no_of_products").alias("products"),
        )
        .join(associates.filter(F.col("associate_name") != UNASSIGNED), "associate_id")
        .groupBy(
            month_label(F.col("month")).alias("month_year"),
            "stage_order",
            "associate_name",
        )
        .agg(*sum_columns("done_tasks", "products"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "month_year",
            "stage_order",
            "place",
            "associate_name",
            "done_tasks",
            "products",
        )
    )


def client_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly uploads per client, with zero-filled gaps, running totals and month-over-month changes."""
    facts, clients = read_tables(spark, data_dir, FACTS, CLIENTS)
    client_window = Window.partitionBy("client_name").orderBy("month")
    active_months = (
        facts.filter(is_upload_task() & in_calendar(F.col("closed_date")))
        .groupBy("client_id", F.trunc("closed_date", "month").alias("month"))
        .agg(
            F.count("*").alias("uploads"),
            sum_or_zero("no_of_products").alias("products"),
        )
        .join(clients, "client_id", "left")
        .groupBy("client_name", "month")
        .agg(*sum_columns("uploads", "products"))
        .withColumn(
            "quiet_until",
            F.coalesce(F.add_months(F.lead("month").over(client_window), -1), "month"),
        )
    )
    months = F.posexplode(
        F.sequence("month", "quiet_until", F.expr("INTERVAL 1 MONTH"))
    ).alias("months_on", "month")
    filled_months = active_months.select(
        "client_name", "uploads", "products", months
    ).withColumns(
        {
            name: F.when(F.col("months_on") == 0, F.col(name)).otherwise(0)
            for name in ("uploads", "products")
        }
    )
    return filled_months.select(
        "client_name",
        month_label(F.col("month")).alias("month_year"),
        "uploads",
        "products",
        F.sum("products").over(client_window).alias("products_to_date"),
        (F.col("products") - F.lag("products").over(client_window)).alias(
            "products_change"
        ),
        F.avg("uploads").over(client_window.rowsBetween(-2, 0)).alias("avg_uploads_3m"),
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed tasks per stage for all time and by year, quarter, month, week and weekday.

    Facts are pre-aggregated by day, stage, client and associate before being exploded across the levels.
    """
    closed_date = F.col("closed_date")
    levels = {
        "all": F.lit("all"),
        "year": F.year(closed_date).cast("string"),
        "quarter": quarter_label(closed_date),
        "month": month_label(closed_date),
        "week": week_label(closed_date),
        "weekday": day_name(closed_date),
    }
    daily_totals = (
        read_table(spark, data_dir, FACTS)
        .filter(is_done_task() & in_calendar(closed_date))
        .groupBy(closed_date, "stage_order", "client_id", "associate_id")
        .agg(
            F.count("*").alias("done_tasks"),
            sum_or_zero("no_of_products").alias("products"),
            sum_or_zero("no_of_categories").alias("categories"),
        )
    )
    return (
        daily_totals.select(
            "*",
            stack(
                {"level": level, "period": period} for level, period in levels.items()
            ),
        )
        .groupBy("level", "period", "stage_order")
        .agg(
            *sum_columns("done_tasks"),
            F.count_distinct("client_id").alias("clients"),
            F.count_distinct("associate_id").alias("associates"),
            *sum_columns("products", "categories"),
        )
    )


def daily_stage_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Count started, closed and still-open tasks per day and stage.

    The backlog is a running sum of daily starts minus closes, which avoids exploding each task into one
    row per open day. Events before ``first_day`` are assigned to the preceding day as an opening balance.
    Tasks that close before they start, or outside the calendar, are excluded.
    """
    start = F.col("start_date")
    closed = F.col("closed_date")
    baseline_date = first_day - timedelta(days=1)
    is_open = start.isNotNull() & closed.isNull() & F.col("duration_hrs").isNull()
    event_rows = stack(
        [
            {"on": start, "started": 1, "closed": 0},
            {"on": closed, "started": 0, "closed": 1},
        ]
    )
    events = (
        read_table(spark, data_dir, FACTS)
        .filter(
            (is_open | (closed >= start))
            & F.col("stage_order").isin([stage.order for stage in STAGES])
        )
        .select("stage_order", event_rows)
        .filter(F.col("on") <= last_day)
    )
    days = spark.range(1, numPartitions=1).select(
        explode_date_range(first_day, last_day).alias("on")
    )
    date_spine = days.select(
        stack(
            {"stage_order": stage.order, "started": 0, "closed": 0} for stage in STAGES
        ),
        "on",
    )
    running_window = Window.partitionBy("stage_order").orderBy("date_id")
    return (
        events.unionByName(date_spine)
        .groupBy(F.greatest("on", F.lit(baseline_date)).alias("date_id"), "stage_order")
        .agg(*sum_columns("started", "closed"))
        .withColumn(
            "backlog", F.sum(F.col("started") - F.col("closed")).over(running_window)
        )
        .filter(F.col("date_id") >= first_day)
    )
