"""Workload distribution and task rebalancing reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.measures import sum_columns
from stageflow.functions.rows import stack
from stageflow.functions.statuses import is_open_task
from stageflow.operators.joins import lookup_join
from stageflow.operators.running import add_running_totals
from stageflow.plans.dimensions import get_team_members
from stageflow.schemas import ASSOCIATES, FACTS
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import Warehouse, read_tables

# Hash buckets used to number each associate's tasks in parallel.
TASK_BUCKETS = 1_024
# Consecutive slots per block in the range join that matches reassigned tasks to recipients.
SLOTS_PER_BLOCK = 256


def associate_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each associate's peak concurrent tasks, total busy days and longest streak of busy days.

    The load changes only on the day a task starts and the day after it closes. These deltas are pre-aggregated
    by day, so each window partition is bounded by the number of calendar days, regardless of task count.
    """
    facts, associates = read_tables(spark, data_dir, FACTS, ASSOCIATES)
    event_rows = [
        {"day": F.col("start_date"), "change": 1, "tasks": 1},
        {"day": F.date_add("closed_date", 1), "change": -1, "tasks": 0},
    ]
    window = Window.partitionBy("associate_id").orderBy("day")
    load = F.col("load")
    busy_intervals = (
        facts.filter(
            F.col("associate_id").isNotNull()
            & (F.col("closed_date") >= F.col("start_date"))
        )
        .select("associate_id", stack(event_rows))
        .groupBy("associate_id", "day")
        .agg(*sum_columns("change", "tasks"))
        .withColumns(
            {
                "load": F.sum("change").over(window),
                "days": F.datediff(F.lead("day").over(window), "day"),
            }
        )
        .withColumn("streak", F.count_if(load == 0).over(window))
        .filter(load > 0)
    )
    streaks = busy_intervals.groupBy("associate_id", "streak").agg(
        *sum_columns("tasks", "days"),
        F.min(F.struct((-load).alias("minus_load"), "day")).alias("peak"),
    )
    associate_metrics = streaks.groupBy("associate_id").agg(
        *sum_columns("tasks"),
        (-F.min("peak")["minus_load"]).alias("peak_tasks"),
        F.min("peak")["day"].alias("peak_day"),
        F.sum("days").alias("busy_days"),
        F.max("days").alias("longest_streak"),
    )
    return associates.join(associate_metrics, "associate_id")


def get_member_workloads(warehouse: Warehouse) -> DataFrame:
    """Return each team member's open task count and oldest open task start date, including idle members."""
    open_task_metrics = (
        warehouse.read(FACTS)
        .filter(is_open_task())
        .groupBy("associate_id")
        .agg(
            F.count("*").alias("open_tasks"), F.min("start_date").alias("oldest_start")
        )
    )
    return (
        get_team_members(warehouse)
        .join(open_task_metrics, "associate_id", "left")
        .fillna(0, ["open_tasks"])
    )


def team_workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's open task count with the team average and report any surplus."""
    team_window = Window.partitionBy("team_name")
    open_tasks = F.col("open_tasks")
    return get_member_workloads(Warehouse(spark, data_dir)).select(
        "team_name",
        "associate_id",
        "associate_name",
        "open_tasks",
        "oldest_start",
        F.avg(open_tasks).over(team_window).alias("team_avg"),
        F.try_divide(open_tasks, F.sum(open_tasks).over(team_window)).alias(
            "team_share"
        ),
        F.greatest(
            open_tasks - F.ceil(F.avg(open_tasks).over(team_window)), F.lit(0)
        ).alias("surplus"),
    )


def _compute_rebalance_quotas(workloads: DataFrame) -> DataFrame:
    """Compute each member's outgoing and incoming task counts and starting slot offsets within the team.

    When tasks do not divide evenly, the busiest members keep the remainder to minimize reassignments.
    """
    team_window = Window.partitionBy("team_name")
    open_tasks = F.col("open_tasks")
    rank_window = team_window.orderBy(open_tasks.desc(), "associate_id")
    quotas = (
        workloads.withColumns(
            {
                "total": F.sum(open_tasks).over(team_window),
                "members": F.count("*").over(team_window),
            }
        )
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "excess", open_tasks - F.expr("(total + members - place) DIV members")
        )
        .withColumns(
            {
                "gives": F.greatest("excess", F.lit(0)),
                "takes": F.greatest(-F.col("excess"), F.lit(0)),
            }
        )
    )
    return quotas.select(
        "team_name",
        "associate_id",
        "gives",
        "takes",
        (F.sum("gives").over(rank_window) - F.col("gives")).alias("first_given"),
        (F.sum("takes").over(rank_window) - F.col("takes")).alias("first_taken"),
        F.sum("gives").over(team_window).alias("team_moves"),
    )


def _slot_to_block(slot_column: str) -> Column:
    return F.expr(f"{slot_column} DIV {SLOTS_PER_BLOCK}")


def rebalance_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fewest reassignments needed for open task counts within a team to differ by at most one.

    Each team's reassignments are numbered as slots. Overloaded members' tasks fill consecutive slots and each
    recipient is allocated a slot range, so tasks can be matched to recipients with an equi-join on slot blocks.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.read(FACTS)
    quotas = materialize(_compute_rebalance_quotas(get_member_workloads(warehouse)))
    tasks = facts.filter(is_open_task()).select(
        "fact_id", "associate_id", F.lit(1).alias("tasks")
    )
    joined = lookup_join(
        tasks,
        quotas.drop("takes", "first_taken"),
        "associate_id",
        spread_by="fact_id",
        how="inner",
    )
    bucket = F.pmod(F.hash("fact_id"), F.lit(TASK_BUCKETS))
    ranked = add_running_totals(
        joined.filter(F.col("gives") > 0),
        ["associate_id"],
        bucket,
        ["fact_id"],
        sums=["tasks"],
    )
    is_excess = F.col("tasks_so_far") <= F.col("gives")
    ranked = materialize(
        ranked.withColumn(
            "slot", F.when(is_excess, F.col("first_given") + F.col("tasks_so_far") - 1)
        )
    )
    recipients = (
        quotas.filter(F.col("takes") > 0)
        .selectExpr(
            "team_name",
            "associate_id AS taker",
            "first_taken",
            "first_taken + takes - 1 AS last_taken",
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(_slot_to_block("first_taken"), _slot_to_block("last_taken"))
            ),
        )
    )
    reassigned = (
        ranked.withColumn("block", _slot_to_block("slot"))
        .join(recipients.hint("merge"), ["team_name", "block"])
        .filter(F.col("slot").between(F.col("first_taken"), F.col("last_taken")))
    )
    unchanged = joined.filter(F.col("gives") == 0).unionByName(
        ranked.filter(F.col("slot").isNull()).select(*joined.columns)
    )
    return reassigned.unionByName(unchanged, allowMissingColumns=True).select(
        "fact_id",
        "team_name",
        F.col("associate_id").alias("from_associate_id"),
        F.coalesce("taker", "associate_id").alias("to_associate_id"),
        "team_moves",
    )
