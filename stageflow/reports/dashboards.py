"""Client, associate and team dashboards and their filters.

Each task is one fact row. Names with no dimension match are null and form their own group, so the
task counts on every dashboard sum to the fact row count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.measures import (
    TASK_MEASURES,
    task_measures,
    sum_or_zero,
    sum_columns,
)
from stageflow.functions.rows import any_of
from stageflow.functions.statuses import is_done_task
from stageflow.operators.dimensions import with_client_name
from stageflow.operators.facts import enrich_facts
from stageflow.plans.kpi import current_people, current_tasks
from stageflow.schemas import ASSOCIATES, CLIENTS, FACTS
from stageflow.sources.warehouse import Warehouse, open_target_warehouse, read_tables
from stageflow.workflow import COMPLETED_ID, OPEN_STATUS_IDS

DASHBOARDS = {
    "client": "client_name",
    "associate": "associate_name",
    "team": "team_name",
}
FILTER_TOTALS = "kpi_filter_totals"

# Filters matching more IDs than this are applied after the dimension joins instead of being pushed down to the scan.
MAX_PUSHDOWN_IDS = 1000


@dataclass(frozen=True)
class KpiFilter:
    """Optional allowlists of client, associate and team names. A task must match every list provided."""

    clients: Sequence[str] | None = None
    associates: Sequence[str] | None = None
    teams: Sequence[str] | None = None

    def passes(self, names: Column) -> Column:
        """Build the filter predicate over a struct of client, associate and team names."""
        condition = F.lit(True)
        for column, allowlist in zip(
            DASHBOARDS.values(),
            (self.clients, self.associates, self.teams),
            strict=True,
        ):
            if allowlist is not None:
                condition &= names[column].isin(*allowlist)
        return condition

    def may_pass(self, clients: DataFrame, associates: DataFrame) -> Column:
        """Build a pushdown predicate on the fact's foreign keys that matches a superset of the passing tasks."""
        condition = F.lit(True)
        if self.clients is not None:
            condition &= _build_pushdown_filter(
                clients.filter(F.col("client_name").isin(*self.clients)), "client_id"
            )
        if self.associates is not None or self.teams is not None:
            is_selected = KpiFilter(None, self.associates, self.teams).passes(
                F.struct("associate_name", "team_name")
            )
            condition &= _build_pushdown_filter(
                associates.filter(is_selected), "associate_id"
            )
        return condition


def _build_pushdown_filter(dimension: DataFrame, id_column: str) -> Column:
    ids = [
        member_id
        for (member_id,) in dimension.select(id_column).take(MAX_PUSHDOWN_IDS + 1)
    ]
    return F.col(id_column).isin(ids) if len(ids) <= MAX_PUSHDOWN_IDS else F.lit(True)


# Default filter presets for the dashboards.
KEY_CLIENTS = ("Pelandu Mart", "Welevra Bazaar", "Købrin Café, Inc.")
KEY_ASSOCIATES = ("Celadis Eskaken", "Oskedon Kavidan", "Zoëlin Márvek")
KEY_TEAMS = ("Team Alder", "Team Birch")
SAVED_FILTERS = {
    "none": KpiFilter(),
    "clients": KpiFilter(clients=KEY_CLIENTS),
    "associates": KpiFilter(associates=KEY_ASSOCIATES),
    "teams": KpiFilter(teams=KEY_TEAMS),
    "all": KpiFilter(KEY_CLIENTS, KEY_ASSOCIATES, KEY_TEAMS),
}


def client_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work progress, completed tasks and uploads per client."""
    facts, clients = read_tables(spark, data_dir, FACTS, CLIENTS)
    status = F.col("ticstatus_id")
    per_ticket = (
        with_client_name(facts, clients)
        .groupBy("client_name", "ticket_id")
        .agg(
            F.bool_or(status == COMPLETED_ID).alias("completed"),
            F.bool_or(status.isin(*OPEN_STATUS_IDS)).alias("open"),
            *task_measures(),
        )
    )
    return per_ticket.groupBy("client_name").agg(
        F.count("*").alias("tickets"),
        F.count_if("completed").alias("completed_tickets"),
        F.count_if("open").alias("open_tickets"),
        *sum_columns("tasks", "done_tasks"),
        (F.sum("done_tasks") / F.sum("tasks")).alias("progress"),
        *sum_columns("uploads", "products_uploaded"),
    )


def associate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute workload, completion rate, share of all completed tasks and rank per associate.

    Facts are pre-aggregated to one row per associate before joining names, so only aggregated rows are ranked.
    """
    facts, associates = read_tables(spark, data_dir, FACTS, ASSOCIATES)
    totals_by_id = facts.groupBy("associate_id").agg(
        *task_measures(),
        sum_or_zero("no_of_products", where=is_done_task()).alias("products"),
        F.sum(F.col("duration_hrs").cast("decimal(18,2)")).alias("hours"),
        F.count("duration_hrs").alias("timed_tasks"),
    )
    totals_by_name = (
        totals_by_id.join(associates, "associate_id", "left")
        .groupBy("associate_name")
        .agg(*sum_columns("tasks", "done_tasks", "products", "hours", "timed_tasks"))
    )
    return totals_by_name.select(
        "associate_name",
        "tasks",
        "done_tasks",
        (F.col("done_tasks") / F.col("tasks")).alias("completion_rate"),
        "products",
        F.try_divide(
            "done_tasks", F.sum("done_tasks").over(Window.partitionBy())
        ).alias("contribution"),
        F.try_divide(F.col("hours").cast("double"), "timed_tasks").alias(
            "avg_duration_hrs"
        ),
        F.dense_rank().over(Window.orderBy(F.desc("done_tasks"))).alias("done_rank"),
    )


def team_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute output, uploads and efficiency per team. Efficiency only includes tasks with a positive duration."""
    source = Warehouse(spark, data_dir)
    has_positive_duration = F.col("duration_hrs") > 0
    totals_by_id = (
        source.read(FACTS)
        .groupBy("associate_id")
        .agg(
            *task_measures(),
            sum_or_zero("duration_hrs", where=has_positive_duration).alias("hours"),
            sum_or_zero("no_of_products", where=has_positive_duration).alias(
                "timed_products"
            ),
        )
    )
    return (
        totals_by_id.join(current_people(source), "associate_id", "left")
        .groupBy("team_name", "team_lead")
        .agg(
            F.count_distinct("associate_name").alias("associates"),
            *sum_columns(*TASK_MEASURES),
            F.sum("hours").cast("decimal(18,2)").alias("total_hrs"),
            F.try_divide(F.sum("timed_products"), F.sum("hours").cast("double")).alias(
                "products_per_hr"
            ),
        )
    )


def _deduplicate_sorted_array(ordered: Column) -> Column:
    """Deduplicate a sorted array of structs, avoiding the quadratic comparisons of ``array_distinct``."""
    return F.filter(
        ordered, lambda item, index: ~item.eqNullSafe(F.get(ordered, index - 1))
    )


def aggregate_by_cell(
    kpi: DataFrame, cell_builders: Sequence[Callable[[Column], Column]]
) -> DataFrame:
    """Compute distinct ticket counts and task measures for each cell across several groupings of the KPI rows.

    Each cell builder maps a task's struct of names to its cell (grouping key), or to null to exclude it. Rows are
    exploded into cells only after pre-aggregation: measures are first summed per combination of names, and each
    ticket is first reduced to a single row, within which its cells are deduplicated.
    """
    names = F.struct(*DASHBOARDS.values())
    totals_by_names = kpi.groupBy(names.alias("names")).agg(*task_measures())
    per_ticket = kpi.groupBy("ticket_id").agg(F.collect_set(names).alias("names"))
    task_cells = F.array(*[build_cell(F.col("names")) for build_cell in cell_builders])
    sorted_cells = F.array(
        *[
            F.sort_array(F.transform("names", build_cell))
            for build_cell in cell_builders
        ]
    )
    ticket_cells = F.flatten(F.transform(sorted_cells, _deduplicate_sorted_array))
    tasks = totals_by_names.select(F.explode(task_cells).alias("cell"), *TASK_MEASURES)
    tickets = per_ticket.select(
        F.explode(ticket_cells).alias("cell"), F.lit(1).alias("tickets")
    )
    return (
        tasks.unionByName(tickets, allowMissingColumns=True)
        .filter(F.col("cell").isNotNull())
        .groupBy("cell")
        .agg(*sum_columns("tickets", *TASK_MEASURES))
        .select("cell.*", "tickets", *TASK_MEASURES)
    )


def filter_kpis(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, KpiFilter] = SAVED_FILTERS,
) -> DataFrame:
    """Compute all three dashboards for each named filter setting.

    ID predicates are pushed down to the scan, so facts that match no setting are dropped before any shuffle.
    """

    def build_cell(setting: str, dashboard: str, names: Column) -> Column:
        labels = F.lit(setting).alias("setting"), F.lit(dashboard).alias("dashboard")
        return F.when(
            settings[setting].passes(names),
            F.struct(*labels, names[DASHBOARDS[dashboard]].alias("name")),
        )

    cell_builders = [
        partial(build_cell, setting, dashboard)
        for setting, dashboard in product(settings, DASHBOARDS)
    ]
    source = Warehouse(spark, data_dir)
    facts = source.read(FACTS)
    clients = source.read(CLIENTS)
    associates = current_people(source)
    if KpiFilter() not in settings.values():
        facts = facts.filter(
            any_of(
                setting.may_pass(clients, associates) for setting in settings.values()
            )
        )
    matches_any_filter = any_of(
        setting.passes(F.struct(*DASHBOARDS.values())) for setting in settings.values()
    )
    return aggregate_by_cell(
        enrich_facts(facts, clients, associates).filter(matches_any_filter),
        cell_builders,
    )


def kpi_filter_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute and store totals for every combination of the three filters, so dashboards avoid a fact table scan.

    The ``by_`` flags distinguish an actual null name from a subtotal over all names.
    """

    def build_cell(grouping_set: tuple[str, ...], names: Column) -> Column:
        is_grouped = {
            dashboard: F.lit(dashboard in grouping_set) for dashboard in DASHBOARDS
        }
        flags = [
            flag.alias(f"by_{dashboard}") for dashboard, flag in is_grouped.items()
        ]
        keys = [
            F.when(is_grouped[dashboard], names[column]).alias(column)
            for dashboard, column in DASHBOARDS.items()
        ]
        return F.struct(*flags, *keys)

    cell_builders = [
        partial(build_cell, subset)
        for size in range(len(DASHBOARDS) + 1)
        for subset in combinations(DASHBOARDS, size)
    ]
    cube = aggregate_by_cell(current_tasks(Warehouse(spark, data_dir)), cell_builders)
    return open_target_warehouse(spark, data_dir, warehouse_dir).write(
        FILTER_TOTALS, cube
    )
