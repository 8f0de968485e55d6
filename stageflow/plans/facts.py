"""Fact table loads: incremental using the ticket watermarks, or a full rebuild from the ticket tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import timestamp_literal
from stageflow.operators.facts import (
    FACT_KEY,
    deduplicate_tickets,
    get_facts_completed_by_files,
    filter_changed_tickets,
    build_fact_changes,
    enrich_facts,
    build_new_facts,
    build_stage_rows,
)
from stageflow.operators.merge import filter_by_batch_keys
from stageflow.operators.unions import union_with_source_label
from stageflow.plans.dimensions import load_client_and_associate_dimensions
from stageflow.plans.marks import RELOAD_QUEUES, read_watermarks, write_watermarks
from stageflow.plans.setup import ALL_TABLES, LOOKUP_TABLES, get_dimensions
from stageflow.schemas import ASSOCIATES, CLIENTS, FACTS, TICKET_TABLES, TRACKER
from stageflow.sources.warehouse import Warehouse, open_target_warehouse
from stageflow.workflow import DEFAULT_RUN_TIME


def get_changed_tickets(warehouse: Warehouse) -> DataFrame:
    """Return ticket rows newer than their table's watermark or queued for reload, with their ``source_table``."""
    changed = {}
    for name, watermark in read_watermarks(warehouse, *TICKET_TABLES).items():
        tickets = warehouse.read(name)
        changed[name] = filter_changed_tickets(tickets, watermark)
        if warehouse.has(RELOAD_QUEUES[name]):
            older_rows = tickets.filter(
                F.col("insert_date") <= timestamp_literal(watermark)
            )
            changed[name] = changed[name].union(
                filter_by_batch_keys(
                    older_rows, warehouse.read(RELOAD_QUEUES[name]), "ticket_id"
                )
            )
    return union_with_source_label(changed, "source_table")


def load_facts(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert facts for changed tickets and reconcile all facts with successful files, in a single write."""
    existing = warehouse.read(FACTS)
    tickets = get_changed_tickets(warehouse)
    dimensions = get_dimensions(warehouse)
    changes = build_fact_changes(
        existing, tickets, dimensions, warehouse.read(TRACKER), run_time
    )
    with warehouse.transaction():
        warehouse.upsert(FACTS, changes, ["fact_id"])
        warehouse.forget(*RELOAD_QUEUES.values())


def stored_fact_id(warehouse: Warehouse) -> Column:
    """Return a column holding ``fact_id`` for facts that exist at call time, and null for facts added later."""
    is_existing = (
        F.col("fact_id") <= warehouse.read(FACTS).agg(F.max("fact_id")).scalar()
    )
    return F.when(is_existing, F.col("fact_id")).alias("stored_fact_id")


def advance_ticket_watermarks(warehouse: Warehouse, run_time: datetime) -> None:
    """Record that all ticket changes up to ``run_time`` have been loaded into the fact table."""
    write_watermarks(warehouse, dict.fromkeys(TICKET_TABLES, run_time))


def stage_delta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the next fact load: four stage rows per ticket changed since its table's watermark."""
    warehouse = Warehouse(spark, data_dir)
    return build_stage_rows(
        get_changed_tickets(warehouse), get_dimensions(warehouse), "source_table"
    )


def update_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load changed tickets, advance watermarks and return all facts. ``stored_fact_id`` is null for new facts."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir, *ALL_TABLES)
    existing_fact_id = stored_fact_id(warehouse)
    with warehouse.transaction():
        load_facts(warehouse, run_time)
        advance_ticket_watermarks(warehouse, run_time)
    facts = warehouse.read(FACTS)
    return facts.select("fact_id", existing_fact_id, *facts.columns[1:])


def reconcile_with_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Mark facts completed for vendors with a successful file, and return each fact's old and new status."""
    warehouse = open_target_warehouse(spark, data_dir, warehouse_dir, FACTS, TRACKER)
    existing = warehouse.read(FACTS)
    completed = warehouse.upsert(
        FACTS,
        get_facts_completed_by_files(existing, warehouse.read(TRACKER)),
        ["fact_id"],
    )
    return existing.join(
        completed.selectExpr("fact_id", "ticstatus_id AS new_status_id"),
        "fact_id",
        "left",
    ).select(
        "fact_id",
        *FACT_KEY,
        "stage_status",
        F.col("ticstatus_id").alias("old_status_id"),
        F.coalesce("new_status_id", "ticstatus_id").alias("ticstatus_id"),
        F.col("new_status_id").isNotNull().alias("changed"),
        "last_updated_at",
    )


def rebuild_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild clients, associates and facts from the ticket tables, e.g. after data loss or a rule change.

    Surrogate keys are regenerated, so the returned facts have client and associate names instead of ids.
    """
    warehouse = open_target_warehouse(
        spark, data_dir, warehouse_dir, *TICKET_TABLES, TRACKER, *LOOKUP_TABLES
    )
    tickets = union_with_source_label(
        {name: warehouse.read(name) for name in TICKET_TABLES}, "source_table"
    )
    with warehouse.transaction():
        warehouse.forget(CLIENTS, ASSOCIATES, FACTS)
        load_client_and_associate_dimensions(warehouse)
        dimensions = get_dimensions(warehouse)
        tracker = warehouse.read(TRACKER)
        facts = warehouse.write(
            FACTS,
            build_new_facts(
                deduplicate_tickets(tickets), dimensions, run_time, F.lit(0), tracker
            ),
        )
        advance_ticket_watermarks(warehouse, run_time)
    enriched = enrich_facts(facts, dimensions.clients, dimensions.associates)
    display_columns = {"client_id": "client_name", "associate_id": "associate_name"}
    return enriched.select(
        *[
            display_columns.get(name, name)
            for name in facts.columns
            if name != "last_updated_at"
        ]
    )
