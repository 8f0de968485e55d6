"""Build facts from tickets, one row per ticket and stage, and denormalize them into the KPI table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import stage_duration, timestamp_literal
from stageflow.functions.rows import stack
from stageflow.functions.statuses import associate_key, decode, is_successful_file
from stageflow.functions.text import title_case
from stageflow.operators.dimensions import deduplicate_by_name
from stageflow.operators.joins import lookup_join
from stageflow.operators.merge import ACTION, plan_upserts, filter_by_batch_keys
from stageflow.operators.surrogate_keys import assign_surrogate_keys, get_max_id
from stageflow.schemas import FACTS, KPI, NATURAL_KEYS, SCHEMAS, TICKET_TABLES
from stageflow.sources.storage import materialize
from stageflow.workflow import COMPLETED_ID, STAGES

FACT_KEY = NATURAL_KEYS[FACTS]
FACT_VALUE_COLUMNS = (
    "vendor_name",
    "client_id",
    "associate_id",
    "stage_status",
    "ticstatus_id",
    "start_date",
    "closed_date",
    "no_of_products",
    "no_of_categories",
    "duration_hrs",
)


class Dimensions(NamedTuple):
    """The dimension tables referenced by the fact table."""

    clients: DataFrame
    associates: DataFrame
    statuses: DataFrame
    calendar: DataFrame


def filter_changed_tickets(tickets: DataFrame, watermark: datetime) -> DataFrame:
    """Return tickets inserted or updated strictly after the watermark. The filter is pushed down to the scan."""
    return tickets.filter(F.col("insert_date") > timestamp_literal(watermark))


def unpivot_stages(tickets: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each ticket into one row per stage, started or not, repeating the ``passthrough_columns``."""
    stages = stack(
        {
            "stage_order": stage.order,
            "person": F.col(stage.person),
            "status": F.col(stage.status),
            "start_date": F.col(stage.start),
            "closed_on": F.col(stage.closed),
            "no_of_products": F.col(stage.products),
            "no_of_categories": F.col(stage.categories),
        }
        for stage in STAGES
    )
    return tickets.select(*passthrough_columns, stages).withColumn(
        "associate_name", associate_key(F.col("person"))
    )


def build_stage_rows(
    tickets: DataFrame,
    dimensions: Dimensions,
    *passthrough_columns: str,
    tracker: DataFrame | None = None,
) -> DataFrame:
    """Build each ticket's four fact rows, without fact ids or update timestamps. A failed lookup gives a null id.

    Associate names are trimmed for the lookup but stored untrimmed. A closing date outside the calendar becomes
    null but is still used for the duration. If ``tracker`` is given, its successful files mark tickets as completed.
    """
    clients = deduplicate_by_name(
        dimensions.clients, "client_name", "client_id"
    ).withColumnRenamed("client_name", "client")
    statuses = dimensions.statuses.groupBy("ticket_status").agg(
        F.min("ticket_status_id").alias("ticstatus_id")
    )
    associates = deduplicate_by_name(
        dimensions.associates, "associate_name", "associate_id"
    )
    dates = dimensions.calendar.selectExpr(
        "date_id AS closed_on", "date_id AS closed_date"
    )

    enriched = lookup_join(tickets, clients, "client", spread_by="ticket_id")
    enriched = lookup_join(
        enriched, statuses, "ticket_status", spread_by="ticket_id", keys_from=tickets
    )
    if tracker is not None:
        enriched = _mark_uploaded_as_completed(
            enriched, "ticket_id", tracker, vendors_from=tickets
        )
    stages = unpivot_stages(
        enriched,
        *passthrough_columns,
        "ticket_id",
        "vendor_name",
        "client_id",
        "ticstatus_id",
    )
    stages = lookup_join(
        stages,
        associates,
        "associate_name",
        spread_by="ticket_id",
        keys_from=unpivot_stages(tickets),
    )
    stages = lookup_join(
        stages,
        dates,
        "closed_on",
        spread_by="ticket_id",
        keys_from=unpivot_stages(tickets),
    )
    return stages.select(
        *passthrough_columns,
        "ticket_id",
        "vendor_name",
        "client_id",
        "associate_id",
        "stage_order",
        title_case(F.col("status")).alias("stage_status"),
        "ticstatus_id",
        "start_date",
        "closed_date",
        "no_of_products",
        "no_of_categories",
        stage_duration(F.col("start_date"), F.col("closed_on")).alias("duration_hrs"),
    )


def deduplicate_tickets(tickets: DataFrame) -> DataFrame:
    """Return one row per ticket, equivalent to loading its rows sequentially in ``source_table`` order.

    The vendor comes from the first row and everything else from the last, so the facts need only one merge.
    """
    window = Window.partitionBy("ticket_id").orderBy(
        F.array_position(F.lit(list(TICKET_TABLES)), F.col("source_table"))
    )
    return (
        tickets.withColumn("vendor_name", F.first("vendor_name").over(window))
        .withColumn("_next", F.lead("ticket_id").over(window))
        .filter(F.col("_next").isNull())
        .drop("_next")
    )


def build_new_facts(
    tickets: DataFrame,
    dimensions: Dimensions,
    run_time: datetime,
    id_offset: Column,
    tracker: DataFrame | None = None,
) -> DataFrame:
    """Build complete fact rows with new surrogate keys. Expects one input row per ticket.

    Each ticket gets a block of ids, one per stage, so only a quarter as many rows have to be numbered.
    """
    numbered = assign_surrogate_keys(
        tickets, "ticket_no", ["ticket_id"], above=F.lit(-1)
    )
    fact_id = id_offset + F.col("ticket_no") * len(STAGES) + F.col("stage_order")
    metadata = {"fact_id": fact_id, "last_updated_at": timestamp_literal(run_time)}
    return (
        build_stage_rows(numbered, dimensions, "ticket_no", tracker=tracker)
        .withColumns(metadata)
        .drop("ticket_no")
    )


def build_fact_changes(
    facts: DataFrame,
    tickets: DataFrame,
    dimensions: Dimensions,
    tracker: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build a load's change set: the tickets' facts, plus any other facts newly completed by a successful file.

    An existing fact for a loaded ticket is always overwritten, but keeps its id and vendor.
    """
    ticket_ids = materialize(tickets.select("ticket_id"))
    batch = build_new_facts(
        deduplicate_tickets(tickets), dimensions, run_time, get_max_id("fact_id", facts)
    )
    existing = filter_by_batch_keys(facts, ticket_ids, "ticket_id")
    upserts = plan_upserts(
        existing, batch, FACT_KEY, insert_only=["fact_id", "vendor_name"]
    )

    is_in_batch = (F.col("ticket_id") == F.col("loaded")) & F.col("stage_order").isin(
        [stage.order for stage in STAGES]
    )
    other_facts = _filter_incomplete_facts(facts).join(
        ticket_ids.toDF("loaded"), is_in_batch, "left_anti"
    )
    vendors = (
        _filter_incomplete_facts(facts)
        .select("vendor_name")
        .union(tickets.select("vendor_name"))
    )
    candidates = upserts.unionByName(other_facts, allowMissingColumns=True)
    changes = _mark_uploaded_as_completed(
        candidates, "fact_id", tracker, vendors
    ).filter(f"{ACTION} IS NOT NULL OR uploaded")
    return changes.select(*facts.columns)


def get_facts_completed_by_files(facts: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the facts newly completed by a successful file, with their updated status."""
    return (
        _mark_uploaded_as_completed(_filter_incomplete_facts(facts), "fact_id", tracker)
        .filter("uploaded")
        .select(*facts.columns)
    )


def _filter_incomplete_facts(facts: DataFrame) -> DataFrame:
    """Keep only incomplete facts, so the completed majority skips the join with the file tracker."""
    return facts.filter(F.col("ticstatus_id") != COMPLETED_ID)


def _mark_uploaded_as_completed(
    df: DataFrame,
    row_key: str,
    tracker: DataFrame,
    vendors_from: DataFrame | None = None,
) -> DataFrame:
    """Mark rows as completed and flag them ``uploaded`` if their vendor has a successful file of any age.

    A null status stays null. ``vendors_from`` is a cheaper DataFrame to scan for hot vendor keys.
    """
    successful_files = tracker.filter(is_successful_file())
    uploaded = successful_files.select(
        F.col("filename").alias("vendor_name"), F.lit(True).alias("uploaded")
    ).distinct()
    status = F.col("ticstatus_id")
    new_status = F.when(F.col("uploaded") & status.isNotNull(), COMPLETED_ID).otherwise(
        status
    )
    flagged = lookup_join(
        df, uploaded, "vendor_name", spread_by=row_key, keys_from=vendors_from
    )
    return flagged.withColumn("ticstatus_id", new_status)


def enrich_facts(
    facts: DataFrame, clients: DataFrame, associates: DataFrame
) -> DataFrame:
    """Add client and associate columns to facts. A failed lookup leaves its columns null, including the id."""
    keyed = facts.withColumnsRenamed(
        {"client_id": "_client", "associate_id": "_associate"}
    )
    enriched = lookup_join(
        keyed,
        clients.withColumn("_client", F.col("client_id")),
        "_client",
        spread_by="fact_id",
    )
    associates = associates.withColumn("_associate", F.col("associate_id"))
    return lookup_join(
        enriched, associates, "_associate", spread_by="fact_id", keys_from=keyed
    )


def build_kpi_rows(
    enriched_facts: DataFrame, statuses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one denormalized KPI row per row from ``enrich_facts``. Stages are static, so they need no join."""
    statuses = statuses.withColumn("ticstatus_id", F.col("ticket_status_id"))
    calendar = calendar.withColumns(
        dict.fromkeys(["closed_date", "closed_date_id"], F.col("date_id"))
    )
    joined = lookup_join(enriched_facts, statuses, "ticstatus_id", spread_by="fact_id")
    joined = lookup_join(
        joined, calendar, "closed_date", spread_by="fact_id", keys_from=enriched_facts
    )
    derived_columns = {
        "stage": decode(
            F.col("stage_order"), {stage.order: stage.code for stage in STAGES}
        ),
        "stage_name": decode(
            F.col("stage_order"), {stage.order: stage.name for stage in STAGES}
        ),
        "closed_date_actual": F.col("closed_date"),
    }
    return joined.withColumns(derived_columns).select(*SCHEMAS[KPI].names)
