"""Entity resolution for vendors that appear under several names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.components import connected_components
from stageflow.operators.joins import lookup_join
from stageflow.operators.similarity import find_similar_pairs
from stageflow.operators.tickets import get_current_tickets
from stageflow.schemas import TICKET_TABLES, TRACKER
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import read_tables

MIN_PHONE_DIGITS = 7


def contact_details() -> Column:
    """Return an array of a ticket's valid email, phone and tax number, each normalized and prefixed with its type."""
    email = F.lower(F.trim("e_mail_address"))
    phone = F.regexp_replace("contact_number", "[^0-9]", "")
    tax_id = F.upper(F.trim("gst_details"))
    valid_details = {
        "mail:": F.when(email.contains("@"), email),
        "phone:": F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
        "tax:": F.when(tax_id.rlike("[0-9]"), tax_id),
    }
    return F.array_compact(
        F.array(
            *[
                F.concat(F.lit(prefix), detail)
                for prefix, detail in valid_details.items()
            ]
        )
    )


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets that are linked by shared contact details, directly or transitively.

    This avoids a pairwise self-join. Each detail is represented by its minimum ticket id (its anchor), and
    only a ticket whose details have different anchors adds an edge, between those anchors. The resulting
    graph is therefore far smaller than the ticket tables.
    """
    tickets = get_current_tickets(*read_tables(spark, data_dir, *TICKET_TABLES))
    detail = F.explode_outer(contact_details()).alias("detail")
    details = materialize(tickets.select("ticket_id", "vendor_name", detail))
    shared_details = (
        details.groupBy("detail")
        .agg(F.min("ticket_id").alias("anchor"), F.count("*").alias("tickets"))
        .filter(F.col("tickets") > 1)
        .drop("tickets")
    )
    ticket_anchors = materialize(
        lookup_join(details, shared_details, "detail", spread_by="ticket_id")
        .groupBy("ticket_id", "vendor_name")
        .agg(F.collect_set("anchor").alias("anchors"))
        .withColumn("node", F.coalesce(F.array_min("anchors"), "ticket_id"))
    )
    roots = connected_components(
        ticket_anchors.select("node", F.explode("anchors").alias("anchor"))
    )
    grouped = lookup_join(
        ticket_anchors, roots, "node", spread_by="ticket_id"
    ).withColumn("group_id", F.coalesce("root", "node"))
    group_stats = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_tickets"),
        F.count_distinct("vendor_name").alias("group_names"),
    )
    enriched = lookup_join(grouped, group_stats, "group_id", spread_by="ticket_id")
    return enriched.select("ticket_id", "group_id", "group_tickets", "group_names")


def match_misspelt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched file names to all vendors within edit distance 2, after trimming and lowercasing."""
    completed, in_progress, tracker = read_tables(
        spark, data_dir, *TICKET_TABLES, TRACKER
    )
    names = completed.unionByName(in_progress).select("vendor_name").dropna().distinct()
    vendors = materialize(
        names.withColumn("right_text", F.lower(F.trim("vendor_name")))
    )
    unmatched = materialize(
        tracker.filter(F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(F.count("*").alias("files"))
        .join(vendors, F.col("filename") == F.col("vendor_name"), "left_anti")
        .withColumn("left_text", F.lower(F.trim("filename")))
    )
    pairs = find_similar_pairs(
        unmatched.selectExpr("left_text AS text"),
        vendors.selectExpr("right_text AS text"),
    )
    matches = pairs.join(unmatched, "left_text").join(vendors, "right_text")
    return matches.select("filename", "vendor_name", "distance", "files")
