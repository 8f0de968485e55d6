"""Extract recurring themes from the remarks on held and rejected tickets.

Remarks are split into clauses, since one remark often gives several reasons. A clause names a subject followed by
its problem, so clauses are grouped by their last non-stop word, and each theme is labelled with the common suffix
of its clauses: "price list is blurred" and "logo is blurred" both fall under "is blurred". Themes depend only on
the wording and relative frequency of the clauses, not on the size of the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.rows import stack
from stageflow.functions.text import normalize_text
from stageflow.operators.joins import lookup_join
from stageflow.schemas import WORK_IN_PROGRESS
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import open_target_warehouse, read_table

THEMED_CLAUSES = "themed_remarks"
NO_THEME = "(no recurring reason)"

HELD, REJECTED = "on hold", "rejected"

# Maps each free-text column to the workflow step at which it is written.
REMARK_STEPS = {
    "comments_bd": "intake",
    "remarks_bd": "intake",
    "raw_qc_remarks": "intake",
    "ticket_comments": "ticket",
    "remarks_s": "scrape",
    "remarks_c": "clean",
    "remarks_qc_u": "upload",
}

CLAUSE_DELIMITER_PATTERN = r"(?U)[,;!?\r\n]|\.(\s|\z)|\s\p{Pd}+\s"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}\p{Sc}]+"

# Words to ignore at the end of a clause.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "but",
    "by",
    "for",
    "from",
    "has",
    "have",
    "in",
    "is",
    "it",
    "of",
    "on",
    "or",
    "that",
    "the",
    "this",
    "to",
    "was",
    "were",
    "with",
)

# Minimum share of the tickets with remarks that must give a reason for it to count as recurring.
MIN_SHARE = 0.01


def extract_remark_clauses(tickets: DataFrame) -> DataFrame:
    """Split the remarks on held and rejected tickets into distinct lowercase clauses without punctuation.

    ``opens`` flags the first clause of a remark, which tends to be the cause; later ones tend to be follow-up actions.
    """
    remarks = stack(
        {"step": step, "remark": F.col(column)} for column, step in REMARK_STEPS.items()
    )
    raw_clauses = F.split(F.lower("remark"), CLAUSE_DELIMITER_PATTERN)
    clauses = F.transform(
        raw_clauses,
        lambda x: F.array_join(F.regexp_extract_all(x, F.lit(WORD_PATTERN), 0), " "),
    )
    return (
        tickets.withColumn("status", normalize_text(F.col("ticket_status")))
        .filter(F.col("status").isin(HELD, REJECTED))
        .select("ticket_id", "status", remarks)
        .select(
            "ticket_id",
            "status",
            "step",
            F.posexplode(F.array_remove(clauses, "")).alias("at", "clause"),
        )
        .groupBy("ticket_id", "status", "step", "clause")
        .agg((F.min("at") == 0).alias("opens"))
    )


def assign_themes(clauses: DataFrame, min_tickets: float) -> DataFrame:
    """Add each clause's ``theme``, or ``NO_THEME`` if its reason appears on fewer than ``min_tickets`` tickets."""
    reversed_words = F.reverse(F.split("clause", " "))
    reason = F.get(F.array_except(reversed_words, F.lit(list(STOP_WORDS))), 0)
    trimmed_words = F.slice(
        reversed_words,
        F.array_position(reversed_words, reason).cast("int"),
        F.size(reversed_words),
    )
    tokenized = clauses.withColumns({"reason": reason, "backwards": trimmed_words})

    # The common prefix of the lexicographic min and max arrays is the common prefix of the whole group.
    first = F.min("backwards")
    last = F.max("backwards")
    is_shared = F.array_append(
        F.zip_with(first, last, lambda left, right: left.eqNullSafe(right)), False
    )
    suffix = F.array_join(
        F.reverse(
            F.slice(first, 1, F.array_position(is_shared, False).cast("int") - 1)
        ),
        " ",
    )
    reasons = tokenized.groupBy("reason").agg(
        suffix.alias("theme"), F.count_distinct("ticket_id").alias("tickets")
    )
    themed = lookup_join(
        tokenized,
        reasons.filter(F.col("tickets") >= min_tickets),
        "reason",
        spread_by="ticket_id",
    )
    return themed.select(
        *clauses.columns, F.coalesce("theme", F.lit(NO_THEME)).alias("theme")
    )


def remark_themes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return each theme's held and rejected ticket counts, share of tickets with remarks, and main workflow step.

    Themes are sorted by ``opening_tickets``, the number of tickets with a remark that starts with the theme, so causes
    come before follow-ups. Each clause is also written to the warehouse with its ticket and theme for drill-down.
    """
    clauses = materialize(
        extract_remark_clauses(read_table(spark, data_dir, WORK_IN_PROGRESS))
    )
    ticket_count = clauses.select("ticket_id").distinct().count()
    themed = assign_themes(clauses, min_share * ticket_count)
    stored = open_target_warehouse(spark, data_dir, warehouse_dir).write(
        THEMED_CLAUSES, themed
    )
    per_ticket = stored.groupBy("theme", "ticket_id", "status").agg(
        F.bool_or("opens").alias("opens"),
        F.mode("step", deterministic=True).alias("step"),
        F.min(F.struct(F.length("clause"), "clause")).alias("shortest"),
    )
    themes = per_ticket.groupBy("theme").agg(
        F.count("*").alias("tickets"),
        F.count_if("opens").alias("opening_tickets"),
        F.count_if(F.col("status") == HELD).alias("held_tickets"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_tickets"),
        (F.count("*") / ticket_count).alias("ticket_share"),
        F.mode("step", deterministic=True).alias("main_step"),
        F.min("shortest")["clause"].alias("example"),
    )
    return themes.orderBy(F.desc("opening_tickets"), "theme")
