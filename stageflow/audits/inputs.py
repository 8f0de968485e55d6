"""Data profiling for source sheets and workbooks before they are loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.cells import is_bad_count, parse_date
from stageflow.functions.dates import stage_duration
from stageflow.functions.measures import sum_or_zero
from stageflow.functions.rows import differing_columns, row_accessor, stack
from stageflow.functions.text import empty_to_null, normalize_header, strip_white_space
from stageflow.operators.cleaning import backfill_milestones, parse_dates
from stageflow.operators.joins import lookup_join
from stageflow.operators.quantiles import MEDIAN, build_histogram, nearest_rank_quantile
from stageflow.operators.tickets import get_latest_valid_rows, get_ticket_versions
from stageflow.schemas import (
    COUNT_COLUMNS,
    MILESTONE_COLUMNS,
    SHEET,
    TICKET_COLUMNS,
    TICKET_DETAIL_COLUMNS,
    WORKBOOKS,
)
from stageflow.sources.warehouse import read_table
from stageflow.sources.workbooks import decode_workbooks, extract_sheet_headers
from stageflow.workflow import STAGES


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each export for missing values, whitespace padding and invalid dates or counts.

    Cells are pre-aggregated by value, so each distinct value is shuffled and validated once.
    """
    column = F.col("column_name")
    value = F.col("value")
    is_invalid = F.when(
        column.isin(*MILESTONE_COLUMNS), value.isNotNull() & parse_date(value).isNull()
    ).when(column.isin(*COUNT_COLUMNS), is_bad_count(value))
    return (
        read_table(spark, data_dir, SHEET)
        .unpivot("exported_at", list(TICKET_COLUMNS), "column_name", "cell")
        .groupBy(
            "exported_at", "column_name", empty_to_null(F.col("cell")).alias("value")
        )
        .count()
        .groupBy("exported_at", "column_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero("count", where=value.isNull()).alias("missing"),
            F.count(value).alias("distinct_values"),
            sum_or_zero("count", where=strip_white_space(value) != value).alias(
                "padded"
            ),
            F.max(F.length(value)).alias("max_length"),
            sum_or_zero("count", where=is_invalid).alias("invalid"),
        )
    )


def backfilled_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and median of each stage's durations, split by entered versus backfilled dates.

    A skipped stage is backfilled with the same later date for start and close, which biases durations downward.
    """
    parsed_df = parse_dates(get_latest_valid_rows(read_table(spark, data_dir, SHEET)))
    backfilled_df = backfill_milestones(
        parsed_df.withColumn("typed", F.struct(*MILESTONE_COLUMNS))
    )
    stages = stack(
        {
            "stage_order": stage.order,
            "start_backfilled": row_accessor("typed")(stage.start).isNull(),
            "close_backfilled": row_accessor("typed")(stage.closed).isNull(),
            "hours": stage_duration(F.col(stage.start), F.col(stage.closed)),
        }
        for stage in STAGES
    )
    group_columns = ["stage_order", "start_backfilled", "close_backfilled"]
    return (
        build_histogram(
            backfilled_df.select(stages).dropna(subset=["hours"]),
            group_columns,
            "hours",
        )
        .groupBy(*group_columns)
        .agg(
            sum_or_zero("frequency").alias("tasks"),
            sum_or_zero("frequency", where=F.col("value") == 0).alias(
                "zero_hour_tasks"
            ),
            nearest_rank_quantile(MEDIAN).alias("median_hrs"),
        )
    )


def sheet_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets added, removed or changed between consecutive exports.

    Nulls and empty strings compare equal. Ticket versions are compared with lag and lead to avoid a self-join
    on the wide sheet.
    """
    sheet = read_table(spark, data_dir, SHEET)
    export_window = Window.orderBy("exported_at")
    exports = (
        sheet.select("exported_at")
        .distinct()
        .withColumn("export_before", F.lag("exported_at").over(export_window))
        .withColumn("export_after", F.lead("exported_at").over(export_window))
    )
    snapshot = F.struct(
        "exported_at",
        *[empty_to_null(F.col(name)).alias(name) for name in TICKET_DETAIL_COLUMNS]
    )
    ticket_window = Window.partitionBy("ticket_id").orderBy("exported_at")
    versions = (
        get_ticket_versions(sheet)
        .select("ticket_id", "exported_at", snapshot.alias("now"))
        .withColumns(
            {
                "before": F.lag("now").over(ticket_window),
                "next_seen": F.lead("exported_at").over(ticket_window),
            }
        )
        .select(
            "ticket_id",
            "exported_at",
            "next_seen",
            F.col("before.exported_at").alias("last_seen"),
            differing_columns(
                row_accessor("before"), row_accessor("now"), TICKET_DETAIL_COLUMNS
            ).alias("edits"),
        )
    )
    is_new = ~F.col("last_seen").eqNullSafe(F.col("export_before"))
    is_edited = F.col("last_seen").isNotNull() & (F.col("edits") != "")
    upsert_event = {
        "exported_at": F.col("exported_at"),
        "change_type": F.when(is_new, "added").when(is_edited, "changed"),
        "changed_columns": F.when(~is_new, F.col("edits")),
    }
    delete_event = {
        "exported_at": F.col("export_after"),
        "change_type": F.when(
            ~F.col("next_seen").eqNullSafe(F.col("export_after")), "removed"
        ),
        "changed_columns": None,
    }
    return (
        lookup_join(
            versions, exports, "exported_at", spread_by="ticket_id", keys_from=sheet
        )
        .select("ticket_id", stack([upsert_event, delete_event]))
        .filter(F.col("change_type").isNotNull())
        .select("exported_at", "ticket_id", "change_type", "changed_columns")
    )


def workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook header variant, the column it maps to, and when it was first and last seen."""
    column_name = normalize_header(F.col("header"))
    return (
        extract_sheet_headers(
            decode_workbooks(read_table(spark, data_dir, WORKBOOKS), keep_cells=False)
        )
        .groupBy("header")
        .agg(
            column_name.alias("column_name"),
            column_name.isin(*TICKET_COLUMNS).alias("known"),
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
