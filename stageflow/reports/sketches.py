"""Approximate aggregations using bounded-size sketches, for queries whose exact results need a large shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import month_label, quarter_label
from stageflow.functions.measures import sum_columns
from stageflow.functions.statuses import is_failed_file
from stageflow.schemas import FACTS, TRACKER
from stageflow.sources.warehouse import open_target_warehouse, read_table

MONTHLY_SKETCHES = "client_month_sketches"

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct tickets and vendors per client for each month, each year and all time.

    HyperLogLog sketches are stored per client and month. Longer periods are unions of the stored
    sketches, so a vendor seen in several months counts once and the fact table is not rescanned.
    """
    monthly_sketches = (
        read_table(spark, data_dir, FACTS)
        .filter(F.col("closed_date").isNotNull())
        .groupBy("client_id", F.trunc("closed_date", "month").alias("month"))
        .agg(
            F.count("*").alias("tasks"),
            _distinct_sketch("ticket_id").alias("tickets"),
            _distinct_sketch("vendor_name").alias("vendors"),
        )
    )
    stored_sketches = open_target_warehouse(spark, data_dir, warehouse_dir).write(
        MONTHLY_SKETCHES, monthly_sketches
    )
    periods = F.array(
        month_label(F.col("month")), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        stored_sketches.withColumn("period", F.explode(periods))
        .groupBy("client_id", "period")
        .agg(
            *sum_columns("tasks"),
            F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("approx_tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("approx_vendors"),
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles per stage and closing quarter in one pass. Each estimate is an observed value."""
    quantiles = {"p50_hrs": 0.5, "p90_hrs": 0.9, "p99_hrs": 0.99}
    estimates = F.percentile_approx(
        "duration_hrs", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, FACTS)
        .filter(F.col("closed_date").isNotNull() & (F.col("duration_hrs") >= 0))
        .groupBy(
            "stage_order", quarter_label(F.col("closed_date")).alias("closed_quarter")
        )
        .agg(
            F.count("*").alias("tasks"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("duration_hrs").alias("max_hrs"),
        )
    )


def frequent_file_vendors(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find vendors that each account for at least ``share`` of all failed uploads.

    A frequent-items sketch returns at most ``2 / share`` candidates with no false negatives.
    A second pass counts only those, so the long tail of vendors is never shuffled and the counts are exact.
    """
    failed_uploads = read_table(spark, data_dir, TRACKER).filter(
        is_failed_file() & F.col("filename").isNotNull()
    )
    candidates = failed_uploads.freqItems(["filename"], share / 2).select(
        F.explode("filename_freqItems").alias("filename")
    )
    return (
        failed_uploads.join(F.broadcast(candidates), "filename")
        .groupBy("filename")
        .agg(F.count("*").alias("approx_failed"))
        .withColumn("total_failed", failed_uploads.agg(F.count("*")).scalar())
        .filter(F.try_divide("approx_failed", "total_failed") >= share)
    )
