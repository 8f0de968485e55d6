"""Exact quantiles for low-cardinality values, such as durations in whole days.

Rows are aggregated into a histogram before the shuffle, so the cost per group scales with its number of
distinct values rather than its row count.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN, P90 = Fraction(1, 2), Fraction(9, 10)


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and value, with ``frequency``, cumulative count ``up_to`` and ``group_size``."""
    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, F.col(value_column).alias("value"))
        .agg(F.count("*").alias("frequency"))
        .withColumn("up_to", F.sum("frequency").over(group_window.orderBy("value")))
        .withColumn("group_size", F.sum("frequency").over(group_window))
    )


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("up_to") >= position, F.col("value")))


def nearest_rank_quantile(quantile: Fraction) -> Column:
    """Aggregate a histogram group to the value at 1-based position ``ceil(quantile * n)``."""
    return _value_at(
        F.ceil(F.col("group_size") * quantile.numerator / quantile.denominator)
    )


def interpolated_quantile(quantile: Fraction) -> Column:
    """Aggregate a histogram group to the linearly interpolated value at 0-based position ``quantile * (n - 1)``."""
    position = (F.col("group_size") - 1) * quantile.numerator / quantile.denominator
    lower = _value_at(F.floor(position) + 1)
    upper = _value_at(F.ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - F.floor(position))
