"""Deduplicate to one complete row per key. DataFrames are unordered, so sort columns are always required."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key.

    Spark plans this as a window group limit on both sides of the shuffle. Each input partition emits one
    row per key, so a hot key does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key."""
    return keep_first(df, keys, [F.desc(column) for column in order_by])
