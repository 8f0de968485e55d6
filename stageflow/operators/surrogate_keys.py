"""Surrogate key generation without a global sort or a sequence."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_BUCKETS = 65_536


def get_max_id(id_column: str, *tables: DataFrame) -> Column:
    """Return the maximum id across the tables, with a lower bound of 0, as a scalar subquery."""
    existing_ids = reduce(
        DataFrame.union, [table.select(id_column) for table in tables]
    )
    return existing_ids.agg(F.greatest(F.max(id_column), F.lit(0))).scalar()


def assign_surrogate_keys(
    df: DataFrame,
    id_column: str,
    natural_key: Sequence[str],
    above: Column,
    lanes: int = NUM_BUCKETS,
) -> DataFrame:
    """Assign unique ids greater than ``above`` to rows with distinct natural keys.

    Keys are hashed into ``lanes`` buckets that are numbered in parallel, with ids interleaved across buckets.
    Ids depend only on the set of keys, so task retries are deterministic. Ids are not contiguous, but the
    buckets fill evenly, so the gaps are small relative to a large batch.
    """
    bucket = F.col("_lane")
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*natural_key), F.lit(lanes)))
        .withColumn(id_column, row_index * lanes + bucket + 1)
        .withColumn(id_column, F.col(id_column) + above)
        .drop("_lane")
    )
