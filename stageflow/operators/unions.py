"""Helpers for unioning tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union tables by column name, prepending ``label_column`` with each row's source table name."""
    return reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(name).alias(label_column), "*")
            for name, df in tables.items()
        ],
    )
