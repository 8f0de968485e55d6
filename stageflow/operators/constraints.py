"""Schema and key constraints that a database enforces on write but file storage does not."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from stageflow.operators.joins import can_broadcast


class ConstraintError(ValueError):
    """Raised when rows violate the target table's schema or key constraints."""


def require_columns(
    rows: DataFrame, allowed: Collection[str], required: Collection[str] = ()
) -> None:
    """Raise if any column is duplicated or not allowed, or if a required column is missing."""
    columns = rows.columns
    violations = {
        "repeated": {name for name in columns if columns.count(name) > 1},
        "missing": set(required) - set(columns),
        "unknown": set(columns) - set(allowed),
    }
    for violation, names in violations.items():
        if names:
            raise ConstraintError(f"{violation} columns: {', '.join(sorted(names))}")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a schema by name and cast them. Missing columns become null; unknown ones raise an error."""
    require_columns(rows, schema.names)
    values = dict.fromkeys(schema.names, "NULL") | {
        name: f"`{name}`" for name in rows.columns
    }
    casts = [
        f"CAST({values[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return rows.selectExpr(*casts)


def count_key_violations_by_block(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, as ``surplus`` per block of keys, the rows that duplicate a key or are null in the last key column.

    If that column is an integer, each block is a bitmap of 64 consecutive values, which greatly reduces the
    shuffle size for ids and stages. For other types, each key is its own block.
    """
    *leading_keys, last_key = keys
    block = F.col(last_key)
    distinct_count = F.least(F.count(last_key), F.lit(1))
    if isinstance(rows.schema[last_key].dataType, IntegralType):
        block = F.shiftright(last_key, 6)
        distinct_count = F.zeroifnull(
            F.bit_count(
                F.bit_or(F.expr(f"shiftleft(1L, CAST(`{last_key}` & 63 AS INT))"))
            )
        )
    return rows.groupBy(*leading_keys, block).agg(
        (F.count("*") - distinct_count).alias("surplus")
    )


def _has_key_violations(rows: DataFrame, keys: Sequence[str]) -> bool:
    return bool(
        count_key_violations_by_block(rows, keys).agg(F.max("surplus")).first()[0]
    )


def require_unique_key(rows: DataFrame, key: str, table: str) -> None:
    """Raise if the key column contains nulls or duplicates."""
    if not _has_key_violations(rows, [key]):
        return
    violations = (
        rows.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
    )
    violation_count, example = violations.agg(F.count("*"), F.min(key)).first()
    if violation_count:
        raise ConstraintError(
            f"{table}.{key} has {violation_count} null or repeated value(s), such as {example!r}"
        )


def require_no_new_repeats(
    kept: DataFrame,
    replaced: DataFrame,
    written: DataFrame,
    keys: Sequence[str],
    table: str,
) -> None:
    """Raise if overwriting ``replaced`` with ``written`` creates a duplicate key or adds to an existing duplicate.

    Legacy tables may already contain duplicate keys, and those must not block later loads.
    """
    matching = kept.join(written.select(*keys), list(keys), "left_semi")
    candidates = matching if can_broadcast(written) else kept
    if not _has_key_violations(
        candidates.select(*keys).union(written.select(*keys)).dropna(), keys
    ):
        return
    weighted_dfs = [(matching, 1, 1), (replaced, 1, 0), (written, 0, 1)]
    counts = [
        df.selectExpr(*keys, f"{before} AS before", f"{after} AS after")
        for df, before, after in weighted_dfs
    ]
    adds_duplicates = (F.sum("after") > F.greatest(F.sum("before"), F.lit(1))).alias(
        "is_worse"
    )
    violations = (
        reduce(DataFrame.union, counts)
        .dropna()
        .groupBy(*keys)
        .agg(adds_duplicates)
        .filter("is_worse")
    )
    (example,) = violations.agg(F.min(F.struct(*keys))).first()
    if example:
        raise ConstraintError(
            f"{table} would repeat its natural key {example.asDict()}"
        )
