"""Compute merge change sets: the rows to write, given a target table and an incoming batch.

Planning reads only the target rows that the batch touches, and only the columns needed to choose an
action. ``Warehouse.upsert`` then applies the change set to the affected files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.rows import RowAccessor, row_accessor
from stageflow.operators.dedupe import keep_first
from stageflow.schemas import ABSENT_COLUMNS
from stageflow.sources.storage import materialize

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

UpdateCondition = Callable[[RowAccessor, RowAccessor], Column]


def filter_by_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key is in the batch, which are the only ones needed to plan upserts.

    Spark broadcasts the keys of a small materialized batch, so the other rows are dropped at the scan.
    """
    return target.join(batch.select(key), key, "left_semi").select(*target.columns)


def plan_upserts(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_condition: UpdateCondition | None = None,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return each batch row as it would be stored, with its merge ``action``. Batch keys must be unique.

    New keys are inserted. Existing keys are updated where ``update_condition(target_row, batch_row)`` is true, or
    always if no condition is given. Updates preserve the target's ``insert_only`` columns, columns missing from the
    batch, and columns that a row lists as ``absent``. The condition sees the latter two as null in the batch.
    """
    batch_columns = set(batch.columns)

    def get_batch_column(name: str) -> Column:
        return row_accessor("new")(name) if name in batch_columns else F.lit(None)

    def build_merge_expr(name: str) -> str:
        if name in insert_only:
            return f"IF(_stored, old.`{name}`, new.`{name}`) AS `{name}`"
        if {name, ABSENT_COLUMNS} <= batch_columns:
            return f"IF(array_contains(new.{ABSENT_COLUMNS}, '{name}'), old.`{name}`, new.`{name}`) AS `{name}`"
        return f"new.`{name}`" if name in batch_columns else f"old.`{name}`"

    should_update = (
        update_condition(row_accessor("old"), get_batch_column)
        if update_condition
        else F.lit(True)
    )
    action = (
        F.when(F.col("_stored").isNull(), INSERTED)
        .when(should_update, UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        batch.alias("new")
        .join(
            target.withColumn("_stored", F.lit(True)).alias("old"), list(keys), "left"
        )
        .withColumn(ACTION, action)
        .selectExpr(*map(build_merge_expr, target.columns), ACTION)
    )


def filter_changed_rows(upserts: DataFrame) -> DataFrame:
    """Return the planned inserts and updates, without the action column."""
    return upserts.filter(F.col(ACTION) != UNCHANGED).drop(ACTION)


def replace_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop all target rows whose keys are in the batch, then append the batch. Keys must be non-null."""
    return (
        target.join(batch.select(*keys), list(keys), "left_anti")
        .select(*target.columns)
        .unionByName(batch)
    )


def filter_superseding_rows(
    target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Return each key's first batch row by ``order_by``, provided it sorts strictly before any target row for that key.

    Writing only these rows produces the same table regardless of the order in which batches arrive.
    """
    candidates = materialize(keep_first(batch, [key], order_by), target.sparkSession)
    existing = filter_by_batch_keys(target, candidates, key).withColumn(
        "_is_new", F.lit(False)
    )
    combined = existing.unionByName(candidates.withColumn("_is_new", F.lit(True)))
    return (
        keep_first(combined, [key], [*order_by, "_is_new"])
        .filter("_is_new")
        .drop("_is_new")
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``right_df``. Nulls compare equal, so a null key is never inserted twice."""
    join_condition = [
        row_accessor("rows")(key).eqNullSafe(row_accessor("other")(key)) for key in keys
    ]
    return left_df.alias("rows").join(
        right_df.select(*keys).alias("other"), join_condition, "left_anti"
    )


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the batch rows with new keys, leaving target rows unchanged. Batch keys must be unique."""
    return target.unionByName(null_safe_anti_join(batch, target, keys))
