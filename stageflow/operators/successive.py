"""Apply multiple batches to a ticket table in a single merge, with the same result as applying them in order.

A ticket's final state depends only on its own versions, one per batch. Their few progress columns are folded in
order to find the version that last wrote each column. Full rows are then fetched only for those versions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.statuses import route
from stageflow.operators.merge import filter_by_batch_keys
from stageflow.operators.tickets import PROGRESS_COLUMNS, is_real_change
from stageflow.schemas import (
    ABSENT_COLUMNS,
    SHEET_ORDER,
    TICKET_DETAIL_COLUMNS,
    WORK_IN_PROGRESS,
)
from stageflow.sources.storage import materialize

# Sentinel version numbers for a column that comes from the stored row or was never written.
STORED_TURN, NO_TURN = 0, -1


def number_versions(versions: DataFrame) -> DataFrame:
    """Number each ticket's cleaned rows in sheet order as ``turn``. ``absent`` defaults to an empty array."""
    version_number = F.row_number().over(
        Window.partitionBy("ticket_id").orderBy(*SHEET_ORDER)
    )
    absent_columns = (
        F.col(ABSENT_COLUMNS)
        if ABSENT_COLUMNS in versions.columns
        else F.array().cast("array<string>")
    )
    return versions.withColumns(
        {"turn": version_number, ABSENT_COLUMNS: absent_columns}
    )


def compute_sequential_changes(
    table: str, target: DataFrame, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert and the ids to delete in a ticket table, given the output of ``number_versions``.

    Each upserted row takes ``insert_date``, ``source_file`` and ``absent`` from the last version applied to it.
    """
    existing = filter_by_batch_keys(target, versions, "ticket_id")
    initial_state = F.struct(
        *PROGRESS_COLUMNS,
        F.array_repeat(F.lit(STORED_TURN), len(TICKET_DETAIL_COLUMNS)).alias("writers"),
    )
    history = F.sort_array(
        F.collect_list(F.struct("turn", ABSENT_COLUMNS, *PROGRESS_COLUMNS))
    )
    changed_tickets = materialize(
        versions.groupBy("ticket_id")
        .agg(history.alias("history"))
        .join(
            existing.select("ticket_id", initial_state.alias("held")),
            "ticket_id",
            "left",
        )
        .withColumn(
            "remaining",
            F.aggregate("history", F.col("held"), partial(_apply_version, table)),
        )
        .filter(~F.col("remaining").eqNullSafe(F.col("held")))
        .select("ticket_id", "remaining.writers")
    )
    version_keys = changed_tickets.withColumn(
        "turn", F.explode(F.array_distinct("writers"))
    )
    all_rows = versions.unionByName(
        existing.withColumn("turn", F.lit(STORED_TURN)), allowMissingColumns=True
    )
    rows_by_version = F.map_from_entries(
        F.collect_list(F.struct("turn", F.struct(*all_rows.columns)))
    ).alias("by_turn")
    grouped = (
        all_rows.join(version_keys, ["ticket_id", "turn"])
        .groupBy("ticket_id", "writers")
        .agg(rows_by_version)
    )
    detail_exprs = [
        f"by_turn[writers[{i}]].{name} AS {name}"
        for i, name in enumerate(TICKET_DETAIL_COLUMNS)
    ]
    metadata_exprs = [
        f"by_turn[array_max(writers)].{name} AS {name}"
        for name in ("insert_date", "source_file", ABSENT_COLUMNS)
    ]
    return grouped.selectExpr(
        "ticket_id", *detail_exprs, *metadata_exprs
    ), changed_tickets.filter("writers IS NULL").select("ticket_id")


def _apply_version(table: str, held: Column, version: Column) -> Column:
    """Apply ``version`` to a ticket's current state ``held``. Return its new state, or null if not in ``table``."""

    def fall_back_if_absent(
        name: str | Column, value: Column, fallback: Column
    ) -> Column:
        return F.when(
            F.array_contains(version[ABSENT_COLUMNS], name), fallback
        ).otherwise(value)

    progress = [
        fall_back_if_absent(name, version[name], held[name]).alias(name)
        for name in PROGRESS_COLUMNS
    ]
    previous_writers = F.coalesce(
        held["writers"], F.array_repeat(F.lit(NO_TURN), len(TICKET_DETAIL_COLUMNS))
    )
    names = F.lit(list(TICKET_DETAIL_COLUMNS))
    writers = F.zip_with(
        names,
        previous_writers,
        lambda name, writer: fall_back_if_absent(name, version["turn"], writer),
    )
    should_apply = held.isNull() | is_real_change(held.getField, version.getField)
    merged = F.when(
        should_apply, F.struct(*progress, writers.alias("writers"))
    ).otherwise(held)
    routes_to_table = route(version["ticket_status"]) == table
    return F.when(routes_to_table, merged).otherwise(
        None if table == WORK_IN_PROGRESS else held
    )
