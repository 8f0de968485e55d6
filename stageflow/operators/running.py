"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_so_far``, the running sum or maximum per key, for each column in ``sums`` and ``maxima``.

    Rows within a key are ordered by ``block``, then ``order_by``. Each block is accumulated independently and
    then combined with the totals of the preceding blocks, so a window partition holds either a single block
    or one row per block. ``df`` is read twice.
    """
    aggregates = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    blocked_df = df.withColumn("_block", F.struct(*keys, block.alias("_position")))
    preceding_window = (
        Window.partitionBy(*[f"_block.{key}" for key in keys])
        .orderBy("_block._position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *[
            agg_func(name).over(preceding_window).alias(name)
            for name, agg_func in aggregates.items()
        ]
    )
    offsets_df = (
        blocked_df.groupBy("_block")
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
        .select("_block", offsets.alias("_carry"))
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        f"{name}_so_far": agg_func(name).over(block_window)
        for name, agg_func in aggregates.items()
    }
    totals = {
        f"{name}_so_far": F.zeroifnull(f"{name}_so_far")
        + F.zeroifnull(f"_carry.{name}")
        for name in sums
    }
    totals |= {
        f"{name}_so_far": F.greatest(f"{name}_so_far", f"_carry.{name}")
        for name in maxima
    }
    return (
        blocked_df.withColumns(local_totals)
        .join(offsets_df, "_block")
        .withColumns(totals)
        .drop("_block", "_carry")
    )
