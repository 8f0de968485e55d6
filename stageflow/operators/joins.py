"""Many-to-one joins that tolerate skewed join keys."""

import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.sources.storage import estimate_size_bytes, file_size, materialize

# Keys with at least this share of the rows are salted. Adaptive query execution handles the remaining skew.
HOT_KEY_THRESHOLD = 0.005
SALTS_PER_CORE = 8

# Maximum number of 64-bit words in the Bloom filter bitmap, so it can be broadcast regardless of the key count.
BITMAP_WORDS = 2**19


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the total input file size, or the estimated size without files, fits the broadcast threshold."""
    spark, files = df.sparkSession, df.inputFiles()
    threshold = get_broadcast_threshold(spark)
    sizes = (
        (file_size(spark, unquote(uri)) for uri in files)
        if files
        else [estimate_size_bytes(df)]
    )
    return all(running_total <= threshold for running_total in accumulate(sizes))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table whose join keys are unique or nearly unique. Null keys never match.

    The lookup table is broadcast only if it fits the threshold, measured by its input files or, failing
    that, by materializing it. Otherwise a shuffle join is used, with hot keys salted by the ``spread_by``
    column to distribute them across tasks. Detecting hot keys takes a scan of the key columns; if ``df``
    is expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``keys_from``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not can_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
        if not can_broadcast(lookup_df):
            return _salted_join(
                df,
                lookup_df,
                keys,
                how,
                spread_by,
                df if keys_from is None else keys_from,
            )
    return df.join(F.broadcast(lookup_df), keys, how)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str,
    keys_from: DataFrame,
) -> DataFrame:
    """Join after hashing each hot key's rows into salt buckets and replicating its lookup row to every bucket."""
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    (hot_keys,) = (
        keys_from.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_THRESHOLD)
        .first()
    )
    is_hot = key_hash.isin(hot_keys)
    num_salts = SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(num_salts))).otherwise(0),
    )
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key and rows that definitely do not, without shuffling it.

    The filter sets one bit per key hash, so each million keys adds about 3% to the false positive rate.
    """
    word_index = F.pmod(F.xxhash64(*keys_df.columns), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.hash(*keys_df.columns), F.lit(64)),
    )
    bitmap = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def asof_join_forward(
    df: DataFrame, events: DataFrame, key: str, date_column: str, spread_by: str
) -> DataFrame:
    """Add a ``match`` struct to each row, holding the first event for its key on or after its date.

    Both sides must have ``key`` and ``date_column``. Ties on date are broken by the other event columns, in
    order. Both sides are aggregated to one row per key and date before matching, so a window partition is
    bounded by the number of dates, however many rows and events the key has.
    """
    event = F.struct(
        date_column,
        *[name for name in events.columns if name not in (key, date_column)],
    )
    timeline = (
        events.select(key, date_column, event.alias("match"))
        .unionByName(df.select(key, date_column), allowMissingColumns=True)
        .dropna(subset=[key, date_column])
        .groupBy(key, date_column)
        .agg(F.min("match").alias("match"))
    )
    backfill_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(date_column))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = timeline.withColumn(
        "match", F.last("match", ignorenulls=True).over(backfill_window)
    )
    return lookup_join(df, matches, [key, date_column], spread_by=spread_by)
