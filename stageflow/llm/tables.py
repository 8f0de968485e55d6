"""DataFrame helpers shared by the text operators."""

from itertools import accumulate, count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.sources.storage import file_size, materialize

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 * 2**20
BANDS_PER_DOUBLING = 8


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators read text the same way."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """Return a key that distinguishes documents with a null or duplicate ``doc_id``. The struct is null-safe in joins."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input files are too small to use every core; otherwise return it unchanged."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < cores
        and sum(file_size(spark, unquote(uri)) for uri in files)
        < cores * MIN_SPLIT_BYTES
    ):
        return df.repartition(cores)
    return df


def select_top_within_budget(
    df: DataFrame, weight_column: str, cost: Column, budget: int
) -> DataFrame:
    """Select the rows with the highest positive weights whose total ``cost`` is at most ``budget``.

    Rows are selected in whole log-scale weight bands, which avoids sorting them and treats ties consistently.
    """
    df = materialize(df)
    band = F.floor(F.log2(weight_column) * BANDS_PER_DOUBLING)
    band_costs = sorted(df.groupBy(band).agg(F.sum(cost)).collect(), reverse=True)
    running_totals = accumulate(band_cost for _, band_cost in band_costs)
    selected = [
        band_id
        for (band_id, _), total in zip(band_costs, running_totals, strict=True)
        if total <= budget
    ]
    return df.filter(band >= selected[-1]) if selected else df.limit(0)
