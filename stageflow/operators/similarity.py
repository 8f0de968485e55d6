"""Exact similarity join that finds all text pairs within edit distance 2 using equi-joins on signatures.

Each text is split into five segments. Two edits affect at most two of them, so the other three also appear in
the edited text and form a selective signature (blocking key). When many texts share a signature, as in a
numbered series, comparing all pairs in that bucket would be quadratic. Those texts are instead joined on a
more expensive but more selective signature: the text with up to two characters deleted.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.operators.joins import lookup_join
from stageflow.sources.storage import materialize

MAX_EDITS = 2
SEGMENTS = 5
MAX_BUCKET_SIZE = 1_000


def find_similar_pairs(
    left: DataFrame, right: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return distinct pairs of similar ``text`` values as ``left_text``, ``right_text`` and ``distance``.

    The left side generates several times more signatures, so it should be the smaller DataFrame.
    """
    probes = _segment_signatures(left, growths=(-1, 0, 1))
    index = _segment_signatures(right, growths=(0,))
    skewed_buckets = materialize(
        index.groupBy("signature").count().filter(F.col("count") > max_bucket_size)
    )
    if skewed_buckets.isEmpty():
        return _verify_candidate_pairs(probes, index).distinct()
    sides = [
        lookup_join(df, skewed_buckets, "signature", spread_by="text")
        for df in (probes, index)
    ]
    is_skewed = F.col("count").isNotNull()
    segment_pairs = _verify_candidate_pairs(*[df.filter(~is_skewed) for df in sides])
    deletion_pairs = _verify_candidate_pairs(
        *[_deletion_signatures(df.filter(is_skewed)) for df in sides]
    )
    return segment_pairs.union(deletion_pairs).distinct()


def _distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate texts and repartition across all cores, as Spark's partition sizing ignores the later explode."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.select("text").repartition(num_partitions, "text").distinct()


def _segment_signatures(texts: DataFrame, growths: tuple[int, ...]) -> DataFrame:
    """Generate a signature for each pair of edited segments and each combination of their length changes.

    ``size`` is the pre-edit length, ``shift`` the first segment's length change and ``growth`` the total change.
    """
    layouts = {
        (
            first,
            second,
            first_growth if second > first + 1 else 0,
            first_growth + second_growth,
        )
        for first, second in combinations(range(SEGMENTS), 2)
        for first_growth, second_growth in product(growths, repeat=2)
    }
    structs = ", ".join(f"struct{layout}" for layout in sorted(layouts))

    def get_offset(segment: str) -> str:
        return f"(({segment}) * size DIV {SEGMENTS})"

    prefix = f"left(text, {get_offset('first')})"
    middle = f"substr(text, {get_offset('first + 1')} + shift + 1, {get_offset('second')} - {get_offset('first + 1')})"
    suffix = f"right(text, size - {get_offset('second + 1')})"
    return (
        _distinct_texts(texts)
        .selectExpr(
            "text", f"inline(array({structs})) AS (first, second, shift, growth)"
        )
        .withColumn("size", F.length("text") - F.col("growth"))
        .filter(F.col("size") >= 0)
        .selectExpr(
            "text",
            f"xxhash64(size, first, second, {prefix}, {middle}, {suffix}) AS signature",
        )
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate a signature for every deletion of up to two characters. Deleting past the end is a no-op."""
    return (
        _distinct_texts(texts)
        .selectExpr("text", "explode(sequence(1, length(text) + 1)) AS cut")
        .selectExpr(
            "text",
            "overlay(text PLACING '' FROM cut FOR 1) AS shorter",
            "explode(sequence(cut, greatest(cut, length(text)))) AS second_cut",
        )
        .selectExpr(
            "text",
            "xxhash64(overlay(shorter PLACING '' FROM second_cut FOR 1)) AS signature",
        )
    )


def _verify_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on signature and keep the pairs within ``MAX_EDITS``.

    The merge hint prevents a broadcast, because Spark estimates the signatures' size from the unexploded texts.
    """
    return (
        left.withColumnRenamed("text", "left_text")
        .join(right.withColumnRenamed("text", "right_text").hint("merge"), "signature")
        .select(
            "left_text",
            "right_text",
            F.levenshtein("left_text", "right_text", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )
