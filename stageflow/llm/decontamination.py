"""Detect test items that have leaked into training documents, either verbatim or with edits.

The items' word n-grams are used as seeds regardless of document frequency, because leaks themselves make an
item's n-grams frequent. Document passages are joined to items on these seeds. Where two seeds agree on an item's
position, the match is scored by word-level Smith-Waterman alignment. Case, punctuation and whitespace are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from stageflow.llm.batches import apply_text_udf
from stageflow.llm.tables import (
    document_key,
    repartition_if_small,
    unique_column_name,
    sanitize_text,
)
from stageflow.llm.words import WordHasher, ngram_hashes
from stageflow.operators.joins import lookup_join
from stageflow.schemas import BIGINT, BOOLEAN, TEXT, build_schema
from stageflow.sources.storage import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

SEED_WORDS = 3
# An n-gram in more distinct items than this is shared text, such as an instruction or a common reading passage.
MAX_RARE_GRAM_ITEMS = 16
# Two seeds agree if the item start positions they imply are at most this many words apart.
MAX_SEED_DRIFT = 16

# Match scores must offset gap penalties, so an alignment spans at most this many document words per item word.
MAX_SPAN_RATIO = 1 + MATCH // -GAP

FILTER_BITS_PER_GRAM = 4096
FILTER_BITS_PER_TEXT = 256
MAX_FILTER_BITS = 2**28

ITEM_TYPE = build_schema(words=ArrayType(BIGINT), grams=ArrayType(BIGINT))
HIT_TYPE = build_schema(gram=BIGINT, at=BIGINT)
PASSAGE_TYPE = build_schema(item=BIGINT, offset=BIGINT, text=TEXT)
ALIGNMENT_TYPE = build_schema(
    score=BIGINT, start=BIGINT, end=BIGINT, is_telling=BOOLEAN
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for reporting a match as a leak.

    A match must score the equivalent of ``share`` of its item's words, clamped to between ``fewest`` and ``most``
    words. Items shorter than ``fewest`` must match in full. Items no longer than a seed are never reported.

    Text shared by many items counts as test content if it has at least ``content_words`` words, or makes up
    ``content_share`` of those items on average. Anything shorter is treated as instruction boilerplate, which
    is not a leak by itself unless the item contains almost no other text.
    """

    share: float = 0.5
    fewest: int = 8
    most: int = 13
    content_share: float = 0.75
    content_words: int = 64

    def words_needed(self, item_length: Column) -> Column:
        threshold = F.greatest(F.ceil(item_length * self.share), F.lit(self.fewest))
        return F.least(threshold, F.lit(self.most), item_length)

    def shared_words_needed(self, mean_item_length: Column) -> Column:
        return F.least(
            F.ceil(mean_item_length * self.content_share), F.lit(self.content_words)
        )


DEFAULT_RULE = LeakRule()


def find_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per document and leaked ``item_id``, with the ``document_key`` as ``key``.

    Each row describes the pair's best alignment: its ``score``, its ``similarity`` as a fraction of the item's
    maximum score, and its character range in the document from ``start`` to ``end`` (exclusive). Documents and
    items are never truncated. Null or empty text on either side matches nothing. Duplicate rows count once,
    and other columns are ignored.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    items = _assign_representatives(_prepare_items(items, rule), rule)
    texts = texts.select(document_key().alias("key"), "text")
    pairs = materialize(
        _extract_passages(texts, _find_candidates(texts, items)).withColumn(
            "passage", F.xxhash64("text")
        )
    )
    matches = pairs.drop("text").join(
        _find_passage_leaks(pairs, items), ["passage", "item"]
    )
    span = [(F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")]
    best_match = F.max(F.struct("score", "similarity", *span)).alias("best")
    return (
        matches.groupBy("key", "item_id")
        .agg(best_match)
        .select("key", "item_id", "best.*")
    )


def flag_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its best match from ``find_leaks``, if any.

    Each row is evaluated on its own text, even if its ID is null or duplicated. If ``documents`` is empty, no
    rows are returned. If ``items`` is empty, no rows are flagged.
    """
    best_match = F.max(
        F.struct("similarity", "score", "item_id", "start", "end")
    ).alias("best")
    leaks = materialize(
        find_leaks(documents, items, rule).groupBy("key").agg(best_match)
    )
    joined = documents.select("doc_id", document_key().alias("key")).join(
        leaks, "key", "left"
    )
    flags = joined.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), "best.*"
    )
    return flags.fillna(0, ["similarity", "score"])


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    key_column = unique_column_name(documents, "key")
    contaminated_keys = materialize(
        find_leaks(documents, items, rule)
        .select(F.col("key").alias(key_column))
        .distinct()
    )
    return (
        documents.withColumn(key_column, document_key())
        .join(contaminated_keys, key_column, "left_anti")
        .drop(key_column)
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end word offsets in the passage.

    Each cell encodes ``score * width + start``, so taking a maximum also propagates the alignment's start
    offset. With a linear gap penalty, the gaps in a whole row can be scored with one cumulative maximum.
    """
    width = len(passage) + 1
    zero_score_row = row = best = np.arange(width)
    gap_penalties = GAP * width * zero_score_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width)
        row = np.maximum(row + GAP * width, zero_score_row)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(best.argmax())
    return *divmod(int(best[end]), width), end


@dataclass(frozen=True)
class GramFilter:
    """A single-hash Bloom filter over a table's n-grams, capped at ``MAX_FILTER_BITS`` bits."""

    bits: np.ndarray
    shift: int

    @classmethod
    def of(
        cls, ngrams: DataFrame, bits_per_ngram: int = FILTER_BITS_PER_GRAM
    ) -> "GramFilter":
        """Build a filter from the ``gram`` column. The bitmap is aggregated in Spark to avoid collecting n-grams."""
        num_bits = min(
            2 ** math.ceil(math.log2(bits_per_ngram * max(ngrams.count(), 1))),
            MAX_FILTER_BITS,
        )
        shift = 65 - num_bits.bit_length()
        bit_positions = ngrams.select(
            F.shiftrightunsigned("gram", shift).alias("place")
        )
        cells = bit_positions.groupBy(F.expr("place div 64 AS cell")).agg(
            F.expr("bit_or(shiftleft(1L, place % 64)) AS bits")
        )
        nonzero_cells = cells.toArrow()
        bits = np.zeros(num_bits // 64, np.int64)
        bits[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(bits, shift)

    def passing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the indexes of the n-grams that may be in the table. False positives are possible."""
        bit_positions = (ngrams.view(np.uint64) >> self.shift).view(np.int64)
        return np.flatnonzero(self.bits[bit_positions >> 6] >> (bit_positions & 63) & 1)


def _prepare_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    def make_item_hasher() -> Callable[[str], tuple]:
        word_hasher = WordHasher()
        return lambda text: (
            words := word_hasher(text).hashes,
            ngram_hashes(words, SEED_WORDS),
        )

    distinct_items = items.select("item_id", "text").distinct()
    hashed = distinct_items.select(
        "item_id", apply_text_udf(make_item_hasher, ITEM_TYPE).alias("hashes")
    ).select("item_id", "hashes.*")
    derived_columns = {
        "item": F.monotonically_increasing_id(),
        "words_needed": rule.words_needed(F.size("words")),
    }
    return materialize(
        hashed.withColumns(derived_columns).where(F.size("words") > SEED_WORDS)
    )


def _find_shared_ngrams(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each shared ``gram``, the word count ``needed`` to qualify as test content, and an ``is_content`` flag.

    N-grams that occur in exactly the same set of items are treated as one piece of shared text.
    """
    fingerprinted = items.select(
        F.xxhash64("words").alias("wording"), F.size("words").alias("size"), "grams"
    )
    ngrams = fingerprinted.dropDuplicates(["wording"]).withColumn(
        "gram", F.explode(F.array_distinct("grams"))
    )
    min_words = rule.shared_words_needed(F.avg("size")).alias("needed")
    ngram_stats = ngrams.groupBy("gram").agg(
        F.count("*").alias("items"), F.bit_xor("wording").alias("holders"), min_words
    )
    is_content = F.count("*").over(
        Window.partitionBy("holders")
    ) + SEED_WORDS - 1 >= F.col("needed")
    return ngram_stats.where(F.col("items") > MAX_RARE_GRAM_ITEMS).select(
        "gram", "needed", is_content.alias("is_content")
    )


def _assign_representatives(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Group items by their ``shared`` n-grams and relative positions, and assign each group a ``representative``.

    ``telling`` holds an item's informative n-grams: its rare ones and those from shared test content. A match
    without two of them must score ``shared_needed`` words, which is null if the item's shared text is too short
    in total to be content. ``longest`` is the word count of the longest item with the same representative.
    """
    ngrams = items.select("item", F.posexplode("grams").alias("at", "gram"))
    shared_ngrams = lookup_join(
        ngrams, _find_shared_ngrams(items, rule), "gram", spread_by="item", how="inner"
    )
    shared_by_item = shared_ngrams.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("at", "gram"))).alias("places"),
        F.collect_set(F.when(~F.col("is_content"), F.col("gram"))).alias("formula"),
        F.median("needed").alias("needed"),
    )
    empty_array = F.array().cast(ArrayType(BIGINT))
    positions = F.col("places.at")
    boilerplate = F.coalesce("formula", empty_array)
    adjacent_pairs = F.transform(
        "grams", lambda ngram, pos: F.array(ngram, F.get("grams", pos + 1))
    )
    has_informative_pair = F.exists(
        adjacent_pairs,
        lambda pair: pair[1].isNotNull() & ~F.arrays_overlap(pair, boilerplate),
    )
    shared_word_count = F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    positions, lambda pos: F.sequence(pos, pos + SEED_WORDS - 1)
                )
            )
        )
    )
    derived_columns = {
        "shared": F.coalesce("places.gram", empty_array),
        "telling": F.array_except("grams", boilerplate),
        "shared_needed": F.when(~has_informative_pair, 0).when(
            shared_word_count >= F.col("needed"), F.col("needed")
        ),
    }
    is_groupable = F.col("shared_needed") > 0
    is_groupable |= F.arrays_overlap("shared", "telling")
    relative_positions = F.transform(positions, lambda pos: pos - positions[0])
    group_key = F.when(
        is_groupable, F.xxhash64("shared", relative_positions, "words_needed")
    ).otherwise(F.col("item"))
    group_window = Window.partitionBy(group_key)
    group_columns = {
        "representative": F.min("item").over(group_window),
        "longest": F.max(F.size("words")).over(group_window),
    }
    enriched = (
        items.join(shared_by_item, "item", "left")
        .withColumns(derived_columns)
        .withColumns(group_columns)
    )
    return materialize(
        enriched.select(*items.columns, *derived_columns, *group_columns)
    )


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Build an inverted index from each seed ``gram`` to its ``item`` and position (``item_at``).

    Shared text is indexed once, under its representative. Text that cannot be a leak by itself is not indexed,
    since a leak must then contain two of the item's rare n-grams.
    """
    shared_can_leak = F.col("shared_needed").isNotNull() | F.arrays_overlap(
        "shared", "telling"
    )
    include_shared = shared_can_leak & (F.col("item") == F.col("representative"))
    rare_ngrams = F.transform(
        "grams", lambda ngram: F.when(~F.array_contains("shared", ngram), ngram)
    )
    seeds = F.when(include_shared, F.col("grams")).otherwise(rare_ngrams)
    return items.select(
        "item", "longest", F.posexplode(seeds).alias("item_at", "gram")
    ).dropna(subset="gram")


def _find_candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Find the ``candidates`` for each document ``key``: items with the ``starts`` on which two seeds agree."""
    seeds = materialize(_build_seed_index(items))
    seed_filter = GramFilter.of(seeds)

    def make_hit_finder() -> Callable[[str], list[tuple]]:
        word_hasher = WordHasher()

        def find_hits(text: str) -> list[tuple]:
            ngrams = ngram_hashes(word_hasher(text).hashes, SEED_WORDS)
            positions = seed_filter.passing(ngrams)
            return (
                list(zip(ngrams[positions].tolist(), positions.tolist(), strict=True))
                if len(positions) > 1
                else []
            )

        return find_hits

    hits_by_document = texts.select(
        "key", apply_text_udf(make_hit_finder, ArrayType(HIT_TYPE)).alias("hits")
    )
    hits = materialize(
        hits_by_document.select("key", F.inline_outer("hits"))
        .dropna(subset="gram")
        .distinct()
    )
    hits = lookup_join(hits, seeds, "gram", spread_by="key", how="inner")
    starts = F.sort_array(F.collect_list(F.col("at") - F.col("item_at"))).alias(
        "starts"
    )
    two_hit_starts = F.filter(
        "starts",
        lambda start, index: F.get("starts", index + 1) - start <= MAX_SEED_DRIFT,
    )
    item_starts = (
        hits.groupBy("key", "item", "longest")
        .agg(starts)
        .withColumn("starts", F.array_distinct(two_hit_starts))
    )
    candidates = F.collect_list(F.struct("item", "longest", "starts")).alias(
        "candidates"
    )
    return materialize(
        item_starts.where(F.size("starts") > 0).groupBy("key").agg(candidates)
    )


def _iter_alignment_windows(
    starts: list[int], max_item_length: int
) -> Iterator[tuple[int, int]]:
    """Yield disjoint word ranges covering every alignment through a seed. ``starts`` must be in ascending order."""
    left_margin = MAX_SPAN_RATIO * max_item_length
    right_margin = (MAX_SPAN_RATIO + 1) * max_item_length + MAX_SEED_DRIFT
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > left_margin + right_margin) + 1
    ):
        yield max(cluster[0] - left_margin, 0), cluster[-1] + right_margin


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the ``text`` around the seeds, and its character ``offset``, for each ``key`` and candidate ``item``."""
    arrow_type = to_arrow_type(ArrayType(PASSAGE_TYPE))
    text_filter = GramFilter.of(
        candidates.select(F.col("key.text_hash").alias("gram")), FILTER_BITS_PER_TEXT
    )

    @F.arrow_udf(BOOLEAN)
    def may_have_candidates(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(np.arange(len(hashes)), text_filter.passing(hashes.to_numpy()))
        )

    @F.arrow_udf(ArrayType(PASSAGE_TYPE))
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        word_hasher = WordHasher()

        def iter_passages(text: str, text_candidates: list[dict]) -> Iterator[tuple]:
            starts, ends, _ = word_hasher(text)
            for candidate in text_candidates:
                for start, end in _iter_alignment_windows(
                    candidate["starts"], candidate["longest"]
                ):
                    yield candidate["item"], starts[start], text[
                        starts[start] : ends[:end][-1]
                    ]

        for columns in batches:
            rows = zip(*columns, strict=True)
            yield pa.array(
                [
                    list(iter_passages(text.as_py(), text_candidates.as_py()))
                    for text, text_candidates in rows
                ],
                arrow_type,
            )

    # Prefilter with the Bloom filter to avoid shuffling texts without candidates. A broadcast join would run
    # both UDFs in one task, doubling the number of Python workers per executor.
    matched = texts.where(may_have_candidates("key.text_hash")).join(
        candidates.hint("merge"), "key"
    )
    passages = matched.select(
        "key", extract(sanitize_text(), "candidates").alias("passages")
    )
    return passages.select("key", F.inline_outer("passages"))


def _find_passage_leaks(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Check each distinct ``passage`` for leaks of its paired ``item`` and of the items that item represents.

    The other group members are aligned only if their representative scores at least half the leak threshold.
    """

    def with_alignment(df: DataFrame) -> DataFrame:
        df = lookup_join(
            df, items.drop("grams", "shared"), "item", spread_by="passage", how="inner"
        )
        return df.withColumns(
            {"aligned": _best_alignment(), "size": F.size("words")}
        ).drop("words", "telling")

    is_informative = F.col("aligned.is_telling")
    min_shared_words = F.when(
        F.col("shared_needed").isNotNull(), F.greatest("words_needed", "shared_needed")
    )
    score = F.col("aligned.score")
    min_score = MATCH * F.when(is_informative, F.col("words_needed")).otherwise(
        min_shared_words
    )
    num_partitions = pairs.sparkSession.sparkContext.defaultParallelism

    distinct_pairs = (
        pairs.select("passage", "item", "text")
        .distinct()
        .withColumn("paired", F.col("item"))
    )
    direct_alignments = materialize(
        with_alignment(distinct_pairs.repartition(num_partitions))
    )
    group_members = items.where("item != representative").select(
        F.col("representative").alias("paired"), "item"
    )
    member_pairs = (
        direct_alignments.where(2 * score >= min_score)
        .select("passage", "paired", "text")
        .join(group_members, "paired")
    )
    leaks = direct_alignments.unionByName(
        with_alignment(member_pairs.repartition(num_partitions))
    ).where(score >= min_score)
    similarity = (score / (MATCH * F.col("size"))).alias("similarity")
    return materialize(
        leaks.select(
            "passage", F.col("paired").alias("item"), "item_id", similarity, "aligned.*"
        )
    )


def _has_two_hit_match(
    item: np.ndarray, passage: np.ndarray, ngrams: np.ndarray
) -> bool:
    """Check whether two hits on ``ngrams`` imply item start positions at most ``MAX_SEED_DRIFT`` words apart."""
    item_ngrams = ngram_hashes(item, SEED_WORDS)
    passage_ngrams = ngram_hashes(passage, SEED_WORDS)
    nearby_starts = set()
    for pos in np.flatnonzero(np.isin(passage_ngrams, ngrams)):
        for start in (
            pos - np.flatnonzero(item_ngrams == passage_ngrams[pos])
        ).tolist():
            if start in nearby_starts:
                return True
            nearby_starts.update(
                range(start - MAX_SEED_DRIFT, start + MAX_SEED_DRIFT + 1)
            )
    return False


def _best_alignment() -> Column:
    """Compute the best alignment of an item's ``words`` with ``text``, reporting its span as character offsets.

    ``is_telling`` is true if two of the item's informative (``telling``) n-grams agree on its position in the text.
    """
    arrow_type = to_arrow_type(ALIGNMENT_TYPE)

    @F.arrow_udf(ALIGNMENT_TYPE)
    def align(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        word_hasher = WordHasher()

        def align_row(
            text: pa.Scalar, item: pa.Scalar, informative_ngrams: pa.Scalar
        ) -> tuple[int, int, int, bool]:
            starts, ends, (words,) = word_hasher(text.as_py())
            item_words = item.values.to_numpy()
            score, start, end = smith_waterman(item_words, words)
            return (
                score,
                starts[start],
                ends[end - 1],
                _has_two_hit_match(
                    item_words, words, informative_ngrams.values.to_numpy()
                ),
            )

        for columns in batches:
            yield pa.array(list(map(align_row, *columns)), arrow_type)

    return align("text", "words", "telling")
