"""Per-document token counts, computed from the subword count of each distinct pre-token.

Documents are reduced to pre-token frequencies, which are joined to the subword counts and summed. The join is
split in two to avoid skew. The most frequent pre-tokens, which would be hot keys in a shuffle, are broadcast
up to a fixed size and joined map-side. Only the frequencies of the remaining pre-tokens are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.batches import split_batches_by_bytes, lengths_to_offsets
from stageflow.llm.pre_tokens import TokenizerFile, split_pre_tokens
from stageflow.llm.tables import select_top_within_budget, repartition_if_small
from stageflow.sources.storage import materialize

BATCH_BYTES = 8 * 2**20
COMMON_BUDGET_BYTES = 8 * 2**20
# Overhead per broadcast entry, excluding its text: an offset and a count.
ENTRY_BYTES = 12


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_broadcast_bytes: int = COMMON_BUDGET_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the length of its ``text`` as ``n_bytes`` and ``n_tokens``.

    The count matches tokenizing the whole text without BOS/EOS tokens, truncation or padding. Null or empty
    text has zero bytes and zero tokens. Rows are counted independently, even if their ids are null or
    duplicated. Other columns are ignored, and empty input returns no rows. ``max_broadcast_bytes`` limits the
    broadcast size and does not affect the result.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    texts = repartition_if_small(documents.select("doc_id", n_bytes, tokenizer.text()))

    common_lookup = (
        _find_common_pre_tokens(texts, max_broadcast_bytes)
        .select("pre_token", _subword_count(tokenizer))
        .toArrow()
    )
    partial_counts = _join_common_pre_tokens(
        texts, documents.sparkSession.sparkContext.broadcast(common_lookup)
    )
    partial_counts = materialize(
        partial_counts.withColumn("row", F.monotonically_increasing_id())
    )

    frequencies = partial_counts.select("row", F.inline("rare"))
    subword_counts = (
        frequencies.select("pre_token")
        .distinct()
        .select("pre_token", _subword_count(tokenizer))
    )
    rare_tokens = F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
    rare_counts = (
        frequencies.join(subword_counts, "pre_token").groupBy("row").agg(rare_tokens)
    )
    total = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", total.alias("n_tokens")
    )


def _subword_count(tokenizer: TokenizerFile) -> Column:
    @F.arrow_udf("long")
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.pre_token_encoder()
        for pre_tokens in batches:
            yield encode(pre_tokens).value_lengths().cast(pa.int64())

    return count_subwords("pre_token").alias("pieces")


def _find_common_pre_tokens(texts: DataFrame, budget: int) -> DataFrame:
    """Return the pre-tokens repeated most within batches. One that never repeats in a batch cannot be a hot key."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            distinct, indexes, _ = split_pre_tokens(batch["text"])
            repeats = np.bincount(indexes, minlength=len(distinct)) - 1
            yield pa.record_batch({"pre_token": distinct, "repeats": repeats}).filter(
                repeats > 0
            )

    batch_repeats = texts.select("text").mapInArrow(
        count_repeats, "pre_token string, repeats long"
    )
    totals = batch_repeats.groupBy("pre_token").agg(F.sum("repeats").alias("repeats"))
    return select_top_within_budget(
        totals, "repeats", F.octet_length("pre_token") + ENTRY_BYTES, budget
    )


def _join_common_pre_tokens(texts: DataFrame, common_lookup: Broadcast) -> DataFrame:
    """Replace each text with its ``common_tokens`` total and the frequencies of its ``rare`` pre-tokens."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            distinct, indexes, bounds = split_pre_tokens(batch["text"])
            subword_counts = common_lookup.value["pieces"].take(
                pc.index_in(distinct, common_lookup.value["pre_token"])
            )
            common_tokens = np.diff(
                lengths_to_offsets(subword_counts.fill_null(0).to_numpy()[indexes])[
                    bounds
                ]
            )

            is_rare = subword_counts.is_null().to_numpy()[indexes]
            row_indexes = np.repeat(np.arange(len(batch)), np.diff(bounds))
            packed_keys, frequency = np.unique(
                row_indexes[is_rare] << 32 | indexes[is_rare], return_counts=True
            )
            entries = pa.record_batch(
                {
                    "pre_token": distinct.take(packed_keys & 0xFFFFFFFF),
                    "frequency": frequency,
                }
            )
            offsets = lengths_to_offsets(
                np.bincount(packed_keys >> 32, minlength=len(batch))
            )
            rare = pa.ListArray.from_arrays(offsets, entries.to_struct_array())
            passthrough_cols = {name: batch[name] for name in ("doc_id", "n_bytes")}
            yield pa.record_batch(
                passthrough_cols | {"common_tokens": common_tokens, "rare": rare}
            )

    schema = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pre_token: string, frequency: long>>"
    return texts.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        join_partition, schema
    )
