"""Best-fit decreasing packing of documents into training sequences.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Chunks of equal length are
interchangeable, so the packing plan is computed from a histogram of chunk lengths, whose size is bounded by the
sequence capacity. Each chunk is then placed by its rank among chunks of the same length. The result matches
a single serial pass over the whole corpus, so no capacity is lost to sharding.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from stageflow.llm.batches import split_batches_by_bytes
from stageflow.llm.pre_tokens import TokenizerFile, split_pre_tokens
from stageflow.llm.tables import repartition_if_small
from stageflow.schemas import BIGINT, INT, build_schema
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import materialize

CHUNK_SCHEMA = build_schema(
    doc_id=BIGINT, piece=INT, start=BIGINT, length=BIGINT, ids=BinaryType()
)
ID_TYPE = np.dtype("<u4")

# Larger batches contain more duplicate pre-tokens, which are encoded only once per batch.
BATCH_BYTES = 16 * 2**20
CHUNKS_PER_BATCH = 500
SALT_BUCKETS = 1024


class PlacementRun(NamedTuple):
    """Placement of the chunks of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    Chunks are assigned to consecutive sequences, ``per_sequence`` to each, starting at the same offset in each.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids keyed by free space, indexed by a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, sequences: range) -> None:
        """Register a range of sequences that each have ``free_space`` tokens of capacity left."""
        if free_space and sequences:
            self._with_room[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for ``length`` and return ``(free_space, sequences)``, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._with_room[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Compute a best-fit decreasing packing plan from a histogram of chunk lengths.

    A sequence that receives a chunk remains the best fit while more chunks of that length fit, so one tree
    lookup places a whole run. Each length adds at most three sequence ranges, and filling a range at least
    halves its free space, so there are O(capacity * log(capacity)) runs regardless of the number of chunks.
    """
    open_sequences = OpenSequences(capacity)
    num_opened = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequences = best_fit
            else:
                free_space = capacity
                sequences = range(
                    num_opened, num_opened + max(remaining // (capacity // length), 1)
                )
                num_opened = sequences.stop
            per_seq = min(free_space // length, remaining)
            filled = sequences[: remaining // per_seq]
            yield PlacementRun(
                length,
                placed,
                placed + per_seq * len(filled),
                filled.start,
                per_seq,
                capacity - free_space,
            )
            placed += per_seq * len(filled)
            open_sequences.put(free_space - per_seq * length, filled)
            open_sequences.put(free_space, sequences[len(filled) :])


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split only the documents that exceed ``capacity``.

    Each chunk has ``doc_id``, its index ``piece``, its ``start`` and ``length`` in tokens, and its ``ids`` as
    little-endian unsigned 32-bit integers. Only a document's first chunk can be shorter than the capacity.
    Null or empty text yields just ``end_id``. Rows are chunked independently, even if their ids are null or
    duplicated; other columns are ignored.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    arrow_schema = to_arrow_schema(CHUNK_SCHEMA)

    def chunk_document(doc_id: int | None, token_ids: pa.Array) -> Iterator[dict]:
        ids = np.append(token_ids.to_numpy(), end_id).astype(ID_TYPE)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            metadata = {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": end - start,
            }
            yield metadata | {"ids": ids[start:end].tobytes()}

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = tokenizer.pre_token_encoder()
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            distinct, indexes, bounds = split_pre_tokens(batch["text"])
            encoded = encode(distinct)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(bounds), strict=True
            ):
                yield from chunk_document(
                    doc_id, encoded.take(indexes[start:end]).values
                )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batched(iter_chunks(batches), CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunks), arrow_schema)

    return repartition_if_small(
        documents.select(F.col("doc_id").cast("long"), tokenizer.text())
    ).mapInArrow(tokenize_partition, CHUNK_SCHEMA)


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Existing columns with these two names are replaced; all others are preserved regardless of name. Duplicate
    rows are placed separately. Chunks of equal length are placed in an order determined by ``doc_id`` and
    ``piece``. Empty input returns no rows. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALT_BUCKETS))
    salted = materialize(
        chunks.select(F.struct("*").alias("given"), "length", salt.alias("lane"))
    )
    length_counts = dict(salted.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in length_counts):
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    run_schema = build_schema(**dict.fromkeys(PlacementRun._fields, BIGINT))
    plan = create_literal_table(
        chunks.sparkSession, run_schema, plan_best_fit(length_counts, capacity)
    )

    placed = (
        _with_rank(salted)
        .join(F.broadcast(plan), "length")
        .where("first_rank <= rank AND rank < end_rank")
    )
    placement_cols = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    passthrough_cols = [
        F.col("given")[name].alias(name)
        for name in chunks.columns
        if name.lower() not in placement_cols
    ]
    return placed.select(
        *passthrough_cols,
        *[column.alias(name) for name, column in placement_cols.items()],
    )


def _with_rank(salted: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length. Salt buckets are ranked separately to avoid skew."""
    preceding_buckets = (
        Window.partitionBy("length")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offset = F.zeroifnull(F.sum("count").over(preceding_buckets)).alias("before")
    bucket_offsets = (
        salted.groupBy("length", "lane").count().select("length", "lane", rank_offset)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "given.doc_id", "given.piece"
    )
    rank = F.col("before") + F.row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn("rank", rank)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .withColumns(columns)
        .drop("pieces")
    )
