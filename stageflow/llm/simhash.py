"""Near-duplicate detection with SimHash, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance k match in at least 8 - k of their 8 byte positions. Each posting list
holds the fingerprints with a given byte at a given position. Within a list, a count filter selects the pairs
with enough matching bytes, and those candidates are verified by exact Hamming distance.

Every candidate pair matches in one of the first k + 1 positions, so only those are indexed. For a large corpus,
where posting lists grow long, the index is keyed on combinations of two or more positions instead.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stageflow.llm.batches import apply_text_udf
from stageflow.llm.tables import document_key, repartition_if_small, unique_column_name
from stageflow.llm.tiles import EdgeFinder, find_posting_list_edges, with_component_id
from stageflow.schemas import BIGINT
from stageflow.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
POSITIONS = 8

# Target posting list size. Positions are added to the index key to reach it; lists over twice this size are chunked.
POSTING_LIST_ROWS = 2048
SHINGLES_PER_STEP = 2**15


def fingerprint(
    text: str | Column = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of a text as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, only A to Z are lowercased, and every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is a single shingle. Null text or text with no words hashes to zero.
    """

    def compute_simhash(content: str) -> int:
        words = content.encode().lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[words[start:] for start in range(width)], strict=False)
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64)):
            votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
                axis=0, dtype=np.int32
            ) - len(batch)
        return np.packbits(votes > 0).view(np.int64).item()

    return apply_text_udf(lambda: compute_simhash, BIGINT, text)


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null, empty and blank texts have fingerprint zero and are clustered like any other. Clustering depends only
    on the text, even if ids are null or duplicated; a cluster whose ids are all null has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    clustered = _with_simhash_clusters(documents, shingle_words, max_distance)
    return clustered.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each ``cluster_by_simhash`` cluster, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an arbitrary
    one is kept.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "key")
    clusters = _with_simhash_clusters(documents, shingle_words, max_distance).groupBy(
        "root"
    )
    join_key = unique_column_name(documents, "key")
    # Cast the key to string so its type matches on both sides and the join reuses the dropDuplicates shuffle.
    representatives = clusters.agg(
        F.min(sort_key)["key"].cast("string").alias(join_key)
    ).select(join_key)
    deduplicated = documents.withColumn(
        join_key, document_key().cast("string")
    ).dropDuplicates([join_key])
    return deduplicated.join(representatives, join_key, "left_semi").drop(join_key)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, list_rows: int = POSTING_LIST_ROWS
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as the full near-duplicate graph.

    ``fingerprints`` has a single column, ``node``. ``list_rows`` tunes the index and does not affect the result.
    """
    if max_distance not in range(POSITIONS):
        raise ValueError(
            f"fingerprints are sure to share a byte only up to a distance of {POSITIONS - 1}"
        )
    distinct = materialize(fingerprints.distinct())
    min_matches = POSITIONS - max_distance
    count = distinct.count()
    key_width = next(
        (width for width in range(1, min_matches) if count <= list_rows * 256**width),
        min_matches,
    )
    byte_cols = [
        F.shiftright("node", 8 * position).bitwiseAND(0xFF)
        for position in range(POSITIONS)
    ]
    index_keys = [
        F.xxhash64(
            F.lit(combination_id), *[byte_cols[position] for position in positions]
        )
        for combination_id, positions in enumerate(
            combinations(range(max_distance + key_width), key_width)
        )
    ]
    postings = distinct.select(
        "node",
        F.explode(F.array(*index_keys)).alias("list"),
        F.lit(False).alias("visitor"),
    )
    finder_factory = partial(_make_count_filter, max_distance=max_distance)
    return find_posting_list_edges(postings, finder_factory, 2 * list_rows).select(
        "node", "root"
    )


def _make_count_filter(tile: pa.Table, max_distance: int) -> EdgeFinder:
    fingerprints = tile["node"].to_numpy().view(np.uint64)
    bytes_by_position = fingerprints.view(np.uint8).reshape(-1, POSITIONS).T.copy()

    def find_edges(
        left_rows: slice, right_rows: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = (
            bytes_by_position[:, left_rows, None]
            == bytes_by_position[:, None, right_rows]
        )
        match_counts = is_match.view(np.uint8).sum(axis=0, dtype=np.uint8)
        left, right = np.unravel_index(
            np.flatnonzero(match_counts >= POSITIONS - max_distance), match_counts.shape
        )
        left = left + left_rows.start
        right = right + right_rows.start
        is_near_duplicate = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        return left[is_near_duplicate], right[is_near_duplicate]

    return find_edges


def _with_simhash_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each document to a cluster. Exact duplicates share a fingerprint and collapse to a single node."""
    columns = document_key().alias("key"), fingerprint("text", shingle_words).alias(
        "node"
    )
    fingerprinted = materialize(
        repartition_if_small(documents.select("doc_id", "text")).select(
            "doc_id", *columns
        )
    )
    return with_component_id(
        fingerprinted,
        find_fingerprint_edges(fingerprinted.select("node"), max_distance),
        "doc_id",
    )
