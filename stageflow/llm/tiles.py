"""Find edges within the posting lists of an inverted index, and the connected components they form.

Posting lists of any length are split into chunks, and a task compares one pair of chunks (a tile) at a time.
A tile emits one row per matched node rather than per pair, so its output is linear in the number of duplicates.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.batches import iter_key_slices
from stageflow.operators.components import connected_components
from stageflow.operators.joins import lookup_join
from stageflow.sources.storage import materialize

# Takes two row ranges of a tile and returns the matching pairs as row indexes into the tile.
EdgeFinder = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]

TILE_KEYS = ("list", "low_chunk", "high_chunk")
PAIRS_PER_STEP = 2**18


def find_posting_list_edges(
    postings: DataFrame,
    finder_factory: Callable[[pa.Table], EdgeFinder],
    chunk_rows: int,
) -> DataFrame:
    """Compare all pairs of nodes in each posting list, except pairs where both are probe-only (``visitor``).

    ``postings`` has integer columns ``list`` and ``node``, the ``visitor`` flag and any columns that
    ``finder_factory`` reads. Returns one row per tile and matched ``node``, with its degree in that tile as
    ``links`` and the representative of its connected component in that tile as ``root``.
    """

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[run]
            for batch in batches
            for run in iter_key_slices(*[batch[name].to_numpy() for name in TILE_KEYS])
        )
        for (_, low, high), tile_parts in groupby(
            parts, lambda part: [part[name][0].as_py() for name in TILE_KEYS]
        ):
            tile = pa.Table.from_batches(tile_parts)
            if len(tile) > 1 and len(
                edges := _find_tile_edges(tile, finder_factory(tile), low, high)
            ):
                yield edges

    tiles = (
        _replicate_to_tiles(postings, chunk_rows)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "chunk", "node")
    )
    return tiles.mapInArrow(process_tiles, "node long, root long, links long")


def with_component_id(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add the ``root`` of the component containing each row's ``node``, and its minimum id as ``component_id``."""
    with_roots = lookup_join(
        df,
        connected_components(edges.select("node", "root")),
        "node",
        spread_by=id_column,
    )
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    components = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id"), F.count("*").alias("members")
    )
    labelled = lookup_join(
        with_roots,
        components.filter("members > 1").drop("members"),
        "root",
        spread_by=id_column,
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", id_column))


def _replicate_to_tiles(postings: DataFrame, chunk_rows: int) -> DataFrame:
    """Replicate each posting to every tile that includes its chunk. Probe-only postings use a list's last chunks."""
    is_probe = F.col("visitor")
    chunk_counts = postings.groupBy("list").agg(
        F.ceil(F.count_if(~is_probe) / chunk_rows).alias("resident_chunks"),
        F.ceil(F.count_if(is_probe) / chunk_rows).alias("visitor_chunks"),
    )
    non_default = chunk_counts.filter("resident_chunks != 1 OR visitor_chunks > 0")
    with_counts = lookup_join(postings, non_default, "list", spread_by="node").fillna(
        {"resident_chunks": 1, "visitor_chunks": 0}
    )
    index_chunks = F.col("resident_chunks")
    probe_chunks = F.col("visitor_chunks")
    node_hash = F.xxhash64("node")
    chunk = F.when(is_probe, index_chunks + F.pmod(node_hash, probe_chunks)).otherwise(
        F.pmod(node_hash, index_chunks)
    )
    other_chunks = F.sequence(
        F.lit(0),
        F.when(is_probe, index_chunks).otherwise(index_chunks + probe_chunks) - 1,
    )
    replicated = with_counts.filter(index_chunks > 0).select(
        *postings.columns, chunk.alias("chunk"), F.explode(other_chunks).alias("other")
    )
    tile_cols = {
        "low_chunk": F.least("chunk", "other"),
        "high_chunk": F.greatest("chunk", "other"),
    }
    return replicated.withColumns(tile_cols).drop("other", "visitor")


def _find_tile_edges(
    tile: pa.Table, find_edges: EdgeFinder, low_chunk: int, high_chunk: int
) -> pa.RecordBatch:
    """Compare the low chunk in batches against the high chunk, or against its own later rows on a diagonal tile."""
    num_rows = len(tile)
    num_low_rows = np.count_nonzero(tile["chunk"].to_numpy() == low_chunk)
    roots = np.arange(num_rows)
    degrees = np.zeros(num_rows, np.int64)
    step = max(PAIRS_PER_STEP // num_rows, 1)
    for start in range(0, num_low_rows, step):
        right_rows = slice(
            start + 1 if low_chunk == high_chunk else num_low_rows, num_rows
        )
        left, right = find_edges(
            slice(start, min(start + step, num_low_rows)), right_rows
        )
        edges = np.stack((left, right))[:, left < right]
        if edges.size:
            np.add.at(degrees, edges.ravel(), 1)
            roots = _union_roots(roots, edges)
    nodes = tile["node"].to_numpy()
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": degrees}
    ).filter(degrees > 0)


def _union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run a vectorized union-find, attaching each edge's larger root to the smaller until its endpoints share a root."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
