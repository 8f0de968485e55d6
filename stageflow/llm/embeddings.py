"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 - 2t. The vectors are rotated
and split into low-dimensional blocks, and each block gets a distance budget proportional to its dimensions.
A matching pair cannot exceed the budget in every block, so per-block range joins find every edge. Candidate
pairs are verified on the full vectors and deduplicated by assigning each pair to the first block it matches in.

Each range join is partitioned by a grid: a vector is indexed in its home cell and probes the later cells in range.
Large duplicate clusters skip pairwise comparison. Vectors within half the threshold angle of a centre all match
each other, so their edges are counted directly, and they probe cells only to find matches outside their cluster.

The rotation, grid and centres are fitted on a bounded sample. They affect performance only, never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.tables import repartition_if_small
from stageflow.llm.tiles import EdgeFinder, find_posting_list_edges, with_component_id
from stageflow.llm.training import bounded_sample
from stageflow.schemas import BIGINT, BOOLEAN, build_schema
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import materialize

MIN_COSINE = 0.9
BLOCK_DIMENSIONS = 8
CELL_ROWS = 8192
SAMPLE_ROWS = 4096

# Minimum number of sampled vectors a duplicate cluster needs to be assigned a centre.
MIN_SAMPLED_DUPLICATES = 4
MAX_CENTRES = 256
NO_CENTRE = -1

CHUNK_VALUES = 2**20
ROWS_PER_STEP = 512
# Rounding tolerances for double and single precision. They can only widen the candidate set.
FLOAT64_TOLERANCE = 1e-9
FLOAT32_TOLERANCE = 1e-5


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_dimensions: int = BLOCK_DIMENSIONS,
    cell_rows: int = CELL_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``vec_id``, degree (``n_links``) and ``component_id``, the minimum id in its connected component.

    Two rows share an edge if their ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``.
    Null, empty and zero vectors have no edges, nor do vectors with a null or non-finite component. Vectors of
    different lengths never match. Each row is a separate node, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows. The remaining parameters only affect performance.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    nodes = embeddings.select(
        "vec_id",
        valid_vector.alias("vector"),
        F.array_size(valid_vector).alias("width"),
    )
    nodes = materialize(
        repartition_if_small(nodes).withColumn("node", F.monotonically_increasing_id())
    )

    edge_dfs = [
        create_literal_table(
            nodes.sparkSession, build_schema(node=BIGINT, root=BIGINT, links=BIGINT)
        )
    ]
    for width, count in (
        nodes.groupBy("width")
        .count()
        .filter("width IS NOT NULL AND count > 1")
        .collect()
    ):
        vectors = nodes.filter(F.col("width") == width).select("node", "vector")
        sample = bounded_sample(vectors, "node", sample_rows, count).toArrow()["vector"]
        subspaces = Subspaces.fit(
            _l2_normalize(_to_scaled_matrix(sample, width)),
            min_cosine,
            block_dimensions,
            count / cell_rows,
        )
        chunk_rows = min(2 * cell_rows, math.ceil(CHUNK_VALUES / width))
        edge_dfs.append(_find_similarity_edges(vectors, subspaces, chunk_rows))
    edges = materialize(reduce(DataFrame.unionByName, edge_dfs))

    degrees = edges.groupBy("node").agg(F.sum("links").alias("n_links"))
    clustered = with_component_id(
        nodes.select("node", "vec_id").join(degrees, "node", "left"), edges, "vec_id"
    )
    return clustered.select(
        "vec_id", F.zeroifnull("n_links").alias("n_links"), "component_id"
    )


@dataclass(frozen=True)
class Block:
    """A subset of the rotated axes, with its squared-distance budget and the grid's bin edges along each axis."""

    axes: np.ndarray
    budget: float
    edges: list[np.ndarray]

    @classmethod
    def fit(
        cls, axes: np.ndarray, budget: float, sample: np.ndarray, num_splits: int
    ) -> "Block":
        """Build the grid from sample quantiles, distributing the binary splits round-robin across the axes."""
        bin_edges = []
        for axis, values in enumerate((sample @ axes).T):
            num_bins = 2 ** len(range(axis, num_splits, axes.shape[1]))
            quantiles = (
                np.unique(np.quantile(values, np.arange(1, num_bins) / num_bins))
                if len(values)
                else []
            )
            bin_edges.append(np.concatenate(([-np.inf], quantiles, [np.inf])))
        return cls(axes, budget + FLOAT64_TOLERANCE, bin_edges)

    def cells_in_range(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of row index, cell and the row's home cell, for every cell in range of a row."""
        rows = np.arange(len(unit_vectors))
        sq_distances = np.zeros(len(unit_vectors))
        cells = home_cells = np.zeros(len(unit_vectors), np.int64)
        for values, bin_edges in zip(
            (unit_vectors @ self.axes).T, self.edges, strict=True
        ):
            gaps = values[:, None] - np.clip(
                values[:, None], bin_edges[:-1], bin_edges[1:]
            )
            totals = sq_distances[:, None] + gaps[rows] ** 2
            in_range, bins = np.nonzero(totals <= self.budget + FLOAT64_TOLERANCE)
            rows = rows[in_range]
            sq_distances = totals[in_range, bins]
            cells = cells[in_range] * (len(bin_edges) - 1) + bins
            home_cells = (
                home_cells * (len(bin_edges) - 1)
                + np.searchsorted(bin_edges, values)
                - 1
            )
        return rows, cells, home_cells[rows]


@dataclass(frozen=True)
class Subspaces:
    """The blocks of the rotated vector space and the centres of its large duplicate clusters."""

    min_cosine: float
    blocks: list[Block]
    centres: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_cosine: float, block_dimensions: int, cells: float
    ) -> "Subspaces":
        """Assign the sample's principal axes to blocks round-robin to balance variance across blocks."""
        width = sample.shape[1]
        centres = _find_dense_centres(sample, min_cosine)
        unassigned = sample[_assign_centres(sample, centres, min_cosine) == NO_CENTRE]
        deviations = unassigned - unassigned.sum(axis=0) / max(len(unassigned), 1)
        principal_axes = np.linalg.eigh(deviations.T @ deviations).eigenvectors[:, ::-1]
        num_blocks = math.ceil(width / block_dimensions)
        num_splits = math.ceil(math.log2(max(cells, 1)))
        block_axes = [
            principal_axes[:, offset::num_blocks].copy() for offset in range(num_blocks)
        ]
        blocks = [
            Block.fit(
                axes,
                (2 - 2 * min_cosine) * axes.shape[1] / width,
                unassigned,
                num_splits,
            )
            for axes in block_axes
        ]
        return cls(min_cosine, blocks, centres)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def postings(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches with one posting per vector for each cell it is indexed in or probes (``visitor``)."""
        normalized = _l2_normalize(_to_scaled_matrix(batch["vector"], self.width))
        has_centre = batch["centre"].to_numpy() != NO_CENTRE
        for block_idx, block in enumerate(self.blocks):
            rows, cells, home_cells = block.cells_in_range(normalized)
            mask = has_centre[rows] | (cells >= home_cells)
            rows, cells, home_cells = rows[mask], cells[mask], home_cells[mask]
            posting_cols = {
                "list": cells * len(self.blocks) + block_idx,
                "visitor": has_centre[rows] | (cells != home_cells),
            }
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ("node", "vector")}
                | posting_cols
            )

    def range_join(self, tile: pa.Table) -> EdgeFinder:
        """Return an edge finder that range-joins a tile in its block, verifies candidates and skips earlier blocks' pairs."""
        block_idx = tile["list"][0].as_py() % len(self.blocks)
        vectors = _to_scaled_matrix(tile["vector"], self.width)
        norms = np.linalg.norm(vectors, axis=1)
        projections = [
            (vectors @ block.axes / norms[:, None], block.budget)
            for block in self.blocks[: block_idx + 1]
        ]
        points, budget = projections[block_idx]
        sq_norms = (points**2).sum(axis=1)
        ones = np.ones(len(points))
        # The product of these two matrices gives the pairwise squared distances.
        left_matrix = np.column_stack((-2 * points, sq_norms, ones)).astype(np.float32)
        right_matrix = np.vstack((points.T, ones, sq_norms)).astype(np.float32)

        def find_edges(
            left_slice: slice, right_slice: slice
        ) -> tuple[np.ndarray, np.ndarray]:
            in_range = left_matrix[left_slice] @ right_matrix[
                :, right_slice
            ] <= np.float32(budget + FLOAT32_TOLERANCE)
            left, right = np.unravel_index(np.flatnonzero(in_range), in_range.shape)
            left = left + left_slice.start
            right = right + right_slice.start
            is_match = (
                _dot_products(vectors, left, right) / (norms[left] * norms[right])
                >= self.min_cosine
            )
            left, right = left[is_match], right[is_match]
            for idx, (projected, block_budget) in enumerate(projections):
                within_budget = ((projected[left] - projected[right]) ** 2).sum(
                    axis=1
                ) <= block_budget
                mask = within_budget if idx == block_idx else ~within_budget
                left, right = left[mask], right[mask]
            return left, right

        return find_edges


def _find_similarity_edges(
    vectors: DataFrame, subspaces: Subspaces, chunk_rows: int
) -> DataFrame:
    """Return the edges from duplicate clusters and grid range joins, in the ``find_posting_list_edges`` format."""

    @F.arrow_udf("long")
    def assign_centre(list_array: pa.Array) -> pa.Array:
        return pa.array(
            _assign_centres(
                _l2_normalize(_to_scaled_matrix(list_array, subspaces.width)),
                subspaces.centres,
                subspaces.min_cosine,
            )
        )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_STEP):
                yield from subspaces.postings(batch[start : start + ROWS_PER_STEP])

    with_centres = materialize(vectors.withColumn("centre", assign_centre("vector")))
    duplicates = with_centres.filter(F.col("centre") != NO_CENTRE)
    clusters = duplicates.groupBy("centre").agg(
        F.min("node").alias("root"), (F.count("*") - 1).alias("links")
    )
    cluster_edges = duplicates.join(F.broadcast(clusters), "centre").select(
        "node", "root", "links"
    )
    schema = build_schema(
        node=BIGINT,
        vector=vectors.schema["vector"].dataType,
        list=BIGINT,
        visitor=BOOLEAN,
    )
    return cluster_edges.unionByName(
        find_posting_list_edges(
            with_centres.mapInArrow(generate_postings, schema),
            subspaces.range_join,
            chunk_rows,
        )
    )


def _find_dense_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return centroids of the densest sample regions, over twice the threshold angle apart so no edge spans two clusters."""
    threshold = _duplicate_cosine_threshold(min_cosine)
    max_centre_cosine = 2 * min_cosine**2 - 1 - FLOAT64_TOLERANCE
    neighbour_counts = np.array(
        [np.count_nonzero(sample @ vector >= threshold) for vector in sample], np.int64
    )
    centres = sample[:0]
    for row in np.argsort(-neighbour_counts, kind="stable")[
        : np.count_nonzero(neighbour_counts >= MIN_SAMPLED_DUPLICATES)
    ]:
        centre = _l2_normalize(
            sample[sample @ sample[row] >= threshold].sum(axis=0, keepdims=True)
        )
        if len(centres) < MAX_CENTRES and np.all(
            centres @ centre.T < max_centre_cosine
        ):
            centres = np.vstack((centres, centre))
    return centres


def _assign_centres(
    unit_vectors: np.ndarray, centres: np.ndarray, min_cosine: float
) -> np.ndarray:
    assignments = np.full(len(unit_vectors), NO_CENTRE)
    rows, centre_ids = np.nonzero(
        unit_vectors @ centres.T >= _duplicate_cosine_threshold(min_cosine)
    )
    assignments[rows] = centre_ids
    return assignments


def _duplicate_cosine_threshold(min_cosine: float) -> float:
    """Return the cosine of slightly less than half the threshold angle."""
    return math.sqrt((1 + min_cosine) / 2) + FLOAT64_TOLERANCE


def _to_scaled_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two to avoid overflow without precision loss."""
    values = np.asarray(pc.list_flatten(list_array), np.float64).reshape(-1, width)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    chunk_size = math.ceil(CHUNK_VALUES / vectors.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.vecdot(vectors[left[chunk]], vectors[right[chunk]])
    return products
