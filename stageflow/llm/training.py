"""Training example selection and probability calibration for classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stageflow.llm.batches import apply_text_udf
from stageflow.llm.tables import repartition_if_small, sanitize_text
from stageflow.llm.words import WordHasher, ngram_hashes
from stageflow.schemas import BIGINT
from stageflow.sources.storage import materialize

MAX_EXAMPLES = 50_000

SHINGLE_WORDS = 5
SKETCH_SHINGLES = 16

# Raw scores are clipped to this magnitude and rounded to two decimals to bound the histogram collected to the driver.
MAX_RAW_SCORE = 100
NEWTON_STEPS = 100


def bounded_sample(
    df: DataFrame, key_col: str, limit: int, row_count: int
) -> DataFrame:
    """Deterministically sample up to ``limit`` of the ``row_count`` rows by taking the lowest key hashes."""
    normalized_hash = F.xxhash64(key_col) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= 2 * limit / max(row_count, 1))
        .orderBy(normalized_hash)
        .limit(limit)
    )


def labelled_examples(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    limit: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the ``text`` and binary ``label`` of up to ``limit`` deduplicated, labelled documents.

    Null ids and labels other than 0 and 1 are dropped, and an id with both labels gets label 1. A text is
    dropped as a near-duplicate if most of its shingles are assigned to other texts with the same label, so a
    heavily duplicated document counts once and cannot dominate its class.
    """
    valid_labels_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    sampled_labels_df = bounded_sample(
        doc_labels_df, "doc_id", limit, doc_labels_df.count()
    )
    texts_df = repartition_if_small(
        documents_df.select("doc_id", sanitize_text().alias("text"))
    ).join(F.broadcast(sampled_labels_df), "doc_id")
    sketch = apply_text_udf(_make_minhash_sketcher, ArrayType(BIGINT)).alias("sketch")
    example_key = F.struct(
        F.xxhash64("text").alias("order"), F.monotonically_increasing_id().alias("row")
    )
    examples_df = materialize(
        texts_df.select("doc_id", "text", "label", sketch, example_key.alias("example"))
    )

    shingles_df = examples_df.select(
        "label",
        "example",
        F.size("sketch").alias("size"),
        F.explode("sketch").alias("shingle"),
    )
    shingle_owners_df = shingles_df.groupBy("label", "shingle").agg(
        F.min(F.struct("example", "size")).alias("owner")
    )
    deduped_keys_df = (
        shingle_owners_df.groupBy("owner.example", "owner.size")
        .count()
        .filter("2 * count > size")
        .select("example")
    )
    selected_keys_df = materialize(deduped_keys_df.orderBy("example").limit(limit))
    return examples_df.join(F.broadcast(selected_keys_df), "example").select(
        "text", "label"
    )


def _make_minhash_sketcher() -> Callable[[str], np.ndarray]:
    """Build a bottom-k MinHash function: it samples shingles pseudo-randomly but consistently across duplicates."""
    hasher = WordHasher()

    def compute_sketch(text: str) -> np.ndarray:
        word_hashes = hasher(text).hashes
        return np.unique(
            ngram_hashes(word_hashes, min(SHINGLE_WORDS, len(word_hashes)))
        )[:SKETCH_SHINGLES]

    return compute_sketch


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing logistic mapping from raw scores to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, raw_score: Column) -> Column:
        return sigmoid(raw_score * self.slope + self.intercept)

    @classmethod
    def fit(cls, examples_df: DataFrame, raw_score: Column) -> "Calibration":
        """Fit Platt scaling on all examples, each of which must have a ``label`` of 0 or 1.

        Platt's smoothed targets keep the coefficients finite when the classes are perfectly separable. If higher
        scores do not favour label 1, the output is the constant smoothed base rate, or 0.5 with no examples.
        """
        rounded_score = F.round(
            F.greatest(F.least(raw_score, F.lit(MAX_RAW_SCORE)), F.lit(-MAX_RAW_SCORE)),
            2,
        )
        histogram = examples_df.groupBy(rounded_score, "label").count().collect()
        if not histogram:
            return cls(0.0, 0.0)
        scores, labels, counts = np.array(sorted(histogram), np.float64).T
        num_positive = counts @ labels
        num_negative = counts @ (1 - labels)
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        slope, intercept = _fit_logistic_regression(
            np.column_stack((scores, np.ones(len(scores)))), targets, counts
        )
        if num_positive and num_negative and slope > 0:
            return cls(float(slope), float(intercept))
        return cls(0.0, float(np.log((num_positive + 1) / (num_negative + 1))))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a count-weighted logistic regression by Newton's method, halving any step that would increase the loss."""

    def compute_loss(weights: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T @ (
            features * (counts * probabilities * (1 - probabilities))[:, None]
        )
        step = (
            np.linalg.pinv(hessian) @ features.T @ (counts * (targets - probabilities))
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights
