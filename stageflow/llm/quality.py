"""Document quality scoring with regularized quadratic discriminant analysis (Friedman, 1989).

Each class is modeled as a Gaussian over a few text features. Its covariance is shrunk towards the pooled
covariance and then towards a spherical target, so that a rare class or a near-constant feature cannot make
it singular. The Cholesky factors are computed once at fit time, so scoring a text takes one triangular
matrix-vector product per class.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stageflow.llm.batches import apply_text_udf
from stageflow.llm.tables import repartition_if_small
from stageflow.llm.training import MAX_EXAMPLES, labelled_examples, sigmoid
from stageflow.llm.words import WordHasher, all_characters, code_points, ngram_hashes

POOLED_SHRINKAGE = 0.5
SPHERICAL_SHRINKAGE = 0.01
MIN_VARIANCE = 1e-6

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "symbols",
    "prose_marks",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "commonest_word",
)
SHORT_WORD_CHARS = 3
PHRASE_WORDS = 3
# Additive smoothing: ratios assume this many extra ordinary words, to avoid extreme values for very short texts.
PADDING_WORDS = 4
PADDING_CHARS = 5 * PADDING_WORDS

OTHER, CAPITAL, DIGIT, SYMBOL, PROSE_MARK = range(5)
PROSE_PUNCTUATION = ".,;:'\"()-"


def _make_feature_extractor() -> Callable[[str], np.ndarray]:
    """Return a function that computes a text's ``STATISTICS``: logs of the two sizes and square roots of the ratios."""
    word_hasher = WordHasher()
    characters = all_characters()
    char_types = np.select(
        [np.char.isupper(characters), np.char.isdigit(characters)], [CAPITAL, DIGIT]
    ).astype(np.uint8)
    char_types[code_points(punctuation)] = SYMBOL
    char_types[code_points(PROSE_PUNCTUATION)] = PROSE_MARK

    def extract_features(text: str) -> np.ndarray:
        starts, ends, (words,) = word_hasher(text)
        lengths = ends - starts
        smoothed_count = len(words) + PADDING_WORDS
        _, frequencies = np.unique(words, return_counts=True)
        ngrams = np.sort(ngram_hashes(words, PHRASE_WORDS))
        type_counts = np.bincount(
            char_types.take(code_points(text)), minlength=PROSE_MARK + 1
        )
        repeats = (
            len(words) - len(frequencies),
            np.count_nonzero(words[1:] == words[:-1]),
            np.count_nonzero(ngrams[1:] == ngrams[:-1]),
            frequencies.max(initial=0),
        )
        sizes = smoothed_count, (lengths.sum() + PADDING_CHARS) / smoothed_count
        short_ratio = (
            np.count_nonzero(lengths <= SHORT_WORD_CHARS) + PADDING_WORDS / 3
        ) / smoothed_count
        ratios = (
            short_ratio,
            *type_counts[CAPITAL:] / (len(text) + PADDING_CHARS),
            *np.divide(repeats, smoothed_count),
        )
        return np.concatenate((np.log(sizes), np.sqrt(ratios)))

    return extract_features


@dataclass(frozen=True)
class Gaussian:
    """A class density weighted by its prior. ``whitener`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> float:
        """Return the log density up to a constant: the log weight minus half the squared Mahalanobis distance."""
        whitened = self.whitener @ (features - self.mean)
        return self.log_weight - whitened @ whitened / 2


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from their statistics alone, without truncation. Null text is scored as an empty string."""

    poor: Gaussian
    good: Gaussian

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the text is high quality."""
        return sigmoid(apply_text_udf(self._discriminant, DoubleType(), text))

    def assess(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the quality ``score`` for each row.

        Rows are scored independently, even if their ids are null or duplicated. Other columns are ignored, and
        empty input returns no rows.
        """
        return repartition_if_small(documents.select("doc_id", "text")).select(
            "doc_id", self.score().alias("score")
        )

    def _discriminant(self) -> Callable[[str], float]:
        extract_features = _make_feature_extractor()

        def log_odds(text: str) -> float:
            features = extract_features(text)
            return self.good.log_density(features) - self.poor.log_density(features)

        return log_odds


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    pooled_shrinkage: float = POOLED_SHRINKAGE,
    spherical_shrinkage: float = SPHERICAL_SHRINKAGE,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` rows from ``labelled_examples``, where label 1 means high quality.

    ``pooled_shrinkage`` and ``spherical_shrinkage`` range from 0 to 1. If either class is missing, every text
    is scored as the smoothed fraction of positive examples, which is 0.5 when there are no examples.
    """
    counts, means, covariances = _compute_class_moments(
        labelled_examples(documents, labels, label_column, max_examples)
    )
    priors = (counts + 1) / (counts.sum() + 2)
    dim = len(STATISTICS)
    if not counts.all():
        return QualityModel(
            *[Gaussian.of(np.zeros(dim), np.eye(dim), prior) for prior in priors]
        )
    pooled = np.average(covariances, axis=0, weights=counts)
    # The shrinkage target is spherical after scaling by each feature's variance over all examples.
    variances = (
        np.diag(pooled) + priors.prod() * (means[1] - means[0]) ** 2 + MIN_VARIANCE
    )

    def shrink(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooled_shrinkage) * covariance + pooled_shrinkage * pooled
        target = np.diag(variances * np.mean(np.diag(blended) / variances))
        return (
            (1 - spherical_shrinkage) * blended
            + spherical_shrinkage * target
            + MIN_VARIANCE * np.eye(dim)
        )

    return QualityModel(*map(Gaussian.of, means, map(shrink, covariances), priors))


def _compute_class_moments(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the example counts, feature means and covariance matrices for labels 0 and 1."""
    features = examples.select(
        "label",
        apply_text_udf(_make_feature_extractor, ArrayType(DoubleType())).alias(
            "statistics"
        ),
    )
    exploded = features.select("*", F.posexplode_outer("statistics").alias("row", "x"))
    feature_pairs = exploded.select(
        "label", "row", "x", F.posexplode_outer("statistics").alias("column", "y")
    )
    moments = feature_pairs.groupBy("label", "row", "column").agg(
        F.count("*"), F.avg("x"), F.covar_pop("x", "y")
    )
    dim = len(STATISTICS)
    counts = np.zeros(2)
    means = np.zeros((2, dim))
    covariances = np.zeros((2, dim, dim))
    for label, row, column, count, mean, covariance in moments.collect():
        counts[label], means[label, row], covariances[label, row, column] = (
            count,
            mean,
            covariance,
        )
    return counts, means, covariances
