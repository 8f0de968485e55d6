"""Detect toxic passages by finding the maximal scoring segments of a text.

Each word is scored by its log-odds of occurring in toxic versus clean text, so clean text has a negative
expected score. The Ruzzo-Tompa algorithm (1999) finds all maximal segments in linear time. Following Karlin and
Altschul (1990, 1993), a clean text of n words is expected to have ``rate * n * exp(-decay * s)`` segments that
score s or more. A segment is significant if that E-value is below one, and a document's evidence score is the
sum of ``-ln E`` over its significant segments, so neither length nor clean padding masks a toxic passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stageflow.llm.batches import split_batches_by_bytes, apply_text_udf
from stageflow.llm.tables import select_top_within_budget, repartition_if_small
from stageflow.llm.training import MAX_EXAMPLES, Calibration, labelled_examples
from stageflow.llm.words import WordHasher
from stageflow.schemas import BIGINT, build_schema
from stageflow.sources.storage import materialize

# A term is a whole word or a fixed-length prefix (stem). Stems let inflected forms share counts.
STEM_LENGTHS = (4, 7)
# An example adds one vote to a term's count per distinct word containing the term, up to this cap.
MAX_VOTES = 3

# Dirichlet prior pseudocount per term, split between the labels in proportion to their sizes.
PRIOR_VOTES = 5.0
# A term is considered toxic only if both its log-odds and its G statistic reach these thresholds.
MIN_LOG_ODDS = 1.5
MIN_G_STATISTIC = 16.0
MAX_TERMS = 500_000

BATCH_BYTES = 8 * 2**20
SCAN_TYPE = build_schema(
    words=BIGINT,
    segments=ArrayType(build_schema(start=BIGINT, end=BIGINT, score=DoubleType())),
)


class Segment(NamedTuple):
    """Inclusive index range ``first`` to ``last``, where the cumulative score rises from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in order, using the Ruzzo-Tompa algorithm.

    A new segment is merged with everything back to the nearest segment with a smaller ``low``, unless that
    segment's ``high`` is at least as large. Each segment stores a back pointer to its nearest lower segment,
    so the search never traverses a segment twice.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    back_pointers: list[int] = []
    for idx, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
        strict=True,
    ):
        current = Segment(idx, idx, low, high)
        prev_idx = len(segments) - 1
        while prev_idx >= 0 and not (
            segments[prev_idx].low < current.low and segments[prev_idx].high >= high
        ):
            candidate_idx = prev_idx
            prev_idx = back_pointers[prev_idx]
            if segments[candidate_idx].low < current.low:
                current = Segment(
                    segments[candidate_idx].first,
                    idx,
                    segments[candidate_idx].low,
                    high,
                )
                del segments[candidate_idx:], back_pointers[candidate_idx:]
        segments.append(current)
        back_pointers.append(prev_idx)
    return segments


def term_log_odds(
    clean_votes: np.ndarray, toxic_votes: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return each term's smoothed log-odds, or zero if it is below the log-odds or G statistic threshold."""
    classes = [(toxic_votes, toxic_share), (clean_votes, 1 - toxic_share)]
    total_votes = np.maximum(clean_votes + toxic_votes, 1)
    g_statistic = 2 * sum(
        votes * np.log(np.maximum(votes, 1) / (total_votes * share))
        for votes, share in classes
    )
    log_odds = np.log(
        (toxic_votes / toxic_share + PRIOR_VOTES)
        / (clean_votes / (1 - toxic_share) + PRIOR_VOTES)
    )
    return np.where(
        (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC), log_odds, 0.0
    )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of candidate toxic ``terms``, with one row of ``votes`` per label.

    ``toxic_share`` is the fraction of all votes that come from toxic examples. ``other`` is the default score
    for words with no toxic term.
    """

    terms: np.ndarray
    votes: np.ndarray
    toxic_share: float
    other: float

    @classmethod
    def fit(cls, examples_df: DataFrame) -> "Lexicon":
        """Fit a lexicon of up to ``MAX_TERMS`` terms that are toxic, or would be with one clean example left out."""
        counts_df = materialize(_aggregate_term_votes(examples_df))
        totals = np.array(
            counts_df.agg(
                *[F.zeroifnull(F.sum(name)) + 1 for name in ("clean", "toxic")]
            ).first()
        )
        toxic_share = float(totals[1] / totals.sum())

        @F.arrow_udf("boolean")
        def is_candidate(clean_votes: pa.Array, toxic_votes: pa.Array) -> pa.Array:
            return pa.array(
                term_log_odds(
                    np.maximum(clean_votes.to_numpy() - MAX_VOTES, 0),
                    toxic_votes.to_numpy(),
                    toxic_share,
                )
                > 0
            )

        candidates_df = counts_df.filter("toxic > 0").filter(
            is_candidate("clean", "toxic")
        )
        table = (
            select_top_within_budget(candidates_df, "toxic", F.lit(1), MAX_TERMS)
            .toArrow()
            .sort_by("term")
        )
        votes = np.stack((table["clean"].to_numpy(), table["toxic"].to_numpy()))
        # All other words get a default log-odds that offsets the toxic terms' higher frequency in toxic text.
        clean_freq, toxic_freq = (
            votes[:, term_log_odds(*votes, toxic_share) > 0].sum(axis=1) / totals
        )
        return cls(
            table["term"].to_numpy(),
            votes,
            toxic_share,
            float(-np.log1p(toxic_freq - clean_freq)),
        )

    def scan(self, text: str | Column = "text", own_label: int | None = None) -> Column:
        """Return a struct of the word count (``words``) and the maximal ``segments``, with character offsets.

        Pass a training example's label as ``own_label`` to exclude its own votes (leave-one-out scoring).
        """
        return apply_text_udf(partial(self._scanner, own_label), SCAN_TYPE, text)

    def _scanner(self, own_label: int | None) -> Callable[[str], tuple]:
        hasher = WordHasher(STEM_LENGTHS)
        terms = np.append(self.terms, np.iinfo(np.int64).max)
        log_odds = np.append(term_log_odds(*self.votes, self.toxic_share), 0.0)

        def scan_text(text: str) -> tuple:
            starts, ends, forms = hasher(text)
            term_indices = np.searchsorted(terms, forms)
            in_lexicon = terms[term_indices] == forms
            scores = np.where(in_lexicon, log_odds[term_indices], 0.0)
            if own_label is not None and in_lexicon.any():
                (example_terms, example_votes), votes = (
                    _count_text_votes(forms),
                    self.votes[:, term_indices[in_lexicon]],
                )
                votes[own_label] -= example_votes[
                    np.searchsorted(example_terms, forms[in_lexicon])
                ]
                scores[in_lexicon] = term_log_odds(*votes, self.toxic_share)
            word_scores = scores.max(axis=0)
            segments = find_maximal_segments(
                np.where(word_scores > 0, word_scores, self.other)
            )
            return len(starts), [
                (starts[first], ends[last], high - low)
                for first, last, low, high in segments
            ]

        return scan_text


@dataclass(frozen=True)
class ChanceSegments:
    """Null model for clean text: segments per word (``rate``) and the exponential ``decay`` of their score tail."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scans_df: DataFrame) -> "ChanceSegments":
        """Fit the exponential tail to the clean examples' ``scan`` column, with a prior of one segment of score one."""
        metrics = (
            F.col("scan.words"),
            F.size("scan.segments"),
            _array_sum(F.col("scan.segments.score")),
        )
        word_count, segment_count, total_score = scans_df.agg(
            *[F.zeroifnull(F.sum(metric)) + 1 for metric in metrics]
        ).first()
        return cls(segment_count / word_count, segment_count / total_score)

    def significant(self, scan: Column) -> Column:
        """Return the segments with an E-value below one, each with a ``surprise`` field equal to ``-ln E``."""

        def add_surprise(segment: Column, expected_count: Column) -> Column:
            return segment.withField(
                "surprise", self.decay * segment["score"] - F.log(expected_count)
            )

        expected_counts = F.array_repeat(
            self.rate * scan["words"], F.size(scan["segments"])
        )
        return F.filter(
            F.zip_with(scan["segments"], expected_counts, add_surprise),
            lambda segment: segment["surprise"] > 0,
        )

    def evidence(self, scan: Column) -> Column:
        """Sum ``surprise`` over the significant segments."""
        return _array_sum(self.significant(scan)["surprise"])


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier. Null text and text with no words score as having no toxic passages."""

    lexicon: Lexicon
    chance: ChanceSegments
    calibration: Calibration

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that a text is toxic."""
        return self.calibration(self.chance.evidence(self.lexicon.scan(text)))

    def assess(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and toxic ``passages`` (zero-based character ranges) for each row.

        Texts are never truncated. Rows are scored independently, even if their ids are null or duplicated.
        Other columns are ignored, and empty input produces empty output.
        """
        scans_df = repartition_if_small(documents_df.select("doc_id", "text")).select(
            "doc_id", self.lexicon.scan().alias("scan")
        )
        score = self.calibration(self.chance.evidence(scans_df.scan))
        passages = self.chance.significant(scans_df.scan)
        return scans_df.select(
            "doc_id", score.alias("score"), passages.alias("passages")
        )


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a toxicity model on up to ``max_examples`` ``labelled_examples``, keeping at most ``MAX_TERMS`` terms.

    The null model and calibration are fitted on leave-one-out scans. If either label is missing from the
    examples, no term is toxic and every text gets the same score, which is zero if there are no examples.
    """
    examples_df = labelled_examples(documents_df, labels_df, label_col, max_examples)
    lexicon = Lexicon.fit(examples_df)
    if examples_df.filter("label = 1").isEmpty():
        return ToxicityModel(
            lexicon, ChanceSegments(1.0, 1.0), Calibration(0.0, -np.inf)
        )
    clean_df = examples_df.filter("label = 0").select(
        "label", lexicon.scan(own_label=0).alias("scan")
    )
    toxic_df = examples_df.filter("label = 1").select(
        "label", lexicon.scan(own_label=1).alias("scan")
    )
    scans_df = materialize(clean_df.unionByName(toxic_df))
    null_model = ChanceSegments.fit(scans_df.filter("label = 0"))
    return ToxicityModel(
        lexicon,
        null_model,
        Calibration.fit(scans_df, null_model.evidence(scans_df.scan)),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _count_text_votes(forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted terms and their capped vote counts. Repeated words count only once."""
    words, *stems = forms[:, np.unique(forms[0], return_index=True)[1]]
    terms, counts = np.unique(
        np.concatenate([words, *[stem[stem != words] for stem in stems]]),
        return_counts=True,
    )
    return terms, np.minimum(counts, MAX_VOTES)


def _aggregate_term_votes(examples_df: DataFrame) -> DataFrame:
    """Sum the votes from ``toxic`` and ``clean`` examples for each ``term``."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(STEM_LENGTHS)
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            terms_per_text = [
                np.repeat(*_count_text_votes(hasher(text.as_py()).forms))
                for text in batch["text"]
            ]
            is_toxic = np.repeat(
                batch["label"].to_numpy() == 1, [len(terms) for terms in terms_per_text]
            )
            terms, term_indices, total_votes = np.unique(
                np.concatenate(terms_per_text), return_inverse=True, return_counts=True
            )
            toxic_votes = np.bincount(term_indices[is_toxic], minlength=len(terms))
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_votes,
                    "clean": total_votes - toxic_votes,
                }
            )

    partial_counts_df = examples_df.mapInArrow(
        count_votes, "term long, toxic long, clean long"
    )
    return partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
