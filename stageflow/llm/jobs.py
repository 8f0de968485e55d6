"""Jobs that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.chat import (
    build_chat_segments,
    parse_rendered_conversations,
    render_conversations,
)
from stageflow.llm.decontamination import flag_contaminated
from stageflow.llm.embeddings import cluster_embeddings
from stageflow.llm.html_extraction import extract_main_text
from stageflow.llm.packing import tokenize_and_chunk, pack_best_fit
from stageflow.llm.quality import QualityModel, fit_quality
from stageflow.llm.simhash import cluster_by_simhash
from stageflow.llm.token_counts import count_tokens
from stageflow.llm.toxicity import ToxicityModel, fit_toxicity
from stageflow.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from stageflow.sources.warehouse import read_table, read_tables

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


@dataclass(frozen=True)
class EvaluationConfig:
    """A classifier's evaluation settings: the number of ``doc_id`` folds, the held-out fold and the decision threshold."""

    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def report(self, scores: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return each ``doc_id`` and ``score`` with its ``held_out`` flag, ``predicted`` label and any extra columns."""
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted,
            *extra_cols
        )


QUALITY = EvaluationConfig(folds=3, held_out_fold=1, threshold=0.5)
TOXICITY = EvaluationConfig(folds=4, held_out_fold=2, threshold=0.3)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    return fit_quality(documents, labels.filter(~QUALITY.is_held_out()))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    return fit_toxicity(documents, labels.filter(~TOXICITY.is_held_out()))


def build_document_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk the documents, returning each chunk's token ``ids`` and their ``ids_crc32`` checksum."""
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_and_chunk(
        documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Render each conversation, then parse the rendered text to compute its counts and digests."""
    return parse_rendered_conversations(
        render_conversations(build_chat_segments(turns))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    return QUALITY.report(
        train_quality_model(spark, data_dir).assess(
            read_table(spark, data_dir, "documents")
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and number of toxic passages."""
    scores = train_toxicity_model(spark, data_dir).assess(
        read_table(spark, data_dir, "documents")
    )
    return TOXICITY.report(scores, F.size("passages").alias("n_passages"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by its matching rule, falling back to models trained on the rules."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with the character spans to train on."""
    return render_conversations(
        build_chat_segments(read_table(spark, data_dir, "conversations"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and cluster. ``kept`` marks the cluster representative and is false for null ids."""
    clusters = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    return clusters.withColumn(
        "kept", (F.col("vec_id") == F.col("component_id")).eqNullSafe(True)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the matched item and its location."""
    return flag_contaminated(*read_tables(spark, data_dir, "documents", "benchmark"))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = build_document_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_best_fit(chunks.drop("ids"), SEQUENCE_TOKENS)


_ALL_JOBS = (
    page_url_verdicts,
    page_main_text,
    document_toxicity,
    document_quality,
    simhash_duplicates,
    embedding_duplicates,
    benchmark_contamination,
    document_token_counts,
    formatted_conversations,
    packing_layout,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}
