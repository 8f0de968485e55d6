"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the labelled documents and benchmark
items. The four filter stages return a subset of their input rows and preserve all columns, regardless of name.

All stages treat null text as empty, process text without truncation, and return empty output for empty input.
Each row is evaluated on its own text, even if its id is null or duplicated. Duplicate rows are retained until
the near-deduplication stage.
"""

from pyspark.sql import DataFrame, SparkSession

from stageflow.llm import jobs
from stageflow.llm.decontamination import drop_contaminated
from stageflow.llm.packing import pack_best_fit
from stageflow.llm.simhash import drop_near_duplicates
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below the threshold."""
    return docs.filter(
        jobs.train_toxicity_model(spark, sf_dir).score() < jobs.TOXICITY.threshold
    )


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score at or above the threshold."""
    return docs.filter(
        jobs.train_quality_model(spark, sf_dir).score() >= jobs.QUALITY.threshold
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each SimHash group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents contaminated with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed training sequence."""
    return pack_best_fit(jobs.build_document_chunks(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor_quality),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
