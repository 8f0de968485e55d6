"""Synthetic text and DataFrames for testing the training-data operators."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageflow.sources.literals import create_literal_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

# Made-up placeholders for toxic words.
TOXIC_WORDS = ("zorblax", "grumwick", "snivvet", "quorpish")

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "key key_0 node root row count score label scan length lane rank given host path rule verdict block state "
    "list links width item gram passage offset pieces n_tokens fingerprint component_id"
).split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic sentences of Zipf-distributed synthetic words."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, ZIPF_WEIGHTS, k=num_words)
    sentence_length = rng.randint(7, 14)
    return " ".join(
        " ".join(words[i : i + sentence_length]).capitalize() + "."
        for i in range(0, num_words, sentence_length)
    )


def make_toxic_text(seed: int, num_words: int = 120) -> str:
    """Generate prose with three words from ``TOXIC_WORDS`` inserted at random positions."""
    rng = random.Random(seed)
    words = prose(seed, num_words).split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_corrupted_text(seed: int, num_words: int = 120) -> str:
    """Generate prose corrupted by symbol noise, uppercasing or word repetition, depending on the seed."""
    words = prose(seed, num_words).split()
    variants = (
        [f"{word}###" for word in words],
        [word.upper() for word in words],
        sorted(words[:6] * (num_words // 6)),
    )
    return " ".join(variants[seed % 3])


def create_df_with_colliding_columns(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' intermediate columns."""
    df = create_literal_table(spark, StructType.fromDDL(schema), rows)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df_with_colliding_columns(spark, "doc_id long, text string", rows)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering null, empty, blank and very long text, null and duplicate ids, and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, prose(9004, 40_000)),
        (9005, "x" * 150_000),
        (None, prose(9006)),
        (None, None),
        (9007, prose(9007)),
        (9007, prose(9007)),
        (9007, prose(9008)),
        (9009, "日本語の文章 🙂 Ünïcode\u00a0İ \x00"),
    ]
