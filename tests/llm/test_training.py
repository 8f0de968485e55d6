import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stageflow.llm.jobs import QUALITY, TOXICITY, document_quality, document_toxicity
from stageflow.llm.tables import select_top_within_budget
from stageflow.llm.training import Calibration, labelled_examples
from stageflow.llm.words import WordHasher
from tests.llm.corpus import (
    create_documents_df,
    prose,
    create_df_with_colliding_columns,
)
from tests.support.tables import assert_same_rows, collect_sorted_rows

WORD_HASHER = WordHasher(stem_lengths=[4])


def assert_hashes_match_words(text: str, expected_words: list[str]) -> None:
    starts, ends, (hashes, _) = WORD_HASHER(text)
    assert [
        text[start:end] for start, end in zip(starts, ends, strict=True)
    ] == expected_words
    lowercase_words = [word.lower() for word in expected_words]
    assert (
        len(set(lowercase_words))
        == len(set(hashes))
        == len(set(zip(lowercase_words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(st.text("abAB1éÉ ,\n日本🙂", max_size=40))
def test_hashes_match_iff_words_match_ignoring_case(text):
    assert_hashes_match_words(text, re.findall("[日本]|[abAB1éÉ]+", text))


def test_preserves_word_boundaries_in_long_text():
    text = prose(1, 80_000)
    assert_hashes_match_words(text, re.findall(r"\w+", text))


def test_only_words_longer_than_stem_share_stem_hash():
    short_hash, plural_hash, other_hash = WORD_HASHER("mark marks market").forms[1]
    assert short_hash != plural_hash == other_hash


def test_top_rows_by_weight_stay_within_budget(spark):
    weights_df = create_df_with_colliding_columns(
        spark, "weight long", [(weight,) for weight in (900, 80, 80, 7, 7, 7, 1)]
    )
    assert [
        len(select_top_within_budget(weights_df, "weight", F.lit(1), budget).collect())
        for budget in (0, 5, 7)
    ] == [0, 3, 7]


def test_labelled_examples_are_deduplicated_and_respect_limit(spark):
    rows = [(doc_id, f"{prose(doc_id % 50, 300)} {doc_id}") for doc_id in range(200)]
    documents_df = create_documents_df(spark, rows)
    labels_df = create_df_with_colliding_columns(
        spark, "doc_id long, good int", [(doc_id, 1) for doc_id in range(200)]
    )
    assert labelled_examples(documents_df, labels_df, "good").count() == 50
    assert (
        5 <= labelled_examples(documents_df, labels_df, "good", limit=10).count() <= 10
    )


def test_calibration_recovers_logistic_curve_and_clamps_negative_slope(spark):
    rng = np.random.default_rng(1)
    scores = rng.uniform(-3, 3, 5000)
    labels = rng.random(5000) < 1 / (1 + np.exp(1 - 2 * scores))
    examples_df = create_df_with_colliding_columns(
        spark,
        "raw double, label int",
        zip(scores.tolist(), labels.astype(int).tolist(), strict=True),
    )
    calibration = Calibration.fit(examples_df, F.col("raw"))
    assert math.isclose(calibration.slope, 2, abs_tol=0.2) and math.isclose(
        calibration.intercept, -1, abs_tol=0.2
    )
    assert Calibration.fit(examples_df, -F.col("raw")).slope == 0


@pytest.mark.parametrize(
    ("job", "label", "rare", "least_f1"),
    [(document_quality, "quality", 0, 0.97), (document_toxicity, "toxic", 1, 0.9)],
)
def test_classifiers_meet_f1_threshold_on_held_out_documents(
    spark, samples, job, label, rare, least_f1
):
    labels_pdf = pq.read_table(samples / "sf0.1" / "labels.parquet").to_pandas()
    predictions_pdf = (
        job(spark, str(samples / "sf0.1"))
        .where("held_out")
        .toPandas()
        .merge(labels_pdf, on="doc_id")
    )
    y_pred = predictions_pdf["predicted"] == rare
    y_true = predictions_pdf[label] == rare
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1


@pytest.mark.parametrize(
    ("job", "evaluation"), [(document_quality, QUALITY), (document_toxicity, TOXICITY)]
)
def test_held_out_labels_do_not_leak_into_training(
    spark, samples, tmp_path, job, evaluation
):
    sample_dir = samples / "sf0.01"
    flipped_labels = {
        name: F.abs(evaluation.is_held_out().cast("int") - F.col(name))
        for name in ("quality", "toxic")
    }
    spark.read.parquet(str(sample_dir / "labels.parquet")).withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    rounded_score = {"score": F.round("score", 6)}
    results = [
        collect_sorted_rows(job(spark, str(data_dir)).withColumns(rounded_score))
        for data_dir in (tmp_path, sample_dir)
    ]
    assert_same_rows(*results)
