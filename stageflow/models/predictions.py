"""Regression models for task duration and ticket outcome.

Categorical features are encoded with feature hashing, so no vocabulary is needed and unseen values have no
effect. Identical training rows are aggregated into one weighted row before fitting.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.measures import sum_or_zero
from stageflow.functions.statuses import is_completed, is_lost
from stageflow.functions.text import normalize_text
from stageflow.operators.tickets import get_current_tickets
from stageflow.schemas import FACTS, TICKET_TABLES
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import read_table, read_tables

TRAINING_CUTOFF_DATE = date(2025, 1, 1)

NUM_HASH_FEATURES = 2**15
# L2 regularization shrinks each coefficient toward zero with roughly the weight of this many average rows.
PRIOR_ROWS = 10
SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 50,
    "tol": 1e-4,
}

# Durations above 90 days are treated as data entry errors.
MAX_PLAUSIBLE_HRS = 2_160
# Effects on duration are multiplicative, so the target is log-scaled. The shift keeps same-day tasks from dominating.
LOG_SHIFT_HRS = 48

INTAKE_COLUMNS = (
    "source",
    "client",
    "vendor_type",
    "category",
    "nature_of_business",
    "region",
    "documents",
    "raw_qc_status",
)


def _with_features(df: DataFrame, feature_cols: Mapping[str, Column]) -> DataFrame:
    """Hash the categorical columns into a ``features`` vector. Null is treated as its own category."""
    terms = F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in feature_cols.items()
        ]
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hashing_tf.transform(df.withColumn("terms", terms))


def _build_training_set(
    df: DataFrame, feature_cols: Mapping[str, Column], label: Column
) -> DataFrame:
    """Return one row per distinct combination of features and ``label``, with its row count as ``weight``."""
    grouped = df.groupBy(
        *[value.alias(name) for name, value in feature_cols.items()],
        label.alias("label"),
    )
    weighted_df = materialize(grouped.agg(F.count("*").alias("weight")))
    return _with_features(weighted_df, {name: F.col(name) for name in feature_cols})


def _log_size_bucket(count_col: str, per_doubling: int) -> Column:
    return F.when(F.col(count_col) > 0, F.floor(F.log2(count_col) * per_doubling))


def predict_stage_duration(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train on tasks started before ``learn_before`` and predict durations for tasks started on or after it.

    Predictions are typical durations in hours, rounded to whole days to match the source data. The features are
    stage, client, associate, catalogue size and start weekday (because work pauses at weekends).
    """
    facts_df = read_table(spark, data_dir, FACTS)
    start_date = F.col("start_date")
    duration_hrs = F.col("duration_hrs")
    feature_cols = {
        "stage": F.col("stage_order"),
        "client": F.col("client_id"),
        "associate": F.col("associate_id"),
        "products": _log_size_bucket("no_of_products", per_doubling=2),
        "categories": _log_size_bucket("no_of_categories", per_doubling=1),
        "stage_weekday": F.concat_ws("/", "stage_order", F.weekday(start_date)),
    }
    history_df = facts_df.filter(
        (start_date < learn_before) & duration_hrs.between(0, MAX_PLAUSIBLE_HRS)
    )
    training_df = _build_training_set(
        history_df, feature_cols, F.log(duration_hrs + LOG_SHIFT_HRS)
    )
    scoring_df = facts_df.filter(start_date >= learn_before)
    (row_count,) = training_df.agg(F.sum("weight")).first()
    predicted_hrs = F.lit(0.0)
    if row_count:
        model = LinearRegression(regParam=PRIOR_ROWS / row_count, **SOLVER_PARAMS).fit(
            training_df
        )
        scoring_df = model.transform(_with_features(scoring_df, feature_cols))
        predicted_days = F.rint((F.exp("prediction") - LOG_SHIFT_HRS) / 24)
        predicted_hrs = F.when(predicted_days > 0, predicted_days * 24).otherwise(0.0)
    return scoring_df.select(
        "fact_id",
        "stage_order",
        duration_hrs.alias("actual_hrs"),
        predicted_hrs.alias("predicted_hrs"),
    )


def predict_ticket_outcome(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train on completed or lost tickets with a lead date before ``learn_before``, and score all other tickets.

    The score is the probability of completion, using only features known at intake. If the training data lacks
    either outcome, it falls back to the smoothed base rate.
    """
    status = F.col("ticket_status")
    label = F.col("label")
    outcome = F.when(is_completed(status), 1).when(is_lost(status), 0)
    tickets_df = get_current_tickets(
        *read_tables(spark, data_dir, *TICKET_TABLES)
    ).withColumn("label", outcome)
    feature_cols = {name: normalize_text(F.col(name)) for name in INTAKE_COLUMNS}
    feature_cols["has_site"] = F.col("website").contains(".")
    is_training_row = (
        label.isNotNull() & (F.col("lead_generation_dt") < learn_before)
    ).eqNullSafe(True)
    training_df = _build_training_set(
        tickets_df.filter(is_training_row), feature_cols, label
    )
    scoring_df = tickets_df.filter(~is_training_row)
    lost_count, completed_count = training_df.agg(
        sum_or_zero("weight", where=label == 0), sum_or_zero("weight", where=label == 1)
    ).first()
    score = F.lit((completed_count + 1) / (completed_count + lost_count + 2))
    if lost_count and completed_count:
        model = LogisticRegression(
            regParam=PRIOR_ROWS / (completed_count + lost_count), **SOLVER_PARAMS
        ).fit(training_df)
        scoring_df = model.transform(_with_features(scoring_df, feature_cols))
        score = vector_to_array("probability")[1]
    return scoring_df.select("ticket_id", "label", score.alias("p_completed"))
