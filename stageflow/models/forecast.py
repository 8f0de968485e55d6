"""Forecast daily uploads per region for staffing."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.schemas import WORK_COMPLETED
from stageflow.sources.warehouse import read_table
from stageflow.workflow import CALENDAR_START

# Half-life of the exponential recency weights, measured back from the last day of the history.
HALF_LIFE_DAYS = 56
# Separating trend from weekly seasonality requires at least two observations of each weekday.
MIN_HISTORY_DAYS = 14


def forecast_daily_series(
    history: np.ndarray, weights: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast a daily series using a weighted linear trend with multiplicative day-of-week seasonality."""
    past_days = np.arange(len(history))
    future_days = np.arange(len(history), len(history) + horizon)
    if not history.any():
        return np.zeros(horizon)
    weekday_mean = np.bincount(past_days % 7, history * weights) / np.bincount(
        past_days % 7, weights
    )
    trend = np.polynomial.Polynomial.fit(past_days, history, 1, w=np.sqrt(weights))
    return (
        trend(future_days).clip(min=0)
        * (weekday_mean / weekday_mean.mean())[future_days % 7]
    )


def forecast_daily_uploads(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = CALENDAR_START,
    learn_through: date = date(2025, 4, 30),
    horizon: int = 28,
) -> DataFrame:
    """Return forecast and actual uploads per region for the ``horizon`` days after ``learn_through``.

    Regional daily counts are too sparse to estimate trend and weekly seasonality, so both are fitted to the overall
    series, which has one value per day. The forecast is then allocated by each region's recency-weighted share.
    """
    days_of_history = (learn_through - learn_from).days + 1
    if days_of_history < MIN_HISTORY_DAYS:
        raise ValueError(
            f"a forecast needs a learning period of at least {MIN_HISTORY_DAYS} days"
        )
    day, uploads = F.col("day"), F.col("count")
    daily_df = (
        read_table(spark, data_dir, WORK_COMPLETED)
        .groupBy(
            "region", F.datediff("uploaded_date_u", F.lit(learn_through)).alias("day")
        )
        .count()
        .filter(day.between(1 - days_of_history, horizon))
    )
    daily_totals = dict(
        daily_df.filter(day <= 0).groupBy(day).agg(F.sum(uploads)).collect()
    )
    past_days = np.arange(1 - days_of_history, 1)
    history = np.array([daily_totals.get(offset, 0) for offset in past_days])
    weights = 2.0 ** (past_days / HALF_LIFE_DAYS)
    forecast_factors = forecast_daily_series(history, weights, horizon) / (
        history @ weights or 1
    )

    regions_df = daily_df.groupBy("region").agg(
        F.sum(F.when(day <= 0, uploads * F.pow(2.0, day / HALF_LIFE_DAYS))).alias(
            "recent_uploads"
        ),
        F.map_from_entries(
            F.collect_list(F.when(day > 0, F.struct(day, uploads)))
        ).alias("actuals"),
    )
    return (
        regions_df.filter(F.col("recent_uploads").isNotNull())
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "region",
            F.date_add(F.lit(learn_through), day).alias("forecast_date"),
            F.zeroifnull(F.try_element_at("actuals", day)).alias("actual_uploads"),
            (
                F.col("recent_uploads")
                * F.element_at(F.lit(forecast_factors.tolist()), day)
            ).alias("forecast_uploads"),
        )
    )
