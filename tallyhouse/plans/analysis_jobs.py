"""Approximate statistics, rejection risk scores and volume forecasts over a data
folder's staged payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import models, sketches
from tallyhouse.operators.reports import current_payments
from tallyhouse.sources import tables as t

MODEL_SPLIT_DATE = dt.date(2024, 3, 10)
LAST_DAY = dt.date(2024, 3, 31)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: valid staged rows and an estimate of distinct customers."""
    return sketches.approx_distinct_customers(t.payments(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: approximate median, 90th and 99th percentile amounts."""
    return sketches.approx_amount_quantiles(t.payments(spark, root))


def approx_heavy_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants carrying at least one percent of all staged payments."""
    return sketches.heavy_merchants(t.payments(spark, root))


def rejection_risk_model(spark: SparkSession, root: str, split_date: dt.date = MODEL_SPLIT_DATE) -> DataFrame:
    """Rejection probability of each payment dated after ``split_date``."""
    return models.rejection_scores(t.payments(spark, root), split_date)


def merchant_volume_forecast(spark: SparkSession, root: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Daily payment count and amount per merchant: the fortnight after ``last_day``, and the one before as a test."""
    return models.forecast_with_holdout(current_payments(t.payments(spark, root)), last_day)
