"""Learned scores over the staged feed: payment rejection risk and merchant
volume forecasts.

Both are built from aggregates that Spark computes over the whole history. The
rejection model is a logistic regression (Spark ML, fitted in parallel) on
target-encoded merchant, method and customer rejection rates plus the amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored
from tallyhouse.operators.validation import distinct_valid_payments
from tallyhouse.schema import REJECTED

# Pseudo-count pulling a rare key's rejection rate towards the overall rate.
SMOOTHING = 20.0
ENCODED_KEYS = ("merchant_id", "payment_method", "customer_id")
FEATURES = tuple(f"{k}_rate" for k in ENCODED_KEYS) + ("log_amount",)

DESCRIPTION = ("ingestion_date", "payment_date", "payment_amount", "merchant_id", "payment_method", "customer_id")


def _encode(rows: DataFrame, history: DataFrame, prior: float) -> DataFrame:
    """Add, per encoded key, the smoothed rejection rate observed in ``history``."""
    out = rows
    for key in ENCODED_KEYS:
        stats = history.groupBy(key).agg(F.sum("label").alias("_r"), F.count(F.lit(1)).alias("_n"))
        rate = ((F.col("_r") + F.lit(SMOOTHING * prior)) / (F.col("_n") + F.lit(SMOOTHING))).alias(f"{key}_rate")
        out = out.join(stats.select(key, rate), key, "left").withColumn(
            f"{key}_rate", F.coalesce(F.col(f"{key}_rate"), F.lit(prior))
        )
    return out.withColumn("log_amount", F.log1p(F.greatest(F.col("payment_amount").cast("double"), F.lit(0.0))))


def rejection_scores(payments: DataFrame, split_date: dt.date) -> DataFrame:
    """Train on payments dated up to ``split_date``; score each later payment id once.

    Labels of later payments are never read: their features come from
    training-period rates only, and each id is scored on its current version.
    To keep training rows from seeing their own labels, a fixed half of the
    training rows supplies the rates and the other half fits the model.
    """
    # The distinct rows are read nine times below, so they are made once.
    rows = stored(distinct_valid_payments(payments), "model-rows").withColumn(
        "label", (F.col("status") == F.lit(REJECTED)).cast("double")
    )
    train = rows.where(F.col("payment_date") <= F.lit(split_date))
    prior = train.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    half = F.pmod(F.xxhash64("payment_id"), F.lit(2))
    rate_rows, fit_rows = train.where(half == 0), train.where(half == 1)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50).fit(
        assembler.transform(_encode(fit_rows, rate_rows, prior))
    )
    # The row that describes a later payment is chosen without its status.
    later = rows.where(F.col("payment_date") > F.lit(split_date)).groupBy("payment_id")
    test = later.agg(F.max(F.struct(*DESCRIPTION)).alias("row")).select("payment_id", "row.*")
    scored = model.transform(assembler.transform(_encode(test, train, prior)))
    return scored.select("payment_id", vector_to_array("probability")[1].alias("p_rejected"))


# Days after which a payment counts half as much for a merchant's expected volume.
HALF_LIFE_DAYS = 10


def volume_forecast(payments: DataFrame, last_day: dt.date, horizon: int = 14) -> DataFrame:
    """Per merchant and day of the ``horizon`` after ``last_day``: expected payment count and amount.

    ``payments`` holds each payment once. A merchant's daily count is its payments up to
    ``last_day``, each weighted by half per :data:`HALF_LIFE_DAYS` of age, over the weights of
    all days, so every payment counts and merchants that stopped paying fade. Its amount is
    that count times the merchant's mean payment. Merchants whose payments are all dated
    later are expected to pay nothing.
    """
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age = F.datediff(F.lit(last_day), "payment_date")
    daily = F.sum(F.when(age >= 0, F.pow(F.lit(decay), age)).otherwise(0.0)) * (1 - decay)
    days = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon)))
    return (
        payments.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(daily.alias("payments"), F.avg(F.col("payment_amount").cast("double")).alias("mean"))
        .select(
            "merchant_id",
            F.explode(days).alias("forecast_date"),
            "payments",
            (F.col("payments") * F.coalesce("mean", F.lit(0.0))).alias("amount"),
        )
    )


def forecast_with_holdout(payments: DataFrame, last_day: dt.date, horizon: int = 14) -> DataFrame:
    """The forecast after ``last_day``, and, marked ``held_out``, that of the last ``horizon`` days from earlier payments."""
    known_until = last_day - dt.timedelta(days=horizon)
    earlier = payments.where(F.col("payment_date") <= F.lit(known_until))
    columns = ("merchant_id", "forecast_date", "held_out", "payments", "amount")
    coming = volume_forecast(payments, last_day, horizon).withColumn("held_out", F.lit(False))
    tested = volume_forecast(earlier, known_until, horizon).withColumn("held_out", F.lit(True))
    return coming.select(*columns).union(tested.select(*columns))
