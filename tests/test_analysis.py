"""Approximate statistics within their stated error, the rejection model's
hold-out AUC, and the volume forecast's hold-out accuracy."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import data_root
from tallyhouse.operators import models, sketches
from tallyhouse.operators.reports import current_payments
from tallyhouse.operators.validation import distinct_valid_payments, valid_payments
from tallyhouse.sources import tables as t


def _payments(spark):
    return t.payments(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_customers_within_error(spark):
    payments = _payments(spark)
    est = sketches.approx_distinct_customers(payments).toPandas().set_index("merchant_id")
    exact = valid_payments(payments).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("customer_id").alias("customers")
    ).toPandas().set_index("merchant_id")
    joined = est.join(exact, rsuffix="_exact")
    assert len(joined) == len(exact) == len(est)
    assert (joined["payments"] == joined["payments_exact"]).all()
    err = (joined["customers"] - joined["customers_exact"]).abs()
    allowed = np.where(joined["customers_exact"] < 40, 2, 0.05 * joined["customers_exact"])
    assert (err <= allowed).all()


def test_amount_quantiles_within_rank_error(spark):
    payments = _payments(spark)
    est = sketches.approx_amount_quantiles(payments).toPandas().set_index("merchant_id")
    rows = distinct_valid_payments(payments).select("merchant_id", F.col("payment_amount").cast("double").alias("a")).toPandas()
    for merchant, grp in rows.groupby("merchant_id"):
        a = np.sort(grp["a"].to_numpy())
        n = len(a)
        assert est.loc[merchant, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est.loc[merchant, col]
            below = np.searchsorted(a, v, side="left")
            at_or_below = np.searchsorted(a, v, side="right")
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (merchant, q)


def test_heavy_merchants_bounds(spark):
    payments = _payments(spark)
    n = payments.count()
    exact = payments.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").count().toPandas().set_index("merchant_id")["count"]
    est = sketches.heavy_merchants(payments).toPandas().set_index("merchant_id")
    assert set(exact[exact >= 0.01 * n].index) <= set(est.index)
    assert not set(exact[exact < 0.005 * n].index) & set(est.index)
    assert ((est["est_count"] - exact.loc[est.index]).abs() <= 0.001 * n).all()


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_rejection_model_holdout_auc(spark):
    payments = _payments(spark)
    split = dt.date(2024, 3, 10)
    scores = models.rejection_scores(payments, split)
    assert scores.count() == scores.select("payment_id").distinct().count()
    test_rows = distinct_valid_payments(payments).where(F.col("payment_date") > F.lit(split)).select(
        "payment_id", (F.col("status") == "Rejected").cast("int").alias("label")
    )
    joined = test_rows.join(scores, "payment_id").toPandas()
    assert len(joined) == test_rows.count()
    assert joined["p_rejected"].between(0, 1).all()
    assert _auc(joined["p_rejected"].to_numpy(), joined["label"].to_numpy()) >= 0.6


def test_forecast_covers_every_merchant_and_beats_the_plain_mean(spark):
    payments = current_payments(_payments(spark))
    last, first = dt.date(2024, 3, 31), dt.date(2024, 1, 1)
    cut = last - dt.timedelta(days=14)
    got = models.forecast_with_holdout(payments, last).toPandas()
    assert got[["payments", "amount"]].min().min() >= 0 and not got.isna().any().any()
    for held_out, since in ((False, None), (True, cut)):
        rows = payments if since is None else payments.where(F.col("payment_date") <= F.lit(since))
        merchants = {r["merchant_id"] for r in rows.select("merchant_id").distinct().collect()}
        sizes = got[got.held_out == held_out].groupby("merchant_id").size()
        assert set(sizes.index) == merchants and set(sizes) == {14}
    day, one = F.col("payment_date"), F.lit(1)
    known, actual = (day >= F.lit(first)) & (day <= F.lit(cut)), (day > F.lit(cut)) & (day <= F.lit(last))
    sums = payments.groupBy("merchant_id").agg(
        (F.sum(F.when(known, one).otherwise(0)) * 14 / ((cut - first).days + 1)).alias("plain"),
        F.sum(F.when(actual, one).otherwise(0)).alias("actual"),
    )
    table = sums.toPandas().set_index("merchant_id").astype(float)
    table = table.join(got[got.held_out].groupby("merchant_id")["payments"].sum(), how="inner")
    assert (table.payments - table.actual).abs().sum() <= 0.85 * (table.plain - table.actual).abs().sum()
