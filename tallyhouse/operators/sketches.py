"""Approximate per-merchant statistics over the staged feed, with stated error.

Distinct customers use HyperLogLog++ (``approx_count_distinct``) and amount
quantiles the Greenwald-Khanna summary (``percentile_approx``); both merge
partial sketches from every partition, so a hot merchant costs one sketch per
task, not a shuffle of its rows. Heavy merchants are counted exactly: a partial
aggregate per merchant is as cheap as a sketch and its output is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.validation import distinct_valid_payments, valid_payments

# Relative standard deviation of the distinct-count sketch: well inside a 5% bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error about n / 10000, inside 1% of n.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers(payments: DataFrame) -> DataFrame:
    """Per merchant: valid rows and an estimate of its distinct customers."""
    return valid_payments(payments).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"),
    )


def approx_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Per merchant: distinct valid rows and approximate amount quantiles."""
    q = F.percentile_approx(F.col("payment_amount").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return (
        distinct_valid_payments(payments)
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("merchant_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_merchants(payments: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants carrying at least ``share`` of all staged rows (repeats and null
    merchants count in the total), with their counts and shares."""
    per_merchant = payments.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("c"))
    total = per_merchant.agg(F.sum("c").alias("n")).first()["n"] or 0
    return per_merchant.where(F.col("merchant_id").isNotNull() & (F.col("c") >= F.lit(share * total))).select(
        "merchant_id", F.col("c").alias("est_count"), (F.col("c") / F.lit(float(total) if total else 1.0)).alias("est_share")
    )
