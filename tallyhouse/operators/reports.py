"""Reports over the staged feeds and the warehouse: arrival lags, resent payments,
label spellings, late merchants, load history, reconciliation and request volume.

Each is a single aggregation, or a few joined ones, with the large input reduced
by a partial aggregate before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import days_between, money_sum, zero_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.kpi import window_start
from tallyhouse.operators.validation import distinct_valid_payments, valid_payments
from tallyhouse.schema import MONEY_SUM, PAYMENT_COLUMNS, REJECTED


def ingestion_lag_profile(payments: DataFrame) -> DataFrame:
    """Per payment date, rows by days between payment and arrival."""
    lag = days_between("ingestion_date", "payment_date")
    return (
        payments.where(F.col("payment_date").isNotNull())
        .groupBy("payment_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(lag == 0).alias("lag_0"),
            F.count_if(lag == 1).alias("lag_1"),
            F.count_if(lag == 2).alias("lag_2"),
            F.count_if(lag.between(3, 7)).alias("lag_3_to_7"),
            F.count_if(lag > 7).alias("lag_over_7"),
            F.count_if(lag < 0).alias("negative_lag"),
            F.count_if(F.col("ingestion_date").isNull()).alias("no_ingestion"),
        )
    )


def resent_payments(payments: DataFrame) -> DataFrame:
    """Payment ids that occur in two or more different rows (re-sent payments)."""
    rows = payments.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        rows.groupBy("payment_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("n").cast("bigint").alias("total_rows"),
            F.count_distinct("payment_date").alias("date_count"),
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
            (F.count_distinct("payment_amount") > 1).alias("amount_changed"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def label_variants(payments: DataFrame) -> DataFrame:
    """How raw status and method spellings group when case and outer blanks are ignored."""
    raw = payments.select(
        F.explode(
            F.array(
                F.struct(F.lit("status").alias("field"), F.col("status").alias("raw_value")),
                F.struct(F.lit("payment_method").alias("field"), F.col("payment_method").alias("raw_value")),
            )
        ).alias("v")
    ).select("v.field", "v.raw_value")
    counted = raw.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    normalized = F.lower(F.trim(F.col("raw_value")))
    w = Window.partitionBy("field", "normalized")
    return counted.withColumn("normalized", normalized).withColumn(
        "variants",
        F.when(F.col("raw_value").isNull(), F.lit(0)).otherwise(F.count("raw_value").over(w)).cast("bigint"),
    ).select("field", "raw_value", "normalized", "row_count", "variants")


def late_arriving_merchants(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merchants paying before their first snapshot, or never sending one."""
    per_day = (
        distinct_valid_payments(payments)
        .groupBy("merchant_id", "payment_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first_snap = (
        snapshots.where(F.col("merchant_id").isNotNull() & F.col("ingestion_date").isNotNull())
        .groupBy("merchant_id")
        .agg(F.min("ingestion_date").alias("first_snapshot_date"))
    )
    joined = per_day.join(first_snap, "merchant_id", "left")
    early = F.col("first_snapshot_date").isNull() | (F.col("payment_date") < F.col("first_snapshot_date"))
    return (
        joined.groupBy("merchant_id", "first_snapshot_date")
        .agg(
            F.min("payment_date").alias("first_payment_date"),
            F.coalesce(F.sum(F.when(early, F.col("n"))), F.lit(0)).cast("bigint").alias("early_payments"),
        )
        .where(F.col("early_payments") > 0)
        .select("merchant_id", "first_payment_date", "first_snapshot_date", "early_payments")
    )


def distinct_customers(payments: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Exact distinct rows and customers per merchant in the trailing window."""
    rows = distinct_valid_payments(payments).where(F.col("payment_date") >= window_start(as_of, days))
    return rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("customer_id").alias("customers")
    )


def load_history(facts: DataFrame) -> DataFrame:
    """What each load day wrote, from the facts' load dates."""
    return facts.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("payment_date").alias("payment_dates"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
        money_sum("payment_amount").alias("amount"),
        F.min("sys_loading_date").alias("first_loaded"),
        F.max("sys_loading_date").alias("last_loaded"),
    )


def reconciliation(payments: DataFrame, facts: DataFrame, watermark: dt.date) -> DataFrame:
    """Per payment date, staged rows loaded so far against facts, with the row gap."""
    staged = (
        distinct_valid_payments(payments)
        .where(F.col("ingestion_date").isNotNull() & (F.col("ingestion_date") <= F.lit(watermark)))
        .groupBy("payment_date")
        .agg(F.count(F.lit(1)).alias("staged_rows"), F.sum("payment_amount").cast(MONEY_SUM).alias("staged_amount"))
    )
    posted = facts.groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("payment_amount").cast(MONEY_SUM).alias("fact_amount")
    )
    zero = F.lit(0).cast("bigint")
    return staged.join(posted, "payment_date", "full").select(
        "payment_date",
        F.coalesce("staged_rows", zero).alias("staged_rows"),
        F.coalesce("staged_amount", zero_money()).alias("staged_amount"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        F.coalesce("fact_amount", zero_money()).alias("fact_amount"),
        (F.coalesce("fact_rows", zero) - F.coalesce("staged_rows", zero)).alias("row_diff"),
    )


def daily_status_totals(facts: DataFrame, dim: DataFrame, statuses: DataFrame) -> DataFrame:
    """Daily counts and amounts per merchant and status name."""
    partial = facts.groupBy("merchant_fk", "payment_date", "payment_status_fk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_amount").cast(MONEY_SUM).alias("amt")
    )
    versions = dim.select("merchant_id", F.col("merchant_pk").alias("merchant_fk"))
    names = statuses.select(F.col("payment_status_pk").alias("payment_status_fk"), F.col("payment_status_name").alias("status_name"))
    return (
        partial.join(versions, "merchant_fk")
        .join(names, "payment_status_fk")
        .groupBy("merchant_id", "payment_date", "status_name")
        .agg(F.sum("n").cast("bigint").alias("payments"), money_sum("amt").alias("amount"))
    )


def rejection_rate_by_method(facts: DataFrame, methods: DataFrame, statuses: DataFrame) -> DataFrame:
    """Daily rejection share per payment method name."""
    partial = facts.groupBy("payment_date", "payment_method_fk", "payment_status_fk").agg(F.count(F.lit(1)).alias("n"))
    m = methods.select(F.col("payment_method_pk").alias("payment_method_fk"), F.col("payment_method_name").alias("method_name"))
    s = statuses.select(
        F.col("payment_status_pk").alias("payment_status_fk"),
        (F.col("payment_status_name") == F.lit(REJECTED)).alias("is_rejected"),
    )
    return (
        partial.join(m, "payment_method_fk")
        .join(s, "payment_status_fk")
        .groupBy("payment_date", "method_name")
        .agg(
            F.sum("n").cast("bigint").alias("payments"),
            F.coalesce(F.sum(F.when(F.col("is_rejected"), F.col("n"))), F.lit(0)).cast("bigint").alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("payments"))
    )


def request_volume(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily requests per route, how many ask for unknown merchants, distinct merchants."""
    per_merchant = requests.groupBy(F.to_date("requested_at").alias("request_date"), "route", "merchant_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = dim.select("merchant_id").distinct().withColumn("found", F.lit(True))
    return (
        lookup_join(per_merchant, known, ["merchant_id"], "left")
        .groupBy("request_date", "route")
        .agg(
            F.sum("n").cast("bigint").alias("requests"),
            F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("not_found"),
            F.count(F.lit(1)).alias("distinct_merchants"),
        )
    )


def merchant_exists(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Per requested merchant id: known to the dimension or not, and how often asked."""
    asked = requests.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("requests"))
    known = dim.select("merchant_id").distinct().withColumn("found", F.lit(True))
    return asked.join(known, "merchant_id", "left").select(
        "merchant_id", F.coalesce("found", F.lit(False)).alias("found"), "requests"
    )


def staged_scorecard(current: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """The four window KPIs per merchant straight from current staged payments."""
    rejected = F.col("status") == F.lit(REJECTED)
    return (
        current.where(F.col("payment_date") >= window_start(as_of, days))
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("payments_count"),
            F.count_if(rejected).alias("rejected_payments_count"),
            money_sum("payment_amount").alias("payments_amount"),
            money_sum(F.when(rejected, F.col("payment_amount"))).alias("rejected_payments_amount"),
        )
    )


# What decides which row of a payment is its latest: the largest in this order, nulls lowest.
LATEST = ("ingestion_date", "payment_date", "payment_amount", "merchant_id", "payment_method", "status", "customer_id")


def current_payments(payments: DataFrame) -> DataFrame:
    """Latest version of each payment id among valid rows, with its distinct-row count.

    Order: largest ingestion_date (null oldest), then payment_date, amount, and
    merchant_id, method, status, customer_id in binary order, nulls lowest. A
    struct maximum implements exactly that order. Rows are dealt by payment id first,
    so that one shuffle serves both the distinct rows and the maximum.
    """
    rows = valid_payments(payments).select(*PAYMENT_COLUMNS).repartition("payment_id").distinct()
    best = rows.groupBy("payment_id").agg(F.max(F.struct(*LATEST)).alias("b"), F.count(F.lit(1)).alias("versions"))
    return best.select(*[_latest(c) for c in PAYMENT_COLUMNS], "versions")


def latest_payments(payments: DataFrame) -> DataFrame:
    """The rows of :func:`current_payments` without their count, for which equal rows need not be told apart."""
    rows = valid_payments(payments).select(*PAYMENT_COLUMNS).repartition("payment_id")
    return rows.groupBy("payment_id").agg(F.max(F.struct(*LATEST)).alias("b")).select(*[_latest(c) for c in PAYMENT_COLUMNS])


def _latest(name: str) -> F.Column:
    return F.col(name) if name == "payment_id" else F.col(f"b.{name}").alias(name)


def stale_facts(facts: DataFrame, current: DataFrame) -> DataFrame:
    """Facts left on an old date after their payment was re-sent under another date."""
    cur = current.select("payment_id", F.col("payment_date").alias("current_payment_date"))
    return facts.join(cur, "payment_id").where(F.col("payment_date") != F.col("current_payment_date")).select(
        "payment_id", "payment_date", "merchant_fk", "current_payment_date"
    )
