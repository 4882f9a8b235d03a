"""Declared column rules of the staged feeds: quarantine, valid rows, batch check.

The storage does not enforce NOT NULL or column lengths, so the loader checks
every staged row itself. Rows that break a rule are set aside with the names of
the rules they break (``column_not_null``, ``column_max_length``); the rest load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import reasons_array, rule_violations
from tallyhouse.schema import (
    MERCHANT_COLUMNS,
    MERCHANT_MAX_LENGTH,
    MERCHANT_REQUIRED,
    PAYMENT_COLUMNS,
    PAYMENT_MAX_LENGTH,
    PAYMENT_REQUIRED,
)


def payment_rules():
    return rule_violations(PAYMENT_REQUIRED, PAYMENT_MAX_LENGTH)


def merchant_rules():
    return rule_violations(MERCHANT_REQUIRED, MERCHANT_MAX_LENGTH)


def _passes(rules) -> F.Column:
    return ~reduce(lambda a, b: a | b, [cond for _, cond in rules])


def valid_payments(payments: DataFrame) -> DataFrame:
    """Staged payment rows that break no not-null or length rule (repeats kept)."""
    return payments.where(_passes(payment_rules()))


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Staged merchant snapshots that break no not-null or length rule."""
    return snapshots.where(_passes(merchant_rules()))


def distinct_valid_payments(payments: DataFrame) -> DataFrame:
    """Valid staged payments, one per distinct row (all eight columns, nulls equal)."""
    return valid_payments(payments).select(*PAYMENT_COLUMNS).distinct()


def quarantine_payments(payments: DataFrame) -> DataFrame:
    """Payment rows breaking at least one rule, unchanged, plus the sorted ``reasons``."""
    return (
        payments.select(*PAYMENT_COLUMNS)
        .where(~_passes(payment_rules()))
        .withColumn("reasons", reasons_array(payment_rules()))
    )


def quarantine_snapshots(snapshots: DataFrame) -> DataFrame:
    """Merchant snapshots breaking at least one rule, unchanged, plus ``reasons``."""
    return (
        snapshots.select(*MERCHANT_COLUMNS)
        .where(~_passes(merchant_rules()))
        .withColumn("reasons", reasons_array(merchant_rules()))
    )


def _rule_counts(df: DataFrame, table_name: str, rules) -> DataFrame:
    """One (table_name, rule, violations) row per rule, from a single scan."""
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) as (rule, violations)"),
    )


def batch_rule_report(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Violation counts of every declared rule over a staged batch, zero included.

    ``batch_ok`` is true when no not-null or length rule is broken anywhere;
    repeated payment ids (``unique_payment_id``) are reported but do not fail it.
    """
    per_id = payments.where(F.col("payment_id").isNotNull()).groupBy("payment_id").count()
    duplicates = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit("payment_records").alias("table_name"), F.lit("unique_payment_id").alias("rule"), "violations")
    report = (
        _rule_counts(payments, "payment_records", payment_rules())
        .unionByName(duplicates)
        .unionByName(_rule_counts(snapshots, "merchant_snapshots", merchant_rules()))
        .withColumn("violations", F.col("violations").cast("bigint"))
    )
    failing = F.sum(F.when(F.col("rule") != "unique_payment_id", F.col("violations")).otherwise(0))
    return report.withColumn("batch_ok", failing.over(Window.partitionBy()) == 0)


class BatchRejected(RuntimeError):
    """Raised when a staged batch breaks a declared rule and the run must not write."""


def assert_batch_ok(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rule report, or raise :class:`BatchRejected` before any write."""
    report = batch_rule_report(payments, snapshots).cache()
    bad = report.where(~F.col("batch_ok") & (F.col("violations") > 0) & (F.col("rule") != "unique_payment_id"))
    broken = [(r["table_name"], r["rule"], r["violations"]) for r in bad.collect()]
    report.unpersist()
    if broken:
        raise BatchRejected(f"staged batch breaks declared rules: {broken}")
    return report
