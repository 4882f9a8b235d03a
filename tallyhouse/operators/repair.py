"""Repairs of stored facts and merchant versions that earlier loads left inconsistent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators import facts as fx
from tallyhouse.operators.joins import hot_keys, lookup_join
from tallyhouse.schema import FACT_COLUMNS, MERCHANT_DIM_COLUMNS

# Which of several facts of one payment stays: the largest in this order.
NEWEST_FACT = (
    "ingestion_date",
    "payment_date",
    "sys_loading_date",
    "payment_amount",
    "merchant_fk",
    "payment_method_fk",
    "payment_status_fk",
)


def with_merchant_id(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """``facts`` with the ``merchant_id`` of the version that each names, null where there is none."""
    names = dim.select(F.col("merchant_pk").alias("merchant_fk"), "merchant_id")
    return lookup_join(facts, names, ["merchant_fk"], "left", hot=hot_keys(facts, ["merchant_fk"]))


def split_broken(facts: DataFrame, dim: DataFrame, methods: DataFrame, statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts whose three keys have a dimension row, with ``merchant_id``, and the other facts."""
    has_method = methods.select(F.col("payment_method_pk").alias("payment_method_fk"), F.lit(True).alias("has_method"))
    has_status = statuses.select(F.col("payment_status_pk").alias("payment_status_fk"), F.lit(True).alias("has_status"))
    joined = with_merchant_id(facts, dim).join(has_method, "payment_method_fk", "left").join(has_status, "payment_status_fk", "left")
    sound = F.col("merchant_id").isNotNull() & F.col("has_method").isNotNull() & F.col("has_status").isNotNull()
    return joined.where(sound).select(*FACT_COLUMNS, "merchant_id"), joined.where(~sound).select(*FACT_COLUMNS)


def one_fact_per_payment(facts: DataFrame) -> DataFrame:
    """The newest fact of each payment, with its ``merchant_id``."""
    newest = facts.groupBy("payment_id").agg(F.max(F.struct(*NEWEST_FACT, "merchant_id")).alias("f"))
    return newest.select("payment_id", "f.*")


def on_valid_version(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """``facts``, which carry ``merchant_id``, on the version valid on their payment date; without one they stay."""
    pairs = fx.date_pairs(facts.where(F.col("merchant_id").isNotNull()))
    resolved = fx.resolve_pairs(pairs, dim).where(F.col("merchant_fk") != fx.NO_MERCHANT)
    valid = resolved.select("merchant_id", "payment_date", F.col("merchant_fk").alias("valid_fk"))
    moved = facts.join(valid, ["merchant_id", "payment_date"], "left")
    return moved.withColumn("merchant_fk", F.coalesce("valid_fk", "merchant_fk")).select(*FACT_COLUMNS)


def repaired_facts(sound: DataFrame, dim: DataFrame) -> DataFrame:
    """One fact per payment, on the merchant version valid on its date; ``sound`` comes from :func:`split_broken`."""
    return on_valid_version(one_fact_per_payment(sound), dim)


def one_version_per_day(dim: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The dimension with no day covered by two versions of a merchant: the one that started last has it.

    The days that a merchant's versions cover together stay the same. ``data_modified`` becomes the run time
    on changed rows only; versions valid on no day stay as they are.
    """
    valid = F.col("from_date") <= F.col("to_date")
    ordered = Window.partitionBy("merchant_id", "valid").orderBy("from_date", "merchant_pk")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = F.least(F.date_sub(F.lead("from_date").over(ordered), 1), F.max("to_date").over(so_far))
    new = dim.withColumn("valid", valid).withColumn("ends", F.when(F.col("valid"), ends).otherwise(F.col("to_date")))
    changed = F.col("ends") != F.col("to_date")
    return new.withColumns(
        {
            "data_modified": F.when(changed, F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col("data_modified")),
            "to_date": F.col("ends"),
        }
    ).select(*MERCHANT_DIM_COLUMNS)
