"""Members that differ only in case or outer blanks: which spelling stays, and which keys move to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import is_placeholder
from tallyhouse.schema import REJECTED


def alike(name: str) -> Column:
    """What alike spellings have in common."""
    return F.lower(F.trim(name))


def moved_keys(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, kept_key)`` of the lookup rows whose name gives way to an alike one.

    The name with the smallest key stays, but the rejected status, which the KPIs look for by its exact name,
    always does. A null name is like no other.
    """
    order = F.struct(F.col(name) != REJECTED, F.col(key))
    kept = lookup.where(F.col(name).isNotNull()).groupBy(alike(name).alias("alike")).agg(
        F.min_by(F.struct(F.col(key).alias("kept_key"), F.col(name).alias("kept_name")), order).alias("kept")
    )
    both = lookup.withColumn("alike", alike(name)).join(kept, "alike").where(F.col(name) != F.col("kept.kept_name"))
    return both.groupBy(key).agg(F.min("kept.kept_key").alias("kept_key"))


def moved_merchants(dim: DataFrame) -> DataFrame:
    """``(merchant_id, kept_id)`` of the merchants whose id gives way to an alike one.

    The id of the version with the smallest key stays; placeholders count only where all alike versions are some.
    """
    group = Window.partitionBy("alike")
    ids = dim.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.min(F.struct(is_placeholder().alias("unknown"), "merchant_pk")).alias("first")
    )
    kept = ids.withColumn("alike", alike("merchant_id")).withColumn("kept_id", F.min_by("merchant_id", "first").over(group))
    return kept.where("merchant_id != kept_id").select("merchant_id", "kept_id")


def on_kept_key(facts: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """``facts`` with the keys in ``column`` replaced as ``moved``, from :func:`moved_keys`, says."""
    renamed = moved.toDF(column, "kept_key")
    joined = facts.join(renamed, column, "left")
    return joined.withColumn(column, F.coalesce("kept_key", column)).select(*facts.columns)
