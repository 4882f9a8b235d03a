"""Integrity checks the storage does not enforce: keys, references, version rules.

References are checked on the distinct foreign keys first (a partial aggregate),
so only the few missing keys are joined back to the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import open_end
from tallyhouse.operators.joins import lookup_join

# (fact key, dimension, dimension key)
FACT_REFERENCES = (
    ("merchant_fk", "merchant", "merchant_pk"),
    ("payment_method_fk", "method", "payment_method_pk"),
    ("payment_status_fk", "status", "payment_status_pk"),
)


def _missing_keys(facts: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    used = facts.select(fk).distinct()
    return used.join(dim.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti").withColumn(f"_miss_{fk}", F.lit(True))


def flag_orphans(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with a ``missing`` array naming the keys that point to no dimension row."""
    flagged = facts
    for fk, dim_name, pk in FACT_REFERENCES:
        missing = _missing_keys(facts, fk, dims[dim_name], pk)
        flagged = lookup_join(flagged, missing, [fk], "left")
    names = F.array_compact(
        F.array(*[F.when(F.col(f"_miss_{fk}"), F.lit(fk)) for fk, _, _ in FACT_REFERENCES])
    )
    return flagged.withColumn("missing", names).drop(*[f"_miss_{fk}" for fk, _, _ in FACT_REFERENCES])


def orphan_facts(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with at least one dangling key."""
    return (
        flag_orphans(facts, dims)
        .where(F.size("missing") > 0)
        .select("payment_id", "payment_date", "merchant_fk", "missing")
    )


def overlap_pairs(dim: DataFrame) -> DataFrame:
    """Pairs of versions of one merchant whose closed intervals share a day.

    Versions are ordered by (from_date, key) per merchant. A later version
    intersects an earlier one exactly when it starts on or before the earlier one's
    end, so the partners of row i are the rows i+1 .. reach(i), where reach(i)
    counts the versions starting on or before i's end. The pairs are generated from
    that index range and joined back on (merchant_id, index): the work is the
    number of overlapping pairs, never all pairs of a merchant.
    """
    v = dim.where(F.col("from_date") <= F.col("to_date")).select("merchant_id", "merchant_pk", "from_date", "to_date")
    w = Window.partitionBy("merchant_id").orderBy("from_date", "merchant_pk")
    indexed = v.withColumn("idx", F.row_number().over(w))
    events = indexed.select("merchant_id", "merchant_pk", F.col("from_date").alias("k"), F.lit(0).alias("kind")).unionByName(
        indexed.select("merchant_id", "merchant_pk", F.col("to_date").alias("k"), F.lit(1).alias("kind"))
    )
    w_run = Window.partitionBy("merchant_id").orderBy("k", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = (
        events.withColumn("starts", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w_run))
        .where(F.col("kind") == 1)
        .select("merchant_id", "merchant_pk", F.col("starts").alias("reach"))
    )
    a = indexed.join(reach, ["merchant_id", "merchant_pk"]).where(F.col("reach") > F.col("idx"))
    partners = a.select(
        "merchant_id",
        F.col("merchant_pk").alias("pk_i"),
        F.col("to_date").alias("to_i"),
        F.explode(F.sequence(F.col("idx") + 1, F.col("reach"))).alias("idx"),
    )
    b = indexed.select("merchant_id", "idx", F.col("merchant_pk").alias("pk_j"), F.col("from_date").alias("from_j"), F.col("to_date").alias("to_j"))
    pairs = partners.join(b, ["merchant_id", "idx"])
    return pairs.select(
        "merchant_id",
        F.least("pk_i", "pk_j").alias("pk_a"),
        F.greatest("pk_i", "pk_j").alias("pk_b"),
        F.col("from_j").alias("overlap_from"),
        F.least("to_i", "to_j").alias("overlap_to"),
    )


def _count_repeated(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value of ``col`` occurs on more than one row."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("violations"))
    )


def _count_overlapping(dim: DataFrame) -> DataFrame:
    """Versions that share a day with another one of their merchant.

    In order of their start, a version does so when an earlier one ends on or after its start, or the next one
    starts by its end. No pairs are formed.
    """
    order = Window.partitionBy("merchant_id").orderBy("from_date", "merchant_pk")
    reached = F.max("to_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    shares = (reached >= F.col("from_date")) | (F.lead("from_date").over(order) <= F.col("to_date"))
    valid = dim.where(F.col("merchant_id").isNotNull() & (F.col("from_date") <= F.col("to_date")))
    return valid.select(shares.alias("shares")).agg(F.count_if("shares").alias("violations"))


def _rule(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))


def constraint_report(facts: DataFrame, dim: DataFrame, methods: DataFrame, statuses: DataFrame) -> DataFrame:
    """Violations of the declared keys, references and merchant version rules."""
    dims = {"merchant": dim, "method": methods, "status": statuses}
    parts = [_rule(_count_repeated(facts, "payment_id"), "posted_payments", "payment_id_unique")]
    for fk, dim_name, pk in FACT_REFERENCES:
        missing = _missing_keys(facts, fk, dims[dim_name], pk)
        counted = facts.select(fk).join(missing, fk).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(_rule(counted, "posted_payments", f"{fk}_exists"))
    parts.append(_rule(_count_repeated(dim, "merchant_pk"), "merchant_versions", "merchant_pk_unique"))
    parts.append(
        _rule(
            dim.agg(F.count_if(F.col("from_date") > F.date_add("to_date", 1)).alias("violations")),
            "merchant_versions",
            "from_after_to",
        )
    )
    parts.append(_rule(_count_overlapping(dim), "merchant_versions", "overlapping_versions"))
    opens = (
        dim.where(F.col("to_date") == open_end())
        .groupBy("merchant_id")
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("violations"))
    )
    parts.append(_rule(opens, "merchant_versions", "open_versions"))
    parts.append(_rule(_count_repeated(methods, "payment_method_name"), "method_keys", "payment_method_name_unique"))
    parts.append(_rule(_count_repeated(statuses, "payment_status_name"), "status_keys", "payment_status_name_unique"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
