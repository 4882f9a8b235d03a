"""From restaged payments to fact rows: key resolution, placeholders, final keys.

A payment points to the merchant version valid on its payment date (same
``merchant_id``, ``from_date <= payment_date <= to_date``; the largest from_date
then the largest key when several match, -1 when none). That answer depends only
on ``(merchant_id, payment_date)``, so the interval join runs on the distinct
pairs, a table bounded by merchants times days, and the answer is joined back to
the rows on both keys. A merchant with a third of all payments is therefore one
row per day in the interval join, and its rows spread over dates when joined back.

Payments that match no version get a placeholder (late-arriving dimension): one
version per merchant with all attributes 'unknown', spanning the unmatched payment
dates, or an existing placeholder widened to cover them, so no payment is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import is_placeholder
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keys import max_key, number_rows
from tallyhouse.schema import FACT_COLUMNS, MERCHANT_ATTRS, MERCHANT_DIM_COLUMNS, UNKNOWN

NO_MERCHANT = -1


def date_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (merchant_id, payment_date) with their row counts."""
    return rows.groupBy("merchant_id", "payment_date").agg(F.count(F.lit(1)).alias("pair_rows"))


def resolve_pairs(pairs: DataFrame, dim: DataFrame) -> DataFrame:
    """``merchant_fk`` for each (merchant_id, payment_date) pair, -1 when no version covers it."""
    v = dim.select(
        F.col("merchant_id").alias("v_merchant_id"),
        F.col("merchant_pk").alias("v_pk"),
        F.col("from_date").alias("v_from"),
        F.col("to_date").alias("v_to"),
    )
    cond = (
        (F.col("merchant_id") == F.col("v_merchant_id"))
        & (F.col("payment_date") >= F.col("v_from"))
        & (F.col("payment_date") <= F.col("v_to"))
    )
    # The pairs are read once: those without a version stay in the join, and get no key from it.
    best = F.max(F.when(F.col("v_pk").isNotNull(), F.struct("v_from", "v_pk")))["v_pk"]
    return pairs.join(v, cond, "left").groupBy(*pairs.columns).agg(
        F.coalesce(best, F.lit(NO_MERCHANT).cast("bigint")).alias("merchant_fk")
    )


def hot_pairs(pairs: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """(merchant_id, payment_date) pairs holding at least ``share`` of the ``total``
    rows. At most ``1 / share`` pairs qualify, so the result is small by construction.
    """
    return pairs.where(F.col("pair_rows") >= max(1, int(total * share))).select("merchant_id", "payment_date")


def attach_keys(
    rows: DataFrame, resolved: DataFrame, methods: DataFrame, statuses: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Rows with merchant, method and status keys (method/status null when unknown).

    ``hot`` names (merchant_id, payment_date) pairs to spread over salted tasks.
    """
    with_merchant = lookup_join(
        rows, resolved.select("merchant_id", "payment_date", "merchant_fk"), ["merchant_id", "payment_date"], "left", hot
    )
    m = methods.select(F.col("payment_method_name").alias("payment_method"), "payment_method_pk")
    s = statuses.select(F.col("payment_status_name").alias("status"), "payment_status_pk")
    return (
        lookup_join(with_merchant, m, ["payment_method"], "left")
        .transform(lambda df: lookup_join(df, s, ["status"], "left"))
        .withColumnRenamed("payment_method_pk", "payment_method_fk")
        .withColumnRenamed("payment_status_pk", "payment_status_fk")
    )


def resolve_keys(rows: DataFrame, dim: DataFrame, methods: DataFrame, statuses: DataFrame) -> DataFrame:
    """Resolve every row to its merchant version, method and status keys."""
    resolved = resolve_pairs(date_pairs(rows), dim)
    return attach_keys(rows, resolved, methods, statuses)


def unmatched_spans(resolved_pairs: DataFrame) -> DataFrame:
    """Per merchant, the payment-date span and row count that no version covers."""
    return (
        resolved_pairs.where(F.col("merchant_fk") == NO_MERCHANT)
        .groupBy("merchant_id")
        .agg(
            F.min("payment_date").alias("min_payment_date"),
            F.max("payment_date").alias("max_payment_date"),
            F.sum("pair_rows").cast("bigint").alias("unmatched_rows"),
        )
    )


def placeholder_rows(dim: DataFrame, spans: DataFrame, run_days: DataFrame | None = None) -> DataFrame:
    """One placeholder per merchant with unmatched payments: an existing one (the
    largest key) widened to cover them, else a new one keyed after the largest key
    in binary merchant_id order. Columns: merchant_pk, merchant_id, from_date,
    to_date, is_new. With ``run_days(merchant_id, run_day)`` new keys follow that day
    first, and it is returned too."""
    extra = [] if run_days is None else ["run_day"]
    if run_days is not None:
        spans = spans.join(run_days, "merchant_id")
    existing = (
        dim.where(is_placeholder())
        .groupBy("merchant_id")
        .agg(F.max(F.struct("merchant_pk", "from_date", "to_date")).alias("p"))
    )
    joined = spans.join(existing, "merchant_id", "left")
    widened = joined.where(F.col("p").isNotNull()).select(
        F.col("p.merchant_pk").alias("merchant_pk"),
        "merchant_id",
        F.least("p.from_date", "min_payment_date").alias("from_date"),
        F.greatest("p.to_date", "max_payment_date").alias("to_date"),
        F.lit(False).alias("is_new"),
        *extra,
    )
    fresh = joined.where(F.col("p").isNull()).select(
        "merchant_id",
        F.col("min_payment_date").alias("from_date"),
        F.col("max_payment_date").alias("to_date"),
        F.lit(True).alias("is_new"),
        *extra,
    )
    fresh = number_rows(fresh, [*extra, "merchant_id"], max_key(dim, "merchant_pk"), "merchant_pk")
    return widened.unionByName(fresh.select("merchant_pk", "merchant_id", "from_date", "to_date", "is_new", *extra))


def apply_placeholders(dim: DataFrame, placeholders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The dimension with placeholders widened in place and new ones appended."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    dim = dim.select(*MERCHANT_DIM_COLUMNS)
    upd = placeholders.where(~F.col("is_new")).select(
        "merchant_pk", F.col("from_date").alias("w_from"), F.col("to_date").alias("w_to")
    )
    changed = F.col("w_from").isNotNull() & ((F.col("w_from") != F.col("from_date")) | (F.col("w_to") != F.col("to_date")))
    kept = dim.join(upd, "merchant_pk", "left").select(
        "merchant_pk",
        "merchant_id",
        *MERCHANT_ATTRS,
        F.coalesce("w_from", "from_date").alias("from_date"),
        F.coalesce("w_to", "to_date").alias("to_date"),
        "date_created",
        F.when(changed, ts).otherwise(F.col("data_modified")).alias("data_modified"),
    )
    added = placeholders.where(F.col("is_new")).select(
        "merchant_pk",
        "merchant_id",
        *[F.lit(UNKNOWN).alias(a) for a in MERCHANT_ATTRS],
        "from_date",
        "to_date",
        ts.alias("date_created"),
        ts.alias("data_modified"),
    )
    return kept.unionByName(added)


def fact_rows(keyed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact rows: the id, three keys, date and amount; loaded on the day of ``run_ts``.

    The source's ``customer_id`` and ``ingestion_date`` are dropped.
    """
    return keyed.select(
        "payment_id",
        F.col("merchant_fk").cast("bigint").alias("merchant_fk"),
        F.col("payment_method_fk").cast("bigint").alias("payment_method_fk"),
        F.col("payment_status_fk").cast("bigint").alias("payment_status_fk"),
        "payment_date",
        "payment_amount",
        F.lit(run_ts.date()).alias("ingestion_date"),
        F.lit(run_ts).cast("timestamp_ntz").alias("sys_loading_date"),
    ).select(*FACT_COLUMNS)


def rekey_candidates(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts pointing to a placeholder although a real version of the merchant
    now covers their payment date, with the real version they would get.

    Facts are re-keyed only when their date is reloaded; this lists the ones a
    reload would move. The real versions are resolved on distinct
    (merchant_id, payment_date) pairs, as in :func:`resolve_pairs`.
    """
    placeholders = dim.where(is_placeholder()).select(F.col("merchant_pk").alias("merchant_fk"), "merchant_id")
    on_placeholder = facts.select("payment_id", "payment_date", "merchant_fk").join(placeholders, "merchant_fk")
    real = dim.where(~is_placeholder())
    resolved = resolve_pairs(date_pairs(on_placeholder), real).where(F.col("merchant_fk") != NO_MERCHANT).select(
        "merchant_id", "payment_date", F.col("merchant_fk").alias("real_pk")
    )
    return on_placeholder.join(resolved, ["merchant_id", "payment_date"]).select(
        "payment_id", "payment_date", "merchant_id", F.col("merchant_fk").alias("placeholder_pk"), "real_pk"
    )
