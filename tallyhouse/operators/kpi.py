"""Trailing-window payment KPIs over the star schema.

The window is the KPI service's rule: ``payment_date >= as_of - 7`` with no
upper bound, so it covers eight calendar dates up to ``as_of`` and any later
date. A payment is rejected when its status is named exactly 'Rejected'. KPIs
are per business key (``merchant_id``), summed over every version of a merchant;
the per-version view is also offered.

Facts are first reduced by a partial aggregate to one row per version (or per
version and day) and only then joined to the merchant dimension, so a merchant
holding a large share of the payments costs one row per version after the map
side, and the join never sees the raw fact volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import amount_text, money_sum, zero_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import MONEY_SUM, REJECTED

WINDOW_DAYS = 7
KPI_COLUMNS = ("payments_count", "rejected_payments_count", "payments_amount", "rejected_payments_amount")

# Routes of the KPI API and the KPI each one answers.
ROUTE_KPIS = {
    "get_merchant_rejected_payments_7_lastdays": "rejected_payments_count",
    "get_merchant_payments_7_lastdays": "payments_count",
    "get_merchant_rejected_payments_amount_7_lastdays": "rejected_payments_amount",
    "get_merchant_payments_amount_7_lastdays": "payments_amount",
}


def window_start(as_of: dt.date | Column, days: int = WINDOW_DAYS) -> Column:
    return F.date_sub(as_of if isinstance(as_of, Column) else F.lit(as_of), days)


def in_window(as_of: dt.date, days: int = WINDOW_DAYS, col: str = "payment_date") -> Column:
    """``payment_date >= as_of - days``, no upper bound."""
    return F.col(col) >= window_start(as_of, days)


def trailing_window(facts: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Facts inside the KPI window (prunes date partitions of a partitioned table)."""
    return facts.where(in_window(as_of, days))


def rejected_status_keys(statuses: DataFrame, name: str = REJECTED) -> DataFrame:
    """Keys of the status named exactly ``name`` (empty when there is none)."""
    return statuses.where(F.col("payment_status_name") == F.lit(name)).select(
        F.col("payment_status_pk").alias("payment_status_fk")
    ).distinct()


def rejected_facts(facts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Facts whose status is the rejected one; empty, never an error, without it."""
    return facts.join(rejected_status_keys(statuses), "payment_status_fk", "left_semi").select(
        *facts.columns
    )


def flag_rejected(grouped: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``is_rejected`` to rows that carry ``payment_status_fk``."""
    flags = rejected_status_keys(statuses).withColumn("is_rejected", F.lit(True))
    return grouped.join(flags, "payment_status_fk", "left").withColumn(
        "is_rejected", F.coalesce(F.col("is_rejected"), F.lit(False))
    )


def _kpi_aggs() -> list[Column]:
    rejected = F.col("is_rejected")
    return [
        F.count(F.lit(1)).alias("payments_count"),
        F.count_if(rejected).alias("rejected_payments_count"),
        money_sum("payment_amount").alias("payments_amount"),
        money_sum(F.when(rejected, F.col("payment_amount"))).alias("rejected_payments_amount"),
    ]


def version_totals(facts: DataFrame, statuses: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The four KPIs per ``merchant_fk`` (and any extra ``keys``) over ``facts``.

    The rejected flag comes from a broadcast of the (one-row) rejected status,
    joined map-side, so the facts are shuffled once, after a partial aggregate.
    """
    keys = ["merchant_fk", *(keys or [])]
    return flag_rejected(facts, statuses).groupBy(*keys).agg(*_kpi_aggs())


def merchant_scorecard(
    facts: DataFrame, dim: DataFrame, statuses: DataFrame, as_of: dt.date, merchants: DataFrame | None = None
) -> DataFrame:
    """All four KPIs for every known merchant in one pass, over all its versions.

    Merchants without facts in the window get zeros; facts whose key matches no
    version count for nobody. With ``merchants(merchant_id)`` only those are answered,
    and only their facts go further than the scan.
    """
    versions = dim.select("merchant_id", F.col("merchant_pk").alias("merchant_fk"))
    window = trailing_window(facts, as_of)
    if merchants is not None:
        versions = versions.join(merchants, "merchant_id", "left_semi")
        window = window.join(versions, "merchant_fk", "left_semi")
    totals = version_totals(window, statuses)
    return (
        versions.join(totals, "merchant_fk", "left")
        .groupBy("merchant_id")
        .agg(
            F.coalesce(F.sum("payments_count"), F.lit(0)).cast("bigint").alias("payments_count"),
            F.coalesce(F.sum("rejected_payments_count"), F.lit(0)).cast("bigint").alias("rejected_payments_count"),
            money_sum("payments_amount").alias("payments_amount"),
            money_sum("rejected_payments_amount").alias("rejected_payments_amount"),
        )
    )


def chosen_scorecard(
    chosen: DataFrame, facts: DataFrame, dim: DataFrame, statuses: DataFrame, as_of: dt.date
) -> DataFrame:
    """One row per distinct id in ``chosen(merchant_id)``: whether it is known and, if so, its four KPIs."""
    ids = chosen.select("merchant_id").distinct()
    card = merchant_scorecard(facts, dim, statuses, as_of, ids).withColumn("found", F.lit(True))
    return ids.join(card, "merchant_id", "left").select(
        "merchant_id", F.coalesce("found", F.lit(False)).alias("found"), *KPI_COLUMNS
    )


def scorecard_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Merchants whose KPIs differ between two scorecards, or that only the second one knows, with both figures."""
    old = before.select("merchant_id", F.lit(True).alias("known"), *[F.col(k).alias(f"old_{k}") for k in KPI_COLUMNS])
    new = after.select("merchant_id", *[F.col(k).alias(f"new_{k}") for k in KPI_COLUMNS])
    is_new = F.col("known").isNull()
    same = F.struct(*[F.col(f"old_{k}").alias(k) for k in KPI_COLUMNS]) == F.struct(*[F.col(f"new_{k}").alias(k) for k in KPI_COLUMNS])
    figures = [f"{time}_{k}" for k in KPI_COLUMNS for time in ("old", "new")]
    return new.join(old, "merchant_id", "left").where(is_new | ~same).select("merchant_id", is_new.alias("is_new"), *figures)


def version_scorecard(facts: DataFrame, dim: DataFrame, statuses: DataFrame, as_of: dt.date) -> DataFrame:
    """The four KPIs per merchant version (what a lookup by version returns)."""
    totals = version_totals(trailing_window(facts, as_of), statuses)
    return (
        dim.select("merchant_pk", "merchant_id", "from_date", "to_date")
        .join(totals.withColumnRenamed("merchant_fk", "merchant_pk"), "merchant_pk", "left")
        .select(
            "merchant_pk",
            "merchant_id",
            "from_date",
            "to_date",
            F.coalesce("payments_count", F.lit(0)).cast("bigint").alias("payments_count"),
            F.coalesce("rejected_payments_count", F.lit(0)).cast("bigint").alias("rejected_payments_count"),
            F.coalesce("payments_amount", zero_money()).alias("payments_amount"),
            F.coalesce("rejected_payments_amount", zero_money()).alias("rejected_payments_amount"),
        )
    )


def daily_merchant_totals(facts: DataFrame, dim: DataFrame, statuses: DataFrame) -> DataFrame:
    """The four KPIs per (merchant_id, payment_date) over all facts with a version."""
    per_version_day = version_totals(facts, statuses, ["payment_date"])
    versions = dim.select("merchant_id", F.col("merchant_pk").alias("merchant_fk"))
    return (
        per_version_day.join(versions, "merchant_fk")
        .groupBy("merchant_id", "payment_date")
        .agg(
            F.sum("payments_count").cast("bigint").alias("payments_count"),
            F.sum("rejected_payments_count").cast("bigint").alias("rejected_payments_count"),
            money_sum("payments_amount").alias("payments_amount"),
            money_sum("rejected_payments_amount").alias("rejected_payments_amount"),
        )
    )


def _suffix_sums(daily: DataFrame) -> DataFrame:
    """Per merchant and date d, the KPI totals over all dates >= d, plus the previous date."""
    w_suffix = Window.partitionBy("merchant_id").orderBy(F.col("payment_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_prev = Window.partitionBy("merchant_id").orderBy("payment_date")
    return daily.select(
        "merchant_id",
        "payment_date",
        F.lag("payment_date").over(w_prev).alias("prev_date"),
        *[F.sum(k).over(w_suffix).alias(k) for k in KPI_COLUMNS],
    )


def scorecard_series(
    facts: DataFrame, dim: DataFrame, statuses: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """The merchant scorecard for every as_of in [first_day, last_day], rows with payments only.

    For as_of A the window starts at T = A - 7, so the answer is the suffix total
    from the first fact date d >= T. Each merchant-day row d, with previous fact
    date p, therefore answers exactly the as_of dates in [p + 8, d + 7]; exploding
    that range yields each output row once, without a join. Facts before the first
    window play no part and aren't read.
    """
    suffix = _suffix_sums(daily_merchant_totals(trailing_window(facts, first_day), dim, statuses))
    lo = F.greatest(F.coalesce(F.date_add("prev_date", WINDOW_DAYS + 1), F.lit(first_day)), F.lit(first_day))
    hi = F.least(F.date_add("payment_date", WINDOW_DAYS), F.lit(last_day))
    return (
        suffix.where(lo <= hi)
        .select("*", F.explode(F.sequence(lo, hi)).alias("as_of"))
        .select(
            "as_of",
            "merchant_id",
            "payments_count",
            "rejected_payments_count",
            F.col("payments_amount").cast(MONEY_SUM).alias("payments_amount"),
            F.col("rejected_payments_amount").cast(MONEY_SUM).alias("rejected_payments_amount"),
        )
    )


def rolling_metrics(facts: DataFrame, dim: DataFrame, statuses: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per merchant and fact date d, the KPIs over dates d - days .. d (a bounded window)."""
    daily = daily_merchant_totals(facts, dim, statuses).withColumn("_day", F.unix_date("payment_date"))
    w = Window.partitionBy("merchant_id").orderBy("_day").rangeBetween(-days, 0)
    return daily.select(
        "merchant_id",
        F.col("payment_date").alias("day"),
        F.sum("payments_count").over(w).cast("bigint").alias("payments_count"),
        F.sum("rejected_payments_count").over(w).cast("bigint").alias("rejected_payments_count"),
        F.sum("payments_amount").over(w).cast(MONEY_SUM).alias("payments_amount"),
        F.sum("rejected_payments_amount").over(w).cast(MONEY_SUM).alias("rejected_payments_amount"),
    )


def top_merchants(scorecard: DataFrame, k: int) -> DataFrame:
    """The k merchants with the largest window amount (ties by merchant_id), ranked.

    The limit runs as a per-partition top-k and a merge of k rows per partition.
    """
    order = [F.col("payments_amount").desc(), F.col("merchant_id").asc()]
    top = scorecard.where(F.col("payments_count") > 0).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "merchant_id", "payments_amount", "payments_count"
    )


def answer_tables(facts: DataFrame, dim: DataFrame, statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What answering requests needs: per-merchant suffix totals and the known ids."""
    suffix = _suffix_sums(daily_merchant_totals(facts, dim, statuses))
    known = dim.select("merchant_id").distinct().withColumn("found", F.lit(True))
    return suffix, known


def answer_requests(requests: DataFrame, facts: DataFrame, dim: DataFrame, statuses: DataFrame) -> DataFrame:
    """Answer logged KPI requests as the API would, for each request's own day.

    Facts before the first request's window aren't read.
    """
    first_day = requests.agg(F.min(F.to_date("requested_at")).alias("day")).first()["day"]
    if first_day is not None:
        facts = trailing_window(facts, first_day)
    suffix, known = answer_tables(facts, dim, statuses)
    return answer_with(requests, suffix, known)


def answer_with(requests: DataFrame, suffix: DataFrame, known: DataFrame) -> DataFrame:
    """Answer requests from precomputed :func:`answer_tables`.

    Distinct (merchant_id, as_of) questions are answered by an as-of lookup into
    the per-merchant suffix totals: questions and daily rows are ordered together
    per merchant and each question takes the totals of the first fact date on or
    after its window start. Unknown merchants get ``found = false`` and no value; a
    request without a time has no window, so nothing is in it.
    """
    asked = requests.select(
        "request_id",
        F.to_date("requested_at").alias("as_of"),
        "merchant_id",
        F.create_map(*[x for kv in ROUTE_KPIS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])[F.col("route")].alias("kpi"),
    )
    questions = asked.where(F.col("as_of").isNotNull()).select("merchant_id", "as_of").distinct()
    nulls = [F.lit(None).cast(t).alias(k) for k, t in zip(KPI_COLUMNS, ("bigint", "bigint", MONEY_SUM, MONEY_SUM))]
    events = suffix.select("merchant_id", F.col("payment_date").alias("_key"), F.lit(0).alias("_kind"), F.lit(None).cast("date").alias("as_of"), *KPI_COLUMNS).unionByName(
        questions.select("merchant_id", window_start(F.col("as_of")).alias("_key"), F.lit(1).alias("_kind"), "as_of", *nulls)
    )
    w = Window.partitionBy("merchant_id").orderBy(F.col("_key").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    answered = events.select(
        "merchant_id", "as_of", "_kind", *[F.last(k, ignorenulls=True).over(w).alias(k) for k in KPI_COLUMNS]
    ).where(F.col("_kind") == 1).drop("_kind")
    # Requests may crowd on one merchant; both lookups hold one row per key.
    joined = lookup_join(lookup_join(asked, answered, ["merchant_id", "as_of"], "left"), known, ["merchant_id"], "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    cnt = F.coalesce(F.col("payments_count"), F.lit(0))
    rej = F.coalesce(F.col("rejected_payments_count"), F.lit(0))
    value = (
        F.when(F.col("kpi") == "payments_count", cnt.cast("string"))
        .when(F.col("kpi") == "rejected_payments_count", rej.cast("string"))
        .when(F.col("kpi") == "payments_amount", amount_text(F.when(cnt > 0, F.col("payments_amount"))))
        .when(F.col("kpi") == "rejected_payments_amount", amount_text(F.when(rej > 0, F.col("rejected_payments_amount"))))
    )
    return joined.select("request_id", "as_of", found.alias("found"), "kpi", F.when(found, value).alias("value"))


def version_gap(facts: DataFrame, dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Per merchant with window facts: all its window facts against those on the
    one version a per-version lookup would use (the newest: largest to_date, then
    from_date, then key), and the difference that lookup misses."""
    per_version = trailing_window(facts, as_of).groupBy("merchant_fk").agg(F.count(F.lit(1)).alias("n"))
    newest = dim.groupBy("merchant_id").agg(F.max(F.struct("to_date", "from_date", "merchant_pk")).alias("s")).select(
        "merchant_id", F.col("s.merchant_pk").alias("newest_pk")
    )
    versions = dim.select("merchant_id", F.col("merchant_pk").alias("merchant_fk")).join(newest, "merchant_id")
    return (
        per_version.join(versions, "merchant_fk")
        .groupBy("merchant_id")
        .agg(
            F.sum("n").cast("bigint").alias("payments_count"),
            F.coalesce(F.sum(F.when(F.col("merchant_fk") == F.col("newest_pk"), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("newest_version_count"),
        )
        .withColumn("missed", F.col("payments_count") - F.col("newest_version_count"))
        .where(F.col("missed") > 0)
    )
