"""Which rejected payments were made good by a later approved payment of the same customer to the same merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.schema import APPROVED, REJECTED

PAIR = ["merchant_id", "customer_id"]


def recovered_payments(current: DataFrame, days: int = 7) -> DataFrame:
    """Every rejected payment with the approved payment that recovers it, null where none does.

    ``current`` has one row per payment. Within a merchant and customer, rejected payments choose in order of date
    and id; each takes the first approved payment still free that is dated on its day or up to ``days`` later.

    All waiting times are equal, so approved payments are taken in their own order, and how many each day's rejected
    payments take follows from the daily counts alone. Only those counts of a merchant and customer meet in one
    place, one row per calendar day; the payments themselves are numbered within their day and joined.
    """
    paid = current.where(F.col("status").isin(REJECTED, APPROVED))
    rejected, approved = (paid.where(F.col("status") == s) for s in (REJECTED, APPROVED))
    known = F.col("merchant_id").isNotNull() & F.col("customer_id").isNotNull()
    counts = _daily_counts(paid.where(known), days)
    of_day = Window.partitionBy(*PAIR, "payment_date").orderBy("payment_id")
    place = F.row_number().over(of_day)

    taken = rejected.where(known).withColumn("place", place).join(_taken_by_day(counts), [*PAIR, "payment_date"])
    taken = taken.where(F.col("place") <= F.col("n")).select(
        *PAIR, F.col("payment_id").alias("rejected_id"), (F.col("start") + F.col("place")).alias("turn")
    )
    free = approved.where(known).withColumn("place", place).join(
        counts.where("approved > 0").select(*PAIR, "payment_date", "approved_before"), [*PAIR, "payment_date"]
    )
    free = free.select(
        *PAIR,
        (F.col("approved_before") + F.col("place")).alias("turn"),
        F.col("payment_id").alias("recovered_by"),
        F.col("payment_date").alias("recovered_on"),
    )
    found = taken.join(free, [*PAIR, "turn"]).select(F.col("rejected_id").alias("payment_id"), "recovered_by", "recovered_on")
    return rejected.select("payment_id", *PAIR, "payment_date", "payment_amount").join(found, "payment_id", "left")


def _daily_counts(paid: DataFrame, days: int) -> DataFrame:
    """Per merchant, customer and day: rejected and approved payments, and the approved ones before it and up to ``days`` after."""
    daily = paid.groupBy(*PAIR, "payment_date").agg(
        F.count_if(F.col("status") == REJECTED).alias("rejected"), F.count_if(F.col("status") == APPROVED).alias("approved")
    )
    by_day = Window.partitionBy(*PAIR).orderBy(F.unix_date("payment_date"))
    before, within = (F.sum("approved").over(by_day.rangeBetween(Window.unboundedPreceding, end)) for end in (-1, days))
    return daily.withColumns({"approved_before": F.coalesce(before, F.lit(0)), "approved_within": within})


def _taken_by_day(counts: DataFrame) -> DataFrame:
    """``start`` and ``n`` per merchant, customer and day: its first ``n`` rejected payments take the approved ones after number ``start``."""
    day = F.struct("payment_date", "rejected", "approved_before", "approved_within")
    waiting = counts.where((F.col("rejected") > 0) & (F.col("approved_within") > F.col("approved_before")))

    def take(done, today):
        start = F.greatest(done["used"], today["approved_before"])
        n = F.greatest(F.least(today["rejected"], today["approved_within"] - start), F.lit(0))
        row = F.struct(today["payment_date"].alias("payment_date"), start.alias("start"), n.alias("n"))
        return F.struct((start + n).alias("used"), F.concat(done["days"], F.array(row)).alias("days"))

    nothing = F.struct(
        F.lit(0).cast("bigint").alias("used"),
        F.array().cast("array<struct<payment_date:date,start:bigint,n:bigint>>").alias("days"),
    )
    in_order = waiting.groupBy(*PAIR).agg(F.array_sort(F.collect_list(day)).alias("waiting"))
    return in_order.select(*PAIR, F.inline(F.aggregate("waiting", nothing, take, lambda done: done["days"])))
