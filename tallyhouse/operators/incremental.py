"""Incremental state: the stored watermark, new arrivals, touched dates and restaging.

The watermark is the last loaded ingestion day. A run loads rows that arrived
strictly after it; the payment dates those rows carry are *touched*, and every
staged payment on a touched date is reloaded, so a date is always rebuilt whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.validation import valid_payments
from tallyhouse.schema import INITIAL_WATERMARK, PAYMENT_COLUMNS, PAYMENTS_CONTROL_NAME

def read_watermark(control: DataFrame, table_name: str = PAYMENTS_CONTROL_NAME) -> dt.date:
    """Date part of ``to_ts`` of the control row for ``table_name``.

    This one value is all that reaches the driver. A missing row means nothing
    was loaded yet, so the initial watermark applies.
    """
    row = control.where(F.col("table_name") == table_name).agg(F.max(F.to_date("to_ts")).alias("w")).first()
    if row is None or row["w"] is None:
        return INITIAL_WATERMARK.date()
    return row["w"]


def is_new(watermark: dt.date, col: str = "ingestion_date") -> F.Column:
    """Arrived strictly after the watermark; a null arrival day is never new."""
    return F.coalesce(F.col(col) > F.lit(watermark), F.lit(False))


def new_arrivals(payments: DataFrame, watermark: dt.date) -> DataFrame:
    """Staged rows that arrived after the watermark, repeats kept."""
    return payments.where(F.col("ingestion_date") > F.lit(watermark))


def touched_dates(payments: DataFrame, watermark: dt.date) -> DataFrame:
    """Payment dates of new arrivals with their new and restaged row counts.

    One scan and one partially aggregated shuffle on ``payment_date``: each date
    counts its new rows and all its rows, whatever their arrival day.
    """
    return (
        payments.where(F.col("payment_date").isNotNull())
        .groupBy("payment_date")
        .agg(
            F.count_if(is_new(watermark)).alias("new_rows"),
            F.count(F.lit(1)).alias("restaged_rows"),
        )
        .where(F.col("new_rows") > 0)
    )


def touched_date_set(payments: DataFrame, watermark: dt.date) -> DataFrame:
    """Just the distinct touched dates (a small, broadcastable set)."""
    return (
        payments.where(is_new(watermark) & F.col("payment_date").isNotNull())
        .select("payment_date")
        .distinct()
    )


def restage(payments: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of ``payments`` whose payment date is in ``dates``.

    ``dates`` holds distinct calendar days, at most 366 per year that the data
    spans, so it is broadcast without counting it first; the semi join then runs
    map-side and prunes date partitions of a partitioned scan.
    """
    return payments.join(F.broadcast(dates), "payment_date", "left_semi").select(
        *payments.columns
    )


def restaged_payments(payments: DataFrame, watermark: dt.date) -> DataFrame:
    """Every distinct staged row on a touched date, old or new, with ``is_new``."""
    dates = touched_date_set(payments, watermark)
    return (
        restage(payments.select(*PAYMENT_COLUMNS), dates)
        .distinct()
        .withColumn("is_new", is_new(watermark))
    )


def valid_restaged(payments: DataFrame, watermark: dt.date) -> DataFrame:
    """Restaged rows that pass the declared rules, one per distinct row."""
    return valid_payments(restaged_payments(payments, watermark)).drop("is_new")


def high_watermark(payments: DataFrame, watermark: dt.date) -> dt.date | None:
    """Largest arrival day among valid new rows, or None when nothing is new."""
    row = valid_payments(payments).where(is_new(watermark)).agg(F.max("ingestion_date").alias("m")).first()
    return None if row is None else row["m"]


def advance_watermark(
    control: DataFrame, new_high: dt.date | None, table_name: str = PAYMENTS_CONTROL_NAME
) -> DataFrame:
    """The control table after a load: for ``table_name`` the old ``to_ts`` moves
    to ``from_ts`` and ``to_ts`` becomes the new high mark at midnight. Without a
    new high mark, or for other tables, rows are unchanged."""
    if new_high is None:
        return control
    hit = F.col("table_name") == F.lit(table_name)
    new_ts = F.lit(dt.datetime.combine(new_high, dt.time())).cast("timestamp_ntz")
    return control.withColumns(
        {
            "from_ts": F.when(hit, F.col("to_ts")).otherwise(F.col("from_ts")),
            "to_ts": F.when(hit, new_ts).otherwise(F.col("to_ts")),
        }
    )


def seed_watermark(control: DataFrame, table_name: str = PAYMENTS_CONTROL_NAME, now: dt.datetime | None = None):
    """Add the initial control row for ``table_name`` only when it is missing."""
    spark = control.sparkSession
    now = now or dt.datetime.now().replace(microsecond=0)
    if control.where(F.col("table_name") == table_name).limit(1).count():
        return control
    next_id = (control.agg(F.max("table_id").alias("m")).first()["m"] or 0) + 1
    seed = spark.createDataFrame(
        [(next_id, table_name, INITIAL_WATERMARK, INITIAL_WATERMARK, now)],
        "table_id bigint, table_name string, from_ts timestamp_ntz, to_ts timestamp_ntz, sys_loading_date timestamp_ntz",
    )
    return control.unionByName(seed)
