"""Jobs that stage raw CSV feed lines: typed staging rows for good lines and a
quarantine table of refused lines with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import fresh_dir
from tallyhouse.sources import feed_csv
from tallyhouse.sources import tables as t


def _stage(spark: SparkSession, root: str, stager, table: str) -> Warehouse:
    lines = t.feed_lines(spark, root)
    good, refused = stager(lines)
    wh = Warehouse(spark, fresh_dir(spark, "feeds"))
    wh.write_version(table, good)
    wh.write_version("feed_rejects", refused)
    return wh


def stage_payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Payment feed lines typed into staging rows; refused lines are quarantined."""
    return _stage(spark, root, feed_csv.stage_payments, "feed_payments").read("feed_payments")


def stage_merchant_feed(spark: SparkSession, root: str) -> DataFrame:
    """Merchant feed lines typed into staging rows; refused lines are quarantined."""
    return _stage(spark, root, feed_csv.stage_merchants, "feed_merchants").read("feed_merchants")


def feed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every refused feed line of both feeds with its reasons, from the quarantine table."""
    lines = t.feed_lines(spark, root)
    _, bad_payments = feed_csv.stage_payments(lines)
    _, bad_merchants = feed_csv.stage_merchants(lines)
    wh = Warehouse(spark, fresh_dir(spark, "feeds"))
    wh.write_version("feed_rejects", bad_payments.unionByName(bad_merchants))
    return wh.read("feed_rejects")
