"""Readers for the warehouse's Parquet tables.

A data folder holds one Parquet file or folder per table: the staged feeds
(``payment_records``, ``merchant_snapshots``), the warehouse state that earlier
loads left (``merchant_versions``, ``posted_payments``, ``method_keys``,
``status_keys``, ``load_control``), raw CSV lines of new file drops
(``feed_lines``) and of large exports (``export_lines``), and the KPI request log (``kpi_requests``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import (
    CONTROL_SCHEMA,
    FACT_SCHEMA,
    MERCHANT_DIM_SCHEMA,
    MERCHANT_FEED_SCHEMA,
    METHOD_SCHEMA,
    PAYMENT_FEED_SCHEMA,
    STATUS_SCHEMA,
)

# Declared schema of each table, so reads never infer and stay typed even when a
# file carries extra columns. Types are cast to the declared ones on read.
DECLARED = {
    "payment_records": PAYMENT_FEED_SCHEMA,
    "merchant_snapshots": MERCHANT_FEED_SCHEMA,
    "merchant_versions": MERCHANT_DIM_SCHEMA,
    "posted_payments": FACT_SCHEMA,
    "method_keys": METHOD_SCHEMA,
    "status_keys": STATUS_SCHEMA,
    "load_control": CONTROL_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder, typed as declared."""
    df = spark.read.parquet(table_path(root, name))
    schema = DECLARED.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_records")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchant_snapshots")


def versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchant_versions")


def facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posted_payments")


def methods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "method_keys")


def statuses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_keys")


def control(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_control")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def kpi_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kpi_requests")
