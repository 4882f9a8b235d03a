"""The warehouse in Spark's SQL catalog, for queries by table name.

Facts and merchant versions are published as bucketed tables, cut by merchant key into equally many buckets, so joining
them moves neither. The other tables are small or staged, and are views of where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import pipeline
from tallyhouse.plans.warehouse import FACT_TABLE, Warehouse
from tallyhouse.session import fresh_dir
from tallyhouse.sources import tables as t

SCHEMAS = {"merchants": "Star schema of merchant payments", "mrr_merchants": "Staged feeds and load control"}
PLACED = {FACT_TABLE: ("merchants.fact_payments", "merchant_fk"), "dim_merchant": ("merchants.dim_merchant", "merchant_pk")}
VIEWS = {
    "dim_payment_method": "merchants.dim_payment_method",
    "dim_payment_status": "merchants.dim_payment_status",
    "staging_payments": "mrr_merchants.payments",
    "staging_merchants": "mrr_merchants.merchants",
    "load_control": "mrr_merchants.manage_sources",
}
BUCKETS = 32

MONTHLY_MERCHANT_STATEMENTS = """
SELECT v.merchant_id, CAST(date_trunc('month', f.payment_date) AS DATE) AS month,
       count(*) AS payments_count,
       count(CASE WHEN s.payment_status_name = 'Rejected' THEN 1 END) AS rejected_payments_count,
       CAST(sum(f.payment_amount) AS DECIMAL(20,2)) AS payments_amount,
       CAST(coalesce(sum(CASE WHEN s.payment_status_name = 'Rejected' THEN f.payment_amount END), 0) AS DECIMAL(20,2))
         AS rejected_payments_amount
FROM merchants.fact_payments f
JOIN merchants.dim_merchant v ON f.merchant_fk = v.merchant_pk
LEFT JOIN merchants.dim_payment_status s ON f.payment_status_fk = s.payment_status_pk
GROUP BY 1, 2
"""


def publish(wh: Warehouse, buckets: int = BUCKETS) -> None:
    """Register the current version of every table of ``wh`` under its SQL name, in place of an earlier one.

    Run it again after a load. ``buckets`` should grow with the facts, so that one bucket fits a task.
    """
    spark = wh.spark
    for schema, comment in SCHEMAS.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT '{comment}'")
    for name, (sql_name, key) in PLACED.items():
        placed = wh.read(name).repartition(buckets, key)
        placed.write.bucketBy(buckets, key).sortBy(key).option("path", fresh_dir(spark, name)).mode("overwrite").saveAsTable(sql_name)
    for name, sql_name in VIEWS.items():
        _, path = wh.current_versions()[name]
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in wh.read(name).schema)
        spark.sql(f"CREATE OR REPLACE VIEW {sql_name} AS SELECT {columns} FROM parquet.`{path}`")


def publish_sql_warehouse(spark: SparkSession, root: str, statement: str = MONTHLY_MERCHANT_STATEMENTS) -> DataFrame:
    """Publish the stored tables under their SQL names and answer ``statement``, by default the merchants' monthly figures."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    pipeline.seed_from_tables(wh, spark, root)
    wh.adopt("staging_payments", t.table_path(root, "payment_records"))
    wh.adopt("staging_merchants", t.table_path(root, "merchant_snapshots"))
    publish(wh)
    return spark.sql(statement)


PUBLISH_SQL_WAREHOUSE_SQL = """
SELECT v.merchant_id, CAST(date_trunc('month', f.payment_date) AS DATE) AS month, count(*) AS payments_count,
       count(*) FILTER (WHERE s.payment_status_name = 'Rejected') AS rejected_payments_count,
       CAST(sum(f.payment_amount) AS DECIMAL(20,2)) AS payments_amount,
       CAST(coalesce(sum(f.payment_amount) FILTER (WHERE s.payment_status_name = 'Rejected'), 0) AS DECIMAL(20,2))
         AS rejected_payments_amount
FROM posted_payments f JOIN merchant_versions v ON f.merchant_fk = v.merchant_pk
LEFT JOIN status_keys s ON f.payment_status_fk = s.payment_status_pk
GROUP BY 1, 2
"""
