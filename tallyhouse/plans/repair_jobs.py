"""Jobs that repair a stored warehouse: facts, merchant versions, and facts that drifted from staging.

Each takes the stored tables over where they lie, writes only what changes and returns the result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import facts as fx
from tallyhouse.operators import incremental as inc
from tallyhouse.operators import kpi, repair, spellings
from tallyhouse.operators.reports import current_payments
from tallyhouse.plans import pipeline
from tallyhouse.plans.fact_jobs import DEFAULT_RUN_TS
from tallyhouse.plans.staged_jobs import current_payments_sql
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import FACT_COLUMNS, PAYMENT_COLUMNS
from tallyhouse.session import cut_lineage, fresh_dir
from tallyhouse.sources import tables as t

DEFAULT_AS_OF = dt.date(2024, 3, 10)
# What a fact says, without the time at which it was loaded.
CONTENT = [c for c in FACT_COLUMNS if c not in ("ingestion_date", "sys_loading_date")]


def _taken_over(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    pipeline.seed_from_tables(wh, spark, root)
    return wh


def repair_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with one row per payment, valid references and the merchant version valid on the payment date."""
    wh = _taken_over(spark, root)
    repair_facts(wh)
    return wh.read_facts()


def repair_facts(wh: Warehouse) -> list[dt.date]:
    """Repair the facts of ``wh``; those with broken references go to ``broken_facts``. Returns the dates written."""
    dim = wh.read("dim_merchant")
    sound, broken = repair.split_broken(wh.read_facts(), dim, wh.read("dim_payment_method"), wh.read("dim_payment_status"))
    if not broken.isEmpty():
        wh.write_version("broken_facts", broken)
    return wh.replace_changed_dates(repair.repaired_facts(sound, dim))


def repair_merchant_versions(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The merchant dimension with one version per merchant and day; facts move to the version that has their date."""
    wh = _taken_over(spark, root)
    repair_versions(wh, run_ts)
    return wh.read("dim_merchant").drop("date_created", "data_modified")


def repair_versions(wh: Warehouse, run_ts: dt.datetime) -> list[dt.date]:
    """Repair the merchant versions of ``wh`` and the facts on them; returns the payment dates written."""
    wh.write_version("dim_merchant", repair.one_version_per_day(wh.read("dim_merchant"), run_ts), run_ts)
    dim = wh.read("dim_merchant")
    return wh.replace_changed_dates(repair.on_valid_version(repair.with_merchant_id(wh.read_facts(), dim), dim))


def resync_facts_with_staging(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The fact table, with names for keys, after every payment staged up to the watermark got exactly one right fact."""
    wh = _taken_over(spark, root)
    resync_facts(wh, t.payments(spark, root), run_ts)
    return pipeline.business_facts(wh).select(
        "payment_id", "merchant_id", "method_name", "status_name", "payment_date", "payment_amount"
    )


def resync_facts(wh: Warehouse, payments: DataFrame, run_ts: dt.datetime) -> list[dt.date]:
    """Give each payment that arrived up to the watermark one fact from its latest row; other payments' facts stay.

    New lookup members and placeholders are written first. The watermark stays. Returns the dates written.
    """
    w = inc.read_watermark(wh.read("load_control"))
    arrived = payments.where(F.coalesce("ingestion_date", "payment_date") <= F.lit(w))
    due = cut_lineage(current_payments(arrived).select(*PAYMENT_COLUMNS))
    pipeline.load_lookups(wh, due, run_ts, pipeline.RunReport())
    resolved = pipeline.resolve_with_placeholders(wh, due, run_ts, pipeline.RunReport())
    keyed = fx.attach_keys(due, resolved, wh.read("dim_payment_method"), wh.read("dim_payment_status"))
    others = wh.read_facts().join(due.select("payment_id"), "payment_id", "left_anti").select(*FACT_COLUMNS)
    return wh.replace_changed_dates(others.unionByName(fx.fact_rows(keyed, run_ts)), CONTENT)


def merge_member_spellings(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The fact table, with names for keys, after a warehouse load and the merge of members that differ only in spelling."""
    wh = _taken_over(spark, root)
    pipeline.run_etl(wh, t.payments(spark, root), t.snapshots(spark, root), run_ts)
    merge_spellings(wh, run_ts)
    return pipeline.business_facts(wh).select(
        "payment_id", "merchant_id", "method_name", "status_name", "payment_date", "payment_amount"
    )


def merge_spellings(wh: Warehouse, run_ts: dt.datetime) -> list[dt.date]:
    """Move the facts of methods, statuses and merchants that differ only in case or outer blanks to one spelling.

    A moved fact goes to the merchant version valid on its payment date; where there is none, a placeholder is
    written first. The other spellings stay in the dimensions, without facts. Returns the payment dates written.
    """
    dim = wh.read("dim_merchant")
    facts = repair.with_merchant_id(wh.read_facts(), dim)
    for column, table, key, name in (
        ("payment_method_fk", "dim_payment_method", "payment_method_pk", "payment_method_name"),
        ("payment_status_fk", "dim_payment_status", "payment_status_pk", "payment_status_name"),
    ):
        facts = spellings.on_kept_key(facts, column, spellings.moved_keys(wh.read(table), key, name))
    kept = facts.join(spellings.moved_merchants(dim), "merchant_id", "left")
    stay = kept.where(F.col("kept_id").isNull()).select(*FACT_COLUMNS)
    moving = kept.where(F.col("kept_id").isNotNull()).withColumn("merchant_id", F.col("kept_id")).drop("merchant_fk", "kept_id")
    valid = pipeline.resolve_with_placeholders(wh, moving, run_ts, pipeline.RunReport())
    moved = moving.join(valid.select("merchant_id", "payment_date", "merchant_fk"), ["merchant_id", "payment_date"])
    return wh.replace_changed_dates(stay.unionByName(moved.select(*FACT_COLUMNS)))


def kpi_changes_after_load(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Run the warehouse load and list the merchants whose KPIs it changed, before and after."""
    wh = _taken_over(spark, root)
    before = kpi.merchant_scorecard(t.facts(spark, root), t.versions(spark, root), t.statuses(spark, root), as_of)
    pipeline.run_etl(wh, t.payments(spark, root), t.snapshots(spark, root), run_ts)
    after = kpi.merchant_scorecard(wh.read_facts(), wh.read("dim_merchant"), wh.read("dim_payment_status"), as_of)
    return kpi.scorecard_changes(before, after)


# ---------------------------------------------------------------------------
# The same results in SQL over the tables registered as views under their names.

REPAIR_FACT_TABLE_SQL = """
WITH sound AS (
  SELECT p.*, v.merchant_id,
         row_number() OVER (PARTITION BY payment_id ORDER BY ingestion_date DESC, payment_date DESC, sys_loading_date DESC,
           payment_amount DESC, merchant_fk DESC, payment_method_fk DESC, payment_status_fk DESC) AS rn
  FROM posted_payments p JOIN merchant_versions v ON p.merchant_fk = v.merchant_pk
  WHERE payment_method_fk IN (SELECT payment_method_pk FROM method_keys)
    AND payment_status_fk IN (SELECT payment_status_pk FROM status_keys)),
best AS (
  SELECT s.payment_id, max((v.from_date, v.merchant_pk)) AS b
  FROM sound s JOIN merchant_versions v ON v.merchant_id = s.merchant_id AND s.payment_date BETWEEN v.from_date AND v.to_date
  WHERE rn = 1 GROUP BY 1)
SELECT s.payment_id, coalesce(b.b[2], s.merchant_fk) AS merchant_fk, payment_method_fk, payment_status_fk, payment_date,
       payment_amount, ingestion_date, sys_loading_date
FROM sound s LEFT JOIN best b USING (payment_id) WHERE rn = 1
"""

REPAIR_MERCHANT_VERSIONS_SQL = """
SELECT merchant_pk, merchant_id, merchant_name, address, phone_number, email, from_date,
       CASE WHEN from_date > to_date THEN to_date
            ELSE least(lead(from_date) OVER w - 1, max(to_date) OVER (w ROWS UNBOUNDED PRECEDING)) END AS to_date
FROM merchant_versions WINDOW w AS (PARTITION BY merchant_id, from_date > to_date ORDER BY from_date, merchant_pk)
"""

RESYNC_FACTS_WITH_STAGING_SQL = f"""
WITH due AS ({current_payments_sql('''coalesce(ingestion_date, payment_date) <=
  (SELECT CAST(to_ts AS DATE) FROM load_control WHERE table_name = 'merchants.payments')''')})
SELECT payment_id, merchant_id, payment_method AS method_name, status AS status_name, payment_date, payment_amount FROM due
UNION ALL
SELECT p.payment_id, v.merchant_id, m.payment_method_name, s.payment_status_name, p.payment_date, p.payment_amount
FROM posted_payments p LEFT JOIN merchant_versions v ON p.merchant_fk = v.merchant_pk
LEFT JOIN method_keys m ON p.payment_method_fk = m.payment_method_pk
LEFT JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
WHERE p.payment_id NOT IN (SELECT payment_id FROM due)
"""
