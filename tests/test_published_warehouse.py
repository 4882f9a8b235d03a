"""SQL by table name, placement by merchant, and warehouses that change only where they must."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_root
from tallyhouse.plans import catalog, pipeline, repair_jobs
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import tables as t

RUN_TS = dt.datetime(2024, 4, 5)


def seeded(spark, tmp_path, name="sf0.001"):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    root = os.path.join(data_root(), name)
    pipeline.seed_from_tables(wh, spark, root)
    return wh, root


def test_joining_published_facts_and_merchants_moves_neither(spark, tmp_path):
    wh, root = seeded(spark, tmp_path)
    pipeline.init_warehouse(wh)
    catalog.publish(wh)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.sql("SELECT * FROM merchants.fact_payments f JOIN merchants.dim_merchant v ON f.merchant_fk = v.merchant_pk")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan

    count = "SELECT count(*) FROM merchants.fact_payments"
    old = spark.sql(count).first()[0]
    assert old == t.facts(spark, root).count()
    report = pipeline.run_etl(wh, t.payments(spark, root), t.snapshots(spark, root), RUN_TS).metrics
    catalog.publish(wh)
    assert spark.sql(count).first()[0] == old - report["facts_deleted"] + report["facts_inserted"]
    assert spark.sql("SELECT count(*) FROM mrr_merchants.payments").first()[0] == t.payments(spark, root).count()


def test_repairs_change_nothing_when_run_again(spark, tmp_path):
    wh, root = seeded(spark, tmp_path, "odd")
    assert repair_jobs.repair_versions(wh, RUN_TS)
    assert repair_jobs.repair_versions(wh, RUN_TS + dt.timedelta(1)) == []
    assert wh.read("dim_merchant").where(F.col("data_modified") == F.lit(RUN_TS + dt.timedelta(1)).cast("timestamp_ntz")).count() == 0
    assert repair_jobs.repair_facts(wh)
    assert repair_jobs.repair_facts(wh) == []
    payments = t.payments(spark, root)
    assert repair_jobs.resync_facts(wh, payments, RUN_TS)
    assert repair_jobs.resync_facts(wh, payments, RUN_TS) == []
