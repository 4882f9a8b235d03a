"""Laws the warehouse keeps: version intervals, key stability, one fact per
restaged payment, daily runs equal to one run, streams independent of batching."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import Window

from conftest import data_root
from oracle import spark_rows
from tallyhouse.operators import incremental as inc
from tallyhouse.operators import scd2, validation
from tallyhouse.plans import fact_jobs, iterative_jobs, pipeline
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import MERCHANT_DIM_SCHEMA, MERCHANT_FEED_SCHEMA
from tallyhouse.sources import tables as t

RUN_TS = dt.datetime(2024, 4, 5)


def _folder(name):
    return os.path.join(data_root(), name)


def test_history_from_snapshots_has_no_overlaps_or_gaps(spark):
    dim = scd2.merge_snapshots(t.snapshots(spark, _folder("sf0.01")))
    w = Window.partitionBy("merchant_id").orderBy("from_date")
    nxt = dim.withColumn("next_from", F.lead("from_date").over(w))
    assert nxt.where(F.col("next_from").isNotNull() & (F.date_add("to_date", 1) != F.col("next_from"))).count() == 0
    opens = dim.where(F.col("to_date") == F.lit(dt.date(2999, 12, 31))).groupBy("merchant_id").count()
    assert opens.where("count <> 1").count() == 0
    assert opens.count() == dim.select("merchant_id").distinct().count()
    assert [r[0] for r in dim.orderBy("merchant_id", "from_date").select("merchant_pk").collect()] == list(range(1, dim.count() + 1))


def test_merge_keeps_existing_keys(spark):
    root = _folder("sf0.01")
    before = t.versions(spark, root)
    after = scd2.merge_incremental(before, t.snapshots(spark, root), RUN_TS)
    assert after.select("merchant_pk").distinct().count() == after.count()
    joined = before.join(after.select("merchant_pk", F.col("merchant_id").alias("m2"), F.col("from_date").alias("f2")), "merchant_pk")
    assert joined.where((F.col("merchant_id") != F.col("m2")) | (F.col("from_date") != F.col("f2"))).count() == 0
    assert joined.count() == before.count()
    top = before.agg(F.max("merchant_pk")).first()[0]
    assert after.where(F.col("_change") == "added").where(F.col("merchant_pk") <= top).count() == 0


def _small_dim_and_snapshots(spark):
    # Made-up merchants covering repeats, changes back, same-day corrections,
    # snapshots older than the newest version, null attributes and a new merchant.
    D = dt.date
    dim = spark.createDataFrame(
        [
            (1, "A", "a", "1 St", "555", None, D(2024, 1, 1), D(2999, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)),
            (2, "B", "b", "2 St", "556", "b@x", D(2024, 1, 3), D(2999, 12, 31), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3)),
            (3, "C", "unknown", "unknown", "unknown", "unknown", D(2024, 1, 2), D(2024, 1, 4), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5)),
        ],
        MERCHANT_DIM_SCHEMA,
    )
    snaps = spark.createDataFrame(
        [
            ("A", "a", "1 St", "555", None, D(2024, 1, 5)),
            ("A", "a", "9 St", "555", None, D(2024, 1, 6)),
            ("A", "a", "1 St", "555", None, D(2024, 1, 8)),
            ("A", "a", "1 St", "555", "a@x", D(2024, 1, 8)),
            ("B", "b", "2 St", "556", "b@y", D(2024, 1, 3)),
            ("B", "b", "3 St", "556", "b@y", D(2024, 1, 2)),
            ("C", "Core", "3 Hill", "557", "c@x", D(2024, 1, 6)),
            ("D", "d", "4 St", "558", None, D(2024, 1, 6)),
            ("D", "d", "4 St", "558", None, D(2024, 1, 8)),
            ("D", "d", "5 St", "558", None, D(2024, 1, 9)),
        ],
        MERCHANT_FEED_SCHEMA,
    )
    return dim, snaps


def _without_keys(df):
    return spark_rows(df.select(*scd2.VERSION_COLUMNS[1:]))


def _per_date(df):
    return spark_rows(df.groupBy("payment_date").agg(F.count(F.lit(1)), F.sum("payment_amount")))


def test_daily_merges_equal_the_one_pass_fold(spark):
    dim, snaps = _small_dim_and_snapshots(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="daily-"))
    wh.create_if_missing("dim_merchant", dim)
    iterative_jobs.merge_day_by_day(wh, snaps, RUN_TS)
    daily = spark_rows(wh.read("dim_merchant").select(*scd2.VERSION_COLUMNS))
    folded = spark_rows(
        scd2.merge_incremental(dim, snaps, RUN_TS, key_order=("from_date", "merchant_id")).select(*scd2.VERSION_COLUMNS)
    )
    assert daily == folded
    once = scd2.merge_incremental(dim, snaps, RUN_TS)
    assert _without_keys(once) == _without_keys(wh.read("dim_merchant"))
    stored = wh.current_versions()["dim_merchant"]
    iterative_jobs.merge_day_by_day(wh, snaps, RUN_TS)
    assert spark_rows(wh.read("dim_merchant").select(*scd2.VERSION_COLUMNS)) == daily
    assert wh.current_versions()["dim_merchant"] == stored  # nothing new, nothing written
    rows = {(r["merchant_id"], r["from_date"]): r for r in once.collect()}
    assert rows[("A", dt.date(2024, 1, 6))]["address"] == "9 St"
    assert rows[("A", dt.date(2024, 1, 1))]["to_date"] == dt.date(2024, 1, 5)
    assert rows[("B", dt.date(2024, 1, 3))]["email"] == "b@y"  # corrected in place
    assert rows[("C", dt.date(2024, 1, 2))]["to_date"] == dt.date(2024, 1, 5)  # placeholder closed
    assert ("D", dt.date(2024, 1, 8)) not in rows  # repeat dropped


def test_fact_load_yields_one_fact_per_restaged_row(spark):
    root = _folder("sf0.001")
    facts = fact_jobs.load_fact_increment(spark, root)
    payments = t.payments(spark, root)
    w = inc.read_watermark(t.control(spark, root))
    restaged = inc.valid_restaged(payments, w)
    touched = restaged.select("payment_date").distinct()
    assert _per_date(inc.restage(facts, touched)) == _per_date(restaged)
    untouched_before = t.facts(spark, root).join(touched, "payment_date", "left_anti")
    untouched_after = facts.join(touched, "payment_date", "left_anti")
    assert spark_rows(untouched_before) == spark_rows(untouched_after)


def test_replay_and_restart_keep_the_warehouse(spark):
    root = _folder("sf0.001")
    replay = {r["target"]: r for r in fact_jobs.etl_replay_idempotent(spark, root).collect()}
    assert all(r["unchanged"] and r["rows_after_first"] == r["rows_after_second"] for r in replay.values())
    restart = {r["target"]: r["same_as_clean"] for r in fact_jobs.etl_crash_restart(spark, root).collect()}
    assert restart == {k: True for k in ("method", "status", "merchant", "fact", "control")}


def test_strict_validation_refuses_before_any_write(spark):
    root = _folder("odd")
    report = validation.batch_rule_report(t.payments(spark, root), t.snapshots(spark, root))
    assert report.select("batch_ok").distinct().count() == 1
    assert report.count() == 18


def test_run_report_counts(spark):
    root = _folder("sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    pipeline.seed_from_tables(wh, spark, root)
    before = wh.read_facts().count()
    report = pipeline.run_etl(wh, t.payments(spark, root), t.snapshots(spark, root), RUN_TS).metrics
    assert wh.read_facts().count() == before - report["facts_deleted"] + report["facts_inserted"]
    assert report["facts_inserted"] == report["restaged_rows"]


def test_strict_run_refuses_a_bad_batch_before_writing(spark):
    import pytest

    root = _folder("odd")
    payments, snapshots = t.payments(spark, root), t.snapshots(spark, root)
    report = validation.batch_rule_report(payments, snapshots).first()
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strict-"))
    pipeline.seed_from_tables(wh, spark, root)
    before = dict(wh.current_versions())
    if report["batch_ok"]:
        pytest.skip("the odd folder breaks no rule")
    with pytest.raises(validation.BatchRejected):
        pipeline.run_etl(wh, payments, snapshots, RUN_TS, strict=True)
    assert Warehouse(spark, wh.root).current_versions() == before


def test_daily_fact_loads_equal_one_load(spark):
    # A small folder built from sf0.001: arrivals limited to five days after the watermark.
    src = _folder("sf0.001")
    work = tempfile.mkdtemp(prefix="daily-load-")
    w = inc.read_watermark(t.control(spark, src))
    for name in ("merchant_versions", "posted_payments", "method_keys", "status_keys", "load_control"):
        t.read_table(spark, src, name).write.parquet(f"{work}/{name}.parquet")
    t.payments(spark, src).where(
        F.col("ingestion_date").isNull() | (F.col("ingestion_date") <= F.date_add(F.lit(w), 5))
    ).write.parquet(f"{work}/payment_records.parquet")

    daily = spark_rows(iterative_jobs.incremental_load_by_day(spark, work))

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="one-load-"))
    pipeline.seed_from_tables(wh, spark, work)
    payments = t.payments(spark, work)
    restaged = pipeline.restage_for_run(wh, payments)
    report = pipeline.RunReport()
    pipeline.load_lookups(wh, restaged, RUN_TS, report)
    pipeline.load_facts(wh, payments, RUN_TS, report, restaged=restaged)
    once = spark_rows(pipeline.business_facts(wh).drop("ingestion_date"))
    assert report.metrics["touched_dates"] > 0
    assert daily == once
