"""Large inputs are shuffled or computed once, however many steps use them. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tallyhouse.llm.tables import stored
from tallyhouse.operators.facts import date_pairs, resolve_pairs
from tallyhouse.operators.incremental import read_watermark, seed_watermark
from tallyhouse.operators.models import rejection_scores
from tallyhouse.operators.reports import current_payments, latest_payments
from tallyhouse.operators.scd2 import one_day_changes
from tallyhouse.operators.validation import quarantine_payments
from tallyhouse.plans.iterative_jobs import load_day_by_day
from tallyhouse.plans.warehouse import MERCHANT_CHANGE_SCHEMA, Warehouse
from tallyhouse.schema import FACT_SCHEMA, MERCHANT_DIM_SCHEMA, MERCHANT_FEED_SCHEMA, PAYMENT_COLUMNS, PAYMENT_FEED_SCHEMA
from tallyhouse.session import fresh_dir

DAY = dt.date(2024, 3, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def payments(spark, n=40):
    rows = [
        {
            "payment_id": i % (n // 2),
            "merchant_id": f"M{i % 3}",
            "payment_amount": Decimal(i),
            "payment_method": "card",
            "status": "Rejected" if i % 5 == 0 else "Approved",
            "payment_date": DAY + dt.timedelta(days=i % 20),
            "customer_id": f"C{i % 7}",
            "ingestion_date": None if i % 4 == 0 else DAY,
        }
        for i in range(n)
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in PAYMENT_FEED_SCHEMA) for r in rows], PAYMENT_FEED_SCHEMA)


def test_payments_are_dealt_once_for_their_latest_rows(spark):
    rows = payments(spark).union(payments(spark))
    current = current_payments(rows)
    assert plan(current).count("Exchange hashpartitioning") == 1
    assert plan(latest_payments(rows)).count("Exchange hashpartitioning") == 1
    assert {r.versions for r in current.collect()} == {2}
    assert sorted(latest_payments(rows).collect()) == sorted(current.select(*PAYMENT_COLUMNS).collect())


def test_reasons_are_made_for_refused_payments_only(spark):
    filters = [line for line in plan(quarantine_payments(payments(spark))).splitlines() if "Filter" in line]
    assert filters and not any("array_compact" in f or "array(" in f for f in filters)


def test_risk_model_reads_its_source_once(spark):
    path = fresh_dir(spark, "test-payments")
    payments(spark, 400).write.parquet(path)
    scored = rejection_scores(spark.read.parquet(path), DAY + dt.timedelta(days=9))
    assert scored.count() > 0
    assert not any(path in f for f in scored.inputFiles())


def test_wanted_facts_are_computed_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(i):
        made.add(1)
        return i

    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.create_if_missing("fact_payments")
    constant = {"payment_date": F.lit(DAY), "ingestion_date": F.lit(DAY), "sys_loading_date": F.lit(dt.datetime(2024, 3, 2))}
    columns = [constant.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA if f.name != "payment_id"]
    wanted = spark.range(10).select(counted.asNondeterministic()("id").alias("payment_id"), *columns)
    assert wh.replace_changed_dates(wanted) == [DAY]
    assert wh.read_facts().count() == 10
    assert made.value == 10


def test_a_daily_merge_does_not_shuffle_the_dimension(spark):
    version = (1, "A", "a", "1 St", "555", None, DAY, dt.date(2999, 12, 31), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), 0)
    dim = spark.createDataFrame([version], MERCHANT_CHANGE_SCHEMA)
    sent = [("A", "a", "2 St", "555", None, DAY + dt.timedelta(days=1)), ("B", "b", "3 St", "556", None, DAY)]
    changes = one_day_changes(dim, stored(spark.createDataFrame(sent, MERCHANT_FEED_SCHEMA), "sent"), dt.datetime(2024, 4, 5))
    below_first_shuffle = plan(changes).rsplit("Exchange hashpartitioning", 1)[1]
    assert "BroadcastHashJoin [merchant_id" in below_first_shuffle and "LeftSemi" in below_first_shuffle
    assert sorted((r.merchant_id, r.address, r.to_date.year) for r in changes.collect()) == [
        ("A", "1 St", 2024), ("A", "2 St", 2999), ("B", "3 St", 2999)
    ]


def test_daily_fact_loads_write_each_payment_once(spark):
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    for name in ("load_control", "dim_payment_method", "dim_payment_status", "dim_merchant", "fact_payments"):
        wh.create_if_missing(name)
    wh.write_version("load_control", seed_watermark(wh.read("load_control")))
    arrived = [None, *[DAY + dt.timedelta(days=i) for i in range(4)]]
    rows = [(i, "A", Decimal(i), f"method {i}", "Approved", DAY, "C", day) for i, day in enumerate(arrived)]
    load_day_by_day(wh, spark.createDataFrame(rows * 2, PAYMENT_FEED_SCHEMA), dt.datetime(2024, 4, 5))
    written = spark.read.option("recursiveFileLookup", "true").parquet(wh.fact_path)
    assert sorted(r.payment_id for r in written.collect()) == [0, 1, 2, 3, 4]
    reopened = Warehouse(spark, wh.root)
    assert sorted(r.payment_id for r in reopened.read_facts().collect()) == [0, 1, 2, 3, 4]
    assert read_watermark(reopened.read("load_control")) == arrived[-1]
    reopened.replace_fact_dates(reopened.read_facts().where("payment_id = 3"))
    assert [r.payment_id for r in Warehouse(spark, wh.root).read_facts().collect()] == [3]


def test_payments_are_read_once_to_find_their_merchant_versions(spark):
    last, now = DAY + dt.timedelta(days=9), dt.datetime(2024, 3, 1)
    versions = [(key, "M1", "a", "1 St", "555", None, start, last, now, now) for key, start in ((1, DAY), (2, DAY + dt.timedelta(days=5)))]
    dim = stored(spark.createDataFrame(versions, MERCHANT_DIM_SCHEMA), "dim")
    resolved = resolve_pairs(date_pairs(stored(payments(spark), "paid")), dim)
    assert plan(resolved).count("FileScan parquet") == 2
    found = {(r.merchant_id, (r.payment_date - DAY).days): r.merchant_fk for r in resolved.collect()}
    assert len(found) == resolved.count()
    assert all(key == (-1 if m != "M1" or day > 9 else 2 if day >= 5 else 1) for (m, day), key in found.items())
    assert set(found.values()) == {-1, 1, 2}
