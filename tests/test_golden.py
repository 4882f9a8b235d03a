"""Hand-worked three-load scenario: CSV drops in, warehouse state and KPIs out.

The merchants and payments below are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import kpi
from tallyhouse.operators.reports import merchant_exists
from tallyhouse.plans import pipeline
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import MERCHANT_COLUMNS, PAYMENT_COLUMNS
from tallyhouse.sources import feed_csv

MERCHANTS_1 = """merchant_id,merchant_name,address,phone_number,email,ingestion_date
A,Acme,1 Main St,555-0001,a@example.com,2024-01-01
B,Bolt,2 Side St,555-0002,NULL,2024-01-01
"""
PAYMENTS_1 = """payment_id,merchant_id,payment_amount,payment_method,status,payment_date,customer_id,ingestion_date
1,A,10.00,card,Approved,2024-01-02,c1,2024-01-02
2,A,20.50,card,Rejected,2024-01-03,c2,2024-01-03
3,B,5.25,transfer,Approved,2024-01-03,,2024-01-03
4,C,7.00,card,Rejected,2024-01-02,c3,2024-01-04
"""
MERCHANTS_2 = """merchant_id,merchant_name,address,phone_number,email,ingestion_date
A,Acme,"9 New St, Unit 2",555-0001,a@example.com,2024-01-08
B,Bolt,2 Side St,555-0002,b@example.com,2024-01-08
C,Core,3 Hill Rd,555-0003,c@example.com,2024-01-08
D,Dune,4 Sand Rd,555-0004,d@example.com,2024-01-08
"""
PAYMENTS_2 = """payment_id,merchant_id,payment_amount,payment_method,status,payment_date,customer_id,ingestion_date
1,A,10.00,card,Approved,2024-01-02,c1,2024-01-02
2,A,20.50,card,Rejected,2024-01-03,c2,2024-01-03
3,B,6.25,transfer,Approved,2024-01-03,,2024-01-09
4,C,7.00,card,Rejected,2024-01-02,c3,2024-01-04
5,A,30.00,wallet,Approved,2024-01-07,c1,2024-01-09
6,A,40.00,card,Rejected,2024-01-08,c2,2024-01-09
7,C,8.00,card,Approved,2024-01-11,c3,2024-01-11
"""

D = dt.date


def _feeds(spark, folder, merchants, payments):
    with open(os.path.join(folder, "merchants_000001.csv"), "w") as f:
        f.write(merchants)
    with open(os.path.join(folder, "payments_000001.csv"), "w") as f:
        f.write(payments)
    lines = feed_csv.read_feed_files(spark, [os.path.join(folder, n) for n in ("merchants_000001.csv", "payments_000001.csv")])
    good_p, bad_p = feed_csv.stage_payments(lines)
    good_m, bad_m = feed_csv.stage_merchants(lines)
    assert bad_p.count() == 0 and bad_m.count() == 0
    return good_p.select(*PAYMENT_COLUMNS), good_m.select(*MERCHANT_COLUMNS)


@pytest.fixture(scope="module")
def loads(spark):
    work = tempfile.mkdtemp(prefix="golden-")
    wh = Warehouse(spark, os.path.join(work, "wh"))
    states = []
    for i, (m, p) in enumerate([(MERCHANTS_1, PAYMENTS_1), (MERCHANTS_2, PAYMENTS_2), (MERCHANTS_2, PAYMENTS_2)]):
        folder = os.path.join(work, f"drop{i}")
        os.makedirs(folder)
        payments, merchants = _feeds(spark, folder, m, p)
        report = pipeline.run_etl(wh, payments, merchants, dt.datetime(2024, 1, 4 + 7 * i, 6))
        states.append(
            dict(
                report=report.metrics,
                methods=sorted((r[0], r[1]) for r in wh.read("dim_payment_method").select("payment_method_name", "payment_method_pk").collect()),
                statuses=sorted((r[0], r[1]) for r in wh.read("dim_payment_status").select("payment_status_name", "payment_status_pk").collect()),
                dim=sorted(
                    tuple(r)
                    for r in wh.read("dim_merchant")
                    .select("merchant_pk", "merchant_id", "from_date", "to_date", "merchant_name", "email", "data_modified")
                    .collect()
                ),
                facts=sorted(tuple(r) for r in wh.read_facts().select("payment_id", "merchant_fk", "payment_date", "payment_amount").collect()),
                control=[tuple(r) for r in wh.read("load_control").select("from_ts", "to_ts").collect()],
            )
        )
    return wh, states


def test_first_load(loads):
    _, states = loads
    s = states[0]
    assert s["methods"] == [("card", 1), ("transfer", 2)]
    assert s["statuses"] == [("Approved", 1), ("Rejected", 2)]
    assert [(r[0], r[1], r[2], r[3]) for r in s["dim"]] == [
        (1, "A", D(2024, 1, 1), D(2999, 12, 31)),
        (2, "B", D(2024, 1, 1), D(2999, 12, 31)),
        (3, "C", D(2024, 1, 2), D(2024, 1, 2)),
    ]
    assert s["dim"][2][4] == "unknown"
    assert [f[:2] for f in s["facts"]] == [(1, 1), (2, 1), (3, 2), (4, 3)]
    assert s["control"] == [(dt.datetime(2000, 1, 1), dt.datetime(2024, 1, 4))]


def test_second_load(loads):
    _, states = loads
    s = states[1]
    assert ("wallet", 3) in s["methods"]
    assert [(r[0], r[1], r[2], r[3]) for r in s["dim"]] == [
        (1, "A", D(2024, 1, 1), D(2024, 1, 7)),
        (2, "B", D(2024, 1, 1), D(2024, 1, 7)),
        (3, "C", D(2024, 1, 2), D(2024, 1, 7)),
        (4, "A", D(2024, 1, 8), D(2999, 12, 31)),
        (5, "B", D(2024, 1, 8), D(2999, 12, 31)),
        (6, "C", D(2024, 1, 8), D(2999, 12, 31)),
        (7, "D", D(2024, 1, 8), D(2999, 12, 31)),
    ]
    assert [f[:2] for f in s["facts"]] == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 1), (6, 4), (7, 6)]
    assert s["report"]["facts_deleted"] == 2 and s["report"]["facts_inserted"] == 5
    assert s["report"]["touched_dates"] == 4
    assert s["control"] == [(dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 11))]


def test_replay_changes_nothing(loads):
    _, states = loads
    for key in ("methods", "statuses", "dim", "facts", "control"):
        assert states[2][key] == states[1][key], key
    assert states[2]["report"]["facts_inserted"] == 0


def test_kpis_after_second_load(spark, loads):
    wh, _ = loads
    card = kpi.merchant_scorecard(wh.read_facts(), wh.read("dim_merchant"), wh.read("dim_payment_status"), D(2024, 1, 10))
    got = {r[0]: (r[1], str(r[2]), r[3], str(r[4])) for r in card.select(
        "merchant_id", "payments_count", "payments_amount", "rejected_payments_count", "rejected_payments_amount").collect()}
    assert got == {
        "A": (3, "90.50", 2, "60.50"),
        "B": (1, "6.25", 0, "0.00"),
        "C": (1, "8.00", 0, "0.00"),
        "D": (0, "0.00", 0, "0.00"),
    }
    asked = spark.createDataFrame([("Z",), ("A",)], "merchant_id string")
    found = {r[0]: r[1] for r in merchant_exists(asked, wh.read("dim_merchant")).collect()}
    assert found == {"Z": False, "A": True}


def test_rejected_kpis_are_zero_without_rejected_status(spark, loads):
    wh, _ = loads
    statuses = wh.read("dim_payment_status").withColumn(
        "payment_status_name", F.when(F.col("payment_status_name") == "Rejected", "rejected").otherwise(F.col("payment_status_name"))
    )
    card = kpi.merchant_scorecard(wh.read_facts(), wh.read("dim_merchant"), statuses, D(2024, 1, 10))
    assert card.agg(F.sum("rejected_payments_count")).first()[0] == 0


HEADER_ONLY_M = "merchant_id,merchant_name,address,phone_number,email,ingestion_date\n"
HEADER_ONLY_P = "payment_id,merchant_id,payment_amount,payment_method,status,payment_date,customer_id,ingestion_date\n"
DELTA_P = HEADER_ONLY_P + "3,B,9.99,transfer,Approved,2024-01-03,,2024-01-06\n"


def test_header_only_and_delta_only_files(spark):
    work = tempfile.mkdtemp(prefix="edges-")
    wh = Warehouse(spark, os.path.join(work, "wh"))
    drops = [(MERCHANTS_1, PAYMENTS_1), (HEADER_ONLY_M, HEADER_ONLY_P), (HEADER_ONLY_M, DELTA_P)]
    states = []
    for i, (m, p) in enumerate(drops):
        folder = os.path.join(work, f"drop{i}")
        os.makedirs(folder)
        payments, merchants = _feeds(spark, folder, m, p)
        pipeline.run_etl(wh, payments, merchants, dt.datetime(2024, 1, 5 + i, 6))
        states.append(
            (
                sorted(tuple(r) for r in wh.read_facts().collect()),
                [tuple(r) for r in wh.read("load_control").select("from_ts", "to_ts").collect()],
            )
        )
    # Header-only files: no new facts and the watermark stays.
    assert states[1] == states[0]
    # A delta-only file replaces its whole date: 2024-01-03 now holds only payment 3.
    facts = {(r[0], r[4]): r for r in states[2][0]}
    on_third = sorted(k[0] for k in facts if k[1] == D(2024, 1, 3))
    assert on_third == [3]
    assert str(facts[(3, D(2024, 1, 3))][5]) == "9.99"
    # Loaded facts carry the day of their run; untouched dates keep theirs.
    assert facts[(3, D(2024, 1, 3))][6] == D(2024, 1, 7)
    assert facts[(1, D(2024, 1, 2))][6] == D(2024, 1, 5)
    assert states[2][1] == [(dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 6))]
