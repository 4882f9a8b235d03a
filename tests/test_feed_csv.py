"""CSV feed staging: field rules, date forms, reasons, and agreement with Python's
csv module on every raw feed line."""

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root
from tallyhouse.sources import feed_csv
from tallyhouse.sources import tables as t

HEADER_P = "payment_id,merchant_id,payment_amount,payment_method,status,payment_date,customer_id,ingestion_date"


def _lines(spark, rows, prefix="payments_"):
    data = [(f"{prefix}000001.csv", i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def test_null_forms_and_text(spark):
    # NULL, empty and "" are null; the text null stays text; blanks in text are kept.
    lines = _lines(spark, [HEADER_P, '1,M1,1.00,NULL,"",2024-01-05,,null', '2,M1 ,2.00,card,Approved,2024-01-05, c ,2024-01-05'])
    parsed = {r["line_no"]: r for r in feed_csv.parse_payment_lines(lines).collect()}
    one = parsed[2]
    assert one["payment_method"] is None and one["status"] is None and one["customer_id"] is None
    assert one["reasons"] == ["bad_date", "missing_required"]
    two = parsed[3]
    assert two["reasons"] == [] and two["merchant_id"] == "M1 " and two["customer_id"] == " c "


def test_date_forms(spark):
    forms = ["2024-01-05", "20240105", "1/5/2024", "2024/01/05", "2024-01-05 00:00:00", " 2024-01-05 "]
    rows = [HEADER_P] + [f"{i},M1,1.00,card,Approved,{f},c,2024-01-06" for i, f in enumerate(forms, 1)]
    good, bad = feed_csv.stage_payments(_lines(spark, rows))
    assert bad.count() == 0
    assert {r[0] for r in good.select("payment_date").collect()} == {dt.date(2024, 1, 5)}
    invalid = _lines(spark, [HEADER_P, "1,M1,1.00,card,Approved,2024-02-30,c,2024-01-06", "2,M1,1.00,card,Approved,31.03.2024,c,"])
    reasons = [r[0] for r in feed_csv.stage_payments(invalid)[1].select("reasons").collect()]
    assert reasons == [["bad_date"], ["bad_date"]]


def test_numbers_lengths_and_field_count(spark):
    rows = [
        HEADER_P,
        "1,M1,100000000.00,card,Approved,2024-01-05,c,2024-01-05",
        "2,M1,12x,card,Approved,2024-01-05,c,2024-01-05",
        "3,M1,1.00,an_extremely_long_method,Approved,2024-01-05,c,2024-01-05",
        "4,M1,1.00,card,Approved,2024-01-05,c",
        '5,M1,"1,50",card,Approved,2024-01-05,c,2024-01-05',
        "x6,M1,1.00,card,Approved,2024-01-05,c,2024-01-05",
        "7,M1, 3.50 ,card,Approved, 2024-01-05,\"c, \"\"vip\"\"\",2024-01-05",
    ]
    got = {r["line_no"]: r["reasons"] for r in feed_csv.parse_payment_lines(_lines(spark, rows)).collect()}
    assert got == {
        2: ["amount_overflow"],
        3: ["bad_number"],
        4: ["too_long"],
        5: ["field_count"],
        6: ["bad_number"],
        7: ["bad_number"],
        8: [],
    }
    good = feed_csv.stage_payments(_lines(spark, rows))[0].where(F.col("line_no") == 8).first()
    assert str(good["payment_amount"]) == "3.50" and good["customer_id"] == 'c, "vip"'


def test_every_line_is_staged_or_refused(spark):
    for folder in ("sf0.01", "odd"):
        lines = t.feed_lines(spark, os.path.join(data_root(), folder))
        for stager, prefix in ((feed_csv.stage_payments, "payments_"), (feed_csv.stage_merchants, "merchants_")):
            good, bad = stager(lines)
            data = feed_csv.data_lines(lines, prefix)
            keys_good = {(r[0], r[1]) for r in good.select("file_name", "line_no").collect()}
            keys_bad = {(r[0], r[1]) for r in bad.select("file_name", "line_no").collect()}
            assert not keys_good & keys_bad
            assert len(keys_good) + len(keys_bad) == data.count()


def test_tokens_agree_with_python_csv(spark):
    lines = t.feed_lines(spark, os.path.join(data_root(), "sf0.01"))
    parsed = feed_csv.parse_payment_lines(lines).collect()
    for r in parsed:
        fields = next(csv.reader([r["line"]]))
        if len(fields) != 8:
            assert r["reasons"] == ["field_count"], r["line"]
            continue
        assert r["reasons"] != ["field_count"], r["line"]
        raw_mid = fields[1]
        expected = None if raw_mid in ("", "NULL") else raw_mid
        assert r["merchant_id"] == expected, r["line"]


def test_quotes_inside_fields_and_very_long_quoted_fields(spark):
    # Lines made up for the test: a bare quote, blanks inside a quoted date, and many doubled quotes.
    long = '"' + '""' * 200_000 + '"'
    lines = [
        ("payments_1.csv", 2, '1,M1,2.50,5" card,Approved,2024-04-01,C1, 2024-04-02 '),
        ("payments_1.csv", 3, '2,M1,2.50,card,Approved," 2024-04-01 ",C1,2024-04-02'),
        ("payments_1.csv", 4, f"3,M1,2.50,{long},Approved,2024-04-01,C1,2024-04-02"),
        ("payments_1.csv", 5, '4,"M,""1""",2.50,card,Approved,2024-04-01,C1,'),
    ]
    table = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in feed_csv.parse_payment_lines(table).collect()}
    assert got[2]["payment_method"] == '5" card' and got[2]["reasons"] == [] and str(got[2]["ingestion_date"]) == "2024-04-02"
    assert got[3]["reasons"] == ["bad_date"]
    assert got[4]["reasons"] == ["too_long"]
    assert got[5]["merchant_id"] == 'M,"1"' and got[5]["ingestion_date"] is None
