"""CSV records with line breaks in quoted fields against Python's csv module. All rows are made up."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import fact_jobs, pipeline
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.csv_records import csv_records
from tallyhouse.sources.feed_csv import read_feed_files


def write_export(path, rows):
    rng = random.Random(2)
    values = ["plain", "with, comma", 'a "quoted" word', "two\nlines", "\n\n", '1,2,"3\n4,5,6', "", '"', "x" * 400]
    with open(path, "w", newline="") as file:
        out = csv.writer(file, lineterminator="\n")
        out.writerow(["a", "b", "c"])
        for i in range(rows):
            out.writerow([i, rng.choice(values), rng.choice(values)])


def records_by_csv_module(path):
    with open(path, newline="") as file:
        return list(csv.reader(file))


def fields(record):
    return next(csv.reader([record + "\n"] if "\n" not in record else record.splitlines(keepends=True)))


def test_one_file_in_many_tasks(spark, tmp_path):
    path = str(tmp_path / "export.csv")
    write_export(path, 3000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        rows = read_feed_files(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [fields(r.line) for r in rows] == records_by_csv_module(path)
    assert {r.file_name for r in rows} == {"export.csv"}


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_any_block_size_gives_the_same_records(spark, tmp_path, block):
    path = str(tmp_path / "export.csv")
    write_export(path, 200)
    text = open(path, newline="").read().split("\n")[:-1]
    lines = spark.createDataFrame([(name, 1 + 3 * i, x) for name in "fg" for i, x in enumerate(text)], "file_name string, line_no bigint, line string")
    rows = csv_records(lines, block).where("file_name = 'g'").orderBy("line_no").collect()
    assert [fields(r.line) for r in rows] == records_by_csv_module(path)


def test_every_record_is_loaded_or_set_aside(spark, tmp_path):
    merchants = 'h,h,h,h,h,h\nM1,Shop,"1 High St\n\nM9,fake,line",555,,2024-01-01\n'
    payments = (
        "h,h,h,h,h,h,h,h\n"
        '1,M1,5.00,card,Approved,2024-01-02,"CUS\n2,M1,7.00,card,Approved,2024-01-02,,2024-01-02",2024-01-02\n'
        "\n"
        "3,M2,x,card,Approved,2024-01-02,,2024-01-02\n"
        '4,M2,6.00,"card",Rejected,1/3/2024,NULL,20240103\n'
    )
    (tmp_path / "merchants.csv").write_text(merchants)
    (tmp_path / "payments.csv").write_text(payments)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    records = read_feed_files(spark, [str(tmp_path / "merchants.csv"), str(tmp_path / "payments.csv")])
    fact_jobs.load_csv_records(wh, records, dt.datetime(2024, 2, 1))
    facts = pipeline.business_facts(wh).orderBy("payment_id").select("payment_id", "merchant_id", "is_placeholder").collect()
    assert [tuple(r) for r in facts] == [(1, "M1", False), (4, "M2", True)]
    assert wh.read("dim_merchant").where("merchant_id = 'M1'").first().address == "1 High St\n\nM9,fake,line"
    refused = wh.read("feed_rejects").select("file_name", "line_no", F.concat_ws(",", "reasons")).collect()
    assert [tuple(r) for r in refused] == [("payments.csv", 5, "bad_number")]
