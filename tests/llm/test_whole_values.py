"""Statistics and ranks that read whole texts and names. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from tallyhouse.llm.hilbert_shards import curve_shards
from tallyhouse.llm.rule_classifier import text_statistics


def test_repetition_after_the_opening_counts(spark):
    fresh = [f"w{i}" for i in range(50)]
    texts = {
        " ".join(fresh): 1.0,
        " ".join(fresh + ["again"] * 150): 53 / 200,
        " ".join(["menu"] * 50 + fresh * 3): 151 / 200,
        " ".join(fresh + ["end"] * 10): 51 / 60,
        "": 0.0,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select("text", text_statistics(F.col("text"))["distinct_nearby"].alias("share")).collect()
    assert {r["text"]: r["share"] for r in got} == pytest.approx(texts)


def test_names_with_a_common_start_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, f"common-crawl-{2017 + rng.randrange(8)}") for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string")
    got = curve_shards(table, [F.col("source")], 16, ["doc_id"])
    assert got.columns == ["doc_id", "source", "slot", "shard"]
    sources = got.groupBy("shard").agg(F.count_distinct("source").alias("n")).collect()
    assert len(sources) == 16 and max(r["n"] for r in sources) <= 2
