"""Day-by-day replays: the merchant merge and the fact load applied one ingestion
day at a time, as daily runs would, ending in the same state as one run.

Each step writes its tables (a new dimension version, replaced fact partitions,
the advanced watermark) and the next step reads them back, so every step's plan
starts from stored files and the lineage never grows with the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored
from tallyhouse.operators import facts as fx
from tallyhouse.operators import incremental as inc
from tallyhouse.operators import scd2, validation
from tallyhouse.operators.keys import max_key, number_rows
from tallyhouse.plans import pipeline
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import cut_lineage, fresh_dir
from tallyhouse.sources import tables as t

DEFAULT_RUN_TS = dt.datetime(2024, 4, 5)


# After so many days the small files of the change sets are written together.
COMPACT_AFTER = 40


def merge_day_by_day(wh: Warehouse, snapshots: DataFrame, run_ts: dt.datetime) -> None:
    """Apply valid snapshots to the stored dimension one ingestion day at a time, as separate daily runs would.

    A day's run writes only the versions that it adds or changes, beside the dimension; the next one reads both.
    At the end they become one table again, and new versions get their keys in the order of the days. A run that was cut short is completed by the next: what its days wrote
    is taken in first, and a day applied twice changes nothing.

    A snapshot dated before its merchant's newest stored version is ignored by
    every step, so such snapshots are dropped first and only the remaining days
    become steps (days without snapshots would change nothing).
    """
    if not wh.create_if_missing("merchant_changes"):
        _take_in_changes(wh, run_ts)
    base = wh.read("dim_merchant")
    newest = scd2.newest_versions(base).select("merchant_id", "n_from")
    relevant = scd2.reduce_snapshots(snapshots).join(newest, "merchant_id", "left").where(
        F.col("n_from").isNull() | (F.col("ingestion_date") >= F.col("n_from"))
    )
    relevant, staged = relevant.drop("n_from"), fresh_dir(wh.spark, "snapshots-by-day")
    relevant.hint("rebalance", "ingestion_date").write.partitionBy("ingestion_date").parquet(staged)
    reader = wh.spark.read.schema(relevant.schema).option("basePath", staged)
    by_day = reader.parquet(staged)
    days = [r["ingestion_date"] for r in by_day.select("ingestion_date").distinct().orderBy("ingestion_date").collect()]
    sent = by_day.select("merchant_id").distinct()
    concerned = cut_lineage(base.join(sent, "merchant_id", "left_semi").withColumn("step", F.lit(0).cast("bigint")))
    for step, day in enumerate(days, 1):
        stored = concerned.unionByName(wh.read("merchant_changes"))
        # Read from its own folder, a day is known to be small, and the versions need not be shuffled to meet it.
        changes = scd2.one_day_changes(stored, reader.parquet(f"{staged}/ingestion_date={day}"), run_ts)
        wh.add_rows("merchant_changes", changes.withColumn("step", F.lit(step)), run_ts)
        if step % COMPACT_AFTER == 0:
            wh.write_version("merchant_changes", wh.read("merchant_changes").hint("rebalance"), run_ts)
    _take_in_changes(wh, run_ts)


def _take_in_changes(wh: Warehouse, run_ts: dt.datetime) -> None:
    """Write the dimension with its change sets as one table, and empty them in the same step."""
    changes = wh.read("merchant_changes")
    if not changes.isEmpty():
        with wh.one_commit():
            wh.write_version("dim_merchant", scd2.with_changes(wh.read("dim_merchant"), changes), run_ts)
            wh.write_version("merchant_changes", changes.limit(0), run_ts)


def scd2_batch_by_batch(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The merchant dimension after applying staged snapshots one day at a time."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    pipeline.seed_from_tables(wh, spark, root)
    merge_day_by_day(wh, t.snapshots(spark, root), run_ts)
    return wh.read("dim_merchant").select(*scd2.VERSION_COLUMNS)


def load_day_by_day(wh: Warehouse, payments: DataFrame, run_ts: dt.datetime) -> None:
    """Run the fact load once per arrival day after the watermark, each time with
    staging limited to rows that had arrived by then (or carry no arrival day).

    Day d's run sees new rows exactly when some valid row arrived on d, and its
    high mark is then d, so the list of arrival days drives the loop; days without
    arrivals would change nothing and are skipped. The keys of a payment don't depend
    on the day of the run, so they are resolved once, and stored by the day whose run
    is the first to load the payment. A day's run then adds its new members, replaces
    the dates that no earlier day touched, adds the day's arrivals to the others, whose
    rows are loaded already, and moves the watermark.
    """
    w = inc.read_watermark(wh.read("load_control"))
    arrived = validation.valid_payments(payments).where(inc.is_new(w))
    runs = cut_lineage(arrived.select(F.col("ingestion_date").alias("run_day"), "payment_date").distinct())  # pairs of calendar days
    dates: dict[dt.date, list[dt.date]] = {}
    for r in runs.orderBy("run_day").collect():
        dates.setdefault(r["run_day"], []).append(r["payment_date"])
    restaged = stored(_with_run_day(payments, runs), "restaged-payments")

    members = {
        "dim_payment_method": _members_by_day(
            wh.read("dim_payment_method"), restaged, "payment_method", "payment_method_pk", "payment_method_name"
        ),
        "dim_payment_status": _members_by_day(
            wh.read("dim_payment_status"), restaged, "status", "payment_status_pk", "payment_status_name"
        ),
    }
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    members = {name: rows.withColumn("sys_loading_date", stamp) for name, rows in members.items()}
    dim = wh.read("dim_merchant")
    pairs = cut_lineage(fx.resolve_pairs(fx.date_pairs(restaged), dim))
    spans = fx.unmatched_spans(pairs)
    placeholders = cut_lineage(fx.placeholder_rows(dim, spans, _first_run(restaged, "merchant_id")))
    if not placeholders.where(~F.col("is_new")).isEmpty():
        wh.write_version("dim_merchant", fx.apply_placeholders(dim, placeholders.where(~F.col("is_new")), run_ts), run_ts)
    new = placeholders.where("is_new")
    members["dim_merchant"] = fx.apply_placeholders(dim.limit(0), new, run_ts).join(new.select("merchant_pk", "run_day"), "merchant_pk")
    members = {name: wh.stage_by_date(rows, "run_day") for name, rows in members.items()}

    whole_dim = dim.unionByName(members["dim_merchant"].drop("run_day"))
    resolved = fx.resolve_pairs(pairs.drop("merchant_fk"), fx.apply_placeholders(whole_dim, placeholders.where(~F.col("is_new")), run_ts))
    lookups = [
        wh.read(name).unionByName(members[name].drop("run_day")) for name in ("dim_payment_method", "dim_payment_status")
    ]
    keyed = wh.stage_by_date(fx.attach_keys(restaged, resolved, *lookups), "run_day")
    due = {name: {r["run_day"] for r in rows.select("run_day").distinct().collect()} for name, rows in members.items()}
    loaded: set[dt.date] = set()
    for day, touched in dates.items():
        of_day = F.col("run_day") == F.lit(day)
        for name, rows in members.items():
            if day in due[name]:
                wh.add_rows(name, rows.where(of_day).drop("run_day"), run_ts)
        with wh.one_commit():
            wh.replace_fact_dates(fx.fact_rows(keyed.where(of_day), run_ts), written_at=run_ts, filled=touched, growing=loaded)
            wh.write_version("load_control", inc.advance_watermark(wh.read("load_control"), day), run_ts)
        loaded.update(touched)


def _with_run_day(payments: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct valid payments on the dates of ``runs``, with ``run_day``: the day whose run is the first to load the row.

    That is the day it arrived, or the first run that touches its date if it was there before.
    """
    first = runs.groupBy("payment_date").agg(F.min("run_day").alias("run_day"))
    restaged = validation.distinct_valid_payments(inc.restage(payments, first.select("payment_date")))
    return restaged.join(F.broadcast(first), "payment_date").withColumn("run_day", F.greatest("run_day", "ingestion_date"))


def _first_run(restaged: DataFrame, key: str) -> DataFrame:
    """``(key, run_day)``: the first day whose run loads a row with that ``key``."""
    return restaged.groupBy(key).agg(F.min("run_day").alias("run_day"))


def _members_by_day(lookup: DataFrame, restaged: DataFrame, column: str, key: str, name: str) -> DataFrame:
    """New members of a lookup with their keys and the day whose run adds them; a later day's keys are larger."""
    new = _first_run(restaged, column).withColumnRenamed(column, name).join(lookup, name, "left_anti")
    return number_rows(new, ["run_day", name], max_key(lookup, key), key)


def incremental_load_by_day(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The fact table, in business form, after daily fact loads from the watermark."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    pipeline.seed_from_tables(wh, spark, root)
    load_day_by_day(wh, t.payments(spark, root), run_ts)
    return pipeline.business_facts(wh).drop("ingestion_date")

