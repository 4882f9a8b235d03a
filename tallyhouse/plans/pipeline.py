"""One warehouse run: stage, validate, load lookups and merchant versions, load the
facts of touched dates, advance the watermark.

Write order is the recovery plan: dimensions, then placeholders, then facts, then
the watermark, which becomes current together with the facts. A run stopped anywhere
before that is simply run again with the same inputs: it finds the same new rows and
touched dates, the merges are idempotent, and the touched dates are replaced whole.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import is_placeholder
from tallyhouse.operators import facts as fx
from tallyhouse.operators import incremental as inc
from tallyhouse.operators import lookups, scd2, validation
from tallyhouse.operators.joins import hot_keys, lookup_join
from tallyhouse.plans.warehouse import FACT_TABLE, Warehouse
from tallyhouse.schema import MERCHANT_DIM_COLUMNS
from tallyhouse.session import cut_lineage
from tallyhouse.sources import tables as t

METRIC_NAMES = (
    "payment_rows_quarantined",
    "merchant_rows_quarantined",
    "new_rows",
    "touched_dates",
    "restaged_rows",
    "methods_added",
    "statuses_added",
    "merchant_versions_added",
    "merchant_versions_changed",
    "placeholders_added",
    "placeholders_widened",
    "facts_deleted",
    "facts_inserted",
)


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a given step (used to rehearse recovery)."""


@dataclass
class RunReport:
    metrics: dict[str, int] = field(default_factory=lambda: {m: 0 for m in METRIC_NAMES})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(k, int(self.metrics.get(k, 0))) for k in METRIC_NAMES], "metric string, value bigint")


def seed_from_tables(wh: Warehouse, spark: SparkSession, data_root: str) -> None:
    """Create a warehouse whose state is the one earlier loads left in ``data_root``.

    All tables are registered where they are: none is ever written in place.
    """
    for name, source in (
        ("load_control", "load_control"),
        ("dim_payment_method", "method_keys"),
        ("dim_payment_status", "status_keys"),
        ("dim_merchant", "merchant_versions"),
        (FACT_TABLE, "posted_payments"),
    ):
        wh.adopt(name, t.table_path(data_root, source))


def init_warehouse(wh: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Create every table that is missing and seed the watermark row if absent.

    Existing tables and rows are never changed; running it again does nothing.
    """
    for name in (
        "staging_payments",
        "staging_merchants",
        "load_control",
        "dim_payment_method",
        "dim_payment_status",
        "dim_merchant",
        FACT_TABLE,
    ):
        wh.create_if_missing(name)
    control = wh.read("load_control")
    seeded = inc.seed_watermark(control, now=now)
    if seeded is not control:
        wh.write_version("load_control", seeded)
    return wh.read("load_control")


def stage_feeds(wh: Warehouse, payments: DataFrame, merchants: DataFrame, report: RunReport):
    """Overwrite staging with both feeds, quarantine rule breakers, return valid rows."""
    wh.write_version("staging_payments", payments)
    wh.write_version("staging_merchants", merchants)
    staged_p, staged_m = wh.read("staging_payments"), wh.read("staging_merchants")
    wh.write_version("quarantine_payments", validation.quarantine_payments(staged_p))
    wh.write_version("quarantine_merchants", validation.quarantine_snapshots(staged_m))
    q = wh.read("quarantine_payments").count(), wh.read("quarantine_merchants").count()
    report.metrics["payment_rows_quarantined"], report.metrics["merchant_rows_quarantined"] = q
    return validation.valid_payments(staged_p), validation.valid_snapshots(staged_m)


def load_lookups(wh: Warehouse, restaged: DataFrame, run_ts: dt.datetime, report: RunReport) -> None:
    """Append new method and status names; write a new version only when names were added.

    One job first tells whether either lookup lacks a name; only then are the new
    members numbered and written.
    """
    methods, statuses = wh.read("dim_payment_method"), wh.read("dim_payment_status")
    missing = (
        restaged.select(F.col("payment_method").alias("name"), F.lit("m").alias("kind"))
        .union(restaged.select(F.col("status").alias("name"), F.lit("s").alias("kind")))
        .where(F.col("name").isNotNull())
        .distinct()
        .join(
            methods.select(F.col("payment_method_name").alias("name"), F.lit("m").alias("kind")).union(
                statuses.select(F.col("payment_status_name").alias("name"), F.lit("s").alias("kind"))
            ),
            ["name", "kind"],
            "left_anti",
        )
    )
    kinds = {r["kind"] for r in missing.select("kind").distinct().collect()}
    for table, lookup, loader, metric, kind in (
        ("dim_payment_method", methods, lookups.load_methods, "methods_added", "m"),
        ("dim_payment_status", statuses, lookups.load_statuses, "statuses_added", "s"),
    ):
        if kind not in kinds:
            report.metrics[metric] = 0
            continue
        updated = loader(lookup, restaged, run_ts).cache()
        report.metrics[metric] = updated.where("is_new").count()
        wh.write_version(table, updated.drop("is_new"), run_ts)
        updated.unpersist()


def merge_merchants(wh: Warehouse, snapshots: DataFrame, run_ts: dt.datetime, report: RunReport) -> None:
    """SCD2-merge staged snapshots; write a new version only when something changed."""
    merged = scd2.merge_incremental(wh.read("dim_merchant"), snapshots, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["_change"]: r["n"] for r in merged.groupBy("_change").agg(F.count(F.lit(1)).alias("n")).collect()}
    report.metrics["merchant_versions_added"] = counts.get("added", 0)
    report.metrics["merchant_versions_changed"] = counts.get("closed", 0) + counts.get("corrected", 0)
    if report.metrics["merchant_versions_added"] or report.metrics["merchant_versions_changed"]:
        wh.write_version("dim_merchant", merged.select(*MERCHANT_DIM_COLUMNS), run_ts)
    merged.unpersist()


def restage_for_run(wh: Warehouse, payments: DataFrame) -> DataFrame:
    """Valid staged rows on the dates that rows newer than the stored watermark
    touch, one per distinct row, kept for the whole run.

    Its lineage is one scan, a broadcast semi join and a distinct, so it is
    persisted rather than checkpointed: a lost block is recomputed from the
    staged table, which the run never rewrites.
    """
    w = inc.read_watermark(wh.read("load_control"))
    return inc.valid_restaged(validation.valid_payments(payments), w).persist(StorageLevel.MEMORY_AND_DISK)


def load_dimensions(
    wh: Warehouse, restaged: DataFrame, snapshots: DataFrame, run_ts: dt.datetime, report: RunReport
) -> None:
    """Lookups from the restaged rows, then the merchant merge."""
    load_lookups(wh, restaged, run_ts, report)
    merge_merchants(wh, snapshots, run_ts, report)


def resolve_with_placeholders(wh: Warehouse, rows: DataFrame, run_ts: dt.datetime, report: RunReport) -> DataFrame:
    """``(merchant_id, payment_date, pair_rows, merchant_fk)`` for all ``rows``, after writing the placeholders they need."""
    # One row per (merchant, date): small, and written out, since cached sets keep a partition per shuffle partition.
    dim = wh.read("dim_merchant")
    resolved = cut_lineage(fx.resolve_pairs(fx.date_pairs(rows), dim))
    sizes = resolved.agg(
        F.sum("pair_rows").alias("rows"),
        F.count_distinct("payment_date").alias("dates"),
        F.count_if(F.col("merchant_fk") == fx.NO_MERCHANT).alias("unmatched"),
    ).first()
    report.metrics["restaged_rows"] = int(sizes["rows"] or 0)
    report.metrics["touched_dates"] = int(sizes["dates"] or 0)
    if not sizes["unmatched"]:
        return resolved
    placeholders = cut_lineage(fx.placeholder_rows(dim, fx.unmatched_spans(resolved)))
    kinds = {r["is_new"]: r["n"] for r in placeholders.groupBy("is_new").agg(F.count(F.lit(1)).alias("n")).collect()}
    report.metrics["placeholders_added"] = kinds.get(True, 0)
    report.metrics["placeholders_widened"] = kinds.get(False, 0)
    wh.write_version("dim_merchant", fx.apply_placeholders(dim, placeholders, run_ts), run_ts)
    # Each placeholder spans all unmatched dates of its merchant, so every pair now resolves to a version.
    return cut_lineage(fx.resolve_pairs(resolved.drop("merchant_fk"), wh.read("dim_merchant")))


def load_facts(
    wh: Warehouse,
    payments: DataFrame,
    run_ts: dt.datetime,
    report: RunReport,
    stop_after: str | None = None,
    restaged: DataFrame | None = None,
) -> None:
    """The incremental fact load against the current dimensions.

    With no valid row newer than the watermark nothing is written. Otherwise every
    valid staged row on a touched date yields one fact; placeholders are written to
    the merchant dimension first, the touched dates are replaced, and the
    watermark moves last.
    """
    control = wh.read("load_control")
    valid = validation.valid_payments(payments)
    w = inc.read_watermark(control)
    arrivals = valid.where(inc.is_new(w)).agg(F.count(F.lit(1)).alias("n"), F.max("ingestion_date").alias("m")).first()
    new_high = arrivals["m"]
    if new_high is None:
        return
    report.metrics["new_rows"] = arrivals["n"]
    own_restaged = restaged is None
    if own_restaged:
        restaged = inc.valid_restaged(valid, w).persist(StorageLevel.MEMORY_AND_DISK)
    resolved = resolve_with_placeholders(wh, restaged, run_ts, report)
    keyed = fx.attach_keys(
        restaged,
        resolved,
        wh.read("dim_payment_method"),
        wh.read("dim_payment_status"),
        hot=fx.hot_pairs(resolved, report.metrics["restaged_rows"]),
    )
    # Every restaged row yields exactly one fact: all lookups hold one row per key,
    # and method and status names were appended to their lookups beforehand.
    new_facts = fx.fact_rows(keyed, run_ts)
    touched = resolved.select("payment_date").distinct()
    report.metrics["facts_deleted"] = inc.restage(wh.read_facts(), touched).count()
    report.metrics["facts_inserted"] = report.metrics["restaged_rows"]
    with wh.one_commit():
        wh.replace_fact_dates(new_facts, written_at=run_ts)
        if own_restaged:
            restaged.unpersist()
        if stop_after == "facts":
            raise StopRequested("stopped after the facts were written")
        wh.write_version("load_control", inc.advance_watermark(control, new_high), run_ts)


def run_etl(
    wh: Warehouse,
    payments: DataFrame,
    merchants: DataFrame,
    run_ts: dt.datetime,
    stop_after: str | None = None,
    strict: bool = False,
) -> RunReport:
    """One full run. ``stop_after`` ('dimensions' or 'facts') rehearses a crash.

    By default rows that break a declared rule are quarantined and the rest load.
    With ``strict`` the whole batch is refused (:class:`BatchRejected`) before
    anything is written when any staged row breaks a not-null or length rule.
    """
    if strict:
        validation.assert_batch_ok(payments, merchants)
    report = RunReport()
    init_warehouse(wh, now=run_ts)
    valid_p, valid_m = stage_feeds(wh, payments, merchants, report)
    restaged = restage_for_run(wh, valid_p)
    try:
        load_dimensions(wh, restaged, valid_m, run_ts, report)
        if stop_after == "dimensions":
            raise StopRequested("stopped after the dimensions were written")
        load_facts(wh, valid_p, run_ts, report, stop_after, restaged)
    finally:
        restaged.unpersist()
    return report


def business_facts(wh: Warehouse) -> DataFrame:
    """The fact table with business values in place of surrogate keys."""
    dim = wh.read("dim_merchant").select(
        F.col("merchant_pk").alias("merchant_fk"),
        "merchant_id",
        F.col("from_date").alias("merchant_from_date"),
        is_placeholder().alias("is_placeholder"),
    )
    m = wh.read("dim_payment_method").select(F.col("payment_method_pk").alias("payment_method_fk"), F.col("payment_method_name").alias("method_name"))
    s = wh.read("dim_payment_status").select(F.col("payment_status_pk").alias("payment_status_fk"), F.col("payment_status_name").alias("status_name"))
    facts = wh.read_facts()
    with_merchant = lookup_join(facts, dim, ["merchant_fk"], "left", hot=hot_keys(facts, ["merchant_fk"]))
    joined = lookup_join(lookup_join(with_merchant, m, ["payment_method_fk"]), s, ["payment_status_fk"])
    return joined.select(
        "payment_id",
        "merchant_id",
        "merchant_from_date",
        "is_placeholder",
        "method_name",
        "status_name",
        "payment_date",
        "payment_amount",
        "ingestion_date",
    )


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Row count and an order-independent content hash (two 64-bit hash sums)."""
    cols = [F.col(c) for c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")), F.lit(0)).alias("h1"),
        F.coalesce(F.sum(F.hash(*cols).cast("decimal(38,0)")), F.lit(0)).alias("h2"),
    ).first()
    return int(row["n"]), f"{row['h1']}:{row['h2']}"
