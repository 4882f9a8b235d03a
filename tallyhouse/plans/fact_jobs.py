"""Fact-side jobs over a data folder: key resolution, unmatched spans, placeholders,
fact rows, the incremental fact load and full warehouse runs.

Jobs that write build a warehouse in a new folder under the shared job folder,
seeded with the state that earlier loads left in the data folder, and return what
they wrote read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import facts as fx
from tallyhouse.operators import incremental as inc
from tallyhouse.operators import lookups, scd2
from tallyhouse.plans import pipeline
from tallyhouse.plans.sql_rules import ATTRS, VALID_RESTAGED
from tallyhouse.plans.warehouse import Warehouse, layout_facts
from tallyhouse.schema import FACT_SCHEMA, MERCHANT_COLUMNS, PAYMENT_COLUMNS
from tallyhouse.session import fresh_dir
from tallyhouse.sources import feed_csv
from tallyhouse.sources import tables as t
from tallyhouse.sources.csv_records import csv_records

DEFAULT_RUN_TS = dt.datetime(2024, 4, 5)
EXPORT_RUN_TS = dt.datetime(2024, 5, 5)
TARGETS = ("method", "status", "merchant", "fact", "control")


def _restaged(spark: SparkSession, root: str) -> DataFrame:
    return inc.valid_restaged(t.payments(spark, root), inc.read_watermark(t.control(spark, root)))


def resolve_payment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each valid restaged payment with its merchant version, method and status keys."""
    keyed = fx.resolve_keys(_restaged(spark, root), t.versions(spark, root), t.methods(spark, root), t.statuses(spark, root))
    return keyed.select(
        "payment_id", "merchant_id", "payment_date", "payment_amount", "merchant_fk", "payment_method_fk", "payment_status_fk"
    )


def unmatched_payment_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, the restaged payment dates no version covers."""
    pairs = fx.date_pairs(_restaged(spark, root))
    return fx.unmatched_spans(fx.resolve_pairs(pairs, t.versions(spark, root)))


def _placeholders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    dim = t.versions(spark, root)
    spans = fx.unmatched_spans(fx.resolve_pairs(fx.date_pairs(_restaged(spark, root)), dim))
    return dim, fx.placeholder_rows(dim, spans)


def infer_placeholder_merchants(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Placeholders added or widened so that every restaged payment has a version.

    They are written to the merchant dimension of a new warehouse before any fact
    could refer to them; the rows returned are read back from that table.
    """
    dim, placeholders = _placeholders(spark, root)
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.create_if_missing("dim_merchant", dim)
    wh.write_version("dim_merchant", fx.apply_placeholders(dim, placeholders, run_ts), run_ts)
    written = wh.read("dim_merchant").select("merchant_pk", "merchant_id", "from_date", "to_date")
    return written.join(placeholders.select("merchant_pk", "is_new"), "merchant_pk")


def build_fact_rows(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Fact rows with final keys, one per valid restaged payment."""
    restaged = _restaged(spark, root)
    dim, placeholders = _placeholders(spark, root)
    dim = fx.apply_placeholders(dim, placeholders, run_ts)
    methods = lookups.load_methods(t.methods(spark, root), restaged, run_ts)
    statuses = lookups.load_statuses(t.statuses(spark, root), restaged, run_ts)
    return fx.fact_rows(fx.resolve_keys(restaged, dim, methods, statuses), run_ts)


def placeholder_rekey_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Facts on placeholders that a real merchant version now covers."""
    return fx.rekey_candidates(t.facts(spark, root), t.versions(spark, root))


def _seeded(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    pipeline.seed_from_tables(wh, spark, root)
    return wh


def load_fact_increment(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The fact table after one incremental fact load (lookups appended first)."""
    wh = _seeded(spark, root)
    report = pipeline.RunReport()
    payments = t.payments(spark, root)
    restaged = pipeline.restage_for_run(wh, payments)
    try:
        pipeline.load_lookups(wh, restaged, run_ts, report)
        pipeline.load_facts(wh, payments, run_ts, report, restaged=restaged)
    finally:
        restaged.unpersist()
    return wh.read_facts()


def load_dimensions(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """All three dimensions after one dimension load, in one long form."""
    wh = _seeded(spark, root)
    pipeline.load_dimensions(wh, _restaged(spark, root), t.snapshots(spark, root), run_ts, pipeline.RunReport())
    before = {
        "method": t.methods(spark, root).select("payment_method_pk"),
        "status": t.statuses(spark, root).select("payment_status_pk"),
        "merchant": t.versions(spark, root).select("merchant_pk"),
    }
    nulls = [F.lit(None).cast("date").alias("from_date"), F.lit(None).cast("date").alias("to_date"), F.lit(None).cast("string").alias("attrs")]
    methods = wh.read("dim_payment_method").join(before["method"].withColumn("_old", F.lit(True)), "payment_method_pk", "left").select(
        F.lit("method").alias("dim_name"), F.col("payment_method_pk").alias("member_key"),
        F.col("payment_method_name").alias("business_key"), *nulls, F.col("_old").isNull().alias("is_new"),
    )
    statuses = wh.read("dim_payment_status").join(before["status"].withColumn("_old", F.lit(True)), "payment_status_pk", "left").select(
        F.lit("status").alias("dim_name"), F.col("payment_status_pk").alias("member_key"),
        F.col("payment_status_name").alias("business_key"), *nulls, F.col("_old").isNull().alias("is_new"),
    )
    attrs = F.concat_ws("|", *[F.coalesce(F.col(a), F.lit("")) for a in scd2.MERCHANT_ATTRS])
    merchants = wh.read("dim_merchant").join(before["merchant"].withColumn("_old", F.lit(True)), "merchant_pk", "left").select(
        F.lit("merchant").alias("dim_name"), F.col("merchant_pk").alias("member_key"), F.col("merchant_id").alias("business_key"),
        "from_date", "to_date", attrs.alias("attrs"), F.col("_old").isNull().alias("is_new"),
    )
    return methods.unionByName(statuses).unionByName(merchants)


def run_full_etl(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One warehouse run on the staged feeds; the fact table in business form."""
    wh = _seeded(spark, root)
    pipeline.run_etl(wh, t.payments(spark, root), t.snapshots(spark, root), run_ts)
    return pipeline.business_facts(wh)


def load_csv_files_to_facts(spark: SparkSession, root: str, run_ts: dt.datetime = EXPORT_RUN_TS) -> DataFrame:
    """One warehouse run from two large CSV exports; the fact table in business form.

    Records that can't be staged are kept in the ``feed_rejects`` table with file, line and reasons.
    """
    wh = _seeded(spark, root)
    load_csv_records(wh, csv_records(t.export_lines(spark, root)), run_ts)
    return pipeline.business_facts(wh)


def load_csv_records(wh: Warehouse, records: DataFrame, run_ts: dt.datetime) -> pipeline.RunReport:
    """Stage the records of payment and merchant files, set the bad ones aside and run the load on the rest."""
    payments, refused_payments = feed_csv.stage_payments(records)
    merchants, refused_merchants = feed_csv.stage_merchants(records)
    wh.write_version("feed_rejects", refused_payments.unionByName(refused_merchants), run_ts)
    return pipeline.run_etl(wh, payments.select(*PAYMENT_COLUMNS), merchants.select(*MERCHANT_COLUMNS), run_ts)


def load_metrics(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The row counts of one warehouse run, one row per metric."""
    wh = _seeded(spark, root)
    report = pipeline.run_etl(wh, t.payments(spark, root), t.snapshots(spark, root), run_ts)
    return report.to_frame(spark)


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create the warehouse tables of a new folder around the given control table,
    twice; the second run changes nothing. Returns the control table."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.create_if_missing("load_control", t.control(spark, root))
    pipeline.init_warehouse(wh)
    control = pipeline.init_warehouse(wh)
    return control.select("table_id", "table_name", "from_ts", "to_ts")


def write_fact_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The fact table rewritten partitioned by date and clustered, read back."""
    path = fresh_dir(spark, "facts")
    layout_facts(t.facts(spark, root)).write.partitionBy("payment_date").parquet(path)
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_SCHEMA.fieldNames())


def _target_frames(wh: Warehouse, business: bool) -> dict[str, DataFrame]:
    if not business:
        return {
            "method": wh.read("dim_payment_method"),
            "status": wh.read("dim_payment_status"),
            "merchant": wh.read("dim_merchant"),
            "fact": wh.read_facts(),
            "control": wh.read("load_control"),
        }
    return {
        "method": wh.read("dim_payment_method").select("payment_method_name"),
        "status": wh.read("dim_payment_status").select("payment_status_name"),
        "merchant": wh.read("dim_merchant").select("merchant_id", *scd2.MERCHANT_ATTRS, "from_date", "to_date"),
        "fact": pipeline.business_facts(wh),
        "control": wh.read("load_control").select("table_name", "from_ts", "to_ts"),
    }


def etl_replay_idempotent(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the full load twice on the same feeds; the second must change nothing."""
    wh = _seeded(spark, root)
    payments, snapshots = t.payments(spark, root), t.snapshots(spark, root)
    pipeline.run_etl(wh, payments, snapshots, run_ts)
    first = {k: pipeline.fingerprint(v) for k, v in _target_frames(wh, business=False).items()}
    pipeline.run_etl(wh, payments, snapshots, run_ts + dt.timedelta(days=1))
    second = {k: pipeline.fingerprint(v) for k, v in _target_frames(wh, business=False).items()}
    rows = [(k, first[k][0], second[k][0], first[k] == second[k]) for k in TARGETS]
    return spark.createDataFrame(rows, "target string, rows_after_first bigint, rows_after_second bigint, unchanged boolean")


def etl_crash_restart(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stop a run after the dimensions, or after the facts, rerun it, and compare
    the warehouse with one clean run on business values."""
    payments, snapshots = t.payments(spark, root), t.snapshots(spark, root)
    clean = _seeded(spark, root)
    pipeline.run_etl(clean, payments, snapshots, run_ts)
    expected = {k: pipeline.fingerprint(v) for k, v in _target_frames(clean, business=True).items()}
    same = {k: True for k in TARGETS}
    counts = {}
    for stop in ("dimensions", "facts"):
        wh = _seeded(spark, root)
        try:
            pipeline.run_etl(wh, payments, snapshots, run_ts, stop_after=stop)
        except pipeline.StopRequested:
            pass
        pipeline.run_etl(wh, payments, snapshots, run_ts)
        got = {k: pipeline.fingerprint(v) for k, v in _target_frames(wh, business=True).items()}
        for k in TARGETS:
            same[k] = same[k] and got[k] == expected[k]
            counts[k] = got[k][0]
    rows = [(k, counts[k], same[k]) for k in TARGETS]
    return spark.createDataFrame(rows, "target string, row_count bigint, same_as_clean boolean")


# ---------------------------------------------------------------------------
# Oracle SQL over the tables registered as views under their names.

_RESOLVED = f"""
WITH r AS {VALID_RESTAGED},
m AS (SELECT r.merchant_id, r.payment_date, max((v.from_date, v.merchant_pk)) AS b
      FROM (SELECT DISTINCT merchant_id, payment_date FROM r) r
      JOIN merchant_versions v ON v.merchant_id = r.merchant_id AND r.payment_date BETWEEN v.from_date AND v.to_date
      GROUP BY 1, 2)
SELECT r.payment_id, r.merchant_id, r.payment_date, r.payment_amount,
       coalesce(m.b[2], -1) AS merchant_fk, pm.payment_method_pk AS payment_method_fk,
       ps.payment_status_pk AS payment_status_fk
FROM r LEFT JOIN m USING (merchant_id, payment_date)
LEFT JOIN method_keys pm ON pm.payment_method_name = r.payment_method
LEFT JOIN status_keys ps ON ps.payment_status_name = r.status
"""

RESOLVE_PAYMENT_KEYS_SQL = _RESOLVED

UNMATCHED_PAYMENT_SPANS_SQL = f"""
SELECT merchant_id, min(payment_date) AS min_payment_date, max(payment_date) AS max_payment_date,
       count(*) AS unmatched_rows
FROM ({_RESOLVED}) WHERE merchant_fk = -1 GROUP BY merchant_id
"""

_IS_PH = " AND ".join(f"coalesce({a} = 'unknown', false)" for a in ATTRS.split(", "))

INFER_PLACEHOLDER_MERCHANTS_SQL = f"""
WITH s AS ({UNMATCHED_PAYMENT_SPANS_SQL}),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY merchant_pk DESC) AS rn
      FROM merchant_versions WHERE {_IS_PH}) WHERE rn = 1)
SELECT p.merchant_pk, s.merchant_id, least(p.from_date, s.min_payment_date) AS from_date,
       greatest(p.to_date, s.max_payment_date) AS to_date, false AS is_new
FROM s JOIN p USING (merchant_id)
UNION ALL
SELECT (SELECT max(merchant_pk) FROM merchant_versions) + row_number() OVER (ORDER BY s.merchant_id),
       s.merchant_id, s.min_payment_date, s.max_payment_date, true
FROM s WHERE s.merchant_id NOT IN (SELECT merchant_id FROM p)
"""

PLACEHOLDER_REKEY_CANDIDATES_SQL = f"""
WITH ph AS (SELECT merchant_pk, merchant_id FROM merchant_versions WHERE {_IS_PH}),
real AS (SELECT * FROM merchant_versions WHERE NOT ({_IS_PH})),
f AS (SELECT p.payment_id, p.payment_date, ph.merchant_id, p.merchant_fk FROM posted_payments p
      JOIN ph ON p.merchant_fk = ph.merchant_pk),
best AS (SELECT f.merchant_id, f.payment_date, max((r.from_date, r.merchant_pk)) AS b
         FROM (SELECT DISTINCT merchant_id, payment_date FROM f) f
         JOIN real r ON r.merchant_id = f.merchant_id AND f.payment_date BETWEEN r.from_date AND r.to_date
         GROUP BY 1, 2)
SELECT f.payment_id, f.payment_date, f.merchant_id, f.merchant_fk AS placeholder_pk, best.b[2] AS real_pk
FROM f JOIN best USING (merchant_id, payment_date)
"""
