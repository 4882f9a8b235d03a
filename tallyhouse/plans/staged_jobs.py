"""Jobs over the staged feeds: incremental selection, validation, quarantine,
lookup loading and feed reports.

Every job reads the given data folder ``root``; jobs that must keep what they set
aside write it to a side table under the shared job folder and return it read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import incremental as inc
from tallyhouse.operators import lookups, quality, recovery, reports, validation
from tallyhouse.plans.sql_rules import (
    PAYMENT_REASONS,
    SNAPSHOT_REASONS,
    TOUCHED,
    VALID_PAYMENT,
    VALID_RESTAGED,
    WATERMARK,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import MERCHANT_MAX_LENGTH, MERCHANT_REQUIRED, PAYMENT_MAX_LENGTH, PAYMENT_REQUIRED
from tallyhouse.session import fresh_dir
from tallyhouse.sources import tables as t

DEFAULT_RUN_TS = dt.datetime(2024, 4, 5)
DEFAULT_AS_OF = dt.date(2024, 3, 10)
STAGED_SCORECARD_AS_OF = dt.date(2024, 3, 31)


def _watermark(spark: SparkSession, root: str) -> dt.date:
    return inc.read_watermark(t.control(spark, root))


def incremental_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments that arrived after the stored watermark."""
    return inc.new_arrivals(t.payments(spark, root), _watermark(spark, root))


def touched_payment_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates the next fact load must rebuild, with new and restaged row counts."""
    return inc.touched_dates(t.payments(spark, root), _watermark(spark, root))


def restaged_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct staged payment on a touched date, flagged new or not."""
    return inc.restaged_payments(t.payments(spark, root), _watermark(spark, root))


def watermark_advance(spark: SparkSession, root: str) -> DataFrame:
    """The control table as it will be after the next load."""
    control = t.control(spark, root)
    w = inc.read_watermark(control)
    return inc.advance_watermark(control, inc.high_watermark(t.payments(spark, root), w))


def quarantine_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments breaking a declared rule, written to a side table."""
    wh = Warehouse(spark, fresh_dir(spark, "quarantine"))
    wh.write_version("quarantine_payments", validation.quarantine_payments(t.payments(spark, root)))
    return wh.read("quarantine_payments")


def quarantine_merchant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged merchant snapshots breaking a declared rule, written to a side table."""
    wh = Warehouse(spark, fresh_dir(spark, "quarantine"))
    wh.write_version("quarantine_merchants", validation.quarantine_snapshots(t.snapshots(spark, root)))
    return wh.read("quarantine_merchants")


def strict_batch_validation(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every declared rule over the staged batch, with batch_ok."""
    return validation.batch_rule_report(t.payments(spark, root), t.snapshots(spark, root))


def load_payment_methods(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Method lookup with the names first seen on touched dates appended."""
    restaged = inc.valid_restaged(t.payments(spark, root), _watermark(spark, root))
    return lookups.load_methods(t.methods(spark, root), restaged, run_ts).select(
        "payment_method_pk", "payment_method_name", "is_new"
    )


def load_payment_statuses(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Status lookup with the names first seen on touched dates appended."""
    restaged = inc.valid_restaged(t.payments(spark, root), _watermark(spark, root))
    return lookups.load_statuses(t.statuses(spark, root), restaged, run_ts).select(
        "payment_status_pk", "payment_status_name", "is_new"
    )


def ingestion_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per payment date, staged rows by arrival lag."""
    return reports.ingestion_lag_profile(t.payments(spark, root))


def resent_payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids staged in more than one different row."""
    return reports.resent_payments(t.payments(spark, root))


def status_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw status and method spellings grouped by their normalised form."""
    return reports.label_variants(t.payments(spark, root))


def late_arriving_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants paying before their first snapshot, or never sending one."""
    return reports.late_arriving_merchants(t.payments(spark, root), t.snapshots(spark, root))


def distinct_customers_7d(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Exact distinct customers per merchant in the trailing window."""
    return reports.distinct_customers(t.payments(spark, root), as_of)


def fact_staging_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Staged against loaded payments per date, up to the watermark."""
    return reports.reconciliation(t.payments(spark, root), t.facts(spark, root), _watermark(spark, root))


def load_history_by_day(spark: SparkSession, root: str) -> DataFrame:
    """What each past load day wrote, from the facts' load dates."""
    return reports.load_history(t.facts(spark, root))


def kpi_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI requests per route, unknown merchants and distinct merchants."""
    return reports.request_volume(t.kpi_requests(spark, root), t.versions(spark, root))


def merchant_exists(spark: SparkSession, root: str) -> DataFrame:
    """Requested merchant ids, known or unknown to the dimension."""
    return reports.merchant_exists(t.kpi_requests(spark, root), t.versions(spark, root))


def staged_merchant_scorecard(spark: SparkSession, root: str, as_of: dt.date = STAGED_SCORECARD_AS_OF) -> DataFrame:
    """The four window KPIs straight from the staged feed's current payments."""
    return reports.staged_scorecard(reports.current_payments(t.payments(spark, root)), as_of)


def rejected_payment_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected payment and the approved payment by which its customer paid the merchant within a week, if any."""
    return recovery.recovered_payments(reports.current_payments(t.payments(spark, root)))


def stale_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts left on an old date after their payment was re-sent under another date."""
    return reports.stale_facts(t.facts(spark, root), reports.current_payments(t.payments(spark, root)))


def _dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"merchant": t.versions(spark, root), "method": t.methods(spark, root), "status": t.statuses(spark, root)}


def orphan_fact_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose merchant, method or status key points to no dimension row."""
    return quality.orphan_facts(t.facts(spark, root), _dims(spark, root))


def version_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of versions of one merchant with intersecting validity."""
    return quality.overlap_pairs(t.versions(spark, root))


def star_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared keys, references and version rules."""
    return quality.constraint_report(t.facts(spark, root), t.versions(spark, root), t.methods(spark, root), t.statuses(spark, root))


# ---------------------------------------------------------------------------
# Oracle SQL over the tables registered as views under their names.

INCREMENTAL_PAYMENTS_SQL = f"SELECT * FROM payment_records WHERE ingestion_date > {WATERMARK}"

TOUCHED_PAYMENT_DATES_SQL = f"""
SELECT payment_date,
       count(*) FILTER (WHERE ingestion_date > {WATERMARK}) AS new_rows,
       count(*) AS restaged_rows
FROM payment_records WHERE payment_date IS NOT NULL
GROUP BY payment_date HAVING count(*) FILTER (WHERE ingestion_date > {WATERMARK}) > 0
"""

RESTAGED_PAYMENTS_SQL = f"""
SELECT DISTINCT *, coalesce(ingestion_date > {WATERMARK}, false) AS is_new
FROM payment_records WHERE payment_date IN {TOUCHED}
"""

WATERMARK_ADVANCE_SQL = f"""
WITH m AS (SELECT max(ingestion_date) AS m FROM payment_records WHERE {VALID_PAYMENT} AND ingestion_date > {WATERMARK})
SELECT table_id, table_name,
       CASE WHEN table_name = 'merchants.payments' AND m.m IS NOT NULL THEN to_ts ELSE from_ts END AS from_ts,
       CASE WHEN table_name = 'merchants.payments' AND m.m IS NOT NULL THEN CAST(m.m AS TIMESTAMP) ELSE to_ts END AS to_ts,
       sys_loading_date
FROM load_control, m
"""

QUARANTINE_PAYMENT_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {PAYMENT_REASONS} AS reasons FROM payment_records) WHERE len(reasons) > 0
"""

QUARANTINE_MERCHANT_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {SNAPSHOT_REASONS} AS reasons FROM merchant_snapshots) WHERE len(reasons) > 0
"""


def _rule_rows(table: str, pairs: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS rule, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}"
        for name, cond in pairs
    )


def _strict_sql() -> str:
    p = [(f"{c}_not_null", f"{c} IS NULL") for c in PAYMENT_REQUIRED]
    p += [(f"{c}_max_length", f"length({c}) > {n}") for c, n in PAYMENT_MAX_LENGTH.items()]
    m = [(f"{c}_not_null", f"{c} IS NULL") for c in MERCHANT_REQUIRED]
    m += [(f"{c}_max_length", f"length({c}) > {n}") for c, n in MERCHANT_MAX_LENGTH.items()]
    dup = (
        "SELECT 'payment_records', 'unique_payment_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) "
        "FROM (SELECT payment_id, count(*) AS n FROM payment_records WHERE payment_id IS NOT NULL GROUP BY 1)"
    )
    return f"""
WITH r AS ({_rule_rows('payment_records', p)} UNION ALL {dup} UNION ALL {_rule_rows('merchant_snapshots', m)})
SELECT table_name, rule, violations,
       (SELECT coalesce(sum(violations), 0) FROM r WHERE rule <> 'unique_payment_id') = 0 AS batch_ok
FROM r
"""


STRICT_BATCH_VALIDATION_SQL = _strict_sql()

_NEW_NAMES = """
SELECT {pk}, {name}, false AS is_new FROM {lookup}
UNION ALL
SELECT (SELECT coalesce(max({pk}), 0) FROM {lookup}) + row_number() OVER (ORDER BY n), n, true
FROM (SELECT DISTINCT {src} AS n FROM {restaged} WHERE {src} IS NOT NULL
      AND {src} NOT IN (SELECT {name} FROM {lookup}))
"""
LOAD_PAYMENT_METHODS_SQL = _NEW_NAMES.format(
    pk="payment_method_pk", name="payment_method_name", lookup="method_keys", src="payment_method", restaged=VALID_RESTAGED
)
LOAD_PAYMENT_STATUSES_SQL = _NEW_NAMES.format(
    pk="payment_status_pk", name="payment_status_name", lookup="status_keys", src="status", restaged=VALID_RESTAGED
)

INGESTION_LAG_PROFILE_SQL = """
SELECT payment_date, count(*) AS row_count,
       count(*) FILTER (WHERE ingestion_date - payment_date = 0) AS lag_0,
       count(*) FILTER (WHERE ingestion_date - payment_date = 1) AS lag_1,
       count(*) FILTER (WHERE ingestion_date - payment_date = 2) AS lag_2,
       count(*) FILTER (WHERE ingestion_date - payment_date BETWEEN 3 AND 7) AS lag_3_to_7,
       count(*) FILTER (WHERE ingestion_date - payment_date > 7) AS lag_over_7,
       count(*) FILTER (WHERE ingestion_date - payment_date < 0) AS negative_lag,
       count(*) FILTER (WHERE ingestion_date IS NULL) AS no_ingestion
FROM payment_records WHERE payment_date IS NOT NULL GROUP BY payment_date
"""

RESENT_PAYMENT_REPORT_SQL = """
WITH d AS (SELECT payment_id, merchant_id, payment_amount, payment_method, status, payment_date, customer_id,
                  ingestion_date, count(*) AS n
           FROM payment_records GROUP BY ALL)
SELECT payment_id, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) AS total_rows,
       count(DISTINCT payment_date) AS date_count, min(payment_date) AS first_payment_date,
       max(payment_date) AS last_payment_date, count(DISTINCT payment_amount) > 1 AS amount_changed
FROM d GROUP BY payment_id HAVING count(*) >= 2
"""

STATUS_LABEL_VARIANTS_SQL = """
WITH raw AS (SELECT 'status' AS field, status AS raw_value FROM payment_records
             UNION ALL SELECT 'payment_method', payment_method FROM payment_records),
c AS (SELECT field, raw_value, count(*) AS row_count FROM raw GROUP BY ALL)
SELECT field, raw_value, lower(trim(raw_value)) AS normalized, row_count,
       CASE WHEN raw_value IS NULL THEN 0
            ELSE count(raw_value) OVER (PARTITION BY field, lower(trim(raw_value))) END AS variants
FROM c
"""

LATE_ARRIVING_MERCHANTS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payment_records WHERE {VALID_PAYMENT}),
s AS (SELECT merchant_id, min(ingestion_date) AS first_snapshot_date FROM merchant_snapshots
      WHERE merchant_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY 1)
SELECT p.merchant_id, min(p.payment_date) AS first_payment_date, s.first_snapshot_date,
       count(*) FILTER (WHERE s.first_snapshot_date IS NULL OR p.payment_date < s.first_snapshot_date) AS early_payments
FROM p LEFT JOIN s USING (merchant_id)
GROUP BY p.merchant_id, s.first_snapshot_date
HAVING count(*) FILTER (WHERE s.first_snapshot_date IS NULL OR p.payment_date < s.first_snapshot_date) > 0
"""

DISTINCT_CUSTOMERS_7D_SQL = f"""
SELECT merchant_id, count(*) AS payments, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM payment_records WHERE {VALID_PAYMENT}
      AND payment_date >= DATE '2024-03-10' - INTERVAL 7 DAY)
GROUP BY merchant_id
"""

FACT_STAGING_RECONCILIATION_SQL = f"""
WITH s AS (SELECT payment_date, count(*) AS n, sum(payment_amount) AS amt
           FROM (SELECT DISTINCT * FROM payment_records WHERE {VALID_PAYMENT}
                 AND ingestion_date IS NOT NULL AND ingestion_date <= {WATERMARK}) GROUP BY 1),
f AS (SELECT payment_date, count(*) AS n, sum(payment_amount) AS amt FROM posted_payments GROUP BY 1)
SELECT coalesce(s.payment_date, f.payment_date) AS payment_date,
       coalesce(s.n, 0) AS staged_rows, CAST(coalesce(s.amt, 0) AS DECIMAL(20,2)) AS staged_amount,
       coalesce(f.n, 0) AS fact_rows, CAST(coalesce(f.amt, 0) AS DECIMAL(20,2)) AS fact_amount,
       coalesce(f.n, 0) - coalesce(s.n, 0) AS row_diff
FROM s FULL OUTER JOIN f ON s.payment_date = f.payment_date
"""

LOAD_HISTORY_BY_DAY_SQL = """
SELECT ingestion_date, count(*) AS facts, count(DISTINCT payment_date) AS payment_dates,
       min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
       CAST(sum(payment_amount) AS DECIMAL(20,2)) AS amount,
       min(sys_loading_date) AS first_loaded, max(sys_loading_date) AS last_loaded
FROM posted_payments GROUP BY ingestion_date
"""

KPI_REQUEST_VOLUME_SQL = """
SELECT CAST(requested_at AS DATE) AS request_date, route, count(*) AS requests,
       count(*) FILTER (WHERE merchant_id NOT IN (SELECT merchant_id FROM merchant_versions)) AS not_found,
       count(DISTINCT merchant_id) AS distinct_merchants
FROM kpi_requests GROUP BY 1, 2
"""

MERCHANT_EXISTS_SQL = """
SELECT merchant_id, merchant_id IN (SELECT merchant_id FROM merchant_versions) AS found, count(*) AS requests
FROM kpi_requests GROUP BY merchant_id
"""


def current_payments_sql(condition: str = "true") -> str:
    """The latest version of each payment among the staged rows that meet ``condition``."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY payment_id) AS versions,
         row_number() OVER (PARTITION BY payment_id ORDER BY ingestion_date DESC NULLS LAST,
           payment_date DESC NULLS LAST, payment_amount DESC NULLS LAST, merchant_id DESC NULLS LAST,
           payment_method DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM payment_records WHERE {VALID_PAYMENT} AND {condition}))
WHERE rn = 1
"""


CURRENT_PAYMENTS_SQL = current_payments_sql()

STAGED_MERCHANT_SCORECARD_SQL = f"""
SELECT merchant_id, count(*) AS payments_count,
       count(*) FILTER (WHERE status = 'Rejected') AS rejected_payments_count,
       CAST(sum(payment_amount) AS DECIMAL(20,2)) AS payments_amount,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE status = 'Rejected'), 0) AS DECIMAL(20,2)) AS rejected_payments_amount
FROM ({CURRENT_PAYMENTS_SQL}) WHERE payment_date >= DATE '2024-03-31' - INTERVAL 7 DAY
GROUP BY merchant_id
"""

STALE_FACTS_SQL = f"""
SELECT f.payment_id, f.payment_date, f.merchant_fk, c.payment_date AS current_payment_date
FROM posted_payments f JOIN ({CURRENT_PAYMENTS_SQL}) c ON f.payment_id = c.payment_id
WHERE f.payment_date <> c.payment_date
"""

ORPHAN_FACT_CHECK_SQL = """
SELECT * FROM (
  SELECT payment_id, payment_date, merchant_fk, list_filter([
    CASE WHEN merchant_fk NOT IN (SELECT merchant_pk FROM merchant_versions) THEN 'merchant_fk' END,
    CASE WHEN payment_method_fk NOT IN (SELECT payment_method_pk FROM method_keys) THEN 'payment_method_fk' END,
    CASE WHEN payment_status_fk NOT IN (SELECT payment_status_pk FROM status_keys) THEN 'payment_status_fk' END],
    lambda x: x IS NOT NULL) AS missing
  FROM posted_payments) WHERE len(missing) > 0
"""

VERSION_OVERLAP_CHECK_SQL = """
SELECT a.merchant_id, a.merchant_pk AS pk_a, b.merchant_pk AS pk_b,
       greatest(a.from_date, b.from_date) AS overlap_from, least(a.to_date, b.to_date) AS overlap_to
FROM merchant_versions a JOIN merchant_versions b
  ON a.merchant_id = b.merchant_id AND a.merchant_pk < b.merchant_pk
WHERE a.from_date <= a.to_date AND b.from_date <= b.to_date
  AND a.from_date <= b.to_date AND b.from_date <= a.to_date
"""

STAR_CONSTRAINT_REPORT_SQL = f"""
WITH o AS ({VERSION_OVERLAP_CHECK_SQL})
SELECT 'posted_payments' AS table_name, 'payment_id_unique' AS rule,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations
FROM (SELECT payment_id, count(*) AS n FROM posted_payments GROUP BY 1)
UNION ALL SELECT 'posted_payments', 'merchant_fk_exists', count(*) FROM posted_payments
  WHERE merchant_fk NOT IN (SELECT merchant_pk FROM merchant_versions)
UNION ALL SELECT 'posted_payments', 'payment_method_fk_exists', count(*) FROM posted_payments
  WHERE payment_method_fk NOT IN (SELECT payment_method_pk FROM method_keys)
UNION ALL SELECT 'posted_payments', 'payment_status_fk_exists', count(*) FROM posted_payments
  WHERE payment_status_fk NOT IN (SELECT payment_status_pk FROM status_keys)
UNION ALL SELECT 'merchant_versions', 'merchant_pk_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT merchant_pk, count(*) AS n FROM merchant_versions GROUP BY 1)
UNION ALL SELECT 'merchant_versions', 'from_after_to', count(*) FROM merchant_versions WHERE from_date > to_date + 1
UNION ALL SELECT 'merchant_versions', 'overlapping_versions', count(*) FROM
  (SELECT pk_a AS k FROM o UNION SELECT pk_b FROM o)
UNION ALL SELECT 'merchant_versions', 'open_versions', count(*) FROM
  (SELECT merchant_id FROM merchant_versions WHERE to_date = DATE '2999-12-31' GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'method_keys', 'payment_method_name_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT payment_method_name, count(*) AS n FROM method_keys GROUP BY 1)
UNION ALL SELECT 'status_keys', 'payment_status_name_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT payment_status_name, count(*) AS n FROM status_keys GROUP BY 1)
"""
